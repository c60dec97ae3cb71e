"""Streaming jobs that land incoming API pages, track request completion and monitor source health."""

import secrets
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.times import utc_date
from yearbook.operators.ingest.pages import (
    PAGE_KEY,
    accepted_fetch,
    validate_pages,
    request_status,
)
from yearbook.plans.bounds import collect_bounded
from yearbook.plans.joins import lookup, union_all
from yearbook.plans.latest import get_latest_per_key
from yearbook.plans.sizing import (
    NARROW_ROW_BYTES,
    repartition_by_folder,
    get_task_bytes,
    estimate_task_count,
)
from yearbook.sources import files, schemas
from yearbook.streaming.sinks import StreamJob, UpsertTable

# HTTP statuses for which a fetch can be retried. Timeouts have no status and are also retryable.
RETRYABLE_STATUSES = (408, 425, 429, 500, 502, 503, 504)

# Number of salt buckets used to spread a page's duplicates across tasks before the final deduplication.
_DEDUP_SALT_BUCKETS = 32

_PAGE_STATE_SCHEMA = """
    request_id BIGINT, run_id STRING, endpoint STRING, requested_page INT, pages BIGINT, fetched_at TIMESTAMP
"""
_READINESS_SCHEMA = """
    run_id STRING, request_count BIGINT, complete_count BIGINT, missing_page_count BIGINT,
    open_requests ARRAY<BIGINT>, is_ready BOOLEAN, ready_at TIMESTAMP
"""
_HEALTH_SCHEMA = """
    source_id BIGINT, window_start TIMESTAMP, fetch_count BIGINT, ok_count BIGINT, http_error_count BIGINT,
    api_error_count BIGINT, malformed_count BIGINT, retryable_count BIGINT, failure_ratio DOUBLE
"""


class PageLanding(StreamJob):
    """Stores each distinct page once, unchanged, under ``pages/destination=.../load_date=...``.

    Pages are deduplicated against the target table. This avoids unbounded streaming state, and
    retrying a partially written batch appends only the missing pages. Duplicates have the same fetch
    time, so only the batch's date partitions are scanned.
    """

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def new_pages(self, batch_df: DataFrame) -> DataFrame:
        """Return the batch's distinct pages that aren't stored yet, in the same format as `result`."""
        day = utc_date("fetched_at").cast("string")
        size_expr = F.expr(
            f"sum(coalesce(octet_length(body), 0) + {NARROW_ROW_BYTES}L) AS size"
        )
        page_sizes = batch_df.groupBy(day.alias("day"), "page_id").agg(size_expr)
        daily_stats = page_sizes.groupBy("day").agg(
            F.sum("size").alias("size"), F.max("size").alias("largest")
        )
        daily_stats = collect_bounded(daily_stats, "days in one batch")
        daily_bytes = {row.day: row.size for row in daily_stats}
        if any(row.largest > get_task_bytes(self.spark) for row in daily_stats):
            batch_df = _reduce_duplicate_skew(
                batch_df,
                estimate_task_count(self.spark, sum(daily_bytes.values()), row_bytes=1),
            )
        existing = self._stored({f"load_date={load_date}" for load_date in daily_bytes})
        daily_bytes = Counter(daily_bytes) + Counter(
            dict(existing.groupBy(day).agg(F.count("*") * NARROW_ROW_BYTES).collect())
        )
        # Union the existing IDs with the batch so one shuffle drops both in-batch duplicates and already stored pages.
        combined = union_all(
            batch_df, existing.selectExpr("page_id", "fetched_at", "true AS is_stored")
        )
        repartitioned = repartition_by_folder(combined, day, daily_bytes, "page_id")
        new_pages = get_latest_per_key(
            repartitioned, ["page_id", "_task"], "is_stored"
        ).filter("is_stored IS NULL")
        return _add_partition_columns(
            validate_pages(new_pages).select(*batch_df.columns, "status")
        )

    def write(self, batch_df: DataFrame) -> None:
        writer = (
            self.new_pages(batch_df)
            .write.partitionBy("destination", "load_date")
            .mode("append")
        )
        # With the default attempt ID, the commit would also publish task files left by a crashed write.
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).parquet(f"{self.root}/pages")

    def result(self) -> DataFrame:
        """Return all stored pages with their ``status``, ``destination`` (raw or quarantine) and ``load_date``."""
        return _add_partition_columns(self._stored())

    def _stored(self, date_partitions: set[str] | None = None) -> DataFrame:
        destinations = [
            f"{self.root}/pages/destination={name}" for name in ("raw", "quarantine")
        ]
        paths = [
            f"{destination}/{partition}"
            for destination in destinations
            for partition in files.names(self.spark, destination)
            if date_partitions is None or partition in date_partitions
        ]
        return self.spark.read.schema(f"{schemas.API_PAGES}, status STRING").parquet(
            *paths
        )


class RequestCompletion(StreamJob):
    """Tracks which runs have completed all of their paginated requests.

    State is one small row per request and page number. Each batch recomputes only the affected runs.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._slots = UpsertTable(spark, f"{root}/slots", _PAGE_STATE_SCHEMA, PAGE_KEY)
        self._readiness = UpsertTable(
            spark, f"{root}/readiness", _READINESS_SCHEMA, ["run_id"]
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        page_state = (
            validate_pages(stream_df)
            .groupBy(*PAGE_KEY)
            .agg(accepted_fetch().alias("accepted"))
        )
        return page_state.select(*PAGE_KEY, "accepted.pages", "accepted.fetched_at")

    def write(self, batch_df: DataFrame) -> None:
        affected_runs = self._slots.upsert(batch_df).select("run_id").distinct()
        page_state = self._slots.read(matching=affected_runs)
        first_pages = page_state.filter("requested_page = 1").selectExpr(
            "request_id", "pages AS announced"
        )
        requests = request_status(
            lookup(page_state, first_pages, ["request_id"]),
            F.max("fetched_at").alias("fetched_at"),
            F.expr(
                "count_if(pages IS NOT NULL AND requested_page <= announced) AS arrived"
            ),
        )
        readiness = requests.groupBy("run_id").agg(
            F.count("*").alias("request_count"),
            F.expr("count_if(status = 'complete') AS complete_count"),
            F.expr("sum(coalesce(expected_pages, 0) - arrived) AS missing_page_count"),
            F.expr(
                "sort_array(collect_list(if(status = 'complete', NULL, request_id))) AS open_requests"
            ),
            F.expr("bool_and(status = 'complete') AS is_ready"),
            F.expr(
                "if(bool_and(status = 'complete'), max(fetched_at), NULL) AS ready_at"
            ),
        )
        self._readiness.upsert(readiness)

    def result(self) -> DataFrame:
        return self._readiness.read()


class FetchHealth(StreamJob):
    """Maintains hourly counts of successful, failed and malformed responses per source."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._hours = UpsertTable(
            spark, f"{root}/hours", _HEALTH_SCHEMA, ["source_id", "window_start"]
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        validated = validate_pages(stream_df).select(
            "page_id", "source_id", "fetched_at", "http_status", "status"
        )
        # Streaming deduplication has no map-side combine, so salt the key first to reduce shuffle skew.
        salted = validated.withColumn(
            "lane", F.spark_partition_id() % _DEDUP_SALT_BUCKETS
        ).dropDuplicates(["page_id", "lane"])
        hourly_counts = (
            salted.dropDuplicates(["page_id"])
            .groupBy("source_id", F.window("fetched_at", "1 hour"))
            .agg(
                F.count("*").alias("fetch_count"),
                *[
                    F.expr(f"count_if(status = '{name}') AS {name}_count")
                    for name in ("ok", "http_error", "api_error")
                ],
                F.expr(
                    f"count_if(http_status IS NULL OR http_status IN {RETRYABLE_STATUSES}) AS retryable_count"
                ),
            )
        )
        return hourly_counts.selectExpr(
            "* EXCEPT (window)",
            "window.start AS window_start",
            "fetch_count - ok_count - http_error_count - api_error_count AS malformed_count",
            "1 - ok_count / fetch_count AS failure_ratio",
        )

    def write(self, batch_df: DataFrame) -> None:
        self._hours.upsert(batch_df)

    def result(self) -> DataFrame:
        return self._hours.read()


def _reduce_duplicate_skew(pages: DataFrame, num_partitions: int) -> DataFrame:
    """Deduplicate within each salt bucket, for batches where one page's duplicates would overload a task."""
    salted_key = ["page_id", "lane"]
    salted = pages.withColumn(
        "lane", F.spark_partition_id() % _DEDUP_SALT_BUCKETS
    ).repartition(num_partitions, *salted_key)
    return get_latest_per_key(salted, salted_key, "fetched_at").drop("lane")


def _add_partition_columns(pages: DataFrame) -> DataFrame:
    return pages.withColumns(
        {
            "destination": F.expr("if(status = 'ok', 'raw', 'quarantine')"),
            "load_date": utc_date("fetched_at"),
        }
    )
