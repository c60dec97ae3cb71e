"""Streaming queries over the tables in ``data_dir``. Reusing an ``output_dir`` resumes from its checkpoint.

By default, a query processes all available data and stops. If ``every`` is set to a trigger interval,
such as '1 minute', it polls for new files until stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from yearbook.plans.parallel import spread
from yearbook.sources.reports import resolve_output_dir
from yearbook.sources.tables import Tables
from yearbook.streaming.observations import LatestSnapshot, ObservationUpsert
from yearbook.streaming.pages import FetchHealth, PageLanding, RequestCompletion

# Maximum files per micro-batch, so little work is lost if a query is interrupted while processing a backlog.
FILES_PER_BATCH = 10_000


def stream_land_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append valid pages to the raw store and invalid pages to quarantine, each exactly once."""
    job = PageLanding(spark, f"{resolve_output_dir(spark, output_dir)}/landed_pages")
    landed_pages = job.run(
        Tables(spark, data_dir).stream("api_pages", FILES_PER_BATCH), every
    )
    output_columns = [
        "page_id",
        "run_id",
        "endpoint",
        "status",
        "destination",
        "load_date",
    ]
    return landed_pages.selectExpr(
        *output_columns, "bigint(octet_length(body)) AS body_bytes"
    )


def stream_request_completion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track paginated requests as pages arrive out of order, and report which runs are ready for ingestion."""
    job = RequestCompletion(
        spark, f"{resolve_output_dir(spark, output_dir)}/request_completion"
    )
    return job.run(_read_page_stream(spark, data_dir), every)


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor each source's failed and malformed responses in hourly windows."""
    job = FetchHealth(spark, f"{resolve_output_dir(spark, output_dir)}/fetch_health")
    return job.run(_read_page_stream(spark, data_dir), every)


def stream_observation_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the most recently fetched value of each observation into a provisional table."""
    job = ObservationUpsert(
        spark, f"{resolve_output_dir(spark, output_dir)}/provisional_values"
    )
    return job.run(_read_page_stream(spark, data_dir), every)


def stream_latest_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain every run's latest values and completeness counts while its facts are still being loaded."""
    job = LatestSnapshot(
        spark, f"{resolve_output_dir(spark, output_dir)}/latest_snapshot"
    )
    return job.run(
        Tables(spark, data_dir).stream("fact_observation", FILES_PER_BATCH), every
    )


def _read_page_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return spread(
        tables.stream("api_pages", FILES_PER_BATCH), sized_like=tables["api_pages"]
    )
