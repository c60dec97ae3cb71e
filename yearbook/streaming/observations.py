"""Streaming jobs that maintain the latest observation values from incoming pages and facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.rules import first_matching_rule
from yearbook.operators.ingest.observations import normalize_observations
from yearbook.operators.ingest.pages import DATA_ENDPOINTS, page_records, parse_pages
from yearbook.panel import OBSERVATION, SERIES
from yearbook.plans.parallel import run_concurrently
from yearbook.plans.scratch import materialize, release_tables
from yearbook.sources.schemas import columns
from yearbook.sources.series import latest_value_aggs
from yearbook.streaming.sinks import StreamJob, UpsertTable

_FETCHED_VALUE_SCHEMA = """
    source_id BIGINT, indicator_code STRING, dimensions_json STRING, country_code STRING, year INT, value DOUBLE,
    run_id STRING, page_id BIGINT, fetched_at TIMESTAMP, record_no INT
"""


class ObservationUpsert(StreamJob):
    """Upserts the most recently fetched value of each observation and quarantines records with an incomplete key."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        record_key = ["page_id", "record_no"]
        order_by = ["fetched_at", *record_key]
        self._values = UpsertTable(
            spark, f"{root}/values", _FETCHED_VALUE_SCHEMA, OBSERVATION, order_by
        )
        self._rejected = UpsertTable(
            spark,
            f"{root}/quarantine",
            f"{_FETCHED_VALUE_SCHEMA}, fault STRING",
            record_key,
            order_by,
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        pages = parse_pages(stream_df.filter(F.col("endpoint").isin(DATA_ENDPOINTS)))
        records = page_records(
            pages.select(
                "page_id", "run_id", "endpoint", "source_id", "fetched_at", "records"
            )
        )
        rejection_reason = first_matching_rule(
            no_indicator="indicator_code = ''",
            no_country="country_code = ''",
            no_year="year IS NULL",
        )
        return normalize_observations(records).select(
            *columns(_FETCHED_VALUE_SCHEMA), rejection_reason.alias("fault")
        )

    def write(self, batch_df: DataFrame) -> None:
        # Materialize eagerly: with a lazy cache, both concurrent upserts would parse the pages to populate it.
        batch_df = materialize(batch_df, "fetched-values")
        try:
            run_concurrently(
                self.spark,
                lambda: self._values.upsert(
                    batch_df.filter("fault IS NULL").drop("fault")
                ),
                lambda: self._rejected.upsert(batch_df.filter("fault IS NOT NULL")),
            )
        finally:
            release_tables(batch_df)

    def result(self) -> DataFrame:
        return self._values.read().drop("record_no")

    def quarantine(self) -> DataFrame:
        """Return the deduplicated rejected records with their rejection reason (``fault``) and position in the page."""
        return self._rejected.read()


class LatestSnapshot(StreamJob):
    """Maintains each run's latest value and completeness counts per series. State is one row per series."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = """
            run_id STRING, source_id BIGINT, indicator_code STRING, dimensions_json STRING, country_code STRING,
            observation_year INT, value DOUBLE, first_available_year INT, row_count BIGINT, non_null_count BIGINT
        """
        self._series = UpsertTable(spark, f"{root}/series", schema, ["run_id", *SERIES])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy("run_id", *SERIES).agg(
            *latest_value_aggs(),
            F.expr("min(if(value IS NULL, NULL, year)) AS first_available_year"),
            F.count("*").alias("row_count"),
            F.count("value").alias("non_null_count"),
        )

    def write(self, batch_df: DataFrame) -> None:
        self._series.upsert(batch_df)

    def result(self) -> DataFrame:
        return self._series.read()
