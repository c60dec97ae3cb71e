"""Queries for each ingestion step, reading from the landing zone in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from yearbook.functions.records import with_fields
from yearbook.operators.ingest import catalogs, observations, pages, scope
from yearbook.operators.ingest.landing import LandingZone
from yearbook.panel import OBSERVATION
from yearbook.plans.scratch import materialize
from yearbook.sources.reports import write_report
from yearbook.sources.tables import Tables

_RECORD_KEY = ["page_id", "record_no", "run_id"]
_OBSERVATION_COLUMNS = [
    "source_id",
    "indicator_code",
    "indicator_name",
    "country_code",
    "country_name",
    "year",
    "value",
]


def audit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed API response and report its status: ``ok`` or the failure reason."""
    return pages.audit_pages(Tables(spark, data_dir)["api_pages"])


def audit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every paginated request was fetched completely and that its page count never changed."""
    return pages.audit_requests(_slots(spark, data_dir))


def page_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the missing page ranges and write them to the ``page_gaps`` report."""
    return write_report(
        pages.page_gaps(_slots(spark, data_dir)), output_dir, "page_gaps"
    )


def read_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the accepted pages of every endpoint into one row per record, as JSON text."""
    records = pages.page_records(
        pages.best_large_pages(Tables(spark, data_dir)["api_pages"])
    )
    return with_fields(records, "raw", "record", "id: string").selectExpr(
        *_RECORD_KEY,
        "request_id",
        "requested_page",
        "endpoint",
        "source_id",
        "raw.id record_id",
        "record_text record"
    )


def source_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each source's dimensions and classify the source as classic, multidimensional or unusable."""
    return _read_landing_zone(spark, data_dir).concepts()


def source_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available members for each source and dimension."""
    return catalogs.source_members(
        _read_landing_zone(spark, data_dir).records("variables")
    )


def resolve_indicator_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's aliases and codes to source-qualified indicators through the registry."""
    return _read_landing_zone(spark, data_dir).selectors


def plan_dimension_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the members to ingest per run and extra dimension, applying defaults and rejecting unknown members."""
    return (
        _read_landing_zone(spark, data_dir, "concepts", "variables")
        .materialized()
        .slices()
    )


def unavailable_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requested countries and indicators missing from the provider's catalogs, and excluded aggregates."""
    return _read_landing_zone(spark, data_dir).unavailable()


def normalize_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw country records into typed rows, flagging aggregates without dropping them."""
    return catalogs.normalize_countries(
        _read_landing_zone(spark, data_dir).records("countries")
    )


def normalize_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten raw indicator records, with their source and topics, into typed rows."""
    return catalogs.normalize_indicators(
        _read_landing_zone(spark, data_dir).records("indicators")
    )


def normalize_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse classic observation records into typed long-format rows, keeping missing values null."""
    observations_df = _read_landing_zone(spark, data_dir, "observations").observations()
    return observations_df.select(
        *_RECORD_KEY,
        *_OBSERVATION_COLUMNS,
        "source_unit",
        "observation_status",
        "decimal_scale",
        "is_missing"
    )


def normalize_multidim_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse multidimensional records into long-format rows, storing extra dimensions as canonical JSON."""
    observations_df = _read_landing_zone(spark, data_dir, "series_data").observations()
    return observations_df.select(
        *_RECORD_KEY,
        *_OBSERVATION_COLUMNS,
        "dimensions_json",
        "dimension_count",
        "is_missing"
    )


def filter_run_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each observation as in or out of scope for its run's indicators, countries, years and slices."""
    landing = _read_landing_zone(
        spark, data_dir, "concepts", "variables", *pages.DATA_ENDPOINTS
    ).materialized()
    labeled = scope.filter_run_scope(
        landing.observations(), landing.scopes, landing.selected(), landing.slices()
    )
    return labeled.select(*_RECORD_KEY, *OBSERVATION, "value", "verdict")


def ingest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each requested run's Silver country table, before the quality gate."""
    return _read_landing_zone(spark, data_dir).countries()


def ingest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each requested run's Silver indicator table, enriched from the registry, before the quality gate."""
    return _read_landing_zone(spark, data_dir).indicators()


def _slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        pages.summarize_page_fetches(Tables(spark, data_dir)["api_pages"]), "slots"
    )


def _read_landing_zone(
    spark: SparkSession, data_dir: str, *endpoints: str
) -> LandingZone:
    return LandingZone.read(Tables(spark, data_dir), *endpoints)
