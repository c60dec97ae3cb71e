"""Views, catalogs and searches over the active run of the warehouse in ``data_dir``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from yearbook.operators.serving import catalogs, search, views
from yearbook.sources import schemas
from yearbook.sources.local import create_local_df
from yearbook.sources.tables import Tables


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the active run's countries, indicators, observations, years and sources."""
    tables = Tables(spark, data_dir)
    return catalogs.build_run_summary(tables.active_run(), tables.ledger())


def mart_indicator_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every observation with its country and indicator labels."""
    return views.build_indicator_timeseries(Tables(spark, data_dir).active_run())


def mart_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every observation in long format, country columns first, for maps and country-year dashboards."""
    return views.build_country_year(Tables(spark, data_dir).active_run())


def mart_country_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest available value and its year for each series."""
    return views.build_country_snapshot(Tables(spark, data_dir).active_run())


def mart_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' completeness over the run's full period."""
    return views.data_quality(Tables(spark, data_dir).active_run())


def country_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the countries that can be queried, with their metadata."""
    tables = Tables(spark, data_dir)
    return catalogs.build_country_catalog(tables.active_run(), tables["country_labels"])


def indicator_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the indicators that can be queried, each with its available slices."""
    return catalogs.build_indicator_catalog(Tables(spark, data_dir).active_run())


def search_countries(
    spark: SparkSession,
    data_dir: str,
    query_text: str | None = None,
    region: str | None = None,
    income_level: str | None = None,
    max_results: int | None = None,
) -> DataFrame:
    """Return ranked country matches by code, name or translated label. With no criteria, run all saved searches."""
    criteria = {
        "query_text": query_text,
        "region": region,
        "income_level": income_level,
        "max_results": max_results,
    }
    return search.search_countries(
        country_catalog(spark, data_dir),
        _load_searches(spark, data_dir, "countries", criteria),
    )


def search_indicators(
    spark: SparkSession,
    data_dir: str,
    query_text: str | None = None,
    categories: Sequence[str] | None = None,
    max_results: int | None = None,
) -> DataFrame:
    """Return ranked indicator matches by code, alias or name. With no criteria, run all saved searches."""
    criteria = {
        "query_text": query_text,
        "categories": categories,
        "max_results": max_results,
    }
    return search.search_indicators(
        indicator_catalog(spark, data_dir),
        _load_searches(spark, data_dir, "indicators", criteria),
    )


def _load_searches(
    spark: SparkSession, data_dir: str, kind: str, given: dict
) -> DataFrame:
    if all(value is None for value in given.values()):
        return Tables(spark, data_dir)["saved_searches"]
    fields = {"search_id": 1, "kind": kind, **given}
    row = [fields.get(name) for name in schemas.columns(schemas.SAVED_SEARCHES)]
    return create_local_df(spark, [row], schemas.SAVED_SEARCHES)
