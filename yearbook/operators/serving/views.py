"""Warehouse views over a single run. Facts are aggregated before dimension labels are joined.

When reading from the warehouse, no view shuffles facts: the two series-level views read the precomputed
summary, and all views use a bucketed join to the country dimension.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.panel import INDICATOR_KEY, OBSERVATION, SERIES
from yearbook.plans.joins import lookup
from yearbook.sources.star import Run

# Maps each indicator label's column name in the views to its name in the dimension table.
INDICATOR_LABELS = {
    "indicator_alias": "alias",
    "indicator_name": "indicator_name",
    "indicator_name_ru": "name_ru",
    "indicator_category": "category",
    "unit": "unit",
    "display_unit": "display_unit",
}
COUNTRY_LABELS = [
    "country_name",
    "region_name",
    "income_level_name",
    "longitude",
    "latitude",
]

QUALITY_COLUMNS = [
    "row_count",
    "non_null_count",
    "null_count",
    "expected_years",
    "coverage_ratio",
    "first_available_year",
    "latest_available_year",
]


def with_indicator_labels(df: DataFrame, run: Run) -> DataFrame:
    """Add indicator labels, which are null for indicators missing from the run's dimension table."""
    label_exprs = [
        f"{source_col} AS {alias}" for alias, source_col in INDICATOR_LABELS.items()
    ]
    return lookup(
        df, run.indicators.selectExpr(*INDICATOR_KEY, *label_exprs), INDICATOR_KEY
    )


def with_country_labels(df: DataFrame, run: Run) -> DataFrame:
    """Add country labels, which are null for countries missing from the run's dimension table."""
    return lookup(
        df, run.countries.select("country_code", *COUNTRY_LABELS), ["country_code"]
    )


def with_labels(df: DataFrame, run: Run) -> DataFrame:
    """Add indicator and country labels."""
    return with_country_labels(with_indicator_labels(df, run), run)


def with_bucketed_labels(df: DataFrame, run: Run) -> DataFrame:
    """Like `with_labels`, but preserve bucketing. For the run's own facts or series, which have no country skew."""
    countries = run.countries.select("country_code", *COUNTRY_LABELS)
    return with_indicator_labels(df, run).join(countries, "country_code", "left")


def coverage_columns(period: range) -> dict[str, Column]:
    """Return a series' completeness metrics for the period, based on ``row_count`` and ``non_null_count``."""
    return {
        "null_count": F.expr("row_count - non_null_count"),
        "expected_years": F.lit(len(period)),
        "coverage_ratio": F.expr(
            f"bround(try_divide(non_null_count, {len(period)}), 4)"
        ),
    }


def build_indicator_timeseries(run: Run) -> DataFrame:
    """Return all facts with their labels. Only the alias falls back to the value in the fact table."""
    metadata_cols = ["dimension_count", "is_missing", "loaded_at"]
    facts = run.facts.selectExpr(
        "run_id", *OBSERVATION, "value", *metadata_cols, "indicator_alias AS own_alias"
    )
    labelled = with_bucketed_labels(facts, run).withColumn(
        "indicator_alias", F.coalesce("indicator_alias", "own_alias")
    )
    return labelled.select(
        "run_id",
        *OBSERVATION,
        "value",
        *INDICATOR_LABELS,
        *COUNTRY_LABELS,
        *metadata_cols,
    )


def build_country_year(run: Run) -> DataFrame:
    """Return the time series with the country columns first. The grain is still one row per fact."""
    return build_indicator_timeseries(run).select(
        "run_id",
        "country_code",
        *COUNTRY_LABELS,
        "year",
        *INDICATOR_KEY,
        *INDICATOR_LABELS,
        "value",
        "dimensions_json",
        "is_missing",
    )


def build_country_snapshot(run: Run) -> DataFrame:
    """Return the latest non-null value and its year for each series. Both are null if the series has no values."""
    return with_bucketed_labels(run.summary("observation_year", "value"), run).select(
        run.id_column(),
        *SERIES,
        "observation_year",
        "value",
        *INDICATOR_LABELS,
        *COUNTRY_LABELS,
    )


def data_quality(run: Run) -> DataFrame:
    """Return completeness metrics for each series, measured over the run's full period."""
    summary = run.summary(
        "row_count", "non_null_count", "first_available_year", "observation_year"
    )
    series_stats = summary.withColumnRenamed(
        "observation_year", "latest_available_year"
    )
    label_cols = [
        "indicator_alias",
        "indicator_name",
        "indicator_category",
        "country_name",
    ]
    coverage = with_bucketed_labels(
        series_stats.withColumns(coverage_columns(run.period())), run
    )
    return coverage.select(run.id_column(), *SERIES, *label_cols, *QUALITY_COLUMNS)


def register_views(run: Run) -> None:
    """Register the run's four views as temporary views in the current session."""
    build_indicator_timeseries(run).createOrReplaceTempView("mart_indicator_timeseries")
    build_country_year(run).createOrReplaceTempView("mart_country_year")
    build_country_snapshot(run).createOrReplaceTempView("mart_country_snapshot")
    data_quality(run).createOrReplaceTempView("mart_data_quality")
