"""Time series, coverage and data quality results for a batch of requested series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.rules import first_matching_rule
from yearbook.functions.text import trim_to_null
from yearbook.functions.years import year_range
from yearbook.operators.requests.batch import (
    SERIES_ORDER,
    VALUE_YEARS,
    filter_to_period,
)
from yearbook.operators.requests.validation import MAX_ROWS
from yearbook.operators.serving.views import (
    INDICATOR_LABELS,
    QUALITY_COLUMNS,
    coverage_columns,
    with_labels,
)
from yearbook.panel import SERIES
from yearbook.sources.star import Run

# Fact columns included in each time series point in addition to year and value.
POINT_DETAILS = ("is_missing", "indicator_alias")


def build_timeseries(
    requested_series: DataFrame, run: Run, max_rows: int = MAX_ROWS
) -> DataFrame:
    """Return the requested facts with labels, numbered per request. Requests over ``max_rows`` return no rows."""
    request_window = Window.partitionBy("request_id")
    series_with_counts = with_labels(
        filter_to_period(requested_series), run
    ).withColumns(
        {
            "total_rows": F.sum(F.size("points")).over(request_window),
            "rows_before": F.sum(F.size("points")).over(
                request_window.orderBy(*SERIES_ORDER)
            )
            - F.size("points"),
            "region_name": trim_to_null("region_name"),
            "income_level_name": trim_to_null("income_level_name"),
        }
    )
    points = series_with_counts.filter(F.col("total_rows") <= max_rows).select(
        "*", F.posexplode("points").alias("index", "point")
    )
    return points.withColumn(
        "indicator_alias", F.coalesce("indicator_alias", "point.indicator_alias")
    ).select(
        "request_id",
        F.expr("int(rows_before + index + 1) AS position"),
        run.id_column(),
        *SERIES,
        "point.year",
        "point.value",
        "point.is_missing",
        *INDICATOR_LABELS,
        "country_name",
        "region_name",
        "income_level_name",
    )


def build_size_notices(
    requested_series: DataFrame, max_rows: int = MAX_ROWS
) -> DataFrame:
    """Return a notice for each request that `build_timeseries` omits because it is empty or exceeds ``max_rows``."""
    row_counts = (
        filter_to_period(requested_series)
        .groupBy("request_id")
        .agg(F.sum(F.size("points")).alias("row_count"))
    )
    notice = first_matching_rule(
        no_data="row_count = 0", result_limit_exceeded=f"row_count > {max_rows}"
    )
    return row_counts.withColumn("notice", notice).filter("notice IS NOT NULL")


def compute_series_coverage(requested_series: DataFrame) -> DataFrame:
    """Compute each series' coverage and missing years within the requested period."""
    output_columns = [
        "expected_years",
        "row_count",
        "non_null_count",
        "coverage_ratio",
        "missing_years",
    ]
    return with_coverage(filter_to_period(requested_series)).select(
        "request_id", *SERIES, *output_columns
    )


def with_coverage(requested_series: DataFrame) -> DataFrame:
    """Add coverage columns for the requested period. A null bound defaults to the series' first or last year."""
    expected_years = year_range(
        "coalesce(start_year, array_min(points.year))",
        "coalesce(end_year, array_max(points.year))",
    )
    return requested_series.withColumns(
        {"expected": expected_years, "present": F.expr(VALUE_YEARS)}
    ).selectExpr(
        "*",
        "size(expected) AS expected_years",
        "size(points) AS row_count",
        "size(present) AS non_null_count",
        "coalesce(try_divide(size(present), size(expected)), 0) AS coverage_ratio",
        "array_except(expected, present) AS missing_years",
    )


def data_quality(requested_series: DataFrame, period: range) -> DataFrame:
    """Compute each series' completeness over the run's full ``period``. Quality columns are null for missing series."""
    series_stats = requested_series.withColumn(
        "present", F.expr(VALUE_YEARS)
    ).selectExpr(
        "request_id",
        *SERIES,
        "size(points) > 0 AS is_present",
        "bigint(size(points)) AS row_count",
        "bigint(size(present)) AS non_null_count",
        "array_min(present) AS first_available_year",
        "array_max(present) AS latest_available_year",
    )
    return series_stats.withColumns(coverage_columns(period)).selectExpr(
        "request_id",
        *SERIES,
        "is_present",
        *[f"if(is_present, {name}, NULL) AS {name}" for name in QUALITY_COLUMNS],
        "int(count_if(NOT is_present) OVER (PARTITION BY request_id)) AS absent_series",
        "int(count_if(is_present AND coverage_ratio < 1) OVER (PARTITION BY request_id)) AS incomplete_series",
    )
