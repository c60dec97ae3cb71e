"""Point-in-time queries over a batch's requested series: snapshots and country comparisons."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from yearbook.functions.statistics import distances_from_centre
from yearbook.operators.requests.batch import SERIES_ORDER, VALUE_YEARS
from yearbook.operators.serving.views import with_labels
from yearbook.panel import SERIES
from yearbook.sources.star import Run


def find_latest_common_year(requested_series: DataFrame) -> DataFrame:
    """For each request, find the latest year in which all its series have a value, and count such years."""
    requests = requested_series.groupBy("request_id").agg(
        F.count("*").cast("int").alias("expected_pairs"),
        _intersect_years(F.collect_list(F.expr(VALUE_YEARS))).alias("years"),
    )
    return requests.selectExpr(
        "request_id",
        "expected_pairs",
        "array_max(years) AS common_year",
        "size(years) AS common_year_count",
    )


def select_snapshot_points(requested_series: DataFrame) -> DataFrame:
    """Add ``observation_year`` and ``value`` to each requested series according to the request's mode.

    ``is_found`` is true if a matching fact exists, even if its value is null.
    """
    common_year = F.array_max(
        _intersect_years(F.collect_list(F.expr(VALUE_YEARS)).over(_request_window()))
    )
    observation_year = (
        F.when(F.col("mode") == "year", F.col("year"))
        .when(F.col("mode") == "common_year", common_year)
        .otherwise(F.array_max(F.expr(VALUE_YEARS)))
    )
    is_found = "if(mode = 'latest_available', size(points) > 0, array_contains(points.year, observation_year) IS TRUE)"
    return requested_series.withColumn(
        "observation_year", observation_year
    ).withColumns(
        {"value": _value_at_year("observation_year"), "is_found": F.expr(is_found)}
    )


def build_snapshots(requested_series: DataFrame, run: Run) -> DataFrame:
    """Return labelled snapshot values for the series that have a matching fact."""
    labelled = with_labels(
        select_snapshot_points(requested_series).filter("is_found"), run
    )
    output_columns = [
        "observation_year",
        "value",
        "indicator_name",
        "unit",
        "display_unit",
        "country_name",
    ]
    return labelled.select(
        "request_id", "mode", run.id_column(), *SERIES, *output_columns
    )


def missing_pairs(requested_series: DataFrame) -> DataFrame:
    """Return the requested series with no snapshot value, numbered within each request."""
    return (
        select_snapshot_points(requested_series)
        .filter("value IS NULL")
        .select(
            "request_id",
            F.row_number()
            .over(_request_window().orderBy(*SERIES_ORDER))
            .alias("position"),
            *SERIES,
            F.concat_ws(":", *SERIES_ORDER).alias("pair"),
            F.count("*").over(_request_window()).cast("int").alias("missing_count"),
        )
    )


def compare_countries(requested_series: DataFrame) -> DataFrame:
    """Rank each request's countries for its year, defaulting to the latest year common to all non-empty series.

    Uses dense ranking. Countries with a null value are excluded from all statistics.
    """
    years_if_present = F.expr(f"if(size(points) > 0, {VALUE_YEARS}, NULL)")
    year = F.coalesce(
        "year",
        F.array_max(
            _intersect_years(F.collect_list(years_if_present).over(_request_window()))
        ),
    )
    country_values = requested_series.withColumn("year", year).withColumn(
        "value", _value_at_year("year")
    )
    rank_window = _request_window().orderBy(
        F.expr("if(descending, -value, value)").asc_nulls_last()
    )
    ranked = country_values.select(
        "*",
        F.when(F.col("value").isNotNull(), F.dense_rank().over(rank_window))
        .cast("long")
        .alias("rank"),
        F.avg("value").over(_request_window()).alias("mean"),
        F.median("value").over(_request_window()).alias("median"),
    )
    return ranked.withColumns(distances_from_centre())


def _request_window() -> WindowSpec:
    return Window.partitionBy("request_id")


def _intersect_years(year_arrays: Column) -> Column:
    """Return the intersection of the year arrays, or null if there are no arrays."""
    null_array = F.lit(None).cast("array<int>")
    return F.aggregate(
        year_arrays,
        null_array,
        lambda acc, years: F.array_intersect(F.coalesce(acc, years), years),
    )


def _value_at_year(year_column: str) -> Column:
    return F.expr(
        f"try_element_at(map_from_arrays(points.year, points.value), {year_column})"
    )
