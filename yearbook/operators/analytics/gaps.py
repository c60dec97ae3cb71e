"""Gap detection and linear interpolation for missing years in a series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.rules import first_matching_rule
from yearbook.panel import OBSERVATION, SERIES


def coverage_gaps(facts: DataFrame, period: range) -> DataFrame:
    """Return one row per series and range of consecutive years without a value within ``period``."""
    start_year = period.start
    end_year = period.stop - 1
    series = facts.groupBy(*SERIES).agg(
        F.expr(
            "sort_array(collect_list(if(value IS NULL, NULL, year))) AS value_years"
        ),
        F.expr("collect_list(if(value IS NULL, year, NULL)) AS null_years"),
    )
    # Pair each observed year with the next. Sentinel years just outside the period catch leading and trailing gaps.
    gap_bounds_expr = f"""
        inline(zip_with(
            array_prepend(value_years, {start_year - 1}), array_append(value_years, {end_year + 1}),
            (before, after) -> struct(before + 1 AS first_year, after - 1 AS last_year)
        ))
    """
    gaps = series.selectExpr(*SERIES, "null_years", gap_bounds_expr).filter(
        "first_year <= last_year"
    )
    gap_kind = first_matching_rule(
        whole=f"first_year = {start_year} AND last_year = {end_year}",
        leading=f"first_year = {start_year}",
        trailing=f"last_year = {end_year}",
        otherwise="inner",
    )
    length_expr = "last_year - first_year + 1"
    return gaps.withColumns(
        {
            "year_count": F.expr(length_expr),
            "absent_count": F.expr(
                f"{length_expr} - size(filter(null_years, y -> y >= first_year AND y <= last_year))"
            ),
            "kind": gap_kind,
        }
    ).drop("null_years")


def interpolate_missing_values(facts: DataFrame) -> DataFrame:
    """Return each series from its first to last value, with inner gaps linearly interpolated and flagged as imputed."""
    series_window = Window.partitionBy(*SERIES).orderBy("year")
    segments = (
        facts.filter("value IS NOT NULL")
        .select(
            *SERIES,
            F.col("year").alias("from_year"),
            F.col("value").alias("from_value"),
            F.lead("year").over(series_window).alias("to_year"),
            F.lead("value").over(series_window).alias("to_value"),
        )
        .withColumn(
            "year",
            F.expr("explode(sequence(from_year, coalesce(to_year - 1, from_year)))"),
        )
        .withColumn("is_imputed", F.expr("year > from_year"))
    )
    interpolation_expr = "from_value + (to_value - from_value) * ((year - from_year) / (to_year - from_year))"
    return segments.selectExpr(
        *OBSERVATION,
        f"if(is_imputed, {interpolation_expr}, from_value) AS value",
        "is_imputed",
        "if(is_imputed, from_year, NULL) AS from_year",
        "if(is_imputed, to_year, NULL) AS to_year",
    )
