"""Trend statistics for yearly time series. Null values and absent years are both treated as gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.rules import all_matching_rules
from yearbook.functions.text import is_blank
from yearbook.panel import COUNTRY_YEAR, METRIC, OBSERVATION, SERIES
from yearbook.plans.bounds import materialize_lookup
from yearbook.plans.joins import lookup
from yearbook.plans.ranking import get_max_group_size, compute_group_medians
from yearbook.plans.scratch import materialize

TREND_COLUMNS = """
    start_year end_year start_value end_value observation_count missing_count absolute_change percent_change
    cagr_percent average_annual_change linear_slope_per_year volatility_percent warnings
""".split()

# The modified z-score of Iglewicz and Hoaglin: its scale factor and their suggested threshold.
_MAD_FACTOR = 0.6745
OUTLIER_SCORE = 3.5


def annualized_changes(facts: DataFrame) -> DataFrame:
    """Compute the annualized percentage change between consecutive values of each series, spanning gaps.

    Rows are dropped where the change is undefined: the previous value isn't positive or the current one is negative.
    """
    changes = _with_annualized_changes(
        facts.select(*OBSERVATION, "value").filter("value IS NOT NULL"), SERIES
    )
    return changes.filter("previous_value > 0 AND value >= 0")


def describe_trends(
    points: DataFrame, key_columns: Sequence[str] = SERIES, *extra_aggs: Column
) -> DataFrame:
    """Aggregate (year, value) points into one row of `TREND_COLUMNS` per key, in a single shuffle.

    ``extra_aggs`` are additional aggregate expressions over the points.
    """
    observed_year_sql = "if(value IS NULL, NULL, year)"
    summary = (
        _with_annualized_changes(
            points.select(*key_columns, "year", "value"), key_columns
        )
        .groupBy(*key_columns)
        .agg(
            F.expr(f"min({observed_year_sql}) AS start_year"),
            F.expr(f"max({observed_year_sql}) AS end_year"),
            F.expr(f"min_by(value, {observed_year_sql}) AS start_value"),
            F.expr(f"max_by(value, {observed_year_sql}) AS end_value"),
            F.expr("int(count(value)) AS observation_count"),
            F.expr("int(count(year)) AS fact_count"),
            F.expr("regr_slope(value, year) AS linear_slope_per_year"),
            F.expr(
                "if(count(change_percent) > 1, stddev_pop(change_percent), NULL) AS volatility_percent"
            ),
            *extra_aggs,
        )
    )
    span_sql = "nullif(end_year - start_year, 0)"
    change_sql = "if(observation_count > 1, end_value - start_value, NULL)"
    trends = summary.selectExpr(
        "*",
        "coalesce(end_year - start_year + 1 - observation_count, fact_count) AS missing_count",
        f"{change_sql} AS absolute_change",
        f"try_divide(100 * {change_sql}, abs(start_value)) AS percent_change",
        f"{_cagr_sql('start_value', 'end_value', span_sql)} AS cagr_percent",
        f"{change_sql} / {span_sql} AS average_annual_change",
    )
    warnings = all_matching_rules(
        too_few_points="observation_count < 2 AND fact_count > 0",
        zero_start="observation_count > 1 AND start_value = 0",
        cagr_undefined="observation_count > 1 AND cagr_percent IS NULL",
        missing_years="observation_count > 1 AND missing_count > 0",
    )
    return trends.withColumn("warnings", warnings).drop("fact_count")


def growth_leaders(
    facts: DataFrame, countries: DataFrame, top_n: int = 10, min_observations: int = 10
) -> DataFrame:
    """Return the top N countries by CAGR per metric and region. Each partition is limited before the shuffle."""
    series_endpoints = (
        facts.filter("value IS NOT NULL")
        .groupBy(*SERIES)
        .agg(
            F.min("year").alias("start_year"),
            F.max("year").alias("end_year"),
            F.min_by("value", "year").alias("start_value"),
            F.max_by("value", "year").alias("end_value"),
            F.count("*").alias("observation_count"),
        )
    )
    cagr = F.expr(
        _cagr_sql("start_value", "end_value", "nullif(end_year - start_year, 0)")
    )
    candidates = series_endpoints.withColumn("cagr_percent", cagr).filter(
        f"cagr_percent IS NOT NULL AND observation_count >= {min_observations}"
    )
    country_regions = countries.filter(~is_blank("region_name")).select(
        "country_code", "country_name", "region_name"
    )
    region_window = Window.partitionBy(*METRIC, "region_name")
    rank_window = region_window.orderBy(
        F.round("cagr_percent", 6).desc(), "country_code"
    )
    ranked = candidates.join(country_regions, "country_code").withColumn(
        "position", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("position") <= top_n).select(
        *METRIC,
        "region_name",
        "position",
        "country_code",
        "country_name",
        "start_year",
        "end_year",
        "cagr_percent",
    )


def change_outliers(
    facts: DataFrame, threshold: float = OUTLIER_SCORE, min_changes: int = 20
) -> DataFrame:
    """Return the annualized changes whose absolute modified z-score within their metric exceeds ``threshold``.

    Metrics with too few changes or a near-zero median absolute deviation (MAD) have no outliers.
    """
    changes = materialize(
        annualized_changes(facts).drop("previous_year", "previous_value"), "changes"
    )
    max_group_size = get_max_group_size(changes, METRIC)
    medians = compute_group_medians(
        changes, METRIC, "change_percent", COUNTRY_YEAR, max_group_size
    )
    medians = medians.filter(F.col("group_size") >= min_changes)
    with_median = lookup(
        changes,
        materialize_lookup(
            medians.selectExpr(*METRIC, "median AS median_change"), "medians"
        ),
        METRIC,
        "inner",
    )
    deviations = with_median.withColumn(
        "deviation", F.expr("abs(change_percent - median_change)")
    )
    mads = compute_group_medians(
        deviations, METRIC, "deviation", COUNTRY_YEAR, max_group_size
    ).filter("median >= 1e-9")
    with_mad = lookup(
        with_median,
        materialize_lookup(mads.selectExpr(*METRIC, "median AS mad"), "deviations"),
        METRIC,
        "inner",
    )
    score = F.expr(
        f"try_divide({_MAD_FACTOR}D * (change_percent - median_change), mad)"
    )
    return with_mad.withColumn("score", score).filter(F.abs("score") > threshold)


def _with_annualized_changes(
    points: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add the previous year and value and the annualized change. Nulls sort last, so they never precede a value."""
    year_window = Window.partitionBy(*key_columns).orderBy(F.isnull("value"), "year")
    lagged = points.withColumns(
        {
            f"previous_{name}": F.lag(name).over(year_window)
            for name in ("year", "value")
        }
    )
    return lagged.withColumn(
        "change_percent",
        F.expr(_cagr_sql("previous_value", "value", "(year - previous_year)")),
    )


def _cagr_sql(start: str, end: str, years: str) -> str:
    """Build Spark SQL for the compound annual growth rate (CAGR) in percent, or null where it is undefined."""
    return f"if({start} > 0 AND {end} >= 0, 100 * (pow({end} / {start}, 1D / {years}) - 1), NULL)"
