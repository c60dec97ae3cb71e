"""Rollups and sketches. Facts are aggregated once at the finest grain, then merged into coarser levels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.text import null_if_blank
from yearbook.functions.years import values_by_year
from yearbook.panel import COUNTRY_YEAR, METRIC, OBSERVATION, SERIES
from yearbook.plans.sizing import estimate_task_count

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The KLL sketch is exact up to this many values; beyond that, its rank error is at most about 0.3%.
_QUANTILE_SKETCH_SIZE = 1_000
# With 2^14 registers, a HyperLogLog distinct count has a standard error of 0.8%.
_SKETCH_BITS = 14


def dashboard_rollup(
    facts: DataFrame, countries: DataFrame, weights: DataFrame
) -> DataFrame:
    """Summarize every metric and year by region, by income level, by both and overall.

    ``weights`` holds the facts of the metric used to weight the mean. Non-positive weights are ignored.
    """
    group_columns = ["region_name", "income_level_name"]
    num_partitions = estimate_task_count(facts.sparkSession, facts.count())
    facts, countries, weights = (
        df.repartition(num_partitions, "country_code")
        for df in (facts, countries, weights)
    )
    # Collect each country's weights into a map so both joins share a single shuffle of the facts by country.
    weights_by_year = (
        weights.filter("value > 0")
        .groupBy("country_code")
        .agg(values_by_year().alias("weights"))
    )
    country_attributes = countries.select(
        "country_code", *[null_if_blank(name).alias(name) for name in group_columns]
    )
    weighted = (
        facts.select(*OBSERVATION, "value")
        .join(country_attributes, "country_code", "left")
        .join(weights_by_year, "country_code", "left")
        .fillna("Unknown", group_columns)
        .withColumn(
            "weight", F.expr("if(value IS NULL, NULL, try_element_at(weights, year))")
        )
    )
    base_aggregates = weighted.groupBy(*METRIC, "year", *group_columns).agg(
        F.count("*").alias("fact_count"),
        F.count("value").alias("value_count"),
        F.sum("value").alias("total"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.sum("weight").alias("weight"),
        F.expr("sum(value * weight) AS weighted_total"),
    )
    grouping_sets = [
        [*METRIC, "year", *subset]
        for subset in (group_columns, group_columns[:1], group_columns[1:], [])
    ]
    rolled_up = base_aggregates.groupingSets(
        grouping_sets, *METRIC, "year", *group_columns
    ).agg(
        _grouping_level("region_income", "region", "income", "all"),
        F.sum("fact_count").alias("fact_count"),
        F.sum("value_count").alias("value_count"),
        F.expr("try_divide(sum(total), sum(value_count)) AS mean_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.expr("try_divide(sum(weighted_total), sum(weight)) AS weighted_mean"),
    )
    keys = [*METRIC, "year", "level", *group_columns]
    return rolled_up.select(
        *keys, *[name for name in rolled_up.columns if name not in keys]
    )


def value_quantiles(facts: DataFrame, fan_in: int = 1_000) -> DataFrame:
    """Estimate quantiles across countries per metric and year. The count, minimum and maximum are exact.

    Sketches are built locally per partition and merged in a two-level tree, ``fan_in`` partitions per branch.
    By default, even with a million partitions, no task merges more than a thousand sketches per metric and year.
    Sketches of over a thousand values are randomized, so their estimates may differ between executions.
    """
    partial_sketches = (
        facts.filter("value IS NOT NULL")
        .select(
            *METRIC,
            "year",
            "value",
            F.floor(F.spark_partition_id() / fan_in).alias("branch"),
        )
        .groupBy(*METRIC, "year", "branch")
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.kll_sketch_agg_double("value", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    merged_sketch = F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    summary = partial_sketches.groupBy(*METRIC, "year").agg(
        F.sum("value_count").alias("value_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.kll_sketch_get_quantile_double(
            merged_sketch, F.lit(list(QUANTILES.values()))
        ).alias("quantiles"),
    )
    return summary.withColumns(
        {name: F.col("quantiles")[i] for i, name in enumerate(QUANTILES)}
    ).drop("quantiles")


def run_profile(facts: DataFrame) -> DataFrame:
    """Estimate distinct country, series and country-year counts per run and source, with subtotals and a total."""
    distinct_keys = {
        "country_count": ["country_code"],
        "series_count": SERIES,
        "country_year_count": COUNTRY_YEAR,
    }
    base_aggregates = facts.groupBy("run_id", "source_id").agg(
        F.count("*").alias("row_count"),
        *[
            F.hll_sketch_agg(F.xxhash64(*key), _SKETCH_BITS).alias(name)
            for name, key in distinct_keys.items()
        ],
    )
    profile = base_aggregates.cube("run_id", "source_id").agg(
        _grouping_level("run_source", "run", "source", "all"),
        F.sum("row_count").alias("row_count"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in distinct_keys
        ],
    )
    return profile.select("level", "run_id", "source_id", "row_count", *distinct_keys)


def _grouping_level(
    both: str, first_only: str, second_only: str, neither: str
) -> Column:
    """Label each grouping set according to which of the last two grouping columns it includes."""
    return F.get(
        F.lit([both, first_only, second_only, neither]), F.grouping_id().cast("int")
    ).alias("level")
