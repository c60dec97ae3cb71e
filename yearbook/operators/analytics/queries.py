"""Analytics queries over the warehouse in ``data_dir``. Queries use the active run unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.operators import registry
from yearbook.operators.analytics import (
    comparisons,
    effects,
    gaps,
    revisions,
    summaries,
    target_links,
    trends,
)
from yearbook.panel import SERIES
from yearbook.sources.star import newest_runs
from yearbook.sources.tables import Tables


def series_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend statistics for each series: change, compound growth, slope and volatility."""
    run = Tables(spark, data_dir).active_run()
    return trends.describe_trends(run.facts).select(
        run.id_column(), *SERIES, *trends.TREND_COLUMNS
    )


def annualized_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annualized percentage change between consecutive values of each series, including across gaps."""
    return trends.annualized_changes(_read_active_facts(spark, data_dir))


def growth_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten fastest-growing countries for each metric and region."""
    run = Tables(spark, data_dir).active_run()
    return trends.growth_leaders(run.facts, run.countries)


def change_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers in each metric's annualized changes, such as those caused by unit errors."""
    return trends.change_outliers(_read_active_facts(spark, data_dir))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing year ranges in each series, distinguishing late starts, inner gaps and stale series."""
    run = Tables(spark, data_dir).active_run()
    return gaps.coverage_gaps(run.facts, run.period())


def interpolate_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the inner gaps of each series by linear interpolation and flag the imputed values."""
    return gaps.interpolate_missing_values(_read_active_facts(spark, data_dir))


def compare_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries per metric and year and compute their differences from the mean and median."""
    return comparisons.compare_countries(_read_active_facts(spark, data_dir))


def peer_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each country's latest values against its region and income level in the same year."""
    run = Tables(spark, data_dir).active_run()
    return comparisons.peer_benchmark(run.facts, run.countries)


def group_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the members of every custom country group on every metric at the group's latest common year."""
    return comparisons.group_rankings(
        _read_active_facts(spark, data_dir), Tables(spark, data_dir)["country_groups"]
    )


def dashboard_rollup(
    spark: SparkSession, data_dir: str, weight_alias: str = "residents"
) -> DataFrame:
    """Summarize every metric and year by region, income level, both and overall, with a population-weighted mean."""
    tables = Tables(spark, data_dir)
    run = tables.active_run()
    weight_entries = registry.collect_entries(
        tables["indicator_registry"], F.col("alias") == weight_alias
    )
    weights = run.facts.filter(
        weight_entries[0].picks_fact() if weight_entries else F.lit(False)
    )
    return summaries.dashboard_rollup(run.facts, run.countries, weights)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles across countries per metric and year, for map scales and distribution bands."""
    return summaries.value_quantiles(_read_active_facts(spark, data_dir))


def approx_run_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every stored run and source with approximate distinct counts, regardless of ledger status."""
    return summaries.run_profile(Tables(spark, data_dir).star().facts)


def run_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the active run against the previous loaded run. The result is empty if there is no previous run."""
    tables = Tables(spark, data_dir)
    latest_run_ids = [row.run_id for row in newest_runs(tables.ledger(), 2).collect()]
    new_id, old_id = latest_run_ids if len(latest_run_ids) == 2 else (None, None)
    star = tables.star()
    return revisions.run_revisions(star.run(old_id), star.run(new_id))


def value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each observation's value across all loaded runs."""
    tables = Tables(spark, data_dir)
    return revisions.value_history(tables.star().facts, tables.ledger())


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the target to every other metric on country and year, for scatter plots and checking correlations."""
    return target_links.target_pairs(
        _read_active_facts(spark, data_dir), _read_target_indicator(spark, data_dir)
    )


def correlation_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact pooled Spearman correlation between the target and every other metric."""
    return target_links.spearman_with_target(
        _read_active_facts(spark, data_dir), _read_target_indicator(spark, data_dir)
    )


def target_correlation_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's correlation with the target by year."""
    return target_links.correlation_by_year(correlation_pairs(spark, data_dir))


def target_correlation_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's correlation with the target by region, income level and custom group."""
    tables = Tables(spark, data_dir)
    run = tables.active_run()
    pairs = target_links.target_pairs(
        target_links.repartition_by_country(run.facts),
        _read_target_indicator(spark, data_dir),
    )
    return target_links.correlation_by_group(
        pairs, run.countries, tables["country_groups"]
    )


def within_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the target with each metric after removing country and year effects."""
    return effects.within_correlation(correlation_pairs(spark, data_dir))


def two_way_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit country and year fixed effects per metric and return the fitted values and residuals."""
    return effects.two_way_effects(_read_active_facts(spark, data_dir))


def _read_active_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).active_run().facts


def _read_target_indicator(
    spark: SparkSession, data_dir: str
) -> registry.RegistryEntry:
    return registry.get_study_indicators(Tables(spark, data_dir)["indicator_registry"])[
        0
    ]
