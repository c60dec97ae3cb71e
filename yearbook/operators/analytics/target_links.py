"""Correlations between the study's target indicator and every other metric."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.statistics import MIN_STUDY_PAIRS, correlation_status, pearson
from yearbook.functions.text import is_blank
from yearbook.functions.years import values_by_year
from yearbook.operators.analytics.comparisons import explode_group_members
from yearbook.operators.registry import RegistryEntry
from yearbook.panel import COUNTRY_YEAR, METRIC, OBSERVATION
from yearbook.plans.bounds import materialize_lookup
from yearbook.plans.joins import union_all
from yearbook.plans.ranking import compute_mean_ranks
from yearbook.plans.scratch import materialize
from yearbook.plans.sizing import estimate_task_count


def target_pairs(facts: DataFrame, target: RegistryEntry) -> DataFrame:
    """Pair each non-target ``value`` with the ``target_value`` for the same country and year, where both exist."""
    joined = _join_target(facts.filter("value IS NOT NULL"), target, "inner")
    return joined.filter("has_target").drop("has_target")


def spearman_with_target(facts: DataFrame, target: RegistryEntry) -> DataFrame:
    """Compute each non-target metric's exact Spearman correlation with the target, pooled over countries and years.

    Both variables are ranked within the metric's own pairs, and ties receive their mean rank.
    """
    joined = materialize(_join_target(facts, target, "left"), "beside-target")
    counts = joined.groupBy(*METRIC).agg(
        F.expr("count(value, target_value) AS sample_size"),
        F.expr("count_if(NOT has_target) AS own_keys"),
    )
    counts = materialize_lookup(counts, "pair-counts")
    max_group_size, row_count = (
        size or 0
        for size in counts.agg(F.max("sample_size"), F.sum("sample_size")).first()
    )

    pairs = joined.filter("value IS NOT NULL AND target_value IS NOT NULL")
    ranked = compute_mean_ranks(
        pairs,
        METRIC,
        ["target_value", "value"],
        COUNTRY_YEAR,
        max_group_size,
        row_count,
    )
    coefficients = ranked.groupBy(*METRIC).agg(
        pearson("target_value", "value").alias("coefficient")
    )

    target_key_count = facts.filter(target.picks_fact()).agg(F.count("*")).scalar()
    status = correlation_status()
    return counts.join(coefficients, METRIC, "left").select(
        *METRIC,
        status.alias("status"),
        F.when(status == "ok", F.col("coefficient")).alias("coefficient"),
        "sample_size",
        (target_key_count + F.col("own_keys") - F.col("sample_size")).alias(
            "dropped_pairs"
        ),
    )


def correlation_by_year(pairs: DataFrame) -> DataFrame:
    """Compute each metric's yearly cross-country correlation with the target, with the previous year's coefficient."""
    yearly = pairs.groupBy(*METRIC, "year").agg(
        F.count("*").alias("sample_size"), _study_coefficient()
    )
    previous_year_window = (
        Window.partitionBy(*METRIC).orderBy("year").rangeBetween(-1, -1)
    )
    return yearly.withColumn(
        "previous_coefficient", F.max("coefficient").over(previous_year_window)
    )


def repartition_by_country(facts: DataFrame) -> DataFrame:
    """Repartition facts by country into tasks of bounded size, for `target_pairs` and per-country aggregation."""
    return facts.repartition(
        estimate_task_count(facts.sparkSession, facts.count()), "country_code"
    )


def correlation_by_group(
    pairs: DataFrame, countries: DataFrame, groups: DataFrame
) -> DataFrame:
    """Compute each metric's pooled correlation with the target per region, income level and custom group."""
    classifications = countries.selectExpr(
        "country_code",
        "stack(2, 'region', region_name, 'income_level', income_level_name) AS (group_kind, group_name)",
    )
    custom_members = explode_group_members(groups).selectExpr(
        "country_code", "'custom' AS group_kind", "group_key AS group_name"
    )
    memberships = union_all(
        classifications.filter(~is_blank("group_name")), custom_members
    )
    return (
        pairs.join(memberships, "country_code")
        .groupBy("group_kind", "group_name", *METRIC)
        .agg(
            F.count("*").alias("sample_size"),
            F.count_distinct("country_code").alias("country_count"),
            _study_coefficient(),
        )
    )


def _join_target(facts: DataFrame, target: RegistryEntry, how: str) -> DataFrame:
    """Join target values onto non-target facts. Using only country as the join key lets later steps reuse the shuffle."""
    is_target = target.picks_fact()
    targets = (
        facts.filter(is_target)
        .groupBy("country_code")
        .agg(values_by_year().alias("targets"))
    )
    non_target_facts = facts.filter(~is_target)
    return non_target_facts.join(targets, "country_code", how).selectExpr(
        *OBSERVATION,
        "try_element_at(targets, year) AS target_value",
        "value",
        "map_contains_key(targets, year) IS TRUE AS has_target",
    )


def _study_coefficient() -> Column:
    return F.when(
        F.count("*") >= MIN_STUDY_PAIRS, pearson("target_value", "value")
    ).alias("coefficient")
