"""Country rankings and benchmarks across all countries, peer groups and custom groups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.statistics import distances_from_centre
from yearbook.functions.text import is_blank
from yearbook.functions.years import collect_years, intersect_years, latest_year
from yearbook.panel import METRIC, OBSERVATION, SERIES
from yearbook.plans.joins import lookup
from yearbook.plans.ranking import get_max_group_size, rank_within_groups

_PEER_GROUP = ["region_name", "income_level_name"]


def explode_group_members(groups: DataFrame) -> DataFrame:
    """Return one row per custom group and member country."""
    return groups.select("group_key", F.explode("countries").alias("country_code"))


def compare_countries(facts: DataFrame) -> DataFrame:
    """Rank values in descending order per metric and year, and add their differences from the mean and median."""
    values = facts.filter("value IS NOT NULL").select(
        *METRIC, "year", "country_code", "value"
    )
    ranked = rank_within_groups(values, [*METRIC, "year"], "value", ["country_code"])
    result = ranked.selectExpr(
        *values.columns, "group_size AS country_count", "rank", "mean", "median"
    )
    return result.withColumns(distances_from_centre())


def peer_benchmark(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Compare each series' latest value with that year's values in the same region and income level.

    To avoid a self-join, the percentile is derived from the rank, and the peer mean from the
    group total excluding the country itself.
    """
    peer_groups = countries.filter(
        ~is_blank("region_name") & ~is_blank("income_level_name")
    )
    peer_groups = peer_groups.select("country_code", *_PEER_GROUP)
    is_latest = F.col("year") == F.max("year").over(Window.partitionBy(*SERIES))
    values = (
        facts.filter("value IS NOT NULL")
        .select(*OBSERVATION, "value")
        .join(peer_groups, "country_code")
    )
    ranked = rank_within_groups(
        values.withColumn("is_latest", is_latest),
        [*METRIC, "year", *_PEER_GROUP],
        "value",
        ["country_code"],
        largest=get_max_group_size(peer_groups, _PEER_GROUP),
    )
    return ranked.filter("is_latest").selectExpr(
        *SERIES,
        *_PEER_GROUP,
        "year",
        "value",
        "group_size - 1 AS peer_count",
        "others_mean AS peer_mean",
        "try_divide(100 * (rows_below + (rows_tied - 1) / 2), group_size - 1) AS percentile",
    )


def group_rankings(facts: DataFrame, groups: DataFrame) -> DataFrame:
    """Rank each group's members per metric, using the latest year in which all reporting members have a value."""
    members = explode_group_members(groups)
    series_years = facts.groupBy(*SERIES).agg(
        collect_years("value IS NOT NULL").alias("years")
    )
    latest_common_years = (
        lookup(members, series_years, ["country_code"], "inner")
        .groupBy("group_key", *METRIC)
        .agg(intersect_years("years").alias("years"))
        .select("group_key", *METRIC, latest_year("years").alias("year"))
    )
    observation_keys = lookup(members, latest_common_years, ["group_key"], "inner")
    values = lookup(
        observation_keys, facts.select(*OBSERVATION, "value"), OBSERVATION, "inner"
    )
    ranked = rank_within_groups(
        values,
        ["group_key", *METRIC],
        "value",
        ["country_code"],
        largest=get_max_group_size(members, ["group_key"]),
    )
    return ranked.selectExpr(
        "group_key",
        *OBSERVATION,
        "value",
        "group_size AS member_count",
        "rank",
        "mean",
        "median",
    )
