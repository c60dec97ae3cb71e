"""Per-series summary statistics, and series lookups with predicate pushdown."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.years import collect_years, union_years
from yearbook.panel import FIRST_YEAR, LAST_YEAR, SERIES

SUMMARY_SCHEMA = """
    run_id STRING, source_id BIGINT, indicator_code STRING, dimensions_json STRING, country_code STRING,
    row_count BIGINT, non_null_count BIGINT, first_year INT, last_year INT, indicator_alias STRING,
    loaded_at TIMESTAMP, first_available_year INT, observation_year INT, value DOUBLE, is_dated BOOLEAN,
    years ARRAY<BIGINT>
"""
# Spark SQL expressions for the measures that also apply to a single fact. They roll up with sum, min or max.
SINGLE_FACT_MEASURES = {
    "row_count": "1L",
    "non_null_count": "bigint(value IS NOT NULL)",
    "first_year": "year",
    "last_year": "year",
    "indicator_alias": "indicator_alias",
    "loaded_at": "loaded_at",
}

SERIES_HASH = "series_hash"
# Above this many series, checking the pushed-down IN list against each row group likely costs more than it saves.
MAX_PUSHED_SERIES = 2000


def summarize_series(
    facts: DataFrame, key: Sequence[str], measures: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate facts by series (or any other ``key``) into the given `SUMMARY_SCHEMA` measures, all by default.

    ``first_year`` and ``last_year`` span all facts in the group, and ``years`` is the set of their years.
    ``first_available_year`` and ``observation_year`` span the non-null values, and ``value`` is the latest of these.
    ``indicator_alias`` is the minimum alias, and ``is_dated`` is true if every fact has a year in the supported range.
    """
    latest_year, latest_value = latest_value_aggs()
    aggregates = {
        "row_count": F.count("*"),
        "non_null_count": F.count("value"),
        "first_year": F.min("year"),
        "last_year": F.max("year"),
        "indicator_alias": F.min("indicator_alias"),
        "loaded_at": F.max("loaded_at"),
        "first_available_year": F.expr("min(if(value IS NULL, NULL, year))"),
        "observation_year": latest_year,
        "value": latest_value,
        "is_dated": F.expr(
            f"count_if(year BETWEEN {FIRST_YEAR} AND {LAST_YEAR}) = count(*)"
        ),
        "years": collect_years(),
    }
    measures = measures or list(aggregates)
    if "indicator_alias" not in measures:
        return facts.groupBy(*key).agg(
            *[aggregates[name].alias(name) for name in measures]
        )
    # min() on a string forces a sort aggregate over all facts. Grouping by the alias first allows a hash aggregate.
    partial_aggs = [
        aggregate.alias(name)
        for name, aggregate in aggregates.items()
        if name != "indicator_alias"
    ]
    final_aggs = {
        **{
            name: F.coalesce(F.sum(name), F.lit(0))
            for name in ("row_count", "non_null_count")
        },
        **{
            name: F.min(name)
            for name in ("first_year", "indicator_alias", "first_available_year")
        },
        **{
            name: F.max(name) for name in ("last_year", "loaded_at", "observation_year")
        },
        "value": F.max_by("value", "observation_year"),
        "is_dated": F.expr("count_if(NOT is_dated) = 0"),
        "years": union_years("years"),
    }
    by_alias_df = facts.groupBy(*key, "indicator_alias").agg(*partial_aggs)
    return by_alias_df.groupBy(*key).agg(
        *[final_aggs[name].alias(name) for name in measures]
    )


def latest_value_aggs() -> list[Column]:
    """Return aggregates for the year and value of a series' latest non-null observation."""
    return [
        F.expr("max(if(value IS NULL, NULL, year)) AS observation_year"),
        F.expr("max_by(value, if(value IS NULL, NULL, year)) AS value"),
    ]


def series_hash() -> Column:
    """Hash the four series key columns into one, since a Bloom filter covers only a single column."""
    return F.xxhash64(*SERIES).alias(SERIES_HASH)


def filter_by_series(facts: DataFrame, series_df: DataFrame) -> DataFrame:
    """Filter facts to the series in ``series_df``, which may contain duplicates and may be evaluated twice.

    A semi join determines the result. For a small number of series, the keys are also pushed down to the scan, which
    then prunes buckets by country, key ranges by indicator, and row groups by Bloom filter.
    """
    series_df = series_df.select(*SERIES).distinct()
    keys = (
        series_df.select("country_code", "indicator_code", series_hash())
        .limit(MAX_PUSHED_SERIES + 1)
        .toArrow()
    )
    if keys.num_rows <= MAX_PUSHED_SERIES:
        for name in filter(facts.columns.__contains__, keys.column_names):
            facts = facts.filter(F.col(name).isin(keys[name].unique().to_pylist()))
    output_cols = [name for name in facts.columns if name != SERIES_HASH]
    return facts.join(series_df, SERIES, "left_semi").select(*output_cols)
