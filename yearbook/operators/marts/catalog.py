"""Build a run's metric catalog and assign each slice a stable column name in the wide mart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.slices import build_column_suffix, describe_slices
from yearbook.functions.text import is_full_match, metric_key, slugify, trimmed
from yearbook.operators.marts import guards
from yearbook.panel import INDICATOR_KEY, METRIC
from yearbook.plans.bounds import materialize_lookup
from yearbook.sources import schemas

COLUMN_NAME_PATTERN = "[a-z][a-z0-9_]*"

CATALOG_ORDER = [*INDICATOR_KEY, "dimension_signature"]
CATALOG_SCHEMA = """
    metric_key STRING, dimension_signature STRING, source_id BIGINT, indicator_code STRING, source_name STRING,
    alias STRING, name_ru STRING, category STRING, role STRING, base_column STRING, wide_column STRING
"""


def build_dimension_signatures(facts: DataFrame) -> DataFrame:
    """Return one row per raw ``dimensions_json`` value, with its parse status and, if valid, canonical signature."""
    slice_counts = (
        facts.groupBy("dimensions_json", "run_id")
        .count()
        .groupBy("dimensions_json")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("run_count"))
    )
    return describe_slices(slice_counts).selectExpr(
        "dimensions_json",
        "slice_status AS status",
        "dimension_signature",
        "array_size(members) AS concept_count",
        "row_count",
        "run_count",
    )


def extract_stored_metrics(
    df: DataFrame, indicators: DataFrame, settings: DataFrame
) -> DataFrame:
    """Extract and name the metrics in facts or series, one row per JSON variant of a slice. Raises on invalid slices."""
    metrics = materialize_lookup(
        assign_wide_columns(df.select(*METRIC).distinct(), indicators, settings),
        "metrics",
    )
    guards.raise_on_violations(guards.find_invalid_slices(metrics))
    return metrics


def metric_catalog(metrics: DataFrame) -> DataFrame:
    """Deduplicate the output of `extract_stored_metrics` to one row per canonical metric slice."""
    return metrics.select(*schemas.columns(CATALOG_SCHEMA)).distinct()


def assign_wide_columns(
    metrics: DataFrame,
    indicators: DataFrame,
    settings: DataFrame,
    within: Sequence[str] = (),
) -> DataFrame:
    """Enrich distinct stored metrics with their parsed slice, indicator metadata and ``wide_column`` name.

    JSON variants of the same slice share a column. When different slices collide on ``plain_name``, the first
    in catalog order keeps it and the rest get a hash of their metric key and signature as a suffix. Metrics with
    invalid slice JSON get no column. The ``within`` columns partition the naming by run or settings version;
    if ``indicators`` or ``settings`` lacks one of them, its rows apply to every value of that column.
    """
    settings_keys, indicator_keys = (
        [name for name in within if name in df.columns] for df in (settings, indicators)
    )
    aliases = settings.filter("kind = 'column_alias'").selectExpr(
        *settings_keys, "name metric_key", "content column_alias"
    )
    metadata = indicators.select(
        *indicator_keys,
        *INDICATOR_KEY,
        "source_name",
        "alias",
        "name_ru",
        "category",
        "role"
    )
    enriched = (
        describe_slices(metrics)
        .withColumn("metric_key", metric_key())
        .join(metadata, [*indicator_keys, *INDICATOR_KEY], "left")
        .join(aliases, [*settings_keys, "metric_key"], "left")
        .withColumn("base_column", _base_column_name())
        .withColumn(
            "plain_name", F.concat("base_column", build_column_suffix("members"))
        )
    )
    is_first = (
        F.rank().over(Window.partitionBy(*within, "plain_name").orderBy(*CATALOG_ORDER))
        == 1
    )
    hashed_name = F.expr(
        "concat(plain_name, '__', left(sha1(concat(metric_key, '|', dimension_signature)), 8))"
    )
    named_metrics = enriched.withColumn(
        "wide_column", F.when(is_first, F.col("plain_name")).otherwise(hashed_name)
    )
    return named_metrics.drop("column_alias")


def _base_column_name() -> Column:
    alias = trimmed("alias")
    default_name = F.concat(
        F.lit("s"), "source_id", F.lit("_"), slugify("indicator_code", "metric")
    )
    return F.coalesce(
        "column_alias",
        F.when(is_full_match(alias, COLUMN_NAME_PATTERN), alias),
        default_name,
    )
