"""Mart queries for the active run of the warehouse in ``data_dir``."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.errors import MartError
from yearbook.functions.slices import describe_slices
from yearbook.functions.text import metric_key
from yearbook.operators.marts import catalog, guards, selection
from yearbook.operators.marts.builder import WIDE_PREFIX, Marts
from yearbook.panel import COUNTRY_YEAR, METRIC, OBSERVATION
from yearbook.plans.bounds import materialize_lookup
from yearbook.plans.joins import lookup
from yearbook.sources.reports import resolve_output_dir
from yearbook.sources.tables import Tables
from yearbook.sources.versions import VersionStore


def dimension_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw ``dimensions_json`` value across all runs to a canonical signature, or flag it as invalid."""
    return catalog.build_dimension_signatures(Tables(spark, data_dir).star().facts)


def metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog of metric slices, each with a stable, collision-free wide column name."""
    tables = Tables(spark, data_dir)
    run = tables.active_run()
    metrics = catalog.extract_stored_metrics(
        run.inventory(*METRIC), run.indicators, tables["mart_settings"]
    )
    return catalog.metric_catalog(metrics)


def mart_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each observation with country and indicator metadata and its wide column name."""
    return _load_marts(spark, data_dir).long()


def mart_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the complete country-year grid, with one column per metric slice, to ``output_dir/mart_wide``.

    The metric columns are data-dependent, so the returned DataFrame packs them into the ``cells`` array.
    """
    marts = _load_marts(spark, data_dir)
    committed = VersionStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/mart_wide"
    ).commit(marts.wide())
    packed = committed.withColumn(
        "cells", F.array(*marts.metric_columns).cast("array<double>")
    )
    return packed.selectExpr(
        *WIDE_PREFIX, "size(array_compact(cells)) AS value_count", "cells"
    )


def derived_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the configured formulas over the wide mart, returning one row per country, year and formula."""
    marts = _load_marts(spark, data_dir)
    wide = marts.only_derived()
    metric_map = F.create_map(
        *[
            expr
            for metric in marts.derived
            for expr in (F.lit(metric.name), F.col(metric.name))
        ]
    )
    return wide.select(
        *COUNTRY_YEAR,
        F.explode(metric_map.cast("map<string, double>")).alias("name", "value"),
    )


def select_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the configured indicator selectors against the facts, by metric key, alias or code."""
    tables = Tables(spark, data_dir)
    return selection.select_metrics(
        tables.active_run(), selection.get_configured_selectors(tables["mart_settings"])
    )


def scoped_mart(
    spark: SparkSession,
    data_dir: str,
    start_year: int = 2010,
    end_year: int = 2020,
    countries: Sequence[str] | None = None,
    indicators: Sequence[str] | None = None,
) -> DataFrame:
    """Build a mart from the active run, filtered by year range, countries and indicators.

    Explicit ``countries`` and ``indicators`` must all resolve. They default to the comparison group members
    and the configured selectors, skipping any that do not resolve. Raises if the result is empty.
    """
    tables = Tables(spark, data_dir)
    run = tables.active_run()
    scope = selection.MartScope.from_lists(
        spark, countries, indicators, start_year, end_year
    )
    selection.validate_scope(run, scope)
    if not countries:
        members = tables["country_groups"].selectExpr(
            "explode(countries) AS country_code"
        )
        scope = replace(scope, countries=members.distinct())
    if not indicators:
        scope = replace(
            scope, selectors=selection.get_configured_selectors(tables["mart_settings"])
        )
    facts = selection.apply_scope(run, scope).facts
    slices = materialize_lookup(
        describe_slices(facts.select("dimensions_json").distinct()), "slices"
    )
    if slices.isEmpty():
        raise MartError("no facts in scope")
    guards.raise_on_violations(guards.find_invalid_slices(slices))
    enriched = lookup(facts, slices, ["dimensions_json"], "inner")
    return enriched.select(
        "run_id",
        metric_key().alias("metric_key"),
        *OBSERVATION,
        "dimension_signature",
        "value",
    )


def _load_marts(spark: SparkSession, data_dir: str) -> Marts:
    tables = Tables(spark, data_dir)
    return Marts(tables.active_run(), tables["mart_settings"], tables["country_labels"])
