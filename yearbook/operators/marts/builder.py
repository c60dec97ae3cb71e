"""Build the data marts for a single run."""

from collections import Counter
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.errors import MartError
from yearbook.functions.text import null_if_blank
from yearbook.functions.years import year_range
from yearbook.operators.marts import formulas, guards
from yearbook.operators.marts.catalog import (
    CATALOG_ORDER,
    metric_catalog,
    extract_stored_metrics,
)
from yearbook.panel import COUNTRY_YEAR, INDICATOR_KEY, METRIC, OBSERVATION
from yearbook.plans.bounds import collect_bounded
from yearbook.plans.joins import lookup
from yearbook.plans.scratch import materialize
from yearbook.plans.sizing import estimate_task_count
from yearbook.sources import schemas
from yearbook.sources.star import Run

MAX_WIDE_COLUMNS = 10_000

# Columns that precede the metric columns in the wide mart.
WIDE_PREFIX_SCHEMA = """
    country_code STRING, country_label STRING, country_name STRING, region_name STRING, income_level_name STRING,
    lending_type_name STRING, capital_city STRING, longitude DOUBLE, latitude DOUBLE, year INT
"""
WIDE_PREFIX = schemas.columns(WIDE_PREFIX_SCHEMA)
COUNTRY_FIELDS = [name for name in WIDE_PREFIX if name not in ("country_label", "year")]
# Metrics cannot use these names. run_id is included because the Gold tables prepend it to the wide mart.
RESERVED_COLUMNS = ["run_id", *WIDE_PREFIX]

LONG_COLUMNS = """
    country_code country_name country_label region_name income_level_name latitude longitude year source_id
    source_name indicator_code indicator_name metric_key alias name_ru category role value unit display_unit
    dimensions_json dimension_signature wide_column is_missing run_id loaded_at
""".split()

# Per-series statistics needed to build and validate the marts.
SERIES_MEASURES = ["row_count", "first_year", "last_year", "is_dated", "years"]

# Descriptive fact columns that fall back to the indicator dimension when blank.
_BACKFILLED_COLUMNS = ["indicator_name", "unit", "display_unit"]


class Marts:
    """Builds the marts for a single run from a shared metric catalog.

    The catalog, period, countries and all validation are based on a per-series summary, which costs one fact
    scan unless it is precomputed in the warehouse. Each mart then scans the facts once, without shuffling
    them if they are already bucketed.

    Only the key columns and ``value`` are required; missing descriptive columns are filled with nulls.
    """

    def __init__(self, run: Run, settings: DataFrame, labels: DataFrame):
        self.run = Run(
            guards.conform_to_schema(
                run.countries, schemas.DIM_COUNTRY, ["country_code"], "countries"
            ),
            guards.conform_to_schema(
                run.indicators, schemas.DIM_INDICATOR, INDICATOR_KEY, "indicators"
            ),
            guards.conform_to_schema(
                run.facts, schemas.FACT_OBSERVATION, [*OBSERVATION, "value"], "facts"
            ),
            run.run_id,
            index=run.index,
        )
        self.settings = settings
        self.labels = labels

    def catalog(self) -> DataFrame:
        """Return one row per metric slice with its wide column name. Raises on invalid slice JSON."""
        return metric_catalog(self._metrics)

    def countries(self) -> DataFrame:
        """Return the distinct country codes in the facts."""
        return self._series.select("country_code").distinct()

    def long(self) -> DataFrame:
        """Return one row per fact, enriched with country and indicator metadata and its wide column name."""
        facts = self._checked_facts.select(
            *OBSERVATION,
            "value",
            "is_missing",
            "run_id",
            "loaded_at",
            *_BACKFILLED_COLUMNS,
        )
        fallbacks = self.run.indicators.select(
            *INDICATOR_KEY, F.struct(*_BACKFILLED_COLUMNS).alias("fallback")
        )
        enriched = lookup(
            lookup(facts, self._metrics, METRIC, "inner"), fallbacks, INDICATOR_KEY
        )
        backfill_exprs = {
            name: F.coalesce(null_if_blank(name), f"fallback.{name}")
            for name in _BACKFILLED_COLUMNS
        }
        return self._with_country(enriched.withColumns(backfill_exprs)).select(
            *LONG_COLUMNS
        )

    def wide(self, complete_grid: bool = True) -> DataFrame:
        """Return one row per country and year, with one column per metric slice.

        With ``complete_grid``, every country that has facts gets a row for every year in the run's period.
        """
        pivoted = self._pivot(self.metric_columns, complete_grid)
        return self._with_country(pivoted).select(*WIDE_PREFIX, *self.metric_columns)

    def wide_with_derived(self, complete_grid: bool = True) -> DataFrame:
        """Return the wide mart with the derived metric columns appended."""
        derived = self.derived
        return formulas.add_derived_metrics(self.wide(complete_grid), derived)

    def only_derived(self) -> DataFrame:
        """Return only the derived metrics and their input columns, by country and year."""
        inputs = {name for metric in self.derived for name in metric.inputs()}
        pivoted = self._pivot(
            [name for name in self.metric_columns if name in inputs], complete_grid=True
        )
        return formulas.add_derived_metrics(pivoted, self.derived)

    def refuse_slices(self) -> None:
        """Raise if any metric has extra dimensions."""
        sliced = self._metrics.filter("size(members) > 0")
        guards.raise_on_violations(
            sliced.selectExpr(
                "concat('sliced metric: ', metric_key, ' ', dimension_signature)"
            )
        )

    @cached_property
    def period(self) -> range:
        """The range of years covered by the facts."""
        first_year, last_year = self._series.agg(
            F.min("first_year"), F.max("last_year")
        ).first()
        return range(0) if first_year is None else range(first_year, last_year + 1)

    @cached_property
    def derived(self) -> list[formulas.DerivedMetric]:
        """The configured derived metrics. Syntax is validated before reading any facts, and names afterwards."""
        metrics = formulas.parse_derived_metrics(self.settings)
        formulas.validate_metrics(metrics, self.metric_columns, RESERVED_COLUMNS)
        return metrics

    @cached_property
    def metric_columns(self) -> list[str]:
        """The wide mart's metric columns, in catalog order."""
        rows = collect_bounded(
            self._metrics.select(*CATALOG_ORDER, "wide_column"),
            "wide columns",
            MAX_WIDE_COLUMNS,
        )
        names = [row.wide_column for row in sorted(set(rows))]
        if duplicates := [
            name
            for name, count in Counter([*WIDE_PREFIX, "run_id", *names]).items()
            if count > 1
        ]:
            raise MartError(
                f"column names used twice: {', '.join(duplicates)}; configure other aliases"
            )
        return names

    @cached_property
    def _series(self) -> DataFrame:
        summary = self.run.summary(*SERIES_MEASURES)
        return summary if self.run.is_indexed else materialize(summary, "series")

    @cached_property
    def _metrics(self) -> DataFrame:
        """The catalog with one row per metric and raw ``dimensions_json`` value, for joining to the facts."""
        return extract_stored_metrics(self._series, self.run.indicators, self.settings)

    @cached_property
    def _checked_facts(self) -> DataFrame:
        """The facts, after checking for duplicate join keys (which would cause fan-out) and pivot conflicts."""
        guards.raise_on_violations(
            guards.find_duplicate_keys(self.run.countries, ["country_code"], "country"),
            guards.find_duplicate_keys(self.run.indicators, INDICATOR_KEY, "indicator"),
            guards.find_pivot_conflicts(lookup(self._series, self._metrics, METRIC)),
        )
        return self.run.facts

    def _pivot(self, columns: list[str], complete_grid: bool) -> DataFrame:
        facts = self._checked_facts
        if complete_grid:
            years = F.explode(
                year_range(str(self.period.start), str(self.period.stop - 1))
            )
            grid = self.countries().withColumn("year", years)
        else:
            grid = facts.select(*COUNTRY_YEAR).distinct()
        if not columns:
            return grid
        indexed_metrics = self._metrics.select(
            *METRIC, wide_column_index(columns)
        ).filter("no > 0")
        cells = lookup(
            facts.select(*OBSERVATION, "value"), indexed_metrics, METRIC, "inner"
        )
        num_partitions = (
            None if self.run.is_indexed else estimate_pivot_tasks(self._series)
        )
        return pivot_onto_grid(grid, cells, ["country_code"], columns, num_partitions)

    def _with_country(self, df: DataFrame) -> DataFrame:
        enriched = df.join(
            self.run.countries.select(*COUNTRY_FIELDS), "country_code", "left"
        )
        return enriched.join(self.labels, "country_code", "left")


def wide_column_index(columns: Sequence[str]) -> Column:
    """Return the 1-based index of ``wide_column`` in ``columns`` (0 if absent), aliased as ``no``."""
    return F.array_position(F.lit(list(columns)), F.col("wide_column")).alias("no")


def estimate_pivot_tasks(series: DataFrame) -> int:
    """Estimate the task count for pivoting these series' facts, given that each task holds all its cells in memory."""
    return estimate_task_count(
        series.sparkSession, series.agg(F.sum("row_count")).first()[0] or 0
    )


def pivot_onto_grid(
    grid: DataFrame,
    cells: DataFrame,
    partition_keys: Sequence[str],
    columns: Sequence[str],
    num_partitions: int | None,
) -> DataFrame:
    """Pivot ``value`` into ``columns`` by the index ``no``, then left join to ``grid`` on ``partition_keys`` and year.

    A single repartition by ``partition_keys`` is reused by both pivot aggregations, the grid join and downstream joins.
    If ``num_partitions`` is ``None``, the existing bucketing is used instead.
    """
    non_null = cells.filter("value IS NOT NULL").selectExpr(
        *partition_keys, "year AS _year", "no", "value"
    )
    if num_partitions:
        grid = grid.repartition(num_partitions, *partition_keys)
        non_null = non_null.repartition(num_partitions, *partition_keys)
    grouped = non_null.groupBy(*partition_keys, "_year")
    pivoted = grouped.pivot("no", list(range(1, len(columns) + 1))).agg(F.max("value"))
    pivoted = pivoted.toDF(*[f"_{name}" for name in partition_keys], "_year", *columns)
    # BETWEEN keeps year out of the equi-join keys, avoiding another shuffle of both sides. Each key has few years.
    join_condition = " AND ".join(
        [
            *[f"{name} = _{name}" for name in partition_keys],
            "year BETWEEN _year AND _year",
        ]
    )
    return grid.join(pivoted, F.expr(join_condition), "left").select(
        *partition_keys, "year", *columns
    )
