"""Validate Silver runs for release and build their Gold marts in one batch, treating each run independently."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.errors import FormulaError
from yearbook.functions.rules import first_matching_rule
from yearbook.functions.years import year_range
from yearbook.operators.marts import formulas, guards
from yearbook.operators.marts.builder import (
    COUNTRY_FIELDS,
    MAX_WIDE_COLUMNS,
    RESERVED_COLUMNS,
    SERIES_MEASURES,
    WIDE_PREFIX,
    wide_column_index,
    pivot_onto_grid,
    estimate_pivot_tasks,
)
from yearbook.operators.marts.catalog import (
    CATALOG_ORDER,
    CATALOG_SCHEMA,
    assign_wide_columns,
)
from yearbook.panel import METRIC, OBSERVATION, SERIES
from yearbook.plans.bounds import collect_bounded
from yearbook.plans.joins import lookup, union_all
from yearbook.plans.scratch import materialize
from yearbook.sources import schemas
from yearbook.sources.gold import GoldTables
from yearbook.sources.series import summarize_series
from yearbook.sources.star import StarTables

RELEASED = "released"

_RUN_METRIC = ["run_id", *METRIC]
_RUN_COUNTRY = ["run_id", "country_code"]


class Release:
    """Validates a batch of Silver runs and builds the marts each would produce as the active run.

    One fact scan computes the series summary used for all validation. A second scan populates the wide marts.
    """

    def __init__(self, silver: StarTables, settings: DataFrame, labels: DataFrame):
        self._silver = silver
        self._settings = settings
        self._labels = labels
        self._series = materialize(
            summarize_series(silver.facts, ["run_id", *SERIES], SERIES_MEASURES),
            "series",
        )
        metrics = self._series.select(*_RUN_METRIC).distinct()
        self._metrics = materialize(
            assign_wide_columns(
                metrics, silver.indicators, settings, within=["run_id"]
            ),
            "metrics",
        )

    @cached_property
    def outcomes(self) -> DataFrame:
        """The ``outcome`` of each run: ``released``, or the first validation check that failed.

        Failure codes are ``no_facts``, ``unusable_slice`` (a slice is not a JSON object), ``repeated_cell`` (multiple
        values for one wide mart cell) and ``bad_formula`` (the formulas are incompatible with the run's columns).
        """
        conflicts = guards.find_pivot_conflicts(
            lookup(self._series, self._metrics, _RUN_METRIC), within=["run_id"]
        )
        country_counts = self._silver.countries.groupBy(*_RUN_COUNTRY).count()
        check_results = union_all(
            self._silver.indicators.select("run_id"),
            self._metrics.selectExpr("run_id", "slice_status != 'ok' AS is_unusable"),
            conflicts.selectExpr("run_id", "true AS is_repeated"),
            country_counts.selectExpr("run_id", "count > 1 AS is_repeated"),
            self._column_faults(),
        )
        outcome = first_matching_rule(
            no_facts="count(is_unusable) = 0",
            unusable_slice="bool_or(is_unusable)",
            repeated_cell="bool_or(is_repeated)",
            bad_formula="bool_or(is_unfit)",
            otherwise=RELEASED,
        )
        return materialize(
            check_results.groupBy("run_id").agg(outcome.alias("outcome")), "outcomes"
        )

    def star(self) -> StarTables:
        """Return the Silver tables filtered to the released runs."""
        return self._silver.without_runs(
            self.outcomes.filter(F.col("outcome") != RELEASED)
        )

    def gold(self) -> GoldTables | None:
        """Build the Gold marts for the released runs, or return ``None`` if no run was released."""
        released_runs = self.outcomes.filter(F.col("outcome") == RELEASED).select(
            "run_id"
        )
        metrics = lookup(self._metrics, released_runs, ["run_id"], "left_semi")
        rows = collect_bounded(
            metrics.select("wide_column").distinct(), "wide columns", MAX_WIDE_COLUMNS
        )
        if not (columns := sorted(row.wide_column for row in rows)):
            return None
        catalog = metrics.select("run_id", *schemas.columns(CATALOG_SCHEMA)).distinct()
        run_columns = F.sort_array(
            F.collect_list(F.struct(*CATALOG_ORDER, "wide_column"))
        )["wide_column"]
        names = F.concat(
            run_columns,
            F.lit([metric.name for metric in self._derived]).cast("array<string>"),
        )
        wide = self._wide(
            lookup(self._series, released_runs, ["run_id"], "left_semi"),
            metrics,
            columns,
        )
        return GoldTables(
            wide, catalog, catalog.groupBy("run_id").agg(names.alias("names"))
        )

    @cached_property
    def _derived(self) -> list[formulas.DerivedMetric]:
        return formulas.parse_derived_metrics(self._settings)

    def _column_faults(self) -> DataFrame:
        """For each run with facts, set ``is_unfit`` on an invalid formula, missing input or column name collision."""
        try:
            required = formulas.get_required_columns(self._derived)
            formulas.validate_metrics(self._derived, required, RESERVED_COLUMNS)
        except FormulaError:
            return self._metrics.selectExpr("run_id", "true AS is_unfit")
        name = F.col("wide_column")
        reserved = [*RESERVED_COLUMNS, *[metric.name for metric in self._derived]]
        name_counts = self._metrics.groupBy("run_id", name).agg(
            F.count_distinct(*CATALOG_ORDER).alias("uses")
        )
        is_invalid = (F.count_if(name.isin(*required)) < len(required)) | F.bool_or(
            name.isin(reserved) | (F.col("uses") > 1)
        )
        return name_counts.groupBy("run_id").agg(is_invalid.alias("is_unfit"))

    def _wide(
        self, series: DataFrame, metrics: DataFrame, columns: list[str]
    ) -> DataFrame:
        periods = series.groupBy("run_id").agg(
            F.min("first_year").alias("first"), F.max("last_year").alias("last")
        )
        countries = lookup(
            series.select(*_RUN_COUNTRY).distinct(), periods, ["run_id"], "inner"
        )
        grid = countries.withColumn("year", F.explode(year_range("first", "last")))
        facts = self._silver.facts.select("run_id", *OBSERVATION, "value")
        cells = lookup(
            facts,
            metrics.select(*_RUN_METRIC, wide_column_index(columns)),
            _RUN_METRIC,
            "inner",
        )
        enriched = (
            pivot_onto_grid(
                grid, cells, _RUN_COUNTRY, columns, estimate_pivot_tasks(series)
            )
            .join(
                self._silver.countries.select("run_id", *COUNTRY_FIELDS),
                _RUN_COUNTRY,
                "left",
            )
            .transform(lookup, self._labels, ["country_code"])
        )
        return formulas.add_derived_metrics(
            enriched.select("run_id", *WIDE_PREFIX, *columns), self._derived
        )
