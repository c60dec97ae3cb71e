"""The star schema: a run ledger, plus each run's country and indicator dimensions and facts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from yearbook.errors import StoreError
from yearbook.functions.text import is_full_match
from yearbook.panel import INDICATOR_KEY, OBSERVATION, SERIES
from yearbook.plans.joins import lookup, union_all
from yearbook.sources import schemas, series

LOADED = "loaded"

# Column names for a run's row counts in the three star tables.
ROW_COUNTS = ["countries", "indicators", "observations"]

STAR_SCHEMAS = {
    "dim_country": schemas.DIM_COUNTRY,
    "dim_indicator": schemas.DIM_INDICATOR,
    "fact_observation": schemas.FACT_OBSERVATION,
}
STAR_KEYS = {
    "dim_country": ["run_id", "country_code"],
    "dim_indicator": ["run_id", *INDICATOR_KEY],
    "fact_observation": ["run_id", *OBSERVATION],
}


class StarTableStats(NamedTuple):
    """Row counts per star table, the largest run's fact count, the run count, and one unsafe run id if any.

    ``large_runs`` holds (run_id, countries, indicators, observations) for runs that meet the requested size threshold.
    """

    countries: int
    indicators: int
    observations: int
    largest_run: int
    runs: int
    unsafe_id: str | None
    large_runs: Sequence[Row] = ()


@dataclass(frozen=True)
class FactIndex:
    """The warehouse's index over ``facts``: one ``summary`` row per series, and the facts with a series hash column."""

    facts: DataFrame
    summary: DataFrame
    hashed_facts: DataFrame


@dataclass(frozen=True)
class StarTables:
    """The country, indicator and fact tables for any number of runs."""

    countries: DataFrame
    indicators: DataFrame
    facts: DataFrame
    index: FactIndex | None = field(default=None, kw_only=True)

    def __iter__(self) -> Iterator[DataFrame]:
        return iter((self.countries, self.indicators, self.facts))

    @property
    def is_indexed(self) -> bool:
        """Whether the facts have a valid warehouse index. Replacing the facts DataFrame invalidates it."""
        return self.index is not None and self.index.facts is self.facts

    def inventory(self, *columns: str) -> DataFrame:
        """Select fact metadata, given series key columns or measures from `series.SINGLE_FACT_MEASURES`.

        Returns one row per series if a summary is stored, without scanning the facts, and one row per fact
        otherwise. Since the grain varies, callers must aggregate the result.
        """
        if self.is_indexed:
            return self.index.summary.select(*columns)
        return self.facts.selectExpr(
            *[
                f"{series.SINGLE_FACT_MEASURES.get(name, name)} AS {name}"
                for name in columns
            ]
        )

    def run(self, run_id: str | None) -> "Run":
        """Filter to one run (empty for ``None``). The id is a literal, so the filter is pushed down to the scans."""
        run_filter = F.col("run_id") == F.lit(run_id)
        return Run(
            self.countries.filter(run_filter),
            self.indicators.filter(run_filter),
            self.facts.filter(run_filter),
            run_id,
        )

    def run_ids(self) -> DataFrame:
        """Return the distinct ``run_id`` values across the three tables."""
        return union_all(*[df.select("run_id") for df in self]).distinct()

    def only_run(self) -> "Run":
        """Return the single run in the tables. Raises `StoreError` unless there is exactly one."""
        run_rows = self.run_ids().limit(2).collect()
        if len(run_rows) != 1:
            raise StoreError(
                f"a load needs exactly one run id, but found {'several' if run_rows else 'none'}"
            )
        return Run(*self, run_rows[0].run_id)

    def without_runs(self, runs_df: DataFrame) -> "StarTables":
        """Exclude rows whose ``run_id`` appears in ``runs_df``."""
        return StarTables(
            *[
                lookup(df, runs_df.select("run_id"), ["run_id"], "left_anti")
                for df in self
            ]
        )

    def is_empty(self) -> bool:
        """Return whether all three tables are empty."""
        return all(df.isEmpty() for df in self)

    def conformed(self) -> "StarTables":
        """Select and cast the declared columns, replacing NaN with null. Raises `StoreError` on missing columns."""
        conformed_dfs = []
        for df, (name, schema) in zip(self, STAR_SCHEMAS.items()):
            column_types = schemas.columns(schema)
            if missing_cols := [
                column for column in column_types if column not in df.columns
            ]:
                raise StoreError(f"{name} lacks the columns {', '.join(missing_cols)}")
            conformed_dfs.append(
                df.selectExpr(
                    *[
                        _build_cast_expr(column, data_type)
                        for column, data_type in column_types.items()
                    ]
                )
            )
        return StarTables(*conformed_dfs)

    def row_counts(self) -> DataFrame:
        """Return each run's latest ``loaded_at``, row count per table and number of facts with a null value."""
        combined_df = union_all(
            self.countries.selectExpr("run_id", "loaded_at", "true AS is_country"),
            self.indicators.selectExpr("run_id", "loaded_at", "true AS is_indicator"),
            self.inventory("run_id", "loaded_at", "row_count", "non_null_count"),
        )
        return combined_df.groupBy("run_id").agg(
            F.max("loaded_at").alias("loaded_at"),
            F.count("is_country").alias("countries"),
            F.count("is_indicator").alias("indicators"),
            F.expr("coalesce(sum(row_count), 0) AS observations"),
            F.expr("coalesce(sum(row_count - non_null_count), 0) AS missing_values"),
        )

    def sizes(self, large_from: int | None = None) -> StarTableStats:
        """Compute table statistics in one pass over the run ids, listing runs with at least ``large_from`` facts."""
        combined_df = union_all(
            *[
                df.selectExpr("run_id", f"1 AS {name}")
                for df, name in zip(self, ROW_COUNTS)
            ]
        )
        run_counts_df = combined_df.groupBy("run_id").agg(
            *[F.count(name).alias(name) for name in ROW_COUNTS]
        )
        counts = [*map(F.sum, ROW_COUNTS), F.max("observations"), F.count("*")]
        counts = [F.coalesce(count, F.lit(0)) for count in counts]
        large_runs = F.collect_list(
            F.when(
                F.col("observations") >= F.lit(large_from),
                F.struct("run_id", *ROW_COUNTS),
            )
        )
        return StarTableStats(
            *run_counts_df.agg(*counts, F.min(unsafe_run_id()), large_runs).first()
        )


@dataclass(frozen=True)
class Run(StarTables):
    """A single snapshot of the panel data."""

    run_id: str | None

    def id_column(self) -> Column:
        """Return ``run_id`` as a literal column, to avoid shuffling it with every fact."""
        return F.lit(self.run_id).cast("string").alias("run_id")

    def period(self) -> range:
        """Return the range of years from the run's earliest fact to its latest, inclusive."""
        first, last = (
            self.inventory("first_year", "last_year")
            .agg(F.min("first_year"), F.max("last_year"))
            .first()
        )
        return range(0) if first is None else range(first, last + 1)

    def summary(self, *measures: str) -> DataFrame:
        """Return the given `series.summarize_series` measures per series, using the stored summary if available."""
        if self.is_indexed:
            return self.index.summary.select(*SERIES, *measures)
        return series.summarize_series(self.facts, SERIES, measures)

    def facts_of(self, series_df: DataFrame) -> DataFrame:
        """Return the facts for the series in ``series_df``. Small lookups skip most unrelated data."""
        return series.filter_by_series(
            self.index.hashed_facts if self.is_indexed else self.facts, series_df
        )


def unsafe_run_id() -> Column:
    """Return ``run_id`` if it is unsafe in a file name, an empty string if it is missing, and null otherwise."""
    run_id = F.coalesce("run_id", F.lit(""))
    return F.when(~is_full_match(run_id, "[A-Za-z0-9._=-]+"), run_id)


def filter_loaded_runs(ledger_df: DataFrame) -> DataFrame:
    """Filter the ledger to fully loaded runs."""
    return ledger_df.filter(F.col("status") == LOADED)


def newest_runs(ledger_df: DataFrame, limit: int = 1) -> DataFrame:
    """Return the ledger rows of the latest loaded runs, newest first. The first is the *active* run."""
    return (
        filter_loaded_runs(ledger_df)
        .orderBy(F.desc("loaded_at"), F.desc("run_id"))
        .limit(limit)
    )


def get_active_run_id(ledger_df: DataFrame) -> str | None:
    """Return the id of the active run, or ``None`` if no run is loaded."""
    return next(
        (row.run_id for row in newest_runs(ledger_df).select("run_id").collect()), None
    )


def _build_cast_expr(column: str, data_type: str) -> str:
    cast_expr = f"CAST({column} AS {data_type})"
    return (
        f"nanvl({cast_expr}, NULL) AS {column}"
        if data_type == "DOUBLE"
        else f"{cast_expr} AS {column}"
    )
