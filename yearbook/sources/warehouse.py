"""Star-schema warehouse that stores every run and replaces runs atomically.

A *load* is a committed version containing the three star tables for one or more runs, their series summary and
the Gold marts of any released runs, with the ledger rows written last. Each run is read from the latest load that
contains it. Reloading a run therefore replaces all of its data at commit time without touching other runs' files,
and data from interrupted or superseded loads is never visible to readers. A load may also contain only a
tombstone marking a run as expired.

A commit writes each large run to a separate load, so replacing or expiring that run frees its files without
rewriting any other run.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from yearbook.errors import StoreError
from yearbook.panel import SERIES
from yearbook.plans.bounds import MAX_BROADCAST_ROWS
from yearbook.plans.joins import lookup, union_all
from yearbook.plans.parallel import run_concurrently
from yearbook.plans.scratch import materialize
from yearbook.sources import files, schemas
from yearbook.sources.gold import GOLD_TABLES, GoldMarts, GoldTables
from yearbook.sources.layout import (
    FACTS,
    SUMMARY,
    WriteLayout,
    get_min_rows_per_file,
    read_bucketed_table,
)
from yearbook.sources.series import SERIES_HASH, SUMMARY_SCHEMA, summarize_series
from yearbook.sources.star import (
    LOADED,
    ROW_COUNTS,
    STAR_SCHEMAS,
    FactIndex,
    Run,
    StarTableStats,
    StarTables,
    newest_runs,
    unsafe_run_id,
)
from yearbook.sources.versions import VersionStore

LEDGER = "etl_run"
LEDGER_SCHEMA = f"""
    {schemas.ETL_RUN}, countries BIGINT, indicators BIGINT, observations BIGINT, missing_values BIGINT,
    wide_rows BIGINT, catalog_rows BIGINT, wide_values BIGINT, load_id STRING, buckets INT, is_expired BOOLEAN
"""
_COUNT_COLUMNS = [*ROW_COUNTS, "missing_values"]
# Maps each table to the ledger column with its expected count and the aggregate that computes the actual count.
_EXPECTED_COUNTS = {
    **{table: (name, "count(*)") for table, name in zip(STAR_SCHEMAS, ROW_COUNTS)},
    SUMMARY: ("observations", "coalesce(sum(row_count), 0)"),
    "gold_wide": ("wide_rows", "count(*)"),
    "gold_catalog": ("catalog_rows", "count(*)"),
}

# Readers list the files of every live load, so compaction merges the smallest loads once this limit is exceeded.
MAX_LIVE_LOADS = 64
# A run gets its own load if it fills this many minimum-size files and has this share of the commit's facts,
# excluding those of larger runs. Each isolated run costs a scan of the input, so their number is capped.
_LARGE_RUN_FILES = 10
_LARGE_RUN_SHARE = 1 / 16
_MAX_ISOLATED_RUNS = 16


class Warehouse:
    """Versioned storage for the runs under one root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._loads = VersionStore(spark, root)

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return bool(self._loads.committed())

    def ledger(self) -> DataFrame:
        """Return one row per registered run, with its stored row counts.

        ``catalog_rows`` is null unless the run was released with its Gold marts.
        """
        return self._entries().drop("buckets")

    def expired_runs(self) -> DataFrame:
        """Return the IDs of expired runs that have not been reloaded."""
        return self._holdings().filter("is_current AND is_expired").select("run_id")

    def star(self) -> StarTables:
        """Return the current star tables for all runs, with the matching series summary as their ``index``."""
        history = self._holdings()
        return self._current_star(self._live_loads(history), history)

    def newest_entries(self, count: int = 1) -> list[Row]:
        """Return the ledger rows of the latest loaded runs. All reads through one row see the same commit."""
        return newest_runs(self._entries(), count).collect()

    def active_run(self) -> Run:
        """Return the latest loaded run."""
        return next(map(self.open_run, self.newest_entries()), None) or self._read(
            []
        ).run(None)

    def open_run(self, entry: Row) -> Run:
        """Read the run for a `newest_entries` row from its load, preserving any bucketing."""
        if entry.buckets is None:
            return self._read([entry.load_id]).run(entry.run_id)
        run_filter = F.col("run_id") == entry.run_id

        def read_run_table(table: str, schema: str) -> DataFrame:
            path = files.qualify_path(
                self.spark, self._loads.path(entry.load_id, table)
            )
            return read_bucketed_table(self.spark, path, schema, entry.buckets).filter(
                run_filter
            )

        indicators = self._loads.read(
            "dim_indicator", schemas.DIM_INDICATOR, [entry.load_id]
        ).filter(run_filter)
        if entry.indicators <= MAX_BROADCAST_ROWS:
            # Without the hint, Spark estimates the size from all runs' catalogs and shuffles the bucketed facts.
            indicators = F.broadcast(indicators)
        hashed_facts = read_run_table(
            FACTS, f"{schemas.FACT_OBSERVATION}, {SERIES_HASH} BIGINT"
        )
        index = FactIndex(
            hashed_facts.drop(SERIES_HASH),
            read_run_table(SUMMARY, SUMMARY_SCHEMA),
            hashed_facts,
        )
        return Run(
            read_run_table("dim_country", schemas.DIM_COUNTRY),
            indicators,
            index.facts,
            entry.run_id,
            index=index,
        )

    def open_marts(self, entry: Row) -> GoldMarts | None:
        """Return the Gold marts for a `newest_entries` row, or ``None`` if the run was loaded without them."""
        return (
            GoldTables(*self._read_gold([entry.load_id])).of_run(entry.run_id)
            if entry.catalog_rows
            else None
        )

    def lacking_tables(self, entry: Row) -> set[str]:
        """Return the tables that are missing or whose row counts don't match the given `newest_entries` row."""
        existing = files.names(self.spark, self._loads.path(entry.load_id))
        totals = [
            self._loads.read(
                table,
                "run_id STRING, row_count BIGINT",
                [entry.load_id] if table in existing else [],
            )
            .filter(F.col("run_id") == entry.run_id)
            .selectExpr(f"'{table}' AS name", f"{count_expr} AS total")
            for table, (_, count_expr) in _EXPECTED_COUNTS.items()
        ]
        return {
            name
            for name, total in union_all(*totals).collect()
            if total != entry[_EXPECTED_COUNTS[name][0]]
        }

    def load_run(
        self, silver: StarTables, source_path: str, wide_rows: int | None = None
    ) -> None:
        """Insert or replace exactly one Silver run. ``wide_rows`` is its exported wide mart's row count, if any."""
        wide_count = F.lit(wide_rows).cast("bigint")
        self._load(
            silver,
            lambda runs: _build_ledger_rows(runs, source_path).withColumn(
                "wide_rows", wide_count
            ),
            only_one=True,
        )

    def load_runs(
        self, silver: StarTables, source_path: str, gold: GoldTables | None = None
    ) -> None:
        """Insert or replace any number of Silver runs in one commit. Passing ``gold`` marts also releases the runs."""
        self._load(silver, lambda runs: _build_ledger_rows(runs, source_path), gold)

    def adopt(self, star: StarTables, ledger: DataFrame) -> None:
        """Insert or replace runs using the supplied ledger rows.

        A run may have data but no ledger row, or vice versa; both cases are preserved as is.
        """
        _reject_unsafe_run_id(ledger.agg(F.min(unsafe_run_id())).first()[0])
        entries = ledger.select(*schemas.columns(schemas.ETL_RUN))
        self._load(
            star,
            lambda runs: runs.drop("loaded_at")
            .join(entries, "run_id", "full")
            .fillna(0, _COUNT_COLUMNS),
        )

    def rewrite(self, star: StarTables) -> None:
        """Overwrite all runs in one commit with corrected rows that have the same keys.

        Ledger entries and released Gold marts are preserved.
        """
        history = self._holdings()
        gold = self._current_gold(self._live_loads(history), history)
        self._load(star, lambda _: history.filter("is_current"), gold)

    def correct(
        self, runs: DataFrame, change: Callable[[StarTables], StarTables]
    ) -> None:
        """`rewrite` only the loads containing any of ``runs``, applying ``change``, which must preserve all keys.

        Loads without a summary are also rewritten, which backfills it. Other loads are neither read nor
        written, and nothing is committed if no load needs rewriting.
        """
        history = self._holdings()
        matched_entries = history.filter("is_current").join(runs, "run_id", "left_semi")
        affected_ids = {load.load_id for load in self._live_loads(matched_entries)}
        if loads := [
            load
            for load in self._live_loads(history)
            if load.load_id in affected_ids or not load.has_summary
        ]:
            self._move(loads, history, change=change)

    def expire(self, runs: DataFrame) -> None:
        """Delete the runs whose ``run_id`` is in ``runs`` from all tables and from every file that stays in use."""
        tombstones = materialize(
            runs.select("run_id", F.lit(True).alias("is_expired")), "expired"
        )
        if not tombstones.isEmpty():
            flagged = self._holdings().join(
                tombstones.toDF("run_id", "is_due"), "run_id", "left"
            )
            history = flagged.withColumn(
                "is_current", F.expr("is_current AND is_due IS NULL")
            )
            self._move(
                [load for load in self._live_loads(history) if not load.is_whole],
                history,
                tombstones,
            )

    def compact(
        self, reclaim_space: bool = True, max_loads: int = MAX_LIVE_LOADS
    ) -> None:
        """Copy current rows unchanged into a new load, so that the source loads appear in `unused_paths`.

        Compacts loads containing superseded runs if ``reclaim_space`` is set, and the smaller half of all
        loads if more than ``max_loads`` are live.
        """
        if reclaim_space or len(self._loads.folders()) > max_loads:
            history = self._holdings()
            loads = sorted(self._live_loads(history), key=lambda load: load.size)
            cutoff = len(loads) - max_loads // 2 if len(loads) > max_loads else 0
            if to_compact := loads[:cutoff] + [
                load for load in loads[cutoff:] if reclaim_space and not load.is_whole
            ]:
                self._move(to_compact, history)

    def unused_paths(self) -> list[str]:
        """Return the paths of interrupted, expired and fully superseded loads, for a retention policy to delete."""
        return self._loads.unused(
            [load.load_id for load in self._live_loads(self._holdings())]
        )

    def _load(
        self,
        star: StarTables,
        build_entries: Callable[[DataFrame], DataFrame],
        gold: GoldTables | None = None,
        only_one: bool = False,
    ) -> None:
        """Write the data, then the ledger rows that ``build_entries`` derives from its row counts, then commit."""
        tables = star.conformed()
        stats = tables.sizes(
            large_from=_LARGE_RUN_FILES * get_min_rows_per_file(self.spark)
        )
        if only_one and stats.runs != 1:
            raise StoreError(
                f"a load needs exactly one run id, but found {'several' if stats.runs else 'none'}"
            )
        _reject_unsafe_run_id(stats.unsafe_id)

        def write_load(
            load_id: str, run_filter: Column, load_stats: StarTableStats
        ) -> None:
            load_tables = StarTables(*[table.filter(run_filter) for table in tables])
            marts = [table.filter(run_filter) for table in gold or ()]
            layout = WriteLayout(load_tables, load_stats, by_country=True)
            writes = [partial(self._write_star, load_tables, layout, load_id)]
            writes += [
                partial(self._write_gold, *table, load_id)
                for table in zip(GOLD_TABLES, marts)
            ]
            run_counts = run_concurrently(self.spark, *writes)[0].row_counts()
            if gold:
                run_counts = run_counts.join(
                    GoldTables(*self._read_gold([load_id])).row_counts(),
                    "run_id",
                    "left",
                )
            entries = build_entries(run_counts).filter(run_filter)
            entries = entries.withColumns(
                {"load_id": F.lit(load_id), "buckets": F.lit(layout.buckets)}
            )
            entries.to(StructType.fromDDL(LEDGER_SCHEMA)).write.parquet(
                self._loads.path(load_id, LEDGER)
            )

        splits = _isolate_large_runs(stats)
        with self._loads.draft() as version:
            load_ids = self._loads.divide(version, len(splits))
            run_concurrently(
                self.spark,
                *[
                    partial(write_load, load_id, *split)
                    for load_id, split in zip(load_ids, splits)
                ],
            )

    def _write_star(
        self, star: StarTables, layout: WriteLayout, load_id: str
    ) -> StarTables:
        """Write the tables and read them back. The summary is built from the written facts to ensure consistency."""
        load_dir = files.qualify_path(self.spark, self._loads.path(load_id))
        layout.write(star, load_dir)
        written = self._read([load_id])
        layout.write_table(
            SUMMARY, summarize_series(written.facts, ["run_id", *SERIES]), load_dir
        )
        return _build_indexed_tables(
            *written, self._loads.read(SUMMARY, SUMMARY_SCHEMA, [load_id])
        )

    def _write_gold(self, name: str, table: DataFrame, load_id: str) -> None:
        sort_columns = [
            column
            for column in ("run_id", "country_code", "year")
            if column in table.columns
        ]
        table.sortWithinPartitions(*sort_columns).write.parquet(
            self._loads.path(load_id, name)
        )

    def _move(
        self,
        loads: list[Row],
        history: DataFrame,
        *extra_entries: DataFrame,
        change: Callable[[StarTables], StarTables] = lambda star: star,
    ) -> None:
        """Commit the current data and ledger rows of ``loads`` as a new load, appending ``extra_entries``."""
        entries = history.filter(
            F.col("is_current")
            & F.col("load_id").isin([load.load_id for load in loads])
        )
        star = self._current_star(loads, history)
        gold = self._current_gold(loads, history)
        self._load(change(star), lambda _: union_all(entries, *extra_entries), gold)

    def _entries(self) -> DataFrame:
        return (
            self._holdings()
            .filter("is_current AND status IS NOT NULL")
            .drop("is_current", "is_expired")
        )

    def _holdings(self) -> DataFrame:
        """Return the ledger history, one row per load and run. ``is_current`` marks each run's latest load."""
        commit_number = F.substring_index("load_id", "-", 1).cast("bigint")
        latest_first = Window.partitionBy("run_id").orderBy(
            commit_number.desc(), F.desc("load_id")
        )
        return self._loads.read(LEDGER, LEDGER_SCHEMA).withColumn(
            "is_current", F.row_number().over(latest_first) == 1
        )

    def _live_loads(self, history: DataFrame) -> list[Row]:
        """Collect the loads with a current run. The result is bounded by the directories the driver already lists."""
        aggs = [
            "sum(if(is_current, coalesce(observations, 0), NULL)) AS size",
            "bool_and(is_current) AS is_whole",
            "bool_or(is_current AND catalog_rows IS NOT NULL) AS has_gold",
            "count(buckets) > 0 AS has_summary",
        ]
        return (
            history.groupBy("load_id")
            .agg(*map(F.expr, aggs))
            .filter("size IS NOT NULL")
            .collect()
        )

    def _current_star(self, loads: list[Row], history: DataFrame) -> StarTables:
        # Legacy loads without summaries or bucketing stay readable, and get both when they are rewritten.
        legacy_ids = {load.load_id for load in loads if not load.has_summary}

        def read_tables(load_ids: list[str]) -> list[DataFrame]:
            summary = self._loads.read(
                SUMMARY, SUMMARY_SCHEMA, sorted(set(load_ids) - legacy_ids)
            )
            if ids_to_summarize := sorted(legacy_ids.intersection(load_ids)):
                summary = union_all(
                    summary,
                    summarize_series(
                        self._read(ids_to_summarize).facts, ["run_id", *SERIES]
                    ),
                )
            return [*self._read(load_ids), summary]

        return _build_indexed_tables(
            *_read_current_rows(loads, history, read_tables) or read_tables([])
        )

    def _current_gold(self, loads: list[Row], history: DataFrame) -> GoldTables | None:
        tables = _read_current_rows(
            [load for load in loads if load.has_gold], history, self._read_gold
        )
        return GoldTables(*tables) if tables else None

    def _read(self, load_ids: list[str]) -> StarTables:
        return StarTables(
            *[
                self._loads.read(table, schema, load_ids)
                for table, schema in STAR_SCHEMAS.items()
            ]
        )

    def _read_gold(self, load_ids: list[str]) -> list[DataFrame]:
        """Read and union each load's Gold tables. The wide tables may have different metric columns."""
        read = self.spark.read.parquet
        return [
            union_all(*[read(self._loads.path(load_id, name)) for load_id in load_ids])
            for name in GOLD_TABLES
        ]


def _isolate_large_runs(stats: StarTableStats) -> list[tuple[Column, StarTableStats]]:
    """Split a commit into loads and return each one's row filter and stats. The last gets all remaining runs."""
    isolated, remaining_facts = [], stats.observations
    for run in sorted(
        stats.large_runs, key=lambda run: (-run.observations, run.run_id)
    )[:_MAX_ISOLATED_RUNS]:
        if run.observations >= remaining_facts * _LARGE_RUN_SHARE:
            isolated.append(run)
            remaining_facts -= run.observations
    if not isolated or stats.runs == 1:
        return [(F.lit(True), stats)]
    splits = [
        (F.col("run_id") == run_id, StarTableStats(*counts, counts[-1], 1, None))
        for run_id, *counts in isolated
    ]
    remaining_counts = [
        total - sum(run[name] for run in isolated)
        for name, total in zip(ROW_COUNTS, stats)
    ]
    run_size_bound = min(remaining_counts[-1], *[run.observations for run in isolated])
    is_remaining = ~F.col("run_id").isin([run.run_id for run in isolated])
    return [
        *splits,
        (
            is_remaining,
            StarTableStats(
                *remaining_counts, run_size_bound, stats.runs - len(isolated), None
            ),
        ),
    ]


def _read_current_rows(
    loads: list[Row],
    history: DataFrame,
    read_tables: Callable[[list[str]], Sequence[DataFrame]],
) -> list[DataFrame]:
    """Read the loads' tables, excluding superseded and expired runs. Return an empty list if there are no loads."""
    fully_current_ids = [load.load_id for load in loads if load.is_whole]
    parts = [read_tables(fully_current_ids)] if fully_current_ids else []
    for load in loads:
        if not load.is_whole:
            stale_runs = history.filter(
                (F.col("load_id") == load.load_id) & ~F.col("is_current")
            ).select("run_id")
            parts.append(
                [
                    lookup(table, stale_runs, ["run_id"], "left_anti")
                    for table in read_tables([load.load_id])
                ]
            )
    return [union_all(*dfs) for dfs in zip(*parts)]


def _build_indexed_tables(
    countries: DataFrame, indicators: DataFrame, facts: DataFrame, summary: DataFrame
) -> StarTables:
    return StarTables(
        countries, indicators, facts, index=FactIndex(facts, summary, facts)
    )


def _build_ledger_rows(runs: DataFrame, source_path: str) -> DataFrame:
    """Build ledger rows using each run's latest row timestamp, so backfilling an old run doesn't make it active."""
    loaded_at = F.coalesce("loaded_at", F.current_timestamp())
    return runs.withColumns(
        {
            "loaded_at": loaded_at,
            "source_path": F.lit(source_path),
            "status": F.lit(LOADED),
        }
    )


def _reject_unsafe_run_id(run_id: str | None) -> None:
    if run_id is not None:
        raise StoreError(f"unsafe run id: {run_id!r}")
