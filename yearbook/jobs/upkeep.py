"""Warehouse maintenance jobs: expire old runs and refresh stored labels and summaries."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.errors import ConfigurationError
from yearbook.functions.text import null_if_blank
from yearbook.jobs.ingest import with_checked_registry
from yearbook.operators.ingest.catalogs import apply_registry
from yearbook.operators.ingest.observations import ENRICHMENT_COLUMNS, RUN_INDICATOR
from yearbook.panel import OBSERVATION, SERIES
from yearbook.plans.bounds import materialize_lookup
from yearbook.plans.flags import SparseFlag
from yearbook.plans.joins import lookup, union_all
from yearbook.sources.reports import resolve_output_dir
from yearbook.sources.star import ROW_COUNTS, StarTables, get_active_run_id, newest_runs
from yearbook.sources.tables import Tables
from yearbook.sources.warehouse import Warehouse


def expire_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, keep: int = 2
) -> DataFrame:
    """Expire all runs in ``output_dir/warehouse`` that are older than the ``keep`` latest loaded runs.

    A run's timestamp comes from the ledger, falling back to its latest row. Newer runs are retained regardless of
    status, since their loads may still resume. The change is a single commit, after which the old files are listed
    in the warehouse's unused paths. Returns one row per run with its remaining row counts.
    """
    if keep < 1:
        raise ConfigurationError("at least one loaded run must be kept")
    warehouse = _open_warehouse(Tables(spark, data_dir), output_dir)
    ledger_df = warehouse.ledger()
    run_stats_df = (
        warehouse.star()
        .row_counts()
        .selectExpr("run_id", "loaded_at AS newest_row", "observations")
    )
    is_expired = F.lit(False)
    if (
        cutoff := newest_runs(ledger_df, keep)
        .offset(keep - 1)
        .selectExpr("unix_micros(loaded_at)", "run_id")
        .first()
    ):
        is_expired = F.struct(F.unix_micros("run_time"), "run_id") < F.struct(
            *map(F.lit, cutoff)
        )
    runs_df = (
        run_stats_df.join(
            ledger_df.select("run_id", "status", "loaded_at"), "run_id", "full"
        )
        .selectExpr(
            "run_id",
            "status",
            "coalesce(loaded_at, newest_row) AS run_time",
            "observations",
        )
        .withColumn("action", F.when(is_expired, "expired").otherwise("kept"))
        .selectExpr("* EXCEPT (observations)", "observations AS observations_before")
    )
    warehouse.expire(runs_df.filter("action = 'expired'"))

    ledger_counts_df = (
        warehouse.ledger().groupBy("run_id").agg(F.count("*").alias("ledger_rows"))
    )
    return (
        runs_df.join(ledger_counts_df, "run_id", "left")
        .join(
            warehouse.star().row_counts().select("run_id", *ROW_COUNTS),
            "run_id",
            "left",
        )
        .fillna(0, ["observations_before", "ledger_rows", *ROW_COUNTS])
        .withColumn(
            "is_active",
            F.col("run_id").eqNullSafe(get_active_run_id(warehouse.ledger())),
        )
    )


def relabel_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the current registry's labels to the indicators and facts of all runs in ``output_dir/warehouse``.

    All runs are updated in one commit, and only their labels change. Loads with up-to-date labels are not
    rewritten, so a rerun writes nothing. A registry with malformed or duplicate entries is rejected
    up front. Returns every stored fact after the update, with a flag for whether its labels changed.
    """
    tables = with_checked_registry(Tables(spark, data_dir))
    warehouse = _open_warehouse(tables, output_dir)
    relabel = partial(relabelled, registry=tables["indicator_registry"])
    relabelled_star = relabel(warehouse.star())
    key_columns = ["run_id", *OBSERVATION]
    change_flag = SparseFlag.of(
        relabelled_star.facts, "is_changed", RUN_INDICATOR, key_columns
    )
    stale_run_dfs = [
        df.select("run_id")
        for df in (
            change_flag.flagged_groups(),
            relabelled_star.indicators.filter("is_changed"),
        )
    ]
    warehouse.correct(union_all(*stale_run_dfs).distinct(), relabel)
    return change_flag.restore(warehouse.star().facts).select(
        *key_columns, "value", *ENRICHMENT_COLUMNS, "is_changed"
    )


def maintain_series_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, keep: int = 2
) -> DataFrame:
    """Reload the active run, relabel all runs, expire old ones, and return the stored series summary.

    This is the routine maintenance job for ``output_dir/warehouse``. Each step commits the summary atomically with
    its facts, so catalogs and metric lookups, which read only the summary, are always consistent.
    The result has one row per series for each remaining run, regardless of the run's ledger status.
    """
    tables = with_checked_registry(Tables(spark, data_dir))
    output_dir = resolve_output_dir(spark, output_dir)
    warehouse = _open_warehouse(tables, output_dir)
    active_run = tables.active_run()
    if active_run.run_id is not None:
        warehouse.adopt(
            active_run, tables.ledger().filter(F.col("run_id") == active_run.run_id)
        )
    warehouse.rewrite(relabelled(warehouse.star(), tables["indicator_registry"]))
    expire_runs(spark, data_dir, output_dir, keep=keep)
    return warehouse.star().inventory(
        "run_id", *SERIES, "row_count", "first_year", "last_year", "indicator_alias"
    )


def relabelled(star: StarTables, registry: DataFrame) -> StarTables:
    """Return the tables with labels recomputed from ``registry``. Facts with no matching indicator keep their labels.

    Adds ``is_changed`` to indicators and facts, which is true if any of the row's labels changed.
    """
    indicator_struct = F.struct(*star.indicators.columns)
    staging_columns = {
        "stored": indicator_struct,
        "source_unit": null_if_blank("source_unit"),
    }
    indicators_df = apply_registry(
        star.indicators.withColumns(staging_columns), registry
    )
    new_labels = F.struct(
        *[F.col(source).alias(name) for name, source in ENRICHMENT_COLUMNS.items()]
    ).alias("new")
    # Materialize the joined catalog first; otherwise Spark overestimates its size and shuffles the facts on every pass.
    facts_df = lookup(
        star.facts,
        materialize_lookup(
            indicators_df.select(*RUN_INDICATOR, new_labels), "meanings"
        ),
        RUN_INDICATOR,
    )
    facts_df = facts_df.withColumn(
        "is_changed",
        F.coalesce(F.struct(*ENRICHMENT_COLUMNS) != F.col("new"), F.lit(False)),
    )
    indicators_df = indicators_df.withColumn("source_unit", F.col("stored.source_unit"))
    return replace(
        star,
        indicators=indicators_df.withColumn(
            "is_changed", indicator_struct != F.col("stored")
        ),
        facts=facts_df.withColumns(
            {
                name: F.expr(f"if(new IS NULL, {name}, new.{name})")
                for name in ENRICHMENT_COLUMNS
            }
        ),
    )


def _open_warehouse(tables: Tables, output_dir: str | None) -> Warehouse:
    """Open the warehouse in the output directory, initializing it from the input star tables if it doesn't exist."""
    warehouse = Warehouse(
        tables.spark, f"{resolve_output_dir(tables.spark, output_dir)}/warehouse"
    )
    if not warehouse.exists():
        warehouse.adopt(tables.star(), tables.ledger())
    return warehouse
