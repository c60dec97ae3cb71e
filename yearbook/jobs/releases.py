"""Release Silver runs together with their Gold marts, so that views and dashboards serve one complete run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.operators.audits.settings import refuse_malformed
from yearbook.operators.marts.releases import RELEASED, Release
from yearbook.operators.serving.readiness import READINESS_SCHEMA, register_if_ready
from yearbook.plans.joins import union_all
from yearbook.plans.scratch import materialize
from yearbook.sources.gold import GOLD_COUNTS
from yearbook.sources.local import create_local_df
from yearbook.sources.reports import resolve_output_dir, write_report
from yearbook.sources.silver_store import SilverStore
from yearbook.sources.tables import Tables
from yearbook.sources.warehouse import Warehouse

_COUNT_COLUMNS = ["observations", *GOLD_COUNTS]


def release_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load Silver runs into ``output_dir/warehouse``, each with its own wide mart and metric catalog.

    Runs are read from ``data_dir/silver``, falling back to the star tables in ``data_dir``. A run whose marts
    can't be built is skipped without affecting the others. The rest are loaded in one commit, and a restart skips
    runs that are already released or expired. The latest run is then served, and the ``readiness`` report lists
    any blockers. Returns each run's outcome, with row counts read back from the warehouse.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    tables = Tables(spark, data_dir)
    settings_df = tables["mart_settings"]
    labels_df = tables["country_labels"]
    refuse_malformed(mart_settings=settings_df, country_labels=labels_df)
    silver_store = SilverStore(spark, f"{data_dir}/silver")
    source = (
        silver_store
        if silver_store.batches()
        else Tables(spark, data_dir, only_stored_columns=True)
    )
    silver = source.star().conformed()
    warehouse = Warehouse(spark, f"{output_dir}/warehouse")

    finalized_df = materialize(_get_finalized_runs(warehouse), "settled")
    release = Release(
        silver if finalized_df.isEmpty() else silver.without_runs(finalized_df),
        settings_df,
        labels_df,
    )
    if gold := release.gold():
        warehouse.load_runs(release.star(), source.root, gold)
    readiness = register_if_ready(warehouse)
    write_report(
        create_local_df(spark, [readiness], READINESS_SCHEMA), output_dir, "readiness"
    )

    outcomes_df = union_all(
        _get_finalized_runs(warehouse),
        release.outcomes.filter(F.col("outcome") != RELEASED),
    )
    is_serving = F.col("run_id").eqNullSafe(readiness.run_id) & F.lit(
        readiness.is_ready
    )
    runs_df = silver.row_counts().select("run_id", "loaded_at")
    return (
        runs_df.join(outcomes_df, "run_id")
        .fillna(0, _COUNT_COLUMNS)
        .withColumn("is_serving", is_serving)
    )


def warehouse_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether ``data_dir/warehouse`` can serve its active run, and list anything that is missing."""
    return create_local_df(
        spark,
        [register_if_ready(Warehouse(spark, f"{data_dir}/warehouse"))],
        READINESS_SCHEMA,
    )


def _get_finalized_runs(warehouse: Warehouse) -> DataFrame:
    released_df = warehouse.ledger().filter("catalog_rows IS NOT NULL")
    return union_all(
        released_df.select("run_id", F.lit(RELEASED).alias("outcome"), *_COUNT_COLUMNS),
        warehouse.expired_runs().withColumn("outcome", F.lit("expired")),
    )
