"""Validate and publish manually edited settings before jobs load them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.operators.audits import settings
from yearbook.plans.joins import union_all
from yearbook.sources.reports import resolve_output_dir
from yearbook.sources.settings import DRAFT_ARRAY_COLUMNS, SettingsStore
from yearbook.sources.tables import Tables

_ROW_COUNT_COLUMNS = {
    table: column.replace("_entries", "_rows")
    for table, column in DRAFT_ARRAY_COLUMNS.items()
}


def publish_settings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate settings drafts, store the error-free ones in ``output_dir/settings``, and report on every draft.

    The latest stored draft is ``current``: jobs whose data directory contains this store load its four tables
    instead of the directory's own. Other drafts are ``superseded`` or ``refused``. Warnings are non-blocking, and
    validation results are retained for all drafts. Each draft is validated once, so publishing is idempotent.
    """
    tables = Tables(spark, data_dir)
    store = SettingsStore(spark, f"{resolve_output_dir(spark, output_dir)}/settings")
    # Force a sort-merge join: the store grows with the drafts but compresses so well that Spark would broadcast it.
    new_drafts_df = tables["settings_drafts"].join(
        store.verdicts().hint("merge"), "draft_id", "left_anti"
    )
    if not new_drafts_df.isEmpty():
        store.add(
            new_drafts_df, settings.check_drafts(new_drafts_df, tables.active_run())
        )

    versions_df = union_all(
        *[
            store.versions(table).withColumn("setting", F.lit(table))
            for table in DRAFT_ARRAY_COLUMNS
        ]
    )
    summary_df = versions_df.groupBy("draft_id").agg(
        *[
            F.count_if(F.col("setting") == table).alias(name)
            for table, name in _ROW_COUNT_COLUMNS.items()
        ],
        F.expr("max(if(enabled AND role = 'target', alias, NULL)) AS target_alias"),
    )
    is_current = (
        F.col("draft_id") == store.newest_accepted().select("draft_id").scalar()
    )
    outcome = (
        F.when(F.col("errors") > 0, "refused")
        .when(is_current, "current")
        .otherwise("superseded")
    )
    outcomes_df = store.verdicts().select(
        "draft_id", "saved_at", outcome.alias("outcome"), "errors", "warnings"
    )
    return outcomes_df.join(summary_df.hint("merge"), "draft_id", "left").fillna(
        0, list(_ROW_COUNT_COLUMNS.values())
    )
