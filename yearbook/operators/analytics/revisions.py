"""Change tracking for observations across runs: diffs, value history and upserts."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from yearbook.functions.rules import first_matching_rule
from yearbook.panel import OBSERVATION
from yearbook.plans.joins import lookup
from yearbook.plans.latest import get_latest_per_key
from yearbook.plans.sizing import estimate_task_count
from yearbook.sources.star import Run, filter_loaded_runs


def run_revisions(old_run: Run, new_run: Run) -> DataFrame:
    """Return one row per observation that differs between two runs, with the change type in ``change``."""
    old_facts, new_facts = (
        run.facts.selectExpr(
            *OBSERVATION, f"value AS {side}_value", f"true AS in_{side}"
        )
        for side, run in (("old", old_run), ("new", new_run))
    )
    change_type = first_matching_rule(
        added="in_old IS NULL",
        removed="in_new IS NULL",
        filled="old_value IS NULL AND new_value IS NOT NULL",
        withdrawn="old_value IS NOT NULL AND new_value IS NULL",
        revised="old_value != new_value",
    )
    changed = (
        old_facts.join(new_facts, OBSERVATION, "full")
        .withColumn("change", change_type)
        .filter("change IS NOT NULL")
    )
    return changed.select(
        *OBSERVATION,
        old_run.id_column().alias("old_run_id"),
        new_run.id_column().alias("new_run_id"),
        "change",
        "old_value",
        "new_value",
        F.expr(
            "try_divide(100 * (new_value - old_value), abs(old_value)) AS percent_revision"
        ),
    )


def value_history(facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each observation's value across loaded runs, in one shuffle.

    An observation missing from a run does not close its current version, since runs differ in scope.
    """
    runs = filter_loaded_runs(ledger).select("run_id", "loaded_at")
    loaded_facts = lookup(
        facts.select("run_id", *OBSERVATION, "value"), runs, ["run_id"], "inner"
    )
    history_window = Window.partitionBy(*OBSERVATION).orderBy("loaded_at", "run_id")
    numbered = loaded_facts.withColumns(
        {
            "fact_no": F.row_number().over(history_window),
            "previous_value": F.lag("value").over(history_window),
            "previous_run_id": F.lag("run_id").over(history_window),
            "fact_count": F.count("*").over(_with_unbounded_frame(history_window)),
            "final_run_id": F.last("run_id").over(
                _with_unbounded_frame(history_window)
            ),
        }
    )
    # Keep only the first fact of each version. A version ends just before the next one starts.
    version_starts = numbered.filter(
        "fact_no = 1 OR value IS DISTINCT FROM previous_value"
    )
    next_fact_no = F.coalesce(
        F.lead("fact_no").over(history_window), F.col("fact_count") + 1
    )
    return version_starts.select(
        *OBSERVATION,
        F.row_number().over(history_window).alias("version"),
        "value",
        F.col("run_id").alias("first_run_id"),
        F.coalesce(
            F.lead("previous_run_id").over(history_window), "final_run_id"
        ).alias("last_run_id"),
        (next_fact_no - F.col("fact_no")).cast("int").alias("run_count"),
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(history_window).alias("valid_to"),
    )


def merge_observations(
    panel: DataFrame, changes: DataFrame, change_count: int | None = None
) -> DataFrame:
    """Upsert the latest change per key into a panel, even if its value is null. Rows are never deleted.

    A shuffle hash join avoids sorting the panel. Each task holds its changes in a hash table, so the partition
    count scales with the row count. Pass ``change_count`` (exact or an overestimate) to skip counting ``changes``.
    """
    num_partitions = estimate_task_count(
        panel.sparkSession,
        max(panel.count(), changes.count() if change_count is None else change_count),
    )
    panel = panel.repartition(num_partitions, *OBSERVATION)
    changes = changes.repartition(num_partitions, *OBSERVATION)
    # Most keys share a prefix. Sorting by their hash first compares integers instead of strings.
    hashed = changes.withColumn("_digest", F.xxhash64(*OBSERVATION))
    latest_changes = get_latest_per_key(
        hashed, ["_digest", *OBSERVATION], "loaded_at", "run_id"
    )
    merged = panel.selectExpr(
        *OBSERVATION, "value AS previous_value", "run_id AS previous_run_id"
    ).join(
        latest_changes.select(*OBSERVATION, "value", "run_id").hint("shuffle_hash"),
        OBSERVATION,
        "full",
    )
    action = first_matching_rule(
        kept="run_id IS NULL",
        inserted="previous_run_id IS NULL",
        confirmed="value <=> previous_value",
        otherwise="updated",
    )
    return merged.select(
        *OBSERVATION,
        F.expr("if(run_id IS NULL, previous_value, value) AS value"),
        F.coalesce("run_id", "previous_run_id").alias("run_id"),
        action.alias("action"),
        "previous_value",
    )


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
