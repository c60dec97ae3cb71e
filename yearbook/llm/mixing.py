"""Sample a corpus to meet target token shares by source, language and topic simultaneously.

Documents are aggregated into cells, one per combination of categories. Iterative proportional fitting (raking) then
rescales the cells' sampling probabilities to match each column's target shares in turn, until all are met. Only
the cells are shuffled, so the size of a source doesn't matter, and a category with very many cells, such as one
language across millions of hosts, is aggregated in parallel. Everything runs in Spark SQL.
"""

import logging
import math
from collections.abc import Mapping
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.plans.joins import lookup
from yearbook.plans.ranking import rows_per_task
from yearbook.plans.scratch import Materializer, materialize, release_tables, workspace

logger = logging.getLogger(__name__)

_SWEEPS_PER_CHECK = 8


class TemperatureWeights(NamedTuple):
    """Weight each value by its token share raised to ``exponent``: 1 preserves the shares, and 0 makes them uniform.

    Values below ``rare_share`` are boosted no more than a value at that share, as they have too few tokens for more.
    ``within`` names an earlier target, and the weights are then normalised within each of its values. This suits
    topics, which mostly belong to one language, so independent topic shares would conflict with the language shares.
    """

    exponent: float
    rare_share: float = 0.05
    within: str | None = None


# Maps each column to the weights of its values. Unlisted values get a weight of 0.
Targets = Mapping[str, Mapping[str | None, float] | TemperatureWeights]


def build_sampling_plan(
    documents: DataFrame, targets: Targets, token_share: float, tolerance: float = 1e-3
) -> DataFrame:
    """Build a plan to sample ``token_share`` of all ``n_tokens``: cell (one value per target), share, probability, gap.

    Weights are normalised over the values present. Probabilities are capped at 1, so no document is sampled twice.
    ``gap`` is the largest remaining relative error among the cell's target shares. Raking continues until it is
    within ``tolerance``, with no iteration limit. If the probabilities converge before that, the targets are
    infeasible for this corpus and a warning is logged.
    """
    explicit_weights = [
        target.values() for target in targets.values() if isinstance(target, Mapping)
    ]
    if not (
        targets
        and 0 < token_share <= 1
        and all(0 <= weight < math.inf for weight in chain(*explicit_weights))
    ):
        raise ValueError(
            "mixing needs targets, weights that aren't negative, and a token share within (0, 1]"
        )
    spark = documents.sparkSession
    token_sum = F.sum(F.greatest("n_tokens", F.lit(0))).alias("tokens")
    cells = materialize(documents.groupBy(_cell_key(targets)).agg(token_sum), "cells")
    total_tokens, n_cells = cells.agg(F.sum("tokens"), F.count("*")).first()
    fits_one_task = n_cells <= rows_per_task(cells)
    plan = cells.selectExpr(
        "cell",
        f"tokens / {total_tokens or 1} AS share",
        f"{float(token_share)}D AS probability",
    )
    with workspace(spark, "goals") as materializer:
        plan = materialize(
            _with_target_shares(
                plan,
                targets,
                token_share,
                _CategoryAggregator(fits_one_task, materializer),
            ),
            "mixing-plan",
        )

    max_error = max_change = math.inf
    while max_error > tolerance and max_change >= max_error * tolerance:
        with workspace(spark, "raking") as materializer:
            raked = plan.withColumn("before", F.col("probability"))
            for _ in range(_SWEEPS_PER_CHECK):
                raked = _run_raking_sweep(
                    raked, targets, _CategoryAggregator(fits_one_task, materializer)
                )
            previous_plan, plan = plan, materialize(raked, "mixing-plan")
        release_tables(previous_plan)
        # Increases are relative and decreases absolute: a small probability can grow a lot, but only fall to zero.
        change = F.expr(
            "if(share > 0, greatest(try_divide(probability, before) - 1, before - probability), 0)"
        )
        max_error, max_change = (
            value or 0.0 for value in plan.agg(F.max("gap"), F.max(change)).first()
        )
    if max_error > tolerance:
        logger.warning(
            "the corpus can't supply the mixing targets; the worst share is off by %.1f%%",
            100 * max_error,
        )
    return plan.select("cell", "share", "probability", "gap")


def sample_mixture(
    documents: DataFrame, targets: Targets, token_share: float, seed: int = 0
) -> DataFrame:
    """Add ``probability`` and ``selected`` to rows with doc_id, n_tokens and the target columns.

    See `build_sampling_plan` for the probabilities. Sampling hashes the seed and the doc_id, so it gives the same
    result across retries and for duplicate rows, whose tokens are all counted. Rows with a null doc_id hash their
    cell and n_tokens instead. A null category is treated as a separate value. Null or negative n_tokens count as 0,
    and such rows are sampled like the rest of their cell. Existing columns with the two output names are
    overwritten, and all others are preserved. Empty input returns no rows.
    """
    plan = build_sampling_plan(documents, targets, token_share).select(
        "cell", "probability"
    )
    fallback_key = F.when(
        F.col("doc_id").isNull(), F.struct(_cell_key(targets), "n_tokens")
    )
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", fallback_key), 11)
        / 2.0**53
    )
    rows = lookup(
        documents.select(
            _cell_key(targets), draw.alias("draw"), F.struct("*").alias("row")
        ),
        plan,
        ["cell"],
    )
    output_row = F.col("row").withField("probability", F.col("probability"))
    output_row = output_row.withField("selected", F.col("draw") < F.col("probability"))
    return rows.select(output_row.alias("row")).select("row.*")


class _CategoryAggregator(NamedTuple):
    """Sums cells by category, using a shuffle-free window if they fit in one task, else an aggregate and join."""

    fits_one_task: bool
    keep: Materializer

    def add(
        self, plan: DataFrame, name: str, amount: Column, indices: list[int]
    ) -> DataFrame:
        """Add column ``name``: the sum of ``amount`` over all cells with the same key values at ``indices``."""
        category = F.concat(
            F.slice("cell", 1, 0), *[F.slice("cell", index + 1, 1) for index in indices]
        )
        if self.fits_one_task:
            return plan.coalesce(1).withColumn(
                name, F.sum(amount).over(Window.partitionBy(category))
            )
        cells = self.keep(plan.withColumn("category", category), "cells")
        sums = self.keep(
            cells.groupBy("category").agg(F.sum(amount).alias(name)), "margins"
        )
        return lookup(cells.drop(name), sums, ["category"]).drop("category")


def _cell_key(targets: Targets) -> Column:
    """Build a null-safe join key from the target columns. Null elements compare equal inside arrays."""
    return F.array(*(F.col(name).cast("string") for name in targets)).alias("cell")


def _category_indices(targets: Targets, name: str) -> list[int]:
    """Return the cell key indices that define a target's category, with the target's own index last."""
    return [
        list(targets).index(column)
        for column in (getattr(targets[name], "within", None), name)
        if column
    ]


def _target_weight(
    target: Mapping[str | None, float] | TemperatureWeights,
    value: Column,
    share: Column,
) -> Column:
    if isinstance(target, TemperatureWeights):
        weight = share * F.pow(
            F.greatest(share, F.lit(target.rare_share)), target.exponent - 1.0
        )
        return F.when(share > 0, weight)
    entries = [
        (F.lit(str(name)), F.lit(float(weight)))
        for name, weight in target.items()
        if name is not None
    ]
    explicit_weight = F.try_element_at(
        F.create_map(*chain(*entries)).cast("map<string, double>"), value
    )
    weight = F.when(value.isNull(), float(target.get(None, 0))).otherwise(
        F.coalesce(explicit_weight, F.lit(0.0))
    )
    return F.when((share > 0) | (weight == 0), weight)


def _with_target_shares(
    plan: DataFrame, targets: Targets, token_share: float, sums: _CategoryAggregator
) -> DataFrame:
    """For each target, add the share of all tokens to sample from the cell's category; null if none are available."""
    for name, target in targets.items():
        *parent_indices, index = _category_indices(targets, name)
        marginals = sums.add(
            sums.add(plan, "supply", F.col("share"), [*parent_indices, index]),
            "whole",
            F.col("share"),
            parent_indices,
        )
        weighted = marginals.withColumn(
            "weight",
            _target_weight(
                target, F.col("cell")[index], F.try_divide("supply", "whole")
            ),
        )
        # Prorate each category's weight across its cells so that it is counted only once.
        totals = sums.add(
            weighted,
            "weights",
            F.expr("weight * try_divide(share, supply)"),
            parent_indices,
        )
        fraction = F.expr("if(weight = 0, 0, try_divide(weight, weights))")
        target_share = fraction * (
            F.col(f"goal_{parent_indices[0]}") if parent_indices else token_share
        )
        plan = totals.select(*plan.columns, target_share.alias(f"goal_{index}"))
    return plan


def _run_raking_sweep(
    plan: DataFrame, targets: Targets, sums: _CategoryAggregator
) -> DataFrame:
    """Rescale the probabilities to match each target in turn, skipping categories with a null target share."""
    plan = plan.withColumn("gap", F.lit(0.0))
    for index, name in enumerate(targets):
        marginals = sums.add(
            plan,
            "expected",
            F.expr("share * probability"),
            _category_indices(targets, name),
        )
        factor = (
            f"if(goal_{index} = 0, 0, coalesce(try_divide(goal_{index}, expected), 1))"
        )
        plan = marginals.selectExpr(
            "* EXCEPT (expected, probability, gap)",
            f"least(1, probability * {factor}) AS probability",
            f"greatest(gap, abs(try_divide(expected, goal_{index}) - 1)) AS gap",
        )
    return plan
