"""Gap detection in integer sequences. Output size depends on the number of gaps, not their length."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearbook.plans.joins import lookup, union_all

# INT values are below 2**31, so this bounds both the rows per block and the boundary rows across all blocks.
_BLOCK_SIZE = 2**16


def find_missing_ranges(
    df: DataFrame, limits: DataFrame, key: Sequence[str], block_size: int = _BLOCK_SIZE
) -> DataFrame:
    """Return one row per key and maximal range of missing numbers (``first`` to ``last``), counting from 1.

    ``df`` contains each key's distinct ``number`` values, and ``limits`` has one row per key with the
    ``highest`` expected number. Missing numbers are never enumerated, so ``highest`` can be any BIGINT.

    To handle skewed keys, successors are first found within blocks. Only the minimum and maximum of each
    block are then compared across blocks.
    """
    limits = limits.select(*key, "highest").filter("highest > 0")
    in_range = lookup(df.select(*key, "number"), limits, key, "inner").filter(
        "number BETWEEN 1 AND highest"
    )
    numbers = union_all(in_range, limits.withColumn("number", F.lit(0).cast("long")))

    block_window = Window.partitionBy(*key, F.expr(f"number div {block_size}")).orderBy(
        "number"
    )
    neighbours = {
        "previous": F.lag("number").over(block_window),
        "next": F.lead("number").over(block_window),
    }
    is_boundary = "previous IS NULL OR next IS NULL"
    candidates = numbers.withColumns(neighbours).filter(
        f"{is_boundary} OR next > number + 1"
    )

    boundary_window = Window.partitionBy(
        *key, F.expr(f"if({is_boundary}, NULL, number div {block_size})")
    ).orderBy("number")
    gap_end = F.coalesce(
        F.coalesce("next", F.lead("number").over(boundary_window)) - 1, "highest"
    )
    return candidates.select(
        *key, F.expr("number + 1 AS first"), gap_end.alias("last")
    ).filter("first <= last")
