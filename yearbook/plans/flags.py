"""Propagate a boolean column between two copies of a large table without joining them."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.plans.bounds import MAX_BROADCAST_ROWS
from yearbook.plans.joins import lookup
from yearbook.plans.scratch import materialize


@dataclass(frozen=True)
class SparseFlag:
    """A boolean column encoded as each group's majority value plus the keys of the rows that differ from it.

    When groups are mostly uniform, both tables are small enough to broadcast and the large table isn't shuffled.
    Even without a broadcast it isn't sorted. The encoding is lossless for any distribution and stores at most half
    the keys. Only a few rows may differ solely in the last key column, such as the years of a series.
    """

    name: str
    group: Sequence[str]
    key: Sequence[str]
    groups: DataFrame
    exceptions: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, name: str, group_cols: Sequence[str], key: Sequence[str]
    ) -> Self:
        """Encode column ``name`` in two scans. It and ``key``, which includes ``group_cols``, must be non-null."""
        agg_exprs = [
            f"2 * count_if({name}) > count(*) AS _usual",
            f"bool_or({name}) AS _any",
        ]
        groups = materialize(
            df.groupBy(*group_cols).agg(*map(F.expr, agg_exprs)), "groups"
        )
        exceptions = lookup(df, groups, group_cols, "inner").filter(
            F.col(name) != F.col("_usual")
        )
        return cls(
            name,
            group_cols,
            key,
            groups,
            materialize(exceptions.select(*key).distinct(), "exceptions"),
        )

    def flagged_groups(self) -> DataFrame:
        """Return the groups with at least one flagged row."""
        return self.groups.filter("_any").select(*self.group)

    def restore(self, df: DataFrame) -> DataFrame:
        """Add the flag column to a DataFrame with the same keys. The flag is null for unknown groups."""
        with_majority = lookup(df, self.groups, self.group)
        *key_prefix, last_key_col = self.key
        exception_lists = self.exceptions.groupBy(*key_prefix).agg(
            F.collect_list(last_key_col).alias("_unusual")
        )
        # Keys compress so well that Spark can't rely on file size to decide whether to broadcast them.
        join_hint = (
            "broadcast"
            if self.exceptions.count() <= MAX_BROADCAST_ROWS
            else "shuffle_hash"
        )
        joined = lookup(with_majority, exception_lists.hint(join_hint), key_prefix)
        is_exception = F.expr(f"array_contains(_unusual, {last_key_col}) IS TRUE")
        return joined.select(
            *df.columns, (F.col("_usual") != is_exception).alias(self.name)
        )
