"""Skew-tolerant joins and union helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup ``table`` with few rows per key.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution (AQE) splits
    skewed partitions, but only if the join doesn't share its shuffles with an adjacent aggregate or
    join on the same keys. Adding a hash of the keys to the join keys forces separate shuffles and
    gives the sort a well-distributed leading column.

    The join keys must have the same types on both sides.
    """
    key_hash = F.xxhash64(*keys)
    joined = rows.withColumn("_digest", key_hash).join(
        table.withColumn("_digest", key_hash), ["_digest", *keys], how
    )
    return joined.drop("_digest")


def union_all(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df
