"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key.

    Spark reduces each input partition to one row per key before the shuffle, so skewed keys don't
    overload a task.
    """
    window = Window.partitionBy(*key).orderBy(*map(F.desc, order_by))
    return (
        df.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )
