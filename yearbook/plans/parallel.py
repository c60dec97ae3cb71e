"""Parallelism helpers: concurrent actions and repartitioning of small inputs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from yearbook.sources import files

# Spark's default minimum input split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def spread(df: DataFrame, sized_like: DataFrame | None = None) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are unchanged.

    A stream has no known size, so it is only repartitioned if the ``sized_like`` table is small.
    """
    spark = df.sparkSession
    reference_df = df if sized_like is None else sized_like
    num_cores = spark.sparkContext.defaultParallelism
    paths = [] if reference_df.isStreaming else reference_df.inputFiles()
    if (
        0 < len(paths) < num_cores
        and sum(files.size(spark, path) for path in paths)
        < num_cores * _MIN_SPLIT_BYTES
    ):
        return df.repartition(num_cores)
    return df
