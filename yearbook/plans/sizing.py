"""Task sizing based on in-memory row size.

Spark sizes tasks by compressed bytes. Facts and pages compress by 20x or more, so a default-sized task would
sort or aggregate gigabytes. Setting the partition count explicitly scales the number of tasks with the data instead.
"""

import json
import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TASK_BYTES_SETTING = "spark.yearbook.bytesPerTask"
_DEFAULT_TASK_BYTES = 64 * 2**20
# To use idle cores, tasks may shrink to this fraction of the target size.
_MIN_TASK_FRACTION = 1 / 32

# Approximate size of a row with a key and a few measures in a sort buffer or hash table.
NARROW_ROW_BYTES = 160


def get_task_bytes(spark: SparkSession) -> int:
    """Return the target task size in uncompressed bytes."""
    return int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))


def estimate_task_count(
    spark: SparkSession, row_count: int, row_bytes: int = NARROW_ROW_BYTES
) -> int:
    """Estimate the number of tasks to use for ``row_count`` rows."""
    full_tasks = row_count * row_bytes / get_task_bytes(spark)
    return max(
        math.ceil(full_tasks),
        min(
            spark.sparkContext.defaultParallelism,
            math.ceil(full_tasks / _MIN_TASK_FRACTION),
        ),
        1,
    )


def repartition_by_folder(
    df: DataFrame, folder: Column, folder_bytes: Mapping[str, int], key: str
) -> DataFrame:
    """Repartition evenly based on the size of each output ``folder``, adding the partition ID as ``_task``.

    Small folders share a task and large ones are split by ``key``, so the file count is roughly the number of folders
    plus the number of tasks. Rows with the same folder and key go to the same partition.
    """
    spark = df.sparkSession
    total_bytes = sum(folder_bytes.values())
    num_tasks = estimate_task_count(spark, total_bytes, row_bytes=1)
    byte_ranges = dict(
        zip(
            folder_bytes,
            zip(accumulate(folder_bytes.values(), initial=0), folder_bytes.values()),
        )
    )
    byte_ranges = F.from_json(
        F.lit(json.dumps(byte_ranges)), "MAP<STRING, ARRAY<BIGINT>>"
    )
    task_id = F.expr(
        f"int((_span[0] + pmod(xxhash64({key}), greatest(_span[1], 1))) div {total_bytes // num_tasks + 1})"
    )
    with_range = df.withColumn("_span", F.try_element_at(byte_ranges, folder))
    return with_range.select(
        *df.columns, F.coalesce(task_id, F.lit(0)).alias("_task")
    ).repartitionById(num_tasks, "_task")
