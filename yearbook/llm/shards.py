"""Load-balanced range partitioning for skewed data, where row sizes can differ by a factor of a million.

Spark's range partitioning balances row counts, so a range of books produces a far larger shard than a range of
short posts. This module samples each key with probability proportional to its load. Sampling uses a hash of the
key, so the boundaries are independent of input partitioning and task retries.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.plans.ranges import SAMPLES_PER_RANGE, BucketRanges

# Limit the number of boundaries in the plan and of keys collected to the driver. Past the limits, shards grow instead.
MAX_SHARDS = 2**16
_MIN_SAMPLE, _MAX_SAMPLE = 2**13, 2**20


def plan_balanced_shards(
    keys: DataFrame, key: Sequence[str], capacity: int, at_least: int = 1
) -> BucketRanges:
    """Compute key ranges whose integer ``load`` sums to about ``capacity``, or less to produce ``at_least`` shards.

    Rows with the same key stay together, and nulls sort first. A key whose load exceeds one shard replaces several,
    giving fewer ranges rather than empty ones. Empty input returns a single range.
    """
    total_load = keys.agg(F.sum(F.col("load").cast("decimal(20)"))).first()[0]
    if not total_load:
        return BucketRanges()
    n_shards = min(max(math.ceil(total_load / capacity), at_least), MAX_SHARDS)
    load_per_sample = math.ceil(
        total_load / min(max(n_shards * SAMPLES_PER_RANGE, _MIN_SAMPLE), _MAX_SAMPLE)
    )

    # Each sampled row has weight load_per_sample. Heavier rows are always sampled and weighted by their own load.
    sampled_df = keys.filter(
        F.pmod(F.xxhash64(*key), F.lit(load_per_sample)) < F.col("load")
    )
    weight = (
        F.sum(F.greatest("load", F.lit(load_per_sample)).cast("decimal(20)"))
        .cast("double")
        .alias("load")
    )
    sample = sampled_df.groupBy(*key).agg(weight).toArrow()
    sample = sample.sort_by(
        [(name, "ascending") for name in key], null_placement="at_start"
    )
    loads = sample["load"].to_numpy()
    shard_ids = (np.cumsum(loads) - loads / 2) * n_shards // loads.sum()
    boundaries = sample.select(list(key)).take(np.flatnonzero(np.diff(shard_ids)) + 1)
    return BucketRanges(cuts=[(0, *row.values()) for row in boundaries.to_pylist()])
