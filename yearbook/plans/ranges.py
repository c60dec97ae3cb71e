"""Range partitioning without evaluating the input twice.

Spark's built-in range partitioning evaluates its entire input an extra time to sample it. Here the split points
come from a sample of just the keys, which the caller can compute from a cheaper plan and reuse across tables.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# With this many sampled keys per range, range sizes vary by about 12.5%.
SAMPLES_PER_RANGE = 64


@dataclass(frozen=True)
class BucketRanges:
    """Buckets split into key ranges. Each split point in ``cuts`` is a range's inclusive (bucket, *key) lower bound."""

    buckets: int = 1
    cuts: Sequence[tuple] = ()

    @classmethod
    def of_sample(
        cls, sample: Sequence[tuple], num_ranges: int, num_buckets: int = 1
    ) -> Self:
        """Build about ``num_ranges`` balanced ranges from a uniform sample of (bucket, *key).

        Larger buckets get more ranges.
        """
        sorted_sample = sorted(
            sample, key=lambda key: [(value is not None, value) for value in key]
        )
        split_points = []
        for _, group in groupby(sorted_sample, lambda key: key[0]):
            keys = list(group)
            # Bias rounding downwards so that sampling noise doesn't split an average-sized bucket.
            num_splits = int(num_ranges * len(keys) / len(sample) + 0.25)
            split_points += dict.fromkeys(
                keys[len(keys) * i // num_splits] for i in range(1, num_splits)
            )
        return cls(num_buckets, split_points)

    def deal(self, df: DataFrame, key: Sequence[str], bucket: Column) -> DataFrame:
        """Repartition into one partition per range. Rows with the same key go to the same partition."""
        partition_id = bucket
        if self.cuts:
            row_key = F.struct(bucket.alias("_bucket"), *key)
            array_type = df.select(F.array(row_key)).schema[0].dataType
            bounds = F.from_json(
                F.lit(
                    json.dumps(
                        [dict(zip(["_bucket", *key], bound)) for bound in self.cuts]
                    )
                ),
                array_type,
            )

            def binary_search_step(index: Column, step: Column) -> Column:
                return F.when(
                    F.get(bounds, index + step - 1) <= row_key, index + step
                ).otherwise(index)

            steps = [2**power for power in reversed(range(len(self.cuts).bit_length()))]
            partition_id = bucket + F.aggregate(
                F.lit(steps), F.lit(0), binary_search_step
            )
        return df.repartitionById(self.buckets + len(self.cuts), partition_id)
