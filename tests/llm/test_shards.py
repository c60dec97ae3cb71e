"""Test that shards are ordered by key and balanced by load, even on skewed data."""

from itertools import pairwise

from pyspark.sql import functions as F

from tests.llm.support import table
from yearbook.llm import shards
from yearbook.llm.shards import plan_balanced_shards

KEYS_SCHEMA = "id BIGINT, load BIGINT"


def collect_shard_spans(keys_df, ranges):
    by_shard = ranges.deal(keys_df, ["id"], F.lit(0)).groupBy(
        F.spark_partition_id().alias("shard")
    )
    spans_df = by_shard.agg(
        F.min("id").alias("first"),
        F.max("id").alias("last"),
        F.sum("load").alias("load"),
    )
    return sorted(spans_df.collect())


def test_balances_skewed_load_across_ordered_shards(spark):
    keys_df = spark.range(200_000).selectExpr(
        "id", "if(id BETWEEN 5000 AND 5999, 1000L, 1L) AS load"
    )
    ranges = plan_balanced_shards(keys_df, ["id"], capacity=100_000)
    spans = collect_shard_spans(keys_df, ranges)
    assert len(spans) == 12 and sum(shard.load for shard in spans) == 1_199_000
    assert all(85_000 < shard.load < 115_000 for shard in spans)
    assert all(previous.last < current.first for previous, current in pairwise(spans))
    assert (
        plan_balanced_shards(keys_df.repartition(7), ["id"], capacity=100_000) == ranges
    )


def test_no_empty_shards_with_oversized_rows_duplicate_keys_or_null_keys(spark):
    keys_df = table(
        spark, KEYS_SCHEMA, [(None, 10), (1, 1000), *[(2, 1)] * 50, (3, 10)]
    )
    assert collect_shard_spans(
        keys_df, plan_balanced_shards(keys_df, ["id"], capacity=10)
    ) == [
        (0, None, None, 10),
        (1, 1, 1, 1000),
        (2, 2, 2, 50),
        (3, 3, 3, 10),
    ]


def test_shards_exceed_capacity_without_dropping_rows_at_max_shard_count(
    spark, monkeypatch
):
    monkeypatch.setattr(shards, "MAX_SHARDS", 4)
    keys_df = spark.range(100).selectExpr("id", "1L AS load")
    assert [
        shard.load
        for shard in collect_shard_spans(
            keys_df, plan_balanced_shards(keys_df, ["id"], capacity=1)
        )
    ] == [25] * 4


def test_handles_total_load_beyond_64_bits_and_empty_input(spark):
    keys_df = table(spark, KEYS_SCHEMA, [(key, 2**62) for key in range(8)])
    assert plan_balanced_shards(keys_df, ["id"], capacity=2**64).cuts == [(0, 4)]
    assert not plan_balanced_shards(
        table(spark, KEYS_SCHEMA), ["id"], capacity=10, at_least=4
    ).cuts
