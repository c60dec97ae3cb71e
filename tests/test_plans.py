"""Test the query plans used for large and skewed data, lowering thresholds to trigger them."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_matches_sql
from tests.support.session import NO_BROADCASTS, settings
from yearbook.errors import ConfigurationError, LimitError
from yearbook.operators.analytics import queries, sql
from yearbook.operators.ingest.queries import normalize_observations
from yearbook.plans import ranking
from yearbook.plans.bounds import collect_bounded, materialize_lookup
from yearbook.plans.joins import lookup
from yearbook.plans.latest import get_latest_per_key
from yearbook.plans.scratch import (
    get_fallback_dir,
    materialize,
    release_tables,
    workspace,
)
from yearbook.sources import files


@pytest.fixture(scope="module")
def uneven():
    """Return groups with skewed sizes. A single value accounts for a third of the largest group."""
    rng = np.random.default_rng(8)
    groups = {
        "large": [*rng.normal(size=1400).round(2), *[0.25] * 700],
        "distinct": rng.normal(size=501),
        "halves": [1.0] * 200 + [2.0] * 200,
        "zeros": [0.0, -0.0] * 150,
        "single": [5.0],
    }
    rows = [(key, value) for key in groups for value in groups[key]]
    return pd.DataFrame(rows, columns=["key", "value"]).reset_index()


@pytest.mark.parametrize(
    "rows_per_task", [100, 10_000], ids=["in bands", "in one window"]
)
def test_ranks_and_medians_are_exact(spark, uneven, rows_per_task):
    df = spark.createDataFrame(uneven)
    with settings(spark, {ranking.ROWS_PER_TASK_SETTING: str(rows_per_task)}):
        ranked = (
            ranking.rank_within_groups(df, ["key"], "value", ["index"])
            .toPandas()
            .set_index("index")
            .sort_index()
        )
        medians = (
            ranking.compute_group_medians(df, ["key"], "value", ["index"])
            .toPandas()
            .set_index("key")
            .sort_index()
        )
        with_position_df = df.selectExpr("*", "double(index) AS place")
        mean_ranks = ranking.compute_mean_ranks(
            with_position_df, ["key"], ["place", "value"], ["index"], 2100, len(uneven)
        ).collect()
    groups = uneven.groupby("key").value
    assert sorted(mean_ranks) == sorted(
        zip(uneven.key, groups.cumcount() + 1, groups.rank())
    )
    assert list(ranked["rank"]) == list(groups.rank(method="dense", ascending=False))
    assert list(ranked.rows_below) == list(groups.rank(method="min") - 1)
    assert list(ranked.rows_below + ranked.rows_tied) == list(groups.rank(method="max"))
    for column, statistic in (
        ("group_size", "count"),
        ("mean", "mean"),
        ("median", "median"),
    ):
        assert list(ranked[column]) == pytest.approx(list(groups.transform(statistic)))
    assert list(medians["median"]) == pytest.approx(list(groups.median()))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.peer_benchmark, sql.PEER_BENCHMARK),
        (queries.change_outliers, sql.CHANGE_OUTLIERS),
        (queries.correlation_spearman, sql.TARGET_SPEARMAN),
    ],
    ids=["peers", "outliers", "spearman"],
)
def test_queries_match_reference_sql_with_range_bucketing(
    spark, data_dir, query, statement
):
    with settings(spark, {ranking.ROWS_PER_TASK_SETTING: "2"}):
        assert_matches_sql(query(spark, data_dir), statement, data_dir)


def test_range_buckets_respect_row_limit_with_skewed_values(spark, uneven):
    with settings(spark, {ranking.ROWS_PER_TASK_SETTING: "100"}):
        bucketed_df = ranking._with_bands(
            spark.createDataFrame(uneven), ["key"], "value", ["index"]
        )
    assert ranking.get_max_group_size(bucketed_df, ["key", "_band", "_salt"]) <= 100


def test_bucket_search_plan_stays_small_with_many_boundaries(
    spark, plan_of, monkeypatch
):
    plans = {}

    def capture_plan_and_materialize(df, label):
        plans[label] = plan_of(df)
        return materialize(df, label)

    monkeypatch.setattr(ranking, "materialize", capture_plan_and_materialize)
    input_df = spark.range(1000).selectExpr(
        "id", "id div 1000 AS key", "double(id) AS value"
    )
    with settings(spark, {ranking.ROWS_PER_TASK_SETTING: "2"}):
        ranking.compute_mean_ranks(input_df, ["key"], ["value"], ["id"], 1000, 1000)
    # Binary search over 62 boundaries takes six steps. Nesting them in one expression would reference `_cuts` hundreds of times.
    assert plans["rank-offsets"].count("_cuts") < 40


def test_lookup_uses_skew_join_despite_aggregation_on_join_key(spark, plan_of):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 512) AS load"
    )
    lookup_df = spark.range(1_000).groupBy(F.col("id").alias("key")).count()
    small_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, NO_BROADCASTS | small_thresholds):
        joined_df = lookup(skewed_df, lookup_df, ["key"])
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in plan_of(joined_df)


def test_lookup_is_broadcast_only_within_row_limit(spark, plan_of):
    with settings(spark, NO_BROADCASTS):
        within_limit_df, over_limit_df = (
            spark.range(50).join(
                materialize_lookup(spark.range(10), "ids", limit), "id"
            )
            for limit in (10, 9)
        )
        assert "BroadcastHashJoin" in plan_of(
            within_limit_df
        ) and "Broadcast" not in plan_of(over_limit_df)
        assert within_limit_df.count() == over_limit_df.count() == 10


def test_collect_bounded_raises_when_limit_exceeded(spark):
    assert len(collect_bounded(spark.range(3), "ids", 3)) == 3
    with pytest.raises(LimitError, match="more than 2 ids"):
        collect_bounded(spark.range(3), "ids", 2)


def test_latest_per_key_deduplicates_before_shuffle(spark, plan_of):
    latest_df = get_latest_per_key(
        spark.range(0, 9, 1, 2).selectExpr("id % 2 AS key", "id"), ["key"], "id"
    )
    assert "Partial" in plan_of(latest_df).partition("Exchange")[2]


def test_scratch_tables_use_shared_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in materialize(spark.range(1), "one").inputFiles()[0]
    )
    assert get_fallback_dir("hdfs:///work", "yarn") == "hdfs:///work"
    with pytest.raises(ConfigurationError):
        get_fallback_dir("file:/work", "yarn")


def test_workspace_deletes_only_its_own_tables(spark):
    with workspace(spark, "steps") as materialize_scoped:
        step_df = materialize_scoped(spark.range(3), "step")
        result_df = materialize(step_df, "result")
        table_dir = step_df.inputFiles()[0].rpartition("/")[0]
        assert files.names(spark, table_dir)
    assert not files.names(spark, table_dir)
    assert result_df.count() == 3


def test_only_scratch_tables_can_be_released(spark, tmp_path):
    scratch_df = materialize(spark.range(3), "spent")
    table_dir = scratch_df.inputFiles()[0].rpartition("/")[0]
    release_tables(scratch_df)
    assert not files.names(spark, table_dir)
    spark.range(3).write.parquet(f"{tmp_path}/given")
    with pytest.raises(KeyError):
        release_tables(spark.read.parquet(f"{tmp_path}/given"))


def test_trends_push_down_run_filter_prune_columns_and_shuffle_once(
    spark, data_dir, plan_of
):
    trends_df = queries.series_trends(spark, data_dir)
    assert plan_of(trends_df).count("Exchange") == 1
    formatted_plan = plan_of(trends_df, "formatted")
    assert "EqualTo(run_id," in formatted_plan and "country_name" not in formatted_plan


def test_page_parsing_pushes_down_filter_and_avoids_python_udfs(
    spark, data_dir, plan_of
):
    formatted_plan = plan_of(normalize_observations(spark, data_dir), "formatted")
    assert (
        "EqualTo(endpoint,observations)" in formatted_plan
        and "Python" not in formatted_plan
    )
