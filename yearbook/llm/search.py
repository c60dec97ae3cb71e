"""Exact top-k search with a KD-tree per shard.

Vectors are hash-partitioned by id into shards and queries into blocks, so duplicate vectors are distributed
evenly and a task holds one tile (a shard and a block) at a time. Shards are searched in waves that grow fourfold.
Each query's kth best score is its lower bound in the next wave, where it prunes the trees starting at the root.
A wave therefore returns about 3k rows per query, regardless of its number of shards.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.llm.kd_tree import METRICS, KdTree, TopK
from yearbook.plans.latest import get_latest_per_key
from yearbook.plans.scratch import materialize, workspace
from yearbook.plans.tasks import to_matrix

_WAVE_GROWTH = 4
_TASKS_PER_CORE = 4
# Larger components could overflow a score.
_MAX_COMPONENT = 1e150


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    metric: str = "inner_product",
    *,
    exclude_own_id: bool = False,
    shard_size: int = 8192,
    block_size: int = 4096,
    leaf_size: int = 256,
) -> DataFrame:
    """Return the top k ``vectors`` (vec_id, vector) for each row of ``queries`` (query_id, vector).

    The output columns are query_id, rank, vec_id and score. The score is the inner product, or the negative
    squared distance for the ``euclidean`` metric. Integer components give exact scores up to 2**53. Ties go to
    the smaller vec_id. If there are fewer than k vectors, all are returned.

    A row is dropped if its id or vector is null, or if a component is null, non-finite or above 1e150 in magnitude.
    Shorter vectors, including empty ones, are zero-padded. Rows are deduplicated by id, keeping the greatest
    vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    if metric not in METRICS or min(k, shard_size, block_size) < 1 or leaf_size < 2:
        raise ValueError(
            f"sizes must be positive, leaf_size at least 2 and the metric one of {list(METRICS)}"
        )
    spark = vectors.sparkSession

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, k, metric, exclude_own_id, leaf_size)

    with workspace(spark, "top-k") as checkpoint:
        queries, vectors = checkpoint(
            _prepare_vectors(queries, "query_id"), "queries"
        ), checkpoint(_prepare_vectors(vectors, "vec_id"), "vectors")
        (n_queries, query_dim), (n_vectors, vector_dim) = _get_matrix_shape(
            queries
        ), _get_matrix_shape(vectors)
        n_blocks = max(math.ceil(n_queries / block_size), 1)
        n_shards = max(math.ceil(n_vectors / shard_size), 1)
        padded = F.concat(
            "vector",
            F.array_repeat(F.lit(0.0), max(query_dim, vector_dim) - F.size("vector")),
        )
        queries = queries.withColumns(
            {"vector": padded, "block": _hash_partition_id("query_id", n_blocks)}
        )
        vectors = vectors.withColumns(
            {"vector": padded, "shard": _hash_partition_id("vec_id", n_shards)}
        )

        top_k_df = spark.range(0).selectExpr(
            "id AS query_id", "0 AS rank", "id AS vec_id", "0D AS score"
        )
        n_searched = 0
        while n_searched < n_shards:
            wave = range(n_searched, min(max(n_searched, 1) * _WAVE_GROWTH, n_shards))
            bounds_df = top_k_df.filter(F.col("rank") == k).selectExpr(
                "query_id", "score AS floor", "vec_id AS floor_id"
            )
            wave_queries_df = queries.join(bounds_df, "query_id", "left").withColumn(
                "shard", _explode_range(wave)
            )
            wave_vectors_df = vectors.filter(
                F.col("shard").between(wave[0], wave[-1])
            ).withColumn("block", _explode_range(range(n_blocks)))
            # Cost is driven by the vector products, not the data size, so AQE must not coalesce these partitions.
            n_tasks = count_tasks(
                len(wave), n_blocks, spark.sparkContext.defaultParallelism
            )
            wave_queries_df, wave_vectors_df = (
                df.repartition(n_tasks, "shard", "block")
                for df in (wave_queries_df, wave_vectors_df)
            )
            tiles = wave_queries_df.groupBy("shard", "block").cogroup(
                wave_vectors_df.groupBy("shard", "block")
            )
            candidates_df = tiles.applyInArrow(
                search_shard, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
            )
            top_k_df, n_searched = (
                _rank_top_k(candidates_df.unionByName(top_k_df.drop("rank")), k),
                wave.stop,
            )
            top_k_df = (
                checkpoint(top_k_df, "best")
                if n_searched < n_shards
                else materialize(top_k_df, "top-k")
            )
        return top_k_df


def count_tasks(n_shards: int, n_blocks: int, n_cores: int) -> int:
    """Return a wave's task count, which uses all cores and grows linearly with the data rather than quadratically."""
    return min(n_shards * n_blocks, max(n_shards + n_blocks, _TASKS_PER_CORE * n_cores))


def _prepare_vectors(df: DataFrame, id_column: str) -> DataFrame:
    typed_df = df.select(
        F.col(id_column).cast("long"), F.col("vector").cast("array<double>")
    )
    is_in_range = F.forall(
        "vector", lambda component: F.abs(component) <= _MAX_COMPONENT
    )
    return get_latest_per_key(
        typed_df.filter(F.col(id_column).isNotNull() & is_in_range),
        [id_column],
        "vector",
    )


def _get_matrix_shape(df: DataFrame) -> tuple[int, int]:
    return df.agg(F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))).first()


def _hash_partition_id(id_column: str, n_partitions: int) -> Column:
    return F.pmod(F.xxhash64(id_column), F.lit(n_partitions)).cast("int")


def _explode_range(values: range) -> Column:
    return F.explode(F.sequence(F.lit(values[0]), F.lit(values[-1])))


def _rank_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _search_shard(
    query_block: pa.Table,
    shard: pa.Table,
    k: int,
    metric: str,
    exclude_own_id: bool,
    leaf_size: int,
) -> pa.Table:
    query_ids = query_block["query_id"].to_numpy()
    floor_ids = query_block["floor_id"].fill_null(np.iinfo(np.int64).min).to_numpy()
    neighbours = TopK(query_block["floor"].fill_null(-np.inf).to_numpy(), floor_ids, k)
    if query_block.num_rows and shard.num_rows:
        tree = KdTree(shard["vec_id"].to_numpy(), to_matrix(shard["vector"]), leaf_size)
        tree.search(
            to_matrix(query_block["vector"]),
            neighbours,
            METRICS[metric],
            query_ids if exclude_own_id else None,
        )
    query_indices, vec_ids, scores = neighbours.above_floor()
    return pa.table(
        {"query_id": query_ids[query_indices], "vec_id": vec_ids, "score": scores}
    )
