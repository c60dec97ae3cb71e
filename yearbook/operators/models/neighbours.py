"""Exact k-nearest-neighbour search without an all-pairs comparison.

The space is recursively partitioned into cells of bounded size, like a k-d tree with one table per
level. Each query point is first searched within its own cell. This gives an upper bound on the distance
to its neighbours, so only the other cells within that radius need to be searched.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearbook.operators.models.profiles import Profiles
from yearbook.operators.models.vectors import array_sql
from yearbook.plans.bounds import materialize_lookup
from yearbook.plans.joins import lookup, union_all
from yearbook.plans.scratch import materialize
from yearbook.plans.tasks import ColumnBatch, map_groups, to_matrix

CELL_SIZE = 2_048

# A normal distribution's quartiles lie this many standard deviations from its mean.
_QUARTILE_Z_SCORE = 0.6745
_QUERY_BATCH_SIZE = 256


def find_similar_countries(
    profiles: Profiles, num_peers: int = 5, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return each complete profile's nearest other countries, with ``position`` ranked by distance, then country code."""
    points = profiles.complete()
    num_dims = len(profiles.aliases)
    wanted = num_peers + 1
    # Among duplicate points, only the first `wanted` can be selected as peers, and one query covers them all.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("point").orderBy("country_code")
    )
    capped_points = points.withColumn("copy_no", duplicate_rank).filter(
        F.col("copy_no") <= wanted
    )
    candidates = capped_points.selectExpr(
        "country_code", "point", "copy_no = 1 AS is_query", "true AS is_resident"
    )
    candidates, tree_levels = _partition_into_cells(
        candidates, num_dims, max(cell_size, wanted)
    )
    queries = candidates.filter("is_query")

    matches = _search_cells(candidates.withColumn("shift", F.lit(0)), wanted)
    if tree_levels:
        matches = materialize(matches, "own-cell-peers")
        radii = matches.groupBy("country_code").agg(
            F.expr(f"if(count(*) >= {wanted}, max(distance), NULL) AS radius")
        )
        bounded_queries = queries.join(radii, "country_code").withColumn(
            "radius", F.coalesce("radius", "parent_diameter")
        )
        salted = _salt_cell_queries(
            candidates.drop("is_query"),
            _find_candidate_cells(bounded_queries, tree_levels, num_dims),
            cell_size,
        )
        matches = union_all(matches, _search_cells(salted, wanted))

    nearest = matches.groupBy("country_code").agg(
        F.expr(
            f"slice(sort_array(collect_list(struct(distance, peer_code))), 1, {wanted}) AS nearest"
        )
    )
    nearest_by_point = queries.join(nearest, "country_code").select("point", "nearest")
    peers_sql = f"slice(filter(nearest, peer -> peer.peer_code != country_code), 1, {num_peers})"
    exploded = lookup(points, nearest_by_point, ["point"], "inner").selectExpr(
        "country_code", f"posexplode({peers_sql})"
    )
    return exploded.selectExpr(
        "country_code", "pos + 1 AS position", "col.peer_code", "col.distance"
    )


def _partition_into_cells(
    points: DataFrame, num_dims: int, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign each point to a ``cell`` of at most ``cell_size`` points. Return the points and each tree level's splits."""
    assigned = points.withColumns(
        {"cell": F.lit(""), "parent_diameter": F.lit(None).cast("double")}
    )
    tree_levels = []
    while True:
        assigned = materialize(assigned, "cells")
        splits = materialize_lookup(
            _compute_cell_splits(assigned, num_dims, cell_size), "cell-splits"
        )
        if splits.isEmpty():
            return assigned, tree_levels
        tree_levels.append(splits)
        child_columns = {
            "cell": F.expr(
                "concat_ws('/', cell, array_size(filter(cuts, cut -> cut < point[axis])))"
            ),
            "parent_diameter": F.coalesce("diameter", "parent_diameter"),
        }
        assigned = (
            lookup(assigned, splits, ["cell"])
            .withColumns(child_columns)
            .select(*assigned.columns)
        )


def _compute_cell_splits(points: DataFrame, num_dims: int, cell_size: int) -> DataFrame:
    """Return each oversized cell's highest-variance ``axis``, three ``cuts`` near the quartiles, and ``diameter``."""
    stats_template = "min({0}) AS low, max({0}) AS high, avg({0}) AS mean, stddev_pop({0}) AS deviation"
    axis_stats_sql = array_sql(
        f"struct({axis} AS axis, {stats_template.format(f'point[{axis}]')})"
        for axis in range(num_dims)
    )
    cell_stats = points.groupBy("cell").agg(
        F.count("*").alias("points"), F.expr(axis_stats_sql).alias("axes")
    )
    split_axes = cell_stats.filter(F.col("points") > cell_size).selectExpr(
        "cell",
        "sqrt(aggregate(axes, 0D, (total, a) -> total + pow(a.high - a.low, 2))) AS diameter",
        "array_max(transform(axes, a -> struct(a.low < a.high, a.deviation, a AS axis))).axis AS widest",
    )
    # Keep the middle cut below the maximum so that every split produces smaller cells.
    middle_cut = "if(mean >= low AND mean < high, mean, low)"
    cuts = array_sql(
        f"{middle_cut} + {step * _QUARTILE_Z_SCORE} * deviation" for step in (-1, 0, 1)
    )
    return split_axes.select("cell", "diameter", "widest.*").selectExpr(
        "cell", "diameter", "axis", f"{cuts} AS cuts"
    )


def _find_candidate_cells(
    queries: DataFrame, tree_levels: list[DataFrame], num_dims: int
) -> DataFrame:
    """Return one row per query and cell within its search radius, excluding the query's own cell."""
    query_cells = queries.selectExpr(
        "country_code",
        "point",
        "radius",
        "cell AS own_cell",
        "'' AS cell",
        f"array_repeat(0D, {num_dims}) AS gaps",
    )
    axis_distance_sql = "greatest(gap, get(cuts, slab - 1) - point[axis], point[axis] - get(cuts, slab))"
    child_columns = {
        "cell": F.concat_ws("/", "cell", "slab"),
        "gaps": F.expr(
            f"transform(gaps, (gap, at) -> if(at = axis, {axis_distance_sql}, gap))"
        ),
    }
    for splits in tree_levels:
        child_cells = lookup(query_cells, splits, ["cell"]).selectExpr(
            "*", "explode_outer(sequence(0, array_size(cuts))) AS slab"
        )
        within_radius = child_cells.withColumns(child_columns).filter(
            "sqrt(aggregate(gaps, 0D, (total, gap) -> total + gap * gap)) <= radius * (1 + 1e-9)"
        )
        query_cells = materialize(
            within_radius.select(*query_cells.columns), "cell-visits"
        )
    return query_cells.filter("cell != own_cell").selectExpr(
        "country_code", "point", "cell", "true AS is_query"
    )


def _salt_cell_queries(
    candidates: DataFrame, queries: DataFrame, bucket_size: int
) -> DataFrame:
    """Salt each cell's queries, whose count is unbounded, into buckets and replicate its candidates to every bucket."""
    bucket_counts = queries.groupBy("cell").agg(
        F.ceil(F.count("*") / bucket_size).alias("shifts")
    )
    cell_candidates, cell_queries = (
        lookup(df, bucket_counts, ["cell"], "inner") for df in (candidates, queries)
    )
    return union_all(
        cell_candidates.withColumn("shift", F.expr("explode(sequence(0, shifts - 1))")),
        cell_queries.withColumn(
            "shift", F.expr("pmod(xxhash64(country_code), shifts)")
        ),
    )


def _search_cells(points: DataFrame, wanted: int) -> DataFrame:
    search_input = points.select(
        "cell", "shift", "country_code", "point", "is_query", "is_resident"
    ).fillna(False)
    schema = "country_code STRING, peer_code STRING, distance DOUBLE"
    return map_groups(search_input, ["cell", "shift"], _search_cell, schema, wanted)


def _search_cell(cell: pa.Table, wanted: int) -> ColumnBatch:
    """Return each query's ``wanted`` nearest candidates in the cell, including ties at the cutoff distance."""
    points = to_matrix(cell["point"])
    queries, candidates = (
        np.flatnonzero(cell[flag].to_numpy()) for flag in ("is_query", "is_resident")
    )
    matches = [(queries[:0], candidates[:0], np.empty(0))]
    kth = min(wanted, len(candidates)) - 1
    for start in range(0, len(queries) if len(candidates) else 0, _QUERY_BATCH_SIZE):
        query_batch = queries[start : start + _QUERY_BATCH_SIZE]
        distances = np.sqrt(
            sum(
                (coords[query_batch, None] - coords[candidates]) ** 2
                for coords in points.T
            )
        )
        query_idx, candidate_idx = np.nonzero(
            distances <= np.partition(distances, kth)[:, [kth]]
        )
        matches.append(
            (
                query_batch[query_idx],
                candidates[candidate_idx],
                distances[query_idx, candidate_idx],
            )
        )
    query_idx, candidate_idx, distance = map(np.concatenate, zip(*matches))
    codes = cell["country_code"]
    return {
        "country_code": codes.take(query_idx),
        "peer_code": codes.take(candidate_idx),
        "distance": distance,
    }
