"""Cluster countries into comparison groups with k-means.

Multiple restarts guard against poor local optima. They run together, so each iteration is a single
aggregation over all points and only centroids are collected to the driver. Sampling uses hashes of
the country codes, so results are deterministic and independent of partitioning.
"""

import json
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.errors import ConvergenceError
from yearbook.operators.models.profiles import Profiles
from yearbook.operators.models.vectors import array_sql
from yearbook.plans.scratch import materialize
from yearbook.sources.local import create_local_df

_NUM_RESTARTS = 24
_MAX_PASSES = 300
# A clustering has converged once at most this fraction of the points would be reassigned.
_CONVERGENCE_TOLERANCE = 0.01

_CLUSTERINGS_SCHEMA = "ARRAY<STRUCT<restart INT, anchors ARRAY<ARRAY<DOUBLE>>, means ARRAY<ARRAY<DOUBLE>>>>"


class _Clustering(NamedTuple):
    """State of one restart: assigning points to the nearest of ``anchors`` gives these cluster ``means`` and ``sizes``."""

    restart: int
    anchors: list[list[float]]
    means: list[list[float]]
    sizes: Sequence[int] = ()


def cluster_countries(
    profiles: Profiles, clusters: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Cluster the complete profiles. Return assignments and centroids, with clusters numbered by target z-score."""
    points = materialize(profiles.complete(), "points")
    initial_states = _init_centroids(points, clusters)
    best = (
        _run_kmeans(points, initial_states)
        if initial_states[0].anchors
        else initial_states[0]
    )

    cluster_ids = [1 + sorted(best.means).index(mean) for mean in best.means]
    assignments = _compute_centroid_distances(points, [best]).selectExpr(
        "country_code",
        f"int(get({array_sql(map(str, cluster_ids))}, own)) AS cluster",
        f"bigint(get({array_sql(map(str, best.sizes))}, own)) AS cluster_size",
        "sqrt(get(to_means, own)) AS distance",
    )
    rows = [
        (cluster_id, *entry)
        for cluster_id, mean in zip(cluster_ids, best.means)
        for entry in zip(profiles.aliases, mean)
    ]
    return assignments, create_local_df(
        points.sparkSession, sorted(rows), "cluster INT, alias STRING, z_score DOUBLE"
    )


def _init_centroids(points: DataFrame, clusters: int) -> list[_Clustering]:
    """Initialize the centroids of every restart with k-means++.

    Points are weighted by squared distance to the nearest existing centroid, and sampled by taking the
    minimum of exponential variates divided by those weights. If there are fewer distinct points than
    clusters, all weights reach zero and fewer centroids are returned.
    """
    states = [_Clustering(restart, [], []) for restart in range(_NUM_RESTARTS)]
    exponential_sql = f"-ln((pmod(xxhash64(restart, size(to_anchors), country_code), {2**52}) + 0.5D) / {2**52})"
    sampled_point = F.expr(f"min(struct({exponential_sql} / odds, point)).point")
    for _ in range(clusters):
        weighted = _compute_centroid_distances(points, states).withColumn(
            "odds", F.expr("coalesce(array_min(to_anchors), 1)")
        )
        for restart, point in (
            weighted.filter("odds > 0").groupBy("restart").agg(sampled_point).collect()
        ):
            states[restart].anchors.append(point)
    return states


def _run_kmeans(points: DataFrame, initial_states: list[_Clustering]) -> _Clustering:
    """Run Lloyd's algorithm until the restart with the lowest sum of squared distances converges.

    Each iteration both evaluates the current states and builds the next ones, using the current means as anchors.
    """
    states = [state._replace(means=state.anchors) for state in initial_states]
    num_clusters = len(initial_states[0].anchors)
    axes = range(len(initial_states[0].anchors[0]))
    agg_exprs = [
        F.count("*").alias("size"),
        F.expr(f"{array_sql(f'avg(point[{axis}])' for axis in axes)} AS mean"),
        F.expr("sum(to_means[own]) AS cost"),
        F.expr("count_if(own != nearest) AS misplaced"),
    ]
    for _ in range(_MAX_PASSES):
        rows = sorted(
            _compute_centroid_distances(points, states)
            .groupBy("restart", "nearest")
            .agg(*agg_exprs)
            .collect()
        )
        stats_by_restart = {
            restart: list(group)
            for restart, group in groupby(rows, lambda row: row.restart)
        }
        # Round the costs so that floating-point summation order cannot break ties.
        best = min(
            states,
            key=lambda state: float(
                f"{sum(row.cost for row in stats_by_restart[state.restart]):.9g}"
            ),
        )
        if best.sizes and sum(
            row.misplaced for row in stats_by_restart[best.restart]
        ) <= _CONVERGENCE_TOLERANCE * sum(best.sizes):
            return best
        # Drop any restart that would produce an empty cluster.
        states = [
            _Clustering(
                state.restart,
                state.means,
                [row.mean for row in cluster_stats],
                [row.size for row in cluster_stats],
            )
            for state in states
            if len(cluster_stats := stats_by_restart[state.restart]) == num_clusters
        ]
        if not states:
            break
    raise ConvergenceError(
        f"no restart settled into {num_clusters} clusters within {_MAX_PASSES} passes"
    )


def _compute_centroid_distances(
    points: DataFrame, states: list[_Clustering]
) -> DataFrame:
    """Return the squared distances, assigned cluster (``own``) and ``nearest`` mean per point and restart.

    Centroids are passed as data rather than inlined as code, so every iteration reuses the same compiled stage.
    """

    def build_distances_sql(field: str) -> str:
        squared_distances = [
            " + ".join(
                f"pow(point[{axis}] - {field}[{i}][{axis}], 2)"
                for axis in range(len(centroid))
            )
            for i, centroid in enumerate(getattr(states[0], field))
        ]
        return f"CAST({array_sql(squared_distances)} AS ARRAY<DOUBLE>) AS to_{field}"

    states_col = F.from_json(
        F.lit(json.dumps([state._asdict() for state in states])), _CLUSTERINGS_SCHEMA
    )
    exploded = points.select("country_code", "point", F.inline(states_col))
    return exploded.selectExpr(
        "country_code",
        "point",
        "restart",
        build_distances_sql("anchors"),
        build_distances_sql("means"),
    ).selectExpr(
        "*",
        "int(array_position(to_anchors, array_min(to_anchors))) - 1 AS own",
        "int(array_position(to_means, array_min(to_means))) - 1 AS nearest",
    )
