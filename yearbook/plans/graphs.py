"""Connected components using iterative label propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.plans.bounds import materialize_lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node reachable from it, as ``component``.

    ``edges`` must contain every edge in both directions as (node, neighbour). In each iteration, a node takes the
    minimum label among its neighbours and the node its label points to. This pointer jumping doubles the reach.
    """
    labels = edges.groupBy("node").agg(
        F.min(F.least("node", "neighbour")).alias("component")
    )
    while True:
        augmented_edges = edges.withColumn("previous", F.lit(None)).unionByName(
            labels.selectExpr("node", "component AS neighbour", "component AS previous")
        )
        candidates = augmented_edges.join(
            labels.selectExpr("node AS neighbour", "component"), "neighbour"
        )
        updated = candidates.groupBy("node").agg(
            F.min("component").alias("component"), F.min("previous").alias("previous")
        )
        labels = materialize_lookup(updated, "components")
        if labels.filter("component < previous").isEmpty():
            return labels.drop("previous")
