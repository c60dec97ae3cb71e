"""Distributed connected components for graphs that do not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.plans.joins import lookup
from yearbook.plans.scratch import Materializer


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return (node, label) for the nodes in ``edges`` (two id columns), where connected nodes share a label.

    Each label is the id of a node in the component. In each iteration, every node takes the id with the
    lowest hash among itself and its neighbours, and nodes with the same label are merged. Hashing shrinks even a
    long chain by a constant factor per iteration (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). Neighbours are only aggregated, so there is no limit on node degree.
    """
    edges = materialize(edges.toDF("node", "other"), "links")
    label_mappings = []
    while not edges.isEmpty():
        candidates = edges.selectExpr(
            "stack(4, node, node, node, other, other, node, other, other) AS (node, name)"
        )
        mapping = materialize(
            candidates.groupBy("node").agg(
                F.min_by("name", F.xxhash64("name")).alias("label")
            ),
            "names",
        )
        relabeled = relabel(relabel(edges, "node", mapping), "other", mapping).filter(
            "node != other"
        )
        edges = materialize(
            relabeled.selectExpr(
                "least(node, other) node", "greatest(node, other) other"
            ).distinct(),
            "links",
        )
        label_mappings.append(mapping)

    labels = label_mappings.pop() if label_mappings else edges.toDF("node", "label")
    for mapping in reversed(label_mappings):
        labels = relabel(mapping, "label", labels)
    return materialize(labels, "labels") if label_mappings else labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each id in ``column`` with its label, leaving unmatched ids unchanged."""
    joined = lookup(df, labels.toDF(column, "_label"), [column])
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
