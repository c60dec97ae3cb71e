"""A random forest trained with Spark ML and scored with a native Spark SQL expression."""

import json
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.plans.scratch import materialize, scratch_path

_TREES_TYPE = "ARRAY<ARRAY<STRUCT<feature INT, threshold DOUBLE, low INT, high INT, share DOUBLE>>>"


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest ``key_cols`` hashes, in hash order, regardless of partitioning.

    Pre-filters with a loose threshold, since a plain top-k would send ``max_rows`` rows from every partition to one task.
    """
    normalized_hash = F.shiftrightunsigned(F.xxhash64(*key_cols), 11) / 2.0**53
    return (
        df.filter(normalized_hash * df.count() < 2 * max_rows + 100)
        .orderBy(normalized_hash)
        .limit(max_rows)
    )


@dataclass(frozen=True)
class Forest:
    """A binary random forest classifier that stores each tree as a list of nodes, root first.

    A node's ``low`` and ``high`` are the indices of its children. In a leaf, both point to the leaf itself.
    """

    trees: list[list[dict]]
    depth: int

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        n_trees: int = 40,
        max_depth: int = 10,
        max_examples: int = 50_000,
    ) -> Self:
        """Train on (features, label) rows, where features is a numeric array and label is a boolean.

        Uses at most ``max_examples`` rows; see `bounded_sample`. With no training data, the model always predicts 1.
        """
        sample = bounded_sample(
            materialize(examples, "labelled"), max_examples, *examples.columns
        )
        sample = materialize(
            sample.select("features", F.col("label").cast("double")), "examples"
        ).coalesce(1)
        labels = [row.label for row in sample.select("label").distinct().collect()]
        if len(labels) < 2:
            return cls(
                [
                    [
                        {
                            "feature": 0,
                            "threshold": 0.0,
                            "low": 0,
                            "high": 0,
                            "share": min(labels, default=1.0),
                        }
                    ]
                ],
                1,
            )

        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=0
        )
        path = scratch_path(examples.sparkSession, "forest")
        classifier.fit(sample.withColumn("features", array_to_vector("features"))).save(
            path
        )
        nodes = examples.sparkSession.read.parquet(f"{path}/data").select(
            "treeID", "nodeData.*"
        )
        node_struct = F.expr(
            """struct(
            greatest(split.featureIndex, 0) AS feature,
            coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold,
            if(leftChild < 0, id, leftChild) AS low,
            if(rightChild < 0, id, rightChild) AS high,
            coalesce(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0.5) AS share)"""
        )
        trees = [[] for _ in range(n_trees)]
        for tree_id, _, node in sorted(
            nodes.select("treeID", "id", node_struct).collect()
        ):
            trees[tree_id].append(node.asDict())
        return cls(trees, max_depth)

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability: the fraction of true labels in the row's leaf, averaged over trees."""

        def predict_tree(tree: Column, vector: Column) -> Column:
            def select_child(node: Column, _: Column) -> Column:
                return tree[
                    F.when(
                        vector[node["feature"]] <= node["threshold"], node["low"]
                    ).otherwise(node["high"])
                ]

            return F.aggregate(
                F.sequence(F.lit(1), F.lit(self.depth)), tree[0], select_child
            )["share"]

        def predict_forest(vector: Column) -> Column:
            trees = F.from_json(F.lit(json.dumps(self.trees)), _TREES_TYPE)
            return F.aggregate(
                trees, F.lit(0.0), lambda acc, tree: acc + predict_tree(tree, vector)
            ) / len(self.trees)

        # Bind the features to a lambda argument so they are evaluated once rather than at every node.
        return F.transform(F.array(features), predict_forest)[0]
