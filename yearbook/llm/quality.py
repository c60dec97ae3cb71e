"""A quality classifier: regularised quadratic discriminant analysis of text statistics.

Each class is modelled as a Gaussian (Friedman, "Regularized discriminant analysis", 1989). It is fitted from
sufficient statistics that Spark aggregates over all labelled documents, so no sampling is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.llm.text_statistics import text_statistics
from yearbook.plans.joins import lookup
from yearbook.plans.scratch import materialize
from yearbook.plans.tasks import ColumnBatch, map_batches, to_matrix

DEFAULT_THRESHOLD = 0.3
# Variance floor for features that are constant across the training examples.
_MIN_VARIANCE = 1e-3


class Shrinkage(NamedTuple):
    """Weights for shrinking each class covariance toward the pooled one, then toward the overall diagonal variances."""

    to_pooled: float = 0.4
    to_diagonal: float = 0.1


@dataclass(frozen=True)
class Gaussian:
    """One class's distribution. ``whitening`` is the inverse of its covariance's Cholesky factor, precomputed for scoring."""

    mean: np.ndarray
    whitening: np.ndarray
    log_scale: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> Self:
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return log(prior * density) up to a constant: ``log_scale`` minus half the squared Mahalanobis distance."""
        whitened = (points - self.mean) @ self.whitening.T
        return self.log_scale - np.vecdot(whitened, whitened) / 2


@dataclass(frozen=True)
class Discriminant:
    """A classifier with one Gaussian each for labels 0 and 1, or only a base rate if either label was never seen."""

    classes: tuple[Gaussian, ...]
    base_rate: float

    @classmethod
    def fit(cls, examples: DataFrame, shrinkage: Shrinkage = Shrinkage()) -> Self:
        """Fit the model on (features, label) rows, where features is a numeric array and label is 0 or 1."""
        partial_moments = map_batches(
            examples.select("features", "label"),
            _compute_class_moments,
            "label INT, cell INT, total DOUBLE",
        )
        # Safe to collect: the number of matrix cells depends only on the number of features.
        cells = sorted(partial_moments.groupBy("label", "cell").sum("total").collect())
        seen_labels = {cell.label for cell in cells}
        if len(seen_labels) < 2:
            return cls((), float(seen_labels.pop()) if seen_labels else 0.5)

        dim = round((len(cells) / 2) ** 0.5)
        moments = np.reshape([total for *_, total in cells], (2, dim, dim))
        counts = moments[:, 0, 0]
        priors = counts / counts.sum()
        means = moments[:, 0, 1:] / counts[:, None]
        class_covariances = (
            moments[:, 1:, 1:] / counts[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        pooled = np.tensordot(priors, class_covariances, 1)
        variances = np.diag(pooled) + priors.prod() * (means[1] - means[0]) ** 2
        blended = (
            1 - shrinkage.to_pooled
        ) * class_covariances + shrinkage.to_pooled * pooled
        diagonal = np.diag(np.maximum(variances, _MIN_VARIANCE))
        covariances = (
            1 - shrinkage.to_diagonal
        ) * blended + shrinkage.to_diagonal * diagonal
        return cls(
            tuple(map(Gaussian.of, means, covariances, priors)), float(priors[1])
        )

    def probability(self, features: Column | str) -> Column:
        """Return the probability of label 1: the logistic function of the difference between the log densities."""
        if not self.classes:
            return F.lit(self.base_rate)

        def probability(arrays: pa.Array) -> pa.Array:
            log_negative, log_positive = (
                gaussian.log_density(to_matrix(arrays)) for gaussian in self.classes
            )
            return pa.array(
                np.exp(log_positive - np.logaddexp(log_negative, log_positive))
            )

        return F.arrow_udf(probability, "DOUBLE")(features)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    shrinkage: Shrinkage = Shrinkage(),
) -> DataFrame:
    """Train on ``labels`` (doc_id, quality) and score each row of ``documents`` (doc_id, text).

    Returns doc_id, score (the probability of quality 1) and predicted (1 if score >= ``threshold``, else 0).

    The score depends only on the full text; a null text is scored as an empty string. Duplicate rows are all
    scored and used for training, while rows with a null doc_id are only scored. Labels other than 0 and 1 are
    ignored, and conflicting labels resolve to 0. If only one label occurs, every score equals that label; with
    no labels, every score is 0.5. Other columns are ignored, and empty input returns no rows.
    """
    features = _compute_features(documents)
    model = Discriminant.fit(_build_training_examples(features, labels), shrinkage)
    scores = features.select("doc_id", model.probability("features").alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame,
    labels: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    shrinkage: Shrinkage = Shrinkage(),
) -> DataFrame:
    """Return the rows for which `score_quality` predicts 1, with all input columns. No text is shuffled."""
    model = Discriminant.fit(
        _build_training_examples(_compute_features(documents), labels), shrinkage
    )
    return documents.filter(model.probability(text_statistics("text")) >= threshold)


def _compute_features(documents: DataFrame) -> DataFrame:
    """Materialize the features, so that no later stage runs a second Python worker alongside the one reading texts."""
    return materialize(
        documents.select("doc_id", text_statistics("text").alias("features")),
        "text-statistics",
    )


def _build_training_examples(features: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
    )
    key_cast = {"doc_id": F.col("doc_id").cast("long")}
    return lookup(
        features.withColumns(key_cast),
        valid_labels.withColumns(key_cast),
        ["doc_id"],
        "inner",
    )


def _compute_class_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    """Sum the outer products of (1, features) per label, giving the count, feature sums and second moments."""
    totals = {}
    for batch in batches:
        points = np.column_stack(
            [np.ones(batch.num_rows), to_matrix(batch["features"])]
        )
        labels = batch["label"].to_numpy()
        for label in np.unique(labels):
            class_points = points[labels == label]
            totals[label] = totals.get(label, 0) + class_points.T @ class_points
    for label, total in totals.items():
        cells = np.arange(total.size, dtype=np.int32)
        yield {
            "label": np.full_like(cells, label),
            "cell": cells,
            "total": total.ravel(),
        }
