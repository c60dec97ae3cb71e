"""Predict income levels from country profiles with Gaussian naive Bayes.

The model consists only of counts and sums, so each country's contribution can be subtracted when it
is scored. This gives leave-one-out predictions from a single fit. Missing indicators are omitted
from the likelihood. Correlated indicators are treated as independent, which inflates the confidence:
use it to rank uncertain predictions, not as a calibrated probability.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.text import null_if_blank
from yearbook.operators.models.profiles import Profiles
from yearbook.operators.models.vectors import array_sql
from yearbook.plans.bounds import collect_bounded
from yearbook.plans.tasks import ColumnBatch, map_batches, to_matrix

MAX_LEVELS = 100

_PREDICTION_SCHEMA = "country_code STRING, stated_level STRING, predicted_level STRING, confidence DOUBLE"
_AGGREGATE_TEMPLATES = {
    "counts": "count({0})",
    "sums": "coalesce(sum({0}), 0)",
    "squares": "coalesce(sum({0} * {0}), 0)",
}


def classify_income_level(profiles: Profiles, countries: DataFrame) -> DataFrame:
    """Return each profiled country's stated income level and its leave-one-out prediction."""
    labels = countries.select(
        "country_code", null_if_blank("income_level_name").alias("stated_level")
    )
    labelled = profiles.countries.select("country_code", "point").join(
        labels, "country_code", "left"
    )
    feature_exprs = [f"point[{i}]" for i in range(len(profiles.aliases))]
    class_stats = (
        labelled.filter("stated_level IS NOT NULL")
        .groupBy("stated_level")
        .agg(
            F.count("*").alias("sizes"),
            *[
                F.expr(array_sql(map(template.format, feature_exprs))).alias(name)
                for name, template in _AGGREGATE_TEMPLATES.items()
            ],
        )
    )
    rows = sorted(collect_bounded(class_stats, "income levels", MAX_LEVELS))
    if not rows:
        return labelled.selectExpr(
            "* EXCEPT (point)",
            "string(NULL) AS predicted_level",
            "double(NULL) AS confidence",
        )
    totals = {
        name: np.array([row[name] for row in rows], float)
        for name in ("sizes", *_AGGREGATE_TEMPLATES)
    }
    return map_batches(
        labelled,
        _predict_batches,
        _PREDICTION_SCHEMA,
        [row.stated_level for row in rows],
        totals,
    )


def build_accuracy_report(predictions: DataFrame) -> DataFrame:
    """Return one row with the leave-one-out accuracy and the majority-class baseline accuracy."""
    class_counts = (
        predictions.filter("stated_level IS NOT NULL")
        .groupBy("stated_level")
        .agg(
            F.count("*").alias("size"),
            F.expr("count_if(predicted_level = stated_level) AS right"),
        )
    )
    return class_counts.selectExpr(
        "coalesce(sum(size), 0) AS labelled_countries",
        "sum(right) / sum(size) AS accuracy",
        "max(size) / sum(size) AS baseline_accuracy",
    )


def _predict_batches(
    batches: Iterator[pa.RecordBatch], levels: list[str], totals: dict[str, np.ndarray]
) -> Iterator[ColumnBatch]:
    """Yield leave-one-out predictions for each batch. Array axes are (country, income level, indicator)."""
    class_names = np.array(levels, object)
    for batch in batches:
        features = to_matrix(batch["point"])[:, None, :]
        is_present, z_scores = ~np.isnan(features), np.nan_to_num(features)
        label_mask = (
            batch["stated_level"].to_numpy(zero_copy_only=False)[:, None] == class_names
        )
        counts, sums, sum_squares = (
            totals[name] - label_mask[:, :, None] * contribution
            for name, contribution in zip(
                _AGGREGATE_TEMPLATES, (is_present, z_scores, z_scores**2)
            )
        )
        means = np.where(counts > 0, sums / np.maximum(counts, 1), 0)
        # Pool each indicator's variance across classes. One unit-variance pseudo-observation keeps it positive.
        variances = ((sum_squares - sums * means).sum(axis=1, keepdims=True) + 1) / (
            counts.sum(axis=1, keepdims=True) + 1
        )
        neg_log_likelihood = (is_present * (z_scores - means) ** 2 / variances).sum(
            axis=2
        ) / 2

        class_sizes = totals["sizes"] - label_mask
        has_model = class_sizes.any(axis=1)
        neg_log_likelihood[(class_sizes == 0) & has_model[:, None]] = np.inf
        unnormalized = np.maximum(class_sizes, 1) * np.exp(
            neg_log_likelihood.min(axis=1, keepdims=True) - neg_log_likelihood
        )
        posterior = (unnormalized / unnormalized.sum(axis=1, keepdims=True)).round(9)
        yield {
            "country_code": batch["country_code"],
            "stated_level": batch["stated_level"],
            "predicted_level": pa.array(
                class_names[posterior.argmax(axis=1)], pa.string(), mask=~has_model
            ),
            "confidence": pa.array(posterior.max(axis=1), mask=~has_model),
        }
