"""Test the quality classifier against the textbook formula and on held-out documents."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import TEXTS_SCHEMA, count_rows, generate_words, prose, table
from yearbook.llm import queries, recipes
from yearbook.llm.quality import (
    Discriminant,
    Shrinkage,
    drop_low_quality,
    score_quality,
)
from yearbook.llm.tables import read_table

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def junk(count, seed):
    """Generate deliberately corrupted synthetic text."""
    return " ".join(f"{word.upper()}$$$" for word in generate_words(count, seed))


@pytest.fixture(scope="module")
def examples():
    return [
        (doc_id, (junk if doc_id % 4 == 0 else prose)(20 + 30 * doc_id, doc_id))
        for doc_id in range(80)
    ]


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(1, 1), (2, None), (3, 7), (4, 1), (None, 0), (999, 0)]
    return table(
        spark,
        LABELS_SCHEMA,
        [*((doc_id, int(doc_id % 4 > 0)) for doc_id in range(80)), *edge_cases],
        clashing=["label"],
    )


def test_probabilities_match_explicit_inverse_formula(spark):
    rng = np.random.default_rng(0)
    class_samples = [
        rng.normal(0, [3, 1, 2], (100, 3)),
        rng.normal(1, 1, (300, 3)) @ rng.normal(size=(3, 3)),
    ]
    rows = [
        (point.tolist(), label)
        for label, points in enumerate(class_samples)
        for point in points
    ]
    df = table(spark, "features ARRAY<DOUBLE>, label INT", rows).repartition(5)
    result = df.select(
        "features", Discriminant.fit(df, Shrinkage(0.25, 0.1)).probability("features")
    ).collect()

    class_covs = [np.cov(points.T, bias=True) for points in class_samples]
    pooled_cov = class_covs[0] / 4 + 3 * class_covs[1] / 4
    features = np.array([row[0] for row in result])
    densities = []
    for points, class_cov in zip(class_samples, class_covs):
        shrunk_cov = 0.9 * (0.75 * class_cov + 0.25 * pooled_cov) + 0.1 * np.diag(
            np.vstack(class_samples).var(axis=0)
        )
        centered = features - points.mean(axis=0)
        squared_distances = np.einsum(
            "ni,ij,nj->n", centered, np.linalg.inv(shrunk_cov), centered
        )
        densities.append(
            len(points)
            * np.exp(-squared_distances / 2)
            / np.sqrt(np.linalg.det(shrunk_cov))
        )
    assert [row[1] for row in result] == pytest.approx(densities[1] / sum(densities))


def test_recall_is_high_for_both_classes_on_held_out_documents(spark, data_dir):
    scores_df = queries.quality_scores(spark, data_dir)
    assert scores_df.count() == read_table(spark, data_dir, "documents").count()
    rows = scores_df.join(read_table(spark, data_dir, "labels"), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.95
        )


def test_held_out_labels_and_extra_columns_do_not_leak_into_scores(
    spark, data_dir, tmp_path
):
    flipped_label = F.when(recipes.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    read_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, data_dir, "documents").select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    original_df, modified_df = (
        queries.quality_scores(spark, path).select("doc_id", "score")
        for path in (data_dir, tmp_path)
    )
    assert dict(modified_df.collect()) == pytest.approx(dict(original_df.collect()))


def test_scores_each_edge_case_row_on_its_full_text(spark, examples, labels):
    corrupt_tail_text = f"{prose(2000, 'start')} {junk(100_000, 'rest')}"
    edge_cases = [
        (100, None),
        (101, ""),
        (102, prose(50, 0)),
        (102, prose(50, 0)),
        (None, prose(50, 0)),
        (103, corrupt_tail_text),
    ]
    documents_df = table(
        spark,
        TEXTS_SCHEMA,
        examples + edge_cases,
        clashing=["features", "score", "label", "quality"],
    )
    rows = score_quality(documents_df, labels).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == 86 and all(0 <= row.score <= 1 for row in rows)
    assert scores[100] == pytest.approx(scores[101]) and scores[None] == pytest.approx(
        scores[102]
    )
    assert scores[102] > 0.9 and scores[103] < 0.1

    filtered_df = drop_low_quality(documents_df, labels)
    assert filtered_df.columns == documents_df.columns
    assert count_rows(filtered_df, "doc_id") == Counter(
        (row.doc_id,) for row in rows if row.predicted
    )


@pytest.mark.parametrize(
    ("known", "score"), [([], 0.5), ([(1, 1), (2, 1)], 1.0), ([(1, 0), (1, 1)], 0.0)]
)
def test_scores_fall_back_to_base_rate_when_a_class_is_missing(
    spark, examples, known, score
):
    assert count_rows(
        score_quality(
            table(spark, TEXTS_SCHEMA, examples), table(spark, LABELS_SCHEMA, known)
        ),
        "score",
    ) == {(score,): 80}


def test_trains_with_one_example_per_class(spark, examples):
    scores_df = score_quality(
        table(spark, TEXTS_SCHEMA, examples[:2]),
        table(spark, LABELS_SCHEMA, [(0, 0), (1, 1)]),
    )
    assert count_rows(scores_df, "doc_id", "predicted") == {(0, 0): 1, (1, 1): 1}


def test_empty_input_returns_no_scores(spark, labels):
    assert score_quality(table(spark, TEXTS_SCHEMA), labels).isEmpty()
