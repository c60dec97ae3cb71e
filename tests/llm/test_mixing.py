"""Test raking (iterative proportional fitting) to target shares, using hand-computed values and the sampled output."""

import random

import numpy as np
import pytest

from tests.llm.support import TEXTS_SCHEMA, count_rows, generate_words, table
from tests.support.session import settings
from yearbook.llm import mixing, queries, recipes, topics
from yearbook.llm.mixing import TemperatureWeights
from yearbook.plans.ranking import ROWS_PER_TASK_SETTING

TOKEN_COUNTS_SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_tokens BIGINT"


def compute_shares(pdf, column, weights):
    totals = weights.groupby(pdf[column], dropna=False).sum()
    return totals / totals.sum()


def test_probability_is_product_of_factors_for_independent_columns(spark):
    docs = table(
        spark,
        TOKEN_COUNTS_SCHEMA,
        [(1, "a", "x", 600), (2, "a", "y", 200), (3, "b", "x", 150), (4, "b", "y", 50)],
    )
    plan_df = mixing.build_sampling_plan(
        docs, {"source": {"a": 1, "b": 1}, "lang": TemperatureWeights(0)}, 0.1
    )
    # Each of the four cells should contribute 25 of the 100 sampled tokens.
    expected = {
        ("a", "x"): 25 / 600,
        ("a", "y"): 25 / 200,
        ("b", "x"): 25 / 150,
        ("b", "y"): 25 / 50,
    }
    assert {
        tuple(row.cell): row.probability for row in plan_df.collect()
    } == pytest.approx(expected)


@pytest.mark.parametrize(("rare", "token_share"), [(2000, 0.01), (1, 1e-6)])
def test_highly_correlated_columns_converge_to_reference_raking(
    spark, caplog, rare, token_share
):
    token_counts = np.array([[10**6, rare], [rare, 10**6]])
    expected = token_counts * token_share
    for _ in range(5000):
        expected *= (
            np.array([[0.5], [0.5]])
            * expected.sum()
            / expected.sum(axis=1, keepdims=True)
        )
        expected *= np.array([0.55, 0.45]) * expected.sum() / expected.sum(axis=0)
    docs = table(
        spark,
        TOKEN_COUNTS_SCHEMA,
        [
            (0, "ab"[i], "xy"[j], int(count))
            for (i, j), count in np.ndenumerate(token_counts)
        ],
    )
    plan_df = mixing.build_sampling_plan(
        docs, {"source": {"a": 50, "b": 50}, "lang": {"x": 55, "y": 45}}, token_share
    )
    actual = (
        np.reshape([row.probability for row in sorted(plan_df.collect())], (2, 2))
        * token_counts
    )
    assert (
        actual / expected.sum() == pytest.approx(expected / expected.sum(), abs=1e-3)
        and "can't supply" not in caplog.text
    )


def test_conflicting_targets_are_logged(spark, caplog):
    docs = table(
        spark,
        TOKEN_COUNTS_SCHEMA,
        [(1, "a", "x", 500), (2, "b", "y", 500), (3, "a", "y", 50)],
    )
    mixing.build_sampling_plan(
        docs, {"source": {"a": 1, "b": 1}, "lang": {"x": 3, "y": 1}}, 0.1
    )
    assert "can't supply" in caplog.text


def test_sample_meets_correlated_targets_regardless_of_partitioning(spark, plan_of):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id",
        "if(id % 3 > 0, 'hot', if(id % 2 = 0, 'even', 'odd')) AS source",
        "if(pmod(hash(id), 10) < if(id % 3 > 0, 8, 4), 'en', 'fr') AS lang",
        "int(pmod(hash(id, 1), 10) < if(id % 2 = 0, 3, 6)) AS topic",
        "10 + id % 97 AS n_tokens",
    )
    targets = {
        "source": {"hot": 0.4, "even": 0.3, "odd": 0.3},
        "lang": {"en": 0.5, "fr": 0.5},
        "topic": {0: 0.4, 1: 0.6},
    }
    mixed_df = mixing.sample_mixture(docs, targets, 0.45)
    assert "Python" not in plan_of(mixed_df)
    pdf = mixed_df.toPandas()
    assert (
        pdf.probability.max() == pytest.approx(1, abs=1e-3)
        and pdf.probability.max() <= 1
    )
    assert (pdf.n_tokens * pdf.selected).sum() / pdf.n_tokens.sum() == pytest.approx(
        0.45, abs=0.01
    )
    for column, target_shares in targets.items():
        assert dict(
            compute_shares(pdf, column, pdf.n_tokens * pdf.probability)
        ) == pytest.approx(target_shares, rel=2e-3)
        assert dict(
            compute_shares(pdf, column, pdf.n_tokens * pdf.selected)
        ) == pytest.approx(target_shares, abs=0.01)
    repartitioned_pdf = (
        mixing.sample_mixture(docs.repartition(7), targets, 0.45)
        .where("selected")
        .toPandas()
    )
    assert set(repartitioned_pdf.doc_id) == set(pdf.doc_id[pdf.selected])


def test_categories_exceeding_task_limit_get_same_plan_without_window(
    spark, monkeypatch
):
    rows = [
        (1, "a", "x", 500),
        (2, "a", None, 200),
        (3, None, "x", 180),
        (4, None, None, 120),
    ]
    docs = table(spark, TOKEN_COUNTS_SCHEMA, rows)
    targets = {"source": {"a": 1, None: 1}, "lang": TemperatureWeights(0.5)}

    def compute_probabilities():
        return {
            tuple(row.cell): row.probability
            for row in mixing.build_sampling_plan(docs, targets, 0.2).collect()
        }

    window_probabilities = compute_probabilities()
    monkeypatch.delattr(mixing, "Window")
    with settings(spark, {ROWS_PER_TASK_SETTING: "1"}):
        assert compute_probabilities() == pytest.approx(window_probabilities, rel=1e-12)


def test_target_exceeding_available_tokens_is_logged(spark, caplog):
    docs = table(spark, TOKEN_COUNTS_SCHEMA, [(1, "a", "x", 900), (2, "b", "x", 100)])
    plan = {
        row.cell[0]: row
        for row in mixing.build_sampling_plan(
            docs, {"source": {"a": 1, "b": 1}}, 0.5
        ).collect()
    }
    assert (
        plan["a"].probability,
        plan["b"].probability,
        plan["b"].gap,
    ) == pytest.approx((250 / 900, 1, 0.6))
    assert "can't supply" in caplog.text


def test_edge_case_rows_get_expected_probabilities(spark):
    rows = [
        (1, "a", None, 150),
        (1, "a", None, 150),
        (2, "a", None, None),
        (3, "a", "y", -5),
        (None, None, None, 100),
    ]
    rows += [(4, "unwanted", None, 600), (5, "unwanted too", None, 0)]
    docs = table(
        spark,
        TOKEN_COUNTS_SCHEMA,
        rows,
        clashing=["cell", "row", "draw", "probability", "_digest"],
    )
    mixed_df = mixing.sample_mixture(
        docs,
        {"lang": TemperatureWeights(0.5), "source": {"a": 3, None: 2, "absent": 9}},
        0.1,
    )
    assert mixed_df.columns == [*docs.columns, "selected"] and mixed_df.count() == len(
        rows
    )
    assert dict(
        mixed_df.select("doc_id", "probability")
        .where("doc_id IS DISTINCT FROM 3")
        .collect()
    ) == pytest.approx({1: 0.2, 2: 0.2, None: 0.4, 4: 0, 5: 0})
    assert mixed_df.where(
        "selected IS NULL OR selected AND probability = 0 OR cell != 'extra'"
    ).isEmpty()


def test_empty_input_returns_no_rows_and_invalid_targets_raise(spark):
    assert mixing.sample_mixture(
        table(spark, TOKEN_COUNTS_SCHEMA), {"source": TemperatureWeights(0.5)}, 0.5
    ).isEmpty()
    for targets, token_share in [
        ({}, 0.5),
        ({"source": {"a": -1}}, 0.5),
        ({"source": TemperatureWeights(1)}, 1.5),
    ]:
        with pytest.raises(ValueError, match="mixing needs"):
            mixing.sample_mixture(
                table(spark, TOKEN_COUNTS_SCHEMA), targets, token_share
            )


def test_clustering_separates_synthetic_topics_regardless_of_partitioning(
    spark, plan_of
):
    rng = random.Random(0)
    common_words = generate_words(60, "common")
    topic_words = [generate_words(150, topic_id) for topic_id in range(5)]
    texts = [
        rng.choices(common_words, k=90) + rng.choices(topic_words[doc_id % 5], k=40)
        for doc_id in range(600)
    ]
    docs = table(spark, TEXTS_SCHEMA, enumerate(map(" ".join, texts)))
    topics_df = topics.with_topics(docs, "doc_id", topics=8, start_texts=200)
    assert "Python" not in plan_of(topics_df)
    pairs = set(count_rows(topics_df.selectExpr("topic", "doc_id % 5")))
    assert len(pairs) == len({topic for topic, _ in pairs})
    assert count_rows(
        topics.with_topics(docs.repartition(7), "doc_id", topics=8, start_texts=200)
    ) == count_rows(topics_df)


def test_token_count_and_topic_use_full_text(spark):
    texts = [
        None,
        "",
        " few  ...\nwords ",
        "Astronomy!",
        "gardening",
        "astronomy " * 3 + "GARDENING " * 100_000,
    ]
    docs = table(
        spark,
        TEXTS_SCHEMA,
        enumerate([*texts, "gardening"]),
        clashing=["words", "features", "label"],
    )
    _, token_counts, topic_ids = zip(
        *sorted(topics.with_topics(docs, "doc_id").collect())
    )
    assert token_counts == (0, 0, 3, 1, 1, 100_003, 1)
    assert (
        topic_ids[:2] == (None, None)
        and topic_ids[3] != topic_ids[4] == topic_ids[5] == topic_ids[6]
    )
    assert topics.with_topics(docs.where("doc_id = 0"), "doc_id").collect() == [
        (0, 0, None)
    ]


def test_query_applies_temperature_weights_to_sample_documents(spark, data_dir, caplog):
    pdf = queries.source_mix(spark, data_dir).where("n_tokens > 0").toPandas()
    assert "can't supply" not in caplog.text
    for column, target in recipes.MIXING_TARGETS.items():
        for _, group in (
            pdf.groupby(target.within, dropna=False) if target.within else [(None, pdf)]
        ):
            input_shares = compute_shares(group, column, group.n_tokens)
            target_weights = input_shares * input_shares.clip(
                lower=target.rare_share
            ) ** (target.exponent - 1)
            planned_shares = compute_shares(
                group, column, group.n_tokens * group.probability
            )
            assert list(planned_shares) == pytest.approx(
                list(target_weights / target_weights.sum()), rel=5e-3
            )
