"""Test repetition counts against brute force, and compression bands on synthetic prose and low-quality text."""

import base64
import random
import re
from collections import Counter
from pydoc_data.topics import topics
from string import ascii_lowercase, digits

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import TEXTS_SCHEMA, assert_matches_sql, count_rows, prose, table
from yearbook.llm import queries, repetition, sql
from yearbook.llm.compression_bands import (
    CompressionBand,
    FilterRules,
    drop_rejected,
    fit_bands,
    evaluate_texts,
)
from yearbook.llm.tables import read_table

TEXT_FRAGMENTS = [
    "a ",
    "b ",
    "é\U0001f600 ",
    "a b a b a ",
    "\n",
    "\n",
    "\r",
    "\t\v\f",
    "\xa0",
    "\x1c",
    "#",
    "<&>",
    "\x00",
]


def make_base64_text(size, seed):
    """Generate Base64-encoded random bytes, wrapped into short lines."""
    return "\n".join(
        re.findall(
            ".{1,40}",
            base64.b64encode(random.Random(seed).randbytes(size * 3 // 4)).decode(),
        )
    )


def make_log_lines(size):
    """Generate log lines that differ only by a counter, so that no word 8-gram repeats."""
    return "".join(
        f"worker=main-queue-consumer status=still-waiting retry={retry}\n"
        for retry in range(size // 58)
    )


def get_rejection_reasons(spark, texts, rules=FilterRules()):
    return [
        row.reason
        for row in sorted(
            evaluate_texts(
                table(spark, TEXTS_SCHEMA, enumerate(texts)), rules
            ).collect()
        )
    ]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=5
    ),
    st.integers(1, 9),
)
def test_repetition_counts_match_brute_force(texts, ngram_size):
    expected = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [
            line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)
        ]
        ngrams = [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for j in range(ngram_size)
        }
        n_symbols = len(re.findall("[#*$%&|<>]", text))
        expected.append(
            (
                len(words),
                len("".join(words)),
                n_symbols,
                len(lines) - len(set(lines)),
                len(repeated_positions),
            )
        )
    actual = repetition._count(
        pa.array(["left out", *texts])[1:], ngram_size
    ).to_pylist()
    assert [tuple(counts.values()) for counts in actual] == expected


def test_keeps_prose_across_lengths_and_rejects_low_quality_text(spark):
    mixed_text = (
        f"{prose(600, 'start')} {make_base64_text(3000, 0)} {make_log_lines(3000)}"
    )
    cases = {
        **dict.fromkeys(
            [
                prose(n_words, n_words)
                for n_words in (20, 50, 200, 1000, 20_000, 400_000)
            ]
        ),
        **dict.fromkeys(
            [
                " ".join(topics[name].split())
                for name in ("objects", "truth", "naming", "exceptions")
            ]
        ),
        f"{prose(3000, 'long')} {make_base64_text(2000, 1)}": None,
        prose(19, "short"): "too_few_words",
        f"{prose(60, 'own')} {prose(20, 'twice')} {prose(20, 'twice')}": "repeated_passages",
        **dict.fromkeys(
            [make_log_lines(size) for size in (500, 5000, 500_000)], "repetitive"
        ),
        **dict.fromkeys(
            [make_base64_text(size, size) for size in (900, 5000, 500_000)],
            "incompressible",
        ),
        mixed_text: "odd_chunks",
    }
    assert get_rejection_reasons(spark, cases) == list(cases.values())
    assert get_rejection_reasons(
        spark, [mixed_text], FilterRules(chunk_percent=100)
    ) == [None]


def test_limits_are_interpolated_by_log_length(spark):
    rules = FilterRules(
        [CompressionBand(100, 0.5, 1.0), CompressionBand(10_000, 0.3, 0.6)]
    )
    limits = [
        rules.limit(bound, F.lit(length))
        for bound in ("low", "high")
        for length in (0, 100, 1000, 10**9)
    ]
    assert spark.range(1).select(*limits).first() == pytest.approx(
        (0.5, 0.5, 0.4, 0.3, 1.0, 1.0, 0.8, 0.6)
    )
    with pytest.raises(ValueError, match="rising lengths"):
        FilterRules(rules.bands[::-1])


def test_fitted_bands_keep_held_out_prose_and_are_tighter_than_defaults(spark):
    def make_texts(seed):
        return [prose(n_words, (seed, n_words)) for n_words in range(40, 1500, 4)]

    rules = FilterRules(
        fit_bands(table(spark, TEXTS_SCHEMA, enumerate([None, "", *make_texts("fit")])))
    )
    assert [band.high for band in rules.bands] == sorted(
        (band.high for band in rules.bands), reverse=True
    )
    assert set(get_rejection_reasons(spark, make_texts("held out")[20:], rules)) == {
        None
    }
    rng = random.Random(0)
    noise = " ".join(
        "".join(rng.choices(ascii_lowercase + digits, k=7)) for _ in range(500)
    )
    assert (
        get_rejection_reasons(spark, [noise]),
        get_rejection_reasons(spark, [noise], rules),
    ) == ([None], ["incompressible"])
    assert fit_bands(table(spark, TEXTS_SCHEMA)) == ()


def test_filter_handles_edge_case_rows(spark):
    borderline_text = f"{prose(15, 'twice')} {prose(70, 'own')} {prose(15, 'twice')}"
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\n "),
        (4, borderline_text),
        *[(None, prose(30, 0))] * 2,
    ]
    docs = table(
        spark, TEXTS_SCHEMA, rows, clashing=["kept", "row", "counts", "own", "ratio"]
    )
    assert count_rows(
        evaluate_texts(docs),
        "doc_id",
        "n_words",
        "n_repeat_words",
        "base_failed",
        "kept",
        "row",
    ) == {
        **{(doc_id, 0, 0, True, False, "extra"): 1 for doc_id in (1, 2, 3)},
        (4, 100, 30, False, True, "extra"): 1,
        (None, 30, 0, False, True, "extra"): 2,
    }
    assert count_rows(drop_rejected(docs)) == count_rows(
        docs.filter("doc_id IS NULL OR doc_id = 4")
    )
    assert evaluate_texts(table(spark, TEXTS_SCHEMA)).isEmpty()


def test_query_matches_sql_and_bands_keep_high_quality_documents(
    spark, data_dir, plan_of
):
    verdicts_df = queries.compression_verdicts(spark, data_dir)
    plan = plan_of(verdicts_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert_matches_sql(
        verdicts_df.select("doc_id", *repetition.COUNTS, "base_failed"),
        sql.REPETITION_COUNTS,
        data_dir,
    )
    high_quality_df = verdicts_df.join(
        read_table(spark, data_dir, "labels").filter("quality = 1"), "doc_id"
    )
    assert set(count_rows(high_quality_df, "base_failed", "kept")) <= {
        (False, True),
        (True, False),
    }
