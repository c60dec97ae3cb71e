"""Test the wavelet matrix and cut points against brute force, and round-trip each fill-in-the-middle format."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import TEXTS_SCHEMA, assert_matches_sql, count_rows, prose, table
from yearbook.llm import queries, sql
from yearbook.llm.infilling import InfillingConfig, fill_in_middle, locate_cuts, restore
from yearbook.llm.wavelet_matrix import WaveletMatrix

UNIT_PATTERNS = {
    "token": r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+",
    "line": r"[^\n]*\n|[^\n]+",
    "character": r"(?s).",
}
DRAWS = st.integers(0, 2**32 - 1)


def split_at_cuts(text, unit, *draws):
    units = re.findall(UNIT_PATTERNS[unit], text)
    start, end = sorted(draw % (len(units) + 1) for draw in draws)
    return (
        len(units),
        "".join(units[:start]),
        "".join(units[start:end]),
        "".join(units[end:]),
    )


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 6), max_size=70),
    st.sets(st.integers(0, 6), min_size=1),
    st.integers(1, 4),
)
def test_rank_and_select_match_brute_force(pattern, target_symbols, repeats):
    symbols = np.array(pattern * repeats, np.uint8)
    matrix = WaveletMatrix(symbols, 7)
    positions = np.arange(len(symbols) + 1)
    is_target = np.isin(symbols, list(target_symbols))
    assert matrix.rank(target_symbols, positions).tolist() == [0, *np.cumsum(is_target)]
    ends = [0, *np.flatnonzero(is_target) + 1, len(symbols)]
    assert (
        matrix.select(
            target_symbols,
            np.arange(len(ends)),
            positions[[0] * len(ends)],
            positions[-1:],
        ).tolist()
        == ends
    )


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.text("ab \n\r\t\x00\x1c\x85\xa0é語\U0001f600"), DRAWS, DRAWS),
        min_size=1,
        max_size=6,
    )
)
def test_cut_points_match_brute_force_for_every_unit(rows):
    texts = pa.array(["left out", *[text for text, *_ in rows]])[1:]
    for unit in UNIT_PATTERNS:
        actual = locate_cuts(
            texts, np.array([draws for _, *draws in rows]), unit
        ).to_pylist()
        expected = [split_at_cuts(text, unit, *draws) for text, *draws in rows]
        assert [tuple(cuts.values()) for cuts in actual] == [
            (n, len(prefix), len(middle)) for n, prefix, middle, _ in expected
        ]


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_edge_case_rows_match_expected_output_and_round_trip(spark, unit):
    texts = [
        None,
        "",
        " ",
        "\n \t",
        "word",
        "a <S> b",
        "<P><M>",
        "< S > <P M> <",
        "語 é \U0001f600\r\n" * 5,
    ]
    rows = [
        *enumerate(texts * 20, -50),
        (2**63 - 1, prose(1_000_000, "long")),
        *[(None, "one two three")] * 2,
    ]
    config = InfillingConfig(seed=7, percent=90, spm_percent=50, unit=unit)
    result_df = fill_in_middle(
        table(spark, TEXTS_SCHEMA, rows, clashing=["form", "row", "cuts", "digest"]),
        config,
    )
    actual = result_df.withColumn(
        "restored", restore(F.col("output"), F.col("form"), config)
    ).collect()
    assert len(actual) == len(rows) and {row.form for row in actual} == {
        "plain",
        "psm",
        "spm",
    }
    for row in actual:
        text = row.text or ""
        digest = hashlib.sha256(
            f"7:{'' if row.doc_id is None else row.doc_id}".encode()
        ).digest()
        draws = np.frombuffer(digest, ">u4").tolist()
        n, prefix, middle, suffix = split_at_cuts(text, unit, *draws[:2])
        if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
            expected = "plain", None, None, text
        elif draws[3] % 100 < 50:
            expected = (
                "spm",
                len(prefix),
                len(middle),
                f"<S>{suffix}<P>{prefix}<M>{middle}",
            )
        else:
            expected = (
                "psm",
                len(prefix),
                len(middle),
                f"<P>{prefix}<S>{suffix}<M>{middle}",
            )
        assert (row.form, row.prefix_chars, row.middle_chars, row.output) == expected
        assert (row.n, row.restored, row.cuts) == (n, text, "extra")
    assert fill_in_middle(table(spark, TEXTS_SCHEMA)).isEmpty()


def test_custom_sentinels_round_trip_and_ambiguous_sentinels_raise(spark):
    config = InfillingConfig(
        percent=100, prefix="[before]", suffix="[after]", middle="[between]"
    )
    result_df = fill_in_middle(
        table(spark, TEXTS_SCHEMA, enumerate(["keeps <P> and [ as ] they are"] * 50)),
        config,
    )
    checks_df = result_df.select(
        result_df.form != "plain",
        restore(result_df.output, result_df.form, config) == result_df.text,
    )
    assert count_rows(checks_df) == {(True, True): 50}
    for sentinels in (
        {"prefix": "<S>"},
        {"prefix": ""},
        {"middle": "##"},
        {"suffix": ">>"},
    ):
        with pytest.raises(ValueError, match="overlap"):
            InfillingConfig(**sentinels)


def test_query_matches_sql_without_shuffle(spark, data_dir, plan_of):
    result_df = queries.infilled_texts(spark, data_dir)
    plan = plan_of(result_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert_matches_sql(result_df, sql.INFILLED_TEXTS, data_dir)
