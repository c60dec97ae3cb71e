"""Tests for run-level statistics: worked examples, invariants, and brute-force checks where SQL has no equivalent."""

import numpy as np
import pandas as pd
import pytest

from tests.support.compare import run_sql
from tests.support.tables import (
    make_timestamp,
    make_country,
    make_fact,
    make_df,
    collect_by_key,
    make_ledger_row,
    get_values,
    collect_rows,
    make_series,
)
from yearbook.operators.analytics import (
    comparisons,
    effects,
    gaps,
    queries,
    revisions,
    sql,
    trends,
)
from yearbook.operators.analytics.summaries import QUANTILES, value_quantiles
from yearbook.panel import METRIC

HISTORIES = {
    "STEADY": [50.0, 60.0, 72.0],
    "NEGATIVE": [-4.0, None, 8.0],
    "ZERO": [0.0, 5.0, ..., 0.0],
    "SINGLE": [None, 3.0],
    "EMPTY": [None, None],
}


def facts_of(spark, values_by_country):
    rows = [
        row
        for code, values in values_by_country.items()
        for row in make_series("OUT", code, 2000, values)
    ]
    return make_df(spark, "fact_observation", rows)


def test_undefined_trends_are_null_with_warnings(spark):
    rows = collect_by_key(
        trends.describe_trends(facts_of(spark, HISTORIES)), "country_code"
    )
    measures = [
        "percent_change",
        "cagr_percent",
        "average_annual_change",
        "volatility_percent",
    ]
    assert get_values(rows["STEADY"], *measures) == pytest.approx((44, 20, 11, 0))
    assert get_values(rows["NEGATIVE"], *measures) == (300, None, 6, None)
    assert get_values(rows["ZERO"], *measures) == (None, None, 0, None)
    assert {
        code: get_values(row, "missing_count", "warnings") for code, row in rows.items()
    } == {
        "STEADY": (0, []),
        "NEGATIVE": (1, ["cagr_undefined", "missing_years"]),
        "ZERO": (1, ["zero_start", "cagr_undefined", "missing_years"]),
        "SINGLE": (0, ["too_few_points"]),
        "EMPTY": (2, ["too_few_points"]),
    }


def test_classifies_gaps_and_interpolates_only_inner_gaps(spark):
    facts_df = facts_of(spark, {"AAA": [None, 1.0, ..., None, 7.0], "BBB": [None]})
    gap_rows = collect_by_key(
        gaps.coverage_gaps(facts_df, range(2000, 2007)), "country_code", "first_year"
    )
    assert {
        key: get_values(row, "kind", "year_count", "absent_count")
        for key, row in gap_rows.items()
    } == {
        ("AAA", 2000): ("leading", 1, 0),
        ("AAA", 2002): ("inner", 2, 1),
        ("AAA", 2005): ("trailing", 2, 2),
        ("BBB", 2000): ("whole", 7, 6),
    }
    interpolated = {
        year: row["value"]
        for year, row in collect_by_key(
            gaps.interpolate_missing_values(facts_df), "year"
        ).items()
    }
    assert interpolated == pytest.approx({2001: 1, 2002: 3, 2003: 5, 2004: 7})


def test_peer_mean_keeps_precision_when_excluded_value_is_large(spark):
    values = {
        "AAA": [3e18],
        "BBB": [1.25],
        "CCC": [2.5],
        "DDD": [2.5],
        "ALONE": [..., 1.0],
    }
    countries_df = make_df(
        spark,
        "dim_country",
        [make_country(code, region_name="N", income_level_name="L") for code in values],
    )
    rows = collect_by_key(
        comparisons.peer_benchmark(facts_of(spark, values), countries_df),
        "country_code",
    )
    assert get_values(
        rows["AAA"], "peer_count", "peer_mean", "percentile"
    ) == pytest.approx((3, 6.25 / 3, 100))
    assert get_values(rows["CCC"], "peer_mean", "percentile") == pytest.approx(
        (1e18, 50)
    )
    assert get_values(rows["ALONE"], "peer_count", "peer_mean", "percentile") == (
        0,
        None,
        None,
    )


def test_reverting_to_earlier_value_creates_new_version(spark):
    values = {"e": 1.0, "d": 1.0, "c": None, "failed": 9.0, "a": 1.0}
    facts_df = make_df(
        spark,
        "fact_observation",
        [
            make_fact("OUT", "AAA", 2000, values[run_id], run_id=run_id)
            for run_id in values
        ],
    )
    statuses = {
        "e": "loaded",
        "narrow": "loaded",
        "d": "loaded",
        "c": "loaded",
        "failed": "failed",
        "a": "loaded",
    }
    ledger_df = make_df(
        spark,
        "etl_run",
        [
            make_ledger_row(run_id, hours, statuses[run_id])
            for hours, run_id in enumerate(statuses)
        ],
    )
    versions = collect_by_key(revisions.value_history(facts_df, ledger_df), "version")
    assert {
        key: get_values(row, "value", "first_run_id", "last_run_id", "valid_to")
        for key, row in versions.items()
    } == {
        1: (1.0, "e", "d", make_timestamp(3)),
        2: (None, "c", "c", make_timestamp(5)),
        3: (1.0, "a", "a", None),
    }


def test_merge_applies_latest_change_even_if_null(spark):
    newer_rows = make_series(
        "OUT", "AAA", 2001, [None, 3.0, 4.0], run_id="a", loaded_at=make_timestamp(2)
    )
    changes_df = make_df(
        spark,
        "fact_observation",
        [
            *newer_rows,
            make_fact("OUT", "AAA", 2001, 9.0, run_id="b", loaded_at=make_timestamp(1)),
        ],
    )
    merged = collect_by_key(
        revisions.merge_observations(
            facts_of(spark, {"AAA": [1.0, 2.0, 3.0]}), changes_df
        ),
        "year",
    )
    assert [
        get_values(merged[year], "value", "action", "previous_value")
        for year in range(2000, 2004)
    ] == [
        (1.0, "kept", 1.0),
        (None, "updated", 2.0),
        (3.0, "confirmed", 3.0),
        (4.0, "inserted", None),
    ]


def make_panel(spark, **metrics):
    rows = [
        make_fact(code, f"C{i // 4}", 2000 + i % 4, v)
        for code in metrics
        for i, v in enumerate(metrics[code])
    ]
    return make_df(spark, "fact_observation", rows)


def compute_fixed_effect_residuals(pdf: pd.DataFrame, column: str) -> np.ndarray:
    design_matrix = pd.get_dummies(pdf[["country_code", "year"]].astype(str)).to_numpy(
        float
    )
    values = pdf[column].to_numpy() - pdf[column].mean()
    return values - design_matrix @ np.linalg.lstsq(design_matrix, values)[0]


def test_fixed_effects_match_dummy_regression_on_disconnected_panel(spark):
    rng = np.random.default_rng(2)
    country_years = [
        (f"C{i}", 2000 + year)
        for i in range(12)
        for year in range(9)
        if rng.random() < 0.4
    ]
    country_years += [
        ("LATE", 2099),
        ("LATE", 2100),
        ("LATER", 2099),
        ("LATER", 2100),
        ("LONE", 1960),
    ]
    rows = [
        make_fact(code, *key, rng.normal(100, 10))
        for code in "AB"
        for key in country_years
    ] + [make_fact("C", "C1", 2000, 1.0)]
    fitted_pdf = effects.two_way_effects(
        make_df(spark, "fact_observation", rows + [make_fact("C", "C2", 2000, None)])
    ).toPandas()
    assert len(fitted_pdf) == len(rows)
    for _, metric_pdf in fitted_pdf.groupby("indicator_code"):
        assert metric_pdf.residual.to_numpy() == pytest.approx(
            compute_fixed_effect_residuals(metric_pdf, "value"), abs=1e-9
        )


def test_within_correlation_matches_brute_force(spark, study_dir):
    rows = collect_by_key(queries.within_correlation(spark, study_dir), *METRIC)
    for metric, pairs in (
        run_sql(sql.TARGET_PAIRS, study_dir).to_pandas().groupby(METRIC)
    ):
        counts = (len(pairs), pairs.country_code.nunique(), pairs.year.nunique())
        if counts[0] >= 20 and min(counts) >= 3:
            row = rows.pop(metric)
            assert (
                get_values(row, "sample_size", "country_count", "year_count") == counts
            )
            x, y = (
                compute_fixed_effect_residuals(pairs, column)
                for column in ("target_value", "value")
            )
            if pairs.value.nunique() == 1 or y.var() <= 1e-9 * pairs.value.var(ddof=0):
                assert row["within_coefficient"] is None
            else:
                assert row["within_coefficient"] == pytest.approx(
                    np.corrcoef(x, y)[0, 1], abs=1e-7
                )
    assert not rows


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, study_dir):
    groups = run_sql(sql.VALUES, study_dir).to_pandas().groupby([*METRIC, "year"]).value
    rows = collect_by_key(
        queries.approx_value_quantiles(spark, study_dir), *METRIC, "year"
    )
    assert len(rows) == groups.ngroups
    for key, group in groups:
        values, row = np.sort(group), rows[key]
        assert get_values(row, "value_count", "min_value", "max_value") == (
            len(values),
            values[0],
            values[-1],
        )
        for percentile in (5, 25, 50, 75, 95):
            ranks = 1 + np.flatnonzero(values == row[f"p{percentile:02d}"])
            assert (
                np.abs(ranks - percentile / 100 * len(values)).min()
                <= 0.01 * len(values) + 1
            )


def test_quantiles_stay_accurate_when_merged_across_partitions(spark):
    key_exprs = [
        "2L AS source_id",
        "'OUT' AS indicator_code",
        "'{}' AS dimensions_json",
        "2000 AS year",
    ]
    facts_df = spark.range(1, 200_001, numPartitions=12).selectExpr(
        *key_exprs, "double(id * id) AS value"
    )
    (row,) = collect_rows(value_quantiles(facts_df, fan_in=3))
    assert get_values(row, "value_count", "min_value", "max_value") == (
        200_000,
        1,
        200_000**2,
    )
    for name, probability in QUANTILES.items():
        rank = np.sqrt(row[name])
        assert rank.is_integer() and abs(rank - probability * 200_000) <= 2_000


def test_approx_counts_match_exact_counts_within_tolerance(spark, study_dir):
    key_columns = ["level", "run_id", "source_id", "row_count"]
    exact_rows = {
        get_values(row, *key_columns): row
        for row in run_sql(sql.EXACT_RUN_PROFILE, study_dir).to_pylist()
    }
    for row in collect_rows(queries.approx_run_profile(spark, study_dir)):
        exact_counts = exact_rows.pop(get_values(row, *key_columns))
        for name in ("country_count", "series_count", "country_year_count"):
            assert abs(row[name] - exact_counts[name]) <= 0.05 * exact_counts[name] + 2
    assert not exact_rows
