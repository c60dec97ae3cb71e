"""Tests for a single run's serving views, catalogs and searches."""

import pytest

from tests.support.tables import (
    make_country,
    make_fact,
    make_df,
    make_indicator,
    collect_by_key,
    make_ledger_row,
    get_values,
    collect_rows,
    make_run,
    make_series,
)
from yearbook.operators.serving import catalogs, search, views


@pytest.fixture(scope="module")
def run(spark):
    facts = [
        *make_series("OUT", "AAA", 2000, [5.0, 0.0, None], indicator_alias="stale"),
        *make_series("OUT", "BBB", 2030, [None, None]),
        make_fact(
            "OUT",
            "AAA",
            2001,
            7.0,
            source_id=6,
            dimensions_json='{"Sex":"F"}',
            indicator_alias="own",
        ),
    ]
    countries = [
        make_country("AAA", "Arland", region_name=" "),
        make_country("CCC", "Without facts"),
    ]
    return make_run(
        spark,
        facts,
        countries,
        [make_indicator("OUT", "output"), make_indicator("UNUSED")],
    )


def test_only_alias_falls_back_to_fact_table(run):
    rows = collect_rows(views.build_indicator_timeseries(run))
    assert len(rows) == 6
    assert {
        get_values(row, "source_id", "indicator_alias", "country_name") for row in rows
    } == {
        (2, "output", "Arland"),
        (2, "output", None),
        (6, "own", "Arland"),
    }


def test_snapshot_skips_nulls_but_keeps_zeros(run):
    rows = collect_by_key(
        views.build_country_snapshot(run), "source_id", "country_code"
    )
    assert get_values(rows[2, "AAA"], "observation_year", "value") == (2001, 0.0)
    assert get_values(rows[2, "BBB"], "observation_year", "value") == (None, None)


def test_coverage_uses_run_year_range_and_rounds_half_to_even(run):
    rows = collect_by_key(views.data_quality(run), "source_id", "country_code")
    columns = ["null_count", "expected_years", "coverage_ratio", "first_available_year"]
    assert get_values(rows[6, "AAA"], *columns) == (0, 32, 0.0312, 2001)
    assert get_values(rows[2, "BBB"], *columns) == (2, 32, 0.0, None)


def test_run_summary_counts_indicators_per_source_and_is_zero_without_facts(spark, run):
    ledger_df = make_df(spark, "etl_run", [make_ledger_row()])
    columns = [
        "country_count",
        "indicator_count",
        "observation_count",
        "end_year",
        "source_ids",
    ]
    summaries = [
        collect_rows(catalogs.build_run_summary(input_run, ledger_df))[0]
        for input_run in (run, make_run(spark))
    ]
    assert [get_values(row, *columns) for row in summaries] == [
        (2, 2, 6, 2031, [2, 6]),
        (0, 0, 0, None, []),
    ]


def collect_search_results(results_df, column):
    values_by_search = {}
    for (search_id, _), row in sorted(
        collect_by_key(results_df, "search_id", "position").items()
    ):
        values_by_search.setdefault(search_id, []).append(row[column])
    return values_by_search


def make_searches(spark, kind, *search_params):
    return make_df(
        spark,
        "saved_searches",
        [
            {"search_id": search_id, "kind": kind} | params
            for search_id, params in enumerate(search_params)
        ],
    )


def test_country_search_ranks_by_relevance(spark):
    names = {
        "ORA": "Zed",
        "BBB": "Ora",
        "CCC": "Oraland",
        "DDD": "Dora",
        "EEE": "100% Óra",
    }
    countries = [
        make_country(code, name, region_name="North" if code < "D" else "")
        for code, name in names.items()
    ]
    run = make_run(
        spark,
        [make_fact("OUT", code, 2000, None) for code in [*names, "ORAX"]],
        countries,
    )
    labels_df = make_df(
        spark, "country_labels", [{"country_code": "DDD", "country_label": "Дора"}]
    )
    searches_df = make_searches(
        spark,
        "countries",
        {"query_text": " oRA "},
        {"query_text": "ДОРА"},
        {"query_text": "%"},
        {"region": " north", "max_results": 100},
        {"max_results": 2},
        {"query_text": ".*"},
        {"query_text": "ora", "max_results": 101},
        {"query_text": "oralund"},
    )
    assert collect_search_results(
        search.search_countries(
            catalogs.build_country_catalog(run, labels_df), searches_df
        ),
        "country_code",
    ) == {
        0: ["ORA", "BBB", "CCC", "DDD", "ORAX"],
        1: ["DDD"],
        2: ["EEE"],
        3: ["BBB", "CCC"],
        4: ["EEE", "DDD"],
    }


def test_indicator_search_ranks_by_code_then_alias_then_name(spark):
    indicators = [
        make_indicator("OUT", indicator_name="Z", category="economy"),
        make_indicator("B", "out", indicator_name="Y"),
        make_indicator("C", indicator_name="Dropouts", category="Learning"),
    ]
    run = make_run(
        spark,
        [make_fact(code, "AAA", 2000, 1.0) for code in ("OUT", "B", "C")],
        indicators=indicators,
    )
    category_searches = [
        {"query_text": "Out", "categories": categories}
        for categories in ([" "], ["LEARNING ", None])
    ]
    results_df = search.search_indicators(
        catalogs.build_indicator_catalog(run),
        make_searches(spark, "indicators", *category_searches, {}),
    )
    assert collect_search_results(results_df, "indicator_code") == {
        0: ["OUT", "B", "C"],
        1: ["C"],
    }
