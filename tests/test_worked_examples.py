"""Query tests on small tables with hand-calculated expected values."""

import math

import pytest

from tests.support.tables import (
    make_country,
    make_fact,
    collect_by_key,
    make_ledger_row,
    get_values,
    make_registry_entry,
    make_series,
    write_tables,
)
from yearbook.operators.analytics import queries
from yearbook.operators.models.queries import country_profiles
from yearbook.operators.requests.queries import latest_common_year

REGISTRY = [
    make_registry_entry("output", "OUT", "target"),
    make_registry_entry("residents", "POP"),
]
SLICE = '{"Sex":"F"}'


@pytest.fixture
def answer(spark, tmp_path):
    """Return a helper that runs a query and maps ``key_columns`` to ``value_columns`` (both space-separated names)."""

    def run_query(query, facts, key_columns, value_columns, **tables):
        tables = {
            "etl_run": [make_ledger_row()],
            "indicator_registry": REGISTRY,
            "fact_observation": facts,
        } | tables
        rows = collect_by_key(
            query(spark, write_tables(tmp_path, **tables)), *key_columns.split()
        )
        return {
            key: pytest.approx(get_values(row, *value_columns.split()))
            for key, row in rows.items()
        }

    return run_query


def make_growth_series(country_code, growth_percent, years=10):
    return make_series(
        "OUT",
        country_code,
        2000,
        [(1 + growth_percent / 100) ** year for year in range(years)],
    )


def test_growth_leaders_require_ten_values_and_region_and_break_ties_by_code(answer):
    rates = {
        "TIE_B": 50 + 1e-8,
        "TIE_A": 50,
        **{f"C{rate}": rate for rate in range(1, 10)},
    }
    facts = [
        row for code, rate in rates.items() for row in make_growth_series(code, rate)
    ]
    facts += (
        make_growth_series("SHORT", 90, years=9)
        + make_growth_series("NOWHERE", 90)
        + make_growth_series("OTHER", -5)
    )
    regions = dict.fromkeys([*rates, "SHORT"], "North") | {
        "NOWHERE": " ",
        "OTHER": "South",
    }
    countries = [
        make_country(code, region_name=region) for code, region in regions.items()
    ]
    expected_order = ["TIE_A", "TIE_B", *(f"C{rate}" for rate in range(9, 1, -1))]
    expected = {
        ("North", rank): (code, rates[code])
        for rank, code in enumerate(expected_order, 1)
    }
    value_columns = "country_code cagr_percent"
    actual = answer(
        queries.growth_leaders,
        facts,
        "region_name position",
        value_columns,
        dim_country=countries,
    )
    assert actual == expected | {("South", 1): ("OTHER", -5)}


def test_change_outliers_require_twenty_changes_and_nonzero_mad(answer):
    # The median is 3 and the median absolute deviation (MAD) is 1, so 8 scores 3.37 and 9 scores 4.05.
    base_changes = [-3, *[2] * 9, *[4] * 8, 8, 9]
    changes = {"OUT": base_changes, "FEW": base_changes[1:], "FLAT": [0] * 19 + [900]}
    facts = [
        row
        for code in changes
        for i, change in enumerate(changes[code])
        for row in make_series(code, f"C{i}", 2000, [100.0, 100.0 + change])
    ]
    assert answer(
        queries.change_outliers,
        facts,
        "indicator_code country_code",
        "median_change mad score",
    ) == {
        ("OUT", "C0"): (3, 1, -6 * 0.6745),
        ("OUT", "C19"): (3, 1, 6 * 0.6745),
    }


def test_group_rankings_use_dense_rank_in_latest_common_year_of_present_members(answer):
    values = {
        "AAA": [1, 7, 9],
        "BBB": [1, 7, 1],
        "CCC": [1, 3, None],
        "DDD": [1, 1],
        "EMPTY": [None],
    }
    facts = [
        row for code in values for row in make_series("OUT", code, 2000, values[code])
    ]
    members = {
        "four": ["AAA", "BBB", "CCC", "DDD", "ABSENT"],
        "two": ["AAA", "BBB"],
        "none": ["AAA", "EMPTY"],
    }
    groups = [{"group_key": key, "countries": codes} for key, codes in members.items()]
    value_columns = "year member_count rank mean median"
    assert answer(
        queries.group_rankings,
        facts,
        "group_key country_code",
        value_columns,
        country_groups=groups,
    ) == {
        **{
            ("four", code): (2001, 4, rank, 4.5, 5)
            for code, rank in zip(members["four"], (1, 1, 2, 3))
        },
        **{
            ("two", code): (2002, 2, rank, 5, 5)
            for code, rank in zip(members["two"], (1, 2))
        },
    }


def test_rollup_uses_only_positive_weights_and_labels_unknown_groups(answer):
    values = {
        "AAA": (10, 1),
        "BBB": (20, 3),
        "CCC": (60, 0),
        "DDD": (None, 5),
        "EEE": (30, None),
    }
    facts = [
        make_fact(code, country, 2000, value)
        for country in values
        for code, value in zip(("OUT", "POP"), values[country])
    ]
    income_levels = {"AAA": "High", "BBB": "High", "CCC": "High", "DDD": ""}
    countries = [
        make_country(code, region_name="North", income_level_name=level)
        for code, level in income_levels.items()
    ]
    key_columns = "indicator_code level region_name income_level_name"
    value_columns = "fact_count value_count mean_value weighted_mean"
    actual = answer(
        queries.dashboard_rollup,
        facts,
        key_columns,
        value_columns,
        dim_country=countries,
    )
    assert {key[1:]: row for key, row in actual.items() if key[0] == "OUT"} == {
        ("region_income", "North", "High"): (3, 3, 30, 17.5),
        ("region_income", "North", "Unknown"): (1, 0, None, None),
        ("region_income", "Unknown", "Unknown"): (1, 1, 30, None),
        ("region", "North", None): (4, 3, 30, 17.5),
        ("region", "Unknown", None): (1, 1, 30, None),
        ("income", None, "High"): (3, 3, 30, 17.5),
        ("income", None, "Unknown"): (2, 1, 30, None),
        ("all", None, None): (5, 4, 30, 17.5),
    }


def test_revisions_compare_two_latest_loaded_runs(answer):
    values_by_run = {
        "old": [..., 1, None, 2, -4, 0, 5, None],
        "new": [None, ..., 3, None, -3, 1, 5, None],
        "failed": [9] * 8,
    }
    facts = [
        row
        for run_id in values_by_run
        for row in make_series("OUT", "AAA", 2000, values_by_run[run_id], run_id=run_id)
    ]
    ledger = [
        make_ledger_row("oldest"),
        make_ledger_row("old", 1),
        make_ledger_row("failed", 2, "failed"),
        make_ledger_row("new", 3),
    ]
    assert answer(
        queries.run_revisions, facts, "year", "change percent_revision", etl_run=ledger
    ) == {
        2000: ("added", None),
        2001: ("removed", None),
        2002: ("filled", None),
        2003: ("withdrawn", None),
        2004: ("revised", 25),
        2005: ("revised", None),
    }


def test_correlation_pairs_join_non_null_values_on_country_and_year(answer):
    facts = [
        *make_series("OUT", "AAA", 2000, [1, None, 3]),
        *make_series("POP", "AAA", 2000, [10, 20, None, 40]),
        make_fact("POP", "BBB", 2000, 50),
        make_fact("OUT", "AAA", 2002, 60, dimensions_json=SLICE),
        make_fact("OUT", "AAA", 2000, 70, source_id=6),
    ]
    assert answer(
        queries.correlation_pairs, facts, "value", "indicator_code year target_value"
    ) == {
        10: ("POP", 2000, 1),
        60: ("OUT", 2002, 3),
        70: ("OUT", 2000, 1),
    }


def test_spearman_ranks_after_pairing_and_averages_tied_ranks(answer):
    values = {
        "OUT": [1, 2, 2.5, 3, 400],
        "TIED": [5, 5, None, 7, 6, 8],
        "FLAT": [1, 1, 1],
        "FEW": [1, 2],
    }
    facts = [
        row for code in values for row in make_series(code, "AAA", 2000, values[code])
    ]
    # The ranks are 1, 2, 3, 4 for OUT and 1.5, 1.5, 4, 3 for TIED.
    value_columns = "status coefficient sample_size dropped_pairs"
    assert answer(
        queries.correlation_spearman, facts, "indicator_code", value_columns
    ) == {
        "TIED": ("ok", 3.5 / math.sqrt(5 * 4.5), 4, 2),
        "FLAT": ("zero_variance", None, 3, 2),
        "FEW": ("too_few", None, 2, 3),
    }


def make_correlated_pairs(pair_count, mismatch_count):
    """Return balanced binary (target, value) pairs with correlation 1 - 2 * mismatch_count / pair_count."""
    return [(i % 2, (i + (i < mismatch_count)) % 2) for i in range(pair_count)]


def test_yearly_correlations_require_twenty_pairs_and_lag_by_exactly_one_year(answer):
    pairs_by_year = {
        2000: make_correlated_pairs(20, 4),
        2001: make_correlated_pairs(19, 0),
        2002: make_correlated_pairs(20, 20),
        2004: [(n, 1) for n in range(20)],
    }
    facts = [
        make_fact(code, f"C{i}", year, value)
        for year in pairs_by_year
        for i, pair in enumerate(pairs_by_year[year])
        for code, value in zip(("OUT", "POP"), pair)
    ]
    value_columns = "sample_size coefficient previous_coefficient"
    assert answer(queries.target_correlation_by_year, facts, "year", value_columns) == {
        2000: (20, 0.6, None),
        2001: (19, None, 0.6),
        2002: (20, -1, None),
        2004: (20, None, None),
    }


def test_group_correlations_pool_years_and_include_country_in_all_its_groups(answer):
    pairs_by_country = {
        "AAA": make_correlated_pairs(20, 4),
        "BBB": make_correlated_pairs(12, 12),
    }
    facts = [
        make_fact(code, country, year, value)
        for country in pairs_by_country
        for year, pair in enumerate(pairs_by_country[country], 2000)
        for code, value in zip(("OUT", "POP"), pair)
    ]
    countries = [
        make_country("AAA", region_name="North", income_level_name=" "),
        make_country("BBB", region_name="South"),
    ]
    groups = [
        {"group_key": "both", "countries": [*pairs_by_country, "ZZZ"]},
        {"group_key": "nobody", "countries": ["ZZZ"]},
    ]
    tables = {"dim_country": countries, "country_groups": groups}
    value_columns = "group_kind sample_size country_count coefficient"
    assert answer(
        queries.target_correlation_by_group,
        facts,
        "group_name",
        value_columns,
        **tables,
    ) == {
        "North": ("region", 20, 1, 0.6),
        "South": ("region", 12, 1, None),
        "both": ("custom", 32, 2, 0),
    }


def test_profiles_standardize_latest_valid_values_with_log_transformed_target(answer):
    facts = [
        *make_series("OUT", "AAA", 2000, [1, -5, None]),
        make_fact("POP", "AAA", 2001, -2),
    ]
    facts += [
        *make_series("OUT", "BBB", 2000, [7, 10]),
        make_fact("POP", "BBB", 2000, -2),
    ]
    facts += [
        make_fact("OUT", "CCC", 2000, 100),
        make_fact("POP", "CCC", 2000, 9, dimensions_json=SLICE),
    ]
    assert answer(
        country_profiles,
        facts,
        "country_code alias",
        "observation_year z_score is_complete",
    ) == {
        ("AAA", "output"): (2000, -math.sqrt(1.5), True),
        ("BBB", "output"): (2001, 0, True),
        ("CCC", "output"): (2000, math.sqrt(1.5), False),
        ("AAA", "residents"): (2001, 0, True),
        ("BBB", "residents"): (2000, 0, True),
    }


def test_common_year_requires_value_for_every_requested_pair(answer):
    facts = [
        *make_series("OUT", "AAA", 2022, [1, 1, 1, 1]),
        *make_series("OUT", "BBB", 2022, [1, ..., 1, None]),
    ]
    facts += make_series("POP", "AAA", 2022, [1, 1])
    selections = [
        (["AAA", " aaa"], ["OUT"]),
        (["AAA", "BBB"], ["OUT", "2:OUT"]),
        (["AAA"], ["OUT", "POP"]),
    ]
    requests = [
        {
            "request_id": request_id,
            "tool": "snapshot",
            "countries": codes,
            "metrics": [{"selector": selector} for selector in selectors],
        }
        for request_id, (codes, selectors) in enumerate(
            [*selections, (["AAA", "BBB"], ["OUT", "POP"])]
        )
    ]
    requests[0] |= {"mode": "year", "year": 2022}
    value_columns = "expected_pairs common_year common_year_count"
    assert answer(
        latest_common_year, facts, "request_id", value_columns, tool_requests=requests
    ) == {
        0: (1, 2025, 4),
        1: (2, 2024, 2),
        2: (2, 2023, 2),
        3: (4, None, 0),
    }
