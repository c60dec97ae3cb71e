"""Tests for the metric catalog, long and wide marts, scope filtering and input validation."""

import hashlib

import pytest

from tests.support.tables import (
    make_country,
    make_fact,
    make_df,
    make_indicator,
    collect_by_key,
    get_values,
    make_run,
    make_setting_rows,
)
from yearbook.errors import MartError
from yearbook.operators.marts.builder import WIDE_PREFIX, Marts
from yearbook.operators.marts.selection import (
    MartScope,
    apply_scope,
    validate_scope,
    select_metrics,
)
from yearbook.sources.star import Run

LISTED = '{"Lender":{"id":"B-1"}}'
UNLISTED = '{"Lender":{"id":"B.1"}}'
FACTS = [
    make_fact("OUT", "AAA", 2020, 10.0, unit=" ", indicator_name=" Own name"),
    make_fact("OUT", "BBB", 2022, 0.0),
    make_fact("IDLE.SH", "AAA", 2020, None),
    make_fact("OUT", "AAA", 2020, 3.0, source_id=11, dimensions_json=UNLISTED),
    make_fact(
        "OUT",
        "AAA",
        2020,
        2.0,
        source_id=11,
        dimensions_json='{"Lender": {"id": "B-1"}}',
    ),
    make_fact("OUT", "BBB", 2020, 1.0, source_id=11, dimensions_json=LISTED),
]
COUNTRIES = [make_country("AAA", "Arland"), make_country("CCC", "Without facts")]
INDICATORS = [
    make_indicator("OUT", "output", unit="money", indicator_name="Output"),
    make_indicator("IDLE.SH", "Not Safe"),
    make_indicator("OUT", "debt", source_id=11),
]


def make_marts(
    spark, facts=FACTS, countries=COUNTRIES, indicators=INDICATORS, alias="wealth"
):
    settings_df = make_df(
        spark, "mart_settings", make_setting_rows(("column_alias", "2:OUT", alias))
    )
    labels_df = make_df(
        spark, "country_labels", [{"country_code": "AAA", "country_label": "Арландия"}]
    )
    return Marts(make_run(spark, facts, countries, indicators), settings_df, labels_df)


@pytest.fixture(scope="module")
def marts(spark):
    return make_marts(spark)


def test_column_names_are_unique_and_derived_from_setting_alias_or_code(marts):
    digest = hashlib.sha1(f"11:OUT|{UNLISTED}".encode()).hexdigest()[:8]
    assert marts.metric_columns == [
        "s2_idle_sh",
        "wealth",
        "debt__lender_b_1",
        f"debt__lender_b_1__{digest}",
    ]
    assert marts.catalog().count() == 4


def test_wide_mart_is_complete_grid_with_nulls_for_missing_values(marts):
    wide_df = marts.wide()
    assert wide_df.columns == [*WIDE_PREFIX, *marts.metric_columns]
    values_by_key = {
        key: get_values(row, *marts.metric_columns)
        for key, row in collect_by_key(wide_df, "country_code", "year").items()
    }
    assert values_by_key == {
        (country, year): (None,) * 4
        for country in ("AAA", "BBB")
        for year in (2020, 2021, 2022)
    } | {
        ("AAA", 2020): (None, 10.0, 2.0, 3.0),
        ("BBB", 2020): (None, None, 1.0, None),
        ("BBB", 2022): (None, 0.0, None, None),
    }
    assert marts.wide(complete_grid=False).count() == 3


def test_long_mart_backfills_only_blank_labels_and_preserves_all_facts(marts):
    rows = collect_by_key(marts.long(), "country_code", "wide_column")
    assert len(rows) == len(FACTS)
    columns = ["indicator_name", "unit", "country_name", "country_label"]
    assert get_values(rows["AAA", "wealth"], *columns) == (
        " Own name",
        "money",
        "Arland",
        "Арландия",
    )
    assert get_values(rows["BBB", "wealth"], *columns) == (
        "Output",
        "money",
        None,
        None,
    )


@pytest.mark.parametrize(
    ("change", "reason"),
    [
        (
            {"facts": [*FACTS, FACTS[-1] | {"country_code": "AAA"}]},
            "two values for one cell: AAA debt__lender_b_1",
        ),
        ({"facts": [FACTS[0] | {"dimensions_json": "[]"}]}, "unusable slice text"),
        (
            {"countries": COUNTRIES * 2, "indicators": INDICATORS[:1] * 2},
            "repeated country: AAA.*indicator: 2:OUT",
        ),
        ({"alias": "year"}, "column names used twice: year"),
    ],
)
def test_wide_mart_rejects_duplicates_and_invalid_slices(spark, change, reason):
    with pytest.raises(MartError, match=reason):
        make_marts(spark, **change).wide()


def test_sliced_metrics_can_be_rejected(marts):
    with pytest.raises(MartError, match="sliced metric: 11:OUT"):
        marts.refuse_slices()


def test_only_key_and_value_columns_are_required(marts):
    countries_df, indicators_df, facts_df = marts.run
    minimal_run = Run(
        countries_df.select("country_code"),
        indicators_df.drop("alias"),
        facts_df.drop("unit"),
        "r1",
    )
    assert Marts(minimal_run, marts.settings, marts.labels).long().count() == len(FACTS)
    with pytest.raises(MartError, match="facts lack the columns year"):
        Marts(
            Run(countries_df, indicators_df, facts_df.drop("year"), "r1"),
            marts.settings,
            marts.labels,
        )


def test_selector_resolves_to_highest_priority_match(spark):
    run = make_run(
        spark,
        FACTS,
        indicators=[
            make_indicator("OUT", "IDLE.SH"),
            make_indicator("NONE", "no_facts"),
        ],
    )
    expected = {
        "11:OUT": ("metric_key", "ok", "11:OUT", 3),
        "IDLE.SH": ("alias", "ok", "2:OUT", 2),
        "OUT": ("code", "ambiguous", None, None),
        "idle.sh": (None, "not_found", None, None),
        "no_facts": (None, "not_found", None, None),
    }
    rows = collect_by_key(
        select_metrics(
            run, MartScope.from_lists(spark, selectors=[*expected, " "]).selectors
        ),
        "selector",
    )
    assert {
        key: get_values(row, "matched_by", "status", "metric_key", "row_count")
        for key, row in rows.items()
    } == expected


def test_scope_keeps_all_slices_of_selected_indicators_without_duplicates(spark, marts):
    scope = MartScope.from_lists(spark, [" aaa", "AAA"], ["debt", "11:OUT"], 2020, 2020)
    assert sorted(
        row.value for row in apply_scope(marts.run, scope).facts.collect()
    ) == [2.0, 3.0]


@pytest.mark.parametrize(
    ("options", "reason"),
    [
        ({"countries": ["CCC"]}, "unknown country: CCC"),
        ({"selectors": ["OUT"]}, "selector OUT: ambiguous"),
        ({"start_year": 2021, "end_year": 2020}, "reversed period"),
    ],
)
def test_invalid_scope_is_rejected(spark, marts, options, reason):
    with pytest.raises(MartError, match=reason):
        validate_scope(marts.run, MartScope.from_lists(spark, **options))
