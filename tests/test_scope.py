"""Tests for validating a run's ingestion scope against the provider's catalog and returned data."""

import pytest

from tests.support.pages import (
    CORE_CONCEPTS,
    catalog_pages,
    make_concepts_page,
    make_data_point,
    make_members_page,
    make_page,
    make_scope,
    make_source_body,
)
from tests.support.tables import (
    make_df,
    collect_by_key,
    get_values,
    make_registry_entry,
)
from yearbook.operators.ingest.landing import LandingZone
from yearbook.operators.ingest.scope import filter_run_scope

REGISTRY = [
    make_registry_entry("output", "OUT", "target"),
    make_registry_entry("debt", "DEBT", source_id=6),
    make_registry_entry("pupils", "TWICE", enabled=False),
    make_registry_entry("pupils_sliced", "TWICE", source_id=6, enabled=False),
]


def make_landing(spark, scopes, pages=()):
    tables = {
        "ingest_scopes": scopes,
        "api_pages": pages,
        "indicator_registry": REGISTRY,
    }
    return LandingZone.of(
        *[make_df(spark, name, rows) for name, rows in tables.items()]
    )


def make_member_selection(concept, *members, source_id=6):
    return {"source_id": source_id, "concept": concept, "members": members}


def test_selectors_resolve_by_alias_then_key_then_code(spark):
    expected = {
        " OUTPUT ": (2, "OUT", "ok"),
        "06: debt": (6, "DEBT", "ok"),
        "debt": (6, "DEBT", "duplicate"),
        "new.code": (2, "NEW.CODE", "ok"),
        "twice": (None, None, "ambiguous"),
        "6:twice": (6, "TWICE", "ok"),
        **dict.fromkeys(
            ["0:A", "x:A", "2:", "2:A:B", "A B", "A;B", "A/B"], (None, None, "invalid")
        ),
    }
    scopes = [
        make_scope("typed", selectors=["", *expected]),
        make_scope("default", selectors=None),
        make_scope("none", selectors=[]),
    ]
    rows = collect_by_key(
        make_landing(spark, scopes).selectors, "run_id", "selector_no"
    )
    resolved = {
        key: get_values(row, "source_id", "indicator_code", "status")
        for key, row in rows.items()
    }
    assert resolved == {
        **{
            ("typed", selector_no): outcome
            for selector_no, outcome in enumerate(expected.values(), 2)
        },
        ("default", 1): (6, "DEBT", "ok"),
        ("default", 2): (2, "OUT", "ok"),
    }


def test_classifies_sources_as_classic_multidimensional_or_invalid(spark):
    concepts_by_source = {
        1: [*CORE_CONCEPTS, "Time", " "],
        2: [*CORE_CONCEPTS, "Sex"],
        3: [*CORE_CONCEPTS, "Age Band", "age-band"],
        4: ["Country", "Time"],
        5: [],
    }
    pages = [
        make_concepts_page(concepts, source_id)
        for source_id, concepts in concepts_by_source.items()
    ]
    sources = collect_by_key(make_landing(spark, [], pages).concepts(), "source_id")
    assert {
        key: get_values(row, "status", "strategy", "extra_concepts")
        for key, row in sources.items()
    } == {
        1: ("ok", "classic", []),
        2: ("ok", "advanced", ["Sex"]),
        3: ("ambiguous_concept", None, ["Age Band", "age-band"]),
        4: ("missing_concept", None, []),
        5: ("no_concepts", None, []),
    }


# Run ID -> (filters, dimension under test, expected status, expected members).
SLICE_CASES = {
    "total by default": ([], (6, "counterpart-area"), "ok", ["WLD"]),
    "only member by default": ([], (6, "edition"), "ok", ["E1"]),
    "no default": ([], (6, "sex"), "filter_required", None),
    "all members": (
        [make_member_selection("SEX", "ALL")],
        (6, "sex"),
        "ok",
        ["F", "M"],
    ),
    "last filter": (
        [make_member_selection("Sex", "X"), make_member_selection("sex ", " M", "")],
        (6, "sex"),
        "ok",
        ["M"],
    ),
    "case matters": (
        [make_member_selection("Sex", "f")],
        (6, "sex"),
        "unknown_member",
        None,
    ),
    "all among others": (
        [make_member_selection("Sex", "all", "F")],
        (6, "sex"),
        "unknown_member",
        None,
    ),
    "repeated member": (
        [make_member_selection("Sex", "F", "F ")],
        (6, "sex"),
        "invalid_filter",
        None,
    ),
    "no member": (
        [make_member_selection("Sex", " ")],
        (6, "sex"),
        "invalid_filter",
        None,
    ),
    "core dimension": (
        [make_member_selection("Country", "AAA")],
        (6, "country"),
        "unknown_concept",
        None,
    ),
    "other source": (
        [make_member_selection("Sex", "F", source_id=9)],
        (9, "sex"),
        "unused_source",
        None,
    ),
}


def make_sliced_source_pages(run_id, members_by_concept):
    member_pages = [
        make_members_page(concept, member_ids, 6, run_id=run_id)
        for concept, member_ids in members_by_concept.items()
    ]
    return [
        make_concepts_page([*CORE_CONCEPTS, *members_by_concept], 6, run_id=run_id),
        *member_pages,
    ]


@pytest.fixture(scope="module")
def slices(spark):
    members_by_concept = {
        "Counterpart-Area": ["007", "WLD"],
        "Edition": ["E1", "E1"],
        "Sex": ["M", "F"],
    }
    scopes = [
        make_scope(name, selectors=["debt"], dimension_filters=case[0])
        for name, case in SLICE_CASES.items()
    ]
    pages = [
        page
        for name in SLICE_CASES
        for page in make_sliced_source_pages(name, members_by_concept)
    ]
    return collect_by_key(
        make_landing(spark, scopes, pages).slices(),
        "run_id",
        "source_id",
        "concept_key",
    )


@pytest.mark.parametrize("name", SLICE_CASES)
def test_dimension_members_resolve_from_filter_or_default(slices, name):
    _, dimension, status, members = SLICE_CASES[name]
    assert get_values(slices[(name, *dimension)], "status", "members") == (
        status,
        members,
    )


def test_reports_unavailable_countries_and_indicators(spark):
    scopes = [
        make_scope("fine"),
        make_scope("lacking", ["aaa", "ALL", "ZZZ", "zzz "], ["output", "NEW"]),
        make_scope("with totals", ["ALL"], exclude_aggregates=False),
    ]
    pages = [page for scope in scopes for page in catalog_pages(scope["run_id"])]
    assert set(
        collect_by_key(
            make_landing(spark, scopes, pages).unavailable(),
            "run_id",
            "kind",
            "code",
            "reason",
        )
    ) == {
        ("lacking", "country", "ALL", "aggregate"),
        ("lacking", "country", "ZZZ", "unknown"),
        ("lacking", "source_country", "2:ALL", "not_in_source"),
        ("lacking", "source_country", "2:ZZZ", "not_in_source"),
        ("lacking", "indicator", "2:NEW", "not_in_source"),
        ("with totals", "source_country", "2:ALL", "not_in_source"),
    }


def test_observations_are_kept_or_flagged_with_out_of_scope_reason(spark):
    in_scope_dimensions = {
        "Series": "DEBT",
        "Country": "AAA",
        "Time": "2020",
        "Sex": "F",
    }
    overrides_by_verdict = {
        "kept": {},
        "other_indicator": {"Series": "OUT", "Country": "BBB"},
        "other_country": {"Country": "BBB", "Time": "1990"},
        "other_year": {"Time": "soon", "Sex": "M"},
        "other_slice": {"Edition": "E1"},
    }
    data = {
        "id": "6",
        "data": [
            make_data_point(None, **in_scope_dimensions | overrides)
            for overrides in overrides_by_verdict.values()
        ],
    }
    pages = [
        *make_sliced_source_pages("r1", {"Sex": ["F", "M"]}),
        make_page("series_data", make_source_body(data), source_id=6),
    ]
    landing = make_landing(
        spark,
        [
            make_scope(
                selectors=["debt"],
                dimension_filters=[make_member_selection("Sex", "F")],
            )
        ],
        pages,
    ).materialized()
    rows = collect_by_key(
        filter_run_scope(
            landing.observations(), landing.scopes, landing.selected(), landing.slices()
        ),
        "record_no",
    )
    assert [rows[record_no]["verdict"] for record_no in sorted(rows)] == list(
        overrides_by_verdict
    )
