"""Test page validation, fetch deduplication and record flattening."""

import json
import random
from itertools import groupby

import pytest

from tests.support.compare import parse_exact_json
from tests.support.pages import (
    make_classic_body,
    make_page,
    make_pagination,
    make_source_body,
)
from tests.support.tables import make_df, collect_by_key, get_values
from yearbook.functions.records import with_fields
from yearbook.operators.ingest import pages
from yearbook.plans.intervals import find_missing_ranges
from yearbook.sources.local import create_local_df
from yearbook.streaming.pages import PageLanding

A = {"id": "A", "note": 'a "quoted" }] текст', "size": 1.5e300}
B = {"id": 7}
OWN = {"id": "2", "data": [A]}
OTHER = {"id": "9", "data": [B]}
CONCEPT_ENTRIES = [
    {"id": "AGE-band ", "variable": [A]},
    {"id": "Sex", "variable": [B]},
    3,
    {"id": "age_band", "variable": [B]},
]

# Each case is (page, expected status, expected records). The corrupted bodies are synthetic.
CASES = {
    "classic": (make_page("countries", make_classic_body([A, B, A])), "ok", [A, B, A]),
    "null records": (
        make_page("observations", make_classic_body(None, pages=0, total=0)),
        "ok",
        [],
    ),
    "numeric text": (
        make_page(
            "indicators", make_classic_body([], page=" 1", per_page="5e1", total=2.0)
        ),
        "ok",
        [],
    ),
    "padded body": (make_page("countries", f"\n {make_classic_body([A])} "), "ok", [A]),
    "one block": (make_page("series_data", make_source_body(OWN)), "ok", [A]),
    "several blocks": (
        make_page(
            "series_data", make_source_body([OTHER, OWN, None, {"id": 2, "data": [B]}])
        ),
        "ok",
        [A, B],
    ),
    "non-objects": (
        make_page(
            "series_data",
            make_source_body({"id": " 2", "data": [1, "{}", A, None, [B]]}),
        ),
        "ok",
        [A],
    ),
    "text for a list": (
        make_page("series_data", make_source_body({"id": "2", "data": "[{}]"})),
        "ok",
        [],
    ),
    "message beside data": (
        make_page("series_data", make_source_body(OWN, message="late")),
        "ok",
        [A],
    ),
    "concepts": (
        make_page(
            "concepts", make_source_body({"id": "2", "concept": [A], "data": [B]})
        ),
        "ok",
        [A],
    ),
    "members": (
        make_page(
            "variables",
            make_source_body({"id": "2", "concept": CONCEPT_ENTRIES}),
            subject="Age Band",
        ),
        "ok",
        [A, B],
    ),
    "repeated data": (
        make_page(
            "series_data", make_source_body(OWN)[:-2] + ', "data": [{"id": 7}]}}'
        ),
        "ok",
        [B],
    ),
    "repeated source": (
        make_page(
            "series_data",
            '{"source": {"id": 2, "data": [{}]}, ' + make_source_body(OWN)[1:],
        ),
        "ok",
        [A],
    ),
    "number for a key": (
        make_page("countries", make_classic_body([{"x": 1}]).replace('"x"', "1.5")),
        "invalid_json",
        None,
    ),
    "leading zero": (
        make_page("countries", make_classic_body([{"x": 1.5}]).replace("1.5", "01.5")),
        "invalid_json",
        None,
    ),
    "timeout": (
        make_page("countries", make_classic_body([A]), http_status=None),
        "http_error",
        None,
    ),
    "server error": (
        make_page("countries", "<html>", http_status=503),
        "http_error",
        None,
    ),
    "no body": (make_page("countries", None), "invalid_json", None),
    "empty body": (make_page("countries", ""), "invalid_json", None),
    "cut off": (
        make_page("countries", make_classic_body([A])[:-1]),
        "invalid_json",
        None,
    ),
    "two values": (
        make_page("countries", make_classic_body([A]) + ",1"),
        "invalid_json",
        None,
    ),
    "closed twice": (
        make_page("countries", make_classic_body([A]) + "]"),
        "invalid_json",
        None,
    ),
    "bare NaN": (
        make_page("observations", make_classic_body([{"value": float("nan")}])),
        "invalid_json",
        None,
    ),
    "text message": (
        make_page("series_data", '{"message":" Try later"}'),
        "api_error",
        None,
    ),
    "listed messages": (
        make_page("countries", '{"message":[{"value":"A"},{"key":"B","value":""},{}]}'),
        "api_error",
        None,
    ),
    "object for classic": (
        make_page("countries", make_source_body(OWN)),
        "api_error",
        None,
    ),
    "json null": (make_page("countries", "null"), "bad_envelope", None),
    "one part": (
        make_page("countries", json.dumps([make_pagination()])),
        "bad_envelope",
        None,
    ),
    "three parts": (
        make_page("countries", json.dumps([make_pagination(), [], []])),
        "bad_envelope",
        None,
    ),
    "null record": (
        make_page("countries", make_classic_body([A, None])),
        "bad_envelope",
        None,
    ),
    "object of records": (
        make_page("countries", make_classic_body(A)),
        "bad_envelope",
        None,
    ),
    "list for blocks": (
        make_page("series_data", make_classic_body([A])),
        "bad_envelope",
        None,
    ),
    "only other sources": (
        make_page("series_data", make_source_body([OTHER])),
        "bad_envelope",
        None,
    ),
    "zero page size": (
        make_page("countries", make_classic_body([A], per_page=0)),
        "bad_metadata",
        None,
    ),
    "fractional count": (
        make_page("series_data", make_source_body(OWN, pages=1.5)),
        "bad_metadata",
        None,
    ),
    "truth for a number": (
        make_page("countries", make_classic_body([A], total=True)),
        "bad_metadata",
        None,
    ),
    "other page": (
        make_page("countries", make_classic_body([A], page=2)),
        "wrong_page",
        None,
    ),
}


@pytest.fixture(scope="module")
def parsed(spark):
    parsed_df = pages.parse_pages(
        make_df(spark, "api_pages", [case[0] for case in CASES.values()])
    )
    page_rows = collect_by_key(parsed_df.drop("records"), "page_id")
    record_rows = collect_by_key(
        pages.page_records(parsed_df).select("page_id", "record_no", "record_text"),
        "page_id",
        "record_no",
    )
    assert len(record_rows) == sum(
        row["record_count"] or 0 for row in page_rows.values()
    )
    for page_id, row in page_rows.items():
        count = row["record_count"]
        row["records"] = (
            None
            if count is None
            else [
                record_rows[page_id, index + 1]["record_text"] for index in range(count)
            ]
        )
    return {name: page_rows[case[0]["page_id"]] for name, case in CASES.items()}


@pytest.mark.parametrize("name", CASES)
def test_parse_pages_returns_first_error_or_records(parsed, name):
    status, records = get_values(parsed[name], "status", "records")
    assert (status, records and [json.loads(record) for record in records]) == CASES[
        name
    ][1:]
    assert (parsed[name]["pages"] is None) == (status != "ok")


def test_only_api_errors_have_a_message(parsed):
    messages = {
        name: row["error_message"]
        for name, row in parsed.items()
        if row["error_message"] is not None
    }
    assert messages == {"text message": " Try later", "listed messages": "A; B"}


@pytest.mark.parametrize("endpoint", ["countries", "series_data", "concepts"])
def test_preserves_numeric_precision(spark, endpoint):
    numbers = [
        "12345678901234567.891",
        "1e400",
        "20000000.5",
        "-0.000010",
        "1" * 50,
        "7.0",
        "0." + "3" * 60,
    ]
    records = [
        f'{{"id": {number}, "all": [{number}], "note": "a\\":{number}, \\\\"}}'
        for number in numbers
    ]
    body = (
        make_classic_body("?")
        if endpoint == "countries"
        else make_source_body({"id": "2", "data": "?", "concept": "?"})
    )
    pages_df = make_df(
        spark,
        "api_pages",
        [make_page(endpoint, body.replace('"?"', f"[{', '.join(records)}]"))],
    )
    records_df = with_fields(
        pages.page_records(pages.parse_pages(pages_df)),
        "raw",
        "record",
        "id: string, note: string",
    )
    assert [
        (parse_exact_json(row.record_text), *row.raw) for row in records_df.collect()
    ] == [
        (parse_exact_json(record), number, f'a":{number}, \\')
        for record, number in zip(records, numbers)
    ]


def make_fetched_page(request_id, page_number, total_pages, hours=0, **overrides):
    body = make_classic_body([{"fetched": hours}], page=page_number, pages=total_pages)
    return make_page(
        "observations",
        body,
        hours,
        request_id=request_id,
        requested_page=page_number,
        **overrides,
    )


@pytest.mark.parametrize("choose", [pages.best_pages, pages.best_large_pages])
def test_deduplicates_to_latest_successful_fetch(spark, choose):
    tied_fetches = [
        make_fetched_page(1, 1, 1, hours=2),
        make_fetched_page(1, 1, 1, hours=2),
    ]
    rows = [
        make_fetched_page(1, 1, 1, hours=3, http_status=500),
        *tied_fetches,
        tied_fetches[1],
        make_fetched_page(1, 1, 1, hours=1),
        make_fetched_page(2, 1, 1),
    ]
    records = collect_by_key(
        pages.page_records(choose(make_df(spark, "api_pages", rows))),
        "page_id",
        "record_no",
    )
    assert sorted(records) == [
        (tied_fetches[1]["page_id"], 1),
        (rows[-1]["page_id"], 1),
    ]


def test_only_refetched_pages_are_shuffled(spark, plan_of):
    plan = plan_of(
        pages.best_large_pages(
            make_df(spark, "api_pages", [make_fetched_page(1, 1, 1)])
        )
    )
    above_anti_join, _, remaining_plan = plan.partition("LeftAnti")
    assert (
        "Exchange" not in above_anti_join
        and "WindowGroupLimit" in remaining_plan.partition("LeftSemi")[0]
    )


def test_streaming_shuffles_page_bodies_once(spark, tmp_path, plan_of):
    new_pages_df = PageLanding(spark, str(tmp_path)).new_pages(
        make_df(spark, "api_pages", [make_fetched_page(1, 1, 1)] * 2)
    )
    assert plan_of(new_pages_df).count("Exchange") == 1 and new_pages_df.count() == 1


def test_request_is_complete_only_when_all_pages_are_present(spark):
    duplicate_page = make_fetched_page(1, 2, 2)
    rows = [
        *[
            make_fetched_page(1, 1, 2),
            make_fetched_page(1, 2, 2, hours=1, http_status=429),
            duplicate_page,
            duplicate_page,
        ],
        *[
            make_fetched_page(2, 1, 4),
            make_fetched_page(2, 3, 4),
            make_fetched_page(2, 9, 4),
        ],
        *[make_fetched_page(3, 1, 3), make_fetched_page(3, 2, 2)],
        *[make_fetched_page(4, 1, 2, http_status=None), make_fetched_page(4, 2, 2)],
        make_fetched_page(5, 1, 0),
        *[
            make_fetched_page(6, 1, 2**63 - 1),
            make_fetched_page(6, 2**31 - 1, 2**63 - 1),
        ],
        *[
            make_fetched_page(7, page_number, 10**9)
            for page_number in (1, 2, 65_535, 65_536, 65_538, 10**9)
        ],
    ]
    fetch_summary_df = pages.summarize_page_fetches(make_df(spark, "api_pages", rows))
    requests = collect_by_key(pages.audit_requests(fetch_summary_df), "request_id")
    columns = "status", "accepted_count", "missing_count", "gap_starts", "gap_ends"
    assert {key: get_values(row, *columns) for key, row in requests.items()} == {
        1: ("complete", 2, 0, [], []),
        2: ("missing_pages", 3, 2, [2, 4], [2, 4]),
        3: ("page_count_changed", 2, 1, [3], [3]),
        4: ("no_first_page", 1, 0, [], []),
        5: ("complete", 1, 0, [], []),
        6: ("missing_pages", 2, 2**63 - 3, [2, 2**31], [2**31 - 2, 2**63 - 1]),
        7: (
            "missing_pages",
            6,
            10**9 - 6,
            [3, 65_537, 65_539],
            [65_534, 65_537, 10**9 - 1],
        ),
    }
    gaps = {
        (key, *gap)
        for key, row in requests.items()
        for gap in zip(row["gap_starts"], row["gap_ends"])
    }
    assert set(
        collect_by_key(
            pages.page_gaps(fetch_summary_df), "request_id", "first_page", "last_page"
        )
    ) == gaps | {(4, 1, 1)}


@pytest.mark.parametrize("block", [1, 4, 1000])
def test_missing_ranges_match_brute_force_for_any_block_size(spark, block):
    rng = random.Random(block)
    numbers_by_key = {
        key: rng.sample(range(-2, 40), rng.randrange(42)) for key in range(200)
    }
    upper_bounds = {key: rng.randrange(45) for key in numbers_by_key}
    expected = set()
    for key, numbers in numbers_by_key.items():
        for is_present, run in groupby(
            range(1, upper_bounds[key] + 1), numbers.__contains__
        ):
            first, *rest = run
            expected |= set() if is_present else {(key, first, first + len(rest))}
    numbers = create_local_df(
        spark,
        [(key, number) for key in numbers_by_key for number in numbers_by_key[key]],
        "id INT, number INT",
    )
    bounds_df = create_local_df(spark, upper_bounds.items(), "id INT, highest BIGINT")
    assert (
        set(
            collect_by_key(
                find_missing_ranges(numbers, bounds_df, ["id"], block),
                "id",
                "first",
                "last",
            )
        )
        == expected
    )
