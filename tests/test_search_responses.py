"""Tests for the JSON responses to catalog searches."""

import json

from tests.support.compare import run_sql
from tests.support.tables import (
    make_country,
    make_fact,
    collect_by_key,
    make_ledger_row,
    get_values,
    write_tables,
)
from yearbook.jobs.answers import answer_searches
from yearbook.operators.serving import sql

# Each search is paired with its expected match keys or the validation rule it violates.
SEARCH_CASES = [
    (
        {"kind": "countries", "query_text": " LAND ", "categories": ["x"] * 21},
        ["BBB", "AAA"],
    ),
    ({"kind": "countries", "max_results": 1}, ["AAA"]),
    ({"kind": "countries", "query_text": "😀" * 200}, []),
    (
        {
            "kind": "indicators",
            "query_text": "ou",
            "region": "x" * 201,
            "categories": [" "] * 20,
        },
        ["2:OUT"],
    ),
    ({"kind": "topics", "query_text": "ou"}, "unknown_kind"),
    ({"kind": "countries", "max_results": 101}, "max_results"),
    ({"kind": "countries", "query_text": "a".ljust(201)}, "query_length"),
    ({"kind": "countries", "income_level": " " * 201}, "filter_length"),
    ({"kind": "indicators", "query_text": "\xa0"}, "blank_query"),
    (
        {"kind": "indicators", "query_text": "ou", "categories": [""] * 21},
        "category_count",
    ),
]


def test_responses_distinguish_matches_empty_results_and_validation_errors(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        etl_run=[make_ledger_row()],
        fact_observation=[make_fact("OUT", code, 2000, 1.0) for code in ("AAA", "BBB")],
        dim_country=[make_country("AAA", 'Ar"land}'), make_country("BBB", "Landia")],
        saved_searches=[
            search | {"search_id": search_id}
            for search_id, (search, _) in enumerate(SEARCH_CASES)
        ],
    )
    rows = collect_by_key(answer_searches(spark, data_dir), "search_id")
    for search_id, (search, expected) in enumerate(SEARCH_CASES):
        actual = get_values(rows[search_id], "http_status", "query", "match_keys")
        response = json.loads(rows[search_id]["response"])
        if isinstance(expected, list):
            query = search.get("query_text", "").strip()
            assert (
                actual == (200, query, expected) and response["data"]["query"] == query
            )
            assert get_values(response, "request_id", "tool") == (
                search_id,
                f"search_{search['kind']}",
            )
        else:
            assert (
                actual == (422, None, None)
                and rows[search_id]["status"] == "validation_error"
            )
            error = get_values(response["error"], "code", "request_id", "details")
            assert error == ("validation_error", search_id, {"broken_rule": expected})


def test_sample_searches_return_full_catalog_rows(spark, data_dir):
    expected = {}
    for search_sql, catalog_sql, join_keys in [
        (sql.COUNTRY_SEARCHES, sql.COUNTRY_CATALOG, "country_code"),
        (sql.INDICATOR_SEARCHES, sql.INDICATOR_CATALOG, "source_id, indicator_code"),
    ]:
        matches_sql = f"SELECT search_id, c AS entry FROM ({search_sql}) JOIN ({catalog_sql}) c USING ({join_keys}) ORDER BY position"
        for row in run_sql(matches_sql, data_dir).to_pylist():
            expected.setdefault(row["search_id"], []).append(row["entry"])
    successful_rows = answer_searches(spark, data_dir).filter("status = 'ok'").collect()
    assert successful_rows
    for row in successful_rows:
        assert json.loads(row.response)["data"]["matches"] == expected.get(
            row.search_id, []
        )
