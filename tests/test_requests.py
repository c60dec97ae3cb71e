"""End-to-end tests for analytical requests, from JSON input to response."""

import json

import pytest

from tests.support.compare import run_sql
from tests.support.tables import (
    DEFAULT_RUN_ID,
    make_df,
    make_indicator,
    collect_by_key,
    make_ledger_row,
    get_values,
    make_run,
    make_series,
    write_tables,
)
from yearbook.jobs.answers import answer_tool_requests
from yearbook.operators.requests import sql, timeseries
from yearbook.operators.requests.batch import RequestBatch
from yearbook.operators.requests.responses import build_responses

GIRLS_SLICE = '{"Sex":{"id":"F","value":"Girls"}}'
FACTS = [
    *make_series("OUT", "AAA", 2020, [200.0, 220.0, 242.0]),
    *make_series("OUT", "BBB", 2020, [100.0, 220.0, None]),
    *make_series("OUT", "CCC", 2020, [..., 20.0, 30.0]),
    *make_series("POP", "AAA", 2020, [1.0, 2.0, 50.0]),
    *make_series("FLAT", "AAA", 2020, [0.1, 0.1, 0.1]),
    *make_series("FLAT", "DDD", 2020, [None]),
    *make_series("POP", "AAA", 2020, [4.0], source_id=6),
    *make_series("ROLL", "AAA", 2020, [9.0], dimensions_json=GIRLS_SLICE),
    *make_series("ROLL", "AAA", 2020, [8.0], dimensions_json='{"Sex": "M"}'),
    *make_series("BLANK", "AAA", 2020, [7.0], dimensions_json=" "),
]
INDICATORS = [
    make_indicator("OUT", "output", unit="money"),
    make_indicator("ROLL", "pupils"),
]


def make_request(tool, countries="AAA", *selectors, sliced=(), **options):
    dimensions = [{"concept": concept, "member": member} for concept, member in sliced]
    metrics = [
        {"selector": selector, "dimensions": dimensions}
        for selector in selectors or ["output"]
    ]
    return {
        "tool": tool,
        "countries": countries.split(","),
        "metrics": metrics,
    } | options


REJECTED_REQUESTS = {
    "unknown tool": (make_request("forecast"), "invalid_request"),
    "too many countries": (
        make_request("timeseries", ",".join(["AAA"] * 51)),
        "invalid_request",
    ),
    "short code": (make_request("timeseries", "AA"), "invalid_request"),
    "null country": (
        make_request("timeseries") | {"countries": [None]},
        "invalid_request",
    ),
    "null metric": (
        make_request("timeseries") | {"metrics": [None]},
        "invalid_request",
    ),
    "trend of two": (make_request("trend", "AAA,BBB"), "invalid_request"),
    "blank member": (
        make_request("trend", "AAA", "pupils", sliced=[("Sex", " ")]),
        "invalid_request",
    ),
    "101 years": (
        make_request("timeseries", start_year=1900, end_year=2000),
        "invalid_request",
    ),
    "year without mode": (make_request("snapshot", year=2020), "invalid_request"),
    "unknown method": (make_request("timeseries", method="kendall"), "invalid_request"),
    "text for a year": (make_request("trend", start_year="soon"), "invalid_request"),
    "unknown country": (
        make_request("timeseries", "zzz,AAA,YYY", "unknown"),
        "country_not_found",
    ),
    "other case": (make_request("trend", "AAA", "Output"), "metric_not_found"),
    "unknown member": (
        make_request("trend", "AAA", "pupils", sliced=[("Sex", "X")]),
        "metric_not_found",
    ),
    "needless slice": (
        make_request("trend", sliced=[("Sex", "F")]),
        "metric_not_found",
    ),
    "code in two sources": (
        make_request("timeseries", "AAA", "output", "POP", "unknown"),
        "ambiguous_metric",
    ),
    "slice by column name": (
        make_request("trend", "AAA", "pupils__sex_f"),
        "dimension_required",
    ),
    "blank slice text": (make_request("trend", "AAA", "BLANK"), "dimension_required"),
    "empty trend": (make_request("trend", end_year=1999), "no_data"),
    "same metric": (
        make_request("correlation", "AAA", "output", "2:OUT"),
        "same_metric",
    ),
}
VALID_REQUESTS = {
    "series": make_request(
        "timeseries", " ccc,BBB,CCC", "output", "002:OUT", start_year=2020
    ),
    "by label": make_request("trend", "AAA", " pupils", sliced=[("Sex", "Girls ")]),
    "flat member": make_request("trend", "AAA", "ROLL", sliced=[("Sex", "M")]),
    "trend": make_request("trend"),
    "common year": make_request("snapshot", "AAA,BBB"),
    "no common year": make_request("snapshot", "AAA,DDD"),
    "latest": make_request("snapshot", "AAA,BBB", mode="latest_available"),
    "given year": make_request("snapshot", "AAA,BBB", mode="year", year=2022),
    "ties": make_request("compare", "AAA,BBB,CCC,DDD"),
    "ascending": make_request("compare", "AAA,BBB,CCC", year=2022, descending=False),
    "ranks": make_request(
        "correlation", "AAA,BBB", "output", "2:POP", method="spearman"
    ),
    "constant": make_request("correlation", "AAA", "output", "FLAT"),
    "too few": make_request(
        "correlation", "AAA", "output", "2:POP", min_observations=4
    ),
    "quality": make_request("data_quality", "AAA,BBB,DDD"),
}


@pytest.fixture(scope="module")
def responses(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    data_dir = write_tables(
        tables_dir,
        etl_run=[make_ledger_row()],
        fact_observation=FACTS,
        dim_indicator=INDICATORS,
    )
    requests = {
        name: request for name, (request, _) in REJECTED_REQUESTS.items()
    } | VALID_REQUESTS
    lines = [
        json.dumps(request | {"request_id": request_id})
        for request_id, request in enumerate(requests.values())
    ]
    # Write a deliberately malformed JSON line, followed by two copies of every request.
    (tables_dir / "requests.jsonl").write_text("\n".join(["{cut off", *lines * 2]))
    rows = collect_by_key(
        answer_tool_requests(
            spark, data_dir, requests_json=f"{tables_dir}/requests.jsonl"
        ),
        "request_id",
    )
    assert rows[None]["status"] == "invalid_request"
    return {
        name: json.loads(rows[request_id]["response"])
        for request_id, name in enumerate(requests)
    }


@pytest.mark.parametrize("name", REJECTED_REQUESTS)
def test_rejected_request_returns_stable_error_code(responses, name):
    response = responses[name]
    assert response["status"] == response["error"]["code"] == REJECTED_REQUESTS[name][1]
    assert response["error"]["message"] and "data" not in response


def test_error_details_identify_cause(responses):
    assert responses["101 years"]["error"]["details"]["broken_rule"] == "period"
    assert responses["unknown country"]["error"]["details"]["missing_countries"] == [
        "YYY",
        "ZZZ",
    ]
    assert (
        responses["code in two sources"]["error"]["details"]["unresolved_selector"]
        == "POP"
    )


def test_unresolved_metric_error_lists_available_choices(responses):
    choices_by_request = {
        name: responses[name]["error"]["details"]["choices"]
        for name in REJECTED_REQUESTS
    }
    assert {
        name: choices for name, choices in choices_by_request.items() if choices
    } == {
        "code in two sources": ["2:POP", "6:POP"],
        "unknown member": ['{"Sex": "M"}', GIRLS_SLICE],
        "needless slice": ["{}"],
        "slice by column name": [GIRLS_SLICE],
        "blank slice text": [" "],
    }


def test_oversized_request_is_rejected_before_exploding_metrics(spark):
    oversized_df = make_df(
        spark,
        "tool_requests",
        [{"request_id": 1} | make_request("timeseries", "AAA", *["output"] * 5000)],
    )
    row = RequestBatch.prepare(
        make_run(spark, FACTS, (), INDICATORS),
        oversized_df,
        make_df(spark, "mart_settings"),
    ).requests.first()
    assert (row.status, row.broken_rule, row.metrics) == (
        "invalid_request",
        "metric_count",
        None,
    )


def test_timeseries_includes_provenance_and_does_not_fill_gaps(responses):
    response = responses["series"]
    assert (response["run_id"], [metric["unit"] for metric in response["metrics"]]) == (
        DEFAULT_RUN_ID,
        ["money"],
    )
    all_series = response["data"]["series"]
    assert [
        get_values(series, "country_code", "missing_years") for series in all_series
    ] == [("BBB", [2022]), ("CCC", [2020])]
    assert [
        [point["value"] for point in series["points"]] for series in all_series
    ] == [[100.0, 220.0, None], [20.0, 30.0]]
    assert response["warnings"] == ["incomplete_series"]


def test_dimension_member_resolves_by_id_label_or_plain_string(responses):
    assert responses["by label"]["metrics"][0]["dimensions_json"] == GIRLS_SLICE
    assert responses["flat member"]["data"]["evidence"] == [
        {"year": 2020, "value": 8.0}
    ]


def test_trend_returns_percent_change_cagr_and_slope(responses):
    data = responses["trend"]["data"]
    assert get_values(
        data, "percent_change", "cagr_percent", "linear_slope_per_year"
    ) == pytest.approx((21, 10, 21))


@pytest.mark.parametrize(
    ("name", "points", "missing"),
    [
        ("common year", [(2021, 220.0), (2021, 220.0)], []),
        ("no common year", [], ["AAA", "DDD"]),
        ("latest", [(2022, 242.0), (2021, 220.0)], []),
        ("given year", [(2022, 242.0), (2022, None)], ["BBB"]),
    ],
)
def test_snapshot_modes(responses, name, points, missing):
    data = responses[name]["data"]
    assert [
        get_values(point, "observation_year", "value") for point in data["points"]
    ] == points
    assert [pair["country_code"] for pair in data["missing_pairs"]] == missing


def test_comparison_uses_dense_rank_and_excludes_countries_without_values(responses):
    ties = responses["ties"]["data"]
    ascending = responses["ascending"]["data"]
    assert get_values(ties, "year", "median", "missing_countries") == (
        2021,
        220.0,
        ["DDD"],
    )
    assert [get_values(entry, "rank", "country_code") for entry in ties["entries"]] == [
        (1, "AAA"),
        (1, "BBB"),
        (2, "CCC"),
    ]
    assert [entry["country_code"] for entry in ascending["entries"]] == ["CCC", "AAA"]
    assert get_values(ascending, "median", "missing_countries") == (136.0, ["BBB"])


def test_correlation_reports_reason_for_null_coefficient(responses):
    assert get_values(
        responses["ranks"]["data"], "coefficient", "sample_size", "dropped_pairs"
    ) == pytest.approx((1, 3, 3))
    for name, warning in (("constant", "zero_variance"), ("too few", "too_few")):
        assert responses[name]["data"]["coefficient"] is None
        assert responses[name]["warnings"] == ["not_causation", warning]


def test_data_quality_distinguishes_absent_from_incomplete_series(responses):
    data = responses["quality"]["data"]
    assert [entry["coverage_ratio"] for entry in data["entries"]] == [1.0, 0.6667]
    assert [entry["country_code"] for entry in data["absent_series"]] == ["DDD"]


def test_result_over_row_limit_is_rejected_not_truncated(spark):
    requests = [
        make_request("timeseries"),
        make_request("timeseries", "AAA,CCC"),
        make_request("timeseries", "DDD"),
    ]
    requests_df = make_df(
        spark,
        "tool_requests",
        [
            request | {"request_id": request_id}
            for request_id, request in enumerate(requests)
        ],
    )
    batch = RequestBatch.prepare(
        make_run(spark, FACTS, indicators=INDICATORS),
        requests_df,
        make_df(spark, "mart_settings"),
    )
    requested_series_df = batch.asked_series(*timeseries.POINT_DETAILS)

    rows = collect_by_key(
        timeseries.build_timeseries(requested_series_df, batch.run, max_rows=3),
        "request_id",
        "position",
    )
    assert set(rows) == {(0, 1), (0, 2), (0, 3)}
    notices = collect_by_key(
        timeseries.build_size_notices(requested_series_df, max_rows=3),
        "request_id",
        "notice",
    )
    assert set(notices) == {(1, "result_limit_exceeded"), (2, "no_data")}
    statuses = dict(
        get_values(json.loads(text), "request_id", "status")
        for (text,) in build_responses(batch, max_rows=3).collect()
    )
    assert statuses == {0: "ok", 1: "result_limit_exceeded", 2: "ok"}


def test_sample_response_statuses_match_reference_sql(spark, data_dir):
    expected = {}
    for statement in (sql.REQUEST_STATUS, sql.TRENDS, sql.CORRELATIONS):
        status_sql = f"SELECT request_id, status FROM ({statement}) WHERE status NOT IN ('too_few', 'zero_variance')"
        expected |= {
            row["request_id"]: row["status"]
            for row in run_sql(status_sql, data_dir).to_pylist()
        }
    rows = collect_by_key(answer_tool_requests(spark, data_dir), "request_id")
    assert {
        request_id: json.loads(row["response"])["status"]
        for request_id, row in rows.items()
    } == expected
