"""Tests for identifying the requests affected by a data refresh."""

from tests.support.tables import (
    collect_by_key,
    make_ledger_row,
    make_series,
    write_tables,
)
from yearbook.operators.requests.queries import revision_impact
from yearbook.sources.tables import Tables
from yearbook.sources.warehouse import Warehouse

FACTS = [
    *make_series(
        "OUT", "AAA", 2000, [..., 1.0, None, 1.0, 4.0, 0.0, 7.0], run_id="old"
    ),
    *make_series("OUT", "AAA", 2000, [1.0, ..., 1.0, None, 1.0, 5.0, 7.0]),
    *make_series("OUT", "BBB", 2004, [2.0], run_id="old"),
    *make_series("OUT", "BBB", 2004, [3.0]),
]
NO_IMPACT = (False, 0, 0, 0, 0, 0, 0, [], None)
WHOLE_SERIES_IMPACT = (True, 1, 1, 1, 1, 2, 1, [*range(2000, 2006)], 75.0)

# (request, expected impact) pairs. The impact is None for rejected requests.
CASES = [
    ({"tool": "timeseries"}, WHOLE_SERIES_IMPACT),
    (
        {
            "tool": "timeseries",
            "countries": ["AAA", " aaa"],
            "metrics": [{"selector": "OUT"}] * 2,
        },
        WHOLE_SERIES_IMPACT,
    ),
    (
        {"tool": "trend", "start_year": 2005, "year": 2000},
        (True, 0, 0, 0, 0, 1, 1, [2005], None),
    ),
    ({"tool": "trend", "start_year": 2006}, NO_IMPACT),
    (
        {"tool": "compare", "countries": ["AAA", "BBB"], "year": 2004},
        (True, 0, 0, 0, 0, 2, 2, [2004], 75.0),
    ),
    ({"tool": "snapshot", "end_year": 1999}, WHOLE_SERIES_IMPACT),
    ({"tool": "data_quality", "end_year": 1999, "year": 2006}, WHOLE_SERIES_IMPACT),
    ({"tool": "timeseries", "countries": ["ZZZ"]}, None),
]
REQUESTS = [
    {"request_id": request_id, "countries": ["AAA"], "metrics": [{"selector": "OUT"}]}
    | overrides
    for request_id, (overrides, _) in enumerate(CASES)
]


def collect_impact(spark, data_dir):
    return {
        request_id: tuple(row.values())[2:]
        for request_id, row in collect_by_key(
            revision_impact(spark, data_dir), "request_id"
        ).items()
    }


def test_impact_covers_changes_in_requested_series_and_years(spark, tmp_path):
    ledger_rows = [
        make_ledger_row("old"),
        make_ledger_row("r1", 1),
        make_ledger_row("next", 2, "failed"),
    ]
    data_dir = write_tables(
        tmp_path,
        etl_run=ledger_rows,
        fact_observation=FACTS,
        tool_requests=REQUESTS * 2,
    )
    expected = {
        request_id: impact for request_id, (_, impact) in enumerate(CASES) if impact
    }
    assert collect_impact(spark, data_dir) == expected

    tables = Tables(spark, data_dir)
    Warehouse(spark, f"{data_dir}/warehouse").adopt(tables.star(), tables.ledger())
    assert collect_impact(spark, data_dir) == expected


def test_initial_load_has_no_impact(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        etl_run=[make_ledger_row()],
        fact_observation=FACTS,
        tool_requests=REQUESTS,
    )
    assert list(collect_impact(spark, data_dir).values()) == [NO_IMPACT] * 7
