"""Tests that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_matches_sql
from tests.support.pages import make_classic_body, make_observation, make_page
from tests.support.tables import (
    append_table_file,
    make_arrow_table,
    make_df,
    collect_by_key,
    make_series,
    write_tables,
)
from yearbook.sources.tables import Tables
from yearbook.streaming import queries, sql
from yearbook.streaming.observations import LatestSnapshot, ObservationUpsert
from yearbook.streaming.pages import FetchHealth, PageLanding, RequestCompletion
from yearbook.streaming.sinks import UpsertTable


def make_fetched_page(run_id, page_number, page_count, hours, value, **overrides):
    records = [
        make_observation("OUT", "AAA", 2000 + page_number, value),
        make_observation("OUT", "", 2000, value),
    ]
    request = {
        "run_id": run_id,
        "request_id": ord(run_id),
        "requested_page": page_number,
    }
    return make_page(
        "observations",
        make_classic_body(records, page=page_number, pages=page_count),
        hours,
        **request,
        **overrides
    )


EARLY_PAGE = make_fetched_page("a", 2, 2, 0, 1.0)
# Run a completes when page 1 arrives late. Run b appears complete until a refetch reports a different page count.
PAGE_BATCHES = [
    [
        EARLY_PAGE,
        EARLY_PAGE,
        make_fetched_page("b", 1, 1, 5, 2.0),
        make_fetched_page("c", 1, 1, 0.5, 3.0, http_status=503),
    ],
    [
        make_fetched_page("a", 1, 2, -100, 4.0),
        EARLY_PAGE,
        make_fetched_page("b", 1, 3, 6, None),
        make_page("countries", None, http_status=None),
    ],
    [
        make_fetched_page("a", 2, 2, -1, 5.0),
        EARLY_PAGE,
        make_fetched_page("c", 1, 1, 0.7, 6.0),
    ],
]
FACT_BATCHES = [
    make_series("OUT", "AAA", 2005, [1.0]) + make_series("OUT", "BBB", 2005, [None]),
    make_series("OUT", "AAA", 2006, [None])
    + make_series("OUT", "AAA", 2006, [7.0], run_id="other"),
    make_series("OUT", "AAA", 2000, [3.0, 4.0]),
]


@pytest.mark.parametrize(
    ("query", "job", "table", "arrivals", "statement"),
    [
        (
            queries.stream_land_pages,
            PageLanding,
            "api_pages",
            PAGE_BATCHES,
            sql.LANDED_PAGES,
        ),
        (
            queries.stream_request_completion,
            RequestCompletion,
            "api_pages",
            PAGE_BATCHES,
            sql.RUN_READINESS,
        ),
        (
            queries.stream_fetch_health,
            FetchHealth,
            "api_pages",
            PAGE_BATCHES,
            sql.FETCH_HEALTH,
        ),
        (
            queries.stream_observation_upsert,
            ObservationUpsert,
            "api_pages",
            PAGE_BATCHES,
            sql.PROVISIONAL_VALUES,
        ),
        (
            queries.stream_latest_snapshot,
            LatestSnapshot,
            "fact_observation",
            FACT_BATCHES,
            sql.LATEST_VALUES,
        ),
    ],
    ids=["landing", "completion", "health", "upsert", "snapshot"],
)
def test_stream_recovers_from_failure_between_write_and_commit_without_loss_or_duplicates(
    spark, tmp_path, monkeypatch, query, job, table, arrivals, statement
):
    data_dir = write_tables(tmp_path / "in", **{table: arrivals[0]})
    output_dir = str(tmp_path / "out")
    query(spark, data_dir, output_dir)
    original_write = job.write

    def write_then_fail(self, batch_df):
        original_write(self, batch_df)
        raise RuntimeError("stopped on purpose")

    append_table_file(data_dir, table, arrivals[1])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(job, "write", write_then_fail)
        query(spark, data_dir, output_dir)

    append_table_file(data_dir, table, arrivals[2])
    assert_matches_sql(query(spark, data_dir, output_dir), statement, data_dir)


def test_landing_ignores_uncommitted_task_output_after_crash(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", api_pages=[EARLY_PAGE])
    task_dir = (
        tmp_path
        / "out/landed_pages/pages/_temporary/0/task_1_0001_m_000000/destination=raw/load_date=2026-03-01"
    )
    task_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table("api_pages", [EARLY_PAGE]), task_dir / "part-0.parquet"
    )
    assert (
        queries.stream_land_pages(spark, data_dir, str(tmp_path / "out")).count() == 1
    )


def test_rejected_records_are_quarantined_once(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", api_pages=[EARLY_PAGE, EARLY_PAGE])
    append_table_file(data_dir, "api_pages", [EARLY_PAGE])
    job = ObservationUpsert(spark, str(tmp_path / "out"))
    job.run(Tables(spark, data_dir).stream("api_pages", files_per_batch=1))
    assert list(collect_by_key(job.quarantine(), "page_id", "record_no", "fault")) == [
        (EARLY_PAGE["page_id"], 2, "no_country")
    ]


def test_upsert_table_matches_reference_dict_and_compacts_versions(spark, tmp_path):
    schema = "key INT, time INT, value INT"
    table, expected, rng = (
        UpsertTable(spark, str(tmp_path), schema, ["key"], ["time"]),
        {},
        random.Random(7),
    )
    assert table.read().isEmpty()
    for batch_id in range(7):
        rows = [
            {"key": key, "time": rng.randrange(3), "value": batch_id}
            for key in rng.sample(range(9), 3)
        ]
        table.upsert(make_df(spark, schema, rows))
        expected |= {
            row["key"]: row
            for row in rows
            if row["time"] >= expected.get(row["key"], row)["time"]
        }
    assert collect_by_key(table.read(), "key") == expected
    # Versions 4, 6 and 7 contain all live data. Each of the other four leaves an unused commit marker and directory.
    assert len(table.unused_paths()) == 2 * 4
