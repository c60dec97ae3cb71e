"""Tests for loading, replacing and registering runs, and for the underlying commit protocol."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.support.session import settings
from tests.support.stores import read_retained_rows
from tests.support.tables import (
    make_timestamp,
    make_country,
    make_fact,
    make_df,
    collect_by_key,
    make_ledger_row,
    get_values,
    make_run,
    make_series,
)
from yearbook.errors import StoreError
from yearbook.jobs.marts import export_marts
from yearbook.operators.serving.views import register_views
from yearbook.sources.silver_store import SilverStore
from yearbook.sources.star import StarTables, get_active_run_id
from yearbook.sources.versions import VersionStore, number_of
from yearbook.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def read_stored_facts(warehouse):
    return set(collect_by_key(warehouse.star().facts, "run_id", "year", "value"))


def make_star_tables(spark, facts):
    empty_countries_df, empty_indicators_df, _ = make_run(spark)
    return StarTables(
        empty_countries_df,
        empty_indicators_df,
        make_df(spark, "fact_observation", facts),
    )


def test_active_run_is_latest_loaded_run_with_ties_broken_by_highest_id(spark):
    ledger = [
        make_ledger_row("z", 0),
        make_ledger_row("001", 1),
        make_ledger_row("b", 1),
        make_ledger_row("c", 2, "Loaded"),
    ]
    assert get_active_run_id(make_df(spark, "etl_run", ledger)) == "b"
    assert get_active_run_id(make_df(spark, "etl_run", ledger[3:])) is None


def test_reload_overwrites_entire_run_and_preserves_other_runs(spark, warehouse):
    original_rows = make_series("OUT", "AAA", 2000, [1.0, 2.0], run_id="001")
    warehouse.load_runs(
        make_star_tables(
            spark,
            [
                *original_rows,
                make_fact(
                    "OUT", "AAA", 2000, 9.0, run_id="1", loaded_at=make_timestamp(5)
                ),
            ],
        ),
        "silver",
    )
    warehouse.load_run(
        make_run(spark, [make_fact("OUT", "AAA", 2002, float("nan"))], run_id="001"),
        "again",
    )

    assert read_stored_facts(warehouse) == {("001", 2002, None), ("1", 2000, 9.0)}
    ledger = collect_by_key(warehouse.ledger(), "run_id")
    assert get_values(
        ledger["001"], "source_path", "observations", "missing_values"
    ) == ("again", 1, 1)
    register_views(warehouse.active_run())
    assert spark.sql("SELECT run_id, value FROM mart_country_snapshot").collect() == [
        ("1", 9.0)
    ]


def test_rejected_load_leaves_no_partial_output(spark, warehouse):
    valid_run = make_run(
        spark, [make_fact("OUT", "AAA", 2000, 1.0)], [make_country("AAA")]
    )
    invalid_runs = {
        "lacks the columns value": replace(
            valid_run, facts=valid_run.facts.drop("value")
        ),
        "found several": replace(
            valid_run,
            countries=make_df(
                spark, "dim_country", [make_country("AAA", run_id="other")]
            ),
        ),
        "found none": make_run(spark),
        "unsafe run id": make_run(
            spark, [make_fact("OUT", "AAA", 2000, 1.0)], run_id="a/b"
        ),
    }
    for expected_error, run in invalid_runs.items():
        with pytest.raises(StoreError, match=expected_error):
            warehouse.load_run(run, "silver")
    with pytest.raises(StoreError, match="unsafe run id"):
        warehouse.load_runs(
            replace(valid_run, facts=invalid_runs["unsafe run id"].facts), "silver"
        )
    assert not warehouse.exists() and warehouse.unused_paths() == []


def test_small_runs_span_at_most_two_files_and_large_runs_are_split(
    spark, warehouse, tmp_path
):
    run_ids = ["large" if i % 3 == 0 else f"small{i % 100:02d}" for i in range(6000)]
    facts = [
        make_fact("OUT", f"C{i}", 2000, 1.0, run_id=run_id)
        for i, run_id in enumerate(run_ids)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        silver = SilverStore(spark, str(tmp_path / "silver"))
        silver.append(make_star_tables(spark, facts), [])
        warehouse.load_runs(silver.star(), silver.root)
    for store in ("silver", "warehouse"):
        footers = [
            pq.read_metadata(path)
            for path in (tmp_path / store).glob("*/fact_observation/*.parquet")
        ]
        run_id_stats = [footer.row_group(0).column(0).statistics for footer in footers]
        file_counts = {
            run_id: sum(stats.min <= run_id <= stats.max for stats in run_id_stats)
            for run_id in set(run_ids)
        }
        assert (
            len(footers) == 8
            and file_counts.pop("large") >= 3
            and max(file_counts.values()) <= 2
        )


def test_compaction_merges_small_loads_and_preserves_rows(spark, warehouse, tmp_path):
    for size in (3, 1, 2):
        warehouse.load_run(
            make_run(
                spark, make_series("OUT", "AAA", 2000, [1.0] * size), run_id=f"r{size}"
            ),
            "silver",
            size,
        )
    before = read_stored_facts(warehouse), collect_by_key(
        warehouse.ledger().drop("load_id"), "run_id"
    )
    warehouse.compact(max_loads=2)
    assert (
        read_stored_facts(warehouse),
        collect_by_key(warehouse.ledger().drop("load_id"), "run_id"),
    ) == before
    load_numbers = {
        row.run_id: number_of(row.load_id) for row in warehouse.ledger().collect()
    }
    assert (
        load_numbers == {"r3": 1, "r1": 4, "r2": 4}
        and len(read_retained_rows(warehouse, tmp_path, "fact_observation")) == 6
    )


def test_commit_fails_on_concurrent_write_conflict(spark, tmp_path):
    versions = VersionStore(spark, str(tmp_path))
    with pytest.raises(StoreError, match="another job"), versions.draft():
        with versions.draft() as committed_version:
            pass
    assert versions.committed() == [committed_version]
