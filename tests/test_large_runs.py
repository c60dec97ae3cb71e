"""Verify that jobs avoid unnecessary sorts, shuffles, parsing and rewrites on large runs."""

import csv
import gzip

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.plans import collect_table_scans
from tests.support.session import NO_BROADCASTS, settings
from tests.support.stores import read_retained_rows
from tests.support.tables import (
    make_country,
    make_fact,
    make_df,
    make_indicator,
    make_ledger_row,
    make_registry_entry,
    make_series,
    write_tables,
)
from yearbook.jobs import marts
from yearbook.jobs.upkeep import expire_runs, maintain_series_summary, relabelled
from yearbook.panel import OBSERVATION, SERIES
from yearbook.plans import flags
from yearbook.sources.layout import MIN_FILE_ROWS_SETTING
from yearbook.sources.series import summarize_series
from yearbook.sources.tables import Tables
from yearbook.sources.versions import VersionStore
from yearbook.sources.warehouse import Warehouse
from yearbook.streaming.observations import ObservationUpsert
from yearbook.streaming.sinks import UpsertTable

# With this config, a run with at least 100 fact rows counts as large.
SMALL_FILES_CONF = {MIN_FILE_ROWS_SETTING: "10", "spark.sql.shuffle.partitions": "2"}
YEARS_PER_RUN = {"r0": 100, "r1": 3, "r2": 110, "r3": 120}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("tables"),
        etl_run=[
            make_ledger_row(run_id, hours) for hours, run_id in enumerate(YEARS_PER_RUN)
        ],
        dim_country=[
            make_country("AAA", "Ærland", run_id=run_id) for run_id in YEARS_PER_RUN
        ],
        dim_indicator=[
            make_indicator("OUT", run_id=run_id) for run_id in YEARS_PER_RUN
        ],
        fact_observation=[
            row
            for run_id in YEARS_PER_RUN
            for row in make_series(
                "OUT", "AAA", 1960, [1.0] * YEARS_PER_RUN[run_id], run_id=run_id
            )
        ],
        indicator_registry=[make_registry_entry("output", "OUT", "target")],
    )
    return Tables(spark, data_dir)


def test_summarize_series_does_not_sort_facts(spark, plan_of):
    rows = make_series(
        "OUT", "AAA", 2000, [None, 1.0], indicator_alias="b"
    ) + make_series("OUT", "AAA", 2002, [2.0])
    facts_df = make_df(
        spark,
        "fact_observation",
        [*rows, make_fact("OUT", "AAA", 2003, None, indicator_alias="a")],
    )
    summary_df = summarize_series(facts_df, SERIES)
    assert "Sort" not in plan_of(summary_df).rpartition("Exchange")[2]
    without_alias_df = summary_df.drop("indicator_alias")
    assert (
        without_alias_df.collect()
        == summarize_series(
            facts_df, SERIES, without_alias_df.drop(*SERIES).columns
        ).collect()
    )
    assert summary_df.first().indicator_alias == "a"


def test_relabelling_does_not_shuffle_facts(spark, tables):
    with settings(spark, NO_BROADCASTS):
        (scan,) = collect_table_scans(
            relabelled(tables.star(), tables["indicator_registry"]).facts,
            "fact_observation",
        )
    assert not [step for step in scan.later_steps if "Exchange" in step]


def test_restoring_flag_with_many_exceptions_uses_hash_join_without_sort(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(flags, "MAX_BROADCAST_ROWS", 10)
    flagged_df = tables.star().facts.withColumn("is_set", F.col("year") % 3 == 0)
    flag = flags.SparseFlag.of(
        flagged_df, "is_set", ["run_id"], ["run_id", *OBSERVATION]
    )
    restored_df = flag.restore(tables.star().facts)
    (scan,) = collect_table_scans(restored_df, "fact_observation")
    assert (
        "ShuffledHashJoinExec" in scan.later_steps
        and "SortExec" not in scan.later_steps
    )
    assert_same_rows(restored_df.toArrow(), flagged_df.toArrow())


def test_maintenance_expires_large_runs_without_rewriting_facts(
    spark, tables, tmp_path
):
    with settings(spark, SMALL_FILES_CONF):
        summary_df = maintain_series_summary(spark, tables.root, str(tmp_path))
    rows = summary_df.select("run_id", "row_count", "indicator_alias").collect()
    assert sorted(rows) == [("r2", 110, "output"), ("r3", 120, "output")]
    # Each run is written twice (load and relabel), plus one reload of the active run.
    written_df = spark.read.parquet(
        *map(str, tmp_path.glob("warehouse/*/fact_observation/*.parquet"))
    )
    assert written_df.count() == 2 * sum(YEARS_PER_RUN.values()) + YEARS_PER_RUN["r3"]


def test_version_parts_commit_atomically_and_become_unused_independently(
    spark, tmp_path
):
    store = VersionStore(spark, str(tmp_path))
    with pytest.raises(RuntimeError), store.draft() as aborted_version:
        orphaned_parts = store.divide(aborted_version, 2)
        raise RuntimeError("stopped on purpose")
    with store.draft() as version:
        first_part, second_part = store.divide(version, 2)
        assert store.folders() == []
    with store.draft() as latest_version:
        assert (store.committed(), store.folders()) == (
            [version],
            [first_part, second_part],
        )
    assert set(store.unused([second_part, latest_version])) == {
        f"{tmp_path}/_committed/{name}" for name in (*orphaned_parts, first_part)
    }


def test_large_long_mart_exports_as_gzip_with_same_records(
    spark, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(marts, "MAX_PLAIN_ROWS", 100)
    marts.export_marts(spark, tables.root, f"{tmp_path}/packed")
    marts.export_marts(spark, tables.root, f"{tmp_path}/plain", compress_long=False)
    decompressed_contents = [
        gzip.decompress(path.read_bytes())
        for path in tmp_path.glob("packed/exports/*/mart_long/*.csv.gz")
    ]
    plain_contents = [
        path.read_bytes() for path in tmp_path.glob("plain/exports/*/mart_long/*.csv")
    ]

    def parse_records(contents):
        return sorted(
            tuple(row.items())
            for content in contents
            for row in csv.DictReader(content.decode().splitlines())
        )

    assert len(parse_records(plain_contents)) == YEARS_PER_RUN["r3"] and parse_records(
        decompressed_contents
    ) == parse_records(plain_contents)


def test_batch_is_materialized_once_before_both_upserts(spark, tmp_path, monkeypatch):
    udf_calls = spark.sparkContext.accumulator(0)
    upsert_calls = []

    @F.udf("string")
    def detect_fault(row_id):
        udf_calls.add(1)
        return "no_year" if row_id else None

    monkeypatch.setattr(
        UpsertTable,
        "upsert",
        lambda _, df: upsert_calls.append((udf_calls.value, df.count())),
    )
    ObservationUpsert(spark, str(tmp_path)).write(
        spark.range(3).withColumn("fault", detect_fault("id"))
    )
    assert sorted(upsert_calls) == [(3, 1), (3, 2)] and udf_calls.value == 3


def get_load_ids(warehouse):
    return dict(warehouse.ledger().select("run_id", "load_id").collect())


def test_expiry_releases_old_run_files_and_keeps_large_runs_in_place(
    spark, tables, tmp_path
):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    with settings(spark, SMALL_FILES_CONF):
        warehouse.adopt(tables.star(), tables.ledger())
        original_load_ids = get_load_ids(warehouse)
        expire_runs(spark, tables.root, str(tmp_path))
    assert get_load_ids(warehouse) == {
        run_id: original_load_ids[run_id] for run_id in ("r2", "r3")
    }
    for table in ("dim_country", "dim_indicator", "fact_observation", "series_summary"):
        assert {
            row["run_id"] for row in read_retained_rows(warehouse, tmp_path, table)
        } == {"r2", "r3"}


def test_expiry_does_not_rewrite_large_runs_when_run_sizes_are_skewed(spark, tmp_path):
    countries_per_run = {"old": 1, "kept": 1, "newest": 20}
    data_dir = write_tables(
        tmp_path / "in",
        etl_run=[
            make_ledger_row(run_id, hours)
            for hours, run_id in enumerate(countries_per_run)
        ],
        fact_observation=[
            row
            for run_id, count in countries_per_run.items()
            for i in range(count)
            for row in make_series("OUT", f"C{i}", 1960, [1.0] * 100, run_id=run_id)
        ],
    )
    with settings(spark, SMALL_FILES_CONF):
        remaining_counts = (
            expire_runs(spark, data_dir, str(tmp_path))
            .select("run_id", "observations")
            .collect()
        )
    assert dict(remaining_counts) == {"old": 0, "kept": 100, "newest": 2000}
    written_df = spark.read.parquet(
        *map(str, tmp_path.glob("warehouse/*/fact_observation/*.parquet"))
    )
    assert written_df.count() == 2200
