"""Tests for releasing runs with their Gold marts and for warehouse readiness checks."""

import json
from pathlib import Path

import pytest

from tests.support.compare import assert_same_rows
from tests.support.stores import get_file_mtimes, read_retained_rows
from tests.support.tables import (
    append_table_file,
    make_timestamp,
    make_country,
    make_fact,
    make_indicator,
    collect_by_key,
    get_values,
    make_series,
    make_setting_rows,
    write_tables,
)
from yearbook.errors import MartError
from yearbook.jobs.releases import release_runs, warehouse_readiness
from yearbook.jobs.upkeep import expire_runs
from yearbook.operators.marts.builder import Marts
from yearbook.sources.gold import GoldTables, metric_columns
from yearbook.sources.tables import Tables
from yearbook.sources.warehouse import Warehouse

RELEASE_COLUMNS = (
    "outcome",
    "observations",
    "wide_rows",
    "catalog_rows",
    "wide_values",
    "is_serving",
)
SETTING_ROWS = make_setting_rows(
    ("column_alias", "2:OUT", "size"), ("derived_metric", "twice", "size * 2")
)


class SimulatedCrash(Exception):
    """Simulates an application crash."""


def release_and_collect(spark, data_dir, output_dir):
    return {
        run_id: get_values(row, *RELEASE_COLUMNS)
        for run_id, row in collect_by_key(
            release_runs(spark, data_dir, output_dir), "run_id"
        ).items()
    }


def get_served_run_ids(spark):
    views = (
        "mart_wide",
        "metric_catalog",
        "mart_indicator_timeseries",
        "mart_country_snapshot",
        "mart_data_quality",
    )
    return {
        row.run_id
        for row in spark.sql(
            " UNION ".join(f"SELECT run_id FROM {view}" for view in views)
        ).collect()
    }


def test_reports_first_error_per_run_and_loads_only_valid_runs(spark, tmp_path):
    extra_facts_by_run = {
        "good": make_series("OUT", "BBB", 2002, [None]),
        "broken": [
            make_fact("CUT", "AAA", 2000, 1.0, dimensions_json=text)
            for text in ("[]", "", "{}")
        ],
        "respelled": [make_fact("OUT", "AAA", 2000, None, dimensions_json=" { }")],
        "overwriting": [make_fact("TWO", "AAA", 2000, 1.0)],
    }
    facts = [
        row | {"run_id": run_id}
        for run_id, rows in extra_facts_by_run.items()
        for row in [make_fact("OUT", "AAA", 2000, 1.0), *rows]
    ]
    data_dir = write_tables(
        tmp_path / "in",
        fact_observation=[
            *facts,
            make_fact(
                "POP", "AAA", 2000, 1.0, run_id="lacking", loaded_at=make_timestamp(5)
            ),
        ],
        dim_country=[make_country("AAA", run_id="hollow", loaded_at=make_timestamp(9))],
        dim_indicator=[make_indicator("TWO", "twice", run_id="overwriting")],
        mart_settings=SETTING_ROWS,
    )
    errors_by_run = {
        "hollow": "no_facts",
        "broken": "unusable_slice",
        "respelled": "repeated_cell",
    }
    errors_by_run |= dict.fromkeys(["overwriting", "lacking"], "bad_formula")
    expected = {
        run_id: (error, 0, 0, 0, 0, False) for run_id, error in errors_by_run.items()
    }
    assert release_and_collect(spark, data_dir, tmp_path) == expected | {
        "good": ("released", 2, 6, 1, 2, True)
    }
    assert Warehouse(spark, f"{tmp_path}/warehouse").star().run_ids().collect() == [
        ("good",)
    ]

    for path in tmp_path.glob("warehouse/*/series_summary/*.parquet"):
        path.unlink()
    readiness = warehouse_readiness(spark, str(tmp_path)).first()
    assert readiness == ("good", False, ["mart_country_snapshot", "mart_data_quality"])


def test_readiness_report_lists_missing_objects_when_no_run_is_released(
    spark, tmp_path
):
    setting_rows = make_setting_rows(("derived_metric", "broken", "1 +"))
    data_dir = write_tables(
        tmp_path,
        fact_observation=[make_fact("OUT", "AAA", 2000, 1.0)],
        mart_settings=setting_rows,
    )
    assert release_and_collect(spark, data_dir, tmp_path / "out") == {
        "r1": ("bad_formula", 0, 0, 0, 0, False)
    }
    (report,) = [
        json.loads(line)
        for path in Path(tmp_path).glob("out/readiness/*/*.json")
        for line in path.open()
    ]
    assert not report["is_ready"] and report["missing"][:2] == [
        "active_run",
        "metric_catalog",
    ]

    Warehouse(spark, f"{tmp_path}/out/warehouse").load_runs(
        Tables(spark, data_dir).star(), data_dir
    )
    assert warehouse_readiness(spark, f"{tmp_path}/out").first() == (
        "r1",
        False,
        ["metric_catalog", "mart_wide"],
    )


def test_views_and_gold_tables_stay_consistent_across_crashes_restarts_and_expiry(
    spark, tmp_path, monkeypatch
):
    facts = [
        make_fact(code, "AAA", 2000, 1.0, run_id=run_id)
        for run_id in ("a", "b")
        for code in ("OUT", run_id.upper())
    ]
    data_dir = write_tables(
        tmp_path / "in", fact_observation=facts, mart_settings=SETTING_ROWS
    )
    release_stats = ("released", 2, 1, 2, 3)
    assert release_and_collect(spark, data_dir, tmp_path) == {
        "a": (*release_stats, False),
        "b": (*release_stats, True),
    }

    def simulate_crash(_):
        raise SimulatedCrash

    append_table_file(
        data_dir,
        "fact_observation",
        [make_fact("OUT", "AAA", 2001, 4.0, run_id="001", loaded_at=make_timestamp(1))],
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(GoldTables, "row_counts", simulate_crash)
        release_runs(spark, data_dir, tmp_path)
    assert warehouse_readiness(spark, str(tmp_path)).first() == (
        "b",
        True,
        [],
    ) and get_served_run_ids(spark) == {"b"}
    assert metric_columns(spark.table("mart_wide").columns) == ["s2_b", "size", "twice"]

    expected = {
        "a": (*release_stats, False),
        "b": (*release_stats, False),
        "001": ("released", 1, 1, 1, 2, True),
    }
    assert release_and_collect(
        spark, data_dir, tmp_path
    ) == expected and get_served_run_ids(spark) == {"001"}
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    mtimes_before = get_file_mtimes(tmp_path / "warehouse")
    assert (
        release_and_collect(spark, data_dir, tmp_path) == expected
        and get_file_mtimes(tmp_path / "warehouse") == mtimes_before
    )
    assert len(read_retained_rows(warehouse, tmp_path, "fact_observation")) == 5

    expire_runs(spark, data_dir, tmp_path)
    wide_rows = read_retained_rows(warehouse, tmp_path, "gold_wide")
    assert sorted(get_values(row, "run_id", "twice") for row in wide_rows) == [
        ("001", 8.0),
        ("b", 2.0),
    ]


def test_released_sample_marts_match_single_run_builds(spark, data_dir, tmp_path):
    releases = release_and_collect(spark, data_dir, tmp_path)
    tables = Tables(spark, data_dir)
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    entries = {entry.run_id: entry for entry in warehouse.newest_entries(len(releases))}
    assert entries and set(entries) == {
        run_id for run_id, row in releases.items() if row[0] == "released"
    }
    for run_id, (_, *counts, _) in releases.items():
        single_run_marts = Marts(
            tables.run(run_id), tables["mart_settings"], tables["country_labels"]
        )
        if run_id not in entries:
            with pytest.raises(MartError):
                single_run_marts.wide_with_derived()
            continue
        wide, catalog = (
            single_run_marts.wide_with_derived().toArrow(),
            single_run_marts.catalog().toArrow(),
        )
        for stored_df, expected in zip(
            warehouse.open_marts(entries[run_id]), (wide, catalog)
        ):
            assert_same_rows(stored_df.drop("run_id").toArrow(), expected)
        non_null_count = sum(
            len(wide) - wide[name].null_count
            for name in metric_columns(wide.column_names)
        )
        assert counts == [
            single_run_marts.run.facts.count(),
            len(wide),
            len(catalog),
            non_null_count,
        ]
