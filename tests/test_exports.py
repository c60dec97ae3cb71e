"""Tests for CSV exports as read by external consumers, and their round trip into the Gold tables."""

import csv
from pathlib import Path

import pytest

from tests.support.compare import assert_matches_sql
from tests.support.tables import (
    make_country,
    make_fact,
    make_indicator,
    make_ledger_row,
    get_values,
    collect_rows,
    make_series,
    make_setting_rows,
    write_tables,
)
from yearbook.errors import MartError
from yearbook.jobs.marts import export_marts, publish_gold
from yearbook.operators.marts.sql import LONG_MART
from yearbook.sources.versions import VersionStore

SPECIAL_CHARS_NAME = ' Ærland, "Old Coast" \\ Север\nand isles '


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    tables = {
        "fact_observation": [
            *make_series("OUT", "AAA", 2019, [1.0, 0.1 + 0.2, None]),
            make_fact("OUT", "BBB", 2021, 8.351e17),
            make_fact("POP", "AAA", 2020, 4.0),
        ],
        "dim_country": [
            make_country("AAA", SPECIAL_CHARS_NAME),
            make_country("BBB", ""),
        ],
        "dim_indicator": [make_indicator("OUT", "output")],
    }
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        **{
            name: [row | {"run_id": "001"} for row in rows]
            for name, rows in tables.items()
        },
        etl_run=[make_ledger_row("001"), make_ledger_row("empty", 1)],
        mart_settings=make_setting_rows(("derived_metric", "doubled", "output * 2")),
        country_labels=[{"country_code": "AAA", "country_label": "Арландия"}],
    )


@pytest.fixture(scope="module")
def export(spark, small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("marts")
    options = {
        "run_id": "001",
        "indicators": ["output"],
        "start_year": 2020,
        "label_column": "country_ru",
    }
    (manifest,) = collect_rows(export_marts(spark, small_dir, output_dir, **options))
    export_store = VersionStore(spark, f"{output_dir}/exports")
    return export_store.path(export_store.latest()), manifest


def read_csv_rows(csv_dir):
    return [
        row
        for path in Path(csv_dir).glob("*.csv")
        for row in csv.DictReader(path.open(newline=""))
    ]


def test_manifest_matches_exported_data(export):
    export_dir, manifest = export
    row_counts = [
        len(read_csv_rows(f"{export_dir}/{name}"))
        for name in ("mart_long", "mart_wide", "metric_catalog")
    ]
    assert (
        list(get_values(manifest, "long_rows", "wide_rows", "catalog_rows"))
        == row_counts
        == [3, 4, 1]
    )
    columns = [
        "run_id",
        "countries",
        "start_year",
        "end_year",
        "missing_ratio",
        "derived_metrics",
    ]
    assert get_values(manifest, *columns) == ("001", 2, 2020, 2021, 1 / 3, ["doubled"])


def test_csv_preserves_special_characters_and_writes_nulls_as_empty(export):
    rows = {
        get_values(row, "country_code", "year"): row
        for row in read_csv_rows(f"{export[0]}/mart_wide")
    }
    columns = ["country_name", "country_ru", "output", "doubled"]
    assert get_values(rows["AAA", "2021"], *columns) == (
        SPECIAL_CHARS_NAME,
        "Арландия",
        "",
        "",
    )


@pytest.mark.parametrize(
    ("options", "reason"),
    [
        ({}, "run empty has no facts"),
        ({"run_id": "001", "indicators": ["POP"]}, "unknown columns: output"),
    ],
)
def test_failed_export_writes_no_output(spark, small_dir, tmp_path, options, reason):
    with pytest.raises(MartError, match=reason):
        export_marts(spark, small_dir, tmp_path, **options)
    assert not list(tmp_path.iterdir())


def test_gold_contains_all_non_null_sample_values(spark, data_dir):
    expected_sql = f"""
        SELECT run_id, country_code, year, wide_column AS column_name, metric_key,
               nullif(country_name, '') AS country_name, nullif(country_label, '') AS country_label, value
        FROM ({LONG_MART}) WHERE value IS NOT NULL
    """
    assert_matches_sql(
        publish_gold(spark, data_dir).filter("metric_key IS NOT NULL"),
        expected_sql,
        data_dir,
    )
