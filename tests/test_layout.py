"""Verify that warehouse summaries, bucketing and Bloom filters reduce scans and shuffles without changing results."""

import random
from collections import Counter
from dataclasses import replace
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from tests.support.plans import collect_table_scans
from tests.support.session import NO_BROADCASTS, settings
from tests.support.tables import (
    make_country,
    make_fact,
    make_df,
    make_indicator,
    make_ledger_row,
    make_run,
    make_setting_rows,
    write_tables,
)
from yearbook.operators.marts import queries as marts
from yearbook.operators.marts.builder import Marts
from yearbook.operators.requests import queries as requests
from yearbook.operators.serving import queries as serving
from yearbook.panel import SERIES
from yearbook.plans.ranges import BucketRanges
from yearbook.sources import series
from yearbook.sources.layout import MIN_FILE_ROWS_SETTING, WriteLayout
from yearbook.sources.local import create_local_df
from yearbook.sources.star import StarTables
from yearbook.sources.tables import Tables
from yearbook.sources.warehouse import Warehouse

COUNTRY_CODES = [
    first + second + "A" for first in "ABCDEFGHIJKL" for second in "ABCDEFGHIJ"
]
METRICS = [(f"M{i}", "{}") for i in range(6)] + [
    ("CUT", '{"Sex":"F"}'),
    ("CUT", '{ "Sex": "M" }'),
]
SMALL_FILES_CONF = {MIN_FILE_ROWS_SETTING: "2000"}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Write the same synthetic panel as plain tables and as a warehouse, omitting about half of its series."""
    rng = random.Random(0)
    facts = [
        make_fact(
            code,
            country,
            year,
            rng.choice([None, 1.5, year * 1.0]),
            dimensions_json=dimensions,
            run_id=run_id,
        )
        | {"indicator_alias": rng.choice([None, "one", "other"])}
        for run_id in ("r0", "r1")
        for code, dimensions in METRICS
        for country in COUNTRY_CODES
        if country == "AAA" or rng.random() < 0.5
        for year in rng.sample(range(1990, 2020), 25)
    ]
    base_request = {
        "countries": ["AAA", "BCA", "KEA"],
        "metrics": [{"selector": "M1"}, {"selector": "size"}],
    }
    shared_tables = {
        "mart_settings": make_setting_rows(
            ("column_alias", "2:M0", "size"), ("selector", "pick", "CUT")
        ),
        "country_labels": [
            {"country_code": country, "country_label": "Имя"}
            for country in COUNTRY_CODES[::2]
        ],
        "tool_requests": [
            base_request | {"request_id": i, "tool": tool}
            for i, tool in enumerate(["timeseries", "snapshot"])
        ],
    }
    plain_dir = write_tables(
        tmp_path_factory.mktemp("plain"),
        etl_run=[make_ledger_row("r0"), make_ledger_row("r1", 1)],
        dim_country=[
            make_country(country, f"Land {country}", run_id=run_id)
            for run_id in ("r0", "r1")
            for country in COUNTRY_CODES[:-3]
        ],
        dim_indicator=[make_indicator(f"M{i}", f"measure_{i}") for i in range(5)],
        fact_observation=facts,
        **shared_tables,
    )
    warehouse_dir = write_tables(
        tmp_path_factory.mktemp("stored") / "it's 100%", **shared_tables
    )
    tables = Tables(spark, plain_dir)
    with settings(spark, SMALL_FILES_CONF):
        Warehouse(spark, f"{warehouse_dir}/warehouse").adopt(
            tables.star(), tables.ledger()
        )
    return plain_dir, warehouse_dir


def wide_mart(spark, data_dir):
    tables = Tables(spark, data_dir)
    return Marts(
        tables.active_run(), tables["mart_settings"], tables["country_labels"]
    ).wide()


@pytest.mark.parametrize(
    "query",
    [
        *[
            serving.run_summary,
            serving.country_catalog,
            serving.indicator_catalog,
            marts.metric_catalog,
        ],
        *[
            requests.resolve_metrics,
            requests.validate_tool_requests,
            marts.select_metrics,
        ],
        *[serving.mart_country_snapshot, serving.mart_data_quality],
    ],
)
def test_catalogs_and_lookups_do_not_read_fact_files(spark, folders, query):
    plain_dir, warehouse_dir = folders
    original_contents = {
        path: path.read_bytes()
        for path in Path(warehouse_dir).glob("warehouse/*/fact_observation/*.parquet")
    }
    assert original_contents
    try:
        for path in original_contents:
            path.write_bytes(b"spoilt for the test")
        actual = query(spark, warehouse_dir).toArrow()
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)
    assert actual.num_rows
    assert_same_rows(actual, query(spark, plain_dir).toArrow())


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (serving.mart_indicator_timeseries, "fact_observation"),
        (serving.mart_country_snapshot, "series_summary"),
        (serving.mart_data_quality, "series_summary"),
        (marts.mart_long, "fact_observation"),
        (wide_mart, "fact_observation"),
    ],
)
def test_views_and_marts_do_not_shuffle_facts_or_countries(
    spark, folders, query, table
):
    plain_dir, warehouse_dir = folders
    with settings(spark, NO_BROADCASTS):
        result_df = query(spark, warehouse_dir)
        (table_scan,), (country_scan,) = collect_table_scans(
            result_df, table
        ), collect_table_scans(result_df, "dim_country")
    assert not [
        step
        for step in table_scan.later_steps + country_scan.later_steps
        if "Exchange" in step
    ]
    assert_same_rows(result_df.toArrow(), query(spark, plain_dir).toArrow())


@pytest.mark.parametrize(
    "query", [requests.series_coverage, requests.snapshot_missing_pairs]
)
def test_small_request_batch_prunes_most_row_groups(spark, folders, query):
    plain_df, warehouse_df = (query(spark, data_dir) for data_dir in folders)
    (full_scan,), (pruned_scan,) = collect_table_scans(
        plain_df, "fact_observation"
    ), collect_table_scans(warehouse_df, "fact_observation")
    assert 0 < pruned_scan.rows < full_scan.rows / 20
    assert_same_rows(warehouse_df.toArrow(), plain_df.toArrow())


def test_bloom_filters_prune_row_groups_that_statistics_cannot(spark, folders):
    run = Tables(spark, folders[1]).active_run()
    existing_keys = set(
        map(tuple, Tables(spark, folders[1]).star().inventory(*SERIES).collect())
    )
    missing_keys = [
        key
        for code, dimensions in METRICS
        for country in COUNTRY_CODES
        if (key := (2, code, dimensions, country)) not in existing_keys
    ]
    lookup_df = create_local_df(
        spark, [*missing_keys, (2, "M3", "{}", "AAA")], run.summary().schema.toDDL()
    )
    with settings(spark, {"parquet.filter.bloom.enabled": "false"}):
        (baseline_scan,) = collect_table_scans(
            run.facts_of(lookup_df), "fact_observation"
        )
    (bloom_scan,) = collect_table_scans(run.facts_of(lookup_df), "fact_observation")
    assert (
        baseline_scan.rows > run.facts.count() * 0.9
        and bloom_scan.rows < baseline_scan.rows / 20
    )
    assert run.facts_of(lookup_df).count() == 25


def test_key_predicate_pushdown_does_not_change_results(spark, folders, monkeypatch):
    run = Tables(spark, folders[1]).active_run()
    lookup_df = run.facts.filter("country_code < 'C' OR indicator_code = 'CUT'")
    pushdown_result = run.facts_of(lookup_df).toArrow()
    monkeypatch.setattr(series, "MAX_PUSHED_SERIES", 10)
    assert_same_rows(pushdown_result, lookup_df.toArrow())
    assert_same_rows(run.facts_of(lookup_df).toArrow(), pushdown_result)
    assert run.facts_of(lookup_df.limit(0)).isEmpty()


def test_summary_is_invalidated_when_facts_change(spark, folders):
    run = Tables(spark, folders[1]).active_run()
    filtered_run = replace(run, facts=run.facts.filter("year >= 2015"))
    assert (run.period(), filtered_run.period()) == (
        range(1990, 2020),
        range(2015, 2020),
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_range_partitions_are_ordered_balanced_and_colocate_equal_keys(spark):
    rng = random.Random(1)
    keys = [
        (rng.choice([None, "", "é", "\U0001f600", "￿", '"']), rng.randrange(500))
        for _ in range(6000)
    ]
    ranges = BucketRanges.of_sample([(0, *key) for key in rng.sample(keys, 640)], 10)
    partitioned_df = ranges.deal(
        create_local_df(spark, keys, "name STRING, number INT"),
        ["name", "number"],
        F.lit(0),
    )
    rows = partitioned_df.withColumn("task", F.spark_partition_id()).collect()
    partition_ids = [
        row.task
        for row in sorted(
            rows,
            key=lambda row: (row.name is not None, row.name, row.number, -row.task),
        )
    ]
    assert (
        partition_ids == sorted(partition_ids)
        and len(set(partition_ids)) == 10
        and max(Counter(partition_ids).values()) < 900
    )


def test_write_computes_rows_once_and_samples_only_key_columns(spark, tmp_path):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def track_call(value):
        udf_calls.add(1)
        return value

    facts = [
        make_fact("OUT", country, year, 1.0)
        for country in COUNTRY_CODES
        for year in range(1970, 2020)
    ]
    star = Tables(spark, write_tables(tmp_path / "in", fact_observation=facts)).star()
    star = replace(star, facts=star.facts.withColumn("value", track_call("value")))
    with settings(spark, SMALL_FILES_CONF):
        WriteLayout(star, star.sizes()).write(star, str(tmp_path))
    codes_per_file = [
        pq.read_table(path)["country_code"].to_pylist()
        for path in tmp_path.glob("fact_observation/*.parquet")
    ]
    assert udf_calls.value == len(facts) and len(codes_per_file) == 3
    assert [code for codes in sorted(codes_per_file) for code in codes] == sorted(
        row["country_code"] for row in facts
    )


def test_skewed_country_bucket_is_split_across_write_tasks(spark, tmp_path):
    facts = [
        make_fact("OUT", country, year, 1.0)
        for country in COUNTRY_CODES
        for year in range(1960, 2060)
    ]
    facts += [
        make_fact("OUT", "AAA", year, 1.0, run_id=f"s{i}")
        for i in range(300)
        for year in range(2000, 2020)
    ]
    empty_countries_df, empty_indicators_df, _ = make_run(spark)
    warehouse = Warehouse(spark, str(tmp_path))
    with settings(spark, SMALL_FILES_CONF):
        warehouse.load_runs(
            StarTables(
                empty_countries_df,
                empty_indicators_df,
                make_df(spark, "fact_observation", facts),
            ),
            "silver",
        )
    path_glob = f"{tmp_path}/*/fact_observation/*.parquet"
    row_counts = [
        num_rows
        for (num_rows,) in duckdb.sql(
            f"SELECT num_rows FROM parquet_file_metadata('{path_glob}')"
        ).fetchall()
    ]
    assert sum(row_counts) == len(facts) and max(row_counts) < len(facts) / 5
    assert (
        warehouse.star().inventory("run_id", *SERIES).count()
        == len(COUNTRY_CODES) + 300
    )


def test_stored_run_is_sorted_by_key_and_omits_non_key_string_statistics(
    spark, tmp_path
):
    facts = [
        make_fact(
            code, country, year, 1.0, indicator_alias="size" if code == "OUT" else None
        )
        for year in (2001, 2000)
        for country in ("BBB", "AAA")
        for code in ("POP", "OUT")
    ]
    empty_countries_df, empty_indicators_df, _ = make_run(spark)
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load_run(
        StarTables(
            empty_countries_df,
            empty_indicators_df,
            make_df(spark, "fact_observation", facts),
        ),
        "silver",
    )
    (path,) = tmp_path.glob("*/fact_observation/*.parquet")
    keys = [
        (row["indicator_code"], row["country_code"], row["year"])
        for row in pq.read_table(path).to_pylist()
    ]
    assert keys == sorted(keys) and len(keys) == len(facts)
    row_group = pq.read_metadata(path).row_group(0)
    string_chunks = [
        chunk
        for chunk in map(row_group.column, range(row_group.num_columns))
        if chunk.physical_type == "BYTE_ARRAY"
    ]
    columns_with_stats = {
        chunk.path_in_schema
        for chunk in string_chunks
        if chunk.is_stats_set and chunk.statistics.has_min_max
    }
    assert columns_with_stats == {
        "run_id",
        "indicator_code",
        "dimensions_json",
        "country_code",
    }
    for condition in ("= 'size'", "IS NULL", "IS NOT NULL"):
        assert (
            warehouse.active_run().facts.filter(f"indicator_alias {condition}").count()
            == 4
        )
