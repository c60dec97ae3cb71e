"""Verify that merging reads only the required fields and does not sort the panel. All test records are synthetic."""

from tests.support.compare import assert_same_rows
from tests.support.pages import (
    make_classic_body,
    make_data_point,
    make_observation,
    make_page,
    make_scope,
    make_source_body,
)
from tests.support.plans import collect_table_scans
from tests.support.session import settings
from tests.support.tables import (
    make_timestamp,
    make_fact,
    make_df,
    make_series,
    write_tables,
)
from yearbook.operators.analytics.revisions import merge_observations
from yearbook.operators.ingest.landing import LandingZone
from yearbook.plans.sizing import TASK_BYTES_SETTING
from yearbook.sources.tables import Tables


def test_values_only_observations_omit_only_label_columns(spark, tmp_path):
    plain_records = [
        make_observation(" out", "aaa", "2020.0", 5.0, unit="kg"),
        make_observation("OUT", None, "", ".."),
        {"indicator": 3},
    ]
    sliced_records = [
        make_data_point("3.5", Country="aaa", Series="debt", Time="yr2020", Sex=" F"),
        {"variable": "none"},
    ]
    pages = [
        make_page("observations", make_classic_body(plain_records)),
        make_page("series_data", make_source_body({"id": "2", "data": sliced_records})),
    ]
    landing = LandingZone.read(
        Tables(
            spark, write_tables(tmp_path, ingest_scopes=[make_scope()], api_pages=pages)
        )
    )
    label_columns = [
        "indicator_name",
        "country_name",
        "source_unit",
        "observation_status",
        "decimal_scale",
    ]
    actual_df = landing.for_values().observations()
    expected_df = landing.observations().drop(*label_columns)
    assert actual_df.columns == expected_df.columns and actual_df.count() == 5
    assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def test_merge_uses_size_bounded_partitions_without_sorting(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, fact_observation=make_series("OUT", "AAA", 1960, [1.0] * 100)
    )
    incoming_rows = [
        make_fact("OUT", "AAA", year, 2.0, run_id="new", loaded_at=make_timestamp(1))
        for year in (2059, 2060)
    ]
    with settings(spark, {TASK_BYTES_SETTING: "1600"}):
        merged_df = merge_observations(
            Tables(spark, data_dir).star().facts,
            make_df(spark, "fact_observation", incoming_rows),
        )
    (scan,) = collect_table_scans(merged_df, "fact_observation")
    assert "SortExec" not in scan.later_steps and merged_df.rdd.getNumPartitions() == 10
    assert dict(merged_df.groupBy("action").count().collect()) == {
        "kept": 99,
        "updated": 1,
        "inserted": 1,
    }
