"""Test normalization of provider records into typed rows. The malformed records are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from tests.support.pages import make_data_point, make_observation
from tests.support.tables import (
    make_df,
    collect_by_key,
    get_values,
    make_registry_entry,
)
from yearbook.operators.ingest import catalogs
from yearbook.operators.ingest.observations import normalize_observations

RECORDS_SCHEMA = (
    "page_id BIGINT, record_no INT, run_id STRING, endpoint STRING, record STRING"
)


def records(spark, endpoint, raw_records):
    rows = [
        {"record_no": i, "endpoint": endpoint, "record": json.dumps(record)}
        for i, record in enumerate(raw_records)
    ]
    return make_df(spark, RECORDS_SCHEMA, rows).withColumn(
        "record", F.parse_json("record")
    )


def collect_sorted_records(df):
    return [row for _, row in sorted(collect_by_key(df, "record_no").items())]


def make_member_entry(concept, member_id, label=None):
    return {"concept": concept, "id": member_id, "value": label}


def test_flattens_countries_and_flags_aggregates(spark):
    raw_records = [
        {
            "id": " aaa\u00a0",
            "iso2Code": "a1",
            "region": {"id": "Rx", "value": " North"},
            "longitude": "12.5",
        },
        {
            "id": "ALL",
            "region": {"id": "na"},
            "longitude": "",
            "incomeLevel": "not an object",
        },
        {"id": 42, "region": {"value": "AGGREGATES "}, "longitude": -3, "name": None},
    ]
    rows = collect_sorted_records(
        catalogs.normalize_countries(records(spark, "countries", raw_records))
    )
    columns = [
        "country_code",
        "iso2_code",
        "region_code",
        "income_level_name",
        "longitude",
        "is_aggregate",
    ]
    assert [get_values(row, *columns) for row in rows] == [
        ("AAA", "A1", "Rx", "", 12.5, False),
        ("ALL", "", "na", "", None, True),
        ("42", "", "", "", -3.0, True),
    ]


def test_indicators_preserve_topic_order(spark):
    topics = [
        {"id": 3, "value": " Work "},
        "stray",
        {"id": "", "value": "Health"},
        {"id": "3"},
    ]
    raw_records = [
        {
            "id": "out ",
            "name": "",
            "value": "Output",
            "topics": topics,
            "unit": " ",
            "source": {"id": "11.0"},
        },
        {
            "id": "PAD",
            "name": " ",
            "value": "Unused",
            "topics": {"id": 1},
            "unit": "kg",
            "source": "11",
        },
    ]
    rows = collect_sorted_records(
        catalogs.normalize_indicators(records(spark, "indicators", raw_records))
    )
    columns = [
        "source_id",
        "indicator_code",
        "indicator_name",
        "source_unit",
        "topic_ids",
        "topic_names",
    ]
    assert [get_values(row, *columns) for row in rows] == [
        (11, "OUT", "Output", None, "3|3", "Work|Health"),
        (None, "PAD", "", "kg", "", ""),
    ]


def test_registry_enriches_by_source_and_code_and_records_provenance(spark):
    raw_records = [
        {"id": "OUT", "source": {"id": 2}, "unit": "crowns"},
        {"id": "OUT", "source": {"id": 6}, "unit": "tons"},
        {
            "id": "OUT",
            "source": {"id": 7},
            "topics": [{"value": " "}, {"value": "Land & Water"}],
        },
        {"id": "NEW", "source": {"id": 2}, "topics": [{"value": "Земля"}]},
    ]
    entries = [
        make_registry_entry("output", "OUT", "target", unit="money"),
        make_registry_entry("freight", "OUT", source_id=6),
    ]
    indicators_df = catalogs.normalize_indicators(
        records(spark, "indicators", raw_records)
    )
    rows = collect_sorted_records(
        catalogs.apply_registry(
            indicators_df, make_df(spark, "indicator_registry", entries)
        )
    )
    columns = [
        "alias",
        "role",
        "category",
        "category_source",
        "unit",
        "display_unit",
        "unit_source",
    ]
    assert [get_values(row, *columns) for row in rows] == [
        ("output", "target", "main", "registry", "money", "crowns", "registry"),
        ("freight", "feature", "main", "registry", "tons", "tons", "provider"),
        (None, "unassigned", "land_water", "provider_topic", None, None, "missing"),
        (None, "unassigned", "uncategorized", "missing", None, None, "missing"),
    ]


def test_malformed_classic_observations_are_retained(spark):
    raw_records = [
        make_observation(
            "\tout", "aaa ", "2020.0", " 1e2", decimal=2, unit="kg", obs_status=" E"
        ),
        make_observation("OUT", "AAA", 2021, 0),
        make_observation("OUT", None, "2020Q1", "..", decimal=1.5, unit=""),
        make_observation("OUT", "AAA", "2022", 5) | {"indicator": ["not an object"]},
        {},
    ]
    rows = collect_sorted_records(
        normalize_observations(records(spark, "observations", raw_records))
    )
    columns = [
        "indicator_code",
        "country_code",
        "year",
        "value",
        "is_missing",
        "decimal_scale",
        "source_unit",
    ]
    assert [get_values(row, *columns) for row in rows] == [
        ("OUT", "AAA", 2020, 100.0, False, 2, "kg"),
        ("OUT", "AAA", 2021, 0.0, False, None, None),
        ("OUT", "", None, None, True, None, None),
        ("", "AAA", 2022, 5.0, False, None, None),
        ("", "", None, None, True, None, None),
    ]
    assert {get_values(row, "dimensions_json", "dimension_count") for row in rows} == {
        ("{}", 0)
    }


@pytest.fixture(scope="module")
def multidimensional(spark):
    raw_records = {
        "plain": make_data_point("3.5", Country="aaa", Series="debt", Time="yr2020")
        | {"unit": "ignored"},
        "sliced": {
            "variable": [
                make_member_entry("Sex", " F", 'The "girls"'),
                make_member_entry("Age Band", 7, "Семь"),
            ],
            "value": 1,
        },
        "repeats": {
            "variable": [
                make_member_entry("Sex", "M"),
                make_member_entry("COUNTRY", "B"),
                make_member_entry("Sex", "F"),
                make_member_entry("country!", "C"),
            ]
        },
        "non-objects": {
            "variable": [
                "note",
                None,
                make_member_entry("Time", "YR1999", "2001"),
                [1],
                make_member_entry("Series", "S"),
            ]
        },
        "year from id": {
            "variable": [make_member_entry("Time", "YR1999", "late 1999")]
        },
        "no year": {"variable": [make_member_entry("Time", "199", "YR")]},
        "no list": {"variable": "none", "value": 2},
    }
    return dict(
        zip(
            raw_records,
            collect_sorted_records(
                normalize_observations(
                    records(spark, "series_data", raw_records.values())
                )
            ),
        )
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("plain", ("DEBT", "AAA", 2020, 3.5, 0)),
        ("sliced", ("", "", None, 1.0, 2)),
        ("repeats", ("", "C", None, None, 1)),
        ("non-objects", ("S", "", 2001, None, 0)),
        ("year from id", ("", "", 1999, None, 0)),
        ("no year", ("", "", None, None, 0)),
        ("no list", ("", "", None, 2.0, 0)),
    ],
)
def test_extracts_core_dimensions_into_columns(multidimensional, name, expected):
    row = multidimensional[name]
    assert (
        get_values(
            row, "indicator_code", "country_code", "year", "value", "dimension_count"
        )
        == expected
    )
    assert get_values(row, "source_unit", "observation_status", "decimal_scale") == (
        None,
        "",
        None,
    )


def test_serializes_extra_dimensions_as_canonical_json(multidimensional):
    expected_json = '{"Age Band":{"id":"7","value":"Семь"},"Sex":{"id":"F","value":"The \\"girls\\""}}'
    assert multidimensional["sliced"]["dimensions_json"] == expected_json
    assert (
        multidimensional["repeats"]["dimensions_json"]
        == '{"Sex":{"id":"F","value":""}}'
    )
    assert multidimensional["no list"]["dimensions_json"] == "{}"
