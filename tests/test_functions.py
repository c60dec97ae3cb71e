"""Tests for the text, number, year and dimension slice column expressions."""

import pytest
from pyspark.sql import functions as F

from tests.support.tables import make_df, collect_by_key, get_values
from yearbook.functions import numbers, text, years
from yearbook.functions.documents import append_member
from yearbook.functions.slices import build_column_suffix, describe_slices


def assert_function_outputs(spark, column_fn, expected: dict):
    input_df = make_df(spark, "text STRING", [{"text": value} for value in expected])
    assert dict(input_df.select("text", column_fn(F.col("text"))).collect()) == expected


def test_trimmed_strips_only_leading_and_trailing_unicode_whitespace(spark):
    assert_function_outputs(
        spark,
        text.trimmed,
        {"\u00a0a b\u2003\n": "a b", "\u200bx": "\u200bx", "\t": "", None: None},
    )


def test_is_blank_matches_null_empty_or_whitespace_only(spark):
    assert_function_outputs(
        spark,
        text.is_blank,
        {None: True, "": True, text.WHITE_SPACE: True, " я": False, "\x1f": False},
    )


def test_keys_and_slugs_keep_only_latin_letters_and_digits(spark):
    assert_function_outputs(
        spark, text.concept_key, {" Age  Band!": "age-band", "Пол": "", "A_b": "a-b"}
    )
    assert_function_outputs(
        spark,
        lambda column: text.slugify(column, "metric"),
        {"Land, Air & Water": "land_air_water", "…": "metric"},
    )


def test_is_country_code_rejects_malformed_codes_and_trailing_newline(spark):
    assert_function_outputs(
        spark,
        text.is_country_code,
        {"ABC": True, "ABCDE": True, "AB": False, "ABC\n": False, "ÄBC": False},
    )


def test_number_parses_only_decimal_and_scientific_notation(spark):
    valid_cases = {"1.5": 1.5, "\u00a0-2e3 ": -2000.0, ".5": 0.5, "+7.": 7.0, "0": 0.0}
    invalid_inputs = [
        "..",
        "NaN",
        "Infinity",
        "1e999",
        "1,5",
        "1d",
        "0x1p3",
        "1_0",
        "١٢",
        "",
        None,
    ]
    assert_function_outputs(
        spark, numbers.number, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_integer_parses_only_whole_numbers_within_type_range(spark):
    valid_cases = {"2020": 2020, "2020.0": 2020, " 2.02e3": 2020, "-3": -3, "007": 7}
    assert_function_outputs(
        spark,
        numbers.integer,
        valid_cases | dict.fromkeys(["2020Q1", "2020.5", "3000000000", "3e9", "true"]),
    )
    assert_function_outputs(
        spark,
        lambda column: numbers.integer(column, "bigint"),
        {"9007199254740993": 9007199254740993},
    )


def test_append_member_inserts_only_before_final_closing_brace(spark):
    expected = {'{"a":{"b":"}\\n"}}': '{"a":{"b":"}\\n"},"more":[1]}'}
    assert_function_outputs(
        spark, lambda column: append_member(column, "more", F.lit("[1]")), expected
    )


def test_year_range_is_empty_for_reversed_or_null_bounds(spark):
    ranges = [
        years.year_range(*bounds)
        for bounds in (("2020", "2022"), ("2022", "2020"), ("int(NULL)", "2020"))
    ]
    assert list(spark.range(1).select(*ranges).first()) == [[2020, 2021, 2022], [], []]


def test_year_bitsets_cover_full_range_across_word_boundaries(spark):
    years_by_key = {
        "a": [1960, 2023, 2024, 2087, 2088, 2100],
        "b": [1960, 2023, 2023, 2087, 2099],
    }
    df = make_df(
        spark,
        "key STRING, year INT",
        [
            {"key": key, "year": year}
            for key in years_by_key
            for year in years_by_key[key]
        ],
    )
    bitsets_df = df.groupBy("key").agg(years.collect_years().alias("years"))
    merged_df = bitsets_df.agg(
        years.intersect_years("years").alias("common"),
        years.union_years("years").alias("united"),
    )
    stat_columns = [
        stat_fn(name)
        for name in ("common", "united")
        for stat_fn in (years.year_count, years.latest_year)
    ]
    assert tuple(merged_df.select(*stat_columns).first()) == (3, 2087, 7, 2100)


# The malformed JSON inputs below are synthetic.
SLICE_CASES = [
    ("{}", "ok", "{}", ""),
    ("\u00a0", "ok", "{}", ""),
    (" null", "ok", "{}", ""),
    (
        '{"Sex": {"value": "Girls", "id": "F"}}',
        "ok",
        '{"Sex":{"id":"F","value":"Girls"}}',
        "__sex_f",
    ),
    (
        '{"b":"x y","Age Band":"Y1"}',
        "ok",
        '{"Age Band":"Y1","b":"x y"}',
        "__age_band_y1__b_x_y",
    ),
    (
        '{"a":{"id":"","value":"Not set"}}',
        "ok",
        '{"a":{"id":"","value":"Not set"}}',
        "__a_not_set",
    ),
    ('{"a":{}}', "ok", '{"a":{}}', "__a_unknown"),
    ('{"a":"\\u0424\\/\\""}', "ok", '{"a":"Ф/\\""}', "__a_metric"),
    ('{"a":1,"a":2}', "ok", '{"a":2}', "__a_2"),
    (
        '{"a":{"z":[{"y":1,"x":null}]}}',
        "ok",
        '{"a":{"z":[{"x":null,"y":1}]}}',
        "__a_unknown",
    ),
    (
        '{"\U0001f600":1,"\uff21":2}',
        "ok",
        '{"\uff21":2,"\U0001f600":1}',
        "__metric_2__metric_1",
    ),
    ("[]", "not_object", None, None),
    ('"{}"', "not_object", None, None),
    ('{"a":', "invalid_json", None, None),
    ("{} {}", "invalid_json", None, None),
    ("{}]", "invalid_json", None, None),
    ("{'a':1}", "invalid_json", None, None),
]


@pytest.fixture(scope="module")
def described(spark):
    json_strings = {
        json_str for case in SLICE_CASES for json_str in (case[0], case[2]) if json_str
    }
    slices_df = describe_slices(
        make_df(
            spark,
            "dimensions_json STRING",
            [{"dimensions_json": json_str} for json_str in json_strings],
        )
    )
    return collect_by_key(
        slices_df.withColumn("suffix", build_column_suffix("members")),
        "dimensions_json",
    )


@pytest.mark.parametrize(("spelling", "status", "signature", "suffix"), SLICE_CASES)
def test_slice_json_normalizes_to_canonical_signature(
    described, spelling, status, signature, suffix
):
    assert get_values(
        described[spelling], "slice_status", "dimension_signature", "suffix"
    ) == (status, signature, suffix)
    assert signature is None or described[signature]["dimension_signature"] == signature
