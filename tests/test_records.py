"""Test that arbitrary JSON records round-trip losslessly through page parsing and the raw store."""

import json

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tests.support.compare import parse_exact_json
from tests.support.pages import (
    make_classic_body,
    make_data_page,
    make_page,
    make_source_body,
)
from tests.support.tables import make_df
from yearbook.functions.records import with_fields
from yearbook.operators.ingest.observations import normalize_observations
from yearbook.operators.ingest.pages import page_records, parse_pages
from yearbook.plans.scratch import materialize

NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,45})(\.[0-9]{1,45})?([eE][-+]?[0-9]{1,3})?", fullmatch=True
)
# String fragments that resemble JSON syntax, numbers or escape sequences.
STRING_FRAGMENTS = st.sampled_from(
    [
        '[0.5,"',
        '"]',
        "12",
        "1e5",
        "e",
        '":',
        ",",
        "\\",
        "\\ud800",
        "\ud800",
        "\udc00",
        "\x91\x92",
    ]
)
STRINGS = (
    st.lists(STRING_FRAGMENTS | st.text(max_size=3), max_size=5)
    .map("".join)
    .map(json.dumps)
)
PLAIN_STRINGS = st.text(max_size=5).map(
    lambda text: json.dumps(text, ensure_ascii=False)
)
LEAVES = (
    NUMBERS
    | STRINGS
    | PLAIN_STRINGS
    | st.sampled_from(["null", "true", '[0.5,"12"]', '["[0.5,","]"]'])
)


def object_of(members):
    return "{" + ", ".join(f"{key} : {value} " for key, value in members.items()) + "}"


def containers(values):
    arrays = st.lists(values, max_size=3).map(lambda items: f"[{','.join(items)}]")
    return arrays | st.dictionaries(STRINGS, values, max_size=3).map(object_of)


@pytest.fixture(scope="module")
def records():
    """Return synthetic (id, JSON text) records, generated up front so a single Spark job can read them all."""
    examples = []

    @settings(
        max_examples=600,
        database=None,
        phases=[Phase.generate],
        suppress_health_check=list(HealthCheck),
    )
    @given(
        NUMBERS | st.integers().map(str), st.recursive(LEAVES, containers, max_leaves=4)
    )
    def collect_examples(number, value):
        examples.append((number, object_of({'"id"': number, '"note"': value})))

    collect_examples()
    edge_cases = [
        "-0",
        "0.0",
        "100",
        "1" * 38,
        "9" * 39,
        "0." + "1" * 38,
        "0." + "0" * 37 + "1",
        str(2**63),
        "1E2",
    ]
    return examples + [(number, object_of({'"id"': number})) for number in edge_cases]


def make_record_pages(endpoint, record_texts):
    body = (
        make_classic_body("?")
        if endpoint == "observations"
        else make_source_body([{"id": 2, "data": [1.0]}, {"id": 2, "data": "?"}])
    )
    return [
        make_page(endpoint, body.replace('"?"', f"[{text}]")) for text in record_texts
    ]


@pytest.mark.parametrize("endpoint", ["observations", "series_data"])
def test_round_trip_preserves_record_values_and_numeric_literals(
    spark, records, endpoint
):
    parsed_df = parse_pages(
        make_df(
            spark,
            "api_pages",
            make_record_pages(endpoint, [text for _, text in records]),
        )
    )
    records_df = with_fields(
        page_records(parsed_df), "raw", "record", "id: string"
    ).select("page_id", "raw.id", "record_text")
    actual = [
        (row.id, parse_exact_json(row.record_text))
        for row in sorted(records_df.collect())
    ]
    assert actual == [(number, parse_exact_json(text)) for number, text in records]


def test_reparses_page_only_when_variant_would_reformat_numbers(spark):
    values = [12, -3.25, 12345678901234.567, None, "1e5", "5.0", 5.0, 1e22]
    parsed_df = parse_pages(
        make_df(
            spark,
            "api_pages",
            [make_data_page("r1", {2020: value}) for value in values],
        )
    )
    reparsed_flags = [
        row.exact_texts is not None
        for row in sorted(parsed_df.select("page_id", "exact_texts").collect())
    ]
    assert reparsed_flags == [False] * 6 + [True] * 2


def test_reads_observations_from_stored_records_without_reparsing_json(spark, plan_of):
    stored_df = materialize(
        parse_pages(make_df(spark, "api_pages", [make_data_page("r1", {2020: 1.5})])),
        "pages",
    )
    observations_df = normalize_observations(page_records(stored_df.drop("body")))
    plan = plan_of(observations_df, "formatted")
    assert plan.count("variant_explode") == 1 and plan.count("try_variant_get") == 1
    assert not any(
        token in plan for token in ("from_json", "parseJson", "Exchange", "exact_texts")
    )
    assert observations_df.select("year", "value").collect() == [(2020, 1.5)]
