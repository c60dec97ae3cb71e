"""Builders for API response pages. All records are synthetic."""

import json
from itertools import count

from tests.support.tables import BASE_TIME, make_timestamp

CORE_CONCEPTS = ["Country", "Series", "Time"]

_ids = count(1)


def make_pagination(**overrides) -> dict:
    """Build pagination metadata, defaulting to a single-page response."""
    return {"page": 1, "pages": 1, "per_page": 50, "total": 1} | overrides


def make_classic_body(records, **pagination) -> str:
    """Build a JSON response body of the form [metadata, records]."""
    return json.dumps([make_pagination(**pagination), records])


def make_source_body(source, **pagination) -> str:
    """Build a JSON response body with one source block or a list of them."""
    return json.dumps(make_pagination(**pagination) | {"source": source})


def make_page(endpoint: str, body: str | None, hours: float = 0, **overrides) -> dict:
    """Build a page row, defaulting to the successfully fetched first page of a new request."""
    request = {
        "run_id": "r1",
        "request_id": next(_ids),
        "endpoint": endpoint,
        "source_id": 2,
        "subject": "",
    }
    response = {
        "page_id": next(_ids),
        "requested_page": 1,
        "http_status": 200,
        "fetched_at": make_timestamp(hours),
        "body": body,
    }
    return request | response | overrides


def make_concepts_page(names, source_id: int = 2, **overrides) -> dict:
    """Build a page that lists a source's dimensions."""
    block = {"id": str(source_id), "concept": [{"id": name} for name in names]}
    return make_page(
        "concepts", make_source_body([block]), source_id=source_id, **overrides
    )


def make_members_page(
    concept: str, member_ids, source_id: int = 2, **overrides
) -> dict:
    """Build a page that lists a dimension's members."""
    block = {
        "id": str(source_id),
        "concept": [
            {"id": concept, "variable": [{"id": member_id} for member_id in member_ids]}
        ],
    }
    return make_page(
        "variables",
        make_source_body([block]),
        source_id=source_id,
        subject=concept,
        **overrides
    )


def make_observation(code: str, country: str, year, value, **overrides) -> dict:
    """Build an observation record in the classic API format."""
    dimensions = {
        "indicator": {"id": code, "value": "A measure"},
        "country": {"id": "X1", "value": "A land"},
    }
    return (
        dimensions
        | {"countryiso3code": country, "date": year, "value": value}
        | overrides
    )


def make_data_point(value, **members: str) -> dict:
    """Build a multidimensional record with one member per concept."""
    entries = [
        {"concept": concept, "id": member, "value": member}
        for concept, member in members.items()
    ]
    return {"variable": entries, "value": value}


def make_scope(
    run_id: str = "r1", countries=("AAA",), selectors=("output",), **overrides
) -> dict:
    """Build a run's requested scope, covering 2020 and 2021 by default."""
    filters = {
        "country_codes": countries,
        "indicator_selectors": selectors,
        "start_year": 2020,
        "end_year": 2021,
    }
    return {"run_id": run_id, "started_at": BASE_TIME} | filters | overrides


def catalog_pages(run_id: str) -> list[dict]:
    """Build catalog pages covering everything `make_scope` requests by default."""
    countries = [{"id": "AAA", "name": "Arland"}, {"id": "ALL", "region": {"id": "NA"}}]
    return [
        make_page(
            "countries", make_classic_body(countries), run_id=run_id, source_id=0
        ),
        make_page(
            "indicators",
            make_classic_body([{"id": "OUT", "name": "Output", "source": {"id": "2"}}]),
            run_id=run_id,
        ),
        make_concepts_page(CORE_CONCEPTS, run_id=run_id),
        make_members_page("Country", ["AAA"], run_id=run_id),
    ]


def make_data_page(run_id: str, values_by_year: dict, **overrides) -> dict:
    """Build an observations page for the default scope from a year-to-value mapping."""
    records = [
        make_observation("OUT", "AAA", str(year), value)
        for year, value in values_by_year.items()
    ]
    return make_page(
        "observations",
        make_classic_body(records),
        run_id=run_id,
        subject="OUT",
        **overrides
    )
