"""Verify that queries return an empty result or raise an explicit error before any data is ingested or loaded."""

import pytest

from tests.support.ahead import prefetch_results
from tests.support.tables import make_registry_entry, write_tables
from yearbook.cli import discover_commands
from yearbook.errors import MartError

JOBS_REJECTING_EMPTY_INPUT = ["export_marts", "publish_gold", "scoped_mart"]
JOBS_WITH_OTHER_INPUT = ["load_silver_run"]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    registry = [
        make_registry_entry("output", "OUT", "target"),
        make_registry_entry("residents", "POP"),
    ]
    empty_dir = write_tables(
        tmp_path_factory.mktemp("tables"), indicator_registry=registry
    )
    yield from prefetch_results(
        request,
        "name",
        lambda name: discover_commands()[name](spark, empty_dir).collect(),
    )


@pytest.mark.parametrize("name", JOBS_REJECTING_EMPTY_INPUT)
def test_mart_jobs_reject_empty_input(results, name):
    with pytest.raises(MartError, match="no facts"):
        results[name].result()
