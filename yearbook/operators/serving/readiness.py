"""Check that a warehouse is ready to serve users and dashboards, and register its views."""

from typing import NamedTuple

from yearbook.operators.serving.views import register_views
from yearbook.sources.layout import FACTS, SUMMARY
from yearbook.sources.warehouse import Warehouse

READINESS_SCHEMA = "run_id STRING, is_ready BOOLEAN, missing ARRAY<STRING>"

_DIMENSION_TABLES = {"dim_country", "dim_indicator"}
# Maps each required view to the stored tables it depends on in the active run.
_REQUIRED_TABLES = {
    "metric_catalog": {"gold_catalog"},
    "mart_wide": {"gold_wide"},
    "mart_indicator_timeseries": {FACTS, *_DIMENSION_TABLES},
    "mart_country_snapshot": {SUMMARY, *_DIMENSION_TABLES},
    "mart_data_quality": {SUMMARY, *_DIMENSION_TABLES},
}


class Readiness(NamedTuple):
    """Result of a readiness check: the active run ID, if any, and the names of any ``missing`` prerequisites."""

    run_id: str | None
    is_ready: bool
    missing: list[str]


def register_if_ready(warehouse: Warehouse) -> Readiness:
    """If the warehouse is ready, register its views and Gold tables as temporary views in this session.

    It is ready if it has an active run whose stored row counts all match the ledger. All tables are opened
    from the same ledger entry, so the views and Gold tables show the same run despite concurrent commits.
    """
    if not (entries := warehouse.newest_entries()):
        return Readiness(None, False, ["active_run", *_REQUIRED_TABLES])
    (active_entry,) = entries
    incomplete_tables = warehouse.lacking_tables(active_entry)
    if not (
        missing_views := [
            name
            for name, tables in _REQUIRED_TABLES.items()
            if tables & incomplete_tables
        ]
    ):
        run = warehouse.open_run(active_entry)
        marts = warehouse.open_marts(active_entry)
        register_views(run)
        marts.wide.createOrReplaceTempView("mart_wide")
        marts.catalog.createOrReplaceTempView("metric_catalog")
    return Readiness(active_entry.run_id, not missing_views, missing_views)
