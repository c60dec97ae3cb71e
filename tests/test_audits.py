"""Tests for the settings and warehouse audits."""

from tests.support.tables import (
    make_country,
    make_fact,
    make_indicator,
    collect_by_key,
    make_ledger_row,
    get_values,
    write_tables,
)
from yearbook.operators.audits.queries import audit_warehouse
from yearbook.operators.marts.queries import select_metrics


def test_audit_reconciles_ledger_with_tables(spark, tmp_path):
    runs_with_facts = ["whole", "stray", "bare"]
    data_dir = write_tables(
        tmp_path,
        etl_run=[
            make_ledger_row("whole"),
            make_ledger_row("bare"),
            make_ledger_row("hollow"),
            make_ledger_row("broken", status="failed"),
        ],
        fact_observation=[
            make_fact("OUT", "AAA", year, None, run_id=run_id)
            for run_id in runs_with_facts
            for year in (2000, 2001)
        ],
        dim_country=[make_country("AAA", run_id=run_id) for run_id in runs_with_facts],
        dim_indicator=[make_indicator("OUT", run_id="whole")],
    )
    audit_by_run = collect_by_key(audit_warehouse(spark, data_dir), "run_id")
    assert {
        run_id: get_values(row, "finding", "observations", "facts_without_indicator")
        for run_id, row in audit_by_run.items()
    } == {
        "whole": ("ok", 2, 0),
        "stray": ("unregistered", 2, 2),
        "bare": ("undescribed_facts", 2, 2),
        "hollow": ("no_facts", 0, 0),
        "broken": ("not_loaded", 0, 0),
    }
