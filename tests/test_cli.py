"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from tests.support.tables import make_ledger_row, make_series, write_tables
from yearbook.cli import discover_commands, main


@pytest.fixture
def small_dir(spark, tmp_path):
    return write_tables(
        tmp_path / "in",
        etl_run=[make_ledger_row()],
        fact_observation=make_series("OUT", "AAA", 2000, [1, 3]),
    )


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_commands()) <= set(capsys.readouterr().out.split())


def test_writes_full_result_to_result_dir(small_dir, tmp_path):
    assert (
        main(["series_trends", small_dir, "--result-dir", str(tmp_path / "result")])
        == 0
    )
    assert pq.read_table(tmp_path / "result")["percent_change"].to_pylist() == [200.0]


def test_search_accepts_query_text_option(small_dir, capsys):
    assert main(["search_indicators", small_dir, "--query-text", "ou"]) == 0
    assert "|OUT " in capsys.readouterr().out


def test_passes_options_to_job_and_reports_validation_error(small_dir, capsys):
    assert main(
        [
            "export_marts",
            small_dir,
            "--countries",
            "aaa",
            "zzz",
            "--end-year",
            "2001",
            "--no-complete-grid",
        ]
    )
    assert "export_marts: unknown country: ZZZ" in capsys.readouterr().err
