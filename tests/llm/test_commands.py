"""Tests for running the corpus queries as CLI commands."""

import pyarrow.parquet as pq
import pytest

from tests.llm.support import table
from yearbook.cli import discover_commands, main
from yearbook.llm import queries
from yearbook.llm.tables import SCHEMAS


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, schema in SCHEMAS.items():
        table(spark, schema).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("name", discover_commands([queries]))
def test_command_writes_empty_result_for_empty_input(empty_dir, tmp_path, name):
    assert main([name, empty_dir, "--result-dir", f"{tmp_path}/result"], [queries]) == 0
    assert pq.read_table(tmp_path / "result").num_rows == 0
