"""Compare query results against reference SQL run in DuckDB."""

import json
import math
from collections.abc import Callable, Mapping
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from yearbook.sources import schemas

TOLERANCE = 1e-9


@cache
def database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in schemas.SCHEMAS_BY_TABLE:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL against the tables in ``data_dir`` and return an Arrow table."""
    return database(data_dir).sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL result."""
    assert_same_rows(df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, parsers: Mapping[str, Callable] | None = None
) -> None:
    """Assert that rows match, ignoring order and floating-point rounding. ``parsers`` are applied to text columns first."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    parsers = parsers or {}
    sortable_fields = [
        field
        for field in actual.schema
        if not pa.types.is_list(field.type) and field.name not in parsers
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            sortable_fields, key=lambda field: field.type == pa.float64()
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    # Subtracting large numbers loses precision, so scale the tolerance by the largest magnitude in each row.
    double_columns = [
        column.to_numpy() for column in expected.columns if column.type == pa.float64()
    ]
    magnitudes = np.abs(np.nan_to_num([np.zeros(len(expected)), *double_columns])).max(
        axis=0
    )
    for name in actual.column_names:
        if not actual[name].equals(expected[name].cast(actual[name].type)):
            parse = parsers.get(name, lambda value: value)
            for i, (actual_value, expected_value) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _is_close(
                    parse(actual_value), parse(expected_value), magnitudes[i]
                ), f"{name} differs:\n{actual.slice(i, 1).to_pylist()}\n{expected.slice(i, 1).to_pylist()}"


def parse_exact_json(text: str):
    """Parse JSON, reading floats as Decimal to preserve precision."""
    return json.loads(text, parse_float=Decimal)


def _is_close(actual, expected, magnitude: float) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(*pair, magnitude) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(
            actual, expected, rel_tol=TOLERANCE, abs_tol=max(magnitude * 1e-14, 1e-11)
        )
    return actual == expected
