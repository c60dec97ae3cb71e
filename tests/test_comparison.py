"""Verify that the row comparison helper used by other tests detects mismatches."""

import pyarrow as pa
import pytest

from tests.support.compare import assert_same_rows

EXPECTED = pa.table({"key": ["a", "b", "b"], "value": [1.0, None, None]})


def test_ignores_row_order_and_rounding_error():
    assert_same_rows(
        pa.table({"key": ["b", "a", "b"], "value": [None, 1.0 + 1e-13, None]}), EXPECTED
    )


@pytest.mark.parametrize(
    "columns",
    [
        {"key": ["a", "b"], "value": [1.0, None]},
        {"key": ["a", "b", "b"], "value": [1.0, 0.0, None]},
        {"key": ["a", "b", "b"], "value": [1.000001, None, None]},
        {"key": ["A", "b", "b"], "value": [1.0, None, None]},
        {"value": [1.0, None, None], "key": ["a", "b", "b"]},
    ],
)
def test_fails_on_row_count_value_or_column_order_mismatch(columns):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(columns), EXPECTED)
