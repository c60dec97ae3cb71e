"""Arrow helpers for running NumPy on executors, for linear algebra that Spark's built-in functions can't express."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

import yearbook

# Pickle task functions by value so that the library doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(yearbook)

ColumnBatch = dict[str, np.ndarray | pa.Array | list]


def map_batches(
    df: DataFrame, func: Callable[..., Iterator[ColumnBatch]], schema: str, *args
) -> DataFrame:
    """Apply ``func(batches, *args)`` to each partition's Arrow batches. ``func`` yields dicts of columns."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(pa.record_batch, func(batches, *args))

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[..., ColumnBatch],
    schema: str,
    *args
) -> DataFrame:
    """Apply ``func(table, *args)`` to each group, which must be of bounded size. ``func`` returns a dict of columns."""

    def process_group(table: pa.Table) -> pa.Table:
        return pa.table(func(table, *args))

    return df.groupBy(*group_cols).applyInArrow(process_group, schema)


def flatten_struct_lists(
    list_array: pa.Array,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten a list-of-structs column into parent row indices and one array per field. Nulls become NaN."""
    structs = list_array.flatten()
    row_indices = np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().to_numpy()
    )
    return row_indices, {
        field.name: structs.field(field.name).to_numpy(zero_copy_only=False)
        for field in structs.type
    }


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length numeric lists to a matrix. Nulls become NaN."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )
