"""Helpers for inspecting executed Spark query plans."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame


class FileScan(NamedTuple):
    """A file scan's table name, output row count and downstream operator names."""

    table: str
    rows: int
    later_steps: tuple[str, ...]


def collect_table_scans(df: DataFrame, table_name: str) -> list[FileScan]:
    """Execute the query and return its file scans of the given table."""
    df.collect()
    return [
        scan
        for scan in _iter_scans(df._jdf.queryExecution().executedPlan(), ())
        if scan.table == table_name
    ]


def _iter_scans(node, ancestors: tuple[str, ...]) -> Iterator[FileScan]:
    name = node.getClass().getSimpleName()
    if name == "FileSourceScanExec":
        num_rows = node.metrics().apply("numOutputRows").value()
        dir_name = node.relation().location().rootPaths().head().getName()
        yield FileScan(dir_name.removesuffix(".parquet"), num_rows, ancestors)
    elif name == "AdaptiveSparkPlanExec":
        yield from _iter_scans(node.executedPlan(), ancestors)
    elif name.endswith("QueryStageExec"):
        yield from _iter_scans(node.plan(), ancestors)
    else:
        for index in range(node.children().size()):
            yield from _iter_scans(node.children().apply(index), (*ancestors, name))
