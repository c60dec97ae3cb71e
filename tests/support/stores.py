"""Helpers for inspecting files written by stores."""

from pathlib import Path

import pyarrow.parquet as pq

from yearbook.sources.warehouse import Warehouse


def get_file_mtimes(root_dir: Path | str) -> dict[Path, int]:
    """Map each file under ``root_dir`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


def read_retained_rows(
    warehouse: Warehouse, root_dir: Path, table_name: str
) -> list[dict]:
    """Read a table's rows from all files under ``root_dir/warehouse`` that a retention policy would keep."""
    unused_paths = tuple(warehouse.unused_paths())
    paths = [
        path
        for path in root_dir.glob(f"warehouse/*/{table_name}/*.parquet")
        if not str(path).startswith(unused_paths)
    ]
    return [row for path in paths for row in pq.read_table(path).to_pylist()]
