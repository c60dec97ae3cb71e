"""Atomic multi-table writes that never delete, overwrite or rename files.

Each write goes to a new directory and becomes visible only once its empty commit marker exists::

    root/000001-5f3a9c1e/<table>/part-*
    root/_committed/000001-5f3a9c1e

File creation is atomic on object stores too. An interrupted job leaves an uncommitted directory that readers
ignore, and a running reader keeps using the directories it started with.

A version may instead be split into parts, such as ``000001-5f3a9c1e.0``, each with its own directory and marker.
The version's marker commits all parts at once, but they can become obsolete individually.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from yearbook.errors import StoreError
from yearbook.sources import files
from yearbook.sources.local import create_local_df

_COMMIT_MARKERS_DIR = "_committed"


def number_of(version: str) -> int:
    """Return a version's 1-based commit sequence number."""
    return int(version.partition("-")[0])


def version_of(folder: str) -> str:
    """Return the version a directory belongs to, stripping any part suffix."""
    return folder.partition(".")[0]


def get_latest_version_number(versions: Sequence[str]) -> int:
    """Return the highest version number, or 0 if there are no versions."""
    return max(map(number_of, versions), default=0)


class VersionStore:
    """Manages committed versions under a root path. Supports one writer per root at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> list[str]:
        """List the committed version names, oldest first."""
        return [name for name in self._markers() if name == version_of(name)]

    def folders(self) -> list[str]:
        """List the committed directories, oldest first: one per version, or one per part for multipart versions."""
        markers = self._markers()
        marker_set = set(markers)
        multipart_versions = {
            version_of(name) for name in markers if name != version_of(name)
        }
        return [
            name
            for name in markers
            if version_of(name) in marker_set and name not in multipart_versions
        ]

    def latest(self) -> str:
        """Return the name of the latest committed version."""
        if not (versions := self.committed()):
            raise StoreError(f"nothing has been committed to {self.root}")
        return versions[-1]

    def unused(self, in_use: Sequence[str]) -> list[str]:
        """List marker paths, then directories, for all but the ``in_use`` versions or parts and the latest version.

        A retention policy may delete them in this order, provided no job is writing and no reader still needs them.
        """
        latest = self.committed()[-1:]
        retained = {
            *in_use,
            *[name for name in self.folders() if version_of(name) in latest],
            _COMMIT_MARKERS_DIR,
        }
        retained |= set(map(version_of, retained))
        marker_paths = [
            self.path(_COMMIT_MARKERS_DIR, name)
            for name in self._markers()
            if name not in retained
        ]
        return marker_paths + [
            self.path(name)
            for name in files.names(self.spark, self.root)
            if name not in retained
        ]

    def path(self, *parts: str) -> str:
        """Build the path to a version or to a table within it."""
        return "/".join([self.root, *parts])

    @contextmanager
    def draft(self, after: Sequence[str] | None = None) -> Iterator[str]:
        """Yield a new version name and commit it if the block exits without an error.

        ``after`` lists the versions the write is based on, defaulting to those currently committed.
        Raises `StoreError` instead of committing if a concurrent writer has added a version since.
        """
        after = self.committed() if after is None else list(after)
        version = f"{get_latest_version_number(after) + 1:06d}-{uuid.uuid4().hex[:8]}"
        yield version
        if self.committed() != after:
            raise StoreError(
                f"another job wrote to {self.root} meanwhile; run this one again"
            )
        files.create_empty_file(self.spark, self.path(_COMMIT_MARKERS_DIR, version))

    def divide(self, version: str, num_parts: int) -> list[str]:
        """Split an uncommitted version into ``num_parts`` parts and return their directory names."""
        if num_parts == 1:
            return [version]
        parts = [f"{version}.{index}" for index in range(num_parts)]
        for part in parts:
            files.create_empty_file(self.spark, self.path(_COMMIT_MARKERS_DIR, part))
        return parts

    def commit(self, df: DataFrame) -> DataFrame:
        """Commit a single Parquet table as a new version and return the rows read back from it."""
        with self.draft() as version:
            df.write.parquet(self.path(version))
        return self.spark.read.schema(df.schema).parquet(self.path(version))

    def read(
        self,
        table: str,
        schema: str,
        versions: Sequence[str] | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Read a table from the given versions, or from all committed versions by default."""
        versions = self.folders() if versions is None else versions
        if not versions:
            return create_local_df(self.spark, [], schema)
        reader = (
            self.spark.read.schema(schema)
            .format(file_format)
            .option("recursiveFileLookup", "true")
        )
        return reader.load([self.path(version, table) for version in versions])

    def _markers(self) -> list[str]:
        return sorted(
            files.names(self.spark, self.path(_COMMIT_MARKERS_DIR)),
            key=lambda name: (number_of(name), name),
        )
