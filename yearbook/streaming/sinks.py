"""A Parquet-backed upsert sink and the base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yearbook.plans.joins import lookup
from yearbook.plans.latest import get_latest_per_key
from yearbook.sources.versions import VersionStore, get_latest_version_number, number_of


class StreamJob(ABC):
    """Base class for resumable streaming jobs that store their tables and checkpoint under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query. Without a ``trigger_interval`` (e.g. '1 minute'), process all available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(lambda df, _: self.write(df))
        )
        return (
            writer.option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def run(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> DataFrame:
        """Start the query, wait for it to terminate and return the result."""
        self.start(stream_df, trigger_interval).awaitTermination()
        return self.result()

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream into the changes to write."""

    @abstractmethod
    def write(self, batch_df: DataFrame) -> None:
        """Write one micro-batch of changes. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""


class UpsertTable:
    """A table with one row per key. The row with the highest ``order_by`` wins; ties go to the last write.

    Each upsert appends a version instead of rewriting the table. To keep reads cheap, earlier versions are
    compacted into new ones following the carry pattern of a binary counter: after n upserts, a read merges
    at most log2(n) versions, and each row has been rewritten at most log2(n) times.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        key: Sequence[str],
        order_by: Sequence[str] = (),
    ):
        self._versions = VersionStore(spark, root)
        self._schema = f"{schema}, _upsert_no INT"
        self._key = key
        self._newest_by = order_by

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df`` and return the input rows that were written. Duplicate keys require ``order_by``."""
        committed = self._versions.committed()
        upsert_no = get_latest_version_number(committed) + 1
        to_compact = [
            version
            for version in _get_live_versions(committed)
            if number_of(version) not in _get_live_version_numbers(upsert_no)
        ]
        df = self._read(to_compact).unionByName(
            df.withColumn("_upsert_no", F.lit(upsert_no))
        )
        if to_compact or self._newest_by:
            df = self._newest(df)
        with self._versions.draft(committed) as version:
            df.write.parquet(self._versions.path(version, "rows"))
        return (
            self._read([version])
            .filter(F.col("_upsert_no") == upsert_no)
            .drop("_upsert_no")
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally semi-joined on the key columns in ``matching``."""
        live_versions = _get_live_versions(self._versions.committed())
        df = self._read(live_versions)
        if matching is not None:
            df = lookup(df, matching, matching.columns, "left_semi")
        return (self._newest(df) if len(live_versions) > 1 else df).drop("_upsert_no")

    def unused_paths(self) -> list[str]:
        """Return the paths left by compaction and interrupted upserts, for a retention policy to delete."""
        return self._versions.unused(_get_live_versions(self._versions.committed()))

    def _read(self, versions: list[str]) -> DataFrame:
        return self._versions.read("rows", self._schema, versions)

    def _newest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self._key, *self._newest_by, "_upsert_no")


def _get_live_versions(committed: list[str]) -> list[str]:
    live_numbers = _get_live_version_numbers(get_latest_version_number(committed))
    return [version for version in committed if number_of(version) in live_numbers]


def _get_live_version_numbers(upsert_count: int) -> list[int]:
    """Return the live version numbers after ``upsert_count`` upserts, e.g. 13 (0b1101) gives 13, 12 and 8."""
    return [
        upsert_count >> bit << bit
        for bit in range(upsert_count.bit_length())
        if upsert_count >> bit & 1
    ]
