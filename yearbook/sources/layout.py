"""Physical file layout of the star tables, designed for data skipping and shuffle-free reads.

Each file holds one sorted range of its table's key. Tables are not partitioned into a directory per run, since there
may be many small runs. Readers use Parquet statistics to skip other runs and indicators instead, and a large run
spans many files.

In the warehouse, tables with a country column are also bucketed identically by country. A country's fact count in a
run is bounded by the number of metrics and years, so buckets are balanced, and joins and aggregations by country
need no shuffle.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.panel import SERIES
from yearbook.plans.joins import union_all
from yearbook.plans.parallel import run_concurrently
from yearbook.plans.ranges import SAMPLES_PER_RANGE, BucketRanges
from yearbook.sources import schemas
from yearbook.sources.series import SERIES_HASH, series_hash
from yearbook.sources.star import STAR_KEYS, StarTableStats, StarTables

FACTS = "fact_observation"
SUMMARY = "series_summary"
BUCKETED_TABLES = ("dim_country", FACTS, SUMMARY)

# Minimum rows per file when spreading a table over the shuffle partitions. Files grow to 20x this size before
# more are added. Each task sorts its file in memory, where a million labelled facts take 500 MB.
MIN_FILE_ROWS_SETTING = "spark.yearbook.minRowsPerFile"
_DEFAULT_MIN_FILE_ROWS = 50_000
_FILE_GROWTH_FACTOR = 20
# Caps a table's key sample at half a million rows.
_MAX_FILES = 8192
_ROW_GROUPS_PER_FILE = 16
# A row group is probed for thousands of series at once, so the false positive rate must be very low. Adaptive sizing
# shrinks the filter to the row group's series count. Parquet writes no Bloom filter for a dictionary-encoded column.
_BLOOM_FILTER_OPTIONS = {
    f"parquet.bloom.filter.enabled#{SERIES_HASH}": "true",
    f"parquet.bloom.filter.fpp#{SERIES_HASH}": "0.00001",
    f"parquet.bloom.filter.candidates.number#{SERIES_HASH}": "6",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.bloom.filter.max.bytes": str(2**17),
    f"parquet.enable.dictionary#{SERIES_HASH}": "false",
}
# Data skipping uses only the fact keys. Statistics on other string columns would waste two comparisons per value.
_DISABLE_LABEL_STATS_OPTIONS = {"parquet.size.statistics.enabled": "false"} | {
    f"parquet.column.statistics.enabled#{name}": "false"
    for name, data_type in schemas.columns(schemas.FACT_OBSERVATION).items()
    if data_type == "STRING" and name not in STAR_KEYS[FACTS]
}

_SORT_KEYS = STAR_KEYS | {SUMMARY: ["run_id", *SERIES]}
# Range-partition facts by series so that no series is split across files.
_RANGE_PARTITION_KEYS = _SORT_KEYS | {FACTS: _SORT_KEYS[SUMMARY]}


class WriteLayout:
    """Bucketing and range partitioning for one write of the star tables, based on row counts and sampled keys."""

    def __init__(
        self, keys: StarTables, stats: StarTableStats, by_country: bool = False
    ):
        """Plan the layout. ``keys`` holds the rows to be written; only its key columns are read, in one pass."""
        self._spark = keys.facts.sparkSession
        self._by_country = by_country
        self._min_rows = get_min_rows_per_file(self._spark)
        self._tasks = min(
            int(self._spark.conf.get("spark.sql.shuffle.partitions")), _MAX_FILES
        )
        self._rows = dict(zip(STAR_KEYS, stats))
        self._is_one_run = stats.runs == 1
        # Reading a run takes one task per bucket, and that task must also check every file in its bucket.
        self.buckets = (
            max(self._parts(stats.largest_run), self._parts(stats.observations) // 16)
            if by_country
            else 1
        )
        samples = self._sample(keys, has_even_buckets=self._is_one_run)
        self._ranges = {
            name: BucketRanges.of_sample(
                samples[name],
                self._files(row_count),
                self.buckets if name in BUCKETED_TABLES else 1,
            )
            for name, row_count in self._rows.items()
        }
        self._ranges[SUMMARY] = self._ranges[FACTS]

    def write(self, star: StarTables, output_dir: str) -> None:
        """Write the three tables to Parquet concurrently, computing their full rows only once."""
        writes = [
            partial(self.write_table, name, df, output_dir)
            for name, df in zip(STAR_KEYS, star)
        ]
        run_concurrently(self._spark, *writes)

    def write_table(self, name: str, df: DataFrame, output_dir: str) -> None:
        """Write a single star table or the series summary."""
        if self._by_country and name == FACTS:
            # Add the hash before the shuffle; adding it afterwards costs an extra field-by-field copy of every row.
            df = df.select("*", series_hash())
        partitioned_df = self._ranges[name].deal(
            df, _RANGE_PARTITION_KEYS[name], self._bucket(name)
        )
        options = {}
        if not (self._by_country and name in BUCKETED_TABLES):
            partitioned_df.sortWithinPartitions(*_SORT_KEYS[name]).write.parquet(
                f"{output_dir}/{name}"
            )
            return
        if name == FACTS:
            rows_per_file = max(
                self._rows[name] // self._files(self._rows[name]), self._min_rows
            )
            options = _BLOOM_FILTER_OPTIONS | {
                "parquet.block.row.count.limit": math.ceil(
                    rows_per_file / _ROW_GROUPS_PER_FILE
                )
            }
            options |= _DISABLE_LABEL_STATS_OPTIONS
        sort_cols = [
            key
            for key in _SORT_KEYS[name]
            if not (self._is_one_run and key == "run_id")
        ]
        writer = (
            partitioned_df.write.format("parquet")
            .bucketBy(self.buckets, "country_code")
            .sortBy(*sort_cols)
        )
        with _temp_table_name(self._spark) as temp_table:
            writer.options(path=f"{output_dir}/{name}", **options).saveAsTable(
                temp_table
            )

    def _parts(self, row_count: int) -> int:
        num_partitions = max(
            min(self._tasks, math.ceil(row_count / self._min_rows)),
            math.ceil(row_count / self._min_rows / _FILE_GROWTH_FACTOR),
        )
        return min(max(num_partitions, 1), _MAX_FILES)

    def _files(self, row_count: int) -> int:
        """Return the target file count. As in Spark, small tables use all shuffle partitions if AQE coalescing is off."""
        coalesce_enabled = (
            self._spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.enabled"
            ).lower()
            == "true"
        )
        return max(self._parts(row_count), 1 if coalesce_enabled else self._tasks)

    def _bucket(self, name: str) -> Column:
        """Return the bucket id that Spark's writer will assign to each row."""
        return (
            F.pmod(F.hash("country_code"), F.lit(self.buckets))
            if name in BUCKETED_TABLES
            else F.lit(0)
        )

    def _sample(
        self, keys: StarTables, has_even_buckets: bool
    ) -> dict[str, list[tuple]]:
        """Sample (bucket, *key) tuples from each table that may need range partitioning, in a single job."""
        sample_dfs = []
        samples = {name: [] for name in STAR_KEYS}
        for (name, row_count), df in zip(self._rows.items(), keys):
            if row_count and self._files(row_count) > (
                self.buckets if has_even_buckets and name in BUCKETED_TABLES else 1
            ):
                keys_df = df.select(
                    F.lit(name).alias("name"),
                    self._bucket(name).alias("bucket"),
                    *_RANGE_PARTITION_KEYS[name],
                )
                sample_dfs.append(
                    keys_df.sample(
                        min(
                            SAMPLES_PER_RANGE * self._files(row_count) / row_count, 1.0
                        ),
                        seed=0,
                    )
                )
        for row in union_all(*sample_dfs).collect() if sample_dfs else ():
            samples[row.name].append(
                (
                    row.bucket,
                    *[row[column] for column in _RANGE_PARTITION_KEYS[row.name]],
                )
            )
        return samples


def get_min_rows_per_file(spark: SparkSession) -> int:
    """Return the configured minimum number of rows per output file."""
    return int(spark.conf.get(MIN_FILE_ROWS_SETTING, str(_DEFAULT_MIN_FILE_ROWS)))


def read_bucketed_table(
    spark: SparkSession, path: str, schema: str, num_buckets: int
) -> DataFrame:
    """Read a table that `WriteLayout` bucketed by country, exposing the bucketing to Spark."""
    with _temp_table_name(spark) as temp_table:
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE {temp_table} ({schema}) USING parquet CLUSTERED BY (country_code) INTO {num_buckets} BUCKETS"
            f" LOCATION '{escaped_path}'"
        )
        return spark.table(temp_table)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only tracks bucketing through its catalog. The table is external, so dropping it deletes no files.
    """
    name = f"yearbook_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
