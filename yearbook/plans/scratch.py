"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from yearbook.errors import ConfigurationError
from yearbook.plans.parallel import run_concurrently
from yearbook.sources import files

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Writes a DataFrame to a table with the given label and returns that table.
Materializer = Callable[[DataFrame, str], DataFrame]


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path in this application's own folder under ``spark.checkpoint.dir``.

    That folder is made here and goes when the application ends.
    """
    return f"{_get_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


def get_fallback_dir(default_dir: str, master: str) -> str:
    """Return ``default_dir``, on Spark's default file system, for use when no checkpoint directory is set.

    Local paths are rejected on a cluster because executors don't share them.
    """
    if default_dir.startswith("file:") and not master.startswith("local"):
        raise ConfigurationError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return default_dir


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to a scratch table and return that table.

    This truncates the lineage like a checkpoint, and also gives downstream queries column pruning and
    accurate size statistics for join planning.
    """
    path = scratch_path(frame.sparkSession, label)
    table = _write_table(frame, path)
    _PATHS[table] = path
    return table


def release_tables(*tables: DataFrame) -> None:
    """Delete tables returned by `materialize` to free disk space in long sessions. They must no longer be in use."""
    for table in tables:
        files.remove_temp_dir(table.sparkSession, _PATHS.pop(table))


def materialize_all(**frames: DataFrame) -> dict[str, DataFrame]:
    """Materialize independent DataFrames concurrently and return the tables keyed by the same names."""
    spark = next(iter(frames.values())).sparkSession
    return dict(
        zip(
            frames,
            run_concurrently(
                spark, *[partial(materialize, frames[name], name) for name in frames]
            ),
        )
    )


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a scoped version of `materialize` that limits disk usage in multi-step jobs.

    Each step's shuffle files are deleted as soon as its table is written, and the tables are deleted when
    the context exits. Results needed after that must be written elsewhere.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with files.temporary_folder(spark, _get_scratch_dir(spark), label) as temp_dir:
            yield lambda frame, name: _write_table(
                frame, f"{temp_dir}/{name}-{uuid.uuid4().hex}"
            )
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)


def _write_table(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _get_scratch_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return _get_application_dir(
        spark,
        checkpoint_dir
        or get_fallback_dir(files.get_hadoop_tmp_dir(spark), spark.sparkContext.master),
    )


@cache
def _get_application_dir(spark: SparkSession, shared: str) -> str:
    return files.create_temp_dir(spark, shared, "yearbook")
