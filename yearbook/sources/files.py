"""Hadoop FileSystem helpers for operations Spark has no API for. They work on any file system Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, path = _get_fs_and_path(spark, directory)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(path))
        if fs.exists(path)
        else []
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def get_hadoop_tmp_dir(spark: SparkSession) -> str:
    """Return ``hadoop.tmp.dir``, qualified against the default file system."""
    return qualify_path(spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir"))


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by `DataFrame.inputFiles`."""
    fs, path = _get_fs_and_path(spark, spark._jvm.java.net.URI(uri))
    return fs.getFileStatus(path).getLen()


def create_empty_file(spark: SparkSession, file_path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, path = _get_fs_and_path(spark, file_path)
    fs.create(path, False).close()


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    temp_dir = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(spark, temp_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return temp_dir


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a new, uniquely named directory and delete it when the block exits."""
    temp_dir = create_temp_dir(spark, parent, prefix)
    try:
        yield temp_dir
    finally:
        remove_temp_dir(spark, temp_dir)


def remove_temp_dir(spark: SparkSession, temp_dir: str) -> None:
    """Recursively delete a temporary directory created by this application."""
    fs, path = _get_fs_and_path(spark, temp_dir)
    fs.delete(path, True)


def _get_fs_and_path(spark: SparkSession, location):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
