"""Job output directories and the JSON reports that accompany job results."""

import logging

from pyspark.sql import DataFrame, SparkSession

from yearbook.plans.scratch import scratch_path
from yearbook.sources.versions import VersionStore

logger = logging.getLogger(__name__)

# Keep null fields, and write timestamps in UTC with microsecond precision.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` or, for a dry run (``None``), a new scratch directory deleted on application exit."""
    return (
        scratch_path(spark, "output")
        if output_dir is None
        else str(output_dir).rstrip("/")
    )


def write_json(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines to a new directory and return the rows read back from it."""
    df.write.options(**JSON_OPTIONS).json(path)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_report(df: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Commit ``df`` as the next version of the JSON report ``name`` and return the rows read back from it."""
    spark = df.sparkSession
    store = VersionStore(spark, f"{resolve_output_dir(spark, output_dir)}/{name}")
    with store.draft() as version:
        written_df = write_json(df, store.path(version))
    logger.info("wrote %s to %s", name, store.path(version))
    return written_df
