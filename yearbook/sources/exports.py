"""CSV exports for dashboards and the Gold tables published from them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from yearbook.plans.parallel import run_concurrently
from yearbook.sources.versions import VersionStore

# RFC 4180 in UTF-8: header row, quotes escaped by doubling, whitespace preserved and nulls as empty fields.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(frame: DataFrame, path: str, compress: bool = False) -> None:
    """Write CSV files with headers to a new directory, as ``.csv.gz`` if ``compress`` is set."""
    frame.write.options(
        **_CSV_OPTIONS, emptyValue="", compression="gzip" if compress else "none"
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files whose header must match the schema. Multiline fields are allowed; malformed rows fail the read."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST")
        .csv(path)
    )


def csv_columns(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of the CSV files in a directory."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path).columns


class GoldMartStore:
    """Versioned store for the wide table and metric catalog, which are replaced together atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._publications = VersionStore(spark, root)

    def replace(self, **tables: DataFrame) -> None:
        """Publish the tables as a new version. Readers see the previous version until all writes complete."""
        with self._publications.draft() as version:
            paths = {name: self._publications.path(version, name) for name in tables}
            run_concurrently(
                self.spark,
                *[
                    partial(tables[name].write.parquet, path)
                    for name, path in paths.items()
                ]
            )

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(
            self._publications.path(self._publications.latest(), name)
        )
