"""Readers for the input tables in a data directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from yearbook.sources import files, schemas
from yearbook.sources.local import create_local_df
from yearbook.sources.settings import DRAFT_ARRAY_COLUMNS, SettingsStore
from yearbook.sources.silver_store import SilverStore
from yearbook.sources.star import Run, StarTables, get_active_run_id, newest_runs
from yearbook.sources.warehouse import Warehouse

# Settings tables that are read as empty when missing from the data directory.
OPTIONAL_TABLES = (
    "mart_settings",
    "country_labels",
    "country_groups",
    "settings_drafts",
)


class Tables:
    """A data directory that stores each table as ``<name>.parquet``, either a single file or a directory of files.

    If the directory also contains a ``warehouse`` written by this library, the ledger and the star tables
    are read from there. Likewise, the current draft in its ``settings`` overrides the four settings tables.

    Spark reads a declared column as null if it is missing from the files. Jobs that must reject such a table
    set ``only_stored_columns``, at the cost of reading one Parquet footer.
    """

    def __init__(
        self, spark: SparkSession, root: str, only_stored_columns: bool = False
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._only_stored_columns = only_stored_columns

    def __contains__(self, name: str) -> bool:
        return f"{name}.parquet" in files.names(self.spark, self.root)

    def __getitem__(self, name: str) -> DataFrame:
        if name in DRAFT_ARRAY_COLUMNS and self._published_settings:
            return self._published_settings[name]
        if name in OPTIONAL_TABLES and name not in self:
            return create_local_df(self.spark, [], schemas.SCHEMAS_BY_TABLE[name])
        path = f"{self.root}/{name}.parquet"
        df = self.spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(path)
        if self._only_stored_columns:
            stored_cols = self.spark.read.parquet(path).columns
            return df.selectExpr(
                *[column for column in df.columns if column in stored_cols]
            )
        return df

    def listing(self, name: str) -> DataFrame:
        """Return one row per file in the table. Selecting the ``_metadata`` column doesn't open any files."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        return reader.load(f"{self.root}/{name}.parquet")

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read the table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.schema(schemas.SCHEMAS_BY_TABLE[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The default maxFileAge would skip files more than a week older than the newest one.
        # A plain path must be a directory, whereas a glob pattern can also match a single file.
        return reader.option("maxFileAge", "36500d").parquet(
            f"{self.root}/{{{name}.parquet}}"
        )

    def ledger(self) -> DataFrame:
        """Return the run ledger, with one row per registered run."""
        return self._warehouse.ledger() if self._warehouse else self["etl_run"]

    def star(self) -> StarTables:
        """Return the country, indicator and fact tables for all runs."""
        if self._warehouse:
            return self._warehouse.star()
        return StarTables(
            self["dim_country"], self["dim_indicator"], self["fact_observation"]
        )

    def run(self, run_id: str) -> Run:
        """Read a run from the directory's ``silver`` store, falling back to the star tables."""
        return SilverStore(self.spark, f"{self.root}/silver").run(
            run_id
        ) or self.star().run(run_id)

    def active_run(self) -> Run:
        """Return the latest loaded run, resolved eagerly so that all downstream steps see the same snapshot."""
        return (
            self._warehouse.active_run()
            if self._warehouse
            else self.star().run(get_active_run_id(self.ledger()))
        )

    def newest_runs(self, limit: int) -> list[Run]:
        """Return up to ``limit`` of the latest loaded runs, starting with the active run."""
        if self._warehouse:
            return [
                self._warehouse.open_run(entry)
                for entry in self._warehouse.newest_entries(limit)
            ]
        return [
            self.star().run(entry.run_id)
            for entry in newest_runs(self.ledger(), limit).collect()
        ]

    @cached_property
    def _published_settings(self) -> dict[str, DataFrame]:
        return SettingsStore(self.spark, f"{self.root}/settings").current()

    @cached_property
    def _warehouse(self) -> Warehouse | None:
        warehouse = Warehouse(self.spark, f"{self.root}/warehouse")
        return warehouse if warehouse.exists() else None
