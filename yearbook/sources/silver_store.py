"""Silver layer storage: the validated, typed tables of every run that passed the quality gate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.sources import files
from yearbook.sources.layout import WriteLayout
from yearbook.sources.star import ROW_COUNTS, STAR_SCHEMAS, Run, StarTables
from yearbook.sources.versions import VersionStore

RUNS_SCHEMA = """
    run_id STRING, loaded_at TIMESTAMP, countries BIGINT, indicators BIGINT, observations BIGINT,
    missing_values BIGINT, batch STRING
"""


def read_run_folder(spark: SparkSession, run_dir: str) -> StarTables:
    """Read an externally processed run: ``countries.parquet``, ``indicators.parquet`` and ``observations.parquet``."""
    return StarTables(
        *[spark.read.parquet(f"{run_dir}/{name}.parquet") for name in ROW_COUNTS]
    ).conformed()


class SilverStore:
    """Stores Silver runs under a root path. Each batch of runs is committed atomically."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = files.qualify_path(spark, root)
        self._batches = VersionStore(spark, root)

    def batches(self) -> list[str]:
        """List the committed batches, oldest first."""
        return self._batches.committed()

    def runs(self, batches: list[str] | None = None) -> DataFrame:
        """Return one row per stored run, with its row counts and the batch that contains it."""
        return self._batches.read("runs", RUNS_SCHEMA, batches)

    def star(self, batches: list[str] | None = None) -> StarTables:
        """Read the star tables from the given batches, or from all batches by default."""
        batches = self.batches() if batches is None else batches
        return StarTables(
            *[
                self._batches.read(table, schema, batches)
                for table, schema in STAR_SCHEMAS.items()
            ]
        )

    def run(self, run_id: str) -> Run | None:
        """Read a run from only the batch that contains it, or return ``None`` if it isn't stored."""
        run_row = self.runs().filter(F.col("run_id") == run_id).first()
        return self.star([run_row.batch]).run(run_id) if run_row else None

    def append(
        self,
        new_runs: StarTables,
        base_batches: list[str],
        keys: StarTables | None = None,
    ) -> None:
        """Append ``new_runs``, if any, as a batch. Fails if the store has changed since ``base_batches``.

        The runs must not already be in ``base_batches``. ``keys`` optionally supplies the same rows' keys through a
        cheaper query plan, for computing the file layout.
        """
        keys = keys or new_runs
        if not (stats := keys.sizes()).runs:
            return
        with self._batches.draft(base_batches) as batch:
            WriteLayout(keys, stats).write(new_runs, self._batches.path(batch))
            counts_df = (
                self.star([batch]).row_counts().withColumn("batch", F.lit(batch))
            )
            counts_df.write.parquet(self._batches.path(batch, "runs"))
