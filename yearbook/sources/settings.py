"""The four manually maintained settings tables, the drafts used to edit them, and the store of accepted drafts."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.text import required_text, trimmed
from yearbook.plans.parallel import run_concurrently
from yearbook.sources import schemas
from yearbook.sources.versions import VersionStore

# Maps each settings table to the array column that holds its rows in a draft.
DRAFT_ARRAY_COLUMNS = {
    "indicator_registry": "registry_entries",
    "mart_settings": "mart_entries",
    "country_labels": "label_entries",
    "country_groups": "group_entries",
}
FINDINGS_SCHEMA = (
    "draft_id BIGINT, setting STRING, entry STRING, severity STRING, problem STRING"
)
_VALIDATION_RESULTS_SCHEMA = (
    "draft_id BIGINT, saved_at TIMESTAMP, errors BIGINT, warnings BIGINT, batch STRING"
)


def explode_drafts(drafts_df: DataFrame) -> dict[str, DataFrame]:
    """Explode drafts into the four settings tables, keyed by name, each with a leading ``draft_id`` column.

    Mart setting names and contents are trimmed, country codes are trimmed and upper-cased, and ``enabled``
    defaults to true. All other values are left unchanged.
    """

    def explode_entries(table: str) -> DataFrame:
        exploded_df = drafts_df.select(
            "draft_id", F.posexplode(DRAFT_ARRAY_COLUMNS[table])
        )
        return exploded_df.selectExpr(
            "draft_id",
            *(["pos + 1L AS line_no"] if table == "mart_settings" else []),
            "col.*",
        )

    def normalize_country_code(code: Column | str) -> Column:
        return F.upper(trimmed(code))

    normalized_cols = {
        "indicator_registry": {"enabled": F.expr("enabled IS NOT FALSE")},
        "mart_settings": {name: required_text(name) for name in ("name", "content")},
        "country_labels": {"country_code": normalize_country_code("country_code")},
        "country_groups": {
            "countries": F.transform("countries", normalize_country_code)
        },
    }
    return {
        table: explode_entries(table).withColumns(normalized_cols.get(table, {}))
        for table in DRAFT_ARRAY_COLUMNS
    }


class SettingsStore:
    """Stores validated drafts under a root path. The latest draft without errors provides the current settings.

    Each batch of drafts is committed atomically, so readers never see a mix of tables from different drafts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._batches = VersionStore(spark, root)

    def add(self, drafts_df: DataFrame, findings_df: DataFrame) -> None:
        """Record validation findings for new drafts, and store the tables of the drafts without errors."""
        with self._batches.draft() as batch:

            def write_table(df: DataFrame, name: str) -> None:
                df.sortWithinPartitions("draft_id").write.parquet(
                    self._batches.path(batch, name)
                )

            write_table(findings_df, "findings")
            counts = [
                F.count_if(F.col("severity") == severity).alias(f"{severity}s")
                for severity in ("error", "warning")
            ]
            counts_df = (
                self._batches.read("findings", FINDINGS_SCHEMA, [batch])
                .groupBy("draft_id")
                .agg(*counts)
            )
            results_df = drafts_df.join(
                counts_df.hint("merge"), "draft_id", "left"
            ).fillna(0, ["errors", "warnings"])
            tables = explode_drafts(results_df.filter("errors = 0"))
            tables["verdicts"] = results_df.withColumn("batch", F.lit(batch)).select(
                *schemas.columns(_VALIDATION_RESULTS_SCHEMA)
            )
            run_concurrently(
                drafts_df.sparkSession,
                *[partial(write_table, df, name) for name, df in tables.items()],
            )

    def verdicts(self) -> DataFrame:
        """Return one validation result per draft, with its error and warning counts."""
        return self._batches.read("verdicts", _VALIDATION_RESULTS_SCHEMA)

    def findings(self) -> DataFrame:
        """Return the validation findings for both accepted and rejected drafts."""
        return self._batches.read("findings", FINDINGS_SCHEMA)

    def versions(self, table: str) -> DataFrame:
        """Return the rows of a settings table across all accepted drafts."""
        return self._read(table, None)

    def newest_accepted(self) -> DataFrame:
        """Return the validation result of the latest accepted draft, if any."""
        return (
            self.verdicts()
            .filter("errors = 0")
            .orderBy(F.desc("saved_at"), F.desc("draft_id"))
            .limit(1)
        )

    def current(self) -> dict[str, DataFrame]:
        """Return the current draft's four tables keyed by name, or an empty dict if no draft was accepted."""
        if not (
            self._batches.committed() and (latest := self.newest_accepted().first())
        ):
            return {}
        is_current = F.col("draft_id") == latest.draft_id
        return {
            table: self._read(table, [latest.batch]).filter(is_current).drop("draft_id")
            for table in DRAFT_ARRAY_COLUMNS
        }

    def _read(self, table: str, batches: list[str] | None) -> DataFrame:
        return self._batches.read(
            table, f"draft_id BIGINT, {schemas.SCHEMAS_BY_TABLE[table]}", batches
        )
