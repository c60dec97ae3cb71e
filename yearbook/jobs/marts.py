"""Export a run's marts for dashboards and publish exports as Gold tables."""

import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from yearbook.errors import MartError
from yearbook.operators.audits.settings import refuse_malformed
from yearbook.operators.marts.builder import LONG_COLUMNS, WIDE_PREFIX, Marts
from yearbook.operators.marts.catalog import CATALOG_SCHEMA, COLUMN_NAME_PATTERN
from yearbook.operators.marts.selection import MartScope, apply_scope, validate_scope
from yearbook.plans.joins import lookup
from yearbook.plans.parallel import run_concurrently
from yearbook.sources.exports import GoldMartStore, csv_columns, read_csv, write_csv
from yearbook.sources.gold import metric_columns
from yearbook.sources.local import create_local_df
from yearbook.sources.reports import resolve_output_dir, write_json
from yearbook.sources.schemas import columns
from yearbook.sources.tables import Tables
from yearbook.sources.versions import VersionStore

LONG = "mart_long"
WIDE = "mart_wide"
CATALOG = "metric_catalog"
MANIFEST = "manifest"
LABEL_COLUMN = "country_label"
# Spreadsheet row limit, excluding the header. Larger marts are read programmatically, so they can be gzipped.
MAX_PLAIN_ROWS = 2**20 - 1

MANIFEST_SCHEMA = """
    run_id STRING, long_rows BIGINT, wide_rows BIGINT, catalog_rows BIGINT, countries BIGINT, start_year INT,
    end_year INT, source_indicator_pairs BIGINT, wide_metric_columns BIGINT, complete_grid BOOLEAN,
    missing_values BIGINT, value_rows BIGINT, missing_ratio DOUBLE, configured_column_aliases BIGINT,
    configured_country_labels BIGINT, derived_metrics ARRAY<STRING>
"""


def export_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
    countries: Sequence[str] | None = None,
    indicators: Sequence[str] | None = None,
    start_year: int | None = None,
    end_year: int | None = None,
    complete_grid: bool = True,
    refuse_slices: bool = False,
    label_column: str = LABEL_COLUMN,
    compress_long: bool | None = None,
) -> DataFrame:
    """Export the long mart, wide mart and metric catalog as CSV to ``output_dir/exports``; return their manifest.

    Uses the active run unless ``run_id`` specifies another, which does not have to be loaded yet.
    ``indicators`` accepts metric keys, aliases or codes. All validation runs before the first write, and an
    export is committed only after its manifest is written.

    The long mart repeats every label in every row, so it is written as ``.csv.gz`` above `MAX_PLAIN_ROWS` rows.
    Set ``compress_long`` to force compression on or off.
    """
    tables = Tables(spark, data_dir)
    stored_tables = Tables(spark, data_dir, only_stored_columns=True)
    run = stored_tables.active_run() if run_id is None else stored_tables.run(run_id)
    scope = MartScope.from_lists(spark, countries, indicators, start_year, end_year)
    validate_scope(run, scope)
    marts = Marts(
        apply_scope(run, scope), tables["mart_settings"], tables["country_labels"]
    )
    wide_df = _build_validated_wide_mart(marts, complete_grid)
    if refuse_slices:
        marts.refuse_slices()
    if not re.fullmatch(COLUMN_NAME_PATTERN, label_column) or label_column in {
        *wide_df.columns,
        *LONG_COLUMNS,
    } - {LABEL_COLUMN}:
        raise MartError(f"{label_column!r} can't name the column of country labels")
    if compress_long is None:
        compress_long = marts.run.facts.count() > MAX_PLAIN_ROWS

    export_store = VersionStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/exports"
    )
    with export_store.draft() as version:

        def build_export_task(
            frame: DataFrame, name: str, compress: bool = False, **measures: Column
        ) -> Callable[[], dict]:
            renamed_df = frame.withColumnRenamed(LABEL_COLUMN, label_column)
            return partial(
                _write_csv_with_metrics,
                renamed_df,
                export_store.path(version, name),
                compress,
                measures,
            )

        manifest_parts = run_concurrently(
            spark,
            build_export_task(wide_df, WIDE, wide_rows=F.count("*")),
            build_export_task(
                marts.long(),
                LONG,
                compress_long,
                long_rows=F.count("*"),
                value_rows=F.count("value"),
            ),
            build_export_task(marts.catalog(), CATALOG, catalog_rows=F.count("*")),
            partial(_build_manifest_metadata, marts, complete_grid),
        )
        return write_json(
            _build_manifest(spark, manifest_parts), export_store.path(version, MANIFEST)
        )


def publish_gold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the active run's wide mart and catalog, publish them to ``output_dir/gold`` and return non-null cells."""
    output_dir = resolve_output_dir(spark, output_dir)
    tables = Tables(spark, data_dir)
    marts = Marts(
        tables.active_run(), tables["mart_settings"], tables["country_labels"]
    )
    mart_dfs = {WIDE: _build_validated_wide_mart(marts), CATALOG: marts.catalog()}
    export_store = VersionStore(spark, f"{output_dir}/gold_exports")
    with export_store.draft() as version:
        run_concurrently(
            spark,
            *[
                partial(write_csv, df, export_store.path(version, name))
                for name, df in mart_dfs.items()
            ],
        )
    gold_store = GoldMartStore(spark, f"{output_dir}/gold")
    publish_export(export_store.path(version), marts.run.run_id, gold_store)
    return unpivot_gold(gold_store)


def publish_export(export_dir: str, run_id: str, gold_store: GoldMartStore) -> None:
    """Replace the Gold tables with an export's wide mart and catalog."""
    header = csv_columns(gold_store.spark, f"{export_dir}/{WIDE}")
    column_types = WIDE_PREFIX | dict.fromkeys(metric_columns(header), "DOUBLE")
    schemas = {
        WIDE: ", ".join(
            f"`{name}` {column_types.get(name, 'STRING')}" for name in header
        ),
        CATALOG: CATALOG_SCHEMA,
    }
    exported_dfs = {
        name: read_csv(gold_store.spark, f"{export_dir}/{name}", schema)
        for name, schema in schemas.items()
    }
    gold_store.replace(
        **{
            name: df.select(F.lit(run_id).alias("run_id"), "*")
            for name, df in exported_dfs.items()
        }
    )


def read_manifest(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export's single-row manifest."""
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{export_dir}/{MANIFEST}")


def unpivot_gold(
    gold_store: GoldMartStore, label_column: str = LABEL_COLUMN
) -> DataFrame:
    """Unpivot the published wide table to one row per non-null cell. Derived metrics have a null metric key."""
    wide_df = gold_store[WIDE]
    metric_names = metric_columns(wide_df.columns)
    key_columns = ["run_id", "country_code", "year"]
    label_columns = ["country_name", label_column]
    cells_df = wide_df.select(
        *key_columns, *label_columns, F.array(*metric_names).alias("cells")
    ).select("*", F.posexplode("cells"))
    non_null_df = cells_df.filter("col IS NOT NULL").withColumn(
        "column_name", F.get(F.lit(metric_names), "pos")
    )
    metric_keys_df = gold_store[CATALOG].selectExpr(
        "wide_column AS column_name", "metric_key"
    )
    return lookup(non_null_df, metric_keys_df, ["column_name"]).selectExpr(
        *key_columns, "column_name", "metric_key", *label_columns, "col AS value"
    )


def _build_validated_wide_mart(marts: Marts, complete_grid: bool = True) -> DataFrame:
    if marts.run.facts.isEmpty():
        raise MartError(f"run {marts.run.run_id} has no facts to export")
    refuse_malformed(mart_settings=marts.settings, country_labels=marts.labels)
    return marts.wide_with_derived(complete_grid)


def _write_csv_with_metrics(
    frame: DataFrame, path: str, compress: bool, measures: dict[str, Column]
) -> dict:
    """Write CSV and return the metrics observed during the write, avoiding a second scan."""
    observation = Observation()
    observed_df = frame.observe(
        observation, *[measure.alias(name) for name, measure in measures.items()]
    )
    write_csv(observed_df, path, compress)
    return observation.get


def _build_manifest_metadata(marts: Marts, complete_grid: bool) -> dict:
    """Build the manifest fields that describe the export's scope and settings."""
    dfs_to_count = {
        "countries": marts.countries(),
        "source_indicator_pairs": marts.catalog().select("metric_key").distinct(),
        "configured_column_aliases": marts.settings.filter("kind = 'column_alias'"),
        "configured_country_labels": marts.labels,
    }
    return {
        "run_id": marts.run.run_id,
        "start_year": marts.period[0],
        "end_year": marts.period[-1],
        "wide_metric_columns": len(marts.metric_columns),
        "complete_grid": complete_grid,
        "derived_metrics": [metric.name for metric in marts.derived],
        **{name: df.count() for name, df in dfs_to_count.items()},
    }


def _build_manifest(spark: SparkSession, parts: Sequence[dict]) -> DataFrame:
    manifest = {name: value for part in parts for name, value in part.items()}
    manifest["missing_values"] = manifest["long_rows"] - manifest["value_rows"]
    manifest["missing_ratio"] = manifest["missing_values"] / manifest["long_rows"]
    return create_local_df(
        spark, [[manifest[name] for name in columns(MANIFEST_SCHEMA)]], MANIFEST_SCHEMA
    )
