"""End-to-end jobs that process batches of analytical requests and catalog searches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.operators.audits.settings import refuse_malformed
from yearbook.operators.requests.batch import RequestBatch
from yearbook.operators.requests.responses import build_responses
from yearbook.operators.serving.catalogs import (
    build_country_catalog,
    build_indicator_catalog,
)
from yearbook.operators.serving.responses import respond_to_searches
from yearbook.sources import schemas
from yearbook.sources.reports import resolve_output_dir, write_report
from yearbook.sources.tables import Tables
from yearbook.sources.versions import VersionStore

_RESPONSE_HEADER_SCHEMA = "request_id BIGINT, tool STRING, status STRING, run_id STRING, warnings ARRAY<STRING>"


def answer_tool_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    requests_json: str | None = None,
) -> DataFrame:
    """Write one JSON response per distinct request to ``output_dir/responses`` and return the written responses.

    Requests are read from ``data_dir``, unless ``requests_json`` points to JSON Lines with the same schema.
    All responses use the same run. An invalid request gets an error response without affecting the others.
    """
    tables = Tables(spark, data_dir)
    refuse_malformed(mart_settings=tables["mart_settings"])
    requests_df = (
        tables["tool_requests"]
        if requests_json is None
        else _read_requests(spark, requests_json)
    )
    batch = RequestBatch.prepare(
        tables.active_run(), requests_df, tables["mart_settings"]
    )
    response_store = VersionStore(
        spark, f"{resolve_output_dir(spark, output_dir)}/responses"
    )
    with response_store.draft() as version:
        build_responses(batch).write.text(response_store.path(version))
    responses_df = spark.read.text(response_store.path(version)).withColumn(
        "head", F.from_json("value", _RESPONSE_HEADER_SCHEMA)
    )
    return responses_df.selectExpr("head.*", "value AS response")


def answer_searches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON response per saved search to ``output_dir/search_responses`` and return the written responses.

    All responses use the same run. An invalid search gets an error response without affecting the others.
    """
    tables = Tables(spark, data_dir)
    refuse_malformed(country_labels=tables["country_labels"])
    run = tables.active_run()
    catalogs = build_country_catalog(
        run, tables["country_labels"]
    ), build_indicator_catalog(run)
    return write_report(
        respond_to_searches(tables["saved_searches"], *catalogs),
        output_dir,
        "search_responses",
    )


def _read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read requests, nulling ``tool`` on corrupt records so they are rejected. Rows with no ID share one response."""
    reader = spark.read.schema(f"{schemas.TOOL_REQUESTS}, misfit STRING").option(
        "columnNameOfCorruptRecord", "misfit"
    )
    tool = F.expr("if(misfit IS NULL AND request_id IS NOT NULL, tool, NULL)")
    return reader.json(path).withColumn("tool", tool).drop("misfit")
