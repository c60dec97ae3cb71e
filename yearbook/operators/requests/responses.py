"""Build one JSON response per request, with supporting data, provenance and warnings, or a stable error code.

Every response has the envelope ``{request_id, tool, status, run_id, ...}``. An error response adds
``error``; a successful one adds ``warnings``, the requested ``countries``, the resolved ``metrics``
and the tool's ``data``. The request limits bound the size of every array in a response.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.documents import append_member, to_json_with_nulls
from yearbook.functions.rules import all_matching_rules, first_matching_rule
from yearbook.functions.statistics import distances_from_centre
from yearbook.operators.analytics.trends import TREND_COLUMNS
from yearbook.operators.requests import snapshots, statistics, timeseries
from yearbook.operators.requests.batch import (
    SERIES_ORDER,
    RequestBatch,
    filter_to_period,
)
from yearbook.operators.requests.validation import MAX_ROWS, TOOLS
from yearbook.operators.serving.views import (
    INDICATOR_LABELS,
    QUALITY_COLUMNS,
    with_country_labels,
    with_indicator_labels,
)
from yearbook.panel import METRIC
from yearbook.plans.joins import union_all
from yearbook.plans.scratch import materialize, materialize_all
from yearbook.sources.star import Run

ERROR_MESSAGES = {
    "invalid_request": "The request is malformed or exceeds a limit.",
    "no_active_run": "No run has been loaded.",
    "country_not_found": "The active run has no facts for a requested country.",
    "metric_not_found": "The active run has no such metric or slice.",
    "dimension_required": "The indicator is stored in slices; name one of the choices.",
    "ambiguous_metric": "The selector fits several indicators; name one of the choices.",
    "result_limit_exceeded": "The result has too many rows; ask for less.",
    "same_metric": "A correlation needs two different metrics.",
    "no_data": "A requested series has no facts in the period.",
}


def build_responses(batch: RequestBatch, max_rows: int = MAX_ROWS) -> DataFrame:
    """Return one row per request with its ``response`` as a JSON string. The facts are read once for all tools."""
    run = batch.run
    requested_series = materialize(
        with_country_labels(batch.asked_series(), run), "asked-series"
    )
    by_tool = {tool: requested_series.filter(F.col("tool") == tool) for tool in TOOLS}
    tool_results = materialize_all(
        timeseries=_build_timeseries_response(by_tool["timeseries"], max_rows),
        snapshots=_build_snapshot_response(by_tool["snapshot"]),
        trends=_build_trend_response(by_tool["trend"], run),
        comparisons=_build_comparison_response(by_tool["compare"]),
        correlations=_build_correlation_response(by_tool["correlation"]),
        quality=_build_data_quality_response(by_tool["data_quality"], run.period()),
    )
    status = first_matching_rule(
        no_active_run=run.id_column().isNull() & (F.col("status") != "invalid_request"),
        otherwise=F.coalesce("fault", "status"),
    )
    request_results = (
        batch.requests.drop("metrics")
        .join(union_all(*tool_results.values()), "request_id", "left")
        .join(_build_provenance(batch), "request_id", "left")
        .withColumn("status", status)
    )
    envelope = ["request_id", "tool", "status", run.id_column()]
    success = append_member(
        to_json_with_nulls(*envelope, "warnings", "countries", "metrics"),
        "data",
        "data",
    )
    response = F.when(F.col("status") == "ok", success).otherwise(
        to_json_with_nulls(*envelope, _error_struct())
    )
    return request_results.select(response.alias("response"))


def _build_provenance(batch: RequestBatch) -> DataFrame:
    """Return each valid request's ``metrics`` in request order, with their source, slice, names and units."""
    metrics = batch.requests.filter("status = 'ok'").select(
        "request_id", F.posexplode("metrics")
    )
    labelled = with_indicator_labels(
        metrics.selectExpr("request_id", "pos + 1 AS metric_no", "col.*"), batch.run
    )
    return labelled.groupBy("request_id").agg(
        _collect_sorted_list("metric_no", *METRIC, *INDICATOR_LABELS).alias("metrics")
    )


def _build_timeseries_response(requested_series: DataFrame, max_rows: int) -> DataFrame:
    coverage = timeseries.with_coverage(filter_to_period(requested_series))
    series_columns = [
        "country_name",
        "expected_years",
        "coverage_ratio",
        "missing_years",
        "points",
    ]
    requests = coverage.groupBy("request_id", "start_year", "end_year").agg(
        _collect_sorted_list(*SERIES_ORDER, *series_columns).alias("series"),
        F.sum("row_count").alias("row_count"),
    )
    warnings = all_matching_rules(
        no_data="row_count = 0",
        incomplete_series="array_min(series.coverage_ratio) < 1",
    )
    error_code = first_matching_rule(result_limit_exceeded=f"row_count > {max_rows}")
    return _format_response(
        requests,
        ["start_year", "end_year", "row_count", "series"],
        warnings,
        error_code,
    )


def _build_snapshot_response(requested_series: DataFrame) -> DataFrame:
    requests = (
        snapshots.select_snapshot_points(requested_series)
        .groupBy("request_id", "mode")
        .agg(
            F.expr(
                "if(mode = 'latest_available', NULL, max(observation_year)) AS comparison_year"
            ),
            _collect_sorted_list(
                *SERIES_ORDER,
                "country_name",
                "observation_year",
                "value",
                where="is_found",
            ).alias("points"),
            _collect_sorted_list(*SERIES_ORDER, where="value IS NULL").alias(
                "missing_pairs"
            ),
        )
    )
    warnings = all_matching_rules(
        no_common_year="mode = 'common_year' AND comparison_year IS NULL",
        missing_pairs="size(missing_pairs) > 0",
    )
    return _format_response(
        requests, ["mode", "comparison_year", "points", "missing_pairs"], warnings
    )


def _build_trend_response(requested_series: DataFrame, run: Run) -> DataFrame:
    evidence = F.expr(
        "zip_with(evidence_years, evidence_values, (y, v) -> struct(y AS year, v AS value))"
    )
    data_columns = [name for name in TREND_COLUMNS if name != "warnings"]
    trends = statistics.compute_trends(requested_series, run).withColumn(
        "evidence", evidence
    )
    return _format_response(
        trends,
        [*data_columns, "evidence"],
        F.col("warnings"),
        F.expr("nullif(status, 'ok')"),
    )


def _build_comparison_response(requested_series: DataFrame) -> DataFrame:
    entry_columns = [
        "rank",
        "country_code",
        "country_name",
        "value",
        *distances_from_centre(),
    ]
    requests = (
        snapshots.compare_countries(requested_series)
        .groupBy("request_id", "year", "descending", "mean", "median")
        .agg(
            _collect_sorted_list(*entry_columns, where="value IS NOT NULL").alias(
                "entries"
            ),
            _collect_sorted_list("country_code", where="value IS NULL")[
                "country_code"
            ].alias("missing_countries"),
        )
    )
    warnings = all_matching_rules(
        no_common_year="year IS NULL",
        missing_countries="size(missing_countries) > 0",
        zero_median="median = 0",
    )
    return _format_response(
        requests,
        ["year", "descending", "mean", "median", "entries", "missing_countries"],
        warnings,
    )


def _build_correlation_response(requested_series: DataFrame) -> DataFrame:
    data_columns = [
        "method",
        "coefficient",
        "sample_size",
        "dropped_pairs",
        "countries_used",
        "years_used",
        "pairs",
    ]
    undefined_reasons = all_matching_rules(
        too_few="status = 'too_few'", zero_variance="status = 'zero_variance'"
    )
    error_code = F.expr("if(status IN ('same_metric', 'no_data'), status, NULL)")
    return _format_response(
        statistics.compute_correlations(requested_series),
        data_columns,
        F.concat("warnings", undefined_reasons),
        error_code,
    )


def _build_data_quality_response(
    requested_series: DataFrame, period: range
) -> DataFrame:
    requests = (
        timeseries.data_quality(requested_series, period)
        .groupBy("request_id", "incomplete_series")
        .agg(
            _collect_sorted_list(
                *SERIES_ORDER, *QUALITY_COLUMNS, where="is_present"
            ).alias("entries"),
            _collect_sorted_list(*SERIES_ORDER, where="NOT is_present").alias(
                "absent_series"
            ),
        )
    )
    warnings = all_matching_rules(
        absent_series="size(absent_series) > 0",
        incomplete_series="incomplete_series > 0",
    )
    return _format_response(requests, ["entries", "absent_series"], warnings)


def _format_response(
    requests: DataFrame,
    data_columns: list[str],
    warnings: Column,
    error_code: Column | None = None,
) -> DataFrame:
    """Project results onto the schema shared by all tools. A non-null ``error_code`` produces an error response."""
    return requests.select(
        "request_id",
        to_json_with_nulls(*data_columns).alias("data"),
        warnings.alias("warnings"),
        F.lit(error_code).cast("string").alias("fault"),
    )


def _error_struct() -> Column:
    messages = F.map_from_arrays(
        F.lit(list(ERROR_MESSAGES)), F.lit(list(ERROR_MESSAGES.values()))
    )
    return F.struct(
        F.col("status").alias("code"),
        F.element_at(messages, F.col("status")).alias("message"),
        F.struct(
            "broken_rule", "missing_countries", "unresolved_selector", "choices"
        ).alias("details"),
    ).alias("error")


def _collect_sorted_list(*columns: str, where: str = "true") -> Column:
    """Aggregate ``columns`` from the rows matching ``where`` into a sorted array of structs."""
    return F.expr(
        f"sort_array(collect_list(if({where}, struct({', '.join(columns)}), NULL)))"
    )
