"""Evaluate the requests in ``data_dir`` against the active run. Each tool processes only its own valid requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from yearbook.operators.requests import (
    impact,
    resolution,
    snapshots,
    statistics,
    timeseries,
)
from yearbook.operators.requests.batch import RequestBatch
from yearbook.operators.requests.validation import validate_requests
from yearbook.panel import METRIC
from yearbook.plans.scratch import materialize
from yearbook.sources.reports import write_report
from yearbook.sources.tables import Tables


def validate_tool_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request against the limits and the active run, returning ``ok`` or a stable error code."""
    tables = Tables(spark, data_dir)
    run = tables.active_run()
    metric_lookup = resolution.build_metric_lookup(run, tables["mart_settings"])
    return validate_requests(tables["tool_requests"], run, metric_lookup).select(
        "request_id", "status", "missing_countries"
    )


def resolve_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested selector and its dimensions to a single metric slice or an error status."""
    return _load_resolved_metrics(spark, data_dir).drop("choice_kind", "choices")


def metric_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the alternative indicators or slices available for each unresolved metric."""
    return (
        _load_resolved_metrics(spark, data_dir).filter("status != 'ok'").drop(*METRIC)
    )


def timeseries_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the requested time series with their provenance.

    Requests that return no rows or exceed the size limit are listed in the ``request_notices`` report.
    """
    batch = _load_batch(spark, data_dir, "timeseries")
    requested_series = materialize(
        batch.asked_series(*timeseries.POINT_DETAILS), "asked-series"
    )
    write_report(
        timeseries.build_size_notices(requested_series), output_dir, "request_notices"
    )
    return timeseries.build_timeseries(requested_series, batch.run)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the populated and missing years within the period for each requested time series."""
    return timeseries.compute_series_coverage(
        _load_batch(spark, data_dir, "timeseries").asked_series()
    )


def data_quality_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each requested series and flag those that are missing entirely."""
    batch = _load_batch(spark, data_dir, "data_quality")
    return timeseries.data_quality(batch.asked_series(), batch.run.period())


def latest_common_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each snapshot request, find the latest year with a value for all its countries and metrics."""
    return snapshots.find_latest_common_year(
        _load_batch(spark, data_dir, "snapshot").asked_series()
    )


def snapshot_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested snapshots for the latest available, latest common or specified year."""
    batch = _load_batch(spark, data_dir, "snapshot")
    return snapshots.build_snapshots(batch.asked_series(), batch.run)


def snapshot_missing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requested country-metric pairs that have no snapshot value."""
    return snapshots.missing_pairs(
        _load_batch(spark, data_dir, "snapshot").asked_series()
    )


def trend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trend for each request's country and metric, with the supporting observations."""
    batch = _load_batch(spark, data_dir, "trend")
    return statistics.compute_trends(batch.asked_series(), batch.run)


def correlation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson or Spearman correlation of two metrics over each request's countries and years."""
    return statistics.compute_correlations(
        _load_batch(spark, data_dir, "correlation").asked_series()
    ).drop("pairs")


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag valid requests that depend on observations changed in the active run, so their results can be refreshed.

    The active run is compared with the previously loaded run. If there is none, no request is affected.
    """
    tables = Tables(spark, data_dir)
    runs = tables.newest_runs(2) or [tables.star().run(None)]
    return impact.compute_revision_impact(
        RequestBatch.prepare(runs[0], tables["tool_requests"], tables["mart_settings"]),
        runs[-1],
    )


def _load_batch(spark: SparkSession, data_dir: str, tool: str) -> RequestBatch:
    tables = Tables(spark, data_dir)
    requests = tables["tool_requests"].filter(F.col("tool") == tool)
    return RequestBatch.prepare(tables.active_run(), requests, tables["mart_settings"])


def _load_resolved_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    metric_lookup = resolution.build_metric_lookup(
        tables.active_run(), tables["mart_settings"]
    )
    requests = resolution.deduplicate_requests(
        tables["tool_requests"].select("request_id", "metrics")
    )
    return resolution.resolve_metrics(requests, metric_lookup)
