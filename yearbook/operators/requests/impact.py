"""Identify requests that depend on observations changed by a refresh."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.operators.analytics.revisions import run_revisions
from yearbook.operators.requests.batch import RequestBatch, filter_to_period
from yearbook.panel import SERIES
from yearbook.plans.joins import lookup
from yearbook.sources.star import Run

CHANGE_TYPES = ["added", "removed", "filled", "withdrawn", "revised"]

# Start or end of the year range that a request's result depends on; null if unbounded.
_YEAR_BOUND_TEMPLATE = """
    CASE WHEN tool IN ('timeseries', 'trend', 'correlation') THEN {} WHEN tool IN ('snapshot', 'compare') THEN year END
"""


def compute_revision_impact(batch: RequestBatch, previous_run: Run) -> DataFrame:
    """Summarize changes from ``previous_run`` to the batch's run within each valid request's series and years.

    Only requested series are compared, each once regardless of how many requests share it. A change
    is counted even if it does not alter the request's result.
    """
    requested = batch.asked()
    old_run, new_run = (
        replace(run, facts=run.facts_of(requested)) for run in (previous_run, batch.run)
    )
    points = F.collect_list(
        F.struct("year", "change", F.abs("percent_revision").alias("percent"))
    )
    changes = (
        run_revisions(old_run, new_run).groupBy(*SERIES).agg(points.alias("points"))
    )

    periods = requested.withColumns(
        {
            bound: F.expr(_YEAR_BOUND_TEMPLATE.format(bound))
            for bound in ("start_year", "end_year")
        }
    )
    period_changes = filter_to_period(lookup(periods, changes, SERIES)).withColumn(
        "points", F.expr("coalesce(points, array())")
    )
    return period_changes.groupBy("request_id", "tool").agg(
        F.expr("bool_or(size(points) > 0) AS is_affected"),
        *[
            F.expr(f"sum(size(filter(points, p -> p.change = '{change}'))) AS {change}")
            for change in CHANGE_TYPES
        ],
        F.expr("count_if(size(points) > 0) AS changed_series"),
        F.expr(
            "sort_array(array_distinct(flatten(collect_list(points.year)))) AS changed_years"
        ),
        F.expr("max(array_max(points.percent)) AS max_revision_percent"),
    )
