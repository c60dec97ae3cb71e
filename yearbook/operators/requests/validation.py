"""Validate requests against the limits and a run. Invalid requests get a stable error code and are never truncated.

The limits also bound downstream processing: a request covers at most 1,000 series, so it fits in a single task.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.rules import first_matching_rule
from yearbook.functions.text import code, is_country_code
from yearbook.operators.requests.resolution import (
    cleaned_metrics,
    deduplicate_requests,
    resolve_metrics,
)
from yearbook.panel import METRIC
from yearbook.plans.joins import lookup
from yearbook.sources.star import Run

TOOLS = ("timeseries", "snapshot", "trend", "compare", "correlation", "data_quality")
SNAPSHOT_MODES = ("common_year", "latest_available", "year")
CORRELATION_METHODS = ("pearson", "spearman")

# Per-request limits.
MAX_COUNTRIES = 50
MAX_METRICS = 20
MAX_YEARS = 100
MAX_ROWS = 50_000
EARLIEST_YEAR = 1800
LATEST_YEAR = 2200
MIN_OBSERVATIONS = 3

OPTIONS = [
    "start_year",
    "end_year",
    "year",
    "mode",
    "method",
    "min_observations",
    "descending",
]
DEFAULT_OPTIONS = {
    "mode": "common_year",
    "method": "pearson",
    "min_observations": MIN_OBSERVATIONS,
    "descending": True,
}


def validate_requests(
    requests: DataFrame, run: Run, metric_names: DataFrame
) -> DataFrame:
    """Return one row per distinct request with its validation ``status``; ``ok`` requests are ready to process.

    ``countries`` and ``metrics`` are deduplicated and normalized to their stored form, and option defaults are applied.
    ``broken_rule`` and ``missing_countries`` explain ``invalid_request`` and ``country_not_found``,
    and ``choices`` lists the valid alternatives to ``unresolved_selector``.
    """
    requests = deduplicate_requests(requests).withColumn(
        "countries", F.transform("countries", code)
    )
    checked_requests = requests.withColumn("broken_rule", _first_violated_rule())
    # Explode only requests within the limits, so every array collected below is bounded in size.
    well_formed = checked_requests.filter("broken_rule IS NULL")
    requested_countries = well_formed.selectExpr(
        "request_id", "explode(array_distinct(countries)) AS country_code"
    )
    missing_countries = (
        lookup(
            requested_countries,
            run.inventory("country_code").distinct(),
            ["country_code"],
            "left_anti",
        )
        .groupBy("request_id")
        .agg(F.sort_array(F.collect_list("country_code")).alias("missing_countries"))
    )
    resolved_metrics = (
        resolve_metrics(well_formed, metric_names)
        .groupBy("request_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("metric_no", F.struct(*METRIC).alias("metric")))
            ).alias("resolved"),
            F.expr(
                "min(if(status = 'ok', NULL, struct(metric_no, selector, status, choices))) AS unresolved"
            ),
        )
    )
    status = first_matching_rule(
        invalid_request="broken_rule IS NOT NULL",
        country_not_found="missing_countries IS NOT NULL",
        otherwise=F.expr("coalesce(unresolved.status, 'ok')"),
    )
    joined = checked_requests.join(missing_countries, "request_id", "left").join(
        resolved_metrics, "request_id", "left"
    )
    validated = joined.withColumn("status", status).selectExpr(
        "request_id",
        "tool",
        "status",
        "broken_rule",
        "if(status = 'country_not_found', missing_countries, array()) AS missing_countries",
        "if(status = unresolved.status, unresolved.selector, NULL) AS unresolved_selector",
        "if(status = unresolved.status, unresolved.choices, array()) AS choices",
        "sort_array(array_distinct(countries)) AS countries",
        "array_distinct(resolved.metric) AS metrics",
        *OPTIONS,
    )
    return validated.fillna(DEFAULT_OPTIONS)


@cache
def _first_violated_rule() -> Column:
    """Return the first format or limit rule a request violates, or null if there is none. Null options pass."""
    return first_matching_rule(
        unknown_tool=f"tool IS NULL OR tool NOT IN {TOOLS}",
        country_count=f"""
            countries IS NULL OR size(countries) NOT BETWEEN if(tool = 'compare', 2, 1)
                AND if(tool = 'trend', 1, {MAX_COUNTRIES})
        """,
        country_code=~F.forall("countries", is_country_code),
        metric_count=f"""
            metrics IS NULL OR CASE WHEN tool IN ('trend', 'compare') THEN size(metrics) != 1
                                    WHEN tool = 'correlation' THEN size(metrics) != 2
                                    ELSE size(metrics) NOT BETWEEN 1 AND {MAX_METRICS} END
        """,
        blank_metric=F.exists(cleaned_metrics(), _has_blank_part),
        year_range=f"""
            least(start_year, end_year, year) < {EARLIEST_YEAR} OR greatest(start_year, end_year, year) > {LATEST_YEAR}
        """,
        period=f"bigint(end_year) - start_year + 1 NOT BETWEEN 1 AND {MAX_YEARS}",
        unknown_mode=f"mode NOT IN {SNAPSHOT_MODES}",
        year_and_mode="tool = 'snapshot' AND (mode <=> 'year') != (year IS NOT NULL)",
        unknown_method=f"method NOT IN {CORRELATION_METHODS}",
        min_observations=f"min_observations NOT BETWEEN {MIN_OBSERVATIONS} AND {MAX_ROWS}",
    )


def _has_blank_part(metric: Column) -> Column:
    parts = F.concat(
        F.array(metric["selector"]),
        metric["dimensions"]["concept"],
        metric["dimensions"]["member"],
    )
    return F.array_contains(parts, "")
