"""Resolve each requested metric selector to exactly one stored slice of a run."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.documents import evaluate_once
from yearbook.functions.rules import first_matching_rule
from yearbook.functions.slices import is_slice_unspecified
from yearbook.functions.text import is_full_match, required_text
from yearbook.operators.marts.catalog import assign_wide_columns
from yearbook.operators.serving.catalogs import build_indicator_catalog
from yearbook.panel import INDICATOR_KEY, METRIC
from yearbook.plans.bounds import materialize_lookup
from yearbook.plans.joins import lookup
from yearbook.sources.star import Run

_METRIC_KEY_PATTERN = "[0-9]+:[A-Za-z0-9._-]+"

# A slice matches if it has exactly the requested concepts and each member matches by id or label.
_MATCHING_METRICS = """
    filter(candidates, candidate -> size(candidate.members) = concept_count AND forall(
        dimensions, asked -> exists(
            candidate.members,
            stored -> stored.concept = asked.concept AND asked.member IN (stored.id, stored.value, stored.flat)
        )
    )).metric
"""
# The candidates are already sorted by source and code.
_CHOICES = """
    array_distinct(CASE choice_kind
        WHEN 'indicator' THEN transform(fitting, fit -> concat(fit.source_id, ':', fit.indicator_code))
        WHEN 'slice' THEN sort_array(candidates.metric.dimensions_json)
        ELSE array() END)
"""


def build_metric_lookup(run: Run, settings: DataFrame) -> DataFrame:
    """Build a lookup table from each metric key, code, alias and wide column name to its sorted ``candidates``.

    A metric whose slice text isn't a JSON object has null ``members``, so it never matches a request.
    """
    metrics = build_indicator_catalog(run).select(
        *INDICATOR_KEY,
        F.explode("slices").alias("dimensions_json"),
        F.col("alias").alias("known_alias"),
    )
    lookup_keys = F.expr("""
        inline(array_distinct(array(
            struct(true AS is_key, metric_key AS name),
            struct(false AS is_key, indicator_code AS name),
            struct(false AS is_key, known_alias AS name),
            struct(false AS is_key, if(dimension_signature = dimensions_json, wide_column, NULL) AS name)
        )))
    """)
    candidate = F.struct(
        F.struct(*METRIC).alias("metric"),
        F.when(~is_slice_unspecified(), F.col("members")).alias("members"),
    )
    candidates_by_name = (
        assign_wide_columns(metrics, run.indicators, settings)
        .select(lookup_keys, candidate.alias("candidate"))
        .filter("name IS NOT NULL")
        .groupBy("is_key", "name")
        .agg(F.sort_array(F.collect_list("candidate")).alias("candidates"))
    )
    return materialize_lookup(candidates_by_name, "metric-names")


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id``. Duplicates are dropped within each partition before the shuffle."""
    return requests.dropDuplicates(["request_id"])


@cache
def cleaned_metrics() -> Column:
    """Return a request's ``metrics`` with strings trimmed and null fields replaced by empty strings or arrays."""

    def clean_dimension(dimension: Column) -> Column:
        return F.struct(
            *[
                required_text(dimension[field]).alias(field)
                for field in ("concept", "member")
            ]
        )

    return F.transform(
        "metrics",
        lambda metric: F.struct(
            required_text(metric["selector"]).alias("selector"),
            F.coalesce(
                F.transform(metric["dimensions"], clean_dimension), F.array()
            ).alias("dimensions"),
        ),
    )


def resolve_metrics(requests: DataFrame, metric_lookup: DataFrame) -> DataFrame:
    """Return one row per metric of the deduplicated requests, with its stored slice or an error ``status``.

    A sliced indicator always requires its dimensions, even when selected by a slice's own column name.
    ``choices`` lists the available alternatives, and ``choice_kind`` indicates whether they are indicators or slices.
    """
    selector = F.col("selector")
    is_key = is_full_match(selector, _METRIC_KEY_PATTERN)
    requested = (
        requests.select("request_id", F.posexplode(cleaned_metrics()))
        .selectExpr(
            "request_id", "pos + 1 AS metric_no", "col.selector", "col.dimensions"
        )
        .withColumns(
            {
                "is_key": is_key,
                "name": F.when(
                    is_key, F.regexp_replace(selector, "^0+(?=[0-9])", "")
                ).otherwise(selector),
                "concept_count": F.expr("size(array_distinct(dimensions.concept))"),
            }
        )
    )
    joined = evaluate_once(
        lookup(requested, metric_lookup, ["is_key", "name"]),
        fitting=F.expr(_MATCHING_METRICS),
    )
    status = first_matching_rule(
        dimension_required="array_size(fitting) = 0 AND concept_count = 0",
        metric_not_found="coalesce(array_size(fitting), 0) = 0",
        ambiguous_metric="size(array_distinct(arrays_zip(fitting.source_id, fitting.indicator_code))) > 1",
        otherwise="ok",
    )
    resolved = joined.withColumn("status", status).withColumn(
        "metric", F.expr("if(status = 'ok', get(fitting, 0), NULL)")
    )
    choice_kind = first_matching_rule(
        indicator="status = 'ambiguous_metric'", slice="array_size(fitting) = 0"
    )
    return resolved.withColumn("choice_kind", choice_kind).selectExpr(
        "request_id",
        "metric_no",
        "selector",
        "status",
        "metric.*",
        "choice_kind",
        f"{_CHOICES} AS choices",
    )
