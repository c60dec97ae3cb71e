"""Two-way (country and year) fixed effects on an unbalanced panel, fitted by direct least squares.

After demeaning by country, the year effects solve a system with one normal equation per year. Its
coefficients are sums over countries, so they are aggregated in parallel and only that small system is
solved in a single task. No iteration is needed, however unbalanced the panel is.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.statistics import MIN_STUDY_PAIRS, pearson
from yearbook.functions.years import collect_years, year_count
from yearbook.panel import FIRST_YEAR, METRIC, OBSERVATION, SERIES
from yearbook.plans.bounds import materialize_lookup
from yearbook.plans.joins import lookup
from yearbook.plans.scratch import materialize
from yearbook.plans.tasks import (
    ColumnBatch,
    flatten_struct_lists,
    map_batches,
    map_groups,
)

# Residual variance below this fraction of a column's variance is treated as floating-point error.
_NEGLIGIBLE_SHARE = 1e-9


def two_way_effects(facts: DataFrame) -> DataFrame:
    """Fit country and year fixed effects per metric and return each observation's fitted value and residual."""
    residuals = with_residuals(facts.filter("value IS NOT NULL"), ["value"])
    return residuals.selectExpr(
        *OBSERVATION,
        "value",
        "value - value_residual AS fitted",
        "value_residual AS residual",
    )


def within_correlation(pairs: DataFrame, min_distinct_count: int = 3) -> DataFrame:
    """Compute each metric's correlation with the target before and after removing country and year effects."""
    value_columns = ["target_value", "value"]
    has_variance = " AND ".join(
        f"min({name}) < max({name}) AND var_pop({name}_residual) > {_NEGLIGIBLE_SHARE} * var_pop({name})"
        for name in value_columns
    )
    correlations = (
        with_residuals(pairs, value_columns)
        .groupBy(*METRIC)
        .agg(
            F.count("*").alias("sample_size"),
            F.expr("count_if(point_no = 0) AS country_count"),
            collect_years().alias("year_count"),
            pearson(*value_columns).alias("pooled_coefficient"),
            F.when(
                F.expr(has_variance),
                pearson(*[f"{name}_residual" for name in value_columns]),
            ).alias("within_coefficient"),
        )
        .withColumn("year_count", year_count("year_count"))
    )
    return correlations.filter(
        f"sample_size >= {MIN_STUDY_PAIRS} AND least(country_count, year_count) >= {min_distinct_count}"
    )


def with_residuals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fit fixed effects per metric and return the observations with a ``<column>_residual`` for each column.

    ``columns`` must not contain nulls. ``point_no`` is the zero-based row index within a series.
    """
    grouped = df.groupBy(*SERIES).agg(
        F.collect_list(F.struct("year", *columns)).alias("points")
    )
    series = materialize(
        grouped.withColumn("metric", F.to_json(F.struct(*METRIC))), "series"
    )
    terms = map_batches(
        series.select("metric", "points"),
        _equation_terms,
        "metric STRING, year INT, term INT, amount DOUBLE",
        columns,
    )
    equations = terms.groupBy("metric", "year", "term").agg(
        F.sum("amount").alias("amount")
    )
    effects = map_groups(
        equations,
        ["metric"],
        _solve_year_effects,
        "metric STRING, effects ARRAY<ARRAY<DOUBLE>>",
        len(columns),
    )

    def subtract_year_effect(point: str, column_index: int) -> str:
        return f"({point}.{columns[column_index]} - effects[{column_index}][{point}.year - {FIRST_YEAR}])"

    country_effects = [
        f"aggregate(points, 0D, (total, p) -> total + {subtract_year_effect('p', i)}) / size(points) AS own_{i}"
        for i in range(len(columns))
    ]
    return (
        lookup(series, materialize_lookup(effects, "year-effects"), ["metric"], "inner")
        .selectExpr("*", *country_effects)
        .selectExpr("*", "posexplode(points) AS (point_no, point)")
        .selectExpr(
            *SERIES,
            "point_no",
            "point.*",
            *[
                f"{subtract_year_effect('point', i)} - own_{i} AS {name}_residual"
                for i, name in enumerate(columns)
            ],
        )
    )


def _equation_terms(
    batches: Iterator[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[ColumnBatch]:
    """Yield partial sums of the normal equation terms for each batch and metric.

    ``term`` is either a later year, where ``amount`` is its co-occurrence weight with ``year``, or a
    value column index, where ``amount`` is the year's sum of deviations from the country means.
    """
    for batch in batches:
        metrics = batch["metric"].dictionary_encode()
        metric_indices = metrics.indices.to_numpy()
        for metric_index, metric in enumerate(metrics.dictionary):
            country_indices, points = flatten_struct_lists(
                batch["points"].filter(metric_indices == metric_index)
            )
            years, year_indices = np.unique(points["year"], return_inverse=True)
            counts = np.bincount(country_indices)
            incidence = np.zeros((len(counts), len(years)))
            incidence[country_indices, year_indices] = 1
            deviations = [
                points[name]
                - (np.bincount(country_indices, points[name]) / counts)[country_indices]
                for name in columns
            ]
            cooccurrence = np.triu((incidence.T / counts) @ incidence, 1)
            amounts = np.column_stack(
                [
                    *[np.bincount(year_indices, deviation) for deviation in deviations],
                    cooccurrence,
                ]
            )
            terms = np.concatenate([np.arange(len(columns), dtype=years.dtype), years])
            row_indices, term_indices = np.nonzero(
                (amounts != 0) | (terms < len(columns))
            )
            yield {
                "metric": pa.repeat(metric, len(row_indices)),
                "year": years[row_indices],
                "term": terms[term_indices],
                "amount": amounts[row_indices, term_indices],
            }


def _solve_year_effects(equations: pa.Table, column_count: int) -> ColumnBatch:
    """Solve for one metric's year effects, returning a list per value column that starts at `FIRST_YEAR`."""
    year, term, amount = (
        equations[name].to_numpy() for name in ("year", "term", "amount")
    )
    year = year - FIRST_YEAR
    is_edge = term >= column_count
    num_years = year.max() + 1
    adjacency = np.zeros((num_years, num_years))
    rhs = np.zeros((num_years, column_count))
    adjacency[year[is_edge], term[is_edge] - FIRST_YEAR] = amount[is_edge]
    rhs[year[~is_edge], term[~is_edge]] = amount[~is_edge]
    adjacency += adjacency.T

    # Effects are identified only up to a constant per connected component, so fix each one's first year at zero.
    reachable = (adjacency > 0) | np.eye(num_years, dtype=bool)
    for _ in range(int(num_years).bit_length()):
        reachable = reachable @ reachable
    is_free = reachable.argmax(axis=1) < np.arange(num_years)
    effects = np.zeros_like(rhs)
    effects[is_free] = np.linalg.solve(
        (np.diag(adjacency.sum(axis=1)) - adjacency)[np.ix_(is_free, is_free)],
        rhs[is_free],
    )
    return {"metric": equations["metric"][:1], "effects": [effects.T.tolist()]}
