"""Impute missing values in the study panel and evaluate the estimates on held-out values.

Each series is modelled as a level, a slope, a random walk and noise. The variance components are
fitted per indicator from its empirical variogram (squared differences by lag in years), and missing
values are imputed with the best linear estimate under that model (ordinary kriging). An entirely
missing series is filled with the level predicted from the country's other indicators.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.rules import first_matching_rule
from yearbook.operators.models.profiles import select_study_facts
from yearbook.operators.models.vectors import Moments, array_sql
from yearbook.operators.registry import RegistryEntry
from yearbook.plans.bounds import collect_bounded
from yearbook.plans.parallel import run_concurrently
from yearbook.plans.scratch import materialize
from yearbook.plans.tasks import (
    ColumnBatch,
    flatten_struct_lists,
    map_batches,
    to_matrix,
)

# One in this many values is held out from the model. The split is deterministic across runs.
HOLDOUT_ONE_IN = 10

_LAGS = range(1, 11)
_MAX_MATRIX_CELLS = 2_000_000
# Keeps the correlation matrix of indicator levels invertible when few countries have every indicator.
_RIDGE_PENALTY = 0.1


class ImputationModel(NamedTuple):
    """Per-indicator parameters: covariance between years, and the mean, standard deviation and correlations of series levels."""

    period: range
    covariances: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray
    correlation: np.ndarray


def impute_panel(
    facts: DataFrame, study: Sequence[RegistryEntry], period: range
) -> DataFrame:
    """Return an ``estimate`` per country, indicator and year, for countries and indicators with training data."""
    alias = F.get(F.lit([entry.alias for entry in study]), "position")
    is_holdout = (
        F.col("year") + F.length(alias) + F.expr("ascii(right(country_code, 1))")
    ) % HOLDOUT_ONE_IN == 0
    levels_sql = array_sql(
        f"avg(if(position = {i} AND NOT is_hidden, value, NULL))"
        for i in range(len(study))
    )
    countries = (
        select_study_facts(facts, study)
        .withColumn("is_hidden", is_holdout)
        .groupBy("country_code")
        .agg(
            F.expr("collect_list(struct(position, year, value, is_hidden)) AS cells"),
            F.expr(levels_sql).alias("levels"),
        )
    )
    countries = materialize(
        countries.where("array_max(levels) IS NOT NULL"), "study-panel"
    )
    schema = "country_code STRING, position INT, year INT, is_visible BOOLEAN, actual DOUBLE, estimate DOUBLE"
    imputed = map_batches(
        countries, _impute_batches, schema, _fit_model(countries, len(study), period)
    )
    kind = first_matching_rule(
        observed="is_visible", hidden="actual IS NOT NULL", otherwise="missing"
    )
    return imputed.select(
        "country_code",
        alias.alias("alias"),
        "year",
        kind.alias("kind"),
        "actual",
        "estimate",
    )


def build_imputation_report(panel: DataFrame) -> DataFrame:
    """Return one row with the holdout RMSE of the model and a series-mean baseline, in indicator standard deviations."""
    observed_sql = "if(kind = 'observed', actual, NULL)"
    with_baseline = panel.selectExpr(
        "*",
        f"avg({observed_sql}) OVER (PARTITION BY country_code, alias) AS series_mean",
    )
    holdout_filter = "FILTER (WHERE kind = 'hidden' AND series_mean IS NOT NULL)"
    indicator_stats = with_baseline.groupBy("alias").agg(
        F.expr(
            f"if(min({observed_sql}) < max({observed_sql}), var_pop({observed_sql}), NULL) AS variance"
        ),
        F.expr(f"count(*) {holdout_filter} AS tested"),
        F.expr(f"sum(pow(estimate - actual, 2)) {holdout_filter} AS squares"),
        F.expr(
            f"sum(pow(series_mean - actual, 2)) {holdout_filter} AS baseline_squares"
        ),
    )
    return indicator_stats.where("variance > 0").selectExpr(
        "coalesce(sum(tested), 0) AS hidden_values",
        "sqrt(try_divide(sum(squares / variance), sum(tested))) AS scaled_error",
        "sqrt(try_divide(sum(baseline_squares / variance), sum(tested))) AS baseline_scaled_error",
    )


def _fit_model(countries: DataFrame, size: int, period: range) -> ImputationModel:
    partial_sums = map_batches(
        countries,
        _compute_variogram,
        "position INT, lag INT, pairs BIGINT, squares DOUBLE",
        size,
        period,
    )
    lag_totals = partial_sums.groupBy("position", "lag").agg(
        F.sum("pairs").alias("pairs"), F.sum("squares").alias("squares")
    )
    rows, moments = run_concurrently(
        countries.sparkSession,
        lambda: collect_bounded(lag_totals.where("pairs > 0"), "lags"),
        lambda: Moments.of(countries, "levels", size),
    )
    variograms = [
        sorted(row[1:] for row in rows if row.position == i) for i in range(size)
    ]
    covariances = [_fit_covariance(variogram, len(period)) for variogram in variograms]
    raw_correlation = np.nan_to_num(moments.covariance) * np.outer(
        moments.unit_scale, moments.unit_scale
    )
    eigenvalues, eigenvectors = np.linalg.eigh(raw_correlation)
    correlation = (eigenvectors * eigenvalues.clip(0)) @ eigenvectors.T
    return ImputationModel(
        period,
        np.array(covariances),
        moments.mean,
        np.nan_to_num(moments.deviation),
        correlation,
    )


def _fit_covariance(
    variogram: list[tuple[int, int, float]], num_years: int
) -> np.ndarray:
    """Fit non-negative noise, random walk and slope components to (lag, pair count, sum of squared differences)."""
    components = np.ones(3)
    if any(sum_squares > 0 for _, _, sum_squares in variogram):
        lag, pair_counts, sum_squares = np.array(variogram, float).T
        weight = np.sqrt(pair_counts) / lag
        design_matrix = (
            np.column_stack([np.full_like(lag, 2), lag, lag**2]) * weight[:, None]
        )
        for _ in range(len(components)):
            components = np.linalg.lstsq(
                design_matrix * (components > 0), sum_squares / pair_counts * weight
            )[0].clip(0)
    noise, random_walk, slope = components / components.sum() + 1e-6
    year = np.arange(num_years)
    return (
        noise * np.eye(num_years)
        + random_walk * np.minimum.outer(year, year)
        + slope * np.outer(year, year)
    )


def _to_panel_arrays(
    batch: pa.RecordBatch, size: int, period: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return (country, indicator, year) arrays of all values and of non-holdout values, with NaN where missing."""
    country_idx, cells = flatten_struct_lists(batch["cells"])
    actual, observed = np.full((2, len(batch), size, len(period)), np.nan)
    indices = country_idx, cells["position"], cells["year"] - period.start
    actual[indices], observed[indices] = cells["value"], np.where(
        cells["is_hidden"], np.nan, cells["value"]
    )
    return actual, observed


def _compute_variogram(
    batches: Iterator[pa.RecordBatch], size: int, period: range
) -> Iterator[ColumnBatch]:
    """Sum squared differences by indicator and lag, scaling each series by its range so that none dominates."""
    for batch in batches:
        observed = _to_panel_arrays(batch, size, period)[1]
        value_ranges = np.fmax.reduce(observed, axis=2, keepdims=True) - np.fmin.reduce(
            observed, axis=2, keepdims=True
        )
        scaled = observed / np.where(value_ranges > 0, value_ranges, np.nan)
        for lag in _LAGS:
            squared_diffs = (scaled[:, :, lag:] - scaled[:, :, :-lag]) ** 2
            yield {
                "position": np.arange(size, dtype=np.int32),
                "lag": np.full(size, lag, np.int32),
                "pairs": np.count_nonzero(~np.isnan(squared_diffs), axis=(0, 2)),
                "squares": np.nansum(squared_diffs, axis=(0, 2)),
            }


def _impute_batches(
    batches: Iterator[pa.RecordBatch], model: ImputationModel
) -> Iterator[ColumnBatch]:
    for batch in batches:
        chunk_size = max(1, _MAX_MATRIX_CELLS // len(model.period) ** 2)
        for start in range(0, len(batch), chunk_size):
            chunk = batch.slice(start, chunk_size)
            actual, observed = _to_panel_arrays(chunk, len(model.mean), model.period)
            levels = _impute_levels(to_matrix(chunk["levels"]), model)
            country_idx, year_idx = np.divmod(
                np.arange(len(chunk) * len(model.period), dtype=np.int32),
                len(model.period),
            )
            for position in np.flatnonzero(~np.isnan(model.mean)):
                estimates = _krige(
                    observed[:, position],
                    levels[:, [position]],
                    model.covariances[position],
                )
                yield {
                    "country_code": chunk["country_code"].take(country_idx),
                    "position": np.full_like(year_idx, position),
                    "year": year_idx + model.period.start,
                    "is_visible": ~np.isnan(observed[:, position].ravel()),
                    "actual": pa.array(actual[:, position].ravel(), from_pandas=True),
                    "estimate": estimates.ravel(),
                }


def _impute_levels(levels: np.ndarray, model: ImputationModel) -> np.ndarray:
    """Return each country's indicator means, predicting missing ones from its other indicators."""
    is_observed = ~np.isnan(levels)
    z_scores = np.where(
        is_observed,
        (levels - model.mean) / np.where(model.deviation > 0, model.deviation, np.inf),
        0,
    )
    weights = _solve_masked_systems(
        model.correlation + _RIDGE_PENALTY * np.eye(len(model.mean)),
        is_observed,
        z_scores[:, :, None],
    )[:, :, 0]
    return np.where(
        is_observed, levels, model.mean + weights @ model.correlation * model.deviation
    )


def _krige(
    series: np.ndarray, levels: np.ndarray, covariance: np.ndarray
) -> np.ndarray:
    """Fill each row's NaNs with the best linear unbiased estimate. An all-NaN row falls back to its level."""
    is_observed = ~np.isnan(series)
    solutions = _solve_masked_systems(
        covariance,
        is_observed,
        np.stack([np.where(is_observed, series - levels, 0), is_observed], axis=2),
    )
    residual_solution = solutions[:, :, 0]
    ones_solution = solutions[:, :, 1]
    offset = (
        residual_solution.sum(axis=1, keepdims=True)
        / np.where(is_observed.any(axis=1), ones_solution.sum(axis=1), 1)[:, None]
    )
    return np.where(
        is_observed,
        series,
        levels + offset + (residual_solution - offset * ones_solution) @ covariance,
    )


def _solve_masked_systems(
    matrix: np.ndarray, mask: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve one linear system per row of ``mask``, restricted to its true entries. Others are zero if zero in ``rhs``."""
    return np.linalg.solve(
        np.where(mask[:, :, None] & mask[:, None, :], matrix, np.eye(len(matrix))), rhs
    )
