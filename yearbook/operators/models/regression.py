"""Ordinary least squares (OLS) regression of the log target on the features, and nowcasts based on it."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.operators.models.profiles import select_study_facts
from yearbook.operators.models.vectors import (
    Moments,
    array_sql,
    double_sql,
    projection_sql,
)
from yearbook.operators.registry import RegistryEntry
from yearbook.panel import COUNTRY_YEAR
from yearbook.plans.scratch import materialize
from yearbook.sources.local import create_local_df

MIN_CASES = 20
HELD_OUT_YEARS = 3

_TERM_SCHEMA = "term STRING, coefficient DOUBLE, standard_error DOUBLE, sample_size BIGINT, r_squared DOUBLE"
# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-12
# Weight of a country's residual relative to the following year's residual.
_RESIDUAL_DECAY = 0.6
# Clamping log values to this magnitude keeps exp() positive and finite.
_MAX_LOGARITHM = 700


@dataclass(frozen=True)
class LeastSquaresFit:
    """An OLS fit of ``entries[0]`` on the remaining entries, computed from their central moments."""

    moments: Moments
    slopes: np.ndarray
    inverse_covariance: np.ndarray
    has_full_rank: bool

    @classmethod
    def fit(cls, cases: DataFrame, size: int) -> Self:
        """Fit the model in one pass. Collinear features share their slope, which is sufficient for prediction."""
        moments = Moments.of(cases.filter("entries[0] IS NOT NULL"), "entries", size)
        covariance = np.nan_to_num(moments.covariance)
        scaling = np.outer(moments.unit_scale[1:], moments.unit_scale[1:])
        eigenvalues, eigenvectors = np.linalg.eigh(covariance[1:, 1:] * scaling)
        nonzero = eigenvalues > _COLLINEARITY_TOLERANCE
        inverse = (
            (eigenvectors[:, nonzero] / eigenvalues[nonzero])
            @ eigenvectors[:, nonzero].T
            * scaling
        )
        return cls(moments, inverse @ covariance[1:, 0], inverse, bool(nonzero.all()))

    def prediction(self) -> str:
        """Return Spark SQL for a row's fitted value. The expression does not read the target."""
        return f"{double_sql(self.moments.mean[0])} + {projection_sql('entries', self.moments.mean, [0, *self.slopes])}"


def build_complete_cases(facts: DataFrame, study: Sequence[RegistryEntry]) -> DataFrame:
    """Return country-years with all features, with the ``actual`` target and ``entries`` (log target, then features)."""
    values = array_sql(
        f"max(if(position = {index}, value, NULL))" for index in range(len(study))
    )
    features = [f"measured[{index}]" for index in range(1, len(study))]
    cases = (
        select_study_facts(facts, study)
        .groupBy(*COUNTRY_YEAR)
        .agg(F.expr(values).alias("measured"))
    )
    complete = cases.filter(
        " AND ".join(["true", *[f"{feature} IS NOT NULL" for feature in features]])
    )
    entries = array_sql(["ln(measured[0])", *features])
    return complete.selectExpr(
        *COUNTRY_YEAR, "measured[0] AS actual", f"{entries} AS entries"
    )


def fit_target_regression(
    facts: DataFrame, study: Sequence[RegistryEntry]
) -> DataFrame:
    """Return each term's coefficient and classical standard error, or nulls if the model cannot be estimated."""
    fit = LeastSquaresFit.fit(build_complete_cases(facts, study), len(study))
    moments = fit.moments
    terms = ["(intercept)", *[entry.alias for entry in study[1:]]]
    if (
        moments.count < max(MIN_CASES, len(terms) + 1)
        or not moments.varies[0]
        or not fit.has_full_rank
    ):
        null_rows = [(term, None, None, moments.count, None) for term in terms]
        return create_local_df(facts.sparkSession, null_rows, _TERM_SCHEMA)

    total_variance = moments.covariance[0, 0]
    feature_means = moments.mean[1:]
    residual_variance = max(total_variance - fit.slopes @ moments.covariance[1:, 0], 0)
    coefficients = [moments.mean[0] - fit.slopes @ feature_means, *fit.slopes]
    variance_factors = np.array(
        [
            1 + feature_means @ fit.inverse_covariance @ feature_means,
            *np.diag(fit.inverse_covariance),
        ]
    )
    std_errors = np.sqrt(
        variance_factors * residual_variance / (moments.count - len(terms))
    )
    rows = [
        (*term, moments.count, 1 - residual_variance / total_variance)
        for term in zip(terms, coefficients, std_errors)
    ]
    return create_local_df(facts.sparkSession, rows, _TERM_SCHEMA)


def nowcast_target(
    facts: DataFrame, study: Sequence[RegistryEntry], last_year: int
) -> DataFrame:
    """Predict the target in the held-out years up to ``last_year``, with the pooled fit as ``baseline``.

    A country's residuals tend to persist across years, so the prediction adds its recent residuals,
    scaled by a persistence factor estimated in a backtest on the final training years.
    """
    cutoff = last_year - HELD_OUT_YEARS
    cases = materialize(build_complete_cases(facts, study), "cases")
    fit = LeastSquaresFit.fit(cases.filter(f"year <= {cutoff}"), len(study))
    fitted = cases.selectExpr(
        *COUNTRY_YEAR,
        "actual",
        f"{fit.prediction() if fit.moments.count >= MIN_CASES else 'double(NULL)'} AS fitted",
        f"if(year <= {cutoff}, entries[0] - fitted, NULL) AS residual",
    )
    backtest_residual = f"if(year > {cutoff - HELD_OUT_YEARS}, residual, NULL)"
    country_residuals = fitted.groupBy("country_code").agg(
        F.expr(f"{_weighted_residual_sql(cutoff)} AS recent"),
        F.expr(f"{_weighted_residual_sql(cutoff - HELD_OUT_YEARS)} AS earlier"),
        F.expr(f"sum({backtest_residual}) AS backtest_sum"),
        F.expr(f"count({backtest_residual}) AS backtest_count"),
    )
    persistence = country_residuals.selectExpr(
        "least(greatest(try_divide(sum(earlier * backtest_sum), sum(earlier * earlier * backtest_count)), 0), 1)"
    ).scalar()
    held_out = fitted.filter(f"year > {cutoff}").join(country_residuals, "country_code")
    corrected = held_out.withColumn(
        "corrected", F.col("fitted") + persistence * F.coalesce("recent", F.lit(0.0))
    )
    return corrected.selectExpr(
        *COUNTRY_YEAR,
        "actual",
        f"{_clamped_exp_sql('corrected')} AS predicted",
        f"{_clamped_exp_sql('fitted')} AS baseline",
    )


def build_nowcast_report(predictions: DataFrame) -> DataFrame:
    """Return one row with the held-out log-scale RMSE of the predictions and the baseline."""
    return predictions.filter("actual > 0 AND predicted IS NOT NULL").selectExpr(
        "count(*) AS held_out_rows",
        "sqrt(avg(pow(ln(predicted) - ln(actual), 2))) AS log_error",
        "sqrt(avg(pow(ln(baseline) - ln(actual), 2))) AS baseline_log_error",
    )


def _weighted_residual_sql(cutoff: int) -> str:
    """Return a Spark SQL aggregate for the exponentially weighted mean residual up to ``cutoff``."""
    weight = f"if(year <= {cutoff} AND residual IS NOT NULL, pow({_RESIDUAL_DECAY}, {cutoff} - year), NULL)"
    return f"sum({weight} * residual) / sum({weight})"


def _clamped_exp_sql(column: str) -> str:
    return f"if({column} IS NULL, NULL, exp(least(greatest({column}, -{_MAX_LOGARITHM}), {_MAX_LOGARITHM})))"
