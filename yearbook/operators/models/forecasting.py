"""Forecast each series with the simple method that backtests best for its metric.

All methods are computed from a few aggregates of a series' history. They are validated on the years
just before the cutoff, so no data from the forecast period leaks into method selection.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.numbers import finite_or_null
from yearbook.operators.models.vectors import array_sql
from yearbook.panel import METRIC, SERIES
from yearbook.plans.bounds import materialize_lookup
from yearbook.plans.joins import lookup
from yearbook.plans.scratch import materialize

HORIZON = 3
MIN_HISTORY = 8

# Each method is a Spark SQL expression over the history aggregates and the forecast `year`. The first is the baseline.
METHODS = {
    "last_value": "last_value",
    "damped_drift": "last_value + slope * (year - last_year) / 2",
    "drift": "last_value + slope * (year - last_year)",
    "recent_level": "recent_value",
    "damped_recent_trend": "recent_value + slope * (year - recent_year) / 2",
    "recent_trend": "recent_value + slope * (year - recent_year)",
    "trend_line": "mean_value + slope * (year - mean_year)",
    "mean": "mean_value",
}
BASELINE_METHOD = next(iter(METHODS))

# Annual decay factor for the exponentially weighted recent level.
_RECENCY_DECAY = 0.6
# A method replaces the baseline only if it outperforms it by this many standard errors, over at least this many series.
_UNCERTAINTY_PENALTY = 1.0
_MIN_SERIES = 3


def forecast_series(facts: DataFrame, cutoff: int) -> DataFrame:
    """Forecast the years after ``cutoff`` for every series with enough history up to it.

    Besides ``forecast`` and ``actual``, each row includes the selected ``method`` and the history's
    ``last_value`` and standard ``deviation``, which are used to evaluate the forecast.
    """
    validation_cutoff = cutoff - HORIZON
    series = facts.filter("value IS NOT NULL").groupBy(*SERIES)
    summaries = series.agg(
        _aggregate_history(cutoff).alias("final"),
        _aggregate_history(validation_cutoff).alias("trial"),
    )
    summaries = materialize(
        summaries.filter(f"final.history_count >= {MIN_HISTORY}"), "histories"
    )
    best_methods = materialize_lookup(
        _select_best_methods(summaries.select(*METRIC, "trial.*"), validation_cutoff),
        "forecast-methods",
    )

    forecast_inputs = (
        lookup(summaries.select(*SERIES, "final.*"), best_methods, METRIC)
        .fillna({"method": BASELINE_METHOD})
        .selectExpr("*", "posexplode(actuals) AS (step, actual)")
        .withColumn("year", F.col("step") + cutoff + 1)
    )
    method_forecast = F.expr(
        f"CASE method {' '.join(f'WHEN {name!r} THEN {method_sql}' for name, method_sql in METHODS.items())} END"
    )
    forecast = F.coalesce(
        F.when(F.col("deviation").isNotNull(), finite_or_null(method_forecast)),
        "last_value",
    )
    return forecast_inputs.select(
        *SERIES,
        "year",
        "history_count",
        "actual",
        forecast.alias("forecast"),
        "method",
        "last_value",
        "deviation",
    )


def build_backtest_report(forecasts: DataFrame) -> DataFrame:
    """Return one row with the forecast and baseline MAE, scaled by each history's standard deviation."""
    return forecasts.filter("actual IS NOT NULL AND deviation > 0").selectExpr(
        "count(*) AS scored_rows",
        "avg(abs(forecast - actual) / deviation) AS scaled_error",
        "avg(abs(last_value - actual) / deviation) AS baseline_scaled_error",
    )


def _aggregate_history(cutoff: int) -> Column:
    """Aggregate a series into a struct of its statistics up to ``cutoff`` and its ``actuals`` after it.

    The ``deviation`` of a constant history is null.
    """
    year, value = (f"if(year <= {cutoff}, {name}, NULL)" for name in ("year", "value"))
    weight = f"pow({_RECENCY_DECAY}D, {cutoff} - {year})"
    return F.expr(f"""
        struct(
            int(count({value})) AS history_count,
            if(min({value}) < max({value}), stddev_pop({value}), NULL) AS deviation,
            max({year}) AS last_year,
            max_by(value, {year}) AS last_value,
            sum({weight} * year) / sum({weight}) AS recent_year,
            sum({weight} * value) / sum({weight}) AS recent_value,
            avg({year}) AS mean_year,
            avg({value}) AS mean_value,
            regr_slope({value}, year) AS slope,
            {array_sql(f"max(if(year = {cutoff + step}, value, NULL))" for step in range(1, HORIZON + 1))} AS actuals
        )
    """)


def _select_best_methods(histories: DataFrame, cutoff: int) -> DataFrame:
    """Select each metric's ``method`` by the lower confidence bound of its gain over the baseline after ``cutoff``."""

    def build_gain_sql(method_sql: str) -> str:
        """Build SQL for a series' mean scaled gain, clipped so that one value in the wrong unit cannot dominate its metric."""
        years = array_sql(str(cutoff + step) for step in range(1, HORIZON + 1))
        gains = f"zip_with({years}, actuals, (year, actual) -> abs(last_value - actual) - abs({method_sql} - actual))"
        total_gain = (
            f"aggregate({gains}, 0D, (total, gain) -> total + coalesce(gain, 0))"
        )
        return f"least(greatest({total_gain} / {HORIZON} / deviation, -3), 3)"

    eligible = histories.filter(
        f"deviation > 0 AND history_count >= {MIN_HISTORY - HORIZON}"
    )
    gains = eligible.selectExpr(
        *METRIC,
        *[
            f"{build_gain_sql(method_sql)} AS {name}_gain"
            for name, method_sql in METHODS.items()
        ],
    )
    lower_bounds = {
        name: f"avg({name}_gain) - {_UNCERTAINTY_PENALTY} * stddev({name}_gain) / sqrt(count(*))"
        for name in METHODS
    }
    candidates = array_sql(
        f"struct({lower_bounds[name]}, {-i}, {name!r} AS name)"
        for i, name in enumerate(METHODS)
    )
    best_methods = gains.groupBy(*METRIC).agg(
        F.count("*").alias("trials"), F.expr(f"array_max({candidates}).name AS method")
    )
    return best_methods.filter(F.col("trials") >= _MIN_SERIES).drop("trials")
