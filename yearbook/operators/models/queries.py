"""Model queries over the active run of the warehouse in ``data_dir``.

Fitted parameters and holdout metrics are written as JSON reports under ``output_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from yearbook.operators.models import (
    classification,
    clusters,
    forecasting,
    imputation,
    neighbours,
    profiles,
    regression,
)
from yearbook.operators.registry import RegistryEntry, get_study_indicators
from yearbook.plans.scratch import materialize
from yearbook.sources.reports import write_report
from yearbook.sources.star import Run
from yearbook.sources.tables import Tables


def country_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's standardized latest target and feature values."""
    return _load_profiles(spark, data_dir).long()


def similar_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five nearest peers by development profile."""
    return neighbours.find_similar_countries(_load_profiles(spark, data_dir))


def development_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score countries on the first principal component of their profiles. Reports ``index_loadings``."""
    scores, loadings = profiles.compute_development_index(
        _load_profiles(spark, data_dir)
    )
    write_report(loadings, output_dir, "index_loadings")
    return scores


def country_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster countries into four comparison groups by profile. Reports ``cluster_centres``."""
    assignments, centroids = clusters.cluster_countries(_load_profiles(spark, data_dir))
    write_report(centroids, output_dir, "cluster_centres")
    return assignments


def classify_income_level(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each country's income level from its profile, holding out its own label. Reports ``income_accuracy``."""
    run, study = _load_study(spark, data_dir)
    predictions = classification.classify_income_level(
        profiles.Profiles.of(run.facts, study), run.countries
    )
    predictions = materialize(predictions, "income-levels")
    write_report(
        classification.build_accuracy_report(predictions), output_dir, "income_accuracy"
    )
    return predictions


def target_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the target on the enabled features across all country-years."""
    run, study = _load_study(spark, data_dir)
    return regression.fit_target_regression(run.facts, study)


def target_nowcast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the target for the three most recent years, holding out its actual values. Reports ``nowcast_error``."""
    run, study = _load_study(spark, data_dir)
    predictions = materialize(
        regression.nowcast_target(run.facts, study, run.period().stop - 1), "nowcast"
    )
    write_report(
        regression.build_nowcast_report(predictions), output_dir, "nowcast_error"
    )
    return predictions.drop("baseline")


def forecast_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the run's last three years of every series from the preceding years. Reports ``forecast_error``."""
    run = Tables(spark, data_dir).active_run()
    forecasts = forecasting.forecast_series(
        run.facts, run.period().stop - 1 - forecasting.HORIZON
    )
    write_report(
        forecasting.build_backtest_report(forecasts), output_dir, "forecast_error"
    )
    return forecasts.drop("method", "last_value", "deviation")


def impute_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values in the study panel and flag the imputed rows. Reports ``imputation_error``."""
    run, study = _load_study(spark, data_dir)
    panel = materialize(
        imputation.impute_panel(run.facts, study, run.period()), "imputed-panel"
    )
    write_report(
        imputation.build_imputation_report(panel), output_dir, "imputation_error"
    )
    return panel


def _load_study(spark: SparkSession, data_dir: str) -> tuple[Run, list[RegistryEntry]]:
    tables = Tables(spark, data_dir)
    return tables.active_run(), get_study_indicators(tables["indicator_registry"])


def _load_profiles(spark: SparkSession, data_dir: str) -> profiles.Profiles:
    run, study = _load_study(spark, data_dir)
    return profiles.Profiles.of(run.facts, study)
