"""Country feature vectors built from the standardized latest values of the study's target and features."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.operators.models.vectors import (
    Moments,
    array_sql,
    double_sql,
    projection_sql,
)
from yearbook.operators.registry import RegistryEntry
from yearbook.plans.scratch import materialize
from yearbook.sources.local import create_local_df

# Loadings below this magnitude are rounding error and are ignored when choosing a component's sign.
_LOADING_TOLERANCE = 1e-9


def select_study_facts(facts: DataFrame, study: Sequence[RegistryEntry]) -> DataFrame:
    """Select the study's non-null (country_code, year, value) rows with each indicator's ``position`` (0 for the target)."""
    predicates = [entry.picks_fact() for entry in study]
    position = F.coalesce(
        *[F.when(predicate, i) for i, predicate in enumerate(predicates)]
    )
    study_facts = facts.filter(reduce(operator.or_, predicates)).filter(
        "value IS NOT NULL"
    )
    return study_facts.select(
        "country_code", "year", "value", position.alias("position")
    )


@dataclass(frozen=True)
class Profiles:
    """One row per country. Array columns follow the order of ``aliases``, with nulls where there is no valid value."""

    aliases: list[str]
    countries: DataFrame

    @classmethod
    def of(cls, facts: DataFrame, study: Sequence[RegistryEntry]) -> Self:
        """Standardize each country's latest valid values into a ``point`` vector, log-transforming the target first."""
        positions = range(len(study))
        latest = (
            select_study_facts(facts, study)
            .filter("position > 0 OR value > 0")
            .groupBy("country_code")
            .agg(
                F.expr(
                    array_sql(f"max(if(position = {i}, year, NULL))" for i in positions)
                ).alias("years"),
                F.expr(
                    array_sql(
                        f"max_by(value, if(position = {i}, year, NULL))"
                        for i in positions
                    )
                ).alias("latest"),
            )
        )
        transformed_sql = array_sql(
            "ln(latest[0])" if i == 0 else f"latest[{i}]" for i in positions
        )
        latest = materialize(
            latest.withColumn("measured", F.expr(transformed_sql)), "latest-values"
        )
        moments = Moments.of(latest, "measured", len(study), only_variances=True)
        # Adding zero normalizes the -0.0 that a constant indicator can produce to 0.0.
        z_scores = (
            f"(measured[{i}] - {double_sql(moments.mean[i])}) * {double_sql(moments.unit_scale[i])} + 0D"
            for i in positions
        )
        countries = latest.selectExpr(
            "country_code",
            "years",
            "latest",
            f"{array_sql(z_scores)} AS point",
            f"{' AND '.join(f'measured[{i}] IS NOT NULL' for i in positions)} AS is_complete",
        )
        return cls([entry.alias for entry in study], countries)

    def long(self) -> DataFrame:
        """Return the profiles in long format: one row per country and study indicator with a valid value."""
        exploded = self.countries.select(
            "*", F.posexplode(F.lit(self.aliases)).alias("position", "alias")
        )
        return exploded.filter("latest[position] IS NOT NULL").selectExpr(
            "country_code",
            "alias",
            "years[position] AS observation_year",
            "latest[position] AS value",
            "point[position] AS z_score",
            "is_complete",
        )

    def complete(self) -> DataFrame:
        """Return (country_code, point) for the countries that have every study indicator."""
        return self.countries.filter("is_complete").select("country_code", "point")


def compute_development_index(profiles: Profiles) -> tuple[DataFrame, DataFrame]:
    """Score the complete profiles on their first principal component. Return the scores and the loadings.

    The sign is chosen so that the first non-zero loading, normally the target's, is positive.
    """
    points = profiles.complete()
    moments = Moments.of(points, "point", len(profiles.aliases))
    loadings, explained_variance_ratio = [], 0.0
    if moments.varies.any():
        eigenvalues, eigenvectors = np.linalg.eigh(moments.covariance)
        component = eigenvectors[:, -1]
        explained_variance_ratio = eigenvalues[-1] / eigenvalues.clip(0).sum()
        loadings = (
            component * np.sign(component[np.abs(component) > _LOADING_TOLERANCE][0])
        ).tolist()
    scores = points.filter(F.lit(bool(loadings))).selectExpr(
        "country_code",
        f"{projection_sql('point', moments.mean, loadings)} AS index_value",
        f"{double_sql(explained_variance_ratio)} AS explained_share",
    )
    return scores, create_local_df(
        points.sparkSession,
        zip(profiles.aliases, loadings),
        "alias STRING, loading DOUBLE",
    )
