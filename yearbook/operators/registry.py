"""The curated indicator registry and predicates for filtering facts by its entries."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.errors import ConfigurationError
from yearbook.panel import DEFAULT_SOURCE_ID, EMPTY_DIMENSIONS_JSON
from yearbook.plans.bounds import collect_bounded

# An indicator's role in the study: dependent variable, explanatory variable or context only.
ROLES = ("target", "feature", "context")


@dataclass(frozen=True)
class RegistryEntry:
    """One registered indicator."""

    alias: str
    source_id: int
    indicator_code: str
    role: str

    def picks_fact(self) -> Column:
        """Return a filter for facts of the indicator's unsliced metric. Uses literals to allow predicate pushdown."""
        return (
            (F.col("source_id") == self.source_id)
            & (F.col("indicator_code") == self.indicator_code)
            & (F.col("dimensions_json") == EMPTY_DIMENSIONS_JSON)
        )


def normalize_registry(registry: DataFrame) -> DataFrame:
    """Normalize the registry to the standard join keys, ``source_id`` and ``indicator_code``."""
    renamed = registry.withColumnRenamed("code", "indicator_code")
    return renamed.withColumn(
        "source_id", F.coalesce("source_id", F.lit(DEFAULT_SOURCE_ID))
    )


def collect_entries(
    registry: DataFrame, condition: Column | str
) -> list[RegistryEntry]:
    """Collect the registry entries matching ``condition``, sorted by alias."""
    filtered = (
        normalize_registry(registry)
        .filter(condition)
        .select("alias", "source_id", "indicator_code", "role")
    )
    return [
        RegistryEntry(*row)
        for row in sorted(collect_bounded(filtered, "registry entries"))
    ]


def get_study_indicators(registry: DataFrame) -> list[RegistryEntry]:
    """Return the enabled target, followed by the enabled features sorted by alias."""
    study = collect_entries(registry, "enabled AND role IN ('target', 'feature')")
    targets = [entry for entry in study if entry.role == "target"]
    if len(targets) != 1:
        raise ConfigurationError(
            f"the registry must enable exactly one target, not {len(targets)}"
        )
    return targets + [entry for entry in study if entry.role == "feature"]
