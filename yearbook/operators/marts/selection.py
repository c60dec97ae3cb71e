"""Filter a run by country, year and indicator."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.errors import MartError
from yearbook.functions.rules import first_matching_rule
from yearbook.functions.text import code, metric_key, trimmed
from yearbook.operators.marts.guards import raise_on_violations
from yearbook.panel import INDICATOR_KEY, METRIC
from yearbook.plans.bounds import collect_bounded
from yearbook.sources.local import create_local_df
from yearbook.sources.star import Run

# Columns that a selector is matched against, highest precedence first.
_MATCH_PRECEDENCE = ["metric_key", "alias", "code"]


@dataclass(frozen=True)
class MartScope:
    """Filters that define the subset of a run a mart covers. ``None`` means no filter."""

    countries: DataFrame | None = None
    selectors: DataFrame | None = None
    start_year: int | None = None
    end_year: int | None = None

    @classmethod
    def from_lists(
        cls,
        spark: SparkSession,
        countries: Sequence[str] | None = None,
        selectors: Sequence[str] | None = None,
        start_year: int | None = None,
        end_year: int | None = None,
    ) -> Self:
        """Create a scope from user-supplied country codes and indicator selectors."""
        countries_df = selectors_df = None
        if countries:
            raw_countries = create_local_df(
                spark, [(country,) for country in countries], "country STRING"
            )
            countries_df = raw_countries.select(code("country").alias("country_code"))
        if selectors:
            selectors_df = create_local_df(
                spark, enumerate(selectors, 1), "line_no BIGINT, selector STRING"
            )
        return cls(countries_df, selectors_df, start_year, end_year)


def get_configured_selectors(settings: DataFrame) -> DataFrame:
    """Return the (line_no, selector) rows from the mart settings."""
    return settings.filter("kind = 'selector'").selectExpr(
        "line_no", "content AS selector"
    )


def select_metrics(run: Run, selectors: DataFrame) -> DataFrame:
    """Resolve (line_no, selector) rows to indicators with facts, matching by metric key, then alias, then code.

    Matching is case-sensitive. A selector is ambiguous if its highest-precedence matching tier has multiple indicators.
    """
    indicators = (
        run.inventory(*METRIC, "row_count")
        .groupBy(*METRIC)
        .agg(F.sum("row_count").alias("count"))
        .groupBy(*INDICATOR_KEY)
        .agg(F.count("*").alias("slice_count"), F.sum("count").alias("row_count"))
        .join(run.indicators.select(*INDICATOR_KEY, "alias"), INDICATOR_KEY, "left")
        .withColumns({"metric_key": metric_key(), "code": F.col("indicator_code")})
    )
    candidates = indicators.select(
        F.posexplode(F.array(*_MATCH_PRECEDENCE)).alias("tier", "selector"),
        F.struct("metric_key", "slice_count", "row_count").alias("indicator"),
    )
    best_matches = (
        candidates.filter("selector IS NOT NULL")
        .groupBy("selector")
        .agg(
            F.min("tier").alias("tier"),
            F.min_by("indicator", "tier").alias("indicator"),
            F.array(
                *[
                    F.count_if(F.col("tier") == tier)
                    for tier in range(len(_MATCH_PRECEDENCE))
                ]
            ).alias("tier_sizes"),
        )
    )
    cleaned_selectors = selectors.select(
        "line_no", trimmed("selector").alias("selector")
    ).filter("selector != ''")
    status = first_matching_rule(
        not_found="tier IS NULL", ambiguous="tier_sizes[tier] > 1", otherwise="ok"
    )
    return (
        cleaned_selectors.join(best_matches, "selector", "left")
        .withColumns(
            {"status": status, "indicator": F.when(status == "ok", F.col("indicator"))}
        )
        .select(
            "line_no",
            "selector",
            F.get(F.lit(_MATCH_PRECEDENCE), "tier").alias("matched_by"),
            "status",
            "indicator.*",
        )
    )


def validate_scope(run: Run, scope: MartScope) -> None:
    """Refuse a reversed period, countries without facts in the run, and selectors that don't resolve."""
    if (
        scope.start_year is not None
        and scope.end_year is not None
        and scope.start_year > scope.end_year
    ):
        raise MartError(f"reversed period: {scope.start_year} to {scope.end_year}")
    violations = []
    if scope.selectors is not None:
        unresolved = select_metrics(run, scope.selectors).filter("status != 'ok'")
        violations.append(
            unresolved.selectExpr("concat('selector ', selector, ': ', status)")
        )
    if scope.countries is not None:
        unmatched = scope.countries.join(
            run.inventory("country_code").distinct(), "country_code", "left_anti"
        )
        violations.append(
            unmatched.selectExpr("concat('unknown country: ', country_code)")
        )
    raise_on_violations(*violations)


def apply_scope(run: Run, scope: MartScope) -> Run:
    """Filter the run's facts to the scope. Selected indicators retain all their slices; unknown names match nothing."""
    facts = run.facts
    if scope.start_year is not None:
        facts = facts.filter(F.col("year") >= scope.start_year)
    if scope.end_year is not None:
        facts = facts.filter(F.col("year") <= scope.end_year)
    if scope.selectors is not None:
        resolved = (
            select_metrics(run, scope.selectors)
            .filter("status = 'ok'")
            .select("metric_key")
        )
        metric_keys = sorted(
            {row.metric_key for row in collect_bounded(resolved, "selectors")}
        )
        # The indicator_code filter is redundant, but it enables predicate pushdown.
        indicator_codes = [key.partition(":")[2] for key in metric_keys]
        facts = facts.filter(
            F.col("indicator_code").isin(indicator_codes)
            & metric_key().isin(metric_keys)
        )
    if scope.countries is not None:
        facts = facts.join(scope.countries, "country_code", "left_semi")
    return replace(run, facts=facts)
