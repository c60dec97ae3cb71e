"""Read ingest runs from the landing zone and pass their scopes, pages and the registry to the operators."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.operators.ingest import catalogs, observations, scope
from yearbook.operators.ingest.pages import (
    CATALOG_ENDPOINTS,
    DATA_ENDPOINTS,
    best_large_pages,
    best_pages,
    page_records,
)
from yearbook.plans.joins import lookup
from yearbook.plans.parallel import spread
from yearbook.plans.scratch import materialize_all
from yearbook.sources import schemas
from yearbook.sources.tables import Tables


@dataclass(frozen=True)
class LandingZone:
    """The requested runs with their resolved selectors, and their pages deduplicated to one fetch each.

    The small catalog pages are kept separate from the observation pages, since many steps read them.
    """

    scopes: DataFrame
    selectors: DataFrame
    catalog_pages: DataFrame
    data_pages: DataFrame
    registry: DataFrame
    with_labels: bool = True

    @classmethod
    def of(cls, scopes: DataFrame, pages: DataFrame, registry: DataFrame) -> Self:
        """Build a landing zone from its raw tables."""
        scopes = scope.clean_scopes(scopes)
        return cls(
            scopes=scopes,
            selectors=scope.resolve_indicator_selectors(scopes, registry),
            catalog_pages=best_pages(
                pages.filter(F.col("endpoint").isin(CATALOG_ENDPOINTS))
            ),
            data_pages=best_large_pages(
                pages.filter(F.col("endpoint").isin(DATA_ENDPOINTS))
            ),
            registry=registry,
        )

    @classmethod
    def read(cls, tables: Tables, *endpoints: str) -> Self:
        """Read the landing zone from a data directory, optionally filtering pages to the given endpoints."""
        pages = tables["api_pages"]
        pages = pages.filter(F.col("endpoint").isin(*endpoints)) if endpoints else pages
        return cls.of(tables["ingest_scopes"], pages, tables["indicator_registry"])

    def for_values(self) -> Self:
        """Return a copy for jobs that need observation keys and values, but not labels or raw text.

        Call this before `materialized`, since Spark can't prune columns when writing a scratch table.
        """
        return replace(
            self,
            data_pages=self.data_pages.drop("record_count", "exact_texts"),
            with_labels=False,
        )

    def materialized(self, with_data: bool = False) -> Self:
        """Return a copy with selectors, catalog pages and optionally data pages materialized for reuse."""
        to_materialize = {
            "selectors": self.selectors,
            "catalog_pages": self.catalog_pages,
        }
        if with_data:
            to_materialize["data_pages"] = self.data_pages
        return replace(self, **materialize_all(**to_materialize))

    def records(self, endpoint: str) -> DataFrame:
        """Return the records of one catalog endpoint."""
        return page_records(self.catalog_pages.filter(F.col("endpoint") == endpoint))

    def selected(self) -> DataFrame:
        """Return one row per run and selected indicator."""
        return self.selectors.filter("status = 'ok'").select(
            *observations.RUN_INDICATOR
        )

    def concepts(self) -> DataFrame:
        """Return the dimensions of every source that a run looked up."""
        return catalogs.source_concepts(
            self.catalog_pages.filter("endpoint = 'concepts'")
        )

    def slices(self) -> DataFrame:
        """Return the members of each extra dimension that a run ingests, or the reason they can't be resolved."""
        members = catalogs.list_member_entries(self.records("variables"))
        return scope.plan_dimension_slices(
            self.scopes, self.selected(), self.concepts(), members
        )

    def unavailable(self) -> DataFrame:
        """Return the items in each run's scope that the provider doesn't offer."""
        return scope.unavailable_scope(
            self.scopes, self.selected(), page_records(self.catalog_pages)
        )

    def countries(self) -> DataFrame:
        """Return Silver countries for the requested runs, keeping aggregates only where a run allows them."""
        rows = self._of_requested_runs(
            catalogs.normalize_countries(self.records("countries"))
        )
        return rows.filter("NOT (is_aggregate AND exclude_aggregates)").select(
            *schemas.columns(schemas.DIM_COUNTRY)
        )

    def indicators(self) -> DataFrame:
        """Return Silver indicators for the requested runs."""
        rows = self._of_requested_runs(
            catalogs.normalize_indicators(self.records("indicators"))
        )
        return catalogs.apply_registry(rows, self.registry).select(
            *schemas.columns(schemas.DIM_INDICATOR)
        )

    def observations(self) -> DataFrame:
        """Return typed observations for all runs, requested or not."""
        pages = self.data_pages.select(
            "page_id", "run_id", "endpoint", "source_id", "records"
        )
        return observations.normalize_observations(
            page_records(spread(pages)), self.with_labels
        )

    def _of_requested_runs(self, df: DataFrame) -> DataFrame:
        runs = self.scopes.selectExpr(
            "run_id", "started_at AS loaded_at", "exclude_aggregates"
        )
        return lookup(df, runs, ["run_id"], "inner")
