"""Batch substring search over the catalogs. Matching is case-insensitive and literal, with no wildcards.

An n-gram index avoids a cross join of searches and entries. Each entry is indexed by all its substrings
of up to three characters and each search by its leading n-gram. An equi-join finds the candidates,
and the full query is then checked against their searchable columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.text import non_blank_items, required_text
from yearbook.panel import INDICATOR_KEY

DEFAULT_RESULTS = 20
MAX_RESULTS = 100

_NGRAM_LENGTH = 3
_COUNTRY_COLUMNS = (
    "country_code",
    "country_name",
    "region_name",
    "income_level_name",
    "country_label",
)
_INDICATOR_COLUMNS = (
    *INDICATOR_KEY,
    "alias",
    "indicator_name",
    "indicator_name_ru",
    "category",
    "unit",
    "slices",
)


def search_countries(
    catalog: DataFrame,
    searches: DataFrame,
    output_columns: Sequence[str] = _COUNTRY_COLUMNS,
) -> DataFrame:
    """Search countries by code, name or translated label, optionally filtered by region and income level.

    Results are ranked by exact code, exact name, name prefix, then all other matches. A blank
    query lists the countries by name.
    """
    country_searches = _prepare_searches(searches, "countries").withColumns(
        {name: F.lower(required_text(name)) for name in ("region", "income_level")}
    )
    matches = _matches(
        catalog, ["country_code", "country_name", "country_label"], country_searches
    ).filter(
        "region IN ('', lower(region_name)) AND income_level IN ('', lower(income_level_name))"
    )
    tier = F.expr("""
        CASE WHEN query = '' THEN 3
             WHEN lower(country_code) = query THEN 0
             WHEN lower(country_name) = query THEN 1
             WHEN startswith(lower(country_name), query) THEN 2
             ELSE 3 END
    """)
    return _select_top_matches(
        matches,
        tier,
        [F.asc_nulls_last("country_name"), "country_code"],
        output_columns,
    )


def search_indicators(
    catalog: DataFrame,
    searches: DataFrame,
    output_columns: Sequence[str] = _INDICATOR_COLUMNS,
) -> DataFrame:
    """Search indicators by code, alias, name or translated name, optionally filtered by category.

    Results are ranked by exact code, exact alias, then all other matches. A blank query returns no matches.
    """
    categories = F.coalesce(
        F.transform(non_blank_items("categories"), lambda name: F.lower(name)),
        F.array(),
    )
    indicator_searches = (
        _prepare_searches(searches, "indicators")
        .filter("query != ''")
        .withColumn("categories", categories)
    )
    matches = _matches(
        catalog,
        ["indicator_code", "alias", "indicator_name", "indicator_name_ru"],
        indicator_searches,
    ).filter("size(categories) = 0 OR array_contains(categories, lower(category))")
    tier = F.expr(
        "CASE query WHEN lower(indicator_code) THEN 0 WHEN lower(alias) THEN 1 ELSE 2 END"
    )
    return _select_top_matches(
        matches,
        tier,
        [F.asc_nulls_last("indicator_name"), *INDICATOR_KEY],
        output_columns,
    )


def _prepare_searches(searches: DataFrame, kind: str) -> DataFrame:
    """Return the searches of the given kind that have a valid result limit, adding a lowercase ``query`` column."""
    normalized = searches.filter(F.col("kind") == kind).withColumns(
        {
            "query": F.lower(required_text("query_text")),
            "max_results": F.coalesce("max_results", F.lit(DEFAULT_RESULTS)),
        }
    )
    return normalized.filter(F.col("max_results").between(1, MAX_RESULTS))


def _matches(
    catalog: DataFrame, search_columns: Sequence[str], searches: DataFrame
) -> DataFrame:
    """Join each search to the entries containing its query in any of ``search_columns``. An empty query matches all."""
    ngrams = [
        F.coalesce(
            F.regexp_extract_all(F.lower(name), F.lit(f"(?s)(?=(.{{{length}}}))")),
            F.array(),
        )
        for name in search_columns
        for length in range(1, _NGRAM_LENGTH + 1)
    ]
    ngram_index = catalog.withColumn(
        "gram", F.explode(F.array_distinct(F.concat(F.lit([""]), *ngrams)))
    )
    candidates = ngram_index.join(
        searches.withColumn("gram", F.left("query", F.lit(_NGRAM_LENGTH))), "gram"
    )
    return candidates.filter(
        " OR ".join(f"contains(lower({name}), query)" for name in search_columns)
    )


def _select_top_matches(
    matches: DataFrame,
    tier: Column,
    tiebreakers: Sequence[Column | str],
    output_columns: Sequence[str],
) -> DataFrame:
    """Return each search's top matches. The constant bound lets Spark limit rows per partition before the shuffle."""
    position = F.row_number().over(
        Window.partitionBy("search_id").orderBy("tier", *tiebreakers)
    )
    ranked = matches.withColumn("tier", tier).withColumn("position", position)
    top_matches = ranked.filter(
        f"position <= {MAX_RESULTS} AND position <= max_results"
    )
    return top_matches.select("search_id", "position", "tier", *output_columns)
