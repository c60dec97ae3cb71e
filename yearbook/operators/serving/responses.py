"""Build one JSON response per catalog search, distinguishing matches, empty results and validation errors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.documents import append_member, to_json_with_nulls
from yearbook.functions.rules import first_matching_rule
from yearbook.functions.text import required_text
from yearbook.operators.serving import search
from yearbook.plans.joins import union_all

MAX_TEXT_LENGTH = 200
MAX_CATEGORIES = 20


def respond_to_searches(
    searches: DataFrame, countries: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Search the two catalogs and return search_id, tool, status, http_status, query, match_keys and response.

    A success response is ``{request_id, tool, data: {query, matches}}``, with each match's full catalog row in
    relevance order. An error response is ``{error: {code, message, request_id, details}}``.
    """
    matches = union_all(
        _aggregate_matches(
            search.search_countries(countries, searches, countries.columns),
            "country_code",
        ),
        _aggregate_matches(
            search.search_indicators(indicators, searches, indicators.columns),
            "metric_key",
        ),
    )
    derived_columns = {
        "tool": F.concat(F.lit("search_"), "kind"),
        "query": required_text("query_text"),
    }
    results = (
        searches.withColumns(derived_columns)
        .withColumn("broken_rule", _first_violated_rule())
        .join(matches, "search_id", "left")
    )

    is_valid = F.isnull("broken_rule")
    request_id = F.col("search_id").alias("request_id")
    status = F.when(is_valid, "ok").otherwise("validation_error")
    data = append_member(
        to_json_with_nulls("query"), "matches", F.coalesce("matches", F.lit("[]"))
    )
    message = F.lit("The search is malformed or exceeds a limit.").alias("message")
    error = F.struct(
        status.alias("code"),
        message,
        request_id,
        F.struct("broken_rule").alias("details"),
    )
    success = append_member(to_json_with_nulls(request_id, "tool"), "data", data)
    failure = error.alias("error")
    return results.select(
        "search_id",
        "tool",
        status.alias("status"),
        F.when(is_valid, 200).otherwise(422).alias("http_status"),
        F.when(is_valid, F.col("query")).alias("query"),
        F.when(is_valid, F.coalesce("match_keys", F.array())).alias("match_keys"),
        F.when(is_valid, success)
        .otherwise(to_json_with_nulls(failure))
        .alias("response"),
    )


def _first_violated_rule() -> Column:
    return first_matching_rule(
        unknown_kind="(kind IN ('countries', 'indicators')) IS NOT TRUE",
        max_results=f"max_results NOT BETWEEN 1 AND {search.MAX_RESULTS}",
        query_length=f"length(query_text) > {MAX_TEXT_LENGTH}",
        filter_length=f"kind = 'countries' AND greatest(length(region), length(income_level)) > {MAX_TEXT_LENGTH}",
        blank_query="kind = 'indicators' AND query = ''",
        category_count=f"kind = 'indicators' AND array_size(categories) > {MAX_CATEGORIES}",
    )


def _aggregate_matches(matches: DataFrame, key_column: str) -> DataFrame:
    """Aggregate each search's ranked matches into a JSON array and a key array, both bounded by the result limit."""
    entry = F.struct(*matches.drop("search_id", "position", "tier").columns).alias(
        "entry"
    )
    entries = F.sort_array(F.collect_list(F.struct("position", entry)))["entry"]
    matches_json = F.to_json(entries, {"ignoreNullFields": "false"})
    return matches.groupBy("search_id").agg(
        matches_json.alias("matches"), entries[key_column].alias("match_keys")
    )
