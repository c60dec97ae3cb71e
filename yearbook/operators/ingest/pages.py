"""Validate landed API responses, deduplicate them to one per requested page and flatten them into records.

A *classic* body is ``[metadata, records]``. Every other body is an object with the metadata fields
and ``source``, which holds one block or a list of blocks. Only the requested source's blocks are used.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.documents import (
    ANY_OBJECT_TYPE,
    evaluate_once,
    extend_path,
    field,
    is_object,
    get_object_paths,
    with_parsed_json,
)
from yearbook.functions.numbers import integer
from yearbook.functions.records import (
    explode_records,
    may_be_lossy_as_variant,
    build_record_columns,
)
from yearbook.functions.rules import first_matching_rule
from yearbook.functions.text import concept_key, required_text, trimmed
from yearbook.plans.intervals import find_missing_ranges
from yearbook.plans.joins import lookup
from yearbook.plans.latest import get_latest_per_key
from yearbook.plans.parallel import spread

CLASSIC_ENDPOINTS = ["countries", "indicators", "observations"]
CATALOG_ENDPOINTS = ["countries", "indicators", "concepts", "variables"]
DATA_ENDPOINTS = ["observations", "series_data"]

# Keys of a paginated request and of one of its pages. A page may have been fetched any number of times.
REQUEST_KEY = ["request_id", "run_id", "endpoint"]
PAGE_KEY = [*REQUEST_KEY, "requested_page"]

# Number of hash buckets for page keys, which caps any list of buckets at 16 MB.
_PAGE_KEY_BUCKETS = 2**21
_REQUEST_PARAMS = ["source_id", "subject"]
_METADATA_FIELDS = ["page", "pages", "per_page", "total"]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add each page's validation status and records, for `page_records`. Needs no shuffle and supports streaming.

    ``status`` is ``ok`` or the first failed check. ``pages``, ``total``, ``record_count`` and the records are
    null unless the page is ok. ``error_message`` is null unless the API returned an error.
    """
    is_ok = F.col("status") == "ok"
    validated = evaluate_once(
        validate_pages(pages), _is_respelled=is_ok & may_be_lossy_as_variant("body")
    )
    return validated.withColumns(_record_columns()).drop(
        "_body", "_lists", "_is_respelled"
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """Validate pages without extracting records. Keeps the parsed ``_body`` and the record list paths in ``_lists``."""
    parsed = with_parsed_json(
        spread(pages), "_body", F.expr("if(http_status = 200, body, NULL)")
    )
    with_metadata = evaluate_once(
        parsed, _lists=_record_list_paths(), _stated=_paging_metadata()
    )
    return with_metadata.withColumn("status", _page_status()).select(
        *parsed.columns,
        "_lists",
        "status",
        F.expr("if(status = 'ok', _stated.pages, NULL) AS pages"),
        F.expr("if(status = 'ok', _stated.total, NULL) AS total"),
        _error_message().alias("error_message"),
    )


def audit_pages(pages: DataFrame) -> DataFrame:
    """Return the validation result of each distinct fetch. Only the results are shuffled, not the bodies."""
    columns = ["page_id", "run_id", "request_id", "endpoint", "requested_page"]
    return (
        validate_pages(pages)
        .select(*columns, "status", "pages", "total", "error_message")
        .distinct()
    )


def best_pages(pages: DataFrame) -> DataFrame:
    """Return one parsed page per request and page number: the latest valid fetch, or a failed one if none is valid."""
    return get_latest_per_key(
        _parse_and_drop_bodies(pages),
        PAGE_KEY,
        F.col("status") == "ok",
        "fetched_at",
        "page_id",
    )


def best_large_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate like `best_pages`, for large bodies. Most pages are fetched only once and skip the shuffle.

    A scan of the keys finds the hash buckets with duplicate page keys, and only pages in those buckets are shuffled.
    """
    bucket = F.pmod(
        F.xxhash64("request_id", "requested_page"), F.lit(_PAGE_KEY_BUCKETS)
    )
    duplicate_keys = (
        pages.groupBy("request_id", "requested_page").count().filter("count > 1")
    )
    duplicate_buckets = F.broadcast(
        duplicate_keys.select(bucket.alias("contested")).distinct()
    )
    unique_pages, possible_duplicates = (
        pages.join(duplicate_buckets, bucket == F.col("contested"), how)
        for how in ("left_anti", "left_semi")
    )
    return _parse_and_drop_bodies(unique_pages).unionByName(
        best_pages(possible_duplicates)
    )


def page_records(parsed_pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per record: 1-based ``record_no``, VARIANT ``record`` and ``record_text``."""
    return explode_records(parsed_pages)


def summarize_page_fetches(pages: DataFrame) -> DataFrame:
    """Return fetch counts per request and page number, with the page count reported by the accepted fetch."""
    fetches = (
        validate_pages(pages)
        .select(*PAGE_KEY, *_REQUEST_PARAMS, "page_id", "fetched_at", "status", "pages")
        .distinct()
    )
    return fetches.groupBy(*PAGE_KEY, *_REQUEST_PARAMS).agg(
        F.count("*").alias("fetch_count"),
        F.expr("count_if(status != 'ok')").alias("failed_count"),
        accepted_fetch()["pages"].alias("pages"),
    )


def accepted_fetch() -> Column:
    """Build an aggregate for the (fetched_at, page_id, pages) of the latest valid fetch, or null if there is none."""
    return F.expr("max(if(status = 'ok', struct(fetched_at, page_id, pages), NULL))")


def request_status(page_summaries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Check whether each paginated request is complete, given one row per request and page number.

    A summary's ``pages`` is null if no fetch was accepted. ``extra_aggs`` are additional aggregate expressions
    over a request's page summaries.
    """
    request_stats = page_summaries.groupBy(*REQUEST_KEY).agg(
        *extra_aggs,
        F.count("pages").alias("accepted_count"),
        F.expr("max(if(requested_page = 1, pages, NULL)) AS expected_pages"),
        F.expr("min(pages) < max(pages) AS _count_changed"),
        F.expr("count_if(requested_page <= pages) AS _in_range"),
    )
    status = first_matching_rule(
        no_first_page="expected_pages IS NULL",
        page_count_changed="_count_changed",
        missing_pages="_in_range < expected_pages",
        otherwise="complete",
    )
    return request_stats.withColumn("status", status).drop(
        "_count_changed", "_in_range"
    )


def audit_requests(page_summaries: DataFrame) -> DataFrame:
    """Return each request's status, fetch counts and missing pages. ``page_summaries`` is read several times.

    The provider-reported page count may be unreasonably large, so missing pages are given as ranges in the parallel
    arrays ``gap_starts`` and ``gap_ends``. The ranges and ``missing_count`` are exact at any size.
    """
    requests = request_status(
        page_summaries,
        *[F.sum(name).alias(name) for name in ("fetch_count", "failed_count")],
    )
    gaps = (
        _missing_pages(page_summaries, requests, "expected_pages")
        .groupBy("request_id")
        .agg(
            F.expr("sum(last - first + 1) AS missing_count"),
            F.expr("sort_array(collect_list(struct(first, last))) gaps"),
        )
    )
    return requests.join(gaps, "request_id", "left").selectExpr(
        "* EXCEPT (missing_count, gaps, status)",
        "coalesce(missing_count, 0) AS missing_count",
        "coalesce(gaps.first, array()) AS gap_starts",
        "coalesce(gaps.last, array()) AS gap_ends",
        "status",
    )


def page_gaps(page_summaries: DataFrame) -> DataFrame:
    """Return one row per range of missing pages, with the request parameters needed to refetch them.

    If the first page is missing, only that page is listed, since it determines the page count. Row size doesn't grow
    with the number of pages or gaps. ``page_summaries`` is read several times.
    """
    requests = request_status(
        page_summaries, *[F.min(name).alias(name) for name in _REQUEST_PARAMS]
    )
    gaps = _missing_pages(page_summaries, requests, "coalesce(expected_pages, 1)")
    return lookup(gaps, requests, ["request_id"], "inner").selectExpr(
        *REQUEST_KEY,
        *_REQUEST_PARAMS,
        "status",
        "expected_pages",
        "first AS first_page",
        "last AS last_page",
    )


def _missing_pages(
    page_summaries: DataFrame, requests: DataFrame, last_page_sql: str
) -> DataFrame:
    accepted = page_summaries.filter("pages IS NOT NULL").selectExpr(
        "request_id", "requested_page AS number"
    )
    upper_bounds = requests.filter("status != 'complete'").selectExpr(
        "request_id", f"{last_page_sql} AS highest"
    )
    return find_missing_ranges(accepted, upper_bounds, ["request_id"])


def _parse_and_drop_bodies(pages: DataFrame) -> DataFrame:
    return parse_pages(pages).drop("body", "http_status", "total", "error_message")


@cache
def _page_status() -> Column:
    return first_matching_rule(
        http_error="http_status IS DISTINCT FROM 200",
        invalid_json="_body IS NULL",
        api_error=F.when(_is_classic(), is_object("_body")).otherwise(
            _has_field(".message") & ~_has_field(".source")
        ),
        bad_envelope="_lists IS NULL",
        bad_metadata="""
            (_stated.page >= 1 AND _stated.pages >= 0 AND _stated.per_page >= 1 AND _stated.total >= 0) IS NOT TRUE
        """,
        wrong_page="_stated.page != requested_page",
        otherwise="ok",
    )


@cache
def _paging_metadata() -> Column:
    """Extract a body's pagination metadata as a map from field name to integer."""
    path_prefix = F.when(_is_classic(), "[0].").otherwise(".")
    field_names = F.lit(_METADATA_FIELDS)
    raw_values = F.transform(
        field_names, lambda name: field("_body", extend_path(path_prefix, name))
    )
    return F.map_from_arrays(
        field_names, F.transform(raw_values, lambda text: integer(text, "bigint"))
    )


@cache
def _record_columns() -> dict[str, Column]:
    return build_record_columns(
        "_body",
        "body",
        F.expr("if(status = 'ok', _lists, NULL)"),
        F.col("_is_respelled"),
    )


@cache
def _record_list_paths() -> Column:
    """Return the JSON paths of a body's record lists, or null if its envelope is malformed."""
    return F.when(_is_classic(), _classic_list_paths()).otherwise(_source_list_paths())


def _is_classic() -> Column:
    return F.col("endpoint").isin(CLASSIC_ENDPOINTS)


def _classic_list_paths() -> Column:
    """Return a classic body's record list path, or null unless the body is ``[object, array of objects or null]``."""
    items = field("_body", "[1]", f"array<{ANY_OBJECT_TYPE}>")
    has_two_elements = (
        F.array_size(field("_body", "", f"array<{ANY_OBJECT_TYPE}>")) == 2
    )
    is_valid_record_list = F.coalesce(
        F.forall(items, F.isnotnull),
        F.is_variant_null(field("_body", "[1]", "variant")),
    )
    return F.when(
        has_two_elements & is_object("_body", "[0]") & is_valid_record_list,
        F.lit(["[1]"]),
    )


def _source_list_paths() -> Column:
    """Return the record list paths in the requested source's blocks, or null if no block matches."""
    candidates = F.array_prepend(get_object_paths("_body", ".source"), ".source")
    blocks = F.filter(
        candidates,
        lambda block: trimmed(_id_at(block)) == F.col("source_id").cast("string"),
    )
    return F.when(F.size(blocks) > 0, F.flatten(F.transform(blocks, _block_list_paths)))


def _block_list_paths(block: Column) -> Column:
    concepts = get_object_paths("_body", extend_path(block, ".concept"))
    requested_concepts = F.filter(
        concepts,
        lambda path: concept_key(required_text(_id_at(path))) == concept_key("subject"),
    )
    return (
        F.when(F.col("endpoint") == "series_data", F.array(extend_path(block, ".data")))
        .when(F.col("endpoint") == "concepts", F.array(extend_path(block, ".concept")))
        .otherwise(
            F.transform(
                requested_concepts, lambda concept: extend_path(concept, ".variable")
            )
        )
    )


def _id_at(path: Column) -> Column:
    return field("_body", extend_path(path, ".id"))


def _has_field(path: str) -> Column:
    return field("_body", path, "variant").isNotNull()


@cache
def _error_message() -> Column:
    """Extract an API error's message text, or join its message items using each value, falling back to the key."""
    items = field("_body", ".message", "array<struct<key: string, value: string>>")
    item_messages = F.transform(
        items,
        lambda item: F.when(item["value"] != "", item["value"]).when(
            item["key"] != "", item["key"]
        ),
    )
    joined = F.nullif(F.array_join(item_messages, "; "), F.lit(""))
    message = F.when(items.isNull(), field("_body", ".message")).otherwise(joined)
    return F.when(F.col("status") == "api_error", message)
