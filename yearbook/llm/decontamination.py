"""Detect and remove documents that contain exact or fuzzy matches of benchmark items.

The corpus is searched in a single scan. If the benchmark's measured size fits in one block, it is indexed and broadcast
to avoid a shuffle. A larger benchmark stays distributed, and `item_join` joins its keys to the document window keys.
"""

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.llm.item_index import LEAKS_TYPE, ItemIndex, MatchTolerance
from yearbook.llm.item_join import join_leaks, text_digest
from yearbook.llm.tasks import map_texts, broadcast_model
from yearbook.plans.joins import lookup

# Indexing this much benchmark text takes a few tens of MB.
BLOCK_BYTES = 2 * 2**20


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per matching pair from ``documents`` (doc_id, text) and ``benchmark`` (item_id, text).

    The output columns are doc_id, item_id, ``unit`` (word or character, used by the next three columns), item_units,
    edit_distance (minimum over all passages), end_unit (end offset of the first best match) and is_short (the item
    may match by chance). Matching is case-insensitive and treats non-alphanumeric characters as word separators, so
    items are also found inside JSON, CSV or markup. See `MatchTolerance` for the match criteria.

    Texts and items are never truncated. Null or empty texts and null or blank items never match. Null ids are
    passed through. Duplicate documents are reported separately, while benchmark items are deduplicated.
    Other columns are ignored. The result is empty if either input is empty.
    """
    items, total_bytes = _prepare_benchmark_items(benchmark)
    if total_bytes > block_bytes:
        return join_leaks(documents, items, total_bytes, tolerance).drop("digest")
    return documents.select("doc_id", F.inline(_build_leaks_column(items, tolerance)))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop documents flagged by `find_leaks`, ignoring matches on short items. All columns are preserved.

    If the benchmark exceeds one block, contaminated documents are removed with an anti join on the text digest.
    """
    items, total_bytes = _prepare_benchmark_items(benchmark)
    if total_bytes > block_bytes:
        leaks = join_leaks(
            documents.select(F.lit(0).alias("doc_id"), "text"),
            items,
            total_bytes,
            tolerance,
        )
        keyed_documents = documents.select(text_digest(), F.struct("*").alias("row"))
        contaminated = leaks.filter("NOT is_short").select("digest").distinct()
        return lookup(keyed_documents, contaminated, ["digest"], "left_anti").select(
            "row.*"
        )
    return documents.filter(
        ~F.array_contains(_build_leaks_column(items, tolerance)["is_short"], False)
    )


def _prepare_benchmark_items(benchmark: DataFrame) -> tuple[DataFrame, int]:
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .filter("text != ''")
        .distinct()
    )
    return items, items.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _build_leaks_column(items: DataFrame, tolerance: MatchTolerance) -> Column:
    """Broadcast an index of ``items`` and return a column listing the matches in each text."""
    index = ItemIndex(
        *[column.combine_chunks() for column in items.toArrow().columns], tolerance
    )
    return map_texts(
        "text", _leaks, LEAKS_TYPE, broadcast_model(items.sparkSession, index)
    )


def _leaks(texts: pa.Array, index: Broadcast) -> pa.Array:
    return index.value.find(texts)
