"""Group near duplicates using MinHash with tensored banding, verified on full shingle sets.

1. Documents with identical shingle sets are deduplicated.
2. Half keys shared with at least one other document are combined pairwise into LSH table keys.
3. Each document is compared with the pivot (the most central document) of each of its buckets.
4. If a bucket still spans several groups, exact prefix filtering finds every edge between them.

Buckets are only aggregated and joined. They are never collected into one task, expanded into all pairs or capped.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.llm import minhash
from yearbook.llm.components import connected_components, relabel
from yearbook.llm.minhash import SimilarityConfig
from yearbook.llm.prefix_filter import find_cross_group_edges
from yearbook.llm.tasks import map_texts, iter_text_slices
from yearbook.plans.joins import lookup
from yearbook.plans.latest import get_latest_per_key
from yearbook.plans.scratch import Materializer, materialize, workspace
from yearbook.plans.tasks import ColumnBatch, map_batches


def group_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group ``documents`` (doc_id, text) and return one row for each: doc_id, n_shingles, component_id and kept.

    ``component_id`` is the minimum doc_id in a connected component of near duplicates. That document is ``kept``.

    A text that is null or has no words has no shingles and matches nothing. Texts are never truncated.
    Rows with the same doc_id are treated as one document; if their texts differ, the one with the highest
    hash is used. A text with a null doc_id matches nothing and is kept, with a null component_id.
    Other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select("doc_id", "text", *_dedup_key_columns())
    with workspace(documents.sparkSession, "near-duplicates") as materializer:
        sketched = texts.withColumn(
            "sketch", map_texts("text", minhash.sketch, minhash.SKETCH_TYPE, similarity)
        )
        sketches = materializer(
            _deduplicate_documents(
                sketched.select("doc_id", "version", "stand_in", "sketch.*")
            ),
            "sketches",
        )
        is_matchable = F.expr("doc_id IS NOT NULL AND n_shingles > 0")
        unique_sketches = materializer(
            get_latest_per_key(
                sketches.filter(is_matchable), ["digest"], F.bitwise_not("doc_id")
            ),
            "originals",
        )

        star_edges = materializer(
            _build_star_edges(
                materializer(
                    _find_shared_half_keys(unique_sketches, similarity), "halves"
                )
            ),
            "stars",
        )
        candidates = unique_sketches.join(
            star_edges.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        candidate_texts = texts.join(
            candidates, ["doc_id", "version"], "left_semi"
        ).distinct()
        groups = _build_verified_groups(
            star_edges,
            materializer(candidate_texts.select("doc_id", "text"), "texts"),
            similarity,
            materializer,
        )

        components = relabel(
            unique_sketches.selectExpr("digest", "doc_id AS component_id"),
            "component_id",
            groups,
        )
        component_id = F.when(is_matchable, F.col("component_id")).otherwise(
            F.col("doc_id")
        )
        result = lookup(sketches, components, ["digest"]).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row, with all input columns, for each document that `group_near_duplicates` keeps."""
    duplicates = group_near_duplicates(documents, similarity).filter("NOT kept")
    rows = documents.select(
        "doc_id", *_dedup_key_columns(), F.struct("*").alias("row")
    ).join(duplicates, "doc_id", "left_anti")
    return _deduplicate_documents(
        rows, F.to_json(F.col("row").dropFields("text"))
    ).select("row.*")


def _dedup_key_columns() -> list[Column]:
    """Return a text hash that distinguishes versions of a doc_id, and a fallback key for null doc_ids."""
    text_hash = F.xxhash64("text")
    return [
        text_hash.alias("version"),
        F.when(F.col("doc_id").isNull(), text_hash).alias("stand_in"),
    ]


def _deduplicate_documents(df: DataFrame, *tiebreakers: Column) -> DataFrame:
    return get_latest_per_key(df, ["doc_id", "stand_in"], "version", *tiebreakers)


def _find_shared_half_keys(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the left and right half keys each document shares with others. Only these can form a shared table key.

    ``centrality`` is the total frequency of a document's shared half keys, plus a fractional tiebreaker.
    """
    half_keys = sketches.select("doc_id", F.posexplode("halves").alias("place", "half"))
    shared_keys = half_keys.groupBy("half").count().filter("count > 1")
    is_left = F.col("place") < similarity.collection_size
    by_document = lookup(half_keys, shared_keys, ["half"], "inner").groupBy("doc_id")
    return by_document.agg(
        F.collect_list(F.when(is_left, F.col("half"))).alias("lefts"),
        F.collect_list(F.when(~is_left, F.col("half"))).alias("rights"),
        (F.sum("count") + F.xxhash64("doc_id") / 2.0**64).alias("centrality"),
    ).filter("size(lefts) > 0 AND size(rights) > 0")


def _build_star_edges(half_keys: DataFrame) -> DataFrame:
    """Return distinct (document, bucket pivot) edges, including self-loops, each with its largest bucket size."""
    key_pairs = half_keys.withColumn("left", F.explode("lefts")).withColumn(
        "right", F.explode("rights")
    )
    members = key_pairs.select(
        F.xxhash64("left", "right").alias("key"), "doc_id", "centrality"
    )
    buckets = members.groupBy("key").agg(
        F.max_by("doc_id", "centrality").alias("pivot"), F.count("*").alias("size")
    )
    with_pivots = lookup(members, buckets.filter("size > 1"), ["key"], "inner")
    return with_pivots.groupBy("doc_id", "centrality", "pivot").agg(
        F.max("size").alias("bucket_size")
    )


def _build_verified_groups(
    star_edges: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    materializer: Materializer,
) -> DataFrame:
    """Map each doc_id in ``star_edges`` to the minimum doc_id of its verified near-duplicate group."""
    candidate_pairs = star_edges.filter("doc_id != pivot").select("doc_id", "pivot")
    labels = connected_components(
        _verify_pairs(candidate_pairs, texts, similarity), materializer
    )
    members = materializer(
        relabel(star_edges.withColumn("label", F.col("doc_id")), "label", labels),
        "members",
    )

    # One comparison resolves a bucket of two. A larger bucket is resolved if all its members are in the same group.
    large_bucket_members = members.filter("bucket_size > 2")
    multi_group_pivots = (
        large_bucket_members.groupBy("pivot")
        .agg(F.expr("min(label) != max(label) AS divided"))
        .filter("divided")
    )
    unresolved = (
        lookup(large_bucket_members, multi_group_pivots, ["pivot"], "left_semi")
        .select("doc_id", "label", "centrality")
        .distinct()
    )
    shingle_set = map_texts(
        "text", minhash.sets_with_bitmaps, minhash.SET_TYPE, similarity.shingle_words
    )
    sets = materializer(
        texts.join(unresolved, "doc_id")
        .withColumn("set", shingle_set)
        .select(*unresolved.columns, "set.*"),
        "sets",
    )
    merged_labels = connected_components(
        find_cross_group_edges(sets, similarity.percent, materializer), materializer
    )

    groups = relabel(
        members.select("doc_id", "label").distinct(), "label", merged_labels
    )
    min_doc_ids = groups.groupBy("label").agg(F.min("doc_id").alias("least"))
    return lookup(groups, min_doc_ids, ["label"], "inner").select("doc_id", "least")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter ``pairs`` to verified near duplicates. Its first two columns must hold the document ids."""
    left_col, right_col = pairs.columns[:2]
    with_left_text = lookup(pairs, texts.toDF(left_col, "text"), [left_col], "inner")
    with_both_texts = lookup(
        with_left_text, texts.toDF(right_col, "other_text"), [right_col], "inner"
    )
    return map_batches(
        with_both_texts,
        _filter_near_duplicate_batches,
        pairs.schema.toDDL(),
        pairs.columns,
        similarity,
    )


def _filter_near_duplicate_batches(
    batches: Iterator[pa.RecordBatch], columns: list[str], similarity: SimilarityConfig
) -> Iterator[ColumnBatch]:
    for batch in batches:
        for texts in iter_text_slices(batch["text"]):
            rows, batch = batch[: len(texts)], batch[len(texts) :]
            is_near_duplicate = minhash.are_near_duplicates(
                texts, rows["other_text"], similarity
            )
            yield {name: rows[name].filter(is_near_duplicate) for name in columns}
