"""Queries that apply each operator to the full tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.documents import evaluate_once
from yearbook.llm import (
    compression_bands,
    decontamination,
    infilling,
    main_text,
    mixing,
    near_duplicates,
    quality,
    recipes,
    repetition,
    search,
    topics,
    url_filter,
    whitening,
)
from yearbook.llm.item_index import MatchTolerance
from yearbook.llm.minhash import SimilarityConfig
from yearbook.llm.tables import read_table
from yearbook.plans.scratch import materialize


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, percent: int = 75, shingle_words: int = 5
) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates.group_near_duplicates(
        documents, SimilarityConfig(percent, shingle_words)
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Return the top k other vectors by inner product for each vector whose id is a multiple of ``query_every``.

    Components are quantized to floor(64 * component), so that scores up to 2**53 and their ties are exact.
    A score that overflows BIGINT is null.
    """
    scaled = F.transform("embedding", lambda component: component.cast("double") * 64)
    # Spark's floor would turn infinities and NaN into finite values. Doubles beyond 2**53 are already integers.
    floored = F.transform(
        scaled,
        lambda value: F.when(F.abs(value) < 2.0**53, F.floor(value)).otherwise(value),
    )
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", floored.alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % query_every == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return search.top_k(queries, vectors, k, exclude_own_id=True).withColumn(
        "score", F.col("score").try_cast("long")
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = quality.DEFAULT_THRESHOLD
) -> DataFrame:
    """Score each document's quality with a model trained on the labels outside the held-out set."""
    labels = read_table(spark, data_dir, "labels").filter(~recipes.is_held_out())
    scores = quality.score_quality(
        read_table(spark, data_dir, "documents"), labels, threshold
    )
    return scores.select(
        "doc_id", recipes.is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page's URL is allowed or blocked, along with the matching rule."""
    classified = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), recipes.URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its host's boilerplate."""
    texts = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "repeated_blocks", "other_blocks"
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, edit_percent: int = 20, recall: float = 0.99
) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and its edit distance."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(
        documents, benchmark, MatchTolerance(edit_percent, recall)
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    token_share: float = recipes.TOKEN_SHARE,
    seed: int = 0,
) -> DataFrame:
    """Return each document's sampling probability and selection flag, balancing source, language and topic."""
    documents = topics.with_topics(
        read_table(spark, data_dir, "documents"), "doc_id", "source", "lang"
    )
    metadata = materialize(
        documents.select("doc_id", "source", "lang", "topic", "n_tokens"), "described"
    )
    return mixing.sample_mixture(metadata, recipes.MIXING_TARGETS, token_share, seed)


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents to binary token files, then read back each document's offset and checksum."""
    return recipes.encode_documents(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_file
    )


def compression_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the word-level and compression filters, with the reason for any rejection."""
    evaluated = compression_bands.evaluate_texts(
        read_table(spark, data_dir, "documents")
    )
    metric_columns = ["ratio", "n_chunks", "repetitive_chunks", "incompressible_chunks"]
    return evaluated.select(
        "doc_id", *repetition.COUNTS, "base_failed", "kept", "reason", *metric_columns
    )


def whitened_embeddings(
    spark: SparkSession,
    data_dir: str,
    components: int = 16,
    scale: float = 64,
    offset: int = 1_000_000,
) -> DataFrame:
    """Return each valid embedding's whitened coordinate on each principal component, with its explained variance.

    Entries are quantized to floor(scale * entry) + offset, and the components are fitted on the n distinct vectors.
    ``deviation`` is n squared times the vector's squared distance from their mean.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    vector = whitening.quantize("embedding", scale, offset)
    model = whitening.fit_whitening(embeddings, vector, components)
    valid_embeddings = evaluate_once(embeddings, vector=vector).filter(
        "vector IS NOT NULL"
    )
    whitened = valid_embeddings.withColumns(
        {"deviation": model.deviation("vector"), "all": model.whiten("vector")}
    )
    return whitened.select("*", F.posexplode(F.coalesce("all", F.array()))).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained).cast("array<double>"), "pos").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def infilled_texts(
    spark: SparkSession, data_dir: str, seed: int = 42, unit: str = "token"
) -> DataFrame:
    """Return each document's fill-in-the-middle training split, with digests of the output and restored texts."""
    config = infilling.InfillingConfig(seed, unit=unit)
    infilled = infilling.fill_in_middle(
        read_table(spark, data_dir, "documents"), config
    )
    texts = {
        "output": F.col("output"),
        "restored": infilling.restore(F.col("output"), F.col("form"), config),
    }
    digests = [
        F.sha2(text, 256).alias(f"{name}_sha256") for name, text in texts.items()
    ]
    return infilled.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", *digests
    )
