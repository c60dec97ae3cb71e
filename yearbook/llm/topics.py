"""Topic modeling for unlabeled corpora, clustering texts by vocabulary. Runs entirely in the JVM.

The model is a mixture of unigrams over hashed words (Nigam et al., 2000), initialized with k-means on the TF-IDF
vectors of a bounded sample. Each hard EM pass assigns every text to its most likely topic and recomputes the
per-topic word counts. Counts are integers, so the topics are independent of input partitioning.
"""

from functools import partial

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.llm.forest import bounded_sample
from yearbook.plans.latest import get_latest_per_key
from yearbook.plans.parallel import run_concurrently
from yearbook.plans.scratch import materialize

# Match a whitespace-delimited word and capture its first run of letters, so punctuation is ignored.
_WORD = r"(?=\S)[^\s\p{L}]*+(\p{L}*+)\S*+"
_RESTARTS = 4


def with_topics(
    documents: DataFrame,
    *columns: Column | str,
    topics: int = 16,
    n_features: int = 4096,
    start_texts: int = 2000,
    n_iterations: int = 2,
) -> DataFrame:
    """Return the given columns plus ``n_tokens`` (word count) and a zero-based ``topic`` for each row's full ``text``.

    Each text is read once. ``start_texts`` caps the size of the initialization sample. Null texts and texts without
    words get zero tokens and a null topic. Duplicate rows are all counted and get the same topic. Fewer topics
    are produced if the texts don't populate them all. Empty input returns no rows.
    """
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(_WORD), 1
    )
    words_df = documents.select(
        F.struct(*columns).alias("own"),
        F.xxhash64("text").alias("lot"),
        words.alias("words"),
    )
    hashed_df = HashingTF(
        inputCol="words", outputCol="features", numFeatures=n_features
    ).transform(words_df)
    counts_df = materialize(
        hashed_df.selectExpr(
            "own", "lot", "bigint(size(words)) AS n_tokens", "features"
        ),
        "word-counts",
    )
    train_df = counts_df.filter("n_tokens > 0").select("lot", "features")
    if train_df.isEmpty():
        return counts_df.selectExpr("own.*", "n_tokens", "int(NULL) AS topic")

    sample_keys_df = materialize(
        bounded_sample(train_df.select("lot").distinct(), start_texts, "lot"), "lots"
    )
    sample_df = materialize(
        get_latest_per_key(
            train_df.join(sample_keys_df, "lot", "left_semi"), ["lot"], "lot"
        ),
        "start-texts",
    )
    estimator = NaiveBayes(predictionCol="likeliest")
    model = estimator.fit(
        _cluster_sample(sample_df.coalesce(1).sortWithinPartitions("lot"), topics)
    )
    for _ in range(n_iterations):
        model = estimator.fit(
            model.transform(train_df).selectExpr("features", "likeliest AS label")
        )
    return model.transform(counts_df).selectExpr(
        "own.*", "n_tokens", "if(n_tokens > 0, int(likeliest), NULL) AS topic"
    )


def _cluster_sample(sample_df: DataFrame, n_clusters: int) -> DataFrame:
    """Assign a ``label`` with spherical k-means, excluding zero TF-IDF vectors, whose cosine distance is undefined."""
    tfidf_df = (
        IDF(inputCol="features", outputCol="weighted")
        .fit(sample_df)
        .transform(sample_df)
    )
    nonzero_df = tfidf_df.filter(F.array_max(vector_to_array("weighted")) > 0)
    if n_clusters < 2 or nonzero_df.isEmpty():
        return sample_df.withColumn("label", F.lit(0))
    params = {
        "featuresCol": "weighted",
        "predictionCol": "label",
        "distanceMeasure": "cosine",
        "initMode": "random",
    }
    fit_jobs = [
        partial(KMeans(k=n_clusters, maxIter=10, seed=seed, **params).fit, nonzero_df)
        for seed in range(_RESTARTS)
    ]
    best_model = min(
        run_concurrently(sample_df.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(nonzero_df)
