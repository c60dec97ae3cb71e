"""Convert raw documents to token files: quality filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the corpus directory with the labels and benchmark tables.
Every stage except the last returns the retained documents with the input schema unchanged, regardless of column
names. All stages process texts of any length without truncation and return no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.llm import (
    decontamination,
    mixing,
    near_duplicates,
    quality,
    recipes,
    topics,
)
from yearbook.llm.tables import read_table
from yearbook.plans.scratch import workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labelled documents outside the holdout set.

    Null text is scored as empty, and duplicate rows are scored individually. If there are no labels, all rows are kept.
    """
    return quality.drop_low_quality(
        docs, read_table(spark, sf_dir, "labels").filter(~recipes.is_held_out())
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each group of exact and near duplicates.

    Rows with null or empty text, or a null ID, never match as duplicates. Rows that share an ID are reduced to one.
    """
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, ignoring items short enough to match by chance.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. An empty benchmark drops nothing.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def keep_balanced_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to meet the target token shares by source, language and topic.

    A null source or language is a separate category. Null and empty texts have zero weight and no topic. Duplicate
    rows are counted individually and share the same random draw.
    """
    topics_df = topics.with_topics(
        docs, "doc_id", "source", "lang", F.struct("*").alias("row")
    )
    return (
        mixing.sample_mixture(topics_df, recipes.MIXING_TARGETS, recipes.TOKEN_SHARE)
        .filter("selected")
        .select("row.*")
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location and checksum, read back from those files.

    Null or empty text is encoded as just the end-of-text token ID. Duplicate rows are each written.
    """
    return recipes.encode_documents(docs, output_dir)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", keep_balanced_mix),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet.

    Token files are written to ``output_dir``/tokens, or to scratch space if ``output_dir`` is not set.
    """
    *filter_stages, (_, write_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark, "corpus") as materialize:
        for name, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return write_stage(spark, docs, sf_dir, output_dir)
