"""Operator settings shared by the queries and the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.llm import token_files
from yearbook.llm.mixing import TemperatureWeights
from yearbook.llm.url_filter import ALLOW, BLOCK, Rule
from yearbook.sources.reports import resolve_output_dir

URL_RULES = (
    Rule(ALLOW, "com/"),
    Rule(BLOCK, "example.com/en/"),
    Rule(ALLOW, "www.example.com/en/"),
    Rule(BLOCK, "net/es/"),
    Rule(BLOCK, "net/fr/"),
)

# Downweight large languages, topics and sources. If the targets can't all be met, the last one takes priority.
MIXING_TARGETS = {
    "lang": TemperatureWeights(0.7),
    "topic": TemperatureWeights(0.8, 0.25, within="lang"),
    "source": TemperatureWeights(0.5),
}
TOKEN_SHARE = 0.5


def is_held_out() -> Column:
    """Flag a deterministic 20% of the documents, whose labels are held out for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def encode_documents(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write token files to ``output_dir``/tokens, then read back each document's offset and checksum.

    The tokenizer defaults to byte_bpe_50k.json in the directory set by the TOKENIZER_DIR environment variable.
    """
    spark = documents.sparkSession
    tokens_dir = f"{resolve_output_dir(spark, output_dir)}/tokens"
    tokenizer_file = tokenizer_file or Path(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    token_files.write_token_files(documents, tokens_dir, tokenizer_file)
    encoded = token_files.read_token_files(spark, tokens_dir)
    return encoded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
