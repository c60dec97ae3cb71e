"""Test helpers for building small synthetic corpora."""

import os
import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows
from yearbook.llm.tables import SCHEMAS
from yearbook.sources.local import create_local_df

TEXTS_SCHEMA = "doc_id BIGINT, text STRING"
PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za che ñi lö ré".split()


def generate_words(count: int, seed: object) -> list[str]:
    """Generate ``count`` random words of one to four syllables."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(count: int, seed: object) -> str:
    """Generate ``count`` words of synthetic text, grouped into nine-word sentences."""
    words = generate_words(count, seed)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    )


def table(
    spark: SparkSession,
    schema: str,
    rows: Iterable[tuple] = (),
    clashing: Iterable[str] = (),
) -> DataFrame:
    """Create a DataFrame, adding the ``clashing`` string columns to test collisions with internal column names."""
    return create_local_df(spark, rows, schema).withColumns(
        {name: F.lit("extra") for name in clashing}
    )


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def get_tokenizer_path(filename: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` matches the result of running ``sql`` in DuckDB on the corpus tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    assert_same_rows(result_df.toArrow(), connection.sql(sql).to_arrow_table())
