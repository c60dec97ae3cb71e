"""Quality filters that reject text whose compression ratio is outside the expected range for prose.

Repetition, padding and templated text compress much better than prose, and encoded or random data much worse.
The ratio of prose varies with length, so the thresholds do too. Fixed-size chunks are checked as well as the full
text, because a mix of repetitive and incompressible content can average out to a normal ratio.

Texts are evaluated independently in a single scan. There is no shuffle, so duplicates and hot sources cause no skew.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.rules import first_matching_rule
from yearbook.llm.repetition import COUNTS, count_repetition
from yearbook.llm.tasks import map_texts

_COMPRESSION_LEVEL = 3
_RATIOS_TYPE = pa.struct(
    {
        "n_bytes": pa.int64(),
        "ratio": pa.float64(),
        "chunk_ratios": pa.list_(pa.float64()),
    }
)


class CompressionBand(NamedTuple):
    """Bounds on the ratio of compressed to uncompressed size for prose of ``n_bytes`` UTF-8 bytes."""

    n_bytes: int
    low: float
    high: float


# Thresholds with a wide margin around typical prose. Base64 exceeds them at 256 bytes and above.
PROSE_BANDS = (
    CompressionBand(64, 0.45, 1.20),
    CompressionBand(256, 0.32, 0.90),
    CompressionBand(1024, 0.24, 0.76),
    CompressionBand(4096, 0.20, 0.68),
    CompressionBand(65536, 0.15, 0.56),
    CompressionBand(2**20, 0.12, 0.54),
)


@dataclass(frozen=True)
class FilterRules:
    """Quality thresholds for a text. Ratio limits are interpolated between ``bands`` by log length.

    At most ``chunk_percent`` of a text's chunks may fall outside their band, and at most ``repeat_percent`` of its
    words may belong to repeated n-grams of ``window_words`` words.
    """

    bands: Sequence[CompressionBand] = PROSE_BANDS
    chunk_bytes: int = 1024
    chunk_percent: int = 30
    min_words: int = 20
    window_words: int = 8
    repeat_percent: int = 30

    def __post_init__(self):
        lengths = [0, *[band.n_bytes for band in self.bands]]
        if not (
            self.bands
            and all(a < b for a, b in pairwise(lengths))
            and self.chunk_bytes > 0 < self.window_words
        ):
            raise ValueError(
                "rules need bands of rising lengths, and chunks and windows that aren't empty"
            )

    def limit(self, bound: str, n_bytes: Column) -> Column:
        """Interpolate the ``low`` or ``high`` threshold at ``n_bytes``, clamping to the first and last bands."""
        threshold = F.lit(getattr(self.bands[0], bound))
        for shorter, longer in pairwise(self.bands):
            clamped_bytes = F.least(
                F.greatest(n_bytes, F.lit(shorter.n_bytes)), F.lit(longer.n_bytes)
            )
            weight = F.log(clamped_bytes / shorter.n_bytes) / math.log(
                longer.n_bytes / shorter.n_bytes
            )
            threshold += weight * (getattr(longer, bound) - getattr(shorter, bound))
        return threshold


def evaluate_texts(
    documents: DataFrame, rules: FilterRules = FilterRules()
) -> DataFrame:
    """Add quality metrics for ``text``, the first rejection ``reason`` and a ``kept`` flag to each row.

    The metrics are `repetition.COUNTS`, n_bytes, ratio, n_chunks, repetitive_chunks and incompressible_chunks.
    ``base_failed`` flags texts rejected for ``too_few_words`` or ``repeated_passages``. The other reasons are
    ``repetitive``, ``incompressible`` and ``odd_chunks``. A value equal to its threshold passes.

    Null and empty texts have a null ratio and too few words. Texts are never truncated and rows are not
    deduplicated. Existing columns are preserved unless an output column has the same name. Empty input returns no rows.
    """
    counts = count_repetition("text", rules.window_words)
    ratios = compression_ratios("text", rules.chunk_bytes)
    metrics = documents.select(
        F.struct("*").alias("row"), counts.alias("counts"), ratios.alias("ratios")
    )
    low, high = (
        rules.limit(bound, F.lit(rules.chunk_bytes)) for bound in ("low", "high")
    )
    chunk_counts = {
        "n_chunks": F.size("chunk_ratios"),
        "repetitive_chunks": F.size(
            F.filter("chunk_ratios", lambda ratio: ratio < low)
        ),
        "incompressible_chunks": F.size(
            F.filter("chunk_ratios", lambda ratio: ratio > high)
        ),
    }
    base_rules = {
        "too_few_words": F.col("n_words") < rules.min_words,
        "repeated_passages": 100 * F.col("n_repeat_words")
        > rules.repeat_percent * F.col("n_words"),
    }
    reason = first_matching_rule(
        **base_rules,
        repetitive=F.col("ratio") < rules.limit("low", F.col("n_bytes")),
        incompressible=F.col("ratio") > rules.limit("high", F.col("n_bytes")),
        odd_chunks=f"100L * (repetitive_chunks + incompressible_chunks) > {rules.chunk_percent}L * n_chunks",
    )
    status_cols = {
        "base_failed": first_matching_rule(**base_rules).isNotNull(),
        "reason": reason,
        "kept": reason.isNull(),
    }
    evaluated = (
        metrics.select("row", "counts.*", "ratios.*")
        .withColumns(chunk_counts)
        .withColumns(status_cols)
    )
    row = F.col("row")
    for name in [*COUNTS, "n_bytes", "ratio", *chunk_counts, *status_cols]:
        row = row.withField(name, F.col(name))
    return evaluated.select(row.alias("row")).select("row.*")


def drop_rejected(
    documents: DataFrame, rules: FilterRules = FilterRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_texts`, preserving the input schema."""
    return (
        evaluate_texts(documents.select("text", F.struct("*").alias("own")), rules)
        .filter("kept")
        .select("own.*")
    )


def fit_bands(
    prose: DataFrame,
    tail_fraction: float = 0.005,
    margin: float = 0.15,
    min_texts: int = 30,
) -> tuple[CompressionBand, ...]:
    """Fit compression bands for a language or genre from all texts in ``prose``, which should be mostly clean.

    Texts are bucketed by length to the nearest power of two. Each bucket with at least ``min_texts`` texts yields
    a band that covers its ratios, trimmed by ``tail_fraction`` at each end and widened by the relative ``margin``.
    Ratios are rounded to three decimals and counted before the shuffle, so a task holds at most a histogram.
    Null and empty texts are ignored, and duplicates are counted separately. Returns no bands if there are too few texts.
    """
    ratios = prose.select(
        compression_ratios("text", chunk_bytes=None).alias("ratios")
    ).select("ratios.*")
    binned = ratios.filter("n_bytes > 0").selectExpr(
        "int(round(log2(n_bytes))) AS power", "round(ratio, 3) AS ratio"
    )
    quantiles = F.percentile(
        "ratio", [tail_fraction, 1 - tail_fraction], F.col("count")
    )
    bucket_stats = (
        binned.groupBy("power", "ratio")
        .count()
        .groupBy("power")
        .agg(quantiles, F.sum("count"))
    )
    return tuple(
        CompressionBand(2**power, low * (1 - margin), high * (1 + margin))
        for power, (low, high), n_texts in sorted(bucket_stats.collect())
        if n_texts >= min_texts
    )


def compression_ratios(text: Column | str, chunk_bytes: int | None) -> Column:
    """Return a struct column with the text's ``n_bytes``, overall Zstandard ``ratio`` and ``chunk_ratios``.

    The last chunk overlaps the previous one so that all are ``chunk_bytes`` long. A text that fits in a single
    chunk has no chunk ratios.
    """
    return map_texts(
        text,
        _compress,
        "STRUCT<n_bytes BIGINT, ratio DOUBLE, chunk_ratios ARRAY<DOUBLE>>",
        chunk_bytes,
    )


def _compress(texts: pa.Array, chunk_bytes: int | None) -> pa.Array:
    # Use the smallest frame format to minimize header overhead on short texts.
    frame_options = {
        "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
        "write_content_size": False,
        "write_dict_id": False,
    }
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL, **frame_options
    )
    compress = zstandard.ZstdCompressor(compression_params=parameters).compress

    def compute_ratios(text: bytes) -> tuple[int, float | None, list[float]]:
        size, chunks = len(text), ()
        if chunk_bytes and size > chunk_bytes:
            starts = [*range(0, size - chunk_bytes, chunk_bytes), size - chunk_bytes]
            chunks = (text[start : start + chunk_bytes] for start in starts)
        return (
            size,
            len(compress(text)) / size if size else None,
            [len(compress(chunk)) / len(chunk) for chunk in chunks],
        )

    return pa.array(
        map(compute_ratios, texts.cast(pa.binary()).to_pylist()), _RATIOS_TYPE
    )
