"""Single-scan corpus search for a benchmark that is too large to broadcast.

Uses the same matching stages as `item_index`, without loading all items into any one process:

1. Executors hash the items into a key table and set their bits in a prefilter of bounded size.
2. A single corpus scan writes the keys that pass the prefilter, and the texts they came from.
3. Joining the two key tables generates candidates. Unit bitmaps on both sides reject spurious collisions in the join.
4. Candidates are partitioned with their text, sorted directly after it and verified.

Duplicate texts are joined and verified once. A saturated prefilter gives more false positives, but no false negatives.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.llm.item_index import (
    UNIT_NAMES,
    WINDOWS_PER_BATCH,
    MatchTolerance,
    SearchUnit,
    flag_short_items,
    split_items,
)
from yearbook.llm.tasks import configure_arrow_batch_size, broadcast_model
from yearbook.llm.words import combine_hashes
from yearbook.plans.joins import lookup, union_all
from yearbook.plans.scratch import materialize, workspace
from yearbook.plans.tasks import ColumnBatch, map_batches, to_lists

PREFILTER_BYTES = 64 * 2**20

# The prefilter has four sections of 64-bit cells: one for each unit's q-grams, and two for a Bloom filter of the keys.
_SECTIONS = 4
_ITEM_BYTES_PER_TASK = 2**20
_BITMAP_COLUMNS = ["bitmap0", "bitmap1"]
_BITMAPS_SCHEMA = ", ".join(f"{name} BIGINT" for name in _BITMAP_COLUMNS)


class WindowPrefilter:
    """Selects the text windows that may share a hash key with a benchmark item."""

    def __init__(self, cells: np.ndarray, tolerance: MatchTolerance):
        self._cells = cells
        self._units = SearchUnit.both(tolerance)
        self._walks = []
        for unit, section in zip(self._units, np.split(cells, _SECTIONS)):
            length_mask = int(np.bitwise_or.reduce(section))
            self._walks.append(
                {
                    bit + 1: unit.walks(bit + 1)
                    for bit in range(64)
                    if length_mask >> bit & 1
                }
            )

    def passing_keys(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, ColumnBatch]]:
        """Yield the keys that pass the prefilter in bounded batches of (text indices, key and window columns)."""
        sections = np.split(self._cells, _SECTIONS)
        for unit_index, (unit, walks) in enumerate(zip(self._units, self._walks)):
            if not walks:
                continue
            sequences = unit.split(texts)
            for length, window_starts in unit.screened_windows(
                sections[unit_index], walks, sequences
            ):
                for offset in range(0, len(window_starts), WINDOWS_PER_BATCH):
                    starts = window_starts[offset : offset + WINDOWS_PER_BATCH]
                    text_indices = (
                        np.searchsorted(sequences.offsets, starts, "right") - 1
                    )
                    windows = sequences.windows(text_indices, starts, length)
                    keys = np.concatenate(
                        [walk_batch.keys(windows) for walk_batch in walks[length]]
                    )
                    cells, bits = _get_bloom_bits(keys, len(sections[unit_index]))
                    table_indices, window_indices = np.nonzero(
                        self._cells[cells] & bits == bits
                    )
                    max_edits = unit.edits(length)
                    metadata = _build_bitmaps(
                        sequences.windows(
                            text_indices, starts - max_edits, length + 2 * max_edits
                        )
                    )
                    metadata |= {
                        "unit": np.full(len(starts), unit_index),
                        "start": starts - sequences.offsets[text_indices],
                    }
                    columns = {
                        name: values[window_indices]
                        for name, values in metadata.items()
                    }
                    yield text_indices[window_indices], columns | {
                        "key": keys[table_indices, window_indices].view(np.int64)
                    }


def text_digest() -> Column:
    """Return the SHA-256 digest of the ``text`` column, for use as a join key."""
    return F.unhex(F.sha2("text", 256)).alias("digest")


def join_leaks(
    documents: DataFrame,
    items: DataFrame,
    item_bytes: int,
    tolerance: MatchTolerance,
    prefilter_bytes: int = PREFILTER_BYTES,
) -> DataFrame:
    """Materialize the rows of `decontamination.find_leaks`, each with the `text_digest` of its document.

    ``items`` must be distinct (item_id, text) rows with no null texts, totaling ``item_bytes``. Only their
    prefilter, of at most ``prefilter_bytes``, is collected and broadcast.
    """
    spark = documents.sparkSession
    configure_arrow_batch_size(spark)
    slots = 2 ** (
        min(
            max(item_bytes, 2**16), max(prefilter_bytes // 8 // _SECTIONS, 1)
        ).bit_length()
        - 1
    )
    with workspace(spark, "decontamination") as checkpoint:
        indexed_items = checkpoint(
            items.withColumn("item", F.monotonically_increasing_id()), "items"
        )
        partitioned_items = indexed_items.repartition(
            item_bytes // _ITEM_BYTES_PER_TASK + 1, "item"
        )
        schema = (
            "item BIGINT, unit BIGINT, item_units BIGINT, place BIGINT, length BIGINT"
        )
        schema += f", keys ARRAY<BIGINT>, slots ARRAY<BIGINT>, edits BIGINT, {_BITMAPS_SCHEMA}"
        parts = checkpoint(
            map_batches(partitioned_items, _hash_items, schema, tolerance, slots),
            "parts",
        )
        prefilter = broadcast_model(
            spark, WindowPrefilter(_build_bloom_filter(parts, slots), tolerance)
        )

        texts = documents.filter("text != ''").select("doc_id", text_digest(), "text")
        schema = f"{texts.schema.toNullable().toDDL()}, {_BITMAPS_SCHEMA}, unit BIGINT, start BIGINT, key BIGINT"
        prefiltered = checkpoint(
            map_batches(texts, _prefilter_texts, schema, prefilter), "passed"
        )
        prefilter.destroy()
        candidate_docs = prefiltered.filter("key IS NULL")

        candidates = lookup(
            _find_candidates(prefiltered, parts), indexed_items, ["item"], "inner"
        )
        rows = union_all(candidate_docs.select("digest", "text").distinct(), candidates)
        sorted_rows = rows.repartition("digest").sortWithinPartitions(
            "digest", F.asc_nulls_first("item")
        )
        schema = "digest BINARY, item BIGINT, item_id BIGINT, is_short BOOLEAN"
        schema += (
            ", unit BIGINT, edit_distance BIGINT, end_unit BIGINT, item_units BIGINT"
        )
        leaks = _select_best_matches(
            map_batches(sorted_rows, _verify_candidates, schema, tolerance)
        )
        doc_leaks = lookup(
            candidate_docs.select("doc_id", "digest"), leaks, ["digest"], "inner"
        )
        return materialize(doc_leaks.select("doc_id", *leaks.columns), "leaks")


def _build_bloom_filter(parts: DataFrame, slots: int) -> np.ndarray:
    partial_filters = map_batches(
        parts.select("unit", "length", "keys", "slots"),
        _set_bloom_bits,
        "cell INT, bits BIGINT",
        slots,
    )
    merged = (
        partial_filters.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    cells = np.zeros(_SECTIONS * slots, np.uint64)
    cells[merged["cell"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return cells


def _find_candidates(prefiltered: DataFrame, parts: DataFrame) -> DataFrame:
    """Join windows to item parts on their hash keys, and return distinct (digest, item, unit, stretch) candidates.

    ``stretch`` is the start position in the text, bucketed by item length. Each bit set in a part's bitmap but
    missing from the bitmap of the text around the window implies at least one edit.
    """
    windows = (
        prefiltered.filter("key IS NOT NULL")
        .select("digest", "unit", "start", "key", *_BITMAP_COLUMNS)
        .distinct()
    )
    part_bitmaps = [F.col(name).alias(f"wanted_{name}") for name in _BITMAP_COLUMNS]
    part_keys = parts.select(
        "item",
        "unit",
        "item_units",
        "place",
        "edits",
        *part_bitmaps,
        F.explode("keys").alias("key"),
    )
    missing_bits_expr = " + ".join(
        f"bit_count(wanted_{name} & ~{name})" for name in _BITMAP_COLUMNS
    )
    collisions = lookup(windows, part_keys, ["unit", "key"], "inner").filter(
        f"{missing_bits_expr} <= edits"
    )
    return collisions.selectExpr(
        "digest", "item", "unit", "floor((start - place) / item_units) AS stretch"
    ).distinct()


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Keep one match per text and item, preferring word level, then lowest distance, then earliest position."""
    best = F.min(F.struct("unit", "edit_distance", "end_unit", "item_units")).alias(
        "best"
    )
    unit_name = F.get(F.lit(list(UNIT_NAMES)), F.col("best.unit").cast("int")).alias(
        "unit"
    )
    best_matches = matches.groupBy("digest", "item", "item_id", "is_short").agg(best)
    metric_columns = ["best.item_units", "best.edit_distance", "best.end_unit"]
    return best_matches.select(
        "item_id", unit_name, *metric_columns, "is_short", "digest"
    )


def _hash_items(
    batches: Iterator[pa.RecordBatch], tolerance: MatchTolerance, slots: int
) -> Iterator[ColumnBatch]:
    get_walks = cache(SearchUnit.walks)
    for batch in batches:
        for unit_index, (unit, items) in enumerate(
            zip(SearchUnit.both(tolerance), split_items(batch["text"], tolerance))
        ):
            for length, item_indices, offsets, parts in items.parts():
                keys = np.concatenate(
                    [walk_batch.keys(parts) for walk_batch in get_walks(unit, length)]
                )
                yield {
                    "item": batch["item"].take(item_indices),
                    "unit": np.full(len(item_indices), unit_index),
                    "item_units": items.lengths[item_indices],
                    "place": offsets,
                    "length": np.full(len(item_indices), length),
                    "keys": to_lists(keys.view(np.int64).T),
                    "slots": to_lists(unit.part_slots(parts, slots).T),
                    "edits": np.full(len(item_indices), unit.edits(length)),
                    **_build_bitmaps(parts),
                }


def _build_bitmaps(windows: np.ndarray) -> ColumnBatch:
    """Hash each row's set of units into the `_BITMAP_COLUMNS`."""
    bits = np.uint64(1) << (windows >> 26).astype(np.uint64)
    bitmap_indices = (windows >> 1) % len(_BITMAP_COLUMNS)
    bitmaps = [
        np.bitwise_or.reduce(bits * (bitmap_indices == index), axis=1)
        for index in range(len(_BITMAP_COLUMNS))
    ]
    return {
        name: bitmap.view(np.int64) for name, bitmap in zip(_BITMAP_COLUMNS, bitmaps)
    }


def _set_bloom_bits(
    batches: Iterator[pa.RecordBatch], slots: int
) -> Iterator[ColumnBatch]:
    cells = np.zeros(_SECTIONS * slots, np.uint64)
    for batch in batches:
        gram_counts = batch["slots"].value_lengths().to_numpy()
        units, lengths = (
            np.repeat(batch[name].to_numpy(), gram_counts)
            for name in ("unit", "length")
        )
        length_bits = np.uint64(1) << (lengths - 1).astype(np.uint64)
        np.bitwise_or.at(
            cells, units * slots + batch["slots"].flatten().to_numpy(), length_bits
        )
        np.bitwise_or.at(
            cells,
            *_get_bloom_bits(batch["keys"].flatten().to_numpy().view(np.uint64), slots),
        )
    nonzero_indices = np.flatnonzero(cells)
    yield {
        "cell": nonzero_indices.astype(np.int32),
        "bits": cells[nonzero_indices].view(np.int64),
    }


def _get_bloom_bits(keys: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's Bloom filter cell index and the mask of its three bits in that cell."""
    hashes = combine_hashes(keys ^ keys >> 32, keys >> 32)
    first_bit, second_bit, third_bit = (
        np.uint64(1) << (hashes >> shift & 63) for shift in (58, 52, 46)
    )
    return (
        2 * slots + (hashes >> 14 & 2 * slots - 1).view(np.int64),
        first_bit | second_bit | third_bit,
    )


def _prefilter_texts(
    batches: Iterator[pa.RecordBatch], screen: Broadcast
) -> Iterator[ColumnBatch]:
    """Emit a null-text row per key that passes the prefilter, and a null-key row per document with any such key."""
    for batch in batches:
        is_candidate = np.zeros(len(batch), bool)
        for text_indices, key_columns in screen.value.passing_keys(batch["text"]):
            if len(text_indices):
                is_candidate[text_indices] = True
                null_doc_columns = {
                    field.name: pa.nulls(len(text_indices), field.type)
                    for field in batch.schema
                }
                yield null_doc_columns | {
                    "digest": batch["digest"].take(text_indices)
                } | key_columns
        candidate_docs = batch.filter(is_candidate)
        null_key_columns = dict.fromkeys(
            [*_BITMAP_COLUMNS, "unit", "start", "key"],
            pa.nulls(len(candidate_docs), pa.int64()),
        )
        yield dict(
            zip(candidate_docs.column_names, candidate_docs.columns)
        ) | null_key_columns


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], tolerance: MatchTolerance
) -> Iterator[ColumnBatch]:
    """Verify candidates against the preceding text row. They may span batches, so the last text is carried over."""
    carryover = []
    for batch in batches:
        batch = pa.concat_batches([*carryover, batch])
        is_text = batch["item"].is_null().to_numpy(zero_copy_only=False)
        texts = batch.filter(is_text)
        text_indices = np.cumsum(is_text) - 1
        carryover = [texts[-1:]]
        for unit_index, unit in enumerate(SearchUnit.both(tolerance)):
            rows = np.flatnonzero(batch["unit"].fill_null(-1).to_numpy() == unit_index)
            if not len(rows):
                continue
            candidate_rows = batch.take(rows)
            items = unit.split(candidate_rows["text"])
            candidates = np.column_stack(
                [
                    text_indices[rows],
                    np.arange(len(rows)),
                    candidate_rows["stretch"].to_numpy(),
                ]
            )
            for matches in unit.verify(items, unit.split(texts["text"]), candidates):
                _, item_indices, distances, ends = matches.T
                matched_rows = candidate_rows.take(item_indices)
                yield {
                    name: matched_rows[name] for name in ("digest", "item", "item_id")
                } | {
                    "is_short": flag_short_items(matched_rows["text"], tolerance),
                    "unit": np.full(len(matched_rows), unit_index),
                    "edit_distance": distances,
                    "end_unit": ends,
                    "item_units": items.lengths[item_indices],
                }
