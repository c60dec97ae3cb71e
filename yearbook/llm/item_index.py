"""An in-memory index of benchmark items for approximate substring matching against texts."""

from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self
from unicodedata import east_asian_width

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yearbook.llm import cgk
from yearbook.llm.tasks import split_by_size
from yearbook.llm.words import (
    TokenizedTexts,
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
)

_LEAK_SCHEMA = "item_id BIGINT, unit STRING, item_units BIGINT, edit_distance BIGINT, end_unit BIGINT, is_short BOOLEAN"
LEAKS_TYPE = f"ARRAY<STRUCT<{_LEAK_SCHEMA}>>"
UNIT_NAMES = ("word", "character")
WINDOWS_PER_BATCH = 1024

# Scripts written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
# Longer items are split evenly before hashing. If an item is within the edit ratio, so is at least one of its parts.
_MAX_WINDOW_UNITS = 64
_CELLS_PER_BATCH = 2**20


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for approximate matching.

    A passage matches an item if the word-level edit distance is at most ``edit_percent`` of the item's length.
    That allows almost no edits for items with fewer than ``few_words`` words, so these also match when the
    character-level edit distance is at most ``character_percent`` of their length, even inside a word.

    ``recall`` is the target hashing recall at the maximum edit distance. Recall is higher for closer matches,
    and exact matches are always found. Items shorter than ``min_characters`` are still searched, but are
    flagged because they may match by chance.
    """

    edit_percent: int = 20
    recall: float = 0.99
    few_words: int = 10
    character_percent: int = 10
    min_characters: int = 20
    seed: int = 0

    def __post_init__(self):
        if not (
            0 <= self.edit_percent < 50
            and 0 <= self.character_percent < 50
            and 0 < self.recall < 1
        ):
            raise ValueError(f"{self} is out of range")


class HashedSequences(NamedTuple):
    """Texts encoded as non-zero hashes of their lowercased units (words or characters)."""

    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_words(cls, texts: pa.Array) -> Self:
        """Tokenize into words: alphanumeric runs, or single characters in scripts written without spaces."""
        return cls._split(
            texts, (r"[^\pL\pM\pN]+", " "), (_UNSPACED_SCRIPT_PATTERN, r" \0 ")
        )

    @classmethod
    def of_characters(cls, texts: pa.Array) -> Self:
        """Tokenize into characters, ignoring whitespace."""
        return cls._split(texts, (".", r"\0 "))

    @classmethod
    def _split(cls, texts: pa.Array, *substitutions: tuple[str, str]) -> Self:
        """Split texts into hashed units, applying the regexes only to distinct whitespace-delimited tokens."""
        tokens = TokenizedTexts.of(texts, pc.utf8_split_whitespace)
        vocabulary = pc.utf8_lower(tokens.vocabulary)
        for pattern, replacement in substitutions:
            vocabulary = pc.replace_substring_regex(vocabulary, pattern, replacement)
        units = TokenizedTexts.of(vocabulary)
        lengths = units.lengths[tokens.codes]
        symbols = (units.hashes().astype(np.uint32) | 1)[
            concat_ranges(units.offsets[tokens.codes], lengths)
        ]
        return cls(symbols, lengths_to_offsets(lengths)[tokens.offsets])

    @property
    def lengths(self) -> np.ndarray:
        """The number of units in each text."""
        return np.diff(self.offsets)

    def parts(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Split texts evenly for hashing, and yield (length, text indices, start positions, units) per part length."""
        spans = []
        for text_index, num_units in enumerate(self.lengths.tolist()):
            num_parts = -(-num_units // _MAX_WINDOW_UNITS)
            bounds = [num_units * part // num_parts for part in range(num_parts)]
            spans += [
                (text_index, start, end - start)
                for start, end in pairwise([*bounds, num_units])
            ]
        spans = np.array(spans, np.int64).reshape(-1, 3)
        for length in np.unique(spans[:, 2]).tolist():
            text_indices, starts, _ = spans[spans[:, 2] == length].T
            yield length, text_indices, starts, self.windows(
                text_indices, self.offsets[text_indices] + starts, length
            )

    def windows(
        self, text_indices: np.ndarray, starts: np.ndarray, width: int
    ) -> np.ndarray:
        """Return a row of ``width`` units for each start, zero-padded outside the bounds of its text."""
        positions = starts[:, None] + np.arange(width)
        in_bounds = (positions >= self.offsets[text_indices, None]) & (
            positions < self.offsets[text_indices + 1, None]
        )
        return self.symbols.take(positions, mode="clip") * in_bounds


@dataclass(frozen=True)
class SearchUnit:
    """A word- or character-level search: its tokenizer, maximum edit ``percent`` and prefilter ``gram`` width."""

    split: Callable[[pa.Array], HashedSequences]
    percent: int
    gram: int
    tolerance: MatchTolerance

    @classmethod
    def both(cls, tolerance: MatchTolerance) -> tuple[Self, Self]:
        """Return the word- and character-level searches, in `UNIT_NAMES` order."""
        word_unit = cls(HashedSequences.of_words, tolerance.edit_percent, 3, tolerance)
        return word_unit, cls(
            HashedSequences.of_characters, tolerance.character_percent, 5, tolerance
        )

    def edits(self, length: int) -> int:
        """Return the maximum edit distance allowed for a sequence of ``length`` units."""
        return length * self.percent // 100

    def walks(self, length: int) -> list[cgk.WalkBatch]:
        """Build the CGK random walks that hash windows of this length. They are deterministic across processes."""
        return cgk.build_walks_for_recall(
            length, self.edits(length), self.tolerance.recall, self.tolerance.seed
        )

    def part_slots(self, parts: np.ndarray, num_slots: int) -> np.ndarray:
        """Return the prefilter slots for the q-grams of equal-length parts."""
        return _slots(parts.T, self._gram_width(parts.shape[1]), num_slots)

    def screened_windows(
        self,
        prefilter: np.ndarray,
        lengths: Collection[int],
        sequences: HashedSequences,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each length with the start positions of the windows that pass the prefilter.

        Each prefilter slot is a bitmask of the lengths of the parts that have a q-gram hashing to that slot.
        """
        for width in {self._gram_width(length) for length in lengths}:
            length_masks = prefilter[_slots(sequences.symbols, width, len(prefilter))]
            hit_positions = np.flatnonzero(length_masks)
            length_masks = length_masks[hit_positions]
            for length in (
                length for length in lengths if self._gram_width(length) == width
            ):
                # A match spans at most length + max_edits units, and each edit changes at most `width` q-grams.
                max_edits = self.edits(length)
                min_hits = length - width + 1 - width * max_edits
                hits = hit_positions[length_masks & np.uint64(1 << (length - 1)) != 0]
                min_starts = np.maximum(
                    hits[min_hits - 1 :] + width - length - max_edits, 0
                )
                max_starts = hits[: len(min_starts)]
                min_starts[1:] = np.maximum(min_starts[1:], max_starts[:-1] + 1)
                yield length, concat_ranges(
                    min_starts, np.maximum(max_starts - min_starts + 1, 0)
                )

    def verify(
        self, items: HashedSequences, sequences: HashedSequences, candidates: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (text, item, distance, end) rows for (text, item, bucket) candidates that match in or near the bucket."""
        lengths = items.lengths[candidates[:, 1]]
        for length in np.unique(lengths).tolist():
            length_group = candidates[lengths == length]
            for span in split_by_size(
                np.full(len(length_group), 4 * length), _CELLS_PER_BATCH
            ):
                text_indices, item_indices, buckets = length_group[span].T
                starts = (buckets - 1) * length
                context_windows = sequences.windows(
                    text_indices, sequences.offsets[text_indices] + starts, 4 * length
                )
                item_symbols = items.windows(
                    item_indices, items.offsets[item_indices], length
                )
                distances, ends = cgk.find_closest_substrings(
                    item_symbols, context_windows
                )
                matches = np.column_stack(
                    [text_indices, item_indices, distances, starts + ends]
                )
                yield matches[distances <= self.edits(length)]

    def _gram_width(self, length: int) -> int:
        """Return the q-gram width, reduced if the allowed edits could otherwise change every q-gram."""
        return min(self.gram, length // (self.edits(length) + 1))


def split_items(
    texts: pa.Array, tolerance: MatchTolerance
) -> tuple[HashedSequences, HashedSequences]:
    """Tokenize items by word and by character. Items of at least ``few_words`` words get empty character sequences."""
    words = HashedSequences.of_words(texts)
    return words, HashedSequences.of_characters(
        pc.if_else(words.lengths < tolerance.few_words, texts, "")
    )


def flag_short_items(texts: pa.Array, tolerance: MatchTolerance) -> np.ndarray:
    """Return a mask of the items that are short enough to match by chance."""
    return (
        np.fromiter(map(_weighted_char_count, texts.to_pylist()), int)
        < tolerance.min_characters
    )


class _HashTables(NamedTuple):
    """Hash tables for parts of one length: sorted keys, each with its item index and offset within the item."""

    walks: list[cgk.WalkBatch]
    keys: np.ndarray
    items: np.ndarray
    places: np.ndarray


class ItemIndex:
    """Matches all items at word level, and items with few words at character level as well."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, tolerance: MatchTolerance):
        self._item_ids = item_ids
        self._is_short = flag_short_items(texts, tolerance)
        self._indexes = dict(
            zip(
                UNIT_NAMES,
                map(
                    _UnitIndex,
                    SearchUnit.both(tolerance),
                    split_items(texts, tolerance),
                ),
            )
        )

    def find(self, texts: pa.Array) -> pa.Array:
        """List each text's best match per item, preferring word level, then lowest distance, then earliest position."""
        matches = [
            np.insert(index.find(texts), 2, unit, axis=1)
            for unit, index in enumerate(self._indexes.values())
        ]
        text_indices, item_indices, units, distances, ends = _deduplicate_rows(
            np.concatenate(matches), key_columns=2
        ).T
        lengths = np.array([index.lengths for index in self._indexes.values()])[
            units, item_indices
        ]
        unit_names = pa.array(list(self._indexes)).take(units)
        fields = [
            self._item_ids.take(item_indices),
            unit_names,
            lengths,
            distances,
            ends,
            self._is_short[item_indices],
        ]
        leaks = pa.StructArray.from_arrays(fields, _LEAK_SCHEMA.split()[::2])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))).astype(
                np.int32
            ),
            leaks,
        )


class _UnitIndex:
    """Index for one search unit. Sliding windows of every indexed length go through three stages of increasing cost.

    1. A prefilter drops windows with too few indexed q-grams to be within the edit distance of any item of that
       length. By the q-gram lemma, it has no false negatives.
    2. The remaining windows are embedded and hashed to generate candidate items.
    3. Candidates are verified by the exact edit distance between the whole item and the text around the window.
    """

    def __init__(self, unit: SearchUnit, items: HashedSequences):
        self._unit = unit
        self._items = items
        self.lengths = items.lengths
        self._screen = np.zeros(
            2 ** max(18, (4 * len(items.symbols)).bit_length()), np.uint64
        )
        self._tables = {}
        for length, item_indices, offsets, parts in items.parts():
            self._screen[unit.part_slots(parts, len(self._screen))] |= np.uint64(
                1 << (length - 1)
            )
            walks = unit.walks(length)
            keys = np.concatenate(
                [walk_batch.keys(parts) for walk_batch in walks], axis=None
            )
            order = np.argsort(keys)
            self._tables[length] = _HashTables(
                walks,
                keys[order],
                *np.int32([item_indices, offsets])[:, order % len(item_indices)],
            )

    def find(self, texts: pa.Array) -> np.ndarray:
        """Return (text, item, distance, end) rows, at least one for each item matched in a text."""
        matches = [np.empty((0, 4), np.int64)]
        if self._tables:
            sequences = self._unit.split(texts)
            candidates = [np.empty((0, 3), np.int64)]
            for length, starts in self._screened_windows(sequences):
                for offset in range(0, len(starts), WINDOWS_PER_BATCH):
                    candidates += self._propose(
                        sequences, starts[offset : offset + WINDOWS_PER_BATCH], length
                    )
            matches += self._unit.verify(
                self._items, sequences, _deduplicate_rows(np.concatenate(candidates))
            )
        return np.concatenate(matches)

    def _screened_windows(
        self, sequences: HashedSequences
    ) -> Iterator[tuple[int, np.ndarray]]:
        return self._unit.screened_windows(self._screen, self._tables, sequences)

    def _propose(
        self, sequences: HashedSequences, starts: np.ndarray, length: int
    ) -> Iterator[np.ndarray]:
        """Yield (text, item, bucket) candidates from hash collisions. Start positions are bucketed by item length."""
        tables = self._tables[length]
        text_indices = np.searchsorted(sequences.offsets, starts, "right") - 1
        windows = sequences.windows(text_indices, starts, length)
        keys = np.concatenate(
            [walk_batch.keys(windows) for walk_batch in tables.walks], axis=None
        )
        first_entries = np.searchsorted(tables.keys, keys)
        collisions = np.flatnonzero(
            tables.keys.take(first_entries, mode="clip") == keys
        )
        counts = (
            np.searchsorted(tables.keys, keys[collisions], "right")
            - first_entries[collisions]
        )
        for span in split_by_size(counts, _CELLS_PER_BATCH):
            entries = concat_ranges(first_entries[collisions[span]], counts[span])
            window_indices = np.repeat(collisions[span] % len(starts), counts[span])
            item_indices = tables.items[entries]
            item_starts = (
                starts[window_indices]
                - sequences.offsets[text_indices[window_indices]]
                - tables.places[entries]
            )
            buckets = item_starts // self.lengths[item_indices]
            yield _deduplicate_rows(
                np.column_stack([text_indices[window_indices], item_indices, buckets])
            )


def _slots(symbols: np.ndarray, width: int, num_slots: int) -> np.ndarray:
    return (hash_ngrams(symbols, width) >> 1).view(np.int64) & (num_slots - 1)


def _weighted_char_count(text: str) -> int:
    """Count non-whitespace characters. Wide characters (e.g. Chinese) carry more information and count twice."""
    return sum(
        1 + (east_asian_width(character) == "W") for character in "".join(text.split())
    )


def _deduplicate_rows(rows: np.ndarray, key_columns: int | None = None) -> np.ndarray:
    """Sort rows lexicographically and keep the first for each distinct value of the leading ``key_columns`` columns."""
    rows = rows[np.lexsort(rows.T[::-1])]
    duplicates = (
        np.flatnonzero((rows[1:, :key_columns] == rows[:-1, :key_columns]).all(axis=1))
        + 1
    )
    return np.delete(rows, duplicates, axis=0)
