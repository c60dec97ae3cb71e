"""Locality-sensitive hashing (LSH) of word sequences under edit distance.

The CGK embedding is a random walk over a sequence: each step emits the current word, and a random bit derived
from the step and the word decides whether to advance. Walks misaligned by an edit quickly realign, which maps
edit distance to Hamming distance (Chakraborty, Goldenberg and Koucký, 2016). Each hash table builds its key
from a few sampled steps of one walk (Zhang and Zhang, "EmbedJoin", 2017).

Words are represented as non-zero 32-bit hashes. Zero pads the end of a sequence, and a walk never advances past it.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from yearbook.llm.words import combine_hashes

_SAMPLES_PER_KEY = 3
_TABLES_PER_WALK = 4
_WALKS_PER_BATCH = 8
_TRIAL_PAIRS = 1000


@dataclass(frozen=True)
class WalkBatch:
    """A batch of CGK random walks, with a multiplier per step and walk, and the steps sampled by each hash table."""

    multipliers: np.ndarray
    sampled_steps: np.ndarray
    table_salts: np.ndarray

    @classmethod
    def draw(cls, length: int, rng: np.random.Generator) -> Self:
        """Generate a batch of random walks of ``2 * length`` steps.

        A walk spends two steps per word on average, so further steps would mostly emit padding.
        """
        n_steps = 2 * length
        n_tables = _WALKS_PER_BATCH * _TABLES_PER_WALK
        return cls(
            rng.integers(2**32, size=(n_steps, _WALKS_PER_BATCH, 1), dtype=np.uint32)
            | 1,
            rng.random((n_steps, n_tables)).argsort(axis=0)[:_SAMPLES_PER_KEY],
            rng.integers(2**64, size=(n_tables, 1), dtype=np.uint64),
        )

    def embed(self, sequences: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings as an array of word hashes with shape (steps, walks, sequences)."""
        padded = np.pad(sequences, ((0, 0), (0, 1)))
        words = padded.ravel()
        positions = np.tile(
            np.arange(len(padded)) * padded.shape[1], (_WALKS_PER_BATCH, 1)
        )
        embedded = np.empty((len(self.multipliers), *positions.shape), np.uint32)
        for step_words, multipliers in zip(embedded, self.multipliers):
            step_words[:] = words[positions]
            positions += (step_words * multipliers) >> 31
        return embedded

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return the LSH keys as an array with shape (tables, sequences)."""
        walk_indices = np.arange(len(self.table_salts)) // _TABLES_PER_WALK
        return combine_hashes(
            *self.embed(sequences)[self.sampled_steps, walk_indices], self.table_salts
        )


def build_walks_for_recall(
    length: int, n_edits: int, recall: float, seed: int
) -> list[WalkBatch]:
    """Add walk batches until key collisions reach the target ``recall`` on simulated pairs with ``n_edits`` edits.

    The simulation only tests the window aligned with the start of the copy. In real text, adjacent windows can also match.
    """
    rng = np.random.default_rng([seed, length])
    unmatched_pairs = np.stack(_generate_edited_pairs(length, n_edits, rng))
    batches = []
    while not batches or unmatched_pairs.shape[1] > (1 - recall) * _TRIAL_PAIRS:
        batches.append(WalkBatch.draw(length, rng))
        original_keys, edited_keys = np.split(
            batches[-1].keys(unmatched_pairs.reshape(-1, length)), 2, axis=1
        )
        unmatched_pairs = unmatched_pairs[:, (original_keys != edited_keys).all(axis=0)]
    return batches


def find_closest_substrings(
    patterns: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edit distance and end offset of the first best-matching substring for each (pattern, text) row."""
    columns = np.arange(texts.shape[1] + 1, dtype=np.int32)
    distances = np.zeros((len(texts), len(columns)), np.int32)
    for row, words in enumerate(patterns.T, 1):
        distances[:, 1:] = np.minimum(
            distances[:, :-1] + (texts != words[:, None]), distances[:, 1:] + 1
        )
        distances[:, 0] = row
        # Insertions (text words missing from the pattern) cost 1 each, computed as a running minimum along the row.
        distances = np.minimum.accumulate(distances - columns, axis=1) + columns
    return distances.min(axis=1), distances.argmin(axis=1)


def _generate_edited_pairs(
    length: int, n_edits: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return random sequences and equal-length windows of copies with insertions, substitutions or deletions."""
    sequences = (
        rng.integers(2**32, size=(_TRIAL_PAIRS, length + n_edits + 1), dtype=np.uint32)
        | 1
    )
    originals = sequences[:, :length]
    columns = np.arange(sequences.shape[1])
    for _ in range(n_edits):
        position = rng.integers(length, size=(_TRIAL_PAIRS, 1))
        shift = rng.integers(-1, 2, size=(_TRIAL_PAIRS, 1))
        sequences = np.take_along_axis(
            sequences, (columns + shift * (columns >= position)) % len(columns), axis=1
        )
        is_new = (columns == position) & (shift <= 0)
        sequences[is_new] = rng.integers(2**32, size=is_new.sum(), dtype=np.uint32) | 1
    return originals, sequences[:, :length]
