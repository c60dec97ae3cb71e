"""Shingle sets and their MinHash half keys.

Each LSH table key combines one half key from a left collection with one from a right collection, so m * m tables
need only 2 * m half keys instead of m * m full keys (Christiani, "Fast locality-sensitive hashing frameworks
for approximate near neighbor search", 2019).
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from yearbook.llm.words import (
    TokenizedTexts,
    combine_hashes,
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
)
from yearbook.plans.tasks import to_lists

SKETCH_TYPE = "n_shingles BIGINT, digest BINARY, halves ARRAY<BIGINT>"
SET_TYPE = "shingles ARRAY<BIGINT>, bitmap ARRAY<BIGINT>"
BITMAP_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """The near-duplicate threshold and the false negative rate allowed in LSH banding.

    Two texts are near duplicates if their shingle sets have a Jaccard similarity of at least ``percent``.
    A pair exactly at the threshold is missed (shares no table key) with a probability below ``max_miss``.
    More similar pairs are missed far less often.
    """

    percent: int = 75
    shingle_words: int = 5
    hashes_per_half: int = 3
    max_miss: float = 1e-5
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.percent, self.shingle_words, self.hashes_per_half, self.max_miss)
            <= 0
            or self.percent > 100
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def collection_size(self) -> int:
        """The number of half keys per collection. A pair is missed only if either collection has no matching key."""
        mismatch_prob = 1 - (self.percent / 100) ** self.hashes_per_half
        return (
            math.ceil(math.log(self.max_miss / 2, mismatch_prob))
            if mismatch_prob
            else 1
        )


def shingle_sets(texts: pa.Array, width: int) -> pa.ListArray:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    lengths = words.lengths + padding
    counts = np.maximum(lengths - width + 1, 0)
    shingles = hash_ngrams(hashes, width)[
        concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
    ].view(np.int64)

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    duplicate_indices = np.flatnonzero(shingles[1:] == shingles[:-1]) + 1
    duplicate_indices = duplicate_indices[~np.isin(duplicate_indices, offsets)]
    offsets -= np.searchsorted(duplicate_indices, offsets)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.delete(shingles, duplicate_indices)
    )


def sets_with_bitmaps(texts: pa.Array, width: int) -> pa.StructArray:
    """Return the `shingle_sets`, each with a bitmap built by XOR-ing one bit per shingle.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    sets = shingle_sets(texts, width)
    bitmaps = np.zeros((len(texts), BITMAP_WORDS), np.int64)
    word_indices, bit_indices = np.divmod(
        (sets.values.to_numpy() >> 32) % (64 * BITMAP_WORDS), 64
    )
    np.bitwise_xor.at(
        bitmaps,
        (sets.value_parent_indices().to_numpy(), word_indices),
        1 << bit_indices,
    )
    return pa.StructArray.from_arrays([sets, to_lists(bitmaps)], ["shingles", "bitmap"])


def sketch(texts: pa.Array, similarity: SimilarityConfig) -> pa.StructArray:
    """Return each text's shingle count, a 128-bit digest of its shingle set, and its half keys (left, then right)."""
    sets = shingle_sets(texts, similarity.shingle_words)
    offsets = sets.offsets.to_numpy()
    sizes = np.diff(offsets).astype(np.int64)
    nonempty = np.flatnonzero(sizes)

    # The shingles are already hashed, so multiplying by an odd number works as a random permutation.
    values = (sets.values.to_numpy() >> 32).astype(np.uint32) | 1
    shape = (similarity.hashes_per_half, 2 * similarity.collection_size)
    multipliers = (
        np.random.default_rng(similarity.seed).integers(
            2**32, size=shape, dtype=np.uint32
        )
        | 1
    )
    minhashes = np.zeros((*shape, len(texts)), np.uint32)
    permuted = np.empty_like(values)
    for index, multiplier in np.ndenumerate(multipliers):
        minhashes[index][nonempty] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), offsets[nonempty]
        )
    half_keys = combine_hashes(
        *minhashes, np.arange(shape[1], dtype=np.uint64)[:, None]
    ).T.view(np.int64)

    digests = pa.array(
        map(xxhash.xxh3_128_digest, _split_shingle_sets(sets)), pa.binary()
    )
    return pa.StructArray.from_arrays(
        [sizes, digests, to_lists(half_keys)], ["n_shingles", "digest", "halves"]
    )


def are_near_duplicates(
    texts: pa.Array, other_texts: pa.Array, similarity: SimilarityConfig
) -> np.ndarray:
    """Return whether the two texts in each row are near duplicates, comparing their full shingle sets."""
    sets, other_sets = (
        shingle_sets(side, similarity.shingle_words) for side in (texts, other_texts)
    )
    intersection = np.array(
        [
            len(np.intersect1d(*pair, assume_unique=True))
            for pair in zip(_split_shingle_sets(sets), _split_shingle_sets(other_sets))
        ]
    )
    union = (
        sets.value_lengths().to_numpy()
        + other_sets.value_lengths().to_numpy()
        - intersection
    )
    return (intersection > 0) & (100 * intersection >= similarity.percent * union)


def _split_shingle_sets(sets: pa.ListArray) -> list[np.ndarray]:
    values = sets.values.to_numpy()
    return [values[start:end] for start, end in pairwise(sets.offsets.to_pylist())]
