"""Tokenized texts stored as flat word arrays, plus array utilities shared by the operators."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The standard Fibonacci hashing multiplier: the odd integer nearest to 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts. Text i is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.

    Values that depend only on the word are computed once per vocabulary entry.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        split: Callable[[pa.Array], pa.ListArray] = pc.ascii_split_whitespace,
    ) -> Self:
        """Tokenize texts, splitting on ASCII whitespace by default. Texts must not be null."""
        word_lists = split(texts)
        encoded = word_lists.flatten().dictionary_encode()
        tokenized = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(word_lists.value_lengths().to_numpy()),
        )
        return tokenized.respelled(tokenized.vocabulary)

    def respelled(self, vocabulary: pa.Array) -> Self:
        """Return a copy with the vocabulary replaced, dropping words that map to an empty string."""
        is_empty = pc.binary_length(vocabulary).to_numpy() == 0
        drop_indices = np.flatnonzero(is_empty[self.codes]) if is_empty.any() else []
        return TokenizedTexts(
            vocabulary,
            np.delete(self.codes, drop_indices),
            self.offsets - np.searchsorted(drop_indices, self.offsets),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of every word; see `hash_strings`."""
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across tasks."""
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine the arrays element-wise into order-sensitive 64-bit hashes."""
    combined = first.astype(np.uint64)
    for other in others:
        combined *= _MULTIPLIER
        combined += other
    return combined


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every full sliding window of ``ngram_size`` consecutive values."""
    count = max(len(hashes) - ngram_size + 1, 0)
    return combine_hashes(
        *(hashes[shift : shift + count] for shift in range(ngram_size))
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)
