"""Suffix arrays for finding long repeated substrings in token streams."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from yearbook.llm.words import lengths_to_offsets, concat_ranges


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, using prefix doubling.

    Each pass sorts only the suffixes that are still tied (Larsson and Sadakane, "Faster suffix sorting", 2007).
    """
    n_tokens = len(tokens)
    suffixes = np.arange(n_tokens)
    unresolved = np.arange(n_tokens)
    # The sentinel rank after the last token stays 0, so a suffix sorts before longer ones that start with it.
    ranks = np.zeros(n_tokens + 1, np.int64)
    keys, prefix_length = tokens, 1
    while len(unresolved):
        order = np.argsort(keys)
        suffixes[unresolved], keys = suffixes[unresolved][order], keys[order]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes[unresolved]] = np.maximum.accumulate(
            np.where(is_group_start[:-1], unresolved + 1, 0)
        )
        unresolved = unresolved[~(is_group_start[:-1] & is_group_start[1:])]
        tied = suffixes[unresolved]
        keys = (
            ranks[tied] * (n_tokens + 1)
            + ranks[np.minimum(tied + prefix_length, n_tokens)]
        )
        prefix_length = 2 * prefix_length
    return suffixes


class Intervals(NamedTuple):
    """Suffix array intervals whose suffixes share a long prefix.

    ``tokens`` holds each prefix as bytes, and ``pages`` its distinct page count. ``starts``, ``lengths`` and
    ``owners`` hold the position, length and interval index of each occurrence. To merge several streams, sort
    their intervals by ``tokens`` and sum ``pages`` for equal prefixes.
    """

    tokens: pa.Array
    pages: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(
        cls,
        tokens: np.ndarray,
        token_sizes: np.ndarray,
        page_ids: np.ndarray,
        min_size: int,
    ) -> Self:
        """Build intervals for substrings that lie within one page and whose ``token_sizes`` total at least ``min_size``.

        Only the shortest such substrings starting and ending at each token are listed, since they cover every
        longer repeat. ``page_ids`` holds each token's page number, in ascending order.
        """
        offsets = lengths_to_offsets(token_sizes)
        positions = np.arange(len(tokens))
        starts = np.concatenate(
            [positions, np.searchsorted(offsets, offsets[1:] - min_size, "right") - 1]
        )
        ends = np.concatenate(
            [np.searchsorted(offsets, offsets[:-1] + min_size) - 1, positions]
        )
        padded_page_ids = np.append(page_ids, -1)
        starts, ends = (
            bounds[padded_page_ids[starts] == padded_page_ids[ends]]
            for bounds in (starts, ends)
        )

        # Among prefixes of the same length, duplicates are adjacent in suffix order.
        suffixes = suffix_array(tokens)
        lengths, ranks = np.divmod(
            np.unique((ends - starts + 1) << 32 | np.argsort(suffixes)[starts]), 2**32
        )
        starts = suffixes[ranks]
        buffers = (
            lengths_to_offsets(lengths) * tokens.itemsize,
            tokens[concat_ranges(starts, lengths)],
        )
        prefixes = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
        )
        is_first = np.ones(len(starts), bool)
        is_first[1:] = pc.not_equal(prefixes[1:], prefixes[:-1]).to_numpy(
            zero_copy_only=False
        )
        interval_ids = np.cumsum(is_first) - 1
        interval_page_pairs = np.unique(interval_ids << 32 | page_ids[starts])
        return cls(
            prefixes.filter(is_first).cast(pa.binary()),
            np.bincount(interval_page_pairs >> 32),
            starts,
            lengths,
            interval_ids,
        )

    def spread(self, page_counts: np.ndarray, n_tokens: int) -> np.ndarray:
        """Return, for each token, the highest page count of any interval that covers it, with a minimum of 1."""
        max_counts = np.ones(n_tokens, np.int64)
        np.maximum.at(
            max_counts,
            concat_ranges(self.starts, self.lengths),
            np.repeat(page_counts[self.owners], self.lengths),
        )
        return max_counts
