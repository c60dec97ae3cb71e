"""Text tokenization with the tokenizers library, using a cache to avoid re-encoding repeated words."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from yearbook.llm.words import hash_strings, lengths_to_offsets

# Stop adding to the cache once pieces and their ids use this much memory; by then it holds the common pieces.
_CACHE_BYTES = 48 * 2**20
_PIECES_PER_BATCH = 2048
_IDS = pa.list_(pa.uint32())
# The UTF-8 leading bytes of all Unicode whitespace characters.
_SPACE_STARTS = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class TextEncoder:
    """Produces the same ids as tokenizing whole texts, without special tokens, truncation or padding.

    A byte-level tokenizer always splits at the space before a word and after its last letter. Texts are split at
    these boundaries, and each distinct piece is encoded once and cached. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._starts_word, self._ends_word = _build_split_masks(
            json.loads(self._definition)
        )
        self._cache = _PieceCache()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each. Texts must not be null."""
        pieces, text_offsets = self._cut(texts)
        dict_encoded = pieces.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary
        hashes = hash_strings(dict_encoded.dictionary)
        cache_hits, cached_ids = self._cache.find(distinct_pieces, hashes)
        cache_misses = np.delete(np.arange(len(distinct_pieces)), cache_hits)
        batches = np.array_split(
            cache_misses, len(cache_misses) // _PIECES_PER_BATCH + 1
        )
        new_ids = pa.concat_arrays(
            [self._tokenize(distinct_pieces.take(batch)) for batch in batches]
        )
        self._cache.add(
            distinct_pieces.take(cache_misses), hashes[cache_misses], new_ids
        )

        row_indices = np.argsort(np.concatenate([cache_hits, cache_misses]))[
            dict_encoded.indices.to_numpy()
        ]
        ids = pa.concat_arrays([cached_ids, new_ids]).take(row_indices)
        return ids.values.to_numpy(), np.diff(ids.offsets.to_numpy()[text_offsets])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core, but by default the library starts a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def _cut(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Split the texts, returning all pieces and the index of each text's first piece."""
        data, offsets = _strings_to_buffers(texts)
        # Spaces, digits and common punctuation all come before the letters in ASCII.
        positions = np.flatnonzero(data[1:-1] < ord("A")) + 1
        is_after_word = (
            _IS_LETTER[data[positions - 1]] & self._ends_word[data[positions]]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[positions] = self._is_before_word(data, positions) | is_after_word
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return _strings_from_buffers(data, boundaries), np.searchsorted(
            boundaries, offsets
        )

    def _tokenize(self, pieces: pa.StringArray) -> pa.ListArray:
        """Tokenize pieces, concatenating them at safe split points since per-input overhead exceeds a word's cost."""
        data, offsets = _strings_to_buffers(pieces)
        candidates = 1 + np.flatnonzero(np.diff(offsets[1:]) > 1)
        merge_indices = candidates[self._is_before_word(data, offsets[candidates])]
        if len(merge_indices):
            ids = self._tokenize_each(
                _strings_from_buffers(data, np.delete(offsets, merge_indices))
            ).values
            token_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
            if token_offsets[-1] == len(data):
                return pa.ListArray.from_arrays(
                    np.searchsorted(token_offsets, offsets).astype(np.int32), ids
                )
        return self._tokenize_each(pieces)

    def _tokenize_each(self, texts: pa.StringArray) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _IDS)

    def _is_before_word(self, data: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return (data[positions] == ord(" ")) & self._starts_word[data[positions + 1]]


class _PieceCache:
    """A cache of token ids per piece, with lookup by binary search over sorted hashes."""

    def __init__(self):
        self._pieces = pa.array([""])
        self._ids = pa.array([[]], _IDS)
        self._hashes = hash_strings(self._pieces)
        self._rows = np.zeros(1, np.int32)

    def __len__(self) -> int:
        return len(self._pieces)

    def find(
        self, pieces: pa.StringArray, hashes: np.ndarray
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return the indices and token ids of cache hits. Pieces are compared by value to rule out hash collisions."""
        order = np.argsort(hashes)
        row_indices = self._rows.take(
            np.searchsorted(self._hashes, hashes[order]), mode="clip"
        )
        is_hit = pc.equal(self._pieces.take(row_indices), pieces.take(order)).to_numpy(
            zero_copy_only=False
        )
        return order[is_hit], self._ids.take(row_indices[is_hit])

    def add(
        self, pieces: pa.StringArray, hashes: np.ndarray, ids: pa.ListArray
    ) -> None:
        """Add new pieces unless the cache is full."""
        if self._pieces.nbytes + self._ids.nbytes < _CACHE_BYTES:
            order = np.argsort(hashes)
            insert_positions = np.searchsorted(self._hashes, hashes[order])
            self._hashes = np.insert(self._hashes, insert_positions, hashes[order])
            self._rows = np.insert(self._rows, insert_positions, len(self) + order)
            self._pieces, self._ids = pa.concat_arrays(
                [self._pieces, pieces]
            ), pa.concat_arrays([self._ids, ids])


def _strings_to_buffers(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' bytes, and their offsets within it."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def _build_split_masks(config: dict) -> tuple[np.ndarray, np.ndarray]:
    """Build two masks of safe split points, indexed by byte value.

    The first allows a split before a space followed by the byte. The second allows one between a letter and the byte.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            " " in token["content"] or token.get("rstrip") or token.get("single_word")
            for token in added_tokens
        )
    )
    # Added tokens are matched before pre-tokenization, so no split may touch one.
    reserved_bytes = [
        byte for token in added_tokens for byte in token["content"].encode()
    ]
    starts_word, ends_word = np.full((2, 256), is_plain_byte_level, bool)
    starts_word[_SPACE_STARTS + reserved_bytes] = False
    ends_word[reserved_bytes] = False
    return starts_word, ends_word
