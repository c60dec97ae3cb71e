"""Exact counts of a text's words, symbols, duplicate lines and repeated n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from yearbook.llm.tasks import map_texts
from yearbook.llm.words import TokenizedTexts, lengths_to_offsets

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Characters typical of markup and spam.
SYMBOLS = "#*$%&|<>"


def count_repetition(text: Column | str, window_words: int = 8) -> Column:
    """Return a struct of `COUNTS` computed over each full text. All counts are 0 for a null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_dup_lines`` counts the
    non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any window of
    ``window_words`` words that occurs more than once in the text, including its first occurrence.
    """
    return map_texts(
        text,
        _count,
        f"STRUCT<{', '.join(f'{name} BIGINT' for name in COUNTS)}>",
        window_words,
    )


def _count(texts: pa.Array, window_words: int) -> pa.Array:
    words = TokenizedTexts.of(texts)
    counts = [
        words.lengths,
        _sum_by_text(pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words),
        pc.count_substring_regex(texts, f"[{SYMBOLS}]").cast(pa.int64()),
        _count_duplicate_lines(texts),
        _sum_by_text(_repeated_window_mask(words, window_words), words),
    ]
    return pa.StructArray.from_arrays(counts, COUNTS)


def _sum_by_text(values: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[words.offsets])


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    text_indices = lines.value_parent_indices().to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    keys = np.sort((text_indices << 32 | codes)[has_word[codes]])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _repeated_window_mask(words: TokenizedTexts, width: int) -> np.ndarray:
    """Return a mask of the words covered by a repeated window. Nothing is hashed, so there are no collisions.

    Uses prefix doubling: identical windows in a text share an id, and a longer window is keyed by the ids of the two
    shorter ones that cover it. It can repeat only if both do, so prose has few candidates after the first iterations.
    """
    text_indices = np.repeat(np.arange(len(words.lengths)), words.lengths)
    starts = np.arange(len(text_indices))
    keys = text_indices << 32 | words.codes
    length = 1
    while True:
        _, group_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = counts[group_ids] > 1
        starts = starts[is_repeated]
        if length == width:
            break
        window_ids = np.full(len(text_indices), -1)
        shift = min(length, width - length)
        window_ids[starts], length = group_ids[is_repeated], length + shift
        starts = starts[starts + length <= words.offsets[text_indices[starts] + 1]]
        starts = starts[window_ids[starts + shift] >= 0]
        keys = window_ids[starts] << 32 | window_ids[starts + shift]
    covered = np.zeros(len(text_indices), bool)
    for shift in range(width):
        covered[starts + shift] = True
    return covered
