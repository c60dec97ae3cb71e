"""Document-level statistics that distinguish prose from low-quality text in any space-delimited language."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from yearbook.llm.tasks import map_texts
from yearbook.llm.words import TokenizedTexts, hash_ngrams
from yearbook.plans.tasks import to_lists

# Regex patterns for word categories. The fraction of a text's words in each category is one of its statistics.
WORD_KINDS = {
    "with_symbols": r"""[^\pL\pM\pN.,;:'’"()?-]""",
    "only_symbols": r"^[^\pL\pN]*$",
    "in_capitals": r"^\PL*\p{Lu}{2}\P{Ll}*$",
    "short": r"^\pL{1,3}[.,]?$",
    "ending_a_clause": r"[.,;:?]$",
}
# Cap word lengths and smooth ratios with a pseudocount of ordinary words, so that a single address or code
# cannot dominate the statistics of a very short text.
_LONGEST_WORD = 16
_PRIOR_WORDS = 10


def text_statistics(text: Column | str) -> Column:
    """Compute an array of statistics for each text, transformed to be closer to normally distributed.

    Word count, words per line, and the mean and standard deviation of word length are log-transformed. An arcsine
    square root transform is applied to the ratios of each of `WORD_KINDS`, consecutive duplicate words, repeated
    words and repeated trigrams. Null is treated as an empty string.
    """
    return map_texts(text, _statistics, "ARRAY<DOUBLE>")


def _statistics(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    text_indices = np.repeat(np.arange(len(texts)), words.lengths)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts))

    word_lengths = np.minimum(
        pc.utf8_length(words.vocabulary).to_numpy(), float(_LONGEST_WORD)
    )[words.codes]
    mean_length, mean_square = (
        sum_per_text(values) / np.maximum(words.lengths, 1)
        for values in (word_lengths, word_lengths**2)
    )
    line_counts = pc.count_substring(texts, "\n").to_numpy() + 1
    size_stats = [
        words.lengths,
        words.lengths / line_counts,
        mean_length,
        np.sqrt(np.maximum(mean_square - mean_length**2, 0)),
    ]

    category_masks = [
        pc.match_substring_regex(words.vocabulary, pattern)
        for pattern in WORD_KINDS.values()
    ]
    counts = [
        sum_per_text(mask.to_numpy(zero_copy_only=False)[words.codes])
        for mask in category_masks
    ]
    repeats_previous = (words.codes[1:] == words.codes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    counts += [
        np.bincount(text_indices[1:][repeats_previous], minlength=len(texts)),
        _count_repeated_ngrams(words, 1),
        _count_repeated_ngrams(words, 3),
    ]
    ratios = np.array(counts) / (words.lengths + _PRIOR_WORDS)
    return to_lists(
        np.column_stack([*np.log1p(size_stats), *np.arcsin(np.sqrt(ratios))])
    )


def _count_repeated_ngrams(words: TokenizedTexts, n: int) -> np.ndarray:
    """Count the word n-grams in each text that duplicate an earlier n-gram in the same text."""
    ngram_hashes = hash_ngrams(words.codes.astype(np.uint64), n)
    repeat_counts = np.zeros(len(words.lengths))
    for text_index in np.flatnonzero(words.lengths > n):
        sorted_hashes = np.sort(
            ngram_hashes[
                words.offsets[text_index] : words.offsets[text_index + 1] - n + 1
            ]
        )
        repeat_counts[text_index] = np.count_nonzero(
            sorted_hashes[1:] == sorted_hashes[:-1]
        )
    return repeat_counts
