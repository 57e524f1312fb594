"""Compute word, symbol and repetition counts per text. Words are delimited by ASCII whitespace."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from forecourt.llm.texts import (
    SPACE,
    WordBatch,
    count_characters,
    map_texts,
    ranges,
    split_words,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 5

# Each code point has exactly one byte that is not a UTF-8 continuation byte.
NON_SPACE_LEAD_BYTES = bytes(
    byte for byte in range(256) if byte >> 6 != 0b10 and byte != SPACE
)

STATISTICS = (
    *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
    *("n_lines", "n_capitals", "n_marks", "n_echoes"),
)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines per text."""
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = pc.match_substring_regex(lines.flatten(), r"[^\x20\x09-\x0D]")
    text_indices = pc.list_parent_indices(lines).filter(is_non_blank).to_numpy()
    line_ids = (
        lines.flatten().filter(is_non_blank).dictionary_encode().indices.to_numpy()
    )
    distinct_line_text_indices = np.unique(text_indices << 32 | line_ids) >> 32
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        distinct_line_text_indices, minlength=len(texts)
    )


def _count_consecutive_duplicate_words(
    words: WordBatch, word_ids: np.ndarray
) -> np.ndarray:
    """Count the words in each text that equal the preceding word."""
    return words.count_per_text(
        (np.diff(word_ids, prepend=-1) == 0)
        & (np.diff(words.owners(), prepend=-1) == 0)
    )


def _count_repeated_ngram_words(words: WordBatch, word_ids: np.ndarray) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    starts = ranges(words.bounds[:-1], np.maximum(words.counts - REPEAT_WORDS + 1, 0))
    ngrams = np.column_stack(
        [
            words.owners()[starts],
            *(word_ids[offset:][starts] for offset in range(REPEAT_WORDS)),
        ]
    )
    ngram_keys = pa.Array.from_buffers(
        pa.binary(4 * (REPEAT_WORDS + 1)), len(starts), [None, pa.py_buffer(ngrams)]
    )
    ngram_ids = ngram_keys.dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    in_repeated_ngram = np.zeros(len(word_ids), bool)
    in_repeated_ngram[repeated_starts[:, None] + np.arange(REPEAT_WORDS)] = True
    return words.count_per_text(in_repeated_ngram)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    _, word_ids = words.vocabulary()
    n_lines, n_distinct_lines = _count_lines(texts)
    counts = {
        "n_words": words.counts,
        "word_chars": count_characters(words, NON_SPACE_LEAD_BYTES),
        "n_symbols": count_characters(words, SYMBOLS),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeated_ngram_words(words, word_ids),
        "n_lines": n_lines,
        "n_capitals": count_characters(words, string.ascii_uppercase.encode()),
        "n_marks": count_characters(words, string.punctuation.encode()),
        "n_echoes": _count_consecutive_duplicate_words(words, word_ids),
    }
    return pa.StructArray.from_arrays([counts[name] for name in STATISTICS], STATISTICS)


def text_statistics(text: Column) -> Column:
    """Return a struct with the `STATISTICS` fields, all of which are zero for null or blank text.

    `word_chars` counts code points in words, `n_symbols` characters in `SYMBOLS`, `n_capitals` the letters A-Z and
    `n_marks` ASCII punctuation. `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate an earlier
    line. `n_repeat_words` counts words covered by a repeated 5-gram, including its first occurrence.
    `n_echoes` counts words that equal the preceding word.
    """
    return map_texts(
        text,
        _compute_statistics,
        f"struct<{', '.join(f'{name}: long' for name in STATISTICS)}>",
    )
