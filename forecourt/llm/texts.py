"""Vectorized operations on text batches, for use in Spark tasks. They avoid creating a Python object per word."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Intermediate arrays are many times larger than the input text, so Spark's batches are split into slices of this size.
SLICE_BYTES = 2 << 20

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"


def sanitize_text(text: Column) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Compute one value per text by applying `func` to batch slices in an Arrow UDF. Other columns stay in the JVM."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in text_slices(texts):
                yield func(texts[row_slice].cast(pa.string()))

    return arrow_udf(process_batches, return_type)(sanitize_text(text))


def bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices spanning at most `max_size`, as measured by `offsets`. An oversized row gets its own slice."""
    first = 0
    while first < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[first] + max_size, "right")) - 1,
            first + 1,
        )
        yield slice(first, end)
        first = end


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split texts into row slices of about `SLICE_BYTES` each."""
    return bounded_slices(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), SLICE_BYTES
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def count_between(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in `mask` between each pair of consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def to_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    list_array = pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary()))
    return pc.binary_join(list_array, b"")[0].as_py(), offsets


def from_bytes_and_offsets(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from `data` and `offsets`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def build_separator_table(separators: bytes) -> bytes:
    """Build a translation table for `split_words` that treats the given ASCII characters as word separators."""
    return bytes.maketrans(separators, b" " * len(separators))


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts, stored contiguously with one space after each word.

    Word i occupies `data` from `starts[i]` to `starts[i + 1]`. Text t contains the words from `bounds[t]`
    to `bounds[t + 1]`. End offsets are exclusive.
    """

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        encoded = from_bytes_and_offsets(self.data, self.starts).dictionary_encode()
        return (
            pc.ascii_rtrim(encoded.dictionary, " ").cast(pa.string()),
            encoded.indices.to_numpy(),
        )

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return count_between(mask, self.bounds)

    def phrases(self, first: np.ndarray, end: np.ndarray) -> Iterator[bytes]:
        """Return an iterator over the space-joined words in each range from `first` to `end` (exclusive)."""
        return map(
            self.data.__getitem__,
            map(slice, self.starts[first].data, (self.starts[end] - 1).data),
        )


def split_words(
    texts: pa.Array, table: bytes = build_separator_table(WHITE_SPACE)
) -> WordBatch:
    """Apply a byte translation table to the texts, then split them on spaces."""
    raw_bytes, offsets = to_bytes_and_offsets(
        pc.binary_join_element_wise(texts, "", " ")
    )
    data = np.frombuffer(raw_bytes.translate(table), np.uint8)
    in_word = data != SPACE
    after_word = np.roll(in_word, 1) & ~in_word
    word_bytes = data[in_word | after_word]
    starts = np.concatenate([[0], np.flatnonzero(word_bytes == SPACE) + 1])
    return WordBatch(
        word_bytes.tobytes(),
        starts,
        lengths_to_offsets(count_between(after_word, offsets)),
    )


def count_characters(words: WordBatch, characters: bytes) -> np.ndarray:
    """Count the bytes in each text's words that appear in `characters`."""
    mask = words.data.translate(bytes(byte in characters for byte in range(256)))
    return count_between(np.frombuffer(mask, bool), words.starts[words.bounds])


def to_numpy_mask(values: pa.Array) -> np.ndarray:
    """Convert a bit-packed Arrow boolean array to a NumPy mask."""
    return values.to_numpy(zero_copy_only=False)
