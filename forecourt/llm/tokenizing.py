"""Encode batches of texts as token ids with the `tokenizers` library, caching the ids of each word.

A byte-level BPE tokenizer never merges across a word boundary, so a text's ids are its words' ids concatenated.
Most words recur, and a cache lookup is many times faster than encoding them again.
"""

import json
import os
import re
import string
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from forecourt.llm.texts import (
    SPACE,
    to_numpy_mask,
    bounded_slices,
    lengths_to_offsets,
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    text_slices,
)
from forecourt.sources import filesystem

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# A worker evicts its least frequently used words when the cached words and their ids exceed this size.
MEMORY_BYTES = 16 << 20

# Overhead per cached word, on top of its bytes and ids: two offsets and a usage count.
BYTES_PER_ENTRY = 24

# The tokenizer's `Encoding` objects are large, so limit the amount of text per call.
BYTES_PER_CALL = 64 << 10

# The tokenizer has a fixed overhead per input, so up to this many uncached words are concatenated into one.
WORDS_PER_RUN = 32

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
MULTIBYTE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"

# An ideographic comma or full stop, or a full-width comma, after one of the ideographs from U+5000 to U+8FFF.
CJK_PUNCTUATION_PATTERNS = [
    re.compile(mark.encode() + rb"(?<=[\xe5-\xe8].{5})") for mark in "、。，"
]


def default_tokenizer_file() -> str:
    """Return the URI of the 50k byte-level BPE vocabulary in the local directory `TOKENIZER_DIR`."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"


def _uses_byte_level_pretokenizer(definition: dict) -> bool:
    """Return whether a tokenizer splits text only by the byte-level regex, as `_find_word_boundaries` assumes."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    uses_regex = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        uses_regex
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
    )


def _has_byte_level_vocabulary(model: dict) -> bool:
    """Return whether a model has a token for every byte and represents tokens with one character per byte."""
    has_affixes = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    return (
        "merges" in model
        and not has_affixes
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
    )


def _byte_membership_mask(data: bytes, characters: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in characters for byte in range(256))), bool
    )


def _find_word_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of the offsets, from 0 to `len(data)`, where the byte-level regex always starts a new match.

    Boundaries fall before whitespace that follows non-whitespace, before punctuation that follows an ASCII letter or
    digit, and before matches of `CJK_PUNCTUATION_PATTERNS`. This keeps long numeric tables and Chinese text from
    reaching the tokenizer unsplit.
    """
    byte_values = np.frombuffer(data, np.uint8)
    is_non_space = (byte_values > SPACE) & (
        (byte_values < 0x80)
        | ~np.roll(_byte_membership_mask(data, MULTIBYTE_SPACE_BYTES), 1)
    )
    is_alnum = _byte_membership_mask(
        data, (string.ascii_letters + string.digits).encode()
    )
    is_punctuation = _byte_membership_mask(data, string.punctuation.encode())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_non_space[:-1] & _byte_membership_mask(data, b" \n")[1:]
        | is_alnum[:-1] & is_punctuation[1:]
    )
    is_boundary[
        [
            match.start()
            for pattern in CJK_PUNCTUATION_PATTERNS
            for match in pattern.finditer(data)
        ]
    ] = True
    return is_boundary


def _trim_word_cache(
    words: pa.Array, ids: pa.Array, uses: np.ndarray, max_bytes: int
) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Keep the most frequently used words that fit in `max_bytes`, halving their counts so stale entries age out."""
    entry_sizes = (
        pc.binary_length(words).to_numpy()
        + 4 * pc.list_value_length(ids).to_numpy()
        + BYTES_PER_ENTRY
    )
    order = np.argsort(-uses, kind="stable")
    retained_indices = order[np.cumsum(entry_sizes[order]) <= max_bytes]
    return (
        words.take(retained_indices),
        ids.take(retained_indices),
        uses[retained_indices] // 2,
    )


class TextEncoder:
    """A tokenizer for use inside Spark tasks. It does not add special tokens, truncate or pad."""

    def __init__(
        self, spark: SparkSession, tokenizer_file: str, special_as_text: bool = False
    ):
        """Load the tokenizer definition. With `special_as_text`, special tokens in the input are encoded as plain text."""
        definition = filesystem.read_text(spark, tokenizer_file)
        config = json.loads(definition)
        self._special_as_text = special_as_text
        self._by_words = _uses_byte_level_pretokenizer(
            config
        ) and _has_byte_level_vocabulary(config["model"])
        self._added_tokens = [
            token["content"] for token in config.get("added_tokens", [])
        ]
        # Workers reuse a broadcast value across tasks, so the word cache stored in it persists too.
        self._shared: Broadcast = spark.sparkContext.broadcast(
            {"definition": definition}
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            tokenizer = Tokenizer.from_str(worker_state["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            tokenizer.encode_special_tokens = self._special_as_text
            worker_state["tokenizer"] = tokenizer
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return worker_state["tokenizer"]

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        worker_state = self._shared.value
        if "token_bytes" not in worker_state:
            vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
            lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
            lengths[list(vocabulary.values())] = list(map(len, vocabulary))
            worker_state["token_bytes"] = lengths
        return worker_state["token_bytes"]

    def _ask_library(self, texts: pa.Array) -> pa.LargeListArray:
        lengths, ids = [], [np.empty(0, np.uint32)]
        for row_slice in bounded_slices(
            lengths_to_offsets(pc.binary_length(texts).to_numpy()), BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[row_slice].to_pylist(), add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            lengths += map(len, id_lists)
            ids.append(np.fromiter(chain.from_iterable(id_lists), np.uint32))
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(lengths), np.concatenate(ids)
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Return each word's ids. Adjacent words that cannot merge are encoded together, then split by byte length."""
        data, word_offsets = to_bytes_and_offsets(words)
        if not self._by_words or any(
            token.encode() in data for token in self._added_tokens
        ):
            return self._ask_library(words)
        is_run_start = ~_find_word_boundaries(data)[word_offsets]
        is_run_start[::WORDS_PER_RUN] = True
        ids = self._ask_library(
            from_bytes_and_offsets(data, word_offsets[is_run_start])
        ).values
        token_offsets = lengths_to_offsets(self._token_bytes[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_offsets, word_offsets), ids
        )

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        """Return the ids of distinct words from the cache, encoding and caching any misses."""
        worker_state = self._shared.value
        empty_cache = words[:0], self._ask_library(words[:0]), np.zeros(0, np.int64)
        cached_words, cached_ids, uses = worker_state.pop("memory", empty_cache)
        # Hashing the batch's few words and probing with the many cached ones is cheaper than the reverse.
        batch_indices = pc.index_in(cached_words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            to_numpy_mask(batch_indices.is_valid())
        )
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(cached_words) + np.arange(len(miss_indices))
        new_words = words.take(miss_indices)
        cached_words = pa.concat_arrays([cached_words, new_words])
        cached_ids = pa.concat_arrays([cached_ids, self._encode_words(new_words)])
        uses = np.pad(uses, (0, len(miss_indices)))
        uses[cache_indices] += 1
        cache = cached_words, cached_ids, uses
        is_full = sum(array.nbytes for array in cache) > MEMORY_BYTES
        worker_state["memory"] = (
            _trim_word_cache(*cache, MEMORY_BYTES // 3) if is_full else cache
        )
        return cached_ids.take(cache_indices)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending `end_id` to each. Return the concatenated ids and the count per text."""
        data, text_offsets = to_bytes_and_offsets(texts)
        # An added token may span a word boundary, so a text that contains one is not split.
        skip_split = np.full(len(texts), not self._by_words)
        for token in self._added_tokens:
            if token.encode() in data:
                skip_split |= to_numpy_mask(pc.match_substring(texts, token))
        is_boundary = _find_word_boundaries(data)
        is_boundary[:-1] &= (
            ~np.repeat(skip_split, np.diff(text_offsets)) if skip_split.any() else True
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = from_bytes_and_offsets(data, word_offsets).dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        id_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return (
            np.insert(encoded.values.to_numpy(), id_offsets[1:], end_id),
            np.diff(id_offsets) + 1,
        )

    def encode_slices(
        self, texts: pa.Array, end_id: int
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Run `encode` on a batch of any size in bounded memory, yielding each row slice with its ids and lengths."""
        for row_slice in text_slices(texts):
            yield row_slice, *self.encode(texts[row_slice], end_id)
