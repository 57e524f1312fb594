"""Detect benchmark contamination in documents of any length.

Each sliding window of a document, sized to roughly match a benchmark item, gets a SimHash fingerprint. A
multi-index returns all item windows within a Hamming radius, and the passage around each candidate is verified
against the full item using the exact weighted Jaccard similarity of their word shingles. A passage that quotes an
item, or a contiguous `min_similarity` fraction of its shingles, has a window at distance zero and is never missed.

Case, punctuation and whitespace are ignored. Null texts are treated as empty. Items shorter than one shingle never
match, since they would produce false positives. Items are deduplicated, and each document row is evaluated on its
text alone. An empty benchmark flags no documents.
"""

import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    octet_length,
    sha2,
    shiftright,
    sort_array,
    unhex,
    xxhash64,
)

from forecourt.llm.corpus import unique_column_name
from forecourt.llm.texts import (
    WHITE_SPACE,
    WordBatch,
    map_texts,
    sanitize_text,
    build_separator_table,
    split_words,
)
from forecourt.llm.window_index import (
    MAX_WINDOW_WORDS,
    HammingIndex,
    window_fingerprints,
)
from forecourt.operators.frames import skew_join_lookup, union_all
from forecourt.operators.ordering import Running, with_running
from forecourt.session import checkpointed, stored

# Approximate size of each broadcast benchmark block. A larger benchmark needs one document scan per block.
BLOCK_BYTES = 4 << 20

# Per-item overhead on top of the text: an id and an offset.
BYTES_PER_ITEM = 16

# Adjacent windows produce the same candidate passage, so similarity results are kept in an LRU cache of this size.
PASSAGE_CACHE_SIZE = 1 << 16

LEAKS_SCHEMA = (
    "array<struct<item_id: long, similarity: double, first_word: long, n_words: long>>"
)
LEAK_ARROW_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "similarity": pa.float64(),
        "first_word": pa.int64(),
        "n_words": pa.int64(),
    }
)

WORD_SEPARATOR_TABLE = build_separator_table(WHITE_SPACE + string.punctuation.encode())
NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7f\pL\pN\pM]+"


@dataclass(frozen=True)
class MatchConfig:
    """Leak detection settings: shingle size, similarity threshold and Hamming radius for candidate windows."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 7

    def __post_init__(self):
        if (
            self.shingle_words < 2
            or not 0 < self.min_similarity <= 1
            or self.radius < 0
        ):
            raise ValueError(
                f"{self} needs two or more words, a similarity in (0, 1] and a radius of 0 or more."
            )

    def window_size(self, item_words: int) -> int:
        """Return the shortest quotation length that counts as a leak, rounded down so similar items share a size."""
        n_shingles = math.ceil(
            self.min_similarity * (item_words - self.shingle_words + 1)
        )
        min_words = min(n_shingles + self.shingle_words - 1, MAX_WINDOW_WORDS)
        dropped_bits = max(min_words.bit_length() - 3, 0)
        return min_words >> dropped_bits << dropped_bits


def _split_normalized_words(texts: pa.Array) -> WordBatch:
    return split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), NON_ASCII_SEPARATOR_PATTERN, " "
        ),
        WORD_SEPARATOR_TABLE,
    )


def weighted_similarity(left: Sequence[bytes], right: Sequence[bytes]) -> float:
    """Return the Jaccard similarity of two shingle multisets, weighted by length so short words count less."""
    intersection = sum(
        len(shingle) * count
        for shingle, count in (Counter(left) & Counter(right)).items()
    )
    return intersection / (sum(map(len, left)) + sum(map(len, right)) - intersection)


class BenchmarkIndex:
    """Index of benchmark item windows, grouped by window size, for matching against batches of documents."""

    def __init__(self, items: pa.Table, matching: MatchConfig):
        self._matching = matching
        self._item_ids = items["item_id"].to_pylist()
        self._words = words = _split_normalized_words(
            items["text"].combine_chunks().cast(pa.string())
        )
        sizes = [
            matching.window_size(n) if n >= matching.shingle_words else 0
            for n in words.counts.tolist()
        ]
        self._owners = item_indices = words.owners()
        size_by_word = np.array(sizes, np.int64)[item_indices]
        size_by_word[
            np.arange(len(item_indices)) + size_by_word > words.bounds[item_indices + 1]
        ] = 0

        starts = defaultdict(list)
        fingerprints = defaultdict(list)
        for size, offset, hashes in window_fingerprints(words, set(sizes) - {0}):
            selected = np.flatnonzero(
                size_by_word[offset : offset + len(hashes)] == size
            )
            starts[size].append(offset + selected)
            fingerprints[size].append(hashes[selected])
        self._starts = {size: np.concatenate(starts[size]) for size in starts}
        self._indexes = {
            size: HammingIndex(np.concatenate(fingerprints[size]), matching.radius)
            for size in starts
        }

    def _close_windows(
        self, words: WordBatch
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (size, text word offsets, item word offsets) for windows within the radius, in bounded batches."""
        for size, offset, hashes in window_fingerprints(words, self._indexes):
            index = self._indexes[size]
            for batch in index.lots(hashes):
                windows, entries = index.search(hashes[batch])
                if len(windows):
                    yield size, offset + batch.start + windows, self._starts[size][
                        entries
                    ]

    def _candidates(self, words: WordBatch) -> Iterator[list[int]]:
        """Yield [text index, item index, word offset where the item would start] for matching window pairs."""
        for size, windows, item_windows in self._close_windows(words):
            texts = np.searchsorted(words.bounds, windows, "right") - 1
            items = self._owners[item_windows]
            starts = windows - (item_windows - self._words.bounds[items])
            in_bounds = np.flatnonzero(windows + size <= words.bounds[texts + 1])
            ordered = np.stack([texts, items, starts])[
                :, in_bounds[np.lexsort([starts[in_bounds], items[in_bounds]])]
            ]
            yield from ordered[:, np.diff(ordered, prepend=-1).any(axis=0)].T.tolist()

    def _shingles(self, words: WordBatch, start: int, end: int) -> list[bytes]:
        starts = np.arange(start, end - self._matching.shingle_words + 1)
        return list(words.phrases(starts, starts + self._matching.shingle_words))

    def _passages(
        self, words: WordBatch, text_idx: int, item_idx: int, start: int
    ) -> Iterator[tuple[float, int, int]]:
        """Yield (similarity, first word, word count) for a candidate passage, trimmed to its overlap with the item.

        The passage is scored both as is and with padding on each side to allow for inserted words.
        """
        item_start, item_end = self._words.bounds[item_idx : item_idx + 2].tolist()
        text_start, text_end = words.bounds[text_idx : text_idx + 2].tolist()
        item_shingles = self._shingles(self._words, item_start, item_end)
        item_length = item_end - item_start
        item_shingle_set = set(item_shingles)
        for padding in (
            0,
            math.ceil(item_length * (1 - self._matching.min_similarity)),
        ):
            span_start = max(start - padding, text_start)
            shingles = self._shingles(
                words, span_start, min(start + item_length + padding, text_end)
            )
            if matches := [
                i for i, shingle in enumerate(shingles) if shingle in item_shingle_set
            ]:
                passage = shingles[matches[0] : matches[-1] + 1]
                n_words = len(passage) + self._matching.shingle_words - 1
                yield weighted_similarity(passage, item_shingles), span_start + matches[
                    0
                ] - text_start, n_words

    def leaks(self, texts: pa.Array) -> pa.Array:
        """Return each text's most similar passage per leaked item, breaking ties by earliest position."""
        words = _split_normalized_words(texts)
        best_matches = {}
        score_passages = lru_cache(PASSAGE_CACHE_SIZE)(
            lambda *candidate: list(self._passages(words, *candidate))
        )
        for text_idx, item_idx, start in self._candidates(words):
            # An earlier exact match cannot be improved on. Skipping avoids rescoring texts that repeat an item.
            if best_matches.get((text_idx, item_idx), (0, 0))[:2] <= (
                -1,
                start - words.bounds[text_idx],
            ):
                continue
            for similarity, first_word, n_words in score_passages(
                text_idx, item_idx, start
            ):
                if similarity >= self._matching.min_similarity:
                    sort_key = (-similarity, first_word, n_words)
                    best_matches[text_idx, item_idx] = min(
                        sort_key, best_matches.get((text_idx, item_idx), sort_key)
                    )
        leaks_by_text = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), (
            neg_similarity,
            first_word,
            n_words,
        ) in best_matches.items():
            leaks_by_text[text_idx].append(
                (self._item_ids[item_idx], -neg_similarity, first_word, n_words)
            )
        return pa.array(leaks_by_text, pa.list_(LEAK_ARROW_TYPE))


def _find_leaks(texts: pa.Array, block: Broadcast, matching: MatchConfig) -> pa.Array:
    # Workers reuse the broadcast value across tasks, so each worker builds the index only once.
    worker_cache = block.value
    if "index" not in worker_cache:
        worker_cache["index"] = BenchmarkIndex(worker_cache["items"], matching)
    return worker_cache["index"].leaks(texts)


def _split_benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split distinct items by cumulative size. A block holds one oversized item or at most twice `block_bytes`."""
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text(col("text")).alias("text")
    ).distinct()
    size = octet_length("text") + BYTES_PER_ITEM
    if (items.agg(F.sum(size)).first()[0] or 0) <= block_bytes:
        return [items]
    hashed = items.withColumn("hash", xxhash64(*items.columns))
    cumulative = with_running(
        hashed,
        [],
        ["hash", *items.columns],
        shiftright("hash", 54),
        end=Running(F.sum, size),
    )
    block_id_col = 2 * floor((col("end") - size) / block_bytes) + (
        size > block_bytes
    ).cast("int")
    assigned = checkpointed(
        cumulative.select(*items.columns, block_id_col.alias("number"))
    )
    block_ids = sorted(
        row.number for row in assigned.select("number").distinct().collect()
    )
    return [
        assigned.filter(col("number") == block_id).drop("number")
        for block_id in block_ids
    ]


def _broadcast_items(items: DataFrame) -> Broadcast:
    return items.sparkSession.sparkContext.broadcast({"items": items.toArrow()})


def _block_leaks_column(block: Broadcast, matching: MatchConfig) -> Column:
    return map_texts(
        col("text"), partial(_find_leaks, block=block, matching=matching), LEAKS_SCHEMA
    )


def _find_leaks_by_digest(
    docs: DataFrame, digest: Column, blocks: Sequence[DataFrame], matching: MatchConfig
) -> DataFrame:
    """Return `leaks` for each distinct contaminated text. Each pass materializes only its deduplicated matches."""
    block_results = []
    for block in map(_broadcast_items, blocks):
        scanned = docs.select(
            digest.alias("digest"), _block_leaks_column(block, matching).alias("leaks")
        )
        block_results.append(
            stored(
                scanned.select("digest", explode("leaks").alias("leak")).distinct(),
                "block-leaks",
            )
        )
        block.destroy()
    return stored(
        union_all(block_results)
        .groupBy("digest")
        .agg(collect_list("leak").alias("leaks")),
        "leaks",
    )


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    output_col: str = "leaks",
    matching: MatchConfig = MatchConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Set `output_col` to the array of benchmark items leaked by each document, sorted by `item_id`.

    Each entry has the `similarity` of the best passage and its span as `first_word` (zero-based) and `n_words`.
    A single-block benchmark is matched without shuffling the documents. With multiple blocks, the documents are
    scanned once per block and the matches are joined back at the end. Both paths return the same result.
    """
    blocks = _split_benchmark_blocks(benchmark, block_bytes)
    if len(blocks) == 1:
        return docs.withColumn(
            output_col,
            sort_array(
                array_distinct(
                    _block_leaks_column(_broadcast_items(blocks[0]), matching)
                )
            ),
        )

    join_key = unique_column_name(docs, "digest")
    leaks_col = unique_column_name(docs, "leaks")
    digest = unhex(sha2(sanitize_text(col("text")), 256))
    matches = _find_leaks_by_digest(docs, digest, blocks, matching).toDF(
        join_key, leaks_col
    )
    joined = skew_join_lookup(
        docs.withColumn(join_key, digest), matches, [join_key], "left"
    )
    return joined.withColumn(
        output_col, sort_array(array_distinct(coalesce(leaks_col, array())))
    ).drop(join_key, leaks_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows that leak any benchmark item, preserving the input schema."""
    leaks_col = unique_column_name(docs, "items")
    return (
        with_leaks(docs, benchmark, leaks_col, matching)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )
