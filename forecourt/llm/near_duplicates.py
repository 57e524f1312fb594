"""Cluster and deduplicate documents by the Hamming distance between SimHash fingerprints (Charikar, 2002).

Null texts are treated as empty. All texts with no words have fingerprint zero and so share a cluster. Every row
counts as a document, even if its `doc_id` is duplicated or null. Rows with a null id sort last in their cluster.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, struct, xxhash64

from forecourt.llm.corpus import unique_column_name
from forecourt.llm.gray_index import build_hamming_edges
from forecourt.llm.texts import (
    WHITE_SPACE,
    map_texts,
    ranges,
    build_separator_table,
    split_words,
)
from forecourt.operators.frames import skew_join_lookup
from forecourt.operators.graphs import with_leaders
from forecourt.session import stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# This seed makes shingle hashes match Spark's built-in `xxhash64`.
HASH_SEED = 42

LOWERCASE_WORD_TABLE = build_separator_table(WHITE_SPACE).lower()
NIBBLE_BITS = np.arange(16)[:, None] >> np.arange(4) & 1


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = split_words(texts, LOWERCASE_WORD_TABLE)
    n_shingles = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), n_shingles)
    starts = ranges(words.bounds[:-1], n_shingles)
    shingles = words.phrases(
        starts, np.minimum(starts + shingle_words, words.bounds[text_indices + 1])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, len(starts)
    )

    # Counting by nibble takes a quarter as many passes as counting bit by bit.
    bin_offsets, hashes = text_indices * 16, hashes.view(np.int64)
    histograms = (
        np.bincount(bin_offsets + (hashes >> shift & 15), minlength=16 * len(texts))
        for shift in range(0, 64, 4)
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 16) @ NIBBLE_BITS for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little").view("<i8")
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a long. A bit is set if it is set in the XXH64 of more than half the shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts, and a text
    shorter than `shingle_words` is treated as a single shingle.
    """
    return map_texts(text, partial(_fingerprints, shingle_words=shingle_words), "long")


def _cluster_fingerprints(
    fingerprinted: DataFrame, max_distance: int, *agg_exprs: Column
) -> DataFrame:
    """Return one row per fingerprint with its cluster's `leader`. Duplicates are aggregated before the search."""
    distinct = stored(
        fingerprinted.groupBy("fingerprint").agg(*agg_exprs), "distinct-fingerprints"
    )
    return with_leaders(
        distinct, "fingerprint", build_hamming_edges(distinct, max_distance)
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id` and `fingerprint` with the `component_id` and `component_size` of its cluster.

    A cluster is a connected component of fingerprints within `max_distance` bits. Its id is its smallest
    `doc_id`, or null if all its ids are null. Empty input produces no rows.
    """
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprinted = stored(docs.select("doc_id", fingerprint), "fingerprints")
    members = _cluster_fingerprints(
        fingerprinted,
        max_distance,
        F.min("doc_id").alias("first"),
        count("*").alias("copies"),
    )
    components = members.groupBy("leader").agg(
        F.min("first").alias("component_id"), F.sum("copies").alias("component_size")
    )
    by_fingerprint = skew_join_lookup(
        members.select("fingerprint", "leader"), components, ["leader"]
    )
    return skew_join_lookup(fingerprinted, by_fingerprint, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest `doc_id` in each `near_duplicate_groups` cluster, with all its columns.

    Ties on `doc_id` are broken by text hash. If the texts are also equal, an arbitrary one of those rows is kept.
    """
    row_key = unique_column_name(docs, "row")
    keyed = docs.withColumn(row_key, concat_ws(":", "doc_id", xxhash64("text")))
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", row_key)
    fingerprinted = keyed.select(
        sort_key.alias("rank"), simhash(col("text"), shingle_words).alias("fingerprint")
    )
    members = _cluster_fingerprints(
        fingerprinted, max_distance, F.min("rank").alias("rank")
    )
    representatives = members.groupBy("leader").agg(
        F.min("rank")[row_key].alias(row_key)
    )
    return (
        keyed.dropDuplicates([row_key])
        .join(representatives.select(row_key), row_key)
        .drop(row_key)
    )
