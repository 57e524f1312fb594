"""SimHash fingerprints of sliding word windows, and a multi-index for exact search within a Hamming radius."""

from collections.abc import Iterable, Iterator

import numpy as np

from forecourt.llm.texts import WordBatch, bounded_slices, lengths_to_offsets, ranges

# Each bit position has a one-byte counter, which is enough for the 255 bigrams in a window of this size.
MAX_WINDOW_WORDS = 256

# The bit counters for this many windows fit in the CPU cache.
WINDOWS_PER_STEP = 8192

# A search compares at most this many candidate pairs at once, unless a single query has more.
PAIRS_PER_STEP = 1 << 18

N_BLOCKS = 4
BLOCK_VALUES = 1 << 16


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def _hash_bigrams(words: WordBatch) -> np.ndarray:
    """Hash each pair of adjacent words, using only each word's length and its first and last eight bytes."""
    uint64_view = np.ndarray(
        len(words.data) + 1, "<u8", words.data + bytes(8), strides=(1,)
    )
    starts = words.starts[:-1]
    lengths = np.diff(words.starts) - 1
    word_keys = uint64_view[starts] << (8 * np.maximum(8 - lengths, 0)).view(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    word_keys[long_indices] += _splitmix64_finalize(
        uint64_view[starts[long_indices] + lengths[long_indices] - 8]
        + lengths[long_indices].view(np.uint64)
    )
    hashes = _splitmix64_finalize(word_keys)
    return _splitmix64_finalize(3 * hashes[:-1] + hashes[1:])


def window_fingerprints(
    words: WordBatch, sizes: Iterable[int]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield (size, first word index, fingerprints) for chunks of consecutive windows, covering every position and size.

    A bit is set if it is set in over half of the window's bigram hashes. Bit counts come from prefix sums, so each
    window costs one subtraction regardless of its size. Windows that cross text boundaries are included.
    """
    hashes, sizes = _hash_bigrams(words), list(sizes)
    for start in range(0, len(hashes), WINDOWS_PER_STEP):
        chunk = hashes[start : start + WINDOWS_PER_STEP + MAX_WINDOW_WORDS]
        # Eight one-byte counters are summed as one uint64. Carries between them cancel out on subtraction.
        prefix_sums = np.zeros((len(chunk) + 1, 8), np.uint64)
        np.cumsum(
            np.unpackbits(chunk.view(np.uint8)).view(np.uint64).reshape(-1, 8),
            axis=0,
            out=prefix_sums[1:],
        )
        for size in sizes:
            end_sums = prefix_sums[size - 1 : size - 1 + WINDOWS_PER_STEP]
            if len(end_sums):
                bit_counts = (
                    (end_sums - prefix_sums[: len(end_sums)]).ravel().view(np.uint8)
                )
                yield size, start, np.packbits(bit_counts > (size - 1) // 2).view(
                    np.uint64
                )


class HammingIndex:
    """Multi-index hashing of 64-bit fingerprints (Norouzi, Punjani and Fleet, 2012).

    Fingerprints within `radius` bits differ by at most `radius // 4` bits in at least one of four 16-bit blocks. Each
    is indexed under every value within that distance of each of its blocks, so four exact lookups find every match.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        self._most_pairs = 0
        values = np.arange(BLOCK_VALUES, dtype=np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // N_BLOCKS]
        for block in fingerprints.view(np.uint16).reshape(-1, N_BLOCKS).T:
            keys = (block[:, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(keys, minlength=BLOCK_VALUES)
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            self._tables.append(
                (
                    bucket_sizes > 0,
                    lengths_to_offsets(bucket_sizes).astype(np.int32),
                    entries,
                )
            )
            self._most_pairs += int(bucket_sizes.max())

    def lots(self, queries: np.ndarray) -> Iterable[slice]:
        """Split queries into slices that can each be searched in bounded memory, even with skewed buckets."""
        if len(queries) * self._most_pairs <= PAIRS_PER_STEP:
            return [slice(0, len(queries))]
        n_pairs = np.zeros(len(queries), np.int64)
        for block, (_, offsets, _) in zip(
            queries.view(np.uint16).reshape(-1, N_BLOCKS).T, self._tables
        ):
            n_pairs += offsets[1:].take(block) - offsets.take(block)
        return bounded_slices(lengths_to_offsets(n_pairs), PAIRS_PER_STEP)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and fingerprint indices of all pairs within the radius. A pair may appear up to four times."""
        matched_queries, matched_entries = [], []
        for block, (is_occupied, offsets, entries) in zip(
            queries.view(np.uint16).reshape(-1, N_BLOCKS).T, self._tables
        ):
            hits = np.flatnonzero(is_occupied.take(block))
            keys = block[hits].astype(np.intp)
            bucket_starts = offsets[keys]
            bucket_sizes = offsets[keys + 1] - bucket_starts
            query_indices = np.repeat(hits, bucket_sizes)
            entry_indices = entries[ranges(bucket_starts, bucket_sizes)]
            matches = np.flatnonzero(
                np.bitwise_count(
                    queries[query_indices] ^ self._fingerprints.take(entry_indices)
                )
                <= self._radius
            )
            matched_queries.append(query_indices[matches])
            matched_entries.append(entry_indices[matches])
        return np.concatenate(matched_queries), np.concatenate(matched_entries)
