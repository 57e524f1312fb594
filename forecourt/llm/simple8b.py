"""Simple-8b encoding: pack as many integers as possible into each 64-bit word (Anh and Moffat, 2010).

The top 4 bits of a word select the layout of its 60-bit payload, which stores the first integer in the lowest bits.
Selector 0 is an escape: it stores only the top 4 bits of an integer that overflows the next word's payload.

Words never cross block boundaries, so any contiguous range of blocks can be decoded independently.
"""

import numpy as np

from forecourt.llm.texts import lengths_to_offsets

# Integers per word for each selector. The payload is split evenly, so the 120-integer layout can only encode zeros.
COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
ESCAPE, SINGLE = 0, 15
PAYLOAD_BITS = 60
PAYLOAD = (1 << PAYLOAD_BITS) - 1

BLOCK_IDS = 1024


def _choose_densest_selectors(ids: np.ndarray, ids_per_block: int) -> np.ndarray:
    """For each possible word start, choose the selector that packs the most ids without crossing a block boundary."""
    selectors = np.full(len(ids), SINGLE, np.uint8)
    remaining_in_block = np.resize(
        np.arange(ids_per_block, 0, -1, dtype=np.int32), len(ids)
    )
    window_max, window_size = ids, 1
    for count in COUNTS[SINGLE - 1 : ESCAPE : -1].tolist():
        window_max = np.maximum(
            window_max[: window_size - count], window_max[count - window_size :]
        )
        window_size = count
        fits = (window_max < 1 << PAYLOAD_BITS // count) & (
            remaining_in_block[: len(window_max)] >= count
        )
        if not fits.any():
            break
        # If this layout fits, all earlier, less dense layouts did too, so decrementing by one gives its selector.
        selectors[: len(fits)] -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray, id_offsets: np.ndarray) -> np.ndarray:
    """Return the index of each word's first id, advancing one word per iteration in all blocks at once."""
    is_word_start = np.zeros(len(selectors), bool)
    positions = id_offsets[:-1]
    block_ends = id_offsets[1:]
    while len(positions):
        is_word_start[positions] = True
        positions = positions + COUNTS[selectors[positions]]
        in_block = positions < block_ends
        positions = positions[in_block]
        block_ends = block_ends[in_block]
    return np.flatnonzero(is_word_start)


def _group_words_by_layout(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return (word indices, ids per word, bits per id) for each layout in use, except escape and zero-width layouts."""
    counts = {
        selector: int(COUNTS[selector])
        for selector in np.flatnonzero(np.bincount(selectors))
    }
    return [
        (np.flatnonzero(selectors == selector), count, PAYLOAD_BITS // count)
        for selector, count in counts.items()
        if 0 < count <= PAYLOAD_BITS
    ]


def encode(
    ids: np.ndarray, ids_per_block: int = BLOCK_IDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack unsigned integers and return the words, the word count per block and the id count per block."""
    id_offsets = np.append(np.arange(0, len(ids), ids_per_block), len(ids))
    selectors = _choose_densest_selectors(ids, ids_per_block)
    starts = _find_word_starts(selectors, id_offsets)
    selectors = selectors[starts]
    ids = ids.astype(np.uint64)
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for word_indices, count, bit_width in _group_words_by_layout(selectors):
        first_id_indices = starts[word_indices]
        payloads = ids[first_id_indices] & PAYLOAD
        for slot in range(1, count):
            payloads |= ids[slot:][first_id_indices] << slot * bit_width
        words[word_indices] |= payloads

    overflow = ids[starts] >> PAYLOAD_BITS
    overflow_indices = np.flatnonzero(overflow)
    words = np.insert(words, overflow_indices, overflow[overflow_indices])
    starts = np.insert(starts, overflow_indices, starts[overflow_indices])
    return words, np.diff(np.searchsorted(starts, id_offsets)), np.diff(id_offsets)


def decode(words: np.ndarray) -> np.ndarray:
    """Decode a contiguous range of complete blocks into unsigned 64-bit integers."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])
    ids = np.zeros(starts[-1], np.uint64)
    for word_indices, count, bit_width in _group_words_by_layout(selectors):
        first_id_indices = starts[word_indices]
        payloads = words[word_indices]
        for slot in range(count):
            ids[slot:][first_id_indices] = (
                payloads >> slot * bit_width & (1 << bit_width) - 1
            )
    escape_indices = np.flatnonzero(selectors == ESCAPE)
    ids[starts[escape_indices]] |= words[escape_indices] << PAYLOAD_BITS
    return ids
