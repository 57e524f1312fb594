"""Link 64-bit fingerprints within a small Hamming distance using a hierarchical index in Gray code order.

Adjacent values in Gray order share most of their leading bits. Each index node covers a contiguous range and
stores the bits common to that range as a mask and a pattern. Two nodes are compared on the bits in both masks.
Their children inherit that distance and add only the differences in newly fixed bits. A node pair that exceeds
the maximum distance is pruned along with all its descendants (Tang et al., EDBT 2015).

Leading bits alone prune too little in a large corpus. However, fingerprints within distance d must agree on one of
d + 1 bit blocks, so there is one index per block, sorted with that block as the prefix. Within that index, any
difference inside the block also prunes the pair.

The upper levels are DataFrames traversed with joins. Their leaves are fixed-size pages, and a task traverses the
lower levels of one page pair at a time, so a large cluster of similar fingerprints cannot skew a single task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
)

from forecourt.operators.graphs import label_components
from forecourt.operators.ordering import ROW_BITS
from forecourt.session import stored

# A page holds 2^12 fingerprints. The fanout is 2^4 above the page level and 2 within a page.
PAGE_BITS = 12
FANOUT_BITS = 4

# Maximum number of node pairs a task compares in one vectorized step.
PAIRS_PER_STEP = 1 << 16


def _block_masks_and_rotations(max_distance: int) -> list[tuple[int, int]]:
    """Return each block's signed bitmask and the left rotation that moves it to the most significant bits."""
    bounds = [64 * index // (max_distance + 1) for index in range(max_distance + 2)]
    masks = np.array(
        [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])], np.uint64
    ).view(np.int64)
    return [(int(mask), 64 - high) for mask, high in zip(masks, bounds[1:])]


def _sort_by_gray_rank(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per fingerprint and `block`, sorted by Gray `rank` with that block rotated to the front."""
    bits = col("fingerprint")
    rotations = [
        struct(
            lit(mask).cast("long").alias("block"),
            shiftleft(bits, rotation)
            .bitwiseOR(shiftrightunsigned(bits, -rotation % 64))
            .alias("rank"),
        )
        for mask, rotation in _block_masks_and_rotations(max_distance)
    ]
    ranked = fingerprints.select(bits, inline(array(*rotations)))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", col("rank").bitwiseXOR(shiftrightunsigned("rank", shift))
        )
    return ranked.repartitionByRange("block", "rank").sortWithinPartitions(
        "block", "rank"
    )


def _build_pages(
    fingerprints: DataFrame, max_distance: int, page_bits: int
) -> tuple[DataFrame, int]:
    """Return the pages and the bit width of a `page` id. Ids follow the sort order but may have gaps."""
    row_id = monotonically_increasing_id()
    page_keys = {
        "part": shiftright(row_id, ROW_BITS),
        "place": shiftright(row_id.bitwiseAND((1 << ROW_BITS) - 1), page_bits),
    }
    pages = stored(
        _sort_by_gray_rank(fingerprints, max_distance)
        .withColumns(page_keys)
        .groupBy("block", *page_keys)
        .agg(
            sort_array(collect_list(struct("rank", "fingerprint")))[
                "fingerprint"
            ].alias("members"),
            bit_and("fingerprint").alias("in_all"),
            bit_or("fingerprint").alias("in_any"),
        ),
        "gray-pages",
    )
    partition_bits, offset_bits = (
        (max_id or 0).bit_length()
        for max_id in pages.agg(*map(F.max, page_keys)).first()
    )
    return (
        pages.withColumn("page", shiftleft("part", offset_bits) + col("place")),
        partition_bits + offset_bits,
    )


def _find_candidate_page_pairs(
    pages: DataFrame, page_id_bits: int, max_distance: int
) -> DataFrame:
    """Return the (`left`, `right`) page pairs in each block that remain after pruning the upper index levels."""
    root = lit(0).cast("long")
    pairs = (
        pages.select("block")
        .distinct()
        .withColumns(dict.fromkeys(("left", "right", "settled", "distance"), root))
    )
    for shift in reversed(range(0, max(page_id_bits, 1), FANOUT_BITS)):
        nodes = pages.groupBy("block", shiftright("page", shift).alias("node")).agg(
            bitwise_not(bit_and("in_all").bitwiseXOR(bit_or("in_any"))).alias("mask"),
            bit_and("in_all").alias("pattern"),
        )
        for side, child_col in (("left", "a"), ("right", "b")):
            parent = shiftright("node", FANOUT_BITS).alias(side)
            children = nodes.select(
                "block", parent, struct("node", "mask", "pattern").alias(child_col)
            )
            pairs = pairs.join(children, ["block", side])
        shared_mask = col("a.mask").bitwiseAND(col("b.mask"))
        unchecked_mask = shared_mask.bitwiseAND(bitwise_not("settled"))
        diff_bits = (
            col("a.pattern").bitwiseXOR(col("b.pattern")).bitwiseAND(unchecked_mask)
        )
        distance = col("distance") + bit_count(diff_bits)
        is_candidate = (distance <= max_distance) & (
            diff_bits.bitwiseAND(col("block")) == 0
        )
        pairs = pairs.filter(is_candidate & (col("a.node") <= col("b.node"))).select(
            "block",
            col("a.node").alias("left"),
            col("b.node").alias("right"),
            shared_mask.alias("settled"),
            distance.alias("distance"),
        )
    return pairs.select("block", "left", "right")


def _build_page_levels(
    members: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the node masks and patterns for each level of a page, from the leaves up to the root."""
    levels, and_bits, or_bits = [], members, members
    for _ in range(height + 1):
        levels.append((~(and_bits ^ or_bits), and_bits))
        pair_starts = np.arange(0, len(and_bits), 2)
        and_bits = np.bitwise_and.reduceat(and_bits, pair_starts)
        or_bits = np.bitwise_or.reduceat(or_bits, pair_starts)
    return levels


def _find_matching_members(
    left: np.ndarray, right: np.ndarray, block: np.uint64, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs for fingerprints within `max_distance` that agree on the block."""
    height = (max(len(left), len(right)) - 1).bit_length()
    left_levels = _build_page_levels(left, height)
    right_levels = _build_page_levels(right, height)
    different_pages = left[0] != right[0]
    root = np.zeros(1, np.int64)
    stack = [(height, root, root, np.zeros(1, np.uint64), np.zeros(1, np.uint8))]
    while stack:
        level, a, b, checked_mask, distance = stack.pop()
        (a_mask, a_pattern), (b_mask, b_pattern) = (
            left_levels[level],
            right_levels[level],
        )
        shared_mask = a_mask[a] & b_mask[b]
        diff_bits = (a_pattern[a] ^ b_pattern[b]) & shared_mask & ~checked_mask
        distance = distance + np.bitwise_count(diff_bits)
        matches = np.flatnonzero((distance <= max_distance) & (diff_bits & block == 0))
        if level == 0:
            yield a[matches], b[matches]
            continue
        a = (2 * a[matches, None] + [0, 0, 1, 1]).ravel()
        b = (2 * b[matches, None] + [0, 1, 0, 1]).ravel()
        in_bounds = (a < len(left_levels[level - 1][0])) & (
            b < len(right_levels[level - 1][0])
        )
        children = np.flatnonzero(in_bounds & (different_pages | (a <= b)))
        for start in range(0, len(children), PAIRS_PER_STEP):
            batch = children[start : start + PAIRS_PER_STEP]
            parents = matches[batch // 4]
            stack.append(
                (level - 1, a[batch], b[batch], shared_mask[parents], distance[parents])
            )


def _link_pages(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges connecting all matches in each page pair, with at most one outgoing edge per fingerprint."""
    for batch in batches:
        for block, *pages in zip(
            batch["block"].to_numpy().view(np.uint64), batch["a"], batch["b"]
        ):
            left, right = (page.values.to_numpy().view(np.uint64) for page in pages)
            members, inverse = np.unique(
                np.concatenate([left, right]).view(np.int64), return_inverse=True
            )
            labels = np.arange(len(members))
            for a, b in _find_matching_members(left, right, block, max_distance):
                labels = label_components(
                    labels[inverse[a]], labels[inverse[len(left) + b]], len(members)
                )[labels]
            non_roots = np.flatnonzero(labels != np.arange(len(members)))
            if len(non_roots):
                yield pa.record_batch(
                    {"src": members[non_roots], "dst": members[labels[non_roots]]}
                )


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, page_bits: int = PAGE_BITS
) -> DataFrame:
    """Return edges (`src`, `dst`) with the same connected components as all pairs within `max_distance` bits.

    `fingerprints` must have a unique, non-null long `fingerprint` column. The search is exact and component
    size is not capped.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"The distance must be from 0 to 63 bits, not {max_distance}.")
    pages, page_id_bits = _build_pages(fingerprints, max_distance, page_bits)
    pairs = _find_candidate_page_pairs(pages, page_id_bits, max_distance)
    for side, members_col in (("left", "a"), ("right", "b")):
        page_members = pages.select(
            "block", col("page").alias(side), col("members").alias(members_col)
        )
        pairs = pairs.join(page_members, ["block", side])
    build_edges = partial(_link_pages, max_distance=max_distance)
    return pairs.select("block", "a", "b").mapInArrow(build_edges, "src long, dst long")
