"""Tests that SimHash fingerprints and near-duplicate groups match a brute-force reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from forecourt.llm import gray_index, queries
from forecourt.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.brute_force import find_connected_components
from tests.llm.corpora import (
    document,
    documents,
    make_edge_case_rows,
    prose,
    rows_to_df,
    read_sample_rows,
    add_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_pairs_within_distance(
    fingerprints, max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_duplicate_groups(rows: list[dict]) -> list[tuple]:
    fingerprints = [reference_simhash(row["text"]) for row in rows]
    component_by_fingerprint = {
        node: component
        for node, component, _ in find_connected_components(
            set(fingerprints), find_pairs_within_distance(set(fingerprints), 2)
        )
    }
    ids_by_component = {
        component: [] for component in component_by_fingerprint.values()
    }
    for row, fingerprint in zip(rows, fingerprints):
        ids_by_component[component_by_fingerprint[fingerprint]].append(row["doc_id"])
    return [
        (row["doc_id"], fingerprint, min(set(ids) - {None}, default=None), len(ids))
        for row, fingerprint in zip(rows, fingerprints)
        for ids in [ids_by_component[component_by_fingerprint[fingerprint]]]
    ]


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Return edge-case rows plus sliding windows over one text, the first and last connected only transitively."""
    words = prose(1_500, seed=9).split()
    return make_edge_case_rows() + [
        document(300 - offset, " ".join(words[offset : offset + 1_400]))
        for offset in range(60)
    ]


def test_groups_match_brute_force_on_edge_cases(spark, rows):
    actual = near_duplicate_groups(
        add_conflicting_columns(documents(spark, rows))
    ).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, *group) for doc_id, fingerprint, *group in actual
    ) == Counter(reference_duplicate_groups(rows))
    assert (
        len({row.component_id for row in actual})
        < len({row.fingerprint for row in actual}) - 5
    )


def test_groups_match_brute_force_on_sample_data(spark, data_root):
    expected = reference_duplicate_groups(
        read_sample_rows(data_root / "sf0.001", "documents")
    )
    groups_df = queries.simhash_groups(spark, str(data_root / "sf0.001"))
    assert sorted(map(tuple, groups_df.collect())) == sorted(
        (row[0], f"{row[1]:016x}", *row[2:]) for row in expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark, rows):
    docs_df = add_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    expected = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, min_doc_id, _ in reference_duplicate_groups(rows)
        if doc_id == min_doc_id
    }
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(
        (row.doc_id, reference_simhash(row.text)) for row in deduplicated_df.collect()
    ) == Counter(expected)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


@pytest.mark.parametrize(("distance", "page_bits"), [(0, 4), (2, 2), (2, 12), (5, 5)])
def test_index_components_match_all_pairs_comparison(
    spark, monkeypatch, distance, page_bits
):
    monkeypatch.setattr(gray_index, "PAIRS_PER_STEP", 500)
    rng = random.Random(distance)
    fingerprints = {0, 2**63, 2**64 - 1}
    for cluster_size in [300, *[6] * 40]:
        center = rng.getrandbits(64)
        fingerprints |= {
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            for _ in range(cluster_size)
        }
    signed_fingerprints = (
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = rows_to_df(
        spark,
        [(fingerprint,) for fingerprint in signed_fingerprints],
        "fingerprint long",
    )
    edges = gray_index.build_hamming_edges(
        fingerprints_df, distance, page_bits
    ).collect()
    assert find_connected_components(
        signed_fingerprints, edges
    ) == find_connected_components(
        signed_fingerprints, find_pairs_within_distance(signed_fingerprints, distance)
    )


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    cluster_df = spark.range(1_024, numPartitions=1).toDF("fingerprint")
    edges = gray_index.build_hamming_edges(cluster_df, 2).collect()
    assert len(edges) <= 3 * 1_024
    assert {size for _, _, size in find_connected_components(range(1_024), edges)} == {
        1_024
    }
