"""Tests for the documented Simple-8b word layout and lossless encode/decode round trips."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import simple8b

INTEGER_RUN_STRATEGY = st.integers(0, 64).flatmap(
    lambda bits: st.lists(st.integers(0, 2**bits - 1), max_size=9)
)


def encode_ids(*ids: int) -> list[int]:
    return simple8b.encode(np.array(ids, np.uint64))[0].tolist()


def test_encoded_words_match_hand_computed_values():
    assert encode_ids(50_256, 1, 2) == [13 << 60 | 2 << 40 | 1 << 20 | 50_256]
    assert encode_ids(1, 2, 3, 32_767, 32_768) == [
        12 << 60 | 32_767 << 45 | 3 << 30 | 2 << 15 | 1,
        15 << 60 | 32_768,
    ]
    assert encode_ids(*[0] * 120, *[1] * 60) == [1 << 60, 2 << 60 | 2**60 - 1]
    assert encode_ids() == []


def test_id_wider_than_60_bits_uses_escape_word():
    assert encode_ids(2**60 - 1) == [2**64 - 1]
    assert encode_ids(9 << 60 | 5) == [9, 15 << 60 | 5]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(INTEGER_RUN_STRATEGY, st.integers(1, 40)), max_size=8),
    st.sampled_from([1, 7, 130, 1024]),
)
def test_full_stream_and_individual_blocks_round_trip(runs, block_size):
    ids = [value for run, n_repeats in runs for value in run * n_repeats]
    words, n_words, n_ids = simple8b.encode(np.array(ids, np.uint64), block_size)
    assert simple8b.decode(words).tolist() == ids
    blocks = [
        simple8b.decode(block).tolist()
        for block in np.split(words, np.cumsum(n_words))[:-1]
    ]
    assert blocks == [
        ids[start : start + block_size] for start in range(0, len(ids), block_size)
    ]
    assert n_ids.tolist() == list(map(len, blocks))


def test_uint32_and_uint64_inputs_encode_identically():
    ids = np.random.default_rng(0).zipf(1.3, 5_000) % 50_257
    assert simple8b.encode(ids.astype(np.uint32))[0].tolist() == encode_ids(
        *ids.tolist()
    )
