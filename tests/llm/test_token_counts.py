"""Tests that a block-wise scan of flat token files finds the same documents as a sequential scan."""

import numpy as np
import pytest

from forecourt.llm import token_counts
from forecourt.llm.token_counts import count_document_tokens
from tests.llm.corpora import rows_to_df, add_conflicting_columns

END = 7
FILE_LISTING_SCHEMA = "file_path string, n_bytes long"
TOKEN_FILES = {
    "mixed.bin": np.random.default_rng(0).integers(0, 12, 300).tolist(),
    "one-long.bin": [1] * 200 + [END],
    "no-separator.bin": [3] * 21,
    "only-separators.bin": [END] * 9,
    "on-the-borders.bin": [1, 1, 1, END, END, 1, 1, 1, END << 8, 1, 1, END],
    "empty.bin": [],
}


def reference_token_counts(path: str, ids: list[int]) -> list[tuple]:
    end_offsets = [
        offset
        for offset, token_id in enumerate(ids, 1)
        if token_id == END or offset == len(ids)
    ]
    spans = enumerate(zip([0, *end_offsets], end_offsets))
    return [
        (path, doc_index, start, end - start, ids[end - 1] == END)
        for doc_index, (start, end) in spans
    ]


@pytest.mark.parametrize(("id_type", "block_ids"), [("<u2", 4), (">u4", 1_000)])
def test_counts_match_sequential_scan(spark, tmp_path, monkeypatch, id_type, block_ids):
    monkeypatch.setattr(token_counts, "BLOCKS_PER_RUN", 3)
    for name, ids in TOKEN_FILES.items():
        # Append a synthetic trailing byte after the last complete token ID.
        (tmp_path / name).write_bytes(np.array(ids, id_type).tobytes() + b"\7")
    file_listing = [(name, (tmp_path / name).stat().st_size) for name in TOKEN_FILES]
    files_df = add_conflicting_columns(
        rows_to_df(
            spark,
            [*file_listing, file_listing[0], (None, 8), ("unsized.bin", None)],
            FILE_LISTING_SCHEMA,
        )
    )
    counts_df = count_document_tokens(files_df, str(tmp_path), END, id_type, block_ids)
    assert sorted(map(tuple, counts_df.collect())) == sorted(
        row for file in TOKEN_FILES.items() for row in reference_token_counts(*file)
    )


def test_empty_file_listing_returns_no_documents(spark, tmp_path):
    assert (
        count_document_tokens(
            rows_to_df(spark, [], FILE_LISTING_SCHEMA), str(tmp_path), END
        ).collect()
        == []
    )
