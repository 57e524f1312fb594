"""Token ids match the reference tokenizer and round-trip through shard files unchanged and in order."""

import json
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm import queries, texts, tokenizing
from forecourt.llm.token_shards import (
    ShardReader,
    read_token_shards,
    write_token_shards,
)
from forecourt.llm.tokenizing import TextEncoder, default_tokenizer_file
from tests.llm.corpora import (
    document,
    documents,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    add_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000'.,!a9é中😀",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]
TEXT_FRAGMENTS += [*"文\u4dc0、。，", "文。"]
TEXT_BATCH_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    ),
    max_size=5,
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file().removeprefix("file://"))


@pytest.fixture(scope="module")
def encoder(spark) -> TextEncoder:
    return TextEncoder(spark, default_tokenizer_file())


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def encode_per_text(encoder: TextEncoder, batch: list[str]) -> list[list[int]]:
    ids, lengths = encoder.encode(pa.array(batch, pa.string()), end_id=0)
    return [part.tolist() for part in np.split(ids, np.cumsum(lengths))[:-1]]


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(TEXT_BATCH_STRATEGY)
def test_per_word_encoding_matches_full_text_encoding(encoder, library, batch):
    assert encode_per_text(encoder, batch) == [
        reference_token_ids(library, text) for text in batch
    ]


def test_cache_eviction_preserves_token_ids(encoder, library, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 4_000)
    for text in (prose(60, seed) for seed in range(8)):
        assert encode_per_text(encoder, [text]) == [reference_token_ids(library, text)]


def test_cache_eviction_retains_frequent_words(spark, library, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 4_000)
    encoder = TextEncoder(spark, default_tokenizer_file())
    cache_misses = []
    encode_words = encoder._encode_words
    monkeypatch.setattr(
        encoder,
        "_encode_words",
        lambda words: cache_misses.extend(words.to_pylist()) or encode_words(words),
    )
    for text in (f"{prose(30, seed % 10)} recurring" for seed in range(20)):
        assert encode_per_text(encoder, [text]) == [reference_token_ids(library, text)]
    assert cache_misses.count(" recurring") == 1 and len(cache_misses) > len(
        set(cache_misses)
    )


def test_uncached_words_do_not_merge_or_form_special_tokens(spark, library):
    for batch in (
        ["to", "get", "her", " ", "\n", "\n\n", "it", "'s"],
        ["<|endoftext", "|>"],
    ):
        fresh_encoder = TextEncoder(spark, default_tokenizer_file())
        assert encode_per_text(fresh_encoder, batch) == [
            reference_token_ids(library, text) for text in batch
        ]


@pytest.mark.parametrize("clause", ["中文没有空格，所以很长。", "3.14,2.72;"])
def test_long_text_without_spaces_is_tokenized_in_small_chunks(
    spark, library, monkeypatch, clause
):
    encoder = TextEncoder(spark, default_tokenizer_file())
    chunks = []
    tokenize = encoder._ask_library
    monkeypatch.setattr(
        encoder,
        "_ask_library",
        lambda batch: chunks.extend(batch.to_pylist()) or tokenize(batch),
    )
    assert encode_per_text(encoder, [clause * 2_000]) == [
        reference_token_ids(library, clause * 2_000)
    ]
    assert max(map(len, chunks)) < 100


def test_cjk_ideographs_before_punctuation_match_reference(encoder, library):
    text = "".join(
        chr(code_point) + "、。，"[code_point % 3]
        for code_point in range(0x4D00, 0xA100)
    )
    assert encode_per_text(encoder, [text]) == [reference_token_ids(library, text)]


def test_incomplete_byte_vocabulary_falls_back_to_full_text_encoding(
    spark, library, tmp_path
):
    config = json.loads(library.to_str())
    del config["model"]["vocab"][library.encode("\x01").tokens[0]]
    (tmp_path / "other.json").write_text(json.dumps(config))
    batch = ["a\x01\x01 b c", " c b"]
    tokenizer = Tokenizer.from_file(f"{tmp_path}/other.json")
    assert encode_per_text(TextEncoder(spark, f"{tmp_path}/other.json"), batch) == [
        reference_token_ids(tokenizer, t) for t in batch
    ]


def test_special_token_can_be_encoded_as_plain_text(spark, encoder):
    assert encode_per_text(encoder, ["<|endoftext|>"]) == [[50_256, 0]]
    assert (
        50_256
        not in encode_per_text(
            TextEncoder(spark, default_tokenizer_file(), True), ["a<|endoftext|>"]
        )[0]
    )


def test_prefix_space_tokenizer_falls_back_to_full_text_encoding(
    spark, library, tmp_path
):
    config = json.loads(library.to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    expected = reference_token_ids(
        Tokenizer.from_file(f"{tmp_path}/other.json"), "one,two\nthree"
    )
    assert encode_per_text(
        TextEncoder(spark, f"{tmp_path}/other.json"), ["one,two\nthree"]
    ) == [expected]


def test_edge_case_rows_round_trip_across_multiple_shards(
    spark, library, tmp_path, monkeypatch
):
    monkeypatch.setattr(texts, "SLICE_BYTES", 200)
    rows = make_edge_case_rows()
    output_dir = f"{tmp_path}/tokens at+ü"
    encoder = TextEncoder(spark, default_tokenizer_file())
    manifest = write_token_shards(
        add_conflicting_columns(documents(spark, rows)),
        output_dir,
        encoder,
        0,
        shard_ids=150,
    ).collect()
    actual = sorted(
        read_token_shards(spark, output_dir).collect(), key=lambda row: row.start
    )

    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(r["doc_id"] for r in rows if r["doc_id"] is not None),
    ]
    expected = [
        (row["doc_id"], reference_token_ids(library, row["text"])) for row in rows
    ]
    assert sorted(((row.doc_id, row.ids) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert [row.start for row in actual] == list(
        accumulate((len(row.ids) for row in actual[:-1]), initial=0)
    )
    shard_sizes = {
        str(path.relative_to(output_dir)): path.stat().st_size
        for path in Path(output_dir, "shards").iterdir()
    }
    assert len(shard_sizes) > 3 and shard_sizes == {
        shard.file: shard.n_bytes for shard in manifest
    }


def test_shards_support_range_reads_and_reject_truncation_and_overwrite(
    spark, library, tmp_path
):
    text = prose(3_000, seed=1)
    output_dir = f"{tmp_path}/tokens"
    docs_df = documents(spark, [document(1, text)])
    encoder = TextEncoder(spark, default_tokenizer_file())
    content = Path(
        output_dir, write_token_shards(docs_df, output_dir, encoder, 0).first().file
    ).read_bytes()
    expected_ids = reference_token_ids(library, text)
    reader = ShardReader(pa.BufferReader(content))
    for start, end in [(0, 1), (1_023, 1_025), (1_024, 2_048), (5, len(expected_ids))]:
        assert reader.ids(start, end).tolist() == expected_ids[start:end]
    with pytest.raises(ValueError, match="whole"):
        ShardReader(pa.BufferReader(content[:-8]))
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, output_dir, encoder, 0)


def test_sample_checksums_match_reference(spark, library, data_root):
    expected, offset = [], 0
    for row in sorted(
        read_sample_rows(data_root / "sf0.001", "documents"),
        key=lambda row: row["doc_id"],
    ):
        ids = reference_token_ids(library, row["text"])
        expected.append(
            (
                row["doc_id"],
                offset,
                len(ids),
                zlib.crc32(np.array(ids, "<u4").tobytes()),
            )
        )
        offset += len(ids)
    assert (
        sorted(
            map(
                tuple,
                queries.packed_tokens(spark, str(data_root / "sf0.001")).collect(),
            )
        )
        == expected
    )


def test_empty_input_produces_no_shards(spark):
    assert queries.export_tokens(documents(spark, [])).collect() == []
