"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from itertools import accumulate
from pathlib import Path

import pytest

import corpus_pipeline
from forecourt.llm.corpus import TABLES
from forecourt.llm.token_shards import read_token_shards
from forecourt.session import stored
from tests.llm.corpora import (
    document,
    documents,
    make_edge_case_rows,
    prose,
    rows_to_df,
    add_conflicting_columns,
)


def write_corpus(spark, data_dir, **tables: list) -> str:
    for name in ("documents", "labels", "benchmark"):
        rows_to_df(spark, tables.get(name, []), TABLES[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_handles_edge_cases(spark, tmp_path):
    # All texts are synthetic: clean text, all-caps junk, duplicates, and one contaminated with a benchmark item.
    benchmark_text = prose(30, seed=7)
    clean_docs = [
        document(doc_id, prose(150, doc_id), "en", f"site{doc_id % 2}")
        for doc_id in range(1_000, 1_150)
    ]
    junk_docs = [
        document(doc_id, prose(150, doc_id).upper().replace(" ", "!! "))
        for doc_id in range(2_000, 2_060)
    ]
    duplicate_docs = [
        document(3_000, clean_docs[0]["text"]),
        document(3_001, clean_docs[1]["text"].capitalize() + "\n"),
    ]
    contaminated_doc = document(
        4_000, f"{prose(99, 8)} {benchmark_text} {prose(99, 9)}"
    )
    labels = [
        (row["doc_id"], int(row in clean_docs), 0)
        for row in clean_docs + junk_docs[:50]
    ]
    data_dir = write_corpus(
        spark, tmp_path, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs_df = input_df = add_conflicting_columns(
        documents(
            spark,
            [
                *clean_docs,
                *junk_docs,
                *duplicate_docs,
                contaminated_doc,
                *make_edge_case_rows(),
            ],
        )
    )
    ids_by_stage = [{row.doc_id for row in docs_df.collect()}]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = stored(stage(spark, docs_df, data_dir), name)
        ids_by_stage.append({row.doc_id for row in docs_df.select("doc_id").collect()})

    edge_case_ids = {row["doc_id"] for row in make_edge_case_rows()}
    low_quality_ids, duplicate_ids, contaminated_ids, unsampled_ids, unwritten_ids = (
        before - after - edge_case_ids
        for before, after in zip(ids_by_stage, ids_by_stage[1:])
    )
    assert (low_quality_ids, duplicate_ids, contaminated_ids, unwritten_ids) == (
        set(range(2_000, 2_060)),
        {3_000, 3_001},
        {4_000},
        set(),
    )
    assert 0 < len(unsampled_ids) < len(clean_docs)
    output_rows = docs_df.orderBy("start").collect()
    assert [row.start for row in output_rows] == list(
        accumulate((row.n_tokens for row in output_rows[:-1]), initial=0)
    )


def test_job_writes_shards_and_cleans_up_intermediate_tables(
    spark, data_root, tmp_path, capsys
):
    data_dir = str(data_root / "sf0.001")
    output_dir = f"{tmp_path}/tokens"
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("forecourt/*"))
    corpus_pipeline.main([data_dir, output_dir])
    lengths = [row.n_tokens for row in read_token_shards(spark, output_dir).collect()]
    assert (
        lengths
        and f"{len(lengths)} documents with {sum(lengths)} tokens"
        in capsys.readouterr().out
    )

    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, data_dir, output=output_dir)
    with pytest.raises(FileNotFoundError):
        corpus_pipeline.run(spark, data_dir, tokenizer_file=f"{tmp_path}/missing.json")
    assert set(checkpoint_dir.glob("forecourt/*")) == paths_before


def test_empty_input_returns_no_tokens(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        [],
    )
