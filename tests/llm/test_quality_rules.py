"""Tests for text statistics, quantile sketch merging and adaptive limits per language and source."""

import re
import string
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from forecourt.llm import queries
from forecourt.llm.quality_rules import (
    compute_adaptive_limits,
    evaluate_quality_rules,
    filter_within_limits,
    compute_document_statistics,
    build_rule_sketches,
)
from forecourt.llm.quantile_sketches import (
    RELATIVE_ERROR,
    build_sketches,
    merge_sketches,
    sketch_quantiles,
)
from tests.llm.corpora import (
    document,
    documents,
    make_edge_case_rows,
    prose,
    rows_to_df,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def plain_statistics(row: dict) -> dict:
    text = row["text"] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_marks": sum(char in string.punctuation for char in text),
        "n_echoes": sum(left == right for left, right in pairwise(words)),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def markup(seed: int) -> str:
    """Generate text with a symbol appended to every other word."""
    return " ".join(
        word + "#" * (i % 2) for i, word in enumerate(prose(80, seed).split())
    )


def test_statistics_match_brute_force_on_edge_cases(spark):
    ngram = "a b c d e"
    boundary_texts = [
        prose(9, 1),
        prose(10, 1),
        f"{ngram} {prose(40, 1)} {ngram}",
        f"{ngram} {prose(39, 1)} {ngram}",
    ]
    rows = make_edge_case_rows() + [
        document(200 + i, text)
        for i, text in enumerate(["so", "", "so so", *boundary_texts])
    ]
    actual = [
        row.asDict()
        for row in evaluate_quality_rules(
            add_conflicting_columns(documents(spark, rows))
        ).collect()
    ]
    assert not any(row["kept"] and row["base_failed"] for row in actual)
    expected = [plain_statistics(row) for row in rows]
    assert [row["base_failed"] for row in expected[-4:]] == [True, False, False, True]
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in actual], expected
    )


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    values = np.random.default_rng(0).lognormal(0, 3, 3_000)
    rows = [(i % 3, "k", value) for i, value in enumerate([*values.tolist(), None])]
    values_df = rows_to_df(spark, rows, "day long, key string, value double")
    merged_df = merge_sketches(
        build_sketches(values_df, ["key", "day"], "value"), ["key"]
    )
    assert_same_rows(merged_df, build_sketches(values_df, ["key"], "value"))
    _, count, *approx_quantiles = sketch_quantiles(
        merged_df, ["key"], {"low": 0.01, "mid": 0.5, "top": 1.0}
    ).first()
    exact_quantiles = np.quantile(values, [0.01, 0.5, 1.0], method="inverted_cdf")
    assert count == 3_000 and approx_quantiles == pytest.approx(
        exact_quantiles, rel=RELATIVE_ERROR
    )


def test_limits_adapt_per_group_and_small_groups_fall_back_to_broader_groups(spark):
    baseline_docs = [
        document(doc_id, prose(80, doc_id), "en", "web") for doc_id in range(200)
    ]
    baseline_docs += [
        document(doc_id, markup(doc_id), "en", "code") for doc_id in range(200, 240)
    ]
    baseline_docs += [
        document(doc_id, markup(doc_id), None, "wiki") for doc_id in range(240, 270)
    ]
    baseline_docs += [
        document(doc_id, prose(80, doc_id), "de", "web") for doc_id in range(270, 400)
    ]
    groups = [
        ("en", "web"),
        ("en", "code"),
        ("en", "tiny"),
        (None, "tiny"),
        ("rare", "tiny"),
    ]
    probe_docs = [
        document(900 + i, markup(900), *group) for i, group in enumerate(groups)
    ]
    docs_df = add_conflicting_columns(documents(spark, baseline_docs + probe_docs))

    failed_rules_by_id = {
        row.doc_id: row.failed_rules
        for row in evaluate_quality_rules(docs_df).filter("not kept").collect()
    }
    assert failed_rules_by_id == dict.fromkeys(
        (900, 902, 904), ["symbols", "punctuation"]
    )

    daily_sketches = [
        build_rule_sketches(
            compute_document_statistics(docs_df.filter(f"doc_id % 2 = {day}"))
        )
        for day in (0, 1)
    ]
    filtered_df = filter_within_limits(
        docs_df, compute_adaptive_limits(daily_sketches[0].union(daily_sketches[1]))
    )
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(filtered_df.collect()) == Counter(
        row for row in docs_df.collect() if row.doc_id not in failed_rules_by_id
    )


def test_rejects_consecutive_duplicate_words_without_repeated_ngrams(spark):
    doubled_text = " ".join(f"{word} {word}" for word in prose(40, 900).split())
    rows = [document(doc_id, f"so {prose(80, doc_id)} so") for doc_id in range(60)]
    rejected_rows = (
        evaluate_quality_rules(documents(spark, [*rows, document(900, doubled_text)]))
        .filter("not kept")
        .collect()
    )
    assert [
        (row.doc_id, row.n_repeat_words, row.failed_rules) for row in rejected_rows
    ] == [(900, 0, ["echoed_words"])]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality_rules(documents(spark, [])).collect() == []


def test_sample_statistics_are_exact_and_rule_results_agree_with_labels(
    spark, data_root
):
    results_by_id = {
        row.doc_id: row.asDict()
        for row in queries.rule_verdicts(spark, str(data_root / "sf0.01")).collect()
    }
    for expected in map(
        plain_statistics, read_sample_rows(data_root / "sf0.01", "documents")
    ):
        assert all(
            expected.get(name, value) == value
            for name, value in results_by_id[expected["doc_id"]].items()
        )
    labels = read_sample_rows(data_root / "sf0.01", "labels")
    low_quality_passed, high_quality_passed = (
        [
            results_by_id[row["doc_id"]]["kept"]
            for row in labels
            if row["quality"] == label
        ]
        for label in (0, 1)
    )
    assert np.mean(low_quality_passed) < 0.05 and np.mean(high_quality_passed) > 0.95
