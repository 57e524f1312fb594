"""Tests that raked sampling rates meet their targets, match a dense reference fit and yield the right sample size."""

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col

from forecourt.llm import corpus, mixing, queries
from forecourt.llm.mixing import (
    MixtureConfig,
    MixtureTarget,
    mix_documents,
    with_sample_counts,
)
from forecourt.llm.topics import text_profile
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    rows_to_df,
    add_conflicting_columns,
)

TOKEN_COUNTS_SCHEMA = (
    "doc_id long, source string, lang string, topic string, n_tokens long"
)
TARGET_SHARES = {
    "source": {"a": 0.3, "b": 0.3, "c": 0.4},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"x": 0.5, "y": 0.5},
}
RECIPE = MixtureConfig(
    {column: MixtureTarget(shares) for column, shares in TARGET_SHARES.items()},
    token_share=0.1,
)


@pytest.fixture(scope="module")
def counted(spark):
    """Return per-document token counts with skewed sources and language correlated with source."""
    rng = random.Random(0)
    sources = rng.choices("abc", [6, 3, 1], k=20_000)
    rows = [
        (
            doc_id,
            source,
            rng.choices(["en", "de"], [3, 1 + 2 * (source == "b")])[0],
            rng.choice("xxy"),
            doc_id % 90,
        )
        for doc_id, source in enumerate(sources)
    ]
    return rows_to_df(spark, rows, TOKEN_COUNTS_SCHEMA)


def compute_token_shares(pdf, group_col: str, weight_col: str) -> dict:
    weighted_tokens = (
        (pdf.n_tokens * pdf[weight_col]).groupby(pdf[group_col].fillna("none")).sum()
    )
    return (weighted_tokens / weighted_tokens.sum()).to_dict()


@pytest.mark.parametrize("few_cells", [1_000, 0])
def test_rates_match_dense_raking_and_sample_meets_targets(
    counted, monkeypatch, few_cells
):
    monkeypatch.setattr(mixing, "MAX_CELLS_IN_ONE_TASK", few_cells)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", few_cells)
    pdf = with_sample_counts(counted, RECIPE).toPandas()
    expected_rates = np.ones(len(pdf))
    token_budget = 0.1 * pdf.n_tokens.sum()
    for _ in range(30):
        for column, shares in TARGET_SHARES.items():
            expected_rates *= (
                token_budget
                * pdf[column].map(shares)
                / (pdf.n_tokens * expected_rates).groupby(pdf[column]).transform("sum")
            )
    assert np.allclose(pdf.rate, expected_rates, rtol=2e-3)
    assert (pdf.n_tokens * pdf.copies).sum() == pytest.approx(token_budget, rel=0.08)
    for column, shares in TARGET_SHARES.items():
        assert compute_token_shares(pdf, column, "rate") == pytest.approx(
            shares, abs=1e-3
        )
        assert compute_token_shares(pdf, column, "copies") == pytest.approx(
            shares, abs=0.04
        )


@pytest.mark.parametrize(("max_epochs", "scarce_rate"), [(1, 1.0), (4, 2.5)])
def test_upsampling_is_capped_at_max_epochs(spark, max_epochs, scarce_rate):
    rows = [
        (doc_id, "scarce" if doc_id < 100 else "rich", "en", "x", 10)
        for doc_id in range(1_000)
    ]
    config = MixtureConfig(
        {"source": MixtureTarget(exponent=0)}, token_share=0.5, max_epochs=max_epochs
    )
    pdf = with_sample_counts(
        rows_to_df(spark, rows, TOKEN_COUNTS_SCHEMA), config
    ).toPandas()
    assert pdf.groupby("source").rate.max().to_dict() == pytest.approx(
        {"scarce": scarce_rate, "rich": 2.5 / 9}
    )
    assert ((pdf.copies - pdf.rate).abs() < 1).all()


def test_unlisted_and_null_values_split_remaining_share(spark):
    tokens_by_source = {
        "a": 900,
        "banned": 500,
        "b": 400,
        None: 100,
        "hollow": None,
        "negative": -5,
    }
    counts_df = rows_to_df(
        spark,
        [(1, source, None, None, count) for source, count in tokens_by_source.items()],
        TOKEN_COUNTS_SCHEMA,
    )
    target = MixtureTarget({"a": 0.4, "banned": 0, "absent": 0.3}, exponent=0.5)
    actual = with_sample_counts(
        add_conflicting_columns(counts_df),
        MixtureConfig({"source": target}, token_share=100 / 1_900),
    ).collect()
    expected = {
        "a": 40 / 900,
        "banned": 0,
        "b": 40 / 400,
        None: 20 / 100,
        "hollow": 0,
        "negative": 0,
    }
    assert {row.source: row.rate for row in actual} == pytest.approx(expected)


def test_upsamples_edge_case_rows_unchanged_without_python_udfs_or_shuffle(
    spark, capsys
):
    docs_df = add_conflicting_columns(documents(spark, make_edge_case_rows()))
    two_epoch_config = MixtureConfig(
        dict.fromkeys(("topic", "lang", "source"), MixtureTarget()),
        token_share=2,
        max_epochs=2,
    )
    mixed_df = mix_documents(docs_df, two_epoch_config)
    assert not re.search(
        "Python|Arrow|Exchange hash", get_physical_plan(mixed_df, capsys)
    )
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(mixed_df.collect()) == Counter(2 * docs_df.collect())


def test_sampling_is_reproducible_and_varies_by_seed(counted):
    config = MixtureConfig({"lang": MixtureTarget()}, token_share=0.5)
    baseline_ids, same_seed_ids, other_seed_ids = (
        {
            row.doc_id
            for row in with_sample_counts(counted, replace(config, seed=seed))
            .where("copies > 0")
            .collect()
        }
        for seed in (0, 0, 1)
    )
    assert baseline_ids == same_seed_ids != other_seed_ids


def test_text_profile_counts_words_and_selects_topic_with_most_keywords(spark):
    cases = {
        None: (0, "general"),
        " a\tb\n": (2, "general"),
        "Price price API server": (4, "software"),
    }
    cases["court sale"] = (2, "commerce")
    texts_df = rows_to_df(spark, [(text,) for text in cases], "text string")
    assert {
        text: tuple(profile)
        for text, profile in texts_df.select(
            "text", text_profile(col("text"))
        ).collect()
    } == cases


def test_raked_mixture_meets_token_budget_and_english_share(spark, data_root):
    pdf = queries.raked_mixture(spark, str(data_root / "sf0.01")).toPandas()
    assert (pdf.n_tokens * pdf.probability).sum() == pytest.approx(
        pdf.n_tokens.sum() / 2, rel=0.01
    )
    assert compute_token_shares(pdf, "lang", "probability")["en"] == pytest.approx(
        0.5, abs=0.005
    )
    assert pdf.doc_id.is_unique and pdf.probability.between(0, 1).all()
