"""Tests for the quality and toxicity classifiers, including held-out accuracy. All toxic examples are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from forecourt.llm import queries
from forecourt.llm.corpus import TABLES, read_corpus
from forecourt.llm.quality_classifier import QualityModel, fit_quality_model
from forecourt.llm.toxicity import ToxicityModel, fit_toxicity_model
from forecourt.llm.toxicity_features import (
    Lexicon,
    normalize_spellings,
    extract_text_features,
)
from forecourt.llm.training import labelled_texts
from tests.llm.corpora import (
    document,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    prose,
    rows_to_df,
    read_sample_rows,
    add_conflicting_columns,
)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def junk(n_words: int, seed: int) -> str:
    return prose(n_words, seed).upper().replace(" ", "!!! ")


def abuse(n_words: int, seed: int) -> str:
    """Generate text containing an invented slur that the model can only learn from the labels."""
    return " ".join(
        "zorblat" if i % 15 == 3 else word
        for i, word in enumerate(prose(n_words, seed).split())
    )


@pytest.fixture(scope="module")
def lessons(spark):
    """Return training documents and labels: 25% low quality, 25% toxic and 50% clean."""
    generators = [junk, abuse, prose, prose] * 60
    rows = [
        document(doc_id, generate(90, doc_id))
        for doc_id, generate in enumerate(generators)
    ]
    labels = [
        (doc_id, int(generate is not junk), int(generate is abuse))
        for doc_id, generate in enumerate(generators)
    ]
    return add_conflicting_columns(documents(spark, rows)), rows_to_df(
        spark, labels, TABLES["labels"]
    )


@pytest.mark.parametrize(
    ("query", "column", "threshold"),
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_held_out_predictions_are_accurate_and_calibrated(
    spark, data_root, query, column, threshold
):
    scored_df = query(spark, str(data_root / "sf0.1"))
    assert scored_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = scored_df.collect()
    all_ids = sorted(
        row["doc_id"] for row in read_sample_rows(data_root / "sf0.1", "documents")
    )
    assert sorted(row.doc_id for row in rows) == all_ids
    assert all(
        row.held_out == is_held_out(row.doc_id)
        and row.predicted == (row.score >= threshold)
        for row in rows
    )
    labels = {
        row["doc_id"]: row[column]
        for row in read_sample_rows(data_root / "sf0.1", "labels")
    }
    held_out = [
        (labels[row.doc_id], row.predicted, row.score)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    y_true, y_pred, y_score = np.array(held_out).T
    assert y_pred[y_true == 1].mean() > 0.9 and y_pred[y_true == 0].mean() < 0.1
    assert np.mean((y_score - y_true) ** 2) < 0.02 and y_score.mean() == pytest.approx(
        y_true.mean(), abs=0.02
    )


def test_training_labels_exclude_held_out_rows(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = [
        row
        for row in read_corpus(spark, data_dir, "labels").collect()
        if not is_held_out(row.doc_id)
    ]
    assert queries.read_training_labels(spark, data_dir).collect() == expected


def test_training_sample_handles_conflicting_and_invalid_labels_and_respects_max_rows(
    spark,
):
    texts = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (3, None),
        (4, "c"),
        (5, "a"),
        (None, "d"),
        (6, "e"),
    ]
    labels = [
        (1, 0, 0),
        (1, 0, 0),
        (1, 1, 0),
        (2, 0, 0),
        (2, 1, 0),
        (3, 0, 0),
        (4, None, 0),
        (5, 0, 0),
        (6, 7, 0),
    ]
    docs_df = documents(spark, [document(*pair) for pair in texts])
    labels_df = rows_to_df(spark, [*labels, (None, 1, 0), (99, 1, 0)], TABLES["labels"])
    sample_df = labelled_texts(docs_df, labels_df, "quality", max_rows=10, n_folds=2)
    assert sorted((row.text, row.label) for row in sample_df.collect()) == [
        ("", 0),
        ("a", 0),
        ("b", 1),
    ]
    assert (
        labelled_texts(docs_df, labels_df, "quality", max_rows=2, n_folds=2).count()
        <= 2
    )


def test_quality_model_scores_full_text_and_filters_without_modifying_rows(
    spark, lessons, capsys
):
    model = fit_quality_model(*lessons)
    junk_suffix_doc = document(700, f"{prose(300, 1)} {junk(30_000, 2)}")
    docs_df = add_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), junk_suffix_doc])
    )
    scores = dict(docs_df.select("text", model.score(col("text"))).collect())
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[None] == scores[""] == 0
    )
    assert scores[junk_suffix_doc["text"]] < 0.1 and scores[prose(60_000, seed=0)] > 0.9
    filtered_df = model.keep_good(docs_df)
    assert filtered_df.collect() == [
        row for row in docs_df.collect() if scores[row.text] >= 0.3
    ]
    assert "Exchange" not in get_physical_plan(filtered_df, capsys)


def test_toxicity_model_learns_lexicon_and_handles_obfuscation_and_edge_cases(
    spark, lessons, capsys
):
    model = fit_toxicity_model(*lessons, n_trees=3)
    assert list(model.lexicon.words) == ["zorblat"]
    toxic_texts = [
        abuse(200, 900),
        abuse(200, 901).replace("zorblat", "Z0rbl@t!"),
        f"{prose(500, 3)} {abuse(20_000, 4)}",
    ]
    docs_df = add_conflicting_columns(
        documents(
            spark, make_edge_case_rows() + [document(700, text) for text in toxic_texts]
        )
    )
    scored_df = model.with_scores(docs_df)
    rows = scored_df.collect()
    assert [row[:-1] for row in rows] == [tuple(row) for row in docs_df.collect()]
    assert all(
        0 <= row.toxicity <= 1 and (row.toxicity >= 0.5) == (row.doc_id == 700)
        for row in rows
    )
    assert "Exchange" not in get_physical_plan(scored_df, capsys)


def test_saved_models_round_trip_and_cannot_be_overwritten(spark, lessons, tmp_path):
    def collect_scores(
        quality_model: QualityModel, toxicity_model: ToxicityModel
    ) -> list:
        return (
            toxicity_model.with_scores(lessons[0])
            .select("toxicity", quality_model.score(col("text")))
            .collect()
        )

    models = {
        f"{tmp_path}/a": fit_quality_model(*lessons),
        f"{tmp_path}/b": fit_toxicity_model(*lessons, n_trees=2),
    }
    for model_dir, model in models.items():
        model.save(spark, model_dir)
        with pytest.raises(FileExistsError):
            model.save(spark, model_dir)
    loaded_scores = collect_scores(
        *(type(model).load(spark, model_dir) for model_dir, model in models.items())
    )
    assert (
        loaded_scores == collect_scores(*models.values())
        and len(set(loaded_scores)) > 2
    )


def test_models_handle_empty_and_single_class_training_data(spark):
    docs_df = documents(spark, make_edge_case_rows())
    empty_labels_df = rows_to_df(spark, [], TABLES["labels"])
    quality_model = fit_quality_model(docs_df.limit(0), empty_labels_df)
    scored_rows = docs_df.select("text", quality_model.score(col("text"))).collect()
    assert all(score == (0.5 if text else 0) for text, score in scored_rows)
    toxicity_model = fit_toxicity_model(docs_df.limit(0), empty_labels_df, n_trees=2)
    [score] = {row.toxicity for row in toxicity_model.with_scores(docs_df).collect()}
    assert score < 0.5 and toxicity_model.with_scores(docs_df.limit(0)).collect() == []

    positive_labels_df = docs_df.select(
        "doc_id", lit(1).alias("quality"), lit(1).alias("toxic")
    )
    non_empty_df = docs_df.filter("text != ''")
    assert (
        fit_quality_model(docs_df, positive_labels_df).keep_good(non_empty_df).count()
        == non_empty_df.count()
    )
    assert (
        fit_toxicity_model(docs_df, positive_labels_df, n_trees=2)
        .with_scores(docs_df)
        .filter("toxicity is null")
        .isEmpty()
    )


def test_normalizes_spellings_and_flags_only_obfuscated_words():
    obfuscated = {
        "1d10t!": "idiot",
        "i.d.i.o.t": "idiot",
        "$TUUUPID": "stupid",
        "m*r0n": "mron",
    }
    ordinary = {"«Good»,": "good", "2021": "2021", "don't": "don't", "...": ""}
    spellings, flags = normalize_spellings(pa.array([*obfuscated, *ordinary]))
    assert spellings.to_pylist() == [*obfuscated.values(), *ordinary.values()]
    assert flags.tolist() == [True] * 4 + [False] * 4


def test_text_features_match_hand_computed_values():
    texts = ["YOU 1d10t !! go away now please , moron zorbs", "", "idiot", "you"]
    features = extract_text_features(
        pa.array(texts), Lexicon(stems=["zorb"], suspects=["away", "now"])
    )
    assert {name: values[0] for name, values in features.items()} == pytest.approx(
        {
            **{"offensive_density": 0.2, "listed_density": 0.2, "offensive_burst": 2},
            **{"density_with_stems": 0.3, "density_with_suspects": 0.4},
            **{
                "second_person_rate": 0.1,
                "aimed_density": 0.1,
                "capitals_rate": 3 / 46,
                "shouted_rate": 0.1,
            },
            **{"exclamation_rate": 0.2, "punctuation_rate": 3 / 46},
            **{"obfuscation_rate": 0.1, "obfuscated_offensive_density": 0.1},
        }
    )
    assert not any(values[1] for values in features.values())
    assert (features["offensive_burst"][2], features["aimed_density"][2]) == (1, 0)
