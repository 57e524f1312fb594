"""Score toxicity with gradient-boosted trees over dense text features, calibrated by isotonic regression.

Null text is treated as empty, and empty text has all-zero features. Scores depend only on the text column, so
duplicate rows get the same score. With no valid labels, all texts get a constant score below 0.5.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    desc,
    length,
    lit,
    log,
    octet_length,
    struct,
    try_divide,
    when,
)

from forecourt.llm.texts import map_texts, split_words, text_slices
from forecourt.llm.toxicity_features import (
    INSULTS,
    Lexicon,
    normalize_spellings,
    extract_stems,
    extract_text_features,
)
from forecourt.llm.training import MAX_TRAINING_ROWS, calibrate, labelled_texts
from forecourt.operators.frames import union_all
from forecourt.session import stored
from forecourt.sources import filesystem

MAX_TOXICITY = 0.5
N_FOLDS = 5

# A term is a lexicon candidate if it appears in several toxic texts and nearly all its occurrences are toxic. Evidence
# is measured by the log-likelihood ratio against the base rate. Occurrences are capped per text to discount repetition.
MIN_TOXIC_TEXTS = 2
MIN_TOXIC_SHARE = 0.9
MIN_EVIDENCE = 5.0
STRONG_EVIDENCE = 15.0
USES_PER_TEXT = 3

MAX_TERMS = 20_000
MAX_TERM_LETTERS = 40
TRAINING_ROWS_PER_TASK = 10_000


def _count_term_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield document and capped occurrence counts for each word and stem, by fold and label, per slice of texts."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        words = split_words(chunk["text"].cast(pa.string()))
        vocabulary, word_ids = words.vocabulary()
        spellings, _ = normalize_spellings(vocabulary)
        fold_label_keys = 2 * chunk["fold"].to_numpy() + chunk[
            "label"
        ].to_numpy().astype(int)
        for is_stem, terms in enumerate(
            (
                spellings.dictionary_encode(),
                extract_stems(spellings).dictionary_encode(),
            )
        ):
            term_ids = terms.indices.to_numpy().astype(np.int64)[word_ids]
            term_text_keys, counts = np.unique(
                term_ids * len(chunk) + words.owners(), return_counts=True
            )
            group_keys, group_indices = np.unique(
                term_text_keys // len(chunk) * 2 * N_FOLDS
                + fold_label_keys[term_text_keys % len(chunk)],
                return_inverse=True,
            )
            yield pa.record_batch(
                {
                    "term": terms.dictionary.take(group_keys // (2 * N_FOLDS)),
                    "is_stem": np.full(len(group_keys), bool(is_stem)),
                    "fold": group_keys // 2 % N_FOLDS,
                    "toxic": group_keys % 2 == 1,
                    "texts": np.bincount(group_indices),
                    "uses": np.bincount(
                        group_indices, np.minimum(counts, USES_PER_TEXT)
                    ).astype(np.int64),
                }
            )


def _log_likelihood_ratio(row_filter: Column, base_rate: float) -> Column:
    """Aggregate a term's rows matching `row_filter` into its log-likelihood ratio, or null if it is not a candidate."""

    def sum_where(column: str, condition: Column) -> Column:
        return F.sum(when(row_filter & condition, col(column)).otherwise(0))

    def weighted_log_ratio(observed: Column, expected: Column) -> Column:
        return coalesce(observed * log(try_divide(observed, expected)), lit(0.0))

    n_toxic = sum_where("uses", col("toxic"))
    n_clean = sum_where("uses", ~col("toxic"))
    llr = weighted_log_ratio(
        n_toxic, (n_toxic + n_clean) * base_rate
    ) + weighted_log_ratio(n_clean, (n_toxic + n_clean) * (1 - base_rate))
    is_mostly_toxic = (sum_where("texts", col("toxic")) >= MIN_TOXIC_TEXTS) & (
        n_toxic >= MIN_TOXIC_SHARE * (n_toxic + n_clean)
    )
    return when(is_mostly_toxic & (llr >= MIN_EVIDENCE), llr)


def _learn_lexicons(
    sample: DataFrame, seed_terms: Sequence[str], max_terms: int
) -> list[Lexicon]:
    """Return an out-of-fold lexicon for each fold, followed by the lexicon learned from all folds."""
    n_bytes = octet_length("text")
    base_rate = (
        sample.agg(try_divide(F.sum(n_bytes * col("label")), F.sum(n_bytes))).first()[0]
        or 0.0
    )
    schema = (
        "term string, is_stem boolean, fold long, toxic boolean, texts long, uses long"
    )
    term_counts = sample.mapInArrow(_count_term_occurrences, schema)
    evidence = array(
        *(
            _log_likelihood_ratio(col("fold") != held_out_fold, base_rate)
            for held_out_fold in range(N_FOLDS + 1)
        )
    )
    grouped_terms = term_counts.filter(
        length("term").between(1, MAX_TERM_LETTERS)
    ).groupBy("term", "is_stem")
    candidates = grouped_terms.agg(evidence.alias("evidence")).filter(
        array_max("evidence").isNotNull()
    )
    top_terms = (
        candidates.orderBy(desc(array_max("evidence")), "term", "is_stem")
        .limit(max_terms)
        .collect()
    )

    def build_lexicon(held_out_fold: int) -> Lexicon:
        def select_terms(is_stem: bool, min_evidence: float) -> list[str]:
            return [
                row.term
                for row in top_terms
                if row.is_stem == is_stem
                and (row.evidence[held_out_fold] or 0) >= min_evidence
            ]

        return Lexicon(
            seed_terms,
            select_terms(False, STRONG_EVIDENCE),
            select_terms(True, STRONG_EVIDENCE),
            select_terms(False, MIN_EVIDENCE),
        )

    return [build_lexicon(held_out_fold) for held_out_fold in range(N_FOLDS + 1)]


def _feature_vector(text: Column, lexicon: Lexicon) -> Column:
    def featurize(texts: pa.Array) -> pa.Array:
        matrix = np.column_stack(list(extract_text_features(texts, lexicon).values()))
        return pa.ListArray.from_arrays(
            np.arange(0, matrix.size + 1, matrix.shape[1], np.int32), matrix.ravel()
        )

    return array_to_vector(map_texts(text, featurize, "array<double>")).alias(
        "features"
    )


def _with_raw_score(gbt_model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return gbt_model.transform(df).withColumn("raw", vector_to_array("probability")[1])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier: the feature lexicon, the gradient-boosted trees and their calibration model."""

    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def with_scores(self, docs: DataFrame, column: str = "toxicity") -> DataFrame:
        """Set `column` to the probability that each row's text is toxic. Does not trigger a shuffle."""
        featurized = docs.select(
            struct("*").alias("doc"), _feature_vector(col("text"), self.lexicon)
        )
        scored = self.calibration.transform(_with_raw_score(self.trees, featurized))
        return scored.select(
            col("doc").withField(column, col("score")).alias("doc")
        ).select("doc.*")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder so later batches are scored consistently. Fails if the folder exists.

        The lexicon is written last, so a partially saved model cannot be loaded.
        """
        if filesystem.exists(spark, folder):
            raise FileExistsError(folder)
        self.trees.save(f"{folder}/trees")
        self.calibration.save(f"{folder}/calibration")
        filesystem.publish_text(
            spark, f"{folder}/lexicon.json", json.dumps(asdict(self.lexicon))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by `save`."""
        return cls(
            Lexicon(
                **json.loads(filesystem.read_text(spark, f"{folder}/lexicon.json"))
            ),
            GBTClassificationModel.load(f"{folder}/trees"),
            IsotonicRegressionModel.load(f"{folder}/calibration"),
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    seed_terms: Sequence[str] = INSULTS,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
    n_trees: int = 20,
) -> ToxicityModel:
    """Fit a model on at most `max_rows` documents, where `label_column` is 1 for toxic and 0 for non-toxic.

    Up to `max_terms` learned terms are added to `seed_terms`. Training features use out-of-fold lexicons to avoid
    target leakage, so they resemble those of unseen texts. One fold is held out from the trees for calibration.
    """
    sample = labelled_texts(docs, labels, label_column, max_rows, N_FOLDS)
    *out_of_fold_lexicons, lexicon = _learn_lexicons(sample, seed_terms, max_terms)
    folds = [
        sample.filter(col("fold") == fold).select(
            "fold", "label", _feature_vector(col("text"), out_of_fold_lexicons[fold])
        )
        for fold in range(N_FOLDS)
    ]
    # Add an empty text as a non-toxic example, so the training set always has at least one row.
    empty_text = docs.sparkSession.range(0, 1, numPartitions=1).select(
        lit(N_FOLDS).alias("fold"),
        lit(0.0).alias("label"),
        _feature_vector(lit(""), lexicon),
    )
    examples = stored(union_all([*folds, empty_text]), "examples").coalesce(
        -(-max_rows // TRAINING_ROWS_PER_TASK)
    )

    classifier = GBTClassifier(
        maxIter=n_trees,
        maxDepth=3,
        maxBins=128,
        stepSize=0.3,
        minInstancesPerNode=2,
        seed=0,
    )
    gbt_model = classifier.fit(examples.filter(col("fold") != 0))
    calibration = calibrate(
        _with_raw_score(gbt_model, examples.filter(col("fold") == 0)),
        lowest=0,
        highest=1,
    )
    return ToxicityModel(lexicon, gbt_model, calibration)
