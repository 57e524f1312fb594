"""Shared classifier training helpers: the holdout split, bounded sampling of labelled texts, and calibration."""

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    pmod,
    xxhash64,
)

from forecourt.llm.texts import sanitize_text
from forecourt.session import stored

MAX_TRAINING_ROWS = 20_000


def is_held_out(doc_id: Column) -> Column:
    """Return true for the 20% of ids whose labels are held out for evaluation. A null id returns false."""
    return coalesce(crc32(doc_id.cast("string").cast("binary")) % 5 == 0, lit(False))


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int, n_folds: int
) -> DataFrame:
    """Sample at most `max_rows` distinct texts by id hash, each with a binary `label` and a `fold`.

    Labels that are null, are neither 0 nor 1, or match no document are ignored. Conflicting labels for an id or a
    text are resolved by majority vote, with ties going to 1. An id with several texts uses the one that sorts last.
    """
    label = col(label_column).cast("double")
    valid_labels = labels.filter(label.isin(0, 1) & col("doc_id").isNotNull()).select(
        "doc_id", label.alias("label")
    )
    majority_label = F.round(avg("label")).alias("label")
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(majority_label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated_docs = labelled_docs.groupBy("doc_id", "label").agg(
        sanitize_text(F.max("text")).alias("text")
    )
    sample = (
        deduplicated_docs.groupBy("text")
        .agg(majority_label)
        .withColumn("fold", pmod(xxhash64("text"), lit(n_folds)))
    )
    return stored(sample, "labelled-texts")


def calibrate(
    scored: DataFrame, lowest: float, highest: float
) -> IsotonicRegressionModel:
    """Fit an isotonic regression that maps `raw` to `score`, the probability that `label` is 1.

    A negative row at `lowest` and a positive row at `highest` are added, so the fit succeeds even on empty input.
    """
    anchor_rows = scored.sparkSession.range(0, 2, numPartitions=1).select(
        (lowest + col("id") * float(highest - lowest)).alias("raw"),
        col("id").cast("double").alias("label"),
    )
    calibrator = IsotonicRegression(
        featuresCol="raw", labelCol="label", predictionCol="score"
    )
    return calibrator.fit(scored.select("raw", "label").unionByName(anchor_rows))
