"""Classify text quality by comparing compressed sizes under zstandard dictionaries trained on good and bad text.

Null texts are treated as empty, and empty texts get the lowest score. Scores depend only on the text column, so
duplicate rows get the same score. With no usable labels, every non-empty text scores 0.5.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    substring,
    transform,
    xxhash64,
)

from forecourt.llm.texts import map_texts
from forecourt.llm.training import MAX_TRAINING_ROWS, calibrate, labelled_texts
from forecourt.sources import filesystem

MIN_QUALITY = 0.3

# Compress texts in chunks of at most this size; otherwise a long text would act as its own dictionary.
CHUNK_BYTES = 512
COMPRESSION_LEVEL = 3

# Short texts give noisy margins, so smooth each margin with a prior worth this many bytes of average text.
PRIOR_BYTES = 128
LOWEST_MARGIN, HIGHEST_MARGIN = -1, 1

DICTIONARY_BYTES = 256 << 10
CHUNKS_PER_DICTIONARY = 16_384

# Dictionary training parameters, in bytes: the segment size (k) and the match size (d) used to select segments.
SEGMENT_BYTES = 200
MATCH_BYTES = 6


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dict_data, write_dict_id=False, write_content_size=False
    )


def _split_even_chunks(text: bytes) -> list[bytes]:
    n_chunks = -(-len(text) // CHUNK_BYTES)
    return [
        text[len(text) * index // n_chunks : len(text) * (index + 1) // n_chunks]
        for index in range(n_chunks)
    ]


@dataclass(frozen=True)
class CompressionDictionaries:
    """Zstandard dictionaries for good and bad text, with the mean margin used as a smoothing prior."""

    good: bytes
    bad: bytes
    usual_margin: float = 0.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each text's smoothed margin: bytes saved by the good dictionary over the bad one, per input byte."""
        compress_good = _build_compressor(self.good).compress
        compress_bad = _build_compressor(self.bad).compress
        encoded = texts.cast(pa.binary()).to_pylist()
        sizes = np.array(list(map(len, encoded)))
        bytes_saved = np.array(
            [
                sum(
                    len(compress_bad(chunk)) - len(compress_good(chunk))
                    for chunk in _split_even_chunks(text)
                )
                for text in encoded
            ]
        )
        return np.where(
            sizes > 0,
            (bytes_saved + PRIOR_BYTES * self.usual_margin) / (sizes + PRIOR_BYTES),
            LOWEST_MARGIN,
        )

    def margin(self, text: Column) -> Column:
        """Apply `margins` to a text column."""
        return map_texts(text, lambda texts: pa.array(self.margins(texts)), "double")


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries and the calibration curve that maps their margin to a probability."""

    dictionaries: CompressionDictionaries
    margins: Sequence[float]
    scores: Sequence[float]

    def score(self, text: Column) -> Column:
        """Return the calibrated probability that a text is high quality."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(self.dictionaries.margins(texts), self.margins, self.scores)
            )

        return map_texts(text, score_batch, "double")

    def keep_good(self, docs: DataFrame, min_score: float = MIN_QUALITY) -> DataFrame:
        """Filter to rows whose text scores at least `min_score`. Preserves the input schema and does not shuffle."""
        return docs.filter(self.score(col("text")) >= min_score)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to a new directory so later batches are scored consistently. Never overwrites."""
        filesystem.publish_text(
            spark,
            f"{model_dir}/quality.json",
            json.dumps(asdict(self), default=bytes.hex),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a model written by `save`."""
        payload = json.loads(filesystem.read_text(spark, f"{model_dir}/quality.json"))
        dictionaries = payload.pop("dictionaries")
        good, bad = (bytes.fromhex(dictionaries[name]) for name in ("good", "bad"))
        return cls(
            CompressionDictionaries(good, bad, dictionaries["usual_margin"]), **payload
        )


def _sample_training_chunks(texts: DataFrame, max_chunks: int) -> list[bytes]:
    content = col("content")
    starts = sequence(lit(1), length(content), lit(CHUNK_BYTES))
    chunks = explode(
        transform(starts, lambda start: substring(content, start, CHUNK_BYTES))
    ).alias("piece")
    non_empty = texts.select(col("text").cast("binary").alias("content")).filter(
        length(content) > 0
    )
    # Downsample before the limit; otherwise every task would return its own top `max_chunks` rows.
    n_chunks = non_empty.agg(F.sum(F.size(starts))).first()[0] or 1
    uniform_hash = shiftrightunsigned(xxhash64("piece"), 11) / float(1 << 53)
    sampled = (
        non_empty.select(chunks)
        .withColumn("draw", uniform_hash)
        .filter(col("draw") < max_chunks / n_chunks)
    )
    return [
        bytes(row.piece) for row in sampled.orderBy("draw").limit(max_chunks).collect()
    ]


def _train_dictionary(chunks: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            size, chunks, k=SEGMENT_BYTES, d=MATCH_BYTES, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to the raw text as the dictionary.
        return b"".join(chunks)[:size]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    max_chunks: int = CHUNKS_PER_DICTIONARY,
) -> QualityModel:
    """Fit a model on at most `max_rows` documents, where `label_col` is 1 for good text and 0 for bad text.

    Half of the documents train the dictionaries, using at most `max_chunks` chunks per dictionary. The other
    half is held out to calibrate the margin.
    """
    sample = labelled_texts(docs, labels, label_col, max_rows, n_folds=2)
    train_set, calibration_set = (sample.filter(col("fold") == fold) for fold in (0, 1))
    chunks_by_class = [
        _sample_training_chunks(train_set.filter(col("label") == label), max_chunks)
        for label in (1, 0)
    ]

    # Size both dictionaries by the minority class to avoid biasing scores toward the majority class.
    minority_bytes = min(sum(map(len, chunks)) for chunks in chunks_by_class)
    size = min(max(minority_bytes, 8 * CHUNK_BYTES), DICTIONARY_BYTES)
    dictionaries = CompressionDictionaries(
        *(_train_dictionary(chunks, size) for chunks in chunks_by_class)
    )

    text = col("text")
    mean_margin = (
        calibration_set.filter(text != "")
        .agg(avg(dictionaries.margin(text)))
        .first()[0]
    )
    dictionaries = replace(dictionaries, usual_margin=round(mean_margin or 0.0, 6))
    curve = calibrate(
        calibration_set.withColumn("raw", dictionaries.margin(text)),
        LOWEST_MARGIN,
        HIGHEST_MARGIN,
    )
    return QualityModel(
        dictionaries,
        curve.boundaries.toArray().tolist(),
        curve.predictions.toArray().tolist(),
    )
