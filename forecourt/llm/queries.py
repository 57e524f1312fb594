"""Queries that run the corpus operators on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    col,
    crc32,
    get,
    lower,
    lpad,
    size,
)

from forecourt.llm.corpus import read_corpus
from forecourt.llm.decontamination import with_leaks
from forecourt.llm.mixing import with_sample_counts
from forecourt.llm.near_duplicates import near_duplicate_groups
from forecourt.llm.quality_classifier import MIN_QUALITY, fit_quality_model
from forecourt.llm.quality_rules import evaluate_quality_rules
from forecourt.llm.token_shards import read_token_shards, write_token_shards
from forecourt.llm.tokenizing import TextEncoder, default_tokenizer_file
from forecourt.llm.topics import text_profile
from forecourt.llm.toxicity import MAX_TOXICITY, fit_toxicity_model
from forecourt.llm.training import is_held_out
from forecourt.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_pages
from forecourt.operators.frames import repartition_for_parsing, with_column_once
from forecourt.session import new_scratch_path, stored

END_ID = 0

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parsing(read_corpus(spark, data_dir, "documents"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the holdout set."""
    return read_corpus(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), "score", predicted
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is toxic using boosted trees."""
    docs = _read_documents(spark, data_dir)
    model = fit_toxicity_model(docs, read_training_labels(spark, data_dir))
    return _select_predictions(model.with_scores(docs, "score"), MAX_TOXICITY)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each document is high quality using a compression-based classifier."""
    docs = _read_documents(spark, data_dir)
    model = fit_quality_model(docs, read_training_labels(spark, data_dir))
    return _select_predictions(
        docs.select("doc_id", model.score(col("text")).alias("score")), MIN_QUALITY
    )


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write documents as token shards, then read them back and return each document's offset, length and checksum."""
    spark = docs.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "token-shards")
    write_token_shards(
        docs,
        output_dir,
        TextEncoder(spark, tokenizer_file or default_tokenizer_file()),
        END_ID,
    )
    tokens_df = read_token_shards(spark, output_dir, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the corpus to Simple-8b token shards and return each document's offset, length and checksum."""
    return export_tokens(read_corpus(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items and best match location."""
    leaks_df = with_leaks(
        _read_documents(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    leaks = col("leaks")
    best_match = get(
        leaks,
        array_position(leaks["similarity"], array_max(leaks["similarity"])).cast("int")
        - 1,
    )
    return leaks_df.select(
        "doc_id",
        (size(leaks) > 0).alias("contaminated"),
        size(leaks).alias("n_items"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "similarity", "first_word", "n_words")
        ),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether they are within the limits for its language and source."""
    stats_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed_rules = array_join("failed_rules", "|").alias("failed_rules")
    evaluated_df = evaluate_quality_rules(_read_documents(spark, data_dir))
    return evaluated_df.select(
        "doc_id", *stats_cols, "base_failed", "kept", failed_rules
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using `URL_RULES`, falling back to its host's trust score."""
    return classify_pages(read_corpus(spark, data_dir, "pages"), URL_RULES)


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability and selection flag, balancing by source, language and topic."""
    docs = with_column_once(
        read_corpus(spark, data_dir, "documents"), "profile", text_profile(col("text"))
    )
    profiles = stored(
        docs.select("doc_id", "source", "lang", "profile.topic", "profile.n_tokens"),
        "profiles",
    )
    sample_counts_df = with_sample_counts(profiles)
    return sample_counts_df.select(
        *profiles.columns,
        col("rate").alias("probability"),
        (col("copies") > 0).alias("selected"),
    )
