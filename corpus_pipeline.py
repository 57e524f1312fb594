"""Build LLM training data: quality filtering, deduplication, decontamination, source mixing and tokenization.

Each stage takes a SparkSession, the output of the previous stage, and the data directory containing the labels and
benchmark tables. Every stage except the last returns a subset of its input rows with all columns unchanged. See
each stage's underlying operator for how it handles nulls, empty text and duplicate rows.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT [--tokenizer FILE]
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from forecourt.llm.corpus import read_corpus
from forecourt.llm.decontamination import drop_contaminated
from forecourt.llm.mixing import mix_documents
from forecourt.llm.near_duplicates import drop_near_duplicates
from forecourt.llm.quality_classifier import fit_quality_model
from forecourt.llm.queries import export_tokens, read_training_labels
from forecourt.llm.tokenizing import default_tokenizer_file
from forecourt.operators.frames import repartition_for_parsing
from forecourt.session import build_session, storage_scope, stored
from forecourt.sources import filesystem


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression-based quality classifier."""
    return fit_quality_model(docs, read_training_labels(spark, sf_dir)).keep_good(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token proportions by source, language and topic."""
    return mix_documents(docs)


def write_tokens(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    *,
    output: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write Simple-8b token shards and return each document's shard location and checksum."""
    return export_tokens(docs, output, tokenizer_file)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    *,
    output: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Run all stages on the `documents` table.

    Each result is materialized as Parquet, so losing an executor never forces a completed stage to be recomputed.
    Shards are written to the new directory `output`, or to the shared directory by default. Fails before the
    first stage if `output` already exists or the tokenizer file is missing.
    """
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    if not filesystem.exists(spark, tokenizer_file):
        raise FileNotFoundError(tokenizer_file)
    if output and filesystem.exists(spark, output):
        raise FileExistsError(output)
    stage_options = {
        "token_output": {"output": output, "tokenizer_file": tokenizer_file}
    }
    docs = repartition_for_parsing(read_corpus(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir, **stage_options.get(name, {})), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, keeping the token shards and cleaning up intermediate tables."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder for the token shards and their manifest"
    )
    parser.add_argument(
        "--tokenizer",
        help="a vocabulary file; by default the 50k byte-level one in TOKENIZER_DIR",
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    with storage_scope(spark):
        result_df = run(
            spark, args.data_dir, output=args.output, tokenizer_file=args.tokenizer
        )
        n_docs, n_tokens = result_df.agg(count("*"), F.sum("n_tokens")).first()
    print(f"Wrote {n_docs} documents with {n_tokens or 0} tokens to {args.output}")


if __name__ == "__main__":
    main()
