"""Text corpus table schemas, and DataFrame helpers shared by the operators."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, md5, to_json, unhex

from forecourt.operators.frames import skew_join_lookup
from forecourt.sources.tables import input_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}

MAX_BROADCAST_ROWS = 100_000


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from `data_dir` using its schema in `TABLES`."""
    return spark.read.schema(TABLES[name]).parquet(input_path(data_dir, name))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Generate a temporary column name that does not collide with any column in `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{prefix}_{suffix}") not in existing_names
    )


def group_key(*values: Column) -> Column:
    """Hash the values into a 16-byte composite key. Nulls are hashed like any other value, so the key is never null."""
    return unhex(md5(to_json(array(*(value.cast("string") for value in values)))))


def join_per_group(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join a materialized lookup table that has one fixed-width row per join key.

    Small lookup tables are broadcast. Otherwise, use a shuffle join that lets Spark split skewed partitions.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), key, "left")
    return skew_join_lookup(df, lookup_df, [key], "left")
