"""Small DataFrame helpers shared by the operators."""

from collections.abc import Callable, Iterable, Sequence
from functools import lru_cache, reduce, wraps
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, explode

from forecourt.functions.lists import flatten_gallery, flatten_options

T = TypeVar("T")

# Maximum number of 64-bit keys that `filter_by_keys` broadcasts.
MAX_BROADCAST_KEYS = 1_000_000


def built_once(build: Callable[[], T]) -> Callable[[], T]:
    """Cache the column expressions that a function builds for the lifetime of the SparkContext.

    Building a large expression takes thousands of JVM calls, which every table and micro-batch would repeat.
    """
    cached_build = lru_cache(maxsize=1)(lambda context: build())
    return wraps(build)(lambda: cached_build(SparkSession.active().sparkContext))


def repartition_for_parsing(df: DataFrame, *keys: str) -> DataFrame:
    """Rebalance expensive-to-parse rows by actual size, skipping the shuffle if every core has a partition.

    HTML and JSON compress so well that a table too small to be split can still take minutes to parse.
    """
    has_enough_partitions = (
        df.rdd.getNumPartitions() >= df.sparkSession.sparkContext.defaultParallelism
    )
    return df if has_enough_partitions else df.hint("rebalance", *keys)


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, evaluating it only once per row.

    After a plain `withColumn`, Spark inlines the expression into every filter that references the column.
    Filters are not pushed down through a generator, so exploding a one-element array keeps a single copy.
    """
    return df.withColumn(name, explode(array(value)))


def skew_join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table that has few rows per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. Regenerating a key column before and after the join ensures both.
    """

    def regenerate_join_key(input_df: DataFrame) -> DataFrame:
        return with_column_once(input_df, join_keys[0], col(join_keys[0]))

    return regenerate_join_key(
        df.join(regenerate_join_key(lookup), list(join_keys), how)
    )


def filter_by_keys(df: DataFrame, key: Column, batch_keys: DataFrame) -> DataFrame:
    """Filter a large table to rows whose 64-bit `key` is in the single-column DataFrame `batch_keys`.

    Small key sets are broadcast to avoid shuffling the large table.
    """
    keys_df = batch_keys.toDF("_wanted")
    should_broadcast = keys_df.count() <= MAX_BROADCAST_KEYS
    return df.join(
        broadcast(keys_df) if should_broadcast else keys_df.distinct(),
        key == col("_wanted"),
        "left_semi",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def flatten_lists(cards: DataFrame) -> DataFrame:
    """Flatten `options` and `gallery` to strings for consumers that support only scalar columns."""
    return cards.withColumns(
        {
            "options": flatten_options(col("options")),
            "gallery": flatten_gallery(col("gallery")),
        }
    )
