"""Mergeable quantile sketches stored as DataFrames of logarithmic bucket counts (DDSketch; Masson, Rim and Lee, 2019).

Merging sums the bucket counts, so a sketch does not depend on partitioning, row order or how rows are split by day.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, greatest, lit, log, when

RELATIVE_ERROR = 0.01
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Smaller values, including zero, are clamped to this. Values up to 1e12 need at most about 2,000 buckets per sketch.
MIN_INDEXABLE_VALUE = 1e-6


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key from a column's non-null values, as rows of `bucket` and count `n`."""
    bucket = ceil(
        log(greatest(value_col, lit(MIN_INDEXABLE_VALUE)))
        / math.log(BUCKET_GROWTH_FACTOR)
    ).alias("bucket")
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, bucket)
        .agg(count("*").alias("n"))
    )


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same `keys`, for example across days or across a language's sources."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("n").alias("n"))


def sketch_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the count `n` and each named quantile per key, within `RELATIVE_ERROR` of the nearest-rank value."""
    cumulative_window = Window.partitionBy(*keys).orderBy("bucket")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_df = sketches.withColumn(
        "reached", F.sum("n").over(cumulative_window) / F.sum("n").over(total_window)
    )
    bucket_value = (
        2 * F.pow(BUCKET_GROWTH_FACTOR, "bucket") / (BUCKET_GROWTH_FACTOR + 1)
    )
    quantiles = (
        F.min(when(col("reached") >= prob, bucket_value)).alias(name)
        for name, prob in probabilities.items()
    )
    return cumulative_df.groupBy(*keys).agg(F.sum("n").alias("n"), *quantiles)
