"""Exact price medians for groups of any size.

Spark's built-in exact percentile collects an entire group in one task. To avoid that, this module pre-aggregates
each group to a count per price, then computes cumulative counts in blocks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, when

from forecourt.operators.ordering import Running, with_running

PRICES_PER_BLOCK = 50_000


def price_counts(
    listings: DataFrame, group_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the row count `n` and any additional aggregates per group and `price_usd`."""
    return listings.groupBy(*group_cols, "price_usd").agg(
        count("*").alias("n"), *agg_exprs
    )


def summarise_prices(
    counts: DataFrame, group_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute `n_listings`, `median_price` and any additional aggregates per group from `price_counts` output."""
    price, n = col("price_usd"), col("n")
    ranked = with_running(
        counts,
        group_cols,
        ["price_usd"],
        floor(price.cast("long") / PRICES_PER_BLOCK),
        at_most=Running(F.sum, n),
        at_least=Running(F.sum, n, backward=True),
    )
    # The median is the mean of the one or two prices that have at most half of the rows on either side.
    middle = when(F.abs(col("at_most") - col("at_least")) <= n, price.cast("double"))
    return ranked.groupBy(*group_cols).agg(
        F.sum(n).alias("n_listings"), avg(middle).alias("median_price"), *agg_exprs
    )
