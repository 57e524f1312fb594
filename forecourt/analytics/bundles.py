"""Frequent itemset mining on vehicle options."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, explode, product, size, sort_array

from forecourt.analytics.listings import latest_listings
from forecourt.functions.lists import distinct_option_items
from forecourt.session import checkpointed, stored


def option_bundles(cards: DataFrame, min_support: float = 0.15) -> DataFrame:
    """Return the support and lift of each itemset of two or more options that meets `min_support`."""
    listings = latest_listings(cards, ["options"])
    baskets = stored(
        listings.select(distinct_option_items(col("options")).alias("items")), "baskets"
    )
    n_baskets = max(baskets.count(), 1)
    # Subtract 0.5 from the minimum count so floating-point error cannot shift the cutoff.
    threshold = (math.ceil(Fraction(str(min_support)) * n_baskets) - 0.5) / n_baskets
    fp_growth = FPGrowth(
        minSupport=threshold,
        numPartitions=cards.sparkSession.sparkContext.defaultParallelism,
    )
    itemsets = checkpointed(fp_growth.fit(baskets).freqItemsets)
    support = col("freq") / n_baskets
    item_support = itemsets.filter(size("items") == 1).select(
        col("items")[0].alias("item"), support.alias("alone")
    )
    return (
        itemsets.filter(size("items") > 1)
        .withColumn("item", explode("items"))
        .join(item_support, "item")
        .groupBy("items", "freq")
        .agg(product("alone").alias("if_independent"))
        .select(
            array_join(sort_array("items"), "|").alias("bundle"),
            size("items").alias("n_items"),
            col("freq").alias("n_listings"),
            support.alias("support"),
            (support / col("if_independent")).alias("lift"),
        )
    )
