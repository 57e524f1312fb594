"""Market supply and asking price reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    grouping,
    lit,
    lower,
    max_by,
    min_by,
    struct,
    trim,
    try_divide,
    when,
)

from forecourt.analytics.listings import (
    first_observation,
    last_observation,
    latest_listings,
    observations,
)
from forecourt.analytics.medians import price_counts, summarise_prices
from forecourt.operators import site_b
from forecourt.session import checkpointed

MODEL_YEAR = ["make", "model", "year"]


def market_rollup(cards: DataFrame) -> DataFrame:
    """Roll up listing counts and prices by make, model and year. `level` is the number of grouping columns."""
    price = col("price_usd")
    grouping_sets = [
        [*MODEL_YEAR[:depth], "price_usd"] for depth in range(len(MODEL_YEAR) + 1)
    ]
    counts = (
        latest_listings(cards, [*MODEL_YEAR, "price_usd", "miles"])
        .groupingSets(grouping_sets, *MODEL_YEAR, "price_usd")
        .agg(
            sum(1 - grouping(name) for name in MODEL_YEAR).cast("int").alias("level"),
            count("*").alias("n"),
            F.sum(col("miles").cast("double")).alias("total_miles"),
            count("miles").alias("n_with_miles"),
        )
    )
    summary = summarise_prices(
        counts,
        ["level", *MODEL_YEAR],
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        (F.sum(price.cast("double") * col("n")) / F.sum("n")).alias("mean_price"),
        try_divide(F.sum("total_miles"), F.sum("n_with_miles")).alias("mean_miles"),
    )
    return summary.select(
        "level",
        *MODEL_YEAR,
        "n_listings",
        "min_price",
        "max_price",
        "mean_price",
        "median_price",
        "mean_miles",
    )


def price_outliers(cards: DataFrame, factor: int = 3, min_peers: int = 5) -> DataFrame:
    """Return listings priced more than `factor` times above or below the median for their model year."""
    listings = latest_listings(cards, ["year", "price_usd"]).filter(
        col("year").isNotNull()
    )
    year_stats = summarise_prices(price_counts(listings, ["year"]), ["year"]).filter(
        col("n_listings") >= min_peers
    )
    price = col("price_usd").cast("double")
    median = col("median_price")
    direction = when(price * factor < median, "low").when(
        price > median * factor, "high"
    )
    # Safe to broadcast: `year` is parsed from four characters, so it has at most 11,000 distinct values.
    return (
        listings.join(broadcast(year_stats), "year")
        .select(
            "url",
            "year",
            "price_usd",
            median,
            col("n_listings").alias("n_peers"),
            direction.alias("side"),
        )
        .filter(col("side").isNotNull())
    )


def dealer_scorecard(cards: DataFrame) -> DataFrame:
    """Return each dealer's listing count, inventory value, median price, share of discounted listings and top make."""
    adverts = (
        observations(cards)
        .groupBy("url")
        .agg(
            first_observation("price_usd").alias("first"),
            last_observation("location", "make", "price_usd").alias("last"),
        )
    )
    listings = adverts.select(
        trim("last.location").alias("location"),
        "last.make",
        "last.price_usd",
        (col("last.price_usd") < col("first.price_usd")).alias("reduced"),
    )
    inventory = checkpointed(listings.filter(col("location") != ""))
    dealer_stats = summarise_prices(
        price_counts(inventory, ["location"], count_if("reduced").alias("n_reduced")),
        ["location"],
        F.sum(col("price_usd").cast("long") * col("n")).alias("stock_value"),
        (F.sum("n_reduced") / F.sum("n")).alias("cut_share"),
    )
    makes = (
        inventory.filter(col("make").isNotNull()).groupBy("location", "make").count()
    )
    top_makes = makes.groupBy("location").agg(
        min_by("make", struct(-col("count"), "make")).alias("top_make")
    )
    return dealer_stats.join(top_makes, "location", "left").select(
        "location", "n_listings", "stock_value", "median_price", "cut_share", "top_make"
    )


def cross_site_price_gap(cards: DataFrame, site_b_cards: DataFrame) -> DataFrame:
    """Return per-site median asking prices and their ratio for each make, model and year listed on both sites."""
    required_cols = [*MODEL_YEAR, "price_usd"]
    listings_a = latest_listings(cards, required_cols).dropna(subset=required_cols)
    listings_b = (
        site_b.typed_cards(site_b_cards)
        .dropna(subset=required_cols)
        .groupBy("card_id", *MODEL_YEAR)
        .agg(
            max_by("price_usd", struct("scrap_date", -col("price_usd"))).alias(
                "price_usd"
            )
        )
    )
    listings = (
        listings_a.select(lit("a").alias("site"), *required_cols)
        .unionByName(listings_b.select(lit("b").alias("site"), *required_cols))
        .withColumns({"make": lower("make"), "model": lower("model")})
    )
    group_cols = ["site", *MODEL_YEAR]

    def get_site_metric(site: str, metric: str) -> Column:
        return F.max(when(col("site") == site, col(metric)))

    return (
        summarise_prices(price_counts(listings, group_cols), group_cols)
        .groupBy(MODEL_YEAR)
        .agg(
            *(get_site_metric(site, "n_listings").alias(f"n_{site}") for site in "ab"),
            *(
                get_site_metric(site, "median_price").alias(f"median_{site}")
                for site in "ab"
            ),
        )
        .dropna(subset=["n_a", "n_b"])
        .withColumn("price_ratio", try_divide("median_b", "median_a"))
    )
