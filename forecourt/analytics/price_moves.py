"""Asking price history and trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    create_map,
    datediff,
    exp,
    explode,
    lag,
    lit,
    ln,
    max_by,
    product,
    struct,
    try_divide,
    when,
)

from forecourt.analytics.listings import (
    first_observation,
    last_observation,
    observations,
)
from forecourt.functions.utc import HOUR, time_bucket, utc_week
from forecourt.operators.cards import price_history_entries, tokenize, valid_cards
from forecourt.operators.frames import skew_join_lookup
from forecourt.operators.ordering import (
    Running,
    apply_with_skew_handling,
    with_previous,
    with_running,
)
from forecourt.session import stored

# URLs with more registrations than this are matched to visits on a timeline to avoid join fan-out.
MAX_ADVERTS_PER_JOIN = 8


def _build_price_versions(visits: DataFrame, block: Column | None) -> DataFrame:
    scraped_at = col("scrap_date")
    price = col("price_usd")
    version = col("version")
    lagged = with_previous(visits, ["url"], ["scrap_date"], block, ["price_usd"])
    flagged = lagged.withColumn("is_new", ~price.eqNullSafe(col("previous.price_usd")))
    versioned = with_running(
        flagged,
        ["url"],
        ["scrap_date"],
        block,
        version=Running(F.sum, col("is_new").cast("int")),
    )

    # Emit each price change twice: once to open the new version and once to set the previous version's `valid_to`.
    closing_flags = when(col("is_new") & (version > 1), lit([False, True])).otherwise(
        lit([False])
    )
    is_closing = col("closes")
    return (
        versioned.withColumn("closes", explode(closing_flags))
        .groupBy("url", (version - is_closing.cast("int")).cast("int").alias("version"))
        .agg(
            F.min(when(~is_closing, price)).alias("price_usd"),
            F.min(scraped_at).alias("valid_from"),
            F.min(when(is_closing, scraped_at)).alias("valid_to"),
            count_if(~is_closing).alias("n_visits"),
        )
    )


def price_versions(cards: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history, with one row per advert and run of consecutive visits at the same price."""
    visits = (
        observations(cards)
        .groupBy("url", "scrap_date")
        .agg(F.min("price_usd").alias("price_usd"))
    )
    return apply_with_skew_handling(
        stored(visits, "visits"), "url", ["scrap_date"], _build_price_versions
    )


def price_change_log(cards: DataFrame) -> DataFrame:
    """Return each advert's price changes, deduplicated from the price history repeated on its cards.

    Conflicts for the same date are resolved by latest `scrap_date`, then by lowest price.
    """
    valid_df = valid_cards(tokenize(cards.filter(col("url").isNotNull())))
    entries = price_history_entries(
        valid_df.groupBy("url", "price_history").agg(
            F.max("scrap_date").alias("scrap_date")
        )
    )
    priority = when(col("price").isNotNull(), struct("scrap_date", -col("price")))
    daily_prices = (
        entries.groupBy("url", "date")
        .agg(max_by("price", priority).alias("new_price"))
        .dropna()
    )
    # History dates fall within one century, which bounds the window partition size.
    by_date = Window.partitionBy("url").orderBy("date")
    old_price = col("old_price")
    new_price = col("new_price")
    return (
        daily_prices.withColumns(
            {
                "old_price": lag(new_price).over(by_date),
                "previous_date": lag("date").over(by_date),
            }
        )
        .filter(old_price != new_price)
        .select(
            "url",
            "date",
            old_price,
            new_price,
            try_divide(
                100 * (new_price - old_price).cast("double"), old_price.cast("double")
            ).alias("change_pct"),
            datediff("date", "previous_date").alias("days_since_previous"),
        )
    )


def weekly_price_index(cards: DataFrame) -> DataFrame:
    """Compute a chained weekly index of asking prices, using only adverts observed in consecutive weeks."""
    price = col("price")
    previous_price = col("before")
    weekly_prices = (
        observations(cards)
        .groupBy("url", utc_week(col("scrap_date")).alias("week"))
        .agg(last_observation("price_usd")["price_usd"].cast("double").alias("price"))
    )
    # Both windows have at most one row per calendar week in each partition.
    by_week = Window.partitionBy("url").orderBy("week")
    is_consecutive_week = datediff("week", lag("week").over(by_week)) == 7
    return (
        weekly_prices.withColumn(
            "before", when(is_consecutive_week, lag(price).over(by_week))
        )
        .filter((price > 0) & (previous_price > 0))
        .groupBy("week")
        .agg(
            count("*").alias("n_matched"),
            count_if(price < previous_price).alias("n_cut"),
            count_if(price > previous_price).alias("n_raised"),
            exp(avg(ln(price / previous_price))).alias("weekly_ratio"),
        )
        .withColumn(
            "price_index", 100 * product("weekly_ratio").over(Window.orderBy("week"))
        )
    )


def _first_last_observation_aggs() -> list[Column]:
    columns = ("scrap_date", "price_usd")
    return [
        first_observation(*columns).alias("first"),
        last_observation(*columns).alias("last"),
    ]


def _match_observations_by_join(adverts: DataFrame, cards: DataFrame) -> DataFrame:
    in_listing_period = col("scrap_date").between(col("insert_date"), col("ended_at"))
    matched = skew_join_lookup(observations(cards), adverts, ["url"]).filter(
        in_listing_period
    )
    return matched.groupBy("ads_id").agg(*_first_last_observation_aggs())


def _match_observations_by_timeline(adverts: DataFrame, cards: DataFrame) -> DataFrame:
    """Match each registration to the next visit and each delisting to the previous one, without join fan-out."""
    registered, visited, delisted = range(3)
    event_type = col("event")
    event_time = col("at")
    visits = (
        observations(cards)
        .groupBy("url", col("scrap_date").alias("at"))
        .agg(*_first_last_observation_aggs())
    )
    boundary_times = create_map(
        lit(registered), "insert_date", lit(delisted), "ended_at"
    )
    events = adverts.select(
        "url", "ads_id", explode(boundary_times).alias("event", "at")
    )
    timeline = with_running(
        events.unionByName(
            visits.withColumn("event", lit(visited)), allowMissingColumns=True
        ),
        ["url"],
        ["at", "event", "ads_id"],
        time_bucket(event_time, HOUR),
        next_visit=Running(F.min, col("first"), backward=True),
        last_visit=Running(F.max, col("last")),
    )
    return (
        timeline.filter(event_type != visited)
        .groupBy("ads_id")
        .agg(
            F.max(when(event_type == registered, col("next_visit"))).alias("first"),
            F.max(when(event_type == delisted, col("last_visit"))).alias("last"),
        )
        .filter(col("first.scrap_date") <= col("last.scrap_date"))
    )


def price_at_delisting(lifetimes: DataFrame, cards: DataFrame) -> DataFrame:
    """Return each delisted advert's first and last asking price between registration and delisting."""
    delisted = lifetimes.filter(col("fate") == "delisted").select(
        "ads_id", "url", "insert_date", "ended_at"
    )
    adverts = stored(delisted, "delisted-adverts")
    hot_urls = stored(
        adverts.groupBy("url").count().filter(col("count") > MAX_ADVERTS_PER_JOIN),
        "reused-urls",
    )
    matched = _match_observations_by_join(
        skew_join_lookup(adverts, hot_urls, ["url"], "left_anti"), cards
    ).unionByName(
        _match_observations_by_timeline(
            *(
                skew_join_lookup(df, hot_urls, ["url"], "left_semi")
                for df in (adverts, cards)
            )
        )
    )
    first_price = col("first.price_usd")
    last_price = col("last.price_usd")
    return adverts.join(matched, "ads_id", "left").select(
        "ads_id",
        "url",
        "ended_at",
        first_price.alias("first_price"),
        last_price.alias("last_price"),
        col("last.scrap_date").alias("last_seen_at"),
        try_divide(
            100 * (first_price - last_price).cast("double"), first_price.cast("double")
        ).alias("discount_pct"),
    )
