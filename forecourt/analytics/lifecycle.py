"""Advert lifecycle reports built from the registry and its archive."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    date_add,
    desc,
    explode,
    greatest,
    lit,
    min_by,
    product,
    struct,
    when,
    zeroifnull,
)

from forecourt.functions.urls import advert_url
from forecourt.functions.utc import (
    DAY,
    HOUR,
    timestamp_literal,
    periods_between,
    utc_day,
    utc_week,
    whole_periods_between,
)
from forecourt.operators.ordering import apply_with_skew_handling, with_previous
from forecourt.operators.outcomes import (
    BAD_DATA,
    DELISTED,
    NEW,
    RETIRED_STATUSES,
    is_promotion,
)


def archived_visit_struct() -> Column:
    """Return an archived visit as a struct that sorts chronologically."""
    return struct("change_status_date", "row_id", "ad_status")


def _aggregate_per_advert(
    ads: DataFrame, archive: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Compute `agg_exprs` for every advert ever registered. The `visit` column is set only on archive rows.

    Identifying columns come from the registry row, whose null `row_id` sorts first, or else the first archive row.
    """
    combined = archive.withColumn("visit", archived_visit_struct()).unionByName(
        ads, allowMissingColumns=True
    )
    identity = struct(advert_url().alias("url"), "ad_group_id", "insert_date")
    adverts = combined.groupBy("ads_id").agg(
        min_by(identity, struct("row_id")).alias("identity"), *agg_exprs
    )
    return adverts.select("*", "identity.*")


def advert_lifetimes(ads: DataFrame, archive: DataFrame, now: datetime) -> DataFrame:
    """Return each advert's listing period, visit count and outcome (`fate`): `open`, `delisted` or `bad_data`."""
    terminal_visit = F.min(when(col("ad_status").isin(*RETIRED_STATUSES), col("visit")))
    adverts = _aggregate_per_advert(
        ads, archive, count("row_id").alias("n_attempts"), terminal_visit.alias("end")
    )
    ended_at = col("end.change_status_date")
    status = col("end.ad_status")
    days_listed = whole_periods_between(
        col("insert_date"), coalesce(ended_at, timestamp_literal(now)), DAY
    )
    return adverts.select(
        "ads_id",
        "url",
        "ad_group_id",
        "insert_date",
        "n_attempts",
        ended_at.alias("ended_at"),
        when(status == DELISTED, "delisted")
        .when(status == BAD_DATA, "bad_data")
        .otherwise("open")
        .alias("fate"),
        greatest(days_listed, lit(0)).cast("int").alias("days_listed"),
    )


def registry_as_of(ads: DataFrame, archive: DataFrame, as_of: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the registry, including adverts deleted after `as_of`."""
    as_of_ts = timestamp_literal(as_of)
    last_visit = F.max(when(col("change_status_date") <= as_of_ts, col("visit")))
    adverts = _aggregate_per_advert(ads, archive, last_visit.alias("state")).select(
        "ads_id",
        "url",
        "insert_date",
        coalesce("state.ad_status", lit(NEW)).alias("ad_status"),
        "state.change_status_date",
    )
    return adverts.filter(
        (col("insert_date") <= as_of_ts) & ~col("ad_status").isin(*RETIRED_STATUSES)
    )


def status_transitions(archive: DataFrame) -> DataFrame:
    """Return the weekly count and the mean and maximum wait time of each status transition."""
    changed_at = col("change_status_date")
    order_cols = ["change_status_date", "row_id"]

    def with_previous_visit(df: DataFrame, block: Column | None) -> DataFrame:
        return with_previous(
            df, ["ads_id"], order_cols, block, ["ad_status", "change_status_date"]
        )

    statuses = archive.select("ads_id", *order_cols, "ad_status", "insert_date")
    visits = apply_with_skew_handling(
        statuses, "ads_id", order_cols, with_previous_visit
    )
    wait = periods_between(
        coalesce("previous.change_status_date", "insert_date"), changed_at, HOUR
    )
    return visits.groupBy(
        utc_week(changed_at).alias("week"),
        coalesce("previous.ad_status", lit(NEW)).alias("from_status"),
        col("ad_status").alias("to_status"),
    ).agg(
        count("*").alias("n_transitions"),
        avg(wait).alias("mean_wait_hours"),
        F.max(wait).alias("max_wait_hours"),
    )


def _exclude_promotions(lifetimes: DataFrame) -> DataFrame:
    return lifetimes.filter(~is_promotion(col("url")))


def search_cell_yield(lifetimes: DataFrame, ad_groups: DataFrame) -> DataFrame:
    """Count the result pages crawled and new adverts discovered per model year and price band."""
    advert_counts = (
        _exclude_promotions(lifetimes)
        .groupBy("ad_group_id")
        .agg(
            count("*").alias("found"),
            count_if(col("fate") == "open").alias("still_open"),
        )
    )
    n_adverts = F.sum(zeroifnull("found"))
    return (
        ad_groups.join(advert_counts, "ad_group_id", "left")
        .groupBy("year", "price_min")
        .agg(
            count("*").alias("n_groups"),
            count_if(col("found").isNull()).alias("n_barren_groups"),
            n_adverts.alias("n_adverts"),
            F.sum(zeroifnull("still_open")).alias("n_open"),
            (n_adverts / count("*")).alias("adverts_per_group"),
            F.max(when(col("found").isNotNull(), col("page_num"))).alias(
                "deepest_page"
            ),
        )
    )


def daily_inventory(
    lifetimes: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count the adverts added, removed and open at end of day for each date in the inclusive range."""
    day, event_type = col("day"), col("move")
    added_date = utc_day(col("insert_date"))
    removed_date = when(
        col("fate") != "open", greatest(utc_day(col("ended_at")), added_date)
    )
    events = _exclude_promotions(lifetimes).select(
        explode(create_map(lit("added"), added_date, "fate", removed_date)).alias(
            "move", "day"
        )
    )
    date_spine = lifetimes.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    ).select(
        lit("none").alias("move"),
        date_add(lit(start_date), col("id").cast("int")).alias("day"),
    )
    # Roll earlier events into the day before `start_date`, so the running total reads one row per day.
    daily_counts = (
        events.filter(day <= end_date)
        .unionByName(date_spine)
        .groupBy(greatest(day, lit(start_date - timedelta(days=1))).alias("day"))
        .agg(
            *(
                count_if(event_type == kind).alias(f"n_{kind}")
                for kind in ("added", "delisted", "bad_data")
            )
        )
    )
    net_change = col("n_added") - col("n_delisted") - col("n_bad_data")
    return daily_counts.withColumn(
        "n_open", F.sum(net_change).over(Window.orderBy(day))
    ).filter(day >= start_date)


def listing_survival(lifetimes: DataFrame, ad_groups: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves of time to delisting per price band. `open` and `bad_data` adverts are censored."""
    group_counts = (
        _exclude_promotions(lifetimes)
        .groupBy("ad_group_id", "days_listed")
        .agg(
            count("*").alias("n_left"),
            count_if(col("fate") == "delisted").alias("n_delisted"),
        )
    )
    band_counts = (
        group_counts.join(ad_groups, "ad_group_id")
        .groupBy("price_min", "days_listed")
        .agg(F.sum("n_left").alias("n_left"), F.sum("n_delisted").alias("n_delisted"))
    )
    # After aggregation, each window partition has only one row per `days_listed` value.
    band_window = Window.partitionBy("price_min")
    conditional_survival = 1 - col("n_delisted") / col("n_at_risk")
    return (
        band_counts.withColumn(
            "n_at_risk", F.sum("n_left").over(band_window.orderBy(desc("days_listed")))
        )
        .filter(col("n_delisted") > 0)
        .select("price_min", "days_listed", "n_at_risk", "n_delisted")
        .withColumn(
            "survival",
            product(conditional_survival).over(band_window.orderBy("days_listed")),
        )
    )
