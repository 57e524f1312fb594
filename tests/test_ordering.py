"""Block-wise ordered computations match a plain window partitioned by key."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lag, lit, md5, struct

from forecourt.analytics.medians import price_counts, summarise_prices
from forecourt.operators import ordering
from forecourt.operators.ordering import (
    Running,
    with_balanced_blocks,
    number_rows,
    with_previous,
    with_running,
)
from forecourt.schemas import LONG, TEXT, table
from tests.support import assert_same_rows, make_df

parametrize_block_sizes = pytest.mark.parametrize("block_size", [1, 7, 100, 10_000])


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(3)
    steps = rng.sample(range(-500, 1_500), 600)
    records = [
        {
            "key": rng.choice(["hot", None, str(rng.randrange(60))]),
            "step": step,
            "value": rng.choice([None, step % 11]),
        }
        for step in steps
    ]
    return make_df(spark, records, table(key=TEXT, step=LONG, value=LONG))


@parametrize_block_sizes
def test_with_previous_matches_window_lag(rows, block_size):
    actual_df = with_previous(
        rows, ["key"], ["step"], floor(col("step") / block_size), ["value"]
    )
    lag_column = lag(struct("value")).over(Window.partitionBy("key").orderBy("step"))
    assert_same_rows(actual_df, rows.withColumn("previous", lag_column))


def test_balanced_blocks_split_keys_and_preserve_order(rows, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_BITS", 4)
    blocks_df = with_balanced_blocks(rows, ["key"], ["step"])
    assert blocks_df.groupBy("block").count().agg(F.max("count")).first()[0] == 16
    expected_df = with_previous(rows, ["key"], ["step"], lit(0), ["value"])
    assert_same_rows(
        with_previous(blocks_df, ["key"], ["step"], col("block"), ["value"]).drop(
            "block"
        ),
        expected_df,
    )


@parametrize_block_sizes
def test_running_aggregates_match_window_aggregates(rows, block_size):
    specs = {
        f"{aggregate.__name__}_{backward}": Running(aggregate, col("value"), backward)
        for aggregate in (F.sum, F.min, F.max)
        for backward in (False, True)
    }
    window_columns = {
        name: spec.aggregate(spec.value).over(
            Window.partitionBy("key").orderBy(desc("step") if spec.backward else "step")
        )
        for name, spec in specs.items()
    }
    actual_df = with_running(
        rows, ["key"], ["step"], floor(col("step") / block_size), **specs
    )
    assert_same_rows(actual_df, rows.withColumns(window_columns))


def test_rows_are_numbered_without_gaps_across_partitions(spark):
    unsorted_df = spark.range(0, 300_000, numPartitions=5).select(
        md5(col("id").cast("string")).alias("name")
    )
    numbered_df = number_rows(unsorted_df, "number", ["name"], start=10)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.toArrow().sort_by("name")["number"].to_pylist() == list(
        range(10, 300_010)
    )


def test_duplicate_rows_get_unique_row_numbers(spark):
    duplicates_df = (
        spark.range(0, 50, numPartitions=7)
        .filter("id % 9 < 4")
        .select(lit("same").alias("name"))
    )
    assert sorted(
        row.number for row in number_rows(duplicates_df, "number").collect()
    ) == list(range(1, 25))


def test_medians_are_exact(spark):
    rng = random.Random(5)
    groups = {
        str(size): [rng.choice([7, rng.randrange(400_000)]) for _ in range(size)]
        for size in range(1, 40)
    }
    prices = [
        {"key": key, "price_usd": price}
        for key, group in groups.items()
        for price in group
    ]
    summary_df = summarise_prices(
        price_counts(make_df(spark, prices, table(key=TEXT, price_usd=LONG)), ["key"]),
        ["key"],
    )
    expected = [
        {
            "key": key,
            "n_listings": len(group),
            "median_price": float(statistics.median(group)),
        }
        for key, group in groups.items()
    ]
    assert_same_rows(summary_df, expected)
