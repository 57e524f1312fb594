"""Tests for model quality on held-out data and for handling of empty training sets."""

import math
from datetime import datetime

import numpy as np
import pytest

from forecourt.queries import models
from forecourt.queries.market_sql import LISTINGS_CTE
from tests.support import (
    ago,
    assert_same_rows,
    card,
    run_sql,
    read_table_rows,
    write_tables,
)

TRAIN_TEST_SPLIT_SQL = (
    "CASE WHEN scrap_date < TIMESTAMPTZ '{} 00:00:00+00' THEN 'train' ELSE 'test' END"
)
PRICED_LISTINGS_SQL = "FROM listings WHERE year IS NOT NULL AND miles IS NOT NULL AND price_usd BETWEEN 500 AND 500000"


def test_price_model_beats_median_baseline_on_test_split(spark, data_dir):
    predictions_df = models.price_model(spark, data_dir)
    expected_sql = f"WITH {LISTINGS_CTE} SELECT url, {TRAIN_TEST_SPLIT_SQL.format('2023-05-15')} AS split, price_usd {PRICED_LISTINGS_SQL}"
    assert_same_rows(
        predictions_df.drop("predicted_price"), run_sql(expected_sql, data_dir)
    )
    pdf = predictions_df.toPandas().astype({"price_usd": float})
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    assert np.isfinite(pdf.predicted_price).all() and (pdf.predicted_price > 0).all()
    model_mae = abs(test.price_usd - test.predicted_price).mean()
    baseline_mae = abs(test.price_usd - train.price_usd.median()).mean()
    assert model_mae <= 0.7 * baseline_mae


def test_held_out_prices_do_not_leak_into_price_model(spark, data_root, tmp_path):
    cards = read_table_rows(str(data_root / "sf0.001"), "cards")
    holdout_cards = [card(url=f"later-{i}", scrap_date=ago(days=2)) for i in range(20)]
    repriced_cards = [row | {"price_primary": "$499,000"} for row in holdout_cards]
    original_df = models.price_model(
        spark, write_tables(tmp_path / "original", cards=cards + holdout_cards)
    )
    repriced_df = models.price_model(
        spark, write_tables(tmp_path / "changed", cards=cards + repriced_cards)
    )
    before, after = (
        dict(df.select("url", "predicted_price").collect())
        for df in (original_df, repriced_df)
    )
    assert after == pytest.approx(before, rel=1e-4)


def test_delisting_labels_come_from_the_archive(spark, any_dir):
    expected_sql = f"""
        WITH {LISTINGS_CTE}
        SELECT url, {TRAIN_TEST_SPLIT_SQL.format("2023-04-20")} AS split, EXISTS (
            FROM ads_archive WHERE ad_status = 1 AND source_id || card_url = url
                AND change_status_date > scrap_date AND change_status_date <= scrap_date + INTERVAL 504 HOUR
        ) AS delisted
        FROM debuts WHERE scrap_date < TIMESTAMPTZ '2023-05-11 00:00:00+00'"""
    predictions_df = models.quick_delisting_model(spark, any_dir)
    assert_same_rows(predictions_df.drop("probability"), run_sql(expected_sql, any_dir))
    assert all(0 <= row.probability <= 1 for row in predictions_df.collect())


def test_delisting_model_auc_beats_chance_on_test_split(spark, data_root):
    test = (
        models.quick_delisting_model(spark, str(data_root / "sf0.1"))
        .where("split = 'test'")
        .toPandas()
    )
    n_positive = test.delisted.sum()
    n_negative = (~test.delisted).sum()
    auc = (
        test.probability.rank()[test.delisted].sum() - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)
    assert auc >= 0.6


def test_body_style_imputation_is_accurate_on_test_split(spark, data_dir):
    expected_sql = f"""
        WITH {LISTINGS_CTE}, styles AS (SELECT * REPLACE (nullif(nullif(trim(body, ' '), ''), '–') AS body) FROM listings)
        SELECT url, CASE WHEN body IS NULL THEN 'missing' ELSE {TRAIN_TEST_SPLIT_SQL.format("2023-05-15")} END AS split, body
        FROM styles"""
    imputed_df = models.body_style_imputation(spark, data_dir)
    assert_same_rows(imputed_df.drop("predicted_body"), run_sql(expected_sql, data_dir))
    pdf = imputed_df.toPandas()
    test = pdf[pdf.split == "test"]
    assert set(pdf.predicted_body) <= set(pdf[pdf.split == "train"].body)
    assert (test.predicted_body == test.body).mean() >= 0.75


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    segments_df = models.listing_segments(spark, data_dir)
    expected_sql = (
        f"WITH {LISTINGS_CTE} SELECT url, year, miles, price_usd {PRICED_LISTINGS_SQL}"
    )
    assert_same_rows(segments_df.drop("segment"), run_sql(expected_sql, data_dir))
    pdf = segments_df.toPandas()
    features = np.column_stack(
        [pdf.year, np.log1p(pdf.miles), np.log(pdf.price_usd.astype(float))]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.segment) == set(range(8))
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(8)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.9
    assert (
        squared_distances[np.arange(len(pdf)), pdf.segment].sum()
        <= 0.3 * (features**2).sum()
    )


@pytest.mark.parametrize(
    "seen", [datetime(2023, 4, 1), datetime(2023, 5, 1), datetime(2023, 5, 20)]
)
def test_models_score_single_advert_with_or_without_training_data(
    spark, tmp_path, seen
):
    input_dir = write_tables(
        tmp_path, cards=[card(scrap_date=seen, options=None, labels=None, gallery=None)]
    )
    [price_row] = models.price_model(spark, input_dir).collect()
    [imputed_row] = models.body_style_imputation(spark, input_dir).collect()
    [segment_row] = models.listing_segments(spark, input_dir).collect()
    assert math.isfinite(price_row.predicted_price) and price_row.predicted_price > 0
    assert imputed_row.predicted_body == (
        "Wagon" if imputed_row.split == "train" else None
    )
    assert segment_row.segment == 0
    assert all(
        0 <= row.probability <= 1
        for row in models.quick_delisting_model(spark, input_dir).collect()
    )
