"""Tests for model output rows, holdout accuracy and target leakage."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from pricetrail.models import sales, scores, segments
from pricetrail.queries import predictions
from pricetrail.queries.sql import render_statement
from pricetrail.schemas import DAY, KEY
from pricetrail.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    make_price_row,
    collect_rows,
    table,
)

TRAINING_ROWS_SQL = f"""
SELECT * FROM ({render_statement("discounted_prices")})
WHERE snapshot_date <= (SELECT max(snapshot_date) - 14 FROM warehouse_prices)
"""


@pytest.fixture
def prices(spark, odd_tables):
    return read_table(spark, odd_tables, "warehouse_prices")


def error(actual, predicted) -> float:
    return float(np.sqrt(np.mean((actual - predicted) ** 2)))


@pytest.mark.parametrize(
    ("query", "known_columns", "prediction", "low", "high"),
    [
        (predictions.deal_score_model, "recent_deal_scores", "predicted_score", 0, 10),
        (
            predictions.critic_score_imputation,
            "known_critic_scores",
            "predicted_score",
            1,
            100,
        ),
        (predictions.sale_end_model, "recent_sale_ends", "end_probability", 0, 1),
        (
            predictions.sale_discount_forecast,
            "recent_discounts",
            "predicted_discount",
            0,
            1,
        ),
        (predictions.game_pricing_segments, "game_pricing_features", "segment", 0, 3),
    ],
)
def test_every_expected_row_has_prediction_in_range(
    spark, tables, query, known_columns, prediction, low, high
):
    result_df = query(spark, tables)
    assert_matches_sql(
        result_df.drop(prediction),
        connect_duckdb(tables),
        render_statement(known_columns),
    )
    assert all(low <= value <= high for (value,) in collect_rows(result_df, prediction))


def test_deal_score_rmse_beats_training_mean_baseline(spark, sample_tables):
    result = (
        predictions.deal_score_model(spark, sample_tables)
        .toArrow()
        .to_pandas()
        .dropna()
    )
    (mean,) = (
        connect_duckdb(sample_tables)
        .execute(f"SELECT avg(deal_score) FROM ({TRAINING_ROWS_SQL})")
        .fetchone()
    )
    assert error(result.deal_score, result.predicted_score) <= 0.7 * error(
        result.deal_score, mean
    )


def test_critic_score_rmse_is_below_standard_deviation(spark, sample_tables):
    result = (
        predictions.critic_score_imputation(spark, sample_tables)
        .toArrow()
        .to_pandas()
        .dropna()
    )
    assert error(
        result.known_score, result.predicted_score
    ) <= 0.8 * result.known_score.std(ddof=0)


def test_sale_end_model_meets_auc_threshold(spark, sample_tables):
    result = predictions.sale_end_model(spark, sample_tables).toArrow().to_pandas()
    n_ended = result.ended.sum()
    n_ongoing = (~result.ended).sum()
    auc = (
        (
            result.end_probability.rank()[result.ended].sum()
            - n_ended * (n_ended + 1) / 2
        )
        / n_ended
        / n_ongoing
    )
    assert auc >= 0.7


def test_discount_forecast_rmse_beats_training_mean_baseline(spark, sample_tables):
    result = (
        predictions.sale_discount_forecast(spark, sample_tables).toArrow().to_pandas()
    )
    (mean,) = (
        connect_duckdb(sample_tables)
        .execute(f"SELECT avg(discount) FROM ({TRAINING_ROWS_SQL})")
        .fetchone()
    )
    assert error(result.actual_discount, result.predicted_discount) <= 0.6 * error(
        result.actual_discount, mean
    )


def test_four_segments_explain_most_of_the_variance(spark, sample_tables):
    result = (
        predictions.game_pricing_segments(spark, sample_tables).toArrow().to_pandas()
    )
    features = result[["mean_log_price", "mean_discount"]]
    standardized = (features - features.mean()) / features.std(ddof=0)
    residuals = standardized - standardized.groupby(result.segment).transform("mean")
    assert set(result.segment) == {0, 1, 2, 3}
    assert (residuals**2).sum().sum() <= 0.35 * (standardized**2).sum().sum()


def test_holdout_deal_scores_do_not_leak_into_predictions(prices):
    altered_df = prices.withColumn(
        "deal_score", when(col(DAY) <= "2024-02-19", col("deal_score")).otherwise(10)
    )
    before, after = (
        collect_rows(scores.predict_deal_scores(df), *KEY, "predicted_score")
        for df in (prices, altered_df)
    )
    assert_same_rows(after, before)


def test_critic_score_does_not_leak_into_same_game_prediction(prices):
    altered_score = when(col("game_id") == "7", 1).otherwise(col("metacritic_score"))
    before, after = (
        dict(
            collect_rows(scores.impute_critic_scores(df), "game_id", "predicted_score")
        )
        for df in (prices, prices.withColumn("metacritic_score", altered_score))
    )
    assert after["7"] == before["7"]
    assert after != before


def test_future_data_does_not_leak_into_sale_end_probabilities(prices):
    is_observed = col(DAY) <= "2024-02-24"
    altered_df = prices.withColumn(
        "is_on_sale", when(is_observed, col("is_on_sale")).otherwise(False)
    )
    before, after = (
        collect_rows(
            sales.predict_sale_ends(df).where(is_observed), *KEY, "end_probability"
        )
        for df in (prices, altered_df)
    )
    assert before
    assert_same_rows(after, before)


def test_holdout_discounts_do_not_leak_into_forecasts(prices):
    keep_price = (col(DAY) <= "2024-02-19") | ~col("sale_price").between(
        0, col("original_price")
    )
    altered_df = prices.withColumn(
        "sale_price", col("sale_price") * when(keep_price, 1).otherwise(0)
    )
    before, after = (
        collect_rows(sales.forecast_discounts(df).drop("actual_discount"))
        for df in (prices, altered_df)
    )
    assert_same_rows(after, before)


def test_models_return_defaults_without_training_data(spark):
    common_fields = {"store_id": "s", "original_price": Decimal("2.00")}
    rows = [
        make_price_row(game_id, number, game_id=game_id, **common_fields)
        for game_id in "ab"
        for number in (1, 2)
    ]
    prices_df = table(spark, "warehouse_prices", rows)
    assert set(
        collect_rows(scores.predict_deal_scores(prices_df), "predicted_score")
    ) == {(5.0,)}
    assert set(
        collect_rows(scores.impute_critic_scores(prices_df), "predicted_score")
    ) == {(50.0,)}
    assert set(collect_rows(sales.predict_sale_ends(prices_df), "end_probability")) == {
        (0.5,)
    }
    assert set(
        collect_rows(sales.forecast_discounts(prices_df), "predicted_discount")
    ) == {(0.5,)}
    assert set(collect_rows(segments.pricing_segments(prices_df), "segment")) == {(0,)}
