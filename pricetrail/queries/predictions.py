"""Queries that train models on warehouse data and return predictions for unseen data."""

from pyspark.sql import DataFrame, SparkSession

from pricetrail.models import sales, scores, segments
from pricetrail.sources.tables import read_table


def _read_prices(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "warehouse_prices")


def deal_score_model(spark: SparkSession, tables: str) -> DataFrame:
    """Return predicted and actual deal scores for the last two weeks."""
    return scores.predict_deal_scores(_read_prices(spark, tables))


def critic_score_imputation(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate a critic score for every game, whether or not it already has one."""
    return scores.impute_critic_scores(_read_prices(spark, tables))


def sale_end_model(spark: SparkSession, tables: str) -> DataFrame:
    """Return the predicted probability that each recent sale ends by the next snapshot, with the actual outcome."""
    return sales.predict_sale_ends(_read_prices(spark, tables))


def sale_discount_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Return forecast and actual discounts per game and store for the last two weeks."""
    return sales.forecast_discounts(_read_prices(spark, tables))


def game_pricing_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster games into four segments by list price and discount depth."""
    return segments.pricing_segments(_read_prices(spark, tables))
