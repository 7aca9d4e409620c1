"""Consistency and outlier checks for stored prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from pricetrail.functions.prices import valid_price
from pricetrail.operators.joins import lookup_join
from pricetrail.operators.ranking import exact_percentile
from pricetrail.schemas import DAY, KEY


def audit_cheapest_ever(prices: DataFrame) -> DataFrame:
    """Find days on which a game's reported all-time low exceeds a price observed on an earlier day."""
    daily_lows = (
        prices.filter(col("game_id").isNotNull())
        .groupBy("game_id", DAY)
        .agg(
            F.min("cheapest_price_ever").alias("claimed_low"),
            F.min(valid_price()).alias("low"),
        )
    )
    prior_days_window = (
        Window.partitionBy("game_id")
        .orderBy(DAY)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    observed_low = struct(
        col("low").alias("observed_low"), col(DAY).alias("observed_low_date")
    )
    return (
        daily_lows.withColumn(
            "record",
            F.min(when(col("low").isNotNull(), observed_low)).over(prior_days_window),
        )
        .select("game_id", DAY, "claimed_low", "record.*")
        .filter(col("claimed_low") > col("observed_low"))
    )


def find_price_outliers(prices: DataFrame, factor: int = 10) -> DataFrame:
    """Find prices more than ``factor`` times above or below the game's median, such as cents stored as whole units."""
    price = col("sale_price")
    median = col("median_price")
    valid_df = prices.filter(col("game_id").isNotNull() & (price > 0))
    medians = exact_percentile(valid_df, ["game_id"], "sale_price", 50, "median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup_join(valid_df, medians, ["game_id"])
        .select(*KEY, "game_id", price, median, direction.alias("direction"))
        .filter(col("direction").isNotNull())
    )
