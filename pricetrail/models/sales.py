"""Predict when sales end and forecast their discounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    weekday,
    when,
)

from pricetrail.functions.prices import discount, has_discount
from pricetrail.models.effects import Effect, fit_effects
from pricetrail.models.linear import clamp
from pricetrail.operators.days import last_n_days_filter, with_calendar
from pricetrail.operators.joins import lookup_join
from pricetrail.schemas import DAY, KEY
from pricetrail.sources.workspace import materialize

# Cap on sale age in days. Older sales are too sparse to model by exact age.
_OLD_SALE_DAYS = 60


def predict_sale_ends(prices: DataFrame, holdout_snapshots: int = 14) -> DataFrame:
    """Return the probability that each recent sale ends by the next snapshot, along with the actual outcome.

    Stores tend to run sales of standard lengths, so the model is trained on earlier snapshots using store,
    sale age and weekday. All three features are available at prediction time.
    """
    deal_window = Window.partitionBy("deal_id").orderBy(DAY)
    is_continuation = lag(DAY).over(deal_window) == col("previous_date")
    sales = (
        with_calendar(prices)
        .filter("is_on_sale")
        .withColumns(
            {
                "ended": ~lead(DAY).over(deal_window).eqNullSafe(col("next_date")),
                "began": when(is_continuation, None).otherwise(col(DAY)),
            }
        )
    )
    age = least(datediff(DAY, F.max("began").over(deal_window)), lit(_OLD_SALE_DAYS))
    examples = sales.withColumns({"age": age, "weekday": weekday(DAY)}).filter(
        col("days_left") > 0
    )

    feature_cols = ["store_id", "age", "weekday"]
    is_holdout = col("days_left") <= holdout_snapshots
    # Scan the history once: holdout examples keep their key, while training examples are aggregated into counts.
    holdout_key = [when(is_holdout, col(name)).alias(name) for name in KEY]
    examples = materialize(
        examples.groupBy(*feature_cols, "ended", *holdout_key).count()
    )

    training_count = when(isnull("deal_id"), col("count")).otherwise(0)
    cells = examples.groupBy(*feature_cols).agg(
        F.sum(training_count).alias("observations"),
        F.sum(when(col("ended"), training_count)).alias("total"),
    )
    effects = [
        Effect(["age"], 10),
        Effect(["store_id", "age"], 10),
        Effect(["store_id", "weekday"], 50),
    ]
    probabilities = fit_effects(cells, effects, cell_prior=50, default=0.5)
    return lookup_join(
        examples.filter(isnotnull("deal_id")),
        probabilities,
        feature_cols,
        match_nulls=True,
    ).select(*KEY, "ended", clamp(col("estimate"), 0, 1).alias("end_probability"))


def forecast_discounts(prices: DataFrame, holdout_days: int = 14) -> DataFrame:
    """Return the actual and predicted mean discount per game and store over the last ``holdout_days`` days.

    The model is trained on earlier days and combines a game effect, a store effect and their interaction.
    """
    discounted_deals = prices.filter(
        has_discount() & col("game_id").isNotNull() & col("store_id").isNotNull()
    )
    is_holdout = last_n_days_filter(prices, holdout_days)
    cells = discounted_deals.groupBy("game_id", "store_id").agg(
        count_if(~is_holdout).alias("observations"),
        F.sum(when(~is_holdout, discount())).alias("total"),
        avg(when(is_holdout, discount())).alias("actual_discount"),
    )
    forecasts = fit_effects(
        cells,
        [Effect(["game_id"], 1), Effect(["store_id"], 20)],
        cell_prior=30,
        default=0.5,
    )
    return forecasts.filter(col("actual_discount").isNotNull()).select(
        "game_id",
        "store_id",
        "actual_discount",
        clamp(col("estimate"), 0, 1).alias("predicted_discount"),
    )
