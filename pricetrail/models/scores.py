"""Impute scores that are missing from the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, log, pmod, when

from pricetrail.functions.prices import (
    discount,
    has_discount,
    valid_score,
    release_year,
)
from pricetrail.models.linear import (
    clamp,
    optional_feature,
    build_predictor,
    sum_products,
)
from pricetrail.operators.days import last_n_days_filter
from pricetrail.schemas import KEY
from pricetrail.sources.workspace import materialize


def predict_deal_scores(prices: DataFrame, holdout_days: int = 14) -> DataFrame:
    """Return a ``predicted_score`` for recent discounted deals, using a regression trained on earlier days."""
    features = {
        "discount": discount(),
        "discount_squared": F.pow(discount(), 2),
        "log_list_price": log("original_price"),
        **optional_feature("players", valid_score("rating") / 100),
        **optional_feature("critics", valid_score("metacritic_score") / 100),
        **optional_feature(
            "at_lowest_ever", col("sale_price") <= col("cheapest_price_ever")
        ),
    }
    examples = prices.filter(has_discount()).withColumns(features)
    is_holdout = last_n_days_filter(prices, holdout_days)
    gram_matrices = sum_products(
        examples.filter(~is_holdout), list(features), "deal_score", fold=lit(0)
    )
    score = clamp(
        build_predictor(list(gram_matrices.values()), list(features), default=5), 0, 10
    )
    return examples.filter(is_holdout).select(
        *KEY, "deal_score", score.alias("predicted_score")
    )


def impute_critic_scores(prices: DataFrame, num_folds: int = 5) -> DataFrame:
    """Return each game's known critic score, if any, and a prediction based on player rating, price and age.

    Games are hashed into folds and predicted out-of-fold. A game's own score never leaks into its
    prediction, so the known scores can be used to evaluate accuracy.
    """
    list_price = col("original_price")
    games = (
        prices.filter(col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(
            F.max(valid_score("metacritic_score")).alias("known_score"),
            avg(valid_score("rating")).alias("rating"),
            avg(when(list_price > 0, log(list_price))).alias("log_price"),
            F.max(release_year()).alias("year"),
        )
    )
    features = {
        **optional_feature("players", col("rating") / 100),
        **optional_feature("price", col("log_price")),
        **optional_feature(
            "decade", when(col("year").between(1950, 2100), (col("year") - 2000) / 10)
        ),
    }
    games = materialize(games).withColumns(features)
    fold = pmod(F.hash("game_id"), lit(num_folds))
    gram_matrices = sorted(
        sum_products(games, list(features), "known_score", fold).items()
    )
    models = [
        build_predictor(
            [matrix for fold_id, matrix in gram_matrices if fold_id != holdout_fold],
            list(features),
            default=50,
        )
        for holdout_fold in range(num_folds)
    ]
    return games.select(
        "game_id",
        "known_score",
        clamp(array(*models)[fold], 1, 100).alias("predicted_score"),
    )
