"""Shared report definitions of valid prices, discounts and ratings, based on the history columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, try_divide, unix_date, when, year


def has_price() -> Column:
    """Check whether the sale price is valid. Zero (free) is valid; null and negative prices are not."""
    return col("sale_price") >= 0


def valid_price() -> Column:
    """Return the sale price if :func:`has_price` is true, otherwise null."""
    return when(has_price(), col("sale_price"))


def has_discount() -> Column:
    """Check whether the row is on sale, with a positive list price and a sale price between zero and the list price."""
    list_price = col("original_price")
    return (
        col("is_on_sale") & (list_price > 0) & col("sale_price").between(0, list_price)
    )


def saving() -> Column:
    """Return the list price minus the sale price."""
    return col("original_price") - col("sale_price")


def discount() -> Column:
    """Return the saving as a fraction of the list price. Integer cents make equal ratios compare exactly equal."""
    return try_divide(
        (saving() * 100).cast("long"), (col("original_price") * 100).cast("long")
    )


def valid_score(score_col: str) -> Column:
    """Return a critic or player score from 1 to 100, otherwise null. The feed uses 0 for unrated games."""
    return when(col(score_col).between(1, 100), col(score_col))


def release_year() -> Column:
    """Return the release year, or null if unknown. The feed uses epoch 0 for unknown dates."""
    return when(unix_date("release_date") != 0, year("release_date"))
