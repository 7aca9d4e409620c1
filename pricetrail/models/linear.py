"""Single-pass least squares: Spark aggregates the Gram matrix and the driver solves the normal equations.

Gram matrices are additive across groups of rows, so the same pass also yields every cross-validation model.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit

# L2 penalty that guards against constant or collinear features. Assumes features are roughly unit scale.
_RIDGE = 1e-3


def sum_products(
    df: DataFrame, features: Sequence[str], label: str, fold: Column
) -> dict[int, np.ndarray]:
    """Compute the Gram matrix of (1, features, label) for each fold, skipping rows with a null label."""
    terms = ["1D", *features, f"double({label})"]
    products_sql = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )
    fold_sums = (
        df.filter(col(label).isNotNull())
        .groupBy(fold.alias("fold"))
        .agg(expr(f"array({products_sql})"))
    )
    upper_indices = np.triu_indices(len(terms))
    gram_matrices = {}
    for fold_id, values in fold_sums.collect():
        matrix = gram_matrices[fold_id] = np.zeros((len(terms), len(terms)))
        matrix[upper_indices] = matrix.T[upper_indices] = values
    return gram_matrices


def build_predictor(
    gram_matrices: Sequence[np.ndarray], features: Sequence[str], default: float
) -> Column:
    """Fit a ridge regression and return its prediction expression, or ``default`` if there are no Gram matrices."""
    if not gram_matrices:
        return lit(float(default))
    gram_matrix = np.sum(gram_matrices, axis=0)
    penalty = _RIDGE * np.diag([0.0] + [1.0] * len(features))
    intercept, *weights = np.linalg.solve(
        gram_matrix[:-1, :-1] + penalty, gram_matrix[:-1, -1]
    ).tolist()
    terms = [
        f"{weight!r}D * {name}" for weight, name in zip(weights, features, strict=True)
    ]
    return expr(" + ".join([f"{intercept!r}D", *terms]))


def optional_feature(name: str, value: Column) -> dict[str, Column]:
    """Encode a nullable feature as two non-null columns: its zero-filled value and a presence indicator."""
    return {
        name: coalesce(value.cast("double"), lit(0.0)),
        f"{name}_known": value.isNotNull().cast("double"),
    }


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the range [``low``, ``high``]."""
    return greatest(lit(float(low)), least(lit(float(high)), value))
