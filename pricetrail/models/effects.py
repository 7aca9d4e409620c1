"""Additive group effects model that shrinks groups with few observations toward the pooled estimate."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, zeroifnull

from pricetrail.operators.joins import with_group_totals
from pricetrail.sources.workspace import materialize_with_metrics


class Effect(NamedTuple):
    """A group effect keyed by ``columns``. The effect of a group with ``prior`` observations is shrunk by half."""

    columns: Sequence[str]
    prior: float


def fit_effects(
    cells: DataFrame, effects: Sequence[Effect], cell_prior: float, default: float
) -> DataFrame:
    """Add an ``estimate`` column to cells pre-aggregated into ``observations`` (count) and ``total`` (sum).

    The estimate starts at the global mean, or ``default`` if there are no observations. Each effect in order,
    followed by the cell itself, adds its shrunken mean residual. A cell without observations therefore
    falls back to the estimate from its groups.
    """
    estimate = col("estimate")
    observations = col("observations")
    cells, metrics = materialize_with_metrics(
        cells, mean=try_divide(F.sum(zeroifnull("total")), F.sum(observations))
    )
    cells = cells.withColumn(
        "estimate", lit(default if metrics.mean is None else metrics.mean)
    )
    residual = zeroifnull("total") - estimate * observations
    for columns, prior in effects:
        aggregations = {
            "group_unexplained": F.sum(residual),
            "group_observations": F.sum(observations),
        }
        cells = with_group_totals(cells, columns, aggregations)
        effect = col("group_unexplained") / (col("group_observations") + prior)
        cells = cells.withColumn("estimate", estimate + effect).drop(*aggregations)
    return cells.withColumn(
        "estimate", estimate + residual / (observations + cell_prior)
    )
