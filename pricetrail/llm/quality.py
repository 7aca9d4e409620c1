"""Document quality classifier: an additive model over text features, trained on labelled documents."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from pricetrail.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from pricetrail.llm.batches import map_texts
from pricetrail.llm.quality_features import FEATURES, text_features
from pricetrail.llm.sampling import bounded_sample

MIN_SCORE = 0.7


def train_quality_model(
    documents: DataFrame,
    labels_df: DataFrame,
    max_training_rows: int = 50_000,
    config: BoostingConfig | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> AdditiveModel:
    """Train a binary classifier on text features only, with labels 0 (low quality) and 1 (high quality).

    The model is fitted on at most ``max_training_rows`` labelled documents, sampled by id hash. Features are computed
    on the executors, so the texts are never collected to the driver.

    Labels that are null, invalid or have no matching document are skipped. Duplicate rows count once, and a document
    with both labels contributes to both classes. With no labels, every score is 0.5.
    """
    labels_df = labels_df.select(
        labels_df[id_column].alias("id"),
        labels_df[label_column].try_cast("double").alias("label"),
    )
    texts_df = documents.select(
        documents[id_column].alias("id"), documents[text_column].alias("text")
    )
    labels_df = (
        labels_df.filter("label IN (0, 1)")
        .distinct()
        .join(texts_df.select("id").distinct(), "id")
    )
    sample_df = texts_df.join(
        broadcast(bounded_sample(labels_df, "id", max_training_rows)), "id"
    )
    features = map_texts(
        col("text"), lambda batch: list(text_features(batch)), "array<double>"
    )
    train_df = (
        sample_df.select("id", "label", features.alias("features"))
        .groupBy("id", "label")
        .agg(F.min("features"))
    )
    _, labels, feature_vectors = (
        train_df.toArrow()
        .sort_by([("id", "ascending"), ("label", "ascending")])
        .columns
    )
    feature_matrix = np.asfortranarray(
        feature_vectors.combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, labels.to_numpy(), config)


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Return the probability that the full text is high quality. Null text is scored as an empty string."""
    return map_texts(
        text, lambda texts: model.probabilities(text_features(texts)), "double"
    )


def score_quality(
    documents: DataFrame,
    model: AdditiveModel,
    min_score: float = MIN_SCORE,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``score`` and ``predicted`` label (1 if the score is at least ``min_score``, else 0).

    Rows are scored independently without a shuffle, so null ids and duplicate rows are preserved. Null and empty
    texts are also scored. Other columns are ignored.
    """
    scored_df = documents.select(
        id_column, quality_score(documents[text_column], model).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= min_score).cast("int"))
