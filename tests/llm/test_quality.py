import zlib

import numpy as np
import pytest

from pricetrail.llm import quality, queries
from pricetrail.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from pricetrail.llm.quality import score_quality, train_quality_model
from pricetrail.llm.quality_features import FEATURES, text_features
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_rows

# Every third text is deliberately corrupted.
TRAINING_ROWS = [
    (n, generate_text(n, 30 + n).replace(" ", "$$$ " if n % 3 == 0 else " "))
    for n in range(90)
]
LABELS = [(n, int(n % 3 != 0)) for n in range(90)]


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, quality int", rows)


def test_held_out_accuracy(spark, sample_tables):
    labels = dict(read_sample_rows(sample_tables, "labels", "doc_id", "quality"))
    scores = collect_rows(queries.quality_scores(spark, sample_tables))
    assert len(scores) == len(read_sample_rows(sample_tables, "documents", "doc_id"))
    for doc_id, held_out, score, prediction in scores:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and prediction == (score >= 0.7)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row[3] == label
                    for row in scores
                    if row[1] and labels.get(row[0]) == label
                ]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 4 == 2))
        for doc_id, label in LABELS
    ]
    for name, labels in {"true": LABELS, "flipped": flipped_labels}.items():
        make_documents_df(spark, TRAINING_ROWS, len(name)).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        make_labels_df(spark, labels).write.parquet(f"{tmp_path}/{name}/labels.parquet")
    assert (
        len(
            {
                queries.labelled_quality_model(spark, str(data_dir)).to_json()
                for data_dir in tmp_path.iterdir()
            }
        )
        == 1
    )


def test_learning_feature_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    main_effects_model, pairwise_model = (
        fit_additive_model(
            features[:3000], labels[:3000], BoostingConfig(pairs=num_pairs)
        )
        for num_pairs in (0, 1)
    )
    accuracies = [
        np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])
        for model in (main_effects_model, pairwise_model)
    ]
    assert accuracies[0] < 0.6 and accuracies[1] > 0.95
    assert pairwise_model.terms[-1].features == (1, 3)
    assert np.array_equal(
        AdditiveModel.from_json(pairwise_model.to_json()).probabilities(features),
        pairwise_model.probabilities(features),
    )


def test_text_features_match_expected_values():
    features = dict(
        zip(
            FEATURES,
            text_features(["Go go go | 42!\nThe end.\nThe end."])[0],
            strict=True,
        )
    )
    expected = {
        "words": 9,
        "upper_share": 3 / 32,
        "digit_share": 2 / 32,
        "letterless_words": 2 / 9,
    }
    expected |= {
        "doubled_words": 1 / 9,
        "repeated_words": 3 / 9,
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


def test_features_cover_full_text_and_are_independent_of_batching():
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + [LONG_TEXT + " 7"]
    batch_features = text_features(texts)
    assert np.array_equal(
        batch_features, np.vstack([text_features([text]) for text in texts])
    )
    assert (
        batch_features[-1, 0] == 100_001
        and batch_features[-1, list(FEATURES).index("digit_share")] > 0
    )


def test_handles_edge_cases_in_training_and_scoring(spark):
    labels = [
        *LABELS,
        *LABELS[:5],
        (1, None),
        (None, 1),
        (2, 7),
        (777, 1),
        (9001, 0),
        (9005, 1),
    ]
    model = train_quality_model(
        make_documents_df(spark, [*TRAINING_ROWS, *EDGE_CASE_ROWS]),
        make_labels_df(spark, labels),
    )
    scores = collect_rows(
        score_quality(
            make_documents_df(spark, [*EDGE_CASE_ROWS, (1, "ka$$$ lo$$$ mi$$$ " * 20)]),
            model,
        )
    )
    assert_same_rows(
        [row[:1] for row in scores], [(1,), *(row[:1] for row in EDGE_CASE_ROWS)]
    )
    scores_by_id = {doc_id: rest for doc_id, *rest in scores}
    assert (
        scores_by_id[9001] == scores_by_id[9002]
        and scores_by_id[None][1] == 1
        and scores_by_id[1][1] == 0
    )
    assert collect_rows(score_quality(make_documents_df(spark, []), model)) == []


def test_score_defaults_to_one_half_without_labels(spark):
    model = train_quality_model(make_documents_df(spark, []), make_labels_df(spark, []))
    assert collect_rows(
        score_quality(make_documents_df(spark, TRAINING_ROWS[:1]), model)
    ) == [(0, 0.5, 0)]


def test_training_respects_max_training_rows(spark, monkeypatch):
    monkeypatch.setattr(quality, "fit_additive_model", lambda rows, *_: len(rows))
    assert (
        train_quality_model(
            make_documents_df(spark, TRAINING_ROWS * 2),
            make_labels_df(spark, LABELS),
            max_training_rows=25,
        )
        == 25
    )
