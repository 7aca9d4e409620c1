import random
import zlib

import numpy as np
import pytest

from pricetrail.llm import queries
from pricetrail.llm.language import (
    LanguageFilters,
    identify_languages,
    train_language_filters,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_rows


def make_labelled_df(spark, rows):
    return make_df(spark, "text string, lang string", rows)


def generate_syllables(seed):
    rng = random.Random(seed)
    return " ".join(
        rng.choice("bcdfghjklmnprstvz") + rng.choice("aeiou") for _ in range(12)
    )


def test_held_out_accuracy(spark, sample_tables):
    labels = dict(read_sample_rows(sample_tables, "documents", "doc_id", "lang"))
    predictions = collect_rows(queries.document_languages(spark, sample_tables))
    assert len(predictions) == len(labels)
    assert all(
        row[1] == (zlib.crc32(str(row[0]).encode()) % 5 == 0) and 0 <= row[3] <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang, _ in predictions
                if held_out
            ]
        )
        >= 0.98
    )


def test_identifies_more_than_eight_languages_with_noisy_labels(spark):
    languages = {f"l{n}": generate_syllables(n) for n in range(18)} | {
        "han": "山 水 火 木",
        "greek": "λα μο νι",
    }
    training_rows = [
        (generate_text(1, 1500, syllables), lang)
        for lang, syllables in languages.items()
    ]
    training_rows += [
        (generate_text(2, 60, syllables), "l0")
        for syllables in list(languages.values())[:4]
    ]
    test_rows = [
        (doc_id, generate_text(3, 25, syllables).upper())
        for doc_id, syllables in enumerate(languages.values())
    ]
    predictions_df = identify_languages(
        make_documents_df(spark, test_rows),
        train_language_filters(make_labelled_df(spark, training_rows)),
    )
    assert dict(collect_rows(predictions_df, "doc_id", "lang_pred")) == dict(
        enumerate(languages)
    )


def test_shares_are_corrected_for_filter_false_positive_rate():
    random_hashes = np.random.default_rng(0).integers(
        2**32, size=60_000, dtype=np.uint32
    )
    filters = LanguageFilters.build(
        {"crowded": random_hashes, "sparse": random_hashes[:100]}, slots_per_ngram=1
    )
    text = "".join(map(chr, random.Random(0).choices(range(0x4E00, 0x9000), k=20_000)))
    assert filters.false_positive_rates[0] > 0.5
    assert filters.shares([text])[0] == pytest.approx([0, 0], abs=0.05)


def test_handles_edge_cases_in_training_and_prediction(spark):
    training_rows = [
        (generate_text(1, 2000), "kalo"),
        (None, "none"),
        ("123", "digits"),
        ("xy xy", None),
        ("qu qu", "qu"),
    ] * 2
    filters = train_language_filters(make_labelled_df(spark, training_rows))
    assert filters.languages == ["kalo", "qu"]
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 \u0301"), (2, "ж")]
    expected = [
        (doc_id, "und" if doc_id in (9001, 9002, 9003, 1) else "kalo")
        for doc_id, _ in rows
    ]
    assert_same_rows(
        collect_rows(
            identify_languages(make_documents_df(spark, rows), filters),
            "doc_id",
            "lang_pred",
        ),
        expected,
    )
    assert collect_rows(identify_languages(make_documents_df(spark, []), filters)) == []


def test_predicts_undetermined_without_training_data(spark):
    filters = train_language_filters(make_labelled_df(spark, []))
    assert collect_rows(
        identify_languages(make_documents_df(spark, [(1, "kalo")]), filters)
    ) == [(1, "und", 0.0)]
