import random

import pytest
import regex

from pricetrail.llm import decontamination, queries
from pricetrail.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_rows


def reference_contamination(docs, items, threshold=0.8, width=5):
    def extract_shingles(text):
        words = regex.findall(
            r"[\p{L}\p{M}\p{N}]+", "".join(char.lower()[0] for char in text or "")
        )
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }

    docs, items = (
        [(key, extract_shingles(text)) for key, text in set(rows)]
        for rows in (docs, items)
    )
    return [
        (doc_id, item_id, len(item & doc), len(item), len(item & doc) / len(item))
        for doc_id, doc in docs
        for item_id, item in items
        if item and len(item & doc) / len(item) >= threshold
    ]


def make_items_df(spark, rows):
    return make_df(spark, "item_id long, text string", rows)


def test_query_matches_brute_force_reference(spark, sample_tables):
    docs = read_sample_rows(sample_tables, "documents", "doc_id", "text")
    expected = reference_contamination(
        docs, read_sample_rows(sample_tables, "benchmark", "item_id", "text")
    )
    assert expected
    assert_same_rows(
        collect_rows(queries.benchmark_contamination(spark, sample_tables)), expected
    )


@pytest.mark.parametrize(
    ("threshold", "filter_words"), [(0.8, 1 << 20), (0.5, 1), (1.0, 1 << 20)]
)
def test_finds_edited_items_at_or_above_threshold(
    spark, monkeypatch, threshold, filter_words
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    rng, docs = random.Random(0), []
    items = [
        (size, generate_text(size, size))
        for size in (5, 6, 9, 14, 19, 20, 21, 36, 37, 69, 300)
    ]
    for doc_id in range(400):
        words = rng.choice(items)[1].split()
        words = words[rng.randint(0, len(words) // 3) :]
        if doc_id % 2:
            words.insert(
                rng.randrange(len(words)),
                generate_text(doc_id + 500, rng.choice([1, 400])),
            )
        docs.append(
            (
                doc_id,
                f"{generate_text(doc_id + 1000, rng.choice([0, 30, 2000]))} “{', '.join(words).upper()}”",
            )
        )
    expected = reference_contamination(docs, items, threshold)
    assert 30 < len(expected) < 400
    matches_df = find_contamination(
        make_documents_df(spark, docs), make_items_df(spark, items), threshold
    )
    assert_same_rows(collect_rows(matches_df), expected)


@pytest.mark.parametrize("own_words", [3, 10, 20])
def test_shared_template_produces_no_false_positive_candidates(
    spark, monkeypatch, own_words
):
    template = generate_text(1, 40)
    find_candidates = decontamination._candidates
    candidate_dfs = []

    def capture_candidates(*args):
        candidate_dfs.append(find_candidates(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(decontamination, "_candidates", capture_candidates)
    items = [
        (
            item_id,
            f"{template} {generate_text(item_id, own_words, 'qu wi zo')} n{item_id}",
        )
        for item_id in range(60)
    ]
    docs = [
        (
            doc_id,
            f"{generate_text(doc_id + 100, 30)} {template} {generate_text(doc_id + 200, 30)}",
        )
        for doc_id in range(50)
    ]
    docs.append((50, f"{generate_text(2, 100)} {items[7][1]}"))
    expected = reference_contamination(docs, items)
    assert_same_rows(
        collect_rows(
            find_contamination(
                make_documents_df(spark, docs), make_items_df(spark, items)
            )
        ),
        expected,
    )
    assert (
        candidate_dfs[0].count() == len(expected) == (51 * 60 if own_words == 3 else 1)
    )


def test_handles_edge_cases_in_documents_and_items(spark):
    segment_boundary_text = LONG_TEXT[2**18 - 200 : 2**18 + 200]
    items = [
        (1, None),
        (2, ""),
        (3, segment_boundary_text),
        (3, segment_boundary_text),
        (None, LONG_TEXT[-300:]),
        (5, "Ka, lo"),
    ]
    items += [
        (6, generate_text(9005, 20)),
        (7, generate_text(9005, 20)),
        (8, generate_text(9006, 30)),
        (9, EDGE_CASE_ROWS[-1][1]),
    ]
    docs = [*EDGE_CASE_ROWS, (1, "ka lo"), (2, "ka lo mi")]
    expected = reference_contamination(docs, items)
    assert len(expected) == 7
    assert_same_rows(
        collect_rows(
            find_contamination(
                make_documents_df(spark, docs), make_items_df(spark, items)
            )
        ),
        expected,
    )


def test_returns_no_pairs_when_either_input_is_empty(spark):
    rows = [(1, generate_text(1, 20))]
    assert (
        collect_rows(
            find_contamination(make_documents_df(spark, rows), make_items_df(spark, []))
        )
        == []
    )
    assert (
        collect_rows(
            find_contamination(make_documents_df(spark, []), make_items_df(spark, rows))
        )
        == []
    )


def test_drops_only_contaminated_rows_when_ids_are_shared(spark):
    item_text = generate_text(1, 20)
    clean_rows = [(1, generate_text(2, 50)), *EDGE_CASE_ROWS]
    input_df = make_documents_df(
        spark,
        [
            (1, f"{generate_text(3, 50)} {item_text}"),
            (None, item_text),
            (None, item_text),
            *clean_rows,
        ],
    )
    decontaminated_df = drop_contaminated(
        input_df, make_items_df(spark, [(1, item_text)])
    )
    assert decontaminated_df.columns == input_df.columns
    assert_same_rows(collect_rows(decontaminated_df, "doc_id", "text"), clean_rows)


def test_verifies_document_containing_full_benchmark_in_multiple_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "SHINGLES_PER_PASS", 5000)
    items = [(item_id, generate_text(item_id, 50)) for item_id in range(1000)]
    # The document spans two segments and contains only the first half of every third item.
    benchmark_text = "\n".join(
        text if item_id % 3 else text[: len(text) // 2] for item_id, text in items
    )
    rows = [(1, f"{generate_text(5000, 20_000)}\n{benchmark_text}"), (2, items[1][1])]
    matches_df = find_contamination(
        make_documents_df(spark, rows), make_items_df(spark, items)
    )
    expected = [(1, item_id, 1.0) for item_id, _ in items if item_id % 3] + [
        (2, 1, 1.0)
    ]
    assert (
        sorted(collect_rows(matches_df, "doc_id", "item_id", "containment")) == expected
    )
