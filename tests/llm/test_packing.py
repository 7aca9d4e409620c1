import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricetrail.llm import queries, tokenizing
from pricetrail.llm.packing import (
    PackingPolicy,
    Piece,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import collect_rows


def reference_token_ids(rows, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in rows
    }


def validate_sequence_lengths(pieces, rows, ids_by_doc):
    """Assert that each row's tokens are packed exactly once at contiguous offsets; return sorted sequence lengths."""
    lengths = defaultdict(int)
    coverage = {
        doc_id: np.zeros(len(token_ids)) for doc_id, token_ids in ids_by_doc.items()
    }
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]] and piece["length"] > 0
        assert (
            piece["doc_tokens"]
            == len(ids_by_doc[piece["doc_id"]])
            >= piece["start"] + piece["length"]
        )
        lengths[piece["sequence_id"]] += piece["length"]
        coverage[piece["doc_id"]][
            piece["start"] : piece["start"] + piece["length"]
        ] += 1
    for doc_id, _ in rows:
        coverage[doc_id] -= 1
    assert not any(counts.any() for counts in coverage.values())
    return sorted(lengths.values())


def expected_piece_bytes(piece, ids_by_doc):
    return np.array(
        ids_by_doc[piece["doc_id"]][piece["start"] : piece["start"] + piece["length"]],
        "<u4",
    ).tobytes()


def test_query_packs_each_token_once_with_low_padding(spark, sample_tables):
    rows = read_sample_rows(sample_tables, "documents", "doc_id", "text")
    ids_by_doc, pieces = reference_token_ids(
        rows, queries.tokenizer_file()
    ), queries.packed_pieces(spark, sample_tables)
    assert {dtype for _, dtype in pieces.dtypes} == {"bigint"}
    pieces = pieces.toArrow().to_pylist()
    assert all(
        piece["ids_crc32"] == zlib.crc32(expected_piece_bytes(piece, ids_by_doc))
        for piece in pieces
    )
    lengths = validate_sequence_lengths(pieces, rows, ids_by_doc)
    assert 2040 <= lengths[1] and lengths[-1] == 2048
    assert len(pieces) < 1.2 * sum(
        -(-len(token_ids) // 2048) for token_ids in ids_by_doc.values()
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_handles_edge_cases_and_repacks_leftovers_across_partitions(spark, vocabulary):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary)
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(doc_id, doc_id % 70)) for doc_id in range(300)),
    ]
    policy = PackingPolicy(sequence_length=128, open_windows=4, max_padding=3)
    ids_by_doc = reference_token_ids(rows, tokenizer_path)
    pieces = (
        pack_documents(make_documents_df(spark, rows, 7), tokenizer_path, 1, policy)
        .toArrow()
        .to_pylist()
    )
    assert all(
        piece["token_ids"] == expected_piece_bytes(piece, ids_by_doc)
        for piece in pieces
    )
    lengths = validate_sequence_lengths(pieces, rows, ids_by_doc)
    assert 125 <= lengths[1] and lengths[-1] == 128


def test_empty_input_returns_no_pieces(spark):
    assert (
        collect_rows(
            pack_documents(make_documents_df(spark, []), queries.tokenizer_file(), 1)
        )
        == []
    )


def test_best_fit_selects_tightest_window_and_evicts_fullest():
    pieces = [
        Piece(name, 0, size, bytes(4 * size))
        for name, size in zip("abcde", (5, 7, 2, 6, 4), strict=True)
    ]
    windows = pack_best_fit(
        pieces, PackingPolicy(sequence_length=10, open_windows=2, max_padding=1)
    )
    emitted = [
        ("".join(piece.id for piece in window.pieces), window.leftover)
        for window in windows
    ]
    assert emitted == [("bc", False), ("de", False), ("a", True)]


def test_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 5000)
    encoder = tokenizing.TextEncoder(
        Tokenizer.from_file(queries.tokenizer_file()).to_str()
    )
    for seed in range(4):
        texts = [generate_text(seed, 200), "", "it's ΟΔΟΣ \u0301a\x1cb\x85c 12 a\x01"]
        expected = reference_token_ids(
            enumerate(texts), queries.tokenizer_file()
        ).values()
        assert encoder.encode(texts).to_pylist() == [
            token_ids[:-1] for token_ids in expected
        ]


@pytest.mark.parametrize(("words", "padding"), [(3, 0), (4, 11), (15, 0)])
def test_pads_sequence_unless_length_is_power_of_two(spark, words, padding):
    rows = [(1, "the " * words)]
    tokenizer_path = queries.tokenizer_file()
    pieces_df = pack_documents(
        make_documents_df(spark, rows, 1), tokenizer_path, 1, PackingPolicy(16)
    )
    [(_, token_ids, lengths)] = collect_rows(
        assemble_sequences(pieces_df, pad_id=7, sequence_length=16)
    )
    assert (
        np.frombuffer(token_ids, "<u4").tolist()
        == reference_token_ids(rows, tokenizer_path)[1] + [7] * padding
    )
    assert lengths == [words + 1]
