"""Tests for PII detection and redaction. All personal data here is synthetic."""

import hashlib
import random
import re
import time

import pytest

from pricetrail.llm import queries
from pricetrail.llm.pii import BASE_KINDS, find_pii, pii_spans
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_rows


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_luhn_valid(digits):
    return (
        sum(
            digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_query_matches_regex_reference(spark, sample_tables):
    expected = []
    for doc_id, text in read_sample_rows(sample_tables, "documents", "doc_id", "text"):
        spans = plain_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    actual = sorted(collect_rows(queries.personal_data(spark, sample_tables)))
    for actual_row, expected_row in zip(actual, sorted(expected), strict=True):
        assert actual_row[:-1] == expected_row[:-1] and actual_row[-1].startswith(
            expected_row[-1]
        )
    assert sum(bool(row[-1]) for row in actual) < 0.1 * len(actual)


def test_anchor_expansion_matches_regex_reference_on_fuzzed_text():
    rng = random.Random(0)
    fragments = [
        *"@@..  --++()aZ_%é٣:019",
        "255",
        "256",
        "0007",
        "1.2.3.4",
        "a.b",
        "+44 20",
    ]
    fragments += ["4111111111111111", "4111 1111 "]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(20_000)
    ]
    for text, spans in zip(texts, pii_spans(texts), strict=True):
        assert sorted(span for span in spans if span.kind in BASE_KINDS) == sorted(
            plain_spans(text)
        ), text


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        (
            "write to ann [at] example [dot] org now",
            "spelled_email",
            "ann [at] example [dot] org",
        ),
        ("?to=ann%40example.org&x", "spelled_email", "ann%40example.org"),
        ("ftp://ann:opensesame@localhost/", "url_login", "ann:opensesame"),
        ("from 2001:db8::8a2e:7334.", "ipv6", "2001:db8::8a2e:7334"),
        ("10.0.0.25 4111 1111 1111 1111 12", "embedded_card", "4111 1111 1111 1111"),
        ("+1 (202) 555-0143 4111111111111111", "embedded_phone", "+1 (202) 555-0143"),
        ("Phone number is (202) 555-0143.", "local_phone", "(202) 555-0143"),
        (
            "İ live at 221B Old Mill Road, top floor",
            "street_address",
            "221B Old Mill Road",
        ),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 thanks",
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("SSN 123-45-6789", "ssn", "123-45-6789"),
        ("Account no.: 00123456", "account", "00123456"),
    ],
)
def test_detects_extended_pii_kinds(text, kind, value):
    assert (kind, value) in [
        (span.kind, text[span.start : span.end]) for span in pii_spans([text])[0]
    ]


def test_no_false_positives_on_pii_like_text():
    text = (
        "At 12:30:45 face::add ran on 1.2.3 and 1.2.3.256 @home. See https://example.org/a, IBAN GB83 WEST 1234 5698 "
        "7654 32, account of 1999, SSN 000-12-3456, saxophone 1234567, 4111111111111112, 3 Little Streets, +1 23."
    )
    assert pii_spans([text]) == [[]]


def test_scans_repeated_anchors_in_linear_time():
    start_time = time.process_time()
    fragments = [
        "a@",
        "@a",
        "1",
        "1.",
        "1 ",
        "+1",
        "a:",
        " St",
        "a%40",
        "x://",
        "fax ",
        "a.",
    ]
    pii_spans([fragment * 50_000 for fragment in fragments])
    assert time.process_time() - start_time < 10


def test_redacts_pii_and_handles_edge_cases(spark):
    rows = [
        (1, "😀 ann@example.org, +1 4111111111111111"),
        (None, f"{LONG_TEXT} 10.0.0.1"),
    ]
    expected = [
        (1, "😀 <EMAIL>, +1 <EMBEDDED_CARD>"),
        (None, f"{LONG_TEXT} <IP>"),
        *EDGE_CASE_ROWS,
    ]
    result_df = find_pii(make_documents_df(spark, [*rows, *EDGE_CASE_ROWS]))
    assert_same_rows(collect_rows(result_df, "doc_id", "redacted_text"), expected)
    assert dict(collect_rows(result_df, "doc_id", "spans"))[1][0] == {
        "kind": "email",
        "start": 2,
        "end": 17,
    }
    assert collect_rows(find_pii(make_documents_df(spark, []))) == []
