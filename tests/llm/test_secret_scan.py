"""Tests for secret detection and redaction. All credentials here are synthetic."""

import hashlib
import random
import re
import string

import pytest

from pricetrail.llm import queries
from pricetrail.llm.secret_scan import (
    BASE_KINDS,
    NOVEL,
    SecretScanner,
    find_secrets,
    train_identifier_dictionary,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, collect_rows

RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
CODE_TEMPLATE = "def connect(settings):\n    client = Client(settings.host, timeout=30)\n    {}\n    return client.open()\n"


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(train_identifier_dictionary())


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_novel_secrets(scanner, text):
    return [
        text[start:end]
        for kind, start, end, *_ in scanner.spans([text])[0]
        if kind == NOVEL
    ]


def random_key(seed, length=32):
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def test_query_matches_regex_reference(spark, sample_tables):
    expected = []
    for doc_id, text in read_sample_rows(sample_tables, "documents", "doc_id", "text"):
        spans = reference_spans(text)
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
    assert_same_rows(
        collect_rows(queries.leaked_secrets(spark, sample_tables)), expected
    )


def test_base_kinds_match_regex_reference_on_fuzzed_text(scanner):
    rng = random.Random(0)
    fragments = [*"=: \"'é.-", "Token", "toKen", "ſecret", "API_KEY", "passwd"]
    fragments += ["AKIA", "ABCDEF12", "0123abcd0123", "aaaaaa"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(10_000)
    ]
    for text, spans in zip(texts, scanner.spans(texts), strict=True):
        assert [span[:3] for span in spans if span[0] in BASE_KINDS] == reference_spans(
            text
        ), text


@pytest.mark.parametrize(
    "line",
    [
        'signing_key = "{0}"',
        "Authorization: Bearer {0}",
        "db://app:{0}@host",
        'auth = "{0}"; old_auth = "{0}"',
    ],
)
def test_detects_random_strings_in_sensitive_contexts(scanner, line):
    keys = [random_key(seed, 20 + seed % 30) for seed in range(100)]
    for template in (
        CODE_TEMPLATE,
        "{}",
        f"{generate_text(1, 80)} {{}} {generate_text(2, 80)}",
    ):
        assert (
            sum(
                key in find_novel_secrets(scanner, template.format(line.format(key)))
                for key in keys
            )
            >= 98
        )


@pytest.mark.parametrize(
    "line",
    [
        "cache_key = user_profile_cache_key",
        "auth = settings.DEFAULT_AUTHENTICATION_BACKEND",
        'private_key = "/config/production/private.key"',
        'secret_key = "REPLACE_WITH_YOUR_SECRET_KEY"',
        "sessionKey = getCurrentSessionIdentifier",
        'key = "xxxx0000xxxx0000xxxx0000"',
        "zq7Wyvern_Kjx9Plumb = 3; sort_key = zq7Wyvern_Kjx9Plumb",
        f'picture = "{random_key(1)}"',
        "the key is Donaudampfschifffahrt",
    ],
)
def test_ignores_compressible_strings_and_non_sensitive_contexts(scanner, line):
    assert find_novel_secrets(scanner, CODE_TEMPLATE.format(line)) == []


def test_detects_prefixed_tokens_and_pem_blocks_without_extra_context(scanner):
    token = f"ghp_{random_key(1, 36)}"
    key_body = f"{random_key(2, 64)}\n{random_key(3, 64)}"
    text = f"use {token} or\n-----BEGIN PRIVATE KEY-----\n{key_body}\n-----END PRIVATE KEY-----"
    assert find_novel_secrets(scanner, text) == [token, key_body]


def test_redacts_secrets_and_handles_edge_cases(spark):
    rows = [
        (1, "😀 password = hunter22!"),
        (None, f"{LONG_TEXT} auth: {random_key(1)}"),
    ]
    expected = [
        (1, "😀 password = <SECRET>!"),
        (None, f"{LONG_TEXT} auth: <SECRET>"),
        *EDGE_CASE_ROWS,
    ]
    assert_same_rows(
        collect_rows(
            find_secrets(make_documents_df(spark, [*rows, *EDGE_CASE_ROWS])),
            "doc_id",
            "redacted_text",
        ),
        expected,
    )
    assert collect_rows(find_secrets(make_documents_df(spark, []))) == []
