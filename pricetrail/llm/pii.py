"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds every anchor: at-signs, URL schemes, digits, and keywords that precede an identifier.
The parsers in :mod:`pricetrail.llm.pii_parsers` then inspect only the text around each anchor.
"""

from string import digits

import ahocorasick
from pyspark.sql import Column, DataFrame

from pricetrail.llm import pii_parsers as parsers
from pricetrail.llm.spans import Span, ascii_lower, scan_and_redact

# Detected by format alone. Each kind is matched independently, so spans of different kinds may overlap.
BASE_KINDS = ("email", "ip", "card", "phone")
# Reported unless fully contained in another span.
ADDED_KINDS = (
    "spelled_email",
    "url_login",
    "ipv6",
    "embedded_card",
    "embedded_phone",
    "local_phone",
    "street_address",
    "iban",
    "ssn",
    "account",
)

_STREET_WORDS = "street st avenue ave road rd boulevard blvd lane drive court square terrace".split()
# Lowercase anchors for each parser.
_ANCHORS = (
    (parsers.email, ["@"]),
    (parsers.ip, [f"{digit}." for digit in digits]),
    (parsers.card, list(digits)),
    (parsers.phone, [f"+{digit}" for digit in digits]),
    (parsers.spelled_email, ["[at]", "(at)", "%40"]),
    (parsers.url_login, ["://"]),
    (parsers.ipv6, [":"]),
    (
        parsers.local_phone,
        ["tel:", "tel.", "sms:", "phone", "telephone", "mobile", "fax"],
    ),
    (parsers.street_address, [f" {word}" for word in _STREET_WORDS]),
    (parsers.parse_iban, ["iban"]),
    (parsers.parse_ssn, ["ssn", "social security"]),
    (parsers.parse_account, ["account", "acct", "routing", "passport"]),
)
_SPAN_SCHEMA = "struct<kind string, start int, end int>"


def _find_pii_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    resume_offsets = [0] * len(_ANCHORS)
    candidates = []
    for last_index, (parser_index, parse, length) in automaton.iter(ascii_lower(text)):
        if (start := last_index + 1 - length) >= resume_offsets[parser_index]:
            resume_offsets[parser_index], spans = parse(
                text, start, last_index + 1, resume_offsets[parser_index]
            )
            candidates += spans
    selected_spans, max_end = [], 0
    for span in sorted(
        candidates,
        key=lambda span: (
            span.start,
            -span.end,
            span.kind not in BASE_KINDS,
            span.kind,
        ),
    ):
        if span.kind in BASE_KINDS or span.end > max_end:
            selected_spans.append(span)
            max_end = max(max_end, span.end)
    return selected_spans


def pii_spans(texts: list[str]) -> list[list[Span]]:
    """Return the PII spans in each text, sorted by start offset and then by descending length."""
    automaton = ahocorasick.Automaton()
    for parser_index, (parse, anchors) in enumerate(_ANCHORS):
        for anchor in anchors:
            automaton.add_word(anchor, (parser_index, parse, len(anchor)))
    automaton.make_automaton()
    return [_find_pii_spans(text, automaton) for text in texts]


def redact_pii(text: Column) -> Column:
    """Replace each PII span in the text with a placeholder such as ``<EMAIL>``. Nulls are preserved."""
    return scan_and_redact(text, pii_spans, _SPAN_SCHEMA)[1]


def find_pii(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row's id, the PII ``spans`` (kind, start, end) in its text, and the ``redacted_text``.

    Offsets are in code points, and ends are exclusive. Each text is scanned in full, independently and without a
    shuffle, so null ids and duplicate rows are preserved. A null or empty text has no spans and is returned
    unchanged. Other columns are ignored.
    """
    spans, redacted = scan_and_redact(documents[text_column], pii_spans, _SPAN_SCHEMA)
    return documents.select(
        id_column, spans.alias("spans"), redacted.alias("redacted_text")
    )
