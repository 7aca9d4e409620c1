"""Text spans detected by scanners, and helpers for redacting them."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce

from pricetrail.llm.batches import map_texts


class Span(NamedTuple):
    """A labelled text range with zero-based code point offsets. ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def ascii_lower(text: str) -> str:
    """Lowercase the text, replacing non-ASCII characters with ``?``. Unlike ``str.lower``, this preserves offsets."""
    return text.encode("ascii", "replace").lower().decode("ascii")


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``<KIND>``. Overlapping spans are merged and use the first span's kind."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def scan_and_redact(
    text: Column,
    scan: Callable[[list[str]], list[list[tuple]]],
    finding_schema: str,
    get_redaction_span: Callable[[tuple], Span] = lambda finding: finding,
) -> tuple[Column, Column]:
    """Return columns for the ``scan`` findings and the redacted text. Only modified texts are sent back to the JVM."""

    def process_batch(texts: list[str]) -> list[tuple]:
        scan_results = zip(texts, scan(texts), strict=True)
        return [
            (
                findings,
                (
                    redact(doc_text, map(get_redaction_span, findings))
                    if findings
                    else None
                ),
            )
            for doc_text, findings in scan_results
        ]

    result = map_texts(
        text,
        process_batch,
        f"struct<findings array<{finding_schema}>, redacted string>",
    )
    return result["findings"], coalesce(result["redacted"], text)
