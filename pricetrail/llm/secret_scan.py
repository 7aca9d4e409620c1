"""Credential detection based on Zstandard compressibility.

Names, paths and placeholders consist of words found in the surrounding code or in a dictionary of common
identifiers, so they add few bytes to the compressed context. A random key adds roughly its own length. A
candidate's *novelty* is this marginal compressed size, in bits per character.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from random import Random
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame

from pricetrail.llm.spans import Span, ascii_lower, scan_and_redact

# Kinds that are reported regardless of novelty.
BASE_KINDS = ("assign", "access", "hex")
# Any other string in a sensitive context, reported only if it compresses poorly.
NOVEL = "novel"
KINDS = (*BASE_KINDS, NOVEL)

# Common words in identifiers, settings and placeholders.
IDENTIFIER_WORDS = """
    access account address admin api application authentication authorization backend base bearer bucket buffer build
    cache callback certificate change check client cluster code column config configuration connection container
    content context controller create credential current customer data database default delete description development
    directory document domain dummy element email enabled encoded encryption endpoint environment error event example
    expired external factory field file filter first format from function generate get global group handler hash header
    here host identifier identity index input insert instance internal invalid item key label last length list load
    local location login manager master message method model module name namespace network number object option
    output parameter parent password path placeholder policy prefix primary private process production profile project
    property provider public query random read record refresh region registry remote replace repository request
    required resource response result sample schema secret security server service session settings shared signature
    signing source staging status storage store string system table target template temporary test timeout token type
    update user username validate value variable version with your
""".split()

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_VALUE_LENGTH = 6
_STANDALONE_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}
_VALUE_PATTERN = r"[a-z0-9+/_.~!@#$%^&*-]{11,}[a-z0-9+/_~!@#$%^&*-]={0,2}"
# Sensitive contexts, matched on lowercased text; group 1 is the candidate. In order: a value after a credential
# keyword or authorization scheme, a URL password, a private key body, and a token with a known provider prefix.
_CONTEXT_PATTERNS = [
    re.compile(
        r"(?:key|secret|token|pass|pwd|auth|credential|signature|session|cookie|bearer)[a-z0-9_.-]{0,24}+"
        rf"""["']?(?: {{0,8}}(?::=|=>|[:=]) {{0,8}}| is | )["'`]?(?:bearer |basic )?({_VALUE_PATTERN})"""
    ),
    re.compile(r"://[^\s:/@]{1,64}:([^\s/@]{8,128})@"),
    re.compile(r"private key-----\s+([a-z0-9+/=]{16}[a-z0-9+/=\r\n]*[a-z0-9+/=])"),
    *(
        re.compile(rf"({prefix}(?<![a-z0-9]{prefix}){_VALUE_PATTERN})")
        for prefix in ("gh[opsu]_", "sk[_-]", "xox[bp]-", "eyj")
    ),
]
_DICTIONARY_BYTES = 1 << 14
_DICTIONARY_SAMPLES = 2000
_COMPRESSION_LEVEL = 19
_FINDING_SCHEMA = (
    "struct<kind string, start int, end int, value_start int, novelty double>"
)


class Finding(NamedTuple):
    """A detected span, with the start offset and novelty score of its secret value."""

    kind: str
    start: int
    end: int
    value_start: int
    novelty: float

    def secret(self) -> Span:
        return Span("secret", self.value_start, self.end)


def train_identifier_dictionary(words: Sequence[str] = IDENTIFIER_WORDS) -> bytes:
    """Train a Zstandard dictionary on synthetic assignments that combine ``words`` in common naming styles."""
    rng = Random(0)

    def make_identifier() -> str:
        parts = rng.choices(words, k=rng.randint(2, 4))
        delimited = rng.choice("__-./").join(parts)
        camel_suffix = "".join(map(str.title, parts[1:]))
        return rng.choice(
            [delimited, delimited, "_".join(parts).upper(), parts[0] + camel_suffix]
        )

    samples = [
        "".join(
            f"{make_identifier()} = {make_identifier()}\n" for _ in range(3)
        ).encode()
        for _ in range(_DICTIONARY_SAMPLES)
    ]
    return zstandard.train_dictionary(
        _DICTIONARY_BYTES, samples, k=64, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _candidates(text: str) -> Iterator[tuple[Span, int]]:
    """Yield each candidate span and its value's start offset. Assignment spans include the name before the value."""
    lower_text = ascii_lower(text)
    for match in _ASSIGNMENT_PATTERN.finditer(lower_text):
        if len(match[1]) >= _MIN_ASSIGNED_VALUE_LENGTH:
            yield Span("assign", *match.span()), match.start(1)
    for kind, pattern in _STANDALONE_PATTERNS.items():
        yield from (
            (Span(kind, *match.span()), match.start())
            for match in pattern.finditer(text)
        )
    for context_pattern in _CONTEXT_PATTERNS:
        for match in context_pattern.finditer(lower_text):
            value = text[match.start(1) : match.end(1)]
            # Skip plain words, since long words in other languages also compress poorly.
            if not (value.isalpha() and (value[1:].islower() or value.isupper())):
                yield Span(NOVEL, *match.span(1)), match.start(1)


@dataclass(frozen=True)
class SecretScanner:
    """A secret scanner configured with a compression dictionary, a novelty threshold and a context window size."""

    dictionary: bytes
    min_novelty: float = 5.0
    context_chars: int = 256

    def _scan(
        self, text: str, compressor: zstandard.ZstdCompressor
    ) -> Iterator[Finding]:
        candidates = sorted(
            set(_candidates(text)),
            key=lambda c: (c[0].start, KINDS.index(c[0].kind), -c[0].end),
        )
        if not candidates:
            return
        # Mask candidate values in the context, or a repeated secret would compress against its other occurrence.
        masked_text = bytearray(text.encode("ascii", "replace"))
        for span, start in candidates:
            masked_text[start : span.end] = b" " * (span.end - start)
        covered_end = 0
        for span, start in candidates:
            left_context = masked_text[max(0, start - self.context_chars) : start]
            context = (
                masked_text[span.end : span.end + self.context_chars] + left_context
            )
            value = text[start : span.end]
            marginal_bytes = len(compressor.compress(context + value.encode())) - len(
                compressor.compress(context)
            )
            novelty = 8 * marginal_bytes / len(value)
            if span.kind != NOVEL or (
                novelty >= self.min_novelty and span.end > covered_end
            ):
                covered_end = max(covered_end, span.end)
                yield Finding(*span, start, novelty)

    def spans(self, texts: list[str]) -> list[list[Finding]]:
        """Return each text's findings, sorted by start offset and then in :data:`KINDS` order."""
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, zstandard.ZstdCompressionDict(self.dictionary)
        )
        return [list(self._scan(text, compressor)) for text in texts]


def find_secrets(
    documents: DataFrame,
    scanner: SecretScanner | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``spans`` (:class:`Finding` structs) and ``redacted_text`` with ``<SECRET>`` placeholders.

    Three kinds are always reported: values of 6 or more characters assigned to a password, secret, token or API key
    (``assign``), AWS access key ids (``access``), and runs of 24 or more hexadecimal digits (``hex``). Other strings
    in a sensitive context are reported as ``novel`` if they compress poorly. Offsets are in code points, and end
    offsets are exclusive.

    Each text is scanned in full, independently and without a shuffle, so null ids and duplicate rows are preserved.
    Null or empty texts have no spans and are returned unchanged. Other columns are ignored.
    """
    scanner = scanner or SecretScanner(train_identifier_dictionary())
    spans, redacted = scan_and_redact(
        documents[text_column], scanner.spans, _FINDING_SCHEMA, Finding.secret
    )
    return documents.select(
        id_column, spans.alias("spans"), redacted.alias("redacted_text")
    )
