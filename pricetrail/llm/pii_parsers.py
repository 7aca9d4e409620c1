"""Local parsers that expand an anchor match into a PII span and validate it.

A parser takes the text, the anchor's start and end offsets, and ``floor``, the offset it has already consumed up to.
It returns the new consumed offset and the valid spans. Anchors before that offset are skipped for this parser, which
keeps its spans leftmost and non-overlapping, and the scan linear in the length of the text.
"""

import ipaddress
import re
import string
from collections.abc import Callable

from pricetrail.llm.spans import Span

ParseResult = tuple[int, list[Span]]
Parser = Callable[[str, int, int, int], ParseResult]

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_SPELLED_DOMAIN = re.compile(
    r"(?ai) ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
)
_URL_LOGIN = re.compile(r"[\w.~%+-]{1,64}(?::[^\s/@]{0,128})?(?=@)")
_IPV4 = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_IPV6_REST = re.compile(r"[0-9A-Fa-f:]*")
_DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])*+")
# Card number formats: contiguous digits, groups of four, or 4-6-5. The lookahead allows overlapping matches.
_CARD_LAYOUT = re.compile(
    r"(?a)(?<!\d)(?=([2-6]\d{3}(?:\d{9,15}|([ -])(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{5})))(?!\d))"
)
_PHONE_RUN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PHONE_LAYOUT = re.compile(
    r"(?a)\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
)
_HOUSE_AND_STREET = re.compile(
    r"\b\d{1,5}[A-Za-z]?(?: (?:[A-Z][\w'.]*|\d+(?:st|nd|rd|th))){1,4}\Z"
)
_STREET_LOOKBEHIND_CHARS = 80
# Text allowed between a keyword and its value, as in "account no.: " or "phone number is ".
_KEYWORD_SUFFIX = r"(?ai:[ _]?(?:number|num|no|nr|id)\b)?[\s\"'.:=#]{0,6}(?:is )?"


def _scan_left(text: str, position: int, floor: int, allowed_chars: str) -> int:
    while position > floor and text[position - 1] in allowed_chars:
        position -= 1
    return position


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _is_card(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)
    if not 13 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    """Validate the ISO 13616 checksum: with the first four characters moved to the end, the number mod 97 is 1."""
    compact = value.replace(" ", "")
    return (
        len(compact) >= 15
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )


def email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an email address: a local part before the at-sign and a domain of two or more labels after it."""
    left = _scan_left(text, start, floor, _MAILBOX_CHARACTERS)
    domain = _DOMAIN.match(text, end)
    return (
        (domain.end(), [Span("email", left, domain.end())])
        if domain and left < start
        else (end, [])
    )


def spelled_email(text: str, start: int, end: int, floor: int) -> ParseResult:
    """An address whose at-sign is spelled out or escaped, as in ``ann [at] example [dot] org``."""
    name_end = start - (text[start - 1 : start] == " ")
    left = _scan_left(text, name_end, floor, _MAILBOX_CHARACTERS)
    domain = _SPELLED_DOMAIN.match(text, end)
    return (
        (domain.end(), [Span("spelled_email", left, domain.end())])
        if domain and left < name_end
        else (end, [])
    )


def url_login(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse the username and optional password between a URL's scheme and host."""
    login = _URL_LOGIN.match(text, end) if text[start - 1 : start].isalnum() else None
    return (login.end(), [Span("url_login", *login.span())]) if login else (end, [])


def ip(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv4 address: four dot-separated octets, each at most 255."""
    if not (match := _IPV4.match(text, _scan_left(text, start, floor, string.digits))):
        return end, []
    octets = [part.lstrip("0") for part in match[0].split(".")]
    is_valid = all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
    return match.end(), [Span("ip", *match.span())] if is_valid else []


def ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv6 address. Require at least three groups and a digit to exclude scoped names like ``face::add``."""
    left = _scan_left(text, start, floor, string.hexdigits)
    right = _IPV6_REST.match(text, end).end()
    value = text[left:right]
    adjacent_chars = text[left - 1 : left] + text[right : right + 1]
    if (
        sum(map(bool, value.split(":", 8))) < 3
        or not _extract_digits(value)
        or any(map(str.isalnum, adjacent_chars))
    ):
        return right, []
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return right, []
    return right, [Span("ipv6", left, right)]


def card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a run of digits as a card number. If it is invalid, search it for embedded card numbers."""
    run = _DIGIT_RUN.match(text, start)
    if _is_card(run[0]):
        return run.end(), [Span("card", *run.span())]
    candidates = _CARD_LAYOUT.finditer(text, *run.span())
    return run.end(), [
        Span("embedded_card", *match.span(1))
        for match in candidates
        if _is_card(match[1])
    ]


def phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an international phone number of 9 to 15 digits, which may be the prefix of a longer run of digits."""
    if not (run := _PHONE_RUN.match(text, start)):
        return end, []
    if _is_phone(run[0]):
        return run.end(), [Span("phone", *run.span())]
    candidate = _PHONE_LAYOUT.match(text, start)
    return run.end(), (
        [Span("embedded_phone", *candidate.span())]
        if candidate and _is_phone(candidate[0])
        else []
    )


def street_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a house number and capitalised name before a suffix like "Street". The anchor includes a leading space."""
    if not text[start + 1].isupper() or text[end : end + 1].isalnum():
        return floor, []
    match = _HOUSE_AND_STREET.search(
        text, max(floor, start - _STREET_LOOKBEHIND_CHARS), start
    )
    return (end, [Span("street_address", match.start(), end)]) if match else (floor, [])


def _make_keyword_parser(
    kind: str, value: str, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for values that match the ``value`` regex and are identifiable only by a preceding keyword."""
    pattern = re.compile(rf"{_KEYWORD_SUFFIX}({value})(?![A-Za-z0-9])")

    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        match = None if text[start - 1 : start].isalpha() else pattern.match(text, end)
        return (
            (match.end(), [Span(kind, *match.span(1))])
            if match and is_valid(match[1])
            else (floor, [])
        )

    return parse


parse_iban = _make_keyword_parser(
    "iban", r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?", _is_iban
)
parse_ssn = _make_keyword_parser(
    "ssn", r"(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4}"
)
parse_account = _make_keyword_parser(
    "account", r"[A-Z]{0,3}[0-9]{6,18}|[0-9]{3,6}(?:[ -][0-9]{3,8}){1,4}"
)
local_phone = _make_keyword_parser(
    "local_phone",
    r"\(?[0-9][0-9 ().-]{5,18}[0-9]",
    lambda value: 7 <= len(_extract_digits(value)) <= 15,
)
