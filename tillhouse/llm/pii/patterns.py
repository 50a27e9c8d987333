"""Regex-based detection of PII that is identifiable by its format alone."""

from typing import NamedTuple

import regex


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def extract_digits(text: bytes) -> bytes:
    return text.translate(None, _NON_DIGITS)


def passes_luhn(digits: bytes) -> bool:
    values = [digit - ord("0") for digit in reversed(digits)]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10 == 0


def _is_valid_card(match: bytes) -> bool:
    digits = extract_digits(match)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_valid_ip(match: bytes) -> bool:
    octets = [octet.lstrip(b"0") for octet in match.split(b".")]
    return all(
        len(octet) < 3 or (len(octet) == 3 and octet <= b"255") for octet in octets
    )


_NON_DIGITS = bytes(set(range(256)) - set(b"0123456789"))

# The leading assertions don't affect the results. They avoid retrying a failed match at every offset of the same run.
_RULES = {
    "email": (
        rb"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
    ),
    "ip": (rb"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_valid_ip),
    "card": (rb"[0-9](?:[ -]?[0-9])++", _is_valid_card),
    "phone": (
        rb"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
_COMPILED_RULES = [
    (kind, regex.compile(pattern), is_valid)
    for kind, (pattern, is_valid) in _RULES.items()
]

PII_KINDS = tuple(_RULES)


def find_pattern_spans(text: bytes) -> list[Span]:
    """Find each kind's leftmost non-overlapping matches and drop those that fail validation. Offsets are in bytes."""
    return [
        Span(kind, *match.span())
        for kind, pattern, is_valid in _COMPILED_RULES
        if kind != "email" or b"@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
