"""Regex-based detection of PII that can be identified by format alone."""

import re
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A text span in code point offsets; `end` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_email(match: str) -> bool:
    return "@" in match


def _is_ip(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    reversed_digits = _extract_digits(match)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed_digits)
    )
    return 13 <= len(reversed_digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# Maps each kind to (trigger characters, regex, validator); a text needs at least one trigger.
# No pattern rescans a run of characters, which would take quadratic time on long runs. The email
# pattern avoids rescanning by also matching runs that are not followed by a domain.
_FORMATS = {
    "email": (
        "@",
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        _is_email,
    ),
    "ip": ("0123456789", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    "card": ("0123456789", r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": ("+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}
PATTERN_KINDS = tuple(_FORMATS)


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield spans for emails, IPv4 addresses, card numbers and international phone numbers.

    Spans are ordered by kind, then start offset. Matches of the same kind are leftmost and
    non-overlapping. A match that fails validation is discarded entirely.
    """
    for kind, (trigger_chars, pattern, is_valid) in _FORMATS.items():
        if any(character in text for character in trigger_chars):
            matches = re.finditer(pattern, text)
            yield from (
                Span(kind, *match.span()) for match in matches if is_valid(match[0])
            )
