"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex


class Span(NamedTuple):
    """A half-open range ``[start, end)`` of code point offsets in a text."""

    kind: str
    start: int
    end: int


class PiiDetector(NamedTuple):
    """Detection rules for one kind of PII.

    ``hint`` is a cheap prefilter pattern that every match contains. ``identity`` normalises a match
    to its canonical form, or returns ``None`` if it is invalid.
    """

    hint: str
    pattern: "regex.Pattern[str]"
    identity: Callable[[str], str | None]


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _normalise_ip_address(text: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _normalise_card_number(text: str) -> str | None:
    digits = _extract_digits(text)
    luhn_sum = sum(
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return digits if 16 <= len(digits) <= 19 and luhn_sum % 10 == 0 else None


def _normalise_phone_number(text: str) -> str | None:
    return digits if 8 <= len(digits := _extract_digits(text)) <= 15 else None


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent long runs of
# letters or digits from being rescanned from every position.
DETECTORS = {
    "email": PiiDetector(
        "@",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        str.lower,
    ),
    "ip": PiiDetector(
        r"\.[0-9]+\.[0-9]",
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _normalise_ip_address,
    ),
    "card": PiiDetector(
        r"([0-9][ -]?){16}",
        regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        _normalise_card_number,
    ),
    "phone": PiiDetector(
        r"\+[0-9]", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _normalise_phone_number
    ),
}


def find_patterns(texts: pa.Array) -> dict[int, list[tuple[Span, str]]]:
    """Map the index of each row containing PII to its (span, normalised value) pairs.

    Pairs are ordered by kind and then by start. Matches of the same kind are leftmost and
    non-overlapping. An invalid match is discarded without searching it for a shorter valid one.
    """
    matches_by_row: dict[int, list[tuple[Span, str]]] = {}
    for kind, detector in DETECTORS.items():
        for row in np.flatnonzero(
            pc.match_substring_regex(texts, detector.hint).fill_null(False)
        ):
            for match in detector.pattern.finditer(texts[row].as_py()):
                if identity := detector.identity(match[0]):
                    matches_by_row.setdefault(row, []).append(
                        (Span(kind, *match.span()), identity)
                    )
    return matches_by_row
