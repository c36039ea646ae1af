"""Rule-based detection of four PII types using regexes and validators."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
FIRST_DIGIT_PATTERN = r"[0-9](?<![0-9]{2})"
IPV4_PATTERN = re.compile(FIRST_DIGIT_PATTERN + r"[0-9]*\.[0-9]+\.[0-9]+\.[0-9]+")
VALID_OCTETS_PATTERN = re.compile(
    r"(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?:\.|$))+"
)
CARD_NUMBER_PATTERN = re.compile(FIRST_DIGIT_PATTERN + r"(?:[ -]?[0-9]){13,}")
PHONE_NUMBER_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """An entity span covering the code point range ``[start, end)``."""

    kind: str
    start: int
    end: int


def find_base_spans(texts: pa.Array) -> list[list[Span]]:
    """Find the email, IPv4, card number and international phone number spans in each text.

    Each kind uses leftmost matching, and a match that fails validation is discarded entirely. All
    patterns run in linear time. Arrow's regex engine prefilters the texts, and Python's ``re``
    finds the match offsets.
    """

    def iter_matching_rows(pattern: re.Pattern) -> Iterator[tuple[int, str]]:
        mask = pc.match_substring_regex(
            texts, pattern.pattern.replace(FIRST_DIGIT_PATTERN, "[0-9]")
        )
        return zip(np.flatnonzero(mask).tolist(), texts.filter(mask).to_pylist())

    spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
    for row, text in iter_matching_rows(EMAIL_DOMAIN_PATTERN):
        spans_by_row[row] += _find_email_spans(text)
    for kind, pattern, is_valid in (
        ("ip", IPV4_PATTERN, VALID_OCTETS_PATTERN.fullmatch),
        ("card", CARD_NUMBER_PATTERN, _is_valid_card_number),
        (
            "phone",
            PHONE_NUMBER_PATTERN,
            lambda number: 10 <= len(_digits(number)) <= 15,
        ),
    ):
        for row, text in iter_matching_rows(pattern):
            valid_matches = (
                match for match in pattern.finditer(text) if is_valid(match[0])
            )
            spans_by_row[row] += [Span(kind, *match.span()) for match in valid_matches]
    return spans_by_row


def _find_email_spans(text: str) -> Iterator[Span]:
    prev_end = 0
    for match in EMAIL_DOMAIN_PATTERN.finditer(text):
        start = match.start()
        while start > prev_end and text[start - 1] in EMAIL_LOCAL_PART_CHARS:
            start -= 1
        if start < match.start():
            yield Span("email", start, prev_end := match.end())


def luhn_sum(digits: str) -> int:
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2])) + sum(
        value % 10 + value // 10 for value in doubled
    )


def _digits(number: str) -> str:
    return NON_DIGIT_PATTERN.sub("", number)


def _is_valid_card_number(number: str) -> bool:
    digits = _digits(number)
    return 14 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
