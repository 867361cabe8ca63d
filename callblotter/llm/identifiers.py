"""Detect direct identifiers (PII) in text: email addresses, IP addresses, card numbers and phone numbers.

Each kind is matched independently, leftmost first and without overlap. Matches that fail validation are dropped.
All searches run in linear time, even on long runs of digits or letters.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")
EMBEDDED_KIND = "number"

# Every identifier contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@(?:([A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|)")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# The patterns above over-match when two numbers are adjacent. These stop at the likely end of a number.
_BARE_CARD = re.compile(r"[0-9](?<![0-9]{2})[0-9]{13,18}(?![0-9])")
_GROUPED_CARD = re.compile(
    r"[3-6](?<![0-9]{2})(?=([0-9]{3}([ -])(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{4,5}))(?![0-9]))"
)
_BARE_PHONE = re.compile(r"\+[0-9](?:[ ().-]{0,2}[0-9]){9,14}?(?![0-9])")


class Span(NamedTuple):
    """A text range in code point offsets, with `end` exclusive."""

    start: int
    end: int
    kind: str


def find_identifiers(text: str) -> list[Span]:
    """Return spans for `KINDS`, then `EMBEDDED_KIND` spans for card and phone numbers missed due to adjacent digits."""
    spans = [
        *_find_emails(text),
        *(
            Span(*match.span(), "ip")
            for match in _IP.finditer(text)
            if _is_ip(match[0])
        ),
        *(
            Span(*match.span(), "card")
            for match in _CARD.finditer(text)
            if _is_card(match[0])
        ),
        *(
            Span(*match.span(), "phone")
            for match in _PHONE.finditer(text)
            if 10 <= len(_extract_digits(match[0])) <= 15
        ),
    ]
    matched_starts = {span.start for span in spans if span.kind in ("card", "phone")}
    embedded = [
        *_find_embedded_cards(text),
        *(match.span() for match in _BARE_PHONE.finditer(text)),
    ]
    return spans + [
        Span(start, end, EMBEDDED_KIND)
        for start, end in embedded
        if start not in matched_starts
    ]


def normalise_identifier(text: str, span: Span) -> str:
    """Return a span's canonical form: digits for card and phone numbers, otherwise lowercase with collapsed whitespace."""
    raw_value = text[span.start : span.end]
    return (
        _extract_digits(raw_value)
        if span.kind in ("card", "phone", EMBEDDED_KIND)
        else " ".join(raw_value.lower().split())
    )


def _find_emails(text: str) -> Iterator[Span]:
    search_start = 0
    for match in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : match.start()].rstrip(_LOCAL_PART)
        )
        is_address = match[1] and start < match.start()
        if is_address:
            yield Span(start, match.end(), "email")
        search_start = match.end() if is_address else match.start() + 1


def _find_embedded_cards(text: str) -> list[tuple[int, int]]:
    """Return (start, end) offsets of card numbers written as contiguous digits or in standard card groupings."""
    bare = [match.span() for match in _BARE_CARD.finditer(text)]
    grouped = [(match.start(), match.end(1)) for match in _GROUPED_CARD.finditer(text)]
    return [(start, end) for start, end in bare + grouped if _is_card(text[start:end])]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(
        len(value := octet.lstrip("0")) <= 3 and int(value or 0) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    """Return whether the text has 14 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)[::-1]
    if not 14 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits)
        )
        % 10
        == 0
    )
