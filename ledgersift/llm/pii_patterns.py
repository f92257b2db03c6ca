"""Pattern-based detection of structured PII: email and IPv4 addresses, card and phone numbers.

Each entity type is matched left to right without overlaps, and matches that fail validation are dropped. All
searches run in linear time, even on very long runs of digits or letters.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")


class Span(NamedTuple):
    """An entity span in code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Return matches ordered by kind, as in ``PATTERN_KINDS``, then by start. Different kinds may overlap."""
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan left for its local part, no further than the previous address or ``@``."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        has_local_part = start < domain.start()
        if has_local_part:
            yield Span("email", start, domain.end())
        min_start = domain.end() if has_local_part else domain.start()


def _is_ip(match: str) -> bool:
    return all(
        not octet[:-3].strip("0") and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = "".join(_DIGIT.findall(match))
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= len(_DIGIT.findall(match)) <= 15
