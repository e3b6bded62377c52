"""Regex-based PII detection for email addresses, IP addresses, card numbers and international phone numbers.

Within each kind, matches are leftmost and non-overlapping. A match that fails validation is dropped without a retry.
Every search runs in linear time on any input.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile("[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile("[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, str]


def find_matches(text: str) -> list[Span]:
    """Return the (start, end, kind) of every match, grouped by kind. Offsets are in code points."""
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                (*match.span(), kind)
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def is_card(number: str) -> bool:
    """Return whether `number` has 14 to 19 digits and passes the Luhn check."""
    digits = [int(digit) for digit in reversed(_DIGIT.findall(number))]
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    return 14 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning outwards from each `@`. Searching from every letter would be quadratic in word length."""
    min_start = 0
    for match in _AT_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : match.start()].rstrip(_LOCAL_PART))
        if start < match.start():
            yield start, match.end(), "email"
            min_start = match.end()
        else:
            min_start = start


def _is_ip(address: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_phone(number: str) -> bool:
    return 10 <= len(_DIGIT.findall(number)) <= 15
