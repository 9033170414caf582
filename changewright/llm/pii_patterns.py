"""Regex-based PII detection for email and IP addresses, card and international phone numbers."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

PATTERN_KINDS = ("email", "ip", "card", "phone")
# Every match contains one of these characters, and Arrow scans for them much faster than Python.
PREFILTER_PATTERN = "[0-9@]"

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each pattern that pass validation.

    IP address octets must be at most 255. Card numbers must have 16 to 19 digits and pass the Luhn
    check. Phone numbers must have a leading plus sign and 8 to 15 digits.
    """
    spans = [("email", *span) for span in _find_email_spans(text)]
    for match in _IP_PATTERN.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            spans.append(("ip", *match.span()))
    for match in _CARD_PATTERN.finditer(text):
        if 16 <= len(digits := _extract_digits(match[0])) <= 19 and passes_luhn(digits):
            spans.append(("card", *match.span()))
    for match in _PHONE_PATTERN.finditer(text):
        if 8 <= len(_extract_digits(match[0])) <= 15:
            spans.append(("phone", *match.span()))
    return spans


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, expanding outwards from each `@` to avoid quadratic time on long words."""
    pos = 0
    while domain := _EMAIL_DOMAIN_PATTERN.search(text, pos):
        start = pos + len(text[pos : domain.start()].rstrip(_EMAIL_LOCAL_CHARS))
        if start < domain.start():
            yield start, domain.end()
            pos = domain.end()
        else:
            pos = domain.start() + 1
