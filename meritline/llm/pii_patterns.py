"""Regex patterns and validators for emails, IP addresses, payment cards and phone numbers."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass


@dataclass(frozen=True)
class Pattern:
    """A PII regex and its validator. Every valid match contains at least one byte of ``needs``."""

    kind: str
    needs: bytes
    regex: re.Pattern
    is_valid: Callable[[re.Match], bool]

    def find(self, text: str) -> list[tuple[int, int]]:
        """Return leftmost non-overlapping match spans. Invalid matches are dropped, not retried."""
        return [
            match.span() for match in self.regex.finditer(text) if self.is_valid(match)
        ]


def passes_luhn(digits: str) -> bool:
    """Return whether the digits pass the Luhn checksum used for payment card numbers."""
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _extract_digits(match: re.Match) -> str:
    return "".join(filter(str.isdigit, match[0]))


def _is_email(match: re.Match) -> bool:
    return match[1] is not None


def _is_ip(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(match: re.Match) -> bool:
    return 12 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits)


def _is_phone(match: re.Match) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# The email and IP regexes also match their leading character run alone, which fails validation.
# Consuming the run stops the search from restarting at each character, which takes quadratic time.
PATTERNS = (
    Pattern(
        "email",
        b"@",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        _is_email,
    ),
    Pattern("ip", b"0123456789", re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?"), _is_ip),
    Pattern("card", b"0123456789", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    Pattern("phone", b"+", re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
)
