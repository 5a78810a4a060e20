"""PII kinds, and the regex patterns and checksums used for rule-based detection of some of them."""

from __future__ import annotations

import re
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *PATTERN_KINDS,
    "name",
    "address",
    "secret",
    "national_id",
    "iban",
    "birth_date",
    "device",
)

# To keep matching linear-time, each pattern skips start positions that are bound to fail after a failed attempt.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OCTET_PATTERN = re.compile("0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])")
_NON_DIGIT_PATTERN = re.compile("[^0-9]+")
_IBAN_PATTERN = re.compile("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")


class Span(NamedTuple):
    """A PII span of one kind, from `start` (inclusive) to `end` (exclusive), in code points."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind's pattern, excluding those that fail validation."""
    spans = (
        [
            Span("email", *match.span())
            for match in _EMAIL_PATTERN.finditer(text)
            if match[1]
        ]
        if "@" in text
        else []
    )
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def get_validated_kind(value: str) -> str | None:
    """Return the numeric PII kind whose pattern and validation the entire value passes, or None."""
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        if pattern.fullmatch(value):
            return kind if is_valid(value) else None
    iban = value.replace(" ", "")
    return (
        "iban" if _IBAN_PATTERN.fullmatch(iban) and iban_remainder(iban) == 1 else None
    )


def luhn_checksum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of 10 for a valid card number."""
    return sum(map(int, digits[::-2])) + sum(
        sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]
    )


def iban_remainder(iban: str) -> int:
    """Compute the mod-97 remainder, which is 1 for a valid IBAN."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _is_ip(value: str) -> bool:
    return all(map(_OCTET_PATTERN.fullmatch, value.split(".")))


def _is_card(value: str) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", value)
    return 13 <= len(digits) <= 19 and luhn_checksum(digits) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", value)) <= 15
