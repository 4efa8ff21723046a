"""Pattern-based detection of email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple

_NON_DIGITS = bytes(set(range(256)) - set(b"0123456789"))


class Mention(NamedTuple):
    """The byte offsets and kind of an identifier found in a text."""

    start: int
    end: int
    kind: str


def _extract_digits(value: bytes) -> bytes:
    return value.translate(None, _NON_DIGITS)


def _is_ip(value: bytes) -> bool:
    octets = [octet.lstrip(b"0") for octet in value.split(b".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(b"0" + octet) <= 255 for octet in octets
    )


def _is_card(value: bytes) -> bool:
    digits = [digit - ord("0") for digit in reversed(_extract_digits(value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each kind to (prefilter bytes, regex, validator). A valid match contains at least one of the
# prefilter bytes. The email and IP patterns also match their leading part alone, which avoids
# rescanning a long run from every offset.
_DETECTORS = {
    "email": (
        b"@",
        re.compile(rb"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
        lambda value: b"@" in value,
    ),
    "ip": (b"0123456789", re.compile(rb"[0-9]++(?:(?:\.[0-9]++){3})?"), _is_ip),
    "card": (b"0123456789", re.compile(rb"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        b"+",
        re.compile(rb"\+[0-9][ ().0-9-]+[0-9]"),
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}
IDENTIFIER_KINDS = tuple(_DETECTORS)


def find_mentions(text: bytes) -> list[Mention]:
    """Return the leftmost, non-overlapping matches that pass validation, for each kind in turn."""
    return [
        Mention(*match.span(), kind)
        for kind, (prefilter_bytes, pattern, is_valid) in _DETECTORS.items()
        if any(byte in text for byte in prefilter_bytes)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def normalize_mention(text: bytes, mention: Mention) -> bytes:
    """Return a mention's canonical form: digits only for cards and phones, otherwise lowercase."""
    value = text[mention.start : mention.end]
    return (
        _extract_digits(value) if mention.kind in ("card", "phone") else value.lower()
    )
