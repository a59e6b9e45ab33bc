"""Regex patterns for standard PII formats, and relaxed validation for model-predicted spans."""

import ipaddress
from collections.abc import Iterator

import regex

PII_KINDS = ("email", "ip", "card", "phone")
# Every pattern match contains at least one of these characters.
PREFILTER_PATTERN = "[0-9@]"

# (*SKIP) does not affect the matches. It avoids retrying from every position within a failed run.
_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_NOT_DIGIT = regex.compile("[^0-9]")
_OBFUSCATED_AT = regex.compile(r" ?[\[({]at[\])}] ?| at | @ ", regex.IGNORECASE)
_OBFUSCATED_DOT = regex.compile(r" ?[\[({](?:dot|\.)[\])}] ?| dot ", regex.IGNORECASE)
_RELAXED_EMAIL = regex.compile(r"[\w.%+-]++@(?:[\w-]++\.)+\p{L}{2,}")
_RELAXED_CARD = regex.compile(r"[0-9]{3,}+(?:[ ./_-]{1,3}[0-9]{3,}+)*+")
_RELAXED_PHONE = regex.compile(
    r"(?:\+ ?|\(\+?|0)[0-9]++(?:[ ()./-]{1,3}[0-9]++)++"
    r"|(?:1[ .-])?[0-9]{3}([ .-])[0-9]{3}\1[0-9]{4}"
)


def find_regex_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield (kind, start, end) for each kind's leftmost, non-overlapping matches that are valid."""
    for kind, pattern in _PATTERNS.items():
        if kind != "email" or "@" in text:
            matches = pattern.finditer(text)
            yield from (
                (kind, *match.span())
                for match in matches
                if _is_valid_match(kind, match[0])
            )


def _is_valid_match(kind: str, value: str) -> bool:
    digits = _NOT_DIGIT.sub("", value)
    match kind:
        case "ip":
            octets = [octet.lstrip("0") for octet in value.split(".")]
            return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
        case "card":
            return 14 <= len(digits) <= 19 and luhn_remainder(digits) == 0
        case "phone":
            return 10 <= len(digits) <= 15
    return True


def is_plausible(kind: str, value: str) -> bool:
    """Return whether `value` could be this PII kind, allowing for obfuscation and separators."""
    digits = _NOT_DIGIT.sub("", value)
    normalized = _OBFUSCATED_DOT.sub(".", _OBFUSCATED_AT.sub("@", value))
    match kind:
        case "email":
            return bool(_RELAXED_EMAIL.fullmatch(normalized))
        case "ip":
            return bool(digits) and _is_ip_address(normalized)
        case "card":
            is_valid = 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0
            return is_valid and bool(_RELAXED_CARD.fullmatch(value))
    return 9 <= len(digits) <= 15 and bool(_RELAXED_PHONE.fullmatch(value))


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is zero for a valid card number."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10


def _is_ip_address(text: str) -> bool:
    try:
        ipaddress.ip_address(text)
    except ValueError:
        return False
    return True
