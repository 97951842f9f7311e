"""Parsers that expand an anchor match into a candidate PII span and validate it.

Each parser takes the text, the anchor's `start` and `end` offsets, and `read`, the offset consumed
by its own previous calls. It returns the span it scanned and whether that span is PII.
"""

import ipaddress
import re
import string
from typing import NamedTuple

_MAILBOX_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_IPV6_CHARACTERS = frozenset(string.ascii_letters + string.digits + ":")
_STREET_LOOKBACK_CHARS = 60

_DIGITS = re.compile(r"[0-9]+")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_SPELLED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z0-9-]++)++"
)
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_IPV6_REST = re.compile(r"[A-Za-z0-9:]*")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LEADING_PHONE = re.compile(r"\+[0-9](?:[ ().-]{0,2}[0-9]){8,14}(?![0-9]|\.[0-9])")
_PERSONAL_URL = re.compile(r"[^\s/@]++@[^\s<>\"']*[^\s<>\"'.,;:!?)]")
_HOUSE_AND_STREET = re.compile(r"(?<![\w.,-])[0-9]{1,5}(?: [A-Z][a-z]+){1,3}\Z")

# Text allowed between a keyword and its value: `account no. 12`, `"token": "ab"`, `Tel.: 030`.
_KEYWORD_SUFFIX = r"(?i:[ _-]?(?:number|no|id))?[ \t\"'.:=#]{1,6}"
_IBAN = re.compile(rf"{_KEYWORD_SUFFIX}([A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}})")
_ACCOUNT = re.compile(rf"{_KEYWORD_SUFFIX}([0-9](?:[ -]?[0-9]){{7,19}})(?![0-9])")
_LOCAL_PHONE = re.compile(
    rf"{_KEYWORD_SUFFIX}(\(?[0-9](?:[ ()./-]{{0,2}}[0-9]){{6,14}})(?![0-9])"
)
_SECRET = re.compile(r"[\"']?[ \t]{0,3}[:=][ \t]{0,3}[\"']?([^\s\"',;&]{8,})")


class ParseResult(NamedTuple):
    """The span a parser scanned and whether it is PII."""

    start: int
    end: int
    valid: bool


def email(text: str, start: int, end: int, read: int) -> ParseResult:
    """Parse an email address around an `@`: the local part and a dotted domain."""
    return _parse_email_address(text, start, read, _DOMAIN.match(text, end))


def spelled_email(text: str, start: int, end: int, read: int) -> ParseResult:
    """Parse an obfuscated email address around `[at]`, such as `ann [at] example [dot] org`."""
    start -= text.endswith(" ", read, start)
    return _parse_email_address(text, start, read, _SPELLED_DOMAIN.match(text, end))


def ip(text: str, start: int, end: int, read: int) -> ParseResult:
    """Parse an IPv4 address starting at a digit: four dot-separated octets, each at most 255."""
    match = _DOTTED_QUAD.match(text, start)
    if not match:
        return ParseResult(*_DIGITS.match(text, start).span(), False)
    octets = (octet.lstrip("0").zfill(3) for octet in match[0].split("."))
    return ParseResult(
        *match.span(), all(len(octet) == 3 and octet <= "255" for octet in octets)
    )


def ipv6(text: str, start: int, end: int, read: int) -> ParseResult:
    """Parse an IPv6 address around a colon, requiring at least three explicit groups."""
    start = _scan_left(text, start, read, _IPV6_CHARACTERS)
    end = _IPV6_REST.match(text, end).end()
    address = text[start:end]
    if sum(map(bool, address.split(":"))) < 3:
        return ParseResult(start, end, False)
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return ParseResult(start, end, False)
    return ParseResult(start, end, True)


def card(text: str, start: int, end: int, read: int) -> ParseResult:
    """Parse a Luhn-valid card number of 12 to 19 digits, allowing single spaces and hyphens."""
    match = _DIGIT_GROUPS.match(text, start)
    return ParseResult(*match.span(), _is_card(_extract_digits(match[0])))


def unbroken_card(text: str, start: int, end: int, read: int) -> ParseResult:
    """Parse a card number without separators, even if other numbers appear next to it."""
    match = _DIGITS.match(text, start)
    return ParseResult(*match.span(), _is_card(match[0]))


def phone(text: str, start: int, end: int, read: int) -> ParseResult:
    """Parse an international phone number of 9 to 15 digits starting at a `+`."""
    match = _PHONE.match(text, start)
    if not match:
        return ParseResult(start, end, False)
    return ParseResult(*match.span(), 9 <= len(_extract_digits(match[0])) <= 15)


def leading_phone(text: str, start: int, end: int, read: int) -> ParseResult:
    """Parse a `+` and whole digit groups totalling 9 to 15 digits, even if more numbers follow."""
    match = _LEADING_PHONE.match(text, start)
    return ParseResult(start, match.end() if match else end, bool(match))


def personal_url(text: str, start: int, end: int, read: int) -> ParseResult:
    """Parse a URL with userinfo before the host, starting at its scheme."""
    match = _PERSONAL_URL.match(text, end)
    return ParseResult(start, match.end() if match else end, bool(match))


def street_address(text: str, start: int, end: int, read: int) -> ParseResult:
    """Parse the house number and capitalized street name before a suffix such as ` Street`."""
    match = _HOUSE_AND_STREET.search(
        text, max(read, start - _STREET_LOOKBACK_CHARS), start
    )
    valid = (
        bool(match) and text[start + 1].isupper() and not text[end : end + 1].isalnum()
    )
    return ParseResult(match.start() if match else start, end, valid)


def iban(text: str, start: int, end: int, read: int) -> ParseResult:
    """Parse the longest IBAN with valid check digits after a keyword."""
    start, end, _ = _parse_value_after_keyword(_IBAN, text, start, end)
    for stop in range(end, start, -1):
        candidate = text[start:stop].replace(" ", "")
        rotated = "".join(str(int(char, 36)) for char in candidate[4:] + candidate[:4])
        if len(candidate) >= 15 and text[stop - 1] != " " and int(rotated) % 97 == 1:
            return ParseResult(start, stop, True)
    return ParseResult(start, end, False)


def account(text: str, start: int, end: int, read: int) -> ParseResult:
    """Parse an account number of 8 to 20 digits after a keyword."""
    return _parse_value_after_keyword(_ACCOUNT, text, start, end)


def local_phone(text: str, start: int, end: int, read: int) -> ParseResult:
    """Parse a phone number of 7 to 15 digits, without a country code, after a keyword."""
    return _parse_value_after_keyword(_LOCAL_PHONE, text, start, end)


def secret(text: str, start: int, end: int, read: int) -> ParseResult:
    """Parse a secret assigned to a keyword: at least 8 characters and not a plain word."""
    start, end, found = _parse_value_after_keyword(_SECRET, text, start, end)
    return ParseResult(start, end, found and not text[start:end].rstrip(".").isalpha())


def _parse_email_address(
    text: str, at: int, read: int, domain: re.Match | None
) -> ParseResult:
    start = _scan_left(text, at, read, _MAILBOX_CHARACTERS) if domain else at
    return (
        ParseResult(start, domain.end(), True)
        if start < at
        else ParseResult(at, at, False)
    )


def _scan_left(text: str, start: int, read: int, allowed_chars: frozenset[str]) -> int:
    while start > read and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _parse_value_after_keyword(
    pattern: re.Pattern, text: str, start: int, end: int
) -> ParseResult:
    match = None if start and text[start - 1].isalpha() else pattern.match(text, end)
    return ParseResult(*match.span(1), True) if match else ParseResult(end, end, False)


def _extract_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _is_card(digits: str) -> bool:
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
