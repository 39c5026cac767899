"""Anchor-based PII detection in a single text.

One Aho-Corasick pass finds the anchors for all PII kinds. At each anchor, that kind's parser
expands the match to the value's boundaries and validates it. A parser never rescans text it has
consumed, whether or not the match was valid, so the running time is linear in the text length.
"""

import re
import string
from collections.abc import Callable
from functools import partial
from itertools import product
from typing import NamedTuple

import ahocorasick

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = _DIGITS | set(string.ascii_letters)
_HOST_CHARS = _ALPHANUMERIC | set("-")
_LOCAL_PART_CHARS = _ALPHANUMERIC | set("._%+-")
_PHONE_CHARS = _DIGITS | set(" ().-")
_USER_INFO_CHARS = _ALPHANUMERIC | set("-._~%!$&'()*+,;=:")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


# A parser takes the text, the anchor's start and end, and ``floor``, the end of the text already
# consumed for its kind. It returns (start, end, is_valid), or None if there is no match.
Match = tuple[int, int, bool] | None
Parser = Callable[[str, int, int, int], Match]


def _scan_forward(text: str, pos: int, allowed: frozenset[str]) -> int:
    while text[pos : pos + 1] in allowed:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, allowed: frozenset[str], floor: int) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _scan_groups(
    text: str,
    pos: int,
    allowed: frozenset[str],
    separators: str,
    most: int | None = None,
) -> tuple[list[str], int]:
    """Return the runs of allowed characters delimited by single separators, and the end offset."""
    groups, end = [], pos
    while len(groups) != most and text[pos : pos + 1] in allowed:
        end = _scan_forward(text, pos, allowed)
        groups.append(text[pos:end])
        if not text.startswith(tuple(separators), end):
            break
        pos = end + 1
    return groups, end


def _parse_email(text: str, sign: int, after: int, floor: int) -> Match:
    start = _scan_backward(text, sign, _LOCAL_PART_CHARS, floor)
    labels, end = _scan_groups(text, after, _HOST_CHARS, ".")
    return (start, end, True) if start < sign and len(labels) > 1 else None


def _parse_ip_address(text: str, anchor: int, after: int, floor: int) -> Match:
    start = _scan_backward(text, anchor, _DIGITS, floor)
    octets, end = _scan_groups(text, start, _DIGITS, ".", most=4)
    is_valid = all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in octets)
    return (start, end, is_valid) if len(octets) == 4 else None


def _parse_card_number(text: str, start: int, after: int, floor: int) -> Match:
    groups, end = _scan_groups(text, start, _DIGITS, " -")
    digits = "".join(groups)
    return start, end, 12 <= len(digits) <= 19 and _passes_luhn(digits)


def _parse_phone_number(text: str, plus: int, after: int, floor: int) -> Match:
    end = _scan_backward(
        text, _scan_forward(text, after, _PHONE_CHARS), _PHONE_CHARS - _DIGITS, after
    )
    n_digits = sum(character in _DIGITS for character in text[plus:end])
    return (plus, end, 9 <= n_digits <= 15) if end >= after + 2 else None


def _parse_url_credentials(text: str, anchor: int, start: int, floor: int) -> Match:
    """Match the username and password between a URL's scheme and its host."""
    end = _scan_forward(text, start, _USER_INFO_CHARS)
    has_password = text.startswith("@", end) and ":" in text[start : end - 1]
    return (start, end, True) if has_password else None


def _parse_keyword_value(
    value: re.Pattern,
    is_valid: Callable[[str], bool],
    text: str,
    cue: int,
    after: int,
    floor: int,
) -> Match:
    match = None if text[cue - 1 : cue].isalnum() else value.match(text, after)
    return (*match.span(1), True) if match and is_valid(match[1]) else None


def _make_keyword_parser(
    pattern: str, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser that matches ``pattern`` after a keyword and reports its first capture group.

    The pattern must have a bounded match length.
    """
    return partial(_parse_keyword_value, re.compile(pattern), is_valid)


def _passes_luhn(digits: str) -> bool:
    weighted = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return len(compact) >= 15 and int(number) % 97 == 1


def _has_letters_and_digits(value: str) -> bool:
    return any(map(str.isdigit, value)) and any(map(str.isalpha, value))


def _digit_pairs(*separators: str) -> tuple[str, ...]:
    return tuple(map("".join, product(string.digits, separators, string.digits)))


# Text allowed between a keyword and its value, as in "account no.: ".
_KEYWORD_SUFFIX_PATTERN = r"(?i: number| no\.?| is){0,2}[ :=#]{1,4}"

# Lowercase anchors and the parser for each PII kind. Spans with the same start sort in this order.
KINDS: dict[str, tuple[tuple[str, ...], Parser]] = {
    "email": (("@",), _parse_email),
    "ip": (_digit_pairs("."), _parse_ip_address),
    "card": (_digit_pairs("", " ", "-"), _parse_card_number),
    "phone": (tuple(f"+{digit}" for digit in string.digits), _parse_phone_number),
    "login": (("://",), _parse_url_credentials),
    "local_phone": (
        ("tel", "phone", "telephone", "mobile", "fax", "sms"),
        _make_keyword_parser(
            rf"\.?{_KEYWORD_SUFFIX_PATTERN}(\(?[0-9](?:[ ()./-]{{0,2}}[0-9]){{6,14}})\b"
        ),
    ),
    "iban": (
        ("iban",),
        _make_keyword_parser(
            rf"{_KEYWORD_SUFFIX_PATTERN}([A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?)\b",
            _is_iban,
        ),
    ),
    "account": (
        ("account", "acct"),
        _make_keyword_parser(
            rf"\.?{_KEYWORD_SUFFIX_PATTERN}([0-9](?:-?[0-9]){{7,16}})\b"
        ),
    ),
    "ssn": (
        ("ssn", "social security"),
        _make_keyword_parser(
            rf"{_KEYWORD_SUFFIX_PATTERN}((?!000|666|9)[0-9]{{3}}-(?!00)[0-9]{{2}}-(?!0000)[0-9]{{4}})\b"
        ),
    ),
    "secret": (
        (
            "token",
            "secret",
            "password",
            "passwd",
            "api_key",
            "api-key",
            "apikey",
            "access_key",
        ),
        _make_keyword_parser(
            r"""["']? ?[:=] ?["']?([\w+/~.!@#$%^*-]{7,4096}[\w+/!]={0,2})""",
            _has_letters_and_digits,
        ),
    ),
}


class Scanner:
    def __init__(self) -> None:
        self._parsers = [parser for _, parser in KINDS.values()]
        self._anchors = ahocorasick.Automaton()
        for kind_index, (anchors, _) in enumerate(KINDS.values()):
            for anchor in anchors:
                self._anchors.add_word(anchor, (kind_index, len(anchor)))
        self._anchors.make_automaton()

    def scan(self, text: str) -> list[Span]:
        """Return all PII spans, in code points, sorted by start. Different kinds may overlap."""
        consumed = [0] * len(KINDS)
        matches = []
        # Lowercase only ASCII characters so that offsets are preserved.
        for last_pos, (kind_index, length) in self._anchors.iter(
            text.encode().lower().decode()
        ):
            anchor = last_pos + 1 - length
            floor = consumed[kind_index]
            if anchor >= floor and (
                match := self._parsers[kind_index](text, anchor, last_pos + 1, floor)
            ):
                start, consumed[kind_index], is_valid = match
                if is_valid:
                    matches.append((start, kind_index, consumed[kind_index]))
        kind_names = list(KINDS)
        return [
            Span(kind_names[kind_index], start, end)
            for start, kind_index, end in sorted(matches)
        ]
