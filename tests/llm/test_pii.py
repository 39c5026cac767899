"""Tests for the anchor-expansion PII scanner, compared against regexes. All PII is synthetic."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playlore.llm.pii import find_personal_data, redact_personal_data
from playlore.llm.pii_parsers import Scanner
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_dataframe, collect_row_counts

SCANNER = Scanner()
FRAGMENTS = (
    *"@@...--  ++()a0159é🙂",
    *"255 256 0007 1.2 10.0.0.1 ann x.org 4111 411111111117 4111111111111111 5550100".split(),
)


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    reversed_digits = digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_spans_equal_valid_leftmost_regex_matches(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert SCANNER.scan(text) == sorted(expected, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("İ🙂 a@b.c@d.e", [("email", "a@b.c")]),
        ("999.1.1.1.2 and 1.2.3.4.5.6.7.8", [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]),
        ("7 4111 1111 1111 1111", []),
        ("+411111111117", [("phone", "+411111111117"), ("card", "411111111117")]),
        ("ftp://ann:sesame@host/ http://host:80/", [("login", "ann:sesame")]),
        ("Tel.: (030) 555-0100, hotel 5550100", [("local_phone", "(030) 555-0100")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32.",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83WEST12345698765432", []),
        ("Account no. 12345678; account 1234", [("account", "12345678")]),
        ("SSN is 123-45-6789, SSN 000-45-6789", [("ssn", "123-45-6789")]),
        ('auth_token = "f00d4cafe9"; a token: ordinary', [("secret", "f00d4cafe9")]),
        (generate_text(1, 500), []),
    ],
    ids=range(12),
)
def test_boundaries_and_validation(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in SCANNER.scan(text)
    ] == expected


@pytest.mark.parametrize("unit", ["a", "1", "@a", "+1", "999.", "token=", "://"])
def test_detects_pii_after_long_repeated_prefix(unit):
    text = unit * 20_000 + " at ann@example.org"
    assert SCANNER.scan(text)[-1] == ("email", len(text) - 15, len(text))


def test_detection_and_redaction_handle_edge_case_rows(spark):
    long_text = generate_text(1, 400_000)
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS)]
    rows = [
        *clean_rows,
        (None, "🙂 +411111111117 or 10.0.0.1!"),
        (20, f"{long_text} a@b.cd"),
    ]
    docs_df = with_conflicting_columns(
        create_dataframe(spark, DOCS_SCHEMA, rows), "pii_spans"
    )

    scanned_df = find_personal_data(docs_df)
    assert_conflicting_columns_preserved(scanned_df)
    assert {row.doc_id: row.pii_spans for row in scanned_df.collect()} == {
        **{doc_id: [] for doc_id, _ in clean_rows},
        None: [("phone", 2, 15), ("card", 3, 15), ("ip", 19, 27)],
        20: [("email", len(long_text) + 1, len(long_text) + 7)],
    }
    expected_redacted = Counter(
        [*clean_rows, (None, "🙂 [PHONE] or [IP]!"), (20, f"{long_text} [EMAIL]")]
    )
    assert (
        collect_row_counts(redact_personal_data(docs_df), "doc_id", "text")
        == expected_redacted
    )
    assert redact_personal_data(find_personal_data(docs_df.limit(0))).collect() == []
