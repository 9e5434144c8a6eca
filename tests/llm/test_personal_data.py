"""Tests for the PII parsers against reference regular expressions. All addresses and numbers are fake."""

import random
import re

import pyarrow as pa
import pytest

from fundmix.llm.personal_data import (
    BASE_RECOGNISERS,
    RECOGNISERS,
    PersonalDataScanner,
    find_personal_data,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column, documents


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    weighted = [
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        16 <= len(weighted) <= 19
        and sum(value - 9 * (value > 9) for value in weighted) % 10 == 0
    )


def by_regular_expressions(text: str) -> list[tuple]:
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        ("card", "[0-9]([ -]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def scan(*texts: str) -> list[list[tuple]]:
    return PersonalDataScanner(RECOGNISERS)(pa.array(texts))[0]


@pytest.mark.parametrize(
    "kind, pieces",
    [
        ("email", ["a", "Bc", "7", "@", ".", ".", "-", "+", "%", " ", "İ", "😀"]),
        ("ip", ["1", "0", "25", "255", "256", "0007", ".", ".", ".", "1.", " ", "x"]),
        ("card", ["4111", "1111", "0000", "59", "1", " ", "-", ".", "é"]),
        ("phone", ["+", "+1", "555", "12", " ", "(", ")", "-", ".", "@a.b", "x"]),
    ],
)
def test_base_recogniser_spans_match_reference_regexes(kind, pieces):
    rng = random.Random(2)
    base_kinds = {recogniser.kind for recogniser in BASE_RECOGNISERS}
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(2500)]
    actual = [
        [span for span in spans if span[0] in base_kinds] for spans in scan(*texts)
    ]
    assert actual == list(map(by_regular_expressions, texts))
    assert sum(span[0] == kind for spans in actual for span in spans) >= 20


@pytest.mark.parametrize(
    "text, kind, value",
    [
        (
            "Write to Nobody [at] example.org.",
            "masked_email",
            "Nobody [at] example.org",
        ),
        ("From 2001:DB8::8a2e:370:7334 today", "ipv6", "2001:DB8::8a2e:370:7334"),
        ("ftp://nobody:madeup@localhost/file", "url_account", "nobody:madeup"),
        ("At 221 Invented Acre Road, upstairs", "street", "221 Invented Acre Road"),
        ("Phone: (555) 555-0100.", "national_phone", "(555) 555-0100"),
        ("<a href='tel:5555550100'>", "national_phone", "5555550100"),
        ("Card number 3782 822463 10005", "short_card", "3782 822463 10005"),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 and more",
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("IBAN NO93 8601 1117 947", "iban", "NO93 8601 1117 947"),
        ("SSN 123-45-6789", "ssn", "123-45-6789"),
        ("Account no.: 0012-345678;", "account", "0012-345678"),
    ],
)
def test_detects_additional_pii_from_context_cues_and_url_schemes(text, kind, value):
    assert [
        (detected_kind, text[start:end]) for detected_kind, start, end in scan(text)[0]
    ] == [(kind, value)]


def test_no_false_positives_on_pii_like_text():
    texts = [
        "hotel 5555550100",
        "account 12",
        "IBAN GB83 WEST 1234 5698 7654 32",
        "SSN 000-45-6789",
        "at 12:30:45",
    ]
    texts += [
        "std::face::add",
        "https://example.org/@home",
        "5 down the road",
        "1.2.3.456",
        "a@b",
        "version 4.0.",
    ]
    assert scan(*texts) == [[]] * len(texts)


def test_handles_edge_case_and_backtracking_prone_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 300_000 + "@",
        "9" * 100_000 + ".1.1.1",
        "a:" * 50_000,
        "é " * 3_000_000 + "a@b.c",
    ]
    actual = collect_column(
        find_personal_data(documents(spark, texts)), "personal_data"
    )
    assert actual == [[]] * (len(texts) - 1) + [
        [{"kind": "email", "start": 6_000_000, "end": 6_000_005}]
    ]
