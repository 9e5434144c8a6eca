"""Tests for the secret-scanning automata against Python regular expressions. All keys and passwords are fake."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundmix.llm.automata import compile_matcher, compile_reverse_matcher
from fundmix.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    SecretScanner,
    find_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column, documents

PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", ".", "(?i:A)"]),
    lambda inner: st.builds("{}{}".format, inner, inner)
    | st.builds("(?:{}|{})".format, inner, inner)
    | st.builds(
        "({}){}".format, inner, st.sampled_from(["*", "+", "?", "{2}", "{1,2}", "{2,}"])
    ),
    max_leaves=5,
)


def by_regular_expressions(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def as_tuples(column: list) -> list[list[tuple]]:
    return [[tuple(span.values()) for span in spans] for spans in column]


@pytest.fixture(scope="module")
def scan():
    scanner = SecretScanner(RULES)
    return lambda texts: as_tuples(scanner(pa.array(texts))[0].to_pylist())


@settings(deadline=None, max_examples=60)
@given(PATTERNS, PATTERNS, st.text("abc", max_size=7))
def test_automata_match_python_regexes(pattern, other_pattern, text):
    expected_ends = [
        end for end in range(len(text) + 1) if re.fullmatch(pattern, text[:end])
    ]
    assert (
        list(compile_matcher(pattern).match_ends(text.encode() + b"\xff", 0))
        == expected_ends
    )
    reverse_matcher = compile_reverse_matcher([pattern, other_pattern])
    expected_masks = [
        bool(re.match(pattern, text[i:])) + 2 * bool(re.match(other_pattern, text[i:]))
        for i in range(len(text))
    ]
    assert (
        reverse_matcher.accepts[reverse_matcher.states(text.encode()[::-1])][
            ::-1
        ].tolist()
        == expected_masks
    )


def test_automata_are_minimal():
    # Four states track the matched prefix of "abb"; the fifth is the dead state.
    assert (
        len(compile_matcher("(a|b)*abb").accepts)
        == len(compile_matcher("(a*b*)*ab{2}|abb").accepts)
        == 5
    )


@pytest.mark.parametrize("secret", [r"(a)\1", "a(?=b)", r"\ba", "a+?", "a*"])
def test_rejects_rules_with_unsupported_patterns(secret):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("kind", "", secret)])


def test_base_rule_spans_match_reference_regexes(scan):
    rng = random.Random(1)
    pieces = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "'",
    ]
    pieces += ["AKIA", "0123ABCD", "abcdef01"]
    texts = [
        "".join(rng.choices([*pieces, "é", "😀", "\n", "x"], k=rng.randint(0, 60)))
        for _ in range(4000)
    ]
    texts += [
        "token=token: abcdefghijklmnop",
        "secret" + " " * 3000 + "=" + "f" * 5000,
        "AKIA" * 2000,
        "abcdef01",
    ] * 2
    base_kinds = {rule.kind for rule in BASE_RULES}
    actual = [
        [span for span in spans if span[0] in base_kinds] for spans in scan(texts)
    ]
    assert actual == list(map(by_regular_expressions, texts))
    assert {kind for spans in actual[:4000] for kind, _, _ in spans} == base_kinds


@pytest.mark.parametrize(
    "kind, secret",
    [
        ("github", "ghp_" + "Zz9" * 12),
        ("gitlab", "glpat-" + "Zz" * 10),
        ("slack", "xoxb-" + "9-Zz" * 6),
        ("stripe", "sk_live_" + "Zz" * 12),
        ("google", "AIza" + "Zz_-9" * 7),
        ("jwt", f"eyJ{'Z' * 12}.eyJ{'z' * 12}.{'Q' * 12}"),
        ("bearer", "Authorization: Bearer " + "Zz" * 10),
        ("url_password", "://nobody:madeup@"),
        (
            "private_key",
            f"-----BEGIN EC PRIVATE KEY-----\n{'Zz' * 32}\n-----END EC PRIVATE KEY-----",
        ),
    ],
)
def test_detects_known_formats_and_ignores_truncated_secrets(scan, kind, secret):
    assert scan([f"é {secret} é", f"é {secret[:10]} é"]) == [
        [(kind, 2, 2 + len(secret))],
        [],
    ]


def test_handles_edge_case_and_very_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "é " * 3_000_000 + "passwd = 0123456789abcdef"]
    actual = as_tuples(collect_column(find_secrets(documents(spark, texts)), "secrets"))
    assert actual == [[]] * (len(texts) - 3) + [[("hex", 0, 100_000)], [], actual[-1]]
    assert actual[-1] == [
        ("assign", 6_000_000, 6_000_025),
        ("hex", 6_000_009, 6_000_025),
    ]
