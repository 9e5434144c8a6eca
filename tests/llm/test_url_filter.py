"""Tests for URL filtering by site rules and weighted terms, using synthetic URLs."""

import pyarrow as pa
import pytest

from fundmix.llm.queries import SITE_RULES
from fundmix.llm.url_filter import (
    STRICT_WEIGHT,
    TERM_WEIGHTS,
    SiteRule,
    TermCounter,
    classify_urls,
)
from tests.compare import assert_same_rows


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_applies_longest_matching_rule_and_falls_back_to_term_weights(spark):
    expected = [
        ("https://Shop.COM/x?q=/en/", "shop.com", "/x", "com/", "allow"),
        ("https://porn.com/", "porn.com", "/", "com/", "allow"),
        (
            "https://a.example.com/en/1#top",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        ("https://example.com/en/", "example.com", "/en/", "example.com/en/", "block"),
        (
            "https://m.www.example.com/en/1",
            "m.www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com?/en/", "example.com", "", None, "allow"),
        ("http://É.net/fr/a://b", "É.net", "/fr/a://b", "net/fr/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("http://a.net/de/xxx", "a.net", "/de/xxx", None, "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    classified_df = classify_urls(
        make_urls_df(spark, [row[0] for row in expected]), SITE_RULES
    )
    assert_same_rows(
        classified_df.select("url", "host", "path", "rule", "verdict"), expected
    )


@pytest.mark.parametrize(
    "url, strict, soft, is_rejected",
    [
        ("http://example.org/PORN2", ["porn"], [], True),
        ("http://example.org/%70orn", ["porn"], [], True),
        ("http://essex.example.org/alphabet/sextant", [], [], False),
        ("http://example.org/poker/poker/poker", [], ["poker"], False),
        ("http://casino.example.org/poker", [], ["casino", "poker"], True),
        ("http://livecasinobets.example.org", [], ["bets", "casino", "live"], True),
        ("http://example.org/free-live-music", [], ["free", "live"], False),
        ("http://example.org/win_free_cash", [], ["cash", "free", "win"], True),
        ("bet" * 100_000 + "a", [], [], False),
    ],
    ids=lambda value: str(value)[:40],
)
def test_terms_count_once_and_only_as_whole_words(url, strict, soft, is_rejected):
    [actual_strict], [actual_soft], [weight] = TermCounter(TERM_WEIGHTS)(
        pa.array([url])
    )
    assert (actual_strict, actual_soft, weight >= STRICT_WEIGHT) == (
        strict,
        soft,
        is_rejected,
    )


def test_block_rule_wins_ties_and_empty_vocabulary_allows_unmatched_urls(spark):
    rules = [SiteRule("allow", "a.org", "/"), SiteRule("block", "org", "/b/")]
    classified_df = classify_urls(
        make_urls_df(spark, ["http://a.org/b/", "http://c.org/xxx"]), rules, {}
    )
    assert_same_rows(
        classified_df.select("rule", "verdict"), [("org/b/", "block"), (None, "allow")]
    )
