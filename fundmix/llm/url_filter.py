"""URL filtering by site rules, falling back to a weighted vocabulary when no rule matches."""

import string
from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmix.llm.batches import add_batch_columns, sanitize_text

# Total term weight at which a URL is blocked. Strict terms reach it on their own; lower-weight terms are soft.
STRICT_WEIGHT = 6

# Keywords for adult, gambling, drug, piracy and spam sites. It takes two or three soft terms to block a URL.
TERM_WEIGHTS = {
    term: weight
    for weight, terms in (
        (
            STRICT_WEIGHT,
            "porn porno xxx hentai camgirl camgirls milf bdsm viagra cialis levitra warez keygen",
        ),
        (
            3,
            "adult sex sexy nude nudes naked erotic escort escorts fetish hookup webcam cams dating",
        ),
        (
            3,
            "casino casinos poker bet bets betting slots jackpot roulette blackjack gambling lottery",
        ),
        (
            3,
            "pills pharmacy steroids payday replica torrent crack spam phishing malware ads",
        ),
        (2, "free cheap win bonus hot live girls cash loans prize click track farm"),
    )
    for term in terms.split()
}


class SiteRule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


class TermCounter:
    """A callable that returns the strict terms, soft terms and total term weight of each URL in a batch."""

    def __init__(self, vocabulary: Mapping[str, int]):
        self.weights = {term.lower(): weight for term, weight in vocabulary.items()}
        self.terms = ahocorasick.Automaton()
        for term in self.weights:
            self.terms.add_word(term, term)
        self.terms.make_automaton()

    def __call__(self, urls: pa.Array) -> list[list]:
        matches = [
            self._whole_terms(unquote(url).lower()) if self.weights else []
            for url in urls.to_pylist()
        ]
        return [
            [
                [term for term in terms if self.weights[term] >= STRICT_WEIGHT]
                for terms in matches
            ],
            [
                [term for term in terms if self.weights[term] < STRICT_WEIGHT]
                for terms in matches
            ],
            [sum(self.weights[term] for term in terms) for terms in matches],
        ]

    def _whole_terms(self, url: str) -> list[str]:
        """Return distinct terms that form a whole word, alone or concatenated: two in "freepoker", none in "essex"."""
        backpointers: dict[int, tuple[int, str]] = {}
        for last_idx, term in self.terms.iter(url):
            start = last_idx + 1 - len(term)
            if start in backpointers or not url[start - 1 : start].isalpha():
                backpointers.setdefault(last_idx + 1, (start, term))
        terms = set()
        for end in [end for end in backpointers if not url[end : end + 1].isalpha()]:
            while end in backpointers:
                end, term = backpointers.pop(end)
                terms.add(term)
        return sorted(terms)


def _match_longest_rule(rules: Sequence[SiteRule]) -> Column:
    """Return the name and verdict of the longest rule matching the ``host`` and ``path`` columns."""
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block"),
        )
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: Mapping[str, int] = TERM_WEIGHTS,
    url_col: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, ``rule`` and ``verdict``, which is ``allow`` or ``block``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``. The longest
    matching rule takes precedence, with ties going to a blocking rule. If no rule matches, ``rule`` is null and
    ``vocabulary_verdict`` applies: it blocks when the ``term_weight`` of the distinct ``strict_terms`` and
    ``soft_terms`` in the percent-decoded URL reaches ``STRICT_WEIGHT``.

    A null URL, or one without ``://``, has an empty host and path; a null or empty URL is allowed.

    URLs are never truncated, and no shuffle is needed. Returns one row per input row, including duplicates and
    rows with nulls; empty input gives empty output. Existing columns with the output names are overwritten.
    """
    schema = "strict_terms array<string>, soft_terms array<string>, term_weight bigint"
    host, path = (
        F.regexp_extract(sanitize_text(url_col), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    parsed = add_batch_columns(
        pages, sanitize_text(url_col), TermCounter(vocabulary), schema
    ).withColumns(
        {
            "vocabulary_verdict": F.when(
                F.col("term_weight") >= STRICT_WEIGHT, "block"
            ).otherwise("allow"),
            "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )
    rule = _match_longest_rule(rules)
    return parsed.withColumns(
        {
            "rule": rule["name"],
            "verdict": F.coalesce(rule["verdict"], "vocabulary_verdict"),
        }
    )
