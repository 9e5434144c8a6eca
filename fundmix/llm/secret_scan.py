"""Credential detection using one deterministic finite automaton (DFA) for all rules.

A single reverse pass over the bytes finds the start offsets of matches for every rule, at a cost independent of
the number of rules. A forward scan from only those offsets then finds where each match ends.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundmix.llm.automata import SENTINEL_BYTE, compile_matcher, compile_reverse_matcher
from fundmix.llm.batches import add_batch_columns, sanitize_text
from fundmix.llm.masking import mask_findings
from fundmix.llm.ragged import to_list_array
from fundmix.llm.words import code_points_between, raw_bytes


@dataclass(frozen=True)
class SecretRule:
    """A rule that matches the prefix pattern ``lead`` followed by the pattern ``secret``.

    A match is reported only if the secret is at least ``least_length`` bytes long.
    """

    kind: str
    lead: str
    secret: str
    least_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        "[A-Za-z0-9+/_.=-]+",
        12,
    ),
    SecretRule("access", "", "AKIA[A-Z0-9]+", 18),
    SecretRule("hex", "", "[0-9a-f]{16,}"),
)

# The published formats of widely used tokens and keys.
FORMAT_RULES = (
    SecretRule("github", "gh[pousr]_|github_pat_", "[A-Za-z0-9_]+", 36),
    SecretRule("gitlab", "glpat-", "[A-Za-z0-9_-]+", 20),
    SecretRule("slack", "xox[abprs]-", "[A-Za-z0-9-]+", 20),
    SecretRule("stripe", "[rs]k_live_", "[A-Za-z0-9]+", 24),
    SecretRule("google", "AIza", "[A-Za-z0-9_-]+", 35),
    SecretRule("jwt", "", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    SecretRule("bearer", "(?i:authorization: *bearer) +", "[A-Za-z0-9+/_.=-]+", 20),
    SecretRule("url_password", "://[A-Za-z0-9_.-]+:", r"[^\s/@]+@", 5),
    SecretRule(
        "private_key",
        "-----BEGIN [A-Z ]*PRIVATE KEY-----",
        r"[A-Za-z0-9+/=\r\n]+(-----END [A-Z ]+-----)?",
        32,
    ),
)

RULES = BASE_RULES + FORMAT_RULES


class SecretScanner:
    """Callable that applies compiled rules to a batch of texts and returns a column of matching spans."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        self.finder = compile_reverse_matcher(
            [f"(?:{rule.lead})(?:{rule.secret})" for rule in rules]
        )
        self.leads = [compile_matcher(rule.lead) for rule in rules]
        self.secrets = [compile_matcher(rule.secret) for rule in rules]
        if any(matcher.accepts[0] for matcher in self.secrets):
            raise ValueError("The secret of a rule must not match the empty text")

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        content, bounds = raw_bytes(texts)
        data = np.insert(content, bounds[1:], SENTINEL_BYTE)
        text_starts = bounds[:-1] + np.arange(len(texts))
        starts, rule_indices, ends = (
            np.array(sorted(self._matches(data.tobytes())), np.int64).reshape(-1, 3).T
        )
        text_indices = np.searchsorted(text_starts, starts, "right") - 1
        kinds = pa.array(
            [self.rules[rule_index].kind for rule_index in rule_indices], pa.string()
        )
        offsets = code_points_between(
            data, text_starts[text_indices], np.stack([starts, ends])
        )
        return [
            to_list_array(
                text_indices,
                pa.StructArray.from_arrays([kinds, *offsets], ["kind", "start", "end"]),
                len(texts),
            )
        ]

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        states = self.finder.states(data[::-1])[::-1]
        match_starts = np.flatnonzero((self.finder.accepts != 0).take(states))
        rule_masks = self.finder.accepts[states[match_starts]]
        for rule_index, rule in enumerate(self.rules):
            end = 0
            for start in match_starts[rule_masks >> rule_index & 1 == 1].tolist():
                if start >= end:
                    secret_start, end = self._secret_at(data, start, rule_index)
                    if end - secret_start >= rule.least_length:
                        yield start, rule_index, end

    def _secret_at(self, data: bytes, start: int, rule_index: int) -> tuple[int, int]:
        """Return the span of the longest secret after the longest prefix match that is followed by a secret."""
        prefix_ends = reversed(list(self.leads[rule_index].match_ends(data, start)))
        spans = (
            (
                prefix_end,
                max(self.secrets[rule_index].match_ends(data, prefix_end), default=0),
            )
            for prefix_end in prefix_ends
        )
        return next((secret_start, end) for secret_start, end in spans if end)


def find_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, text: str = "text"
) -> DataFrame:
    """Add a ``secrets`` column of (``kind``, ``start``, ``end``) credential spans, ordered by start and then rule.

    Offsets are in code points and ``end`` is exclusive. Each rule finds leftmost-longest, non-overlapping matches.
    A match whose secret is too short still consumes its input but is not reported. Matches of different rules
    may overlap. Null or empty text yields an empty array.

    Texts are never truncated and no shuffle is needed. Returns one row per input row, including duplicates and rows
    with nulls; empty input produces empty output. The output column overwrites an input column of the same name.
    """
    schema = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return add_batch_columns(
        documents, sanitize_text(text), SecretScanner(rules), schema
    )


def mask_secrets(
    documents: DataFrame, rules: Sequence[SecretRule] = RULES, text: str = "text"
) -> DataFrame:
    """Replace each span from :func:`find_secrets` with a placeholder for its kind, such as ``[ACCESS]``.

    Overlapping spans are merged into one placeholder. Null texts, empty texts, texts without matches and all other
    columns are unchanged. Texts are never truncated and no shuffle is needed. Returns one row per input row,
    including duplicates; empty input produces empty output.
    """
    return mask_findings(documents, SecretScanner(rules), text)
