"""Personal data (PII) detection by anchor expansion.

A single Aho-Corasick pass finds the anchors: at signs, digits, URI schemes and keywords that precede an identifier.
A small parser for each kind then expands its anchor into a span and validates it. No parser backtracks, so run time
is linear in the text length, even on input that makes the equivalent regular expressions quadratic.
"""

import ipaddress
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fundmix.llm.batches import add_batch_columns, sanitize_text
from fundmix.llm.masking import mask_findings

# Parsers receive text with A-Z already lowercased.
_DIGITS = frozenset(string.digits)
_LETTERS = frozenset(string.ascii_lowercase)
_ALPHANUMERIC = _DIGITS | _LETTERS
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | set("-")
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | set("._%+-")
_PHONE_CHARS = _DIGITS | set(" ().-")
_IPV6_CHARS = _DIGITS | set("abcdef:")
_KEYWORD_SEPARATORS = frozenset(" \t:=#.\"'")


class ParseResult(NamedTuple):
    """A parsed span. Scanning for the same kind resumes at ``end``, whether or not the span is valid."""

    start: int
    end: int
    is_valid: bool


@dataclass(frozen=True)
class Recogniser:
    """The anchors and parser for one kind of personal data.

    ``parse(text, start, end, floor)`` expands the anchor at ``start:end``, going no further left than ``floor``.
    """

    kind: str
    anchors: Sequence[str]
    parse: Callable[[str, int, int, int], ParseResult | None]


def _scan_forward(text: str, position: int, allowed: frozenset[str]) -> int:
    while position < len(text) and text[position] in allowed:
        position += 1
    return position


def _scan_backward(
    text: str, position: int, allowed: frozenset[str], floor: int
) -> int:
    while position > floor and text[position - 1] in allowed:
        position -= 1
    return position


def _parse_groups(
    text: str, start: int, allowed: frozenset[str], separators: str, most: int = -1
) -> tuple[list[str], int]:
    """Parse groups of allowed characters delimited by single separators. Return the groups and the end offset."""
    groups, end = [], start
    while len(groups) != most and (stop := _scan_forward(text, start, allowed)) > start:
        groups.append(text[start:stop])
        end, start = stop, stop + 1
        if end == len(text) or text[end] not in separators:
            break
    return groups, end


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _parse_email(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    start = _scan_backward(text, at, _EMAIL_LOCAL_CHARS, floor)
    labels, end = _parse_groups(text, after, _DOMAIN_LABEL_CHARS, ".")
    return ParseResult(start, end, True) if start < at and len(labels) > 1 else None


def _parse_ipv4(text: str, at: int, after: int, floor: int) -> ParseResult | None:
    start = _scan_backward(text, at, _DIGITS, floor)
    octets, end = _parse_groups(text, start, _DIGITS, ".", most=4)
    in_range = all(
        not octet[:-3].strip("0") and int(octet[-3:]) <= 255 for octet in octets
    )
    return ParseResult(start, end, in_range) if len(octets) == 4 else None


def _parse_card(text: str, at: int, after: int, floor: int) -> ParseResult:
    groups, end = _parse_groups(text, at, _DIGITS, " -")
    digits = "".join(groups)
    return ParseResult(at, end, 16 <= len(digits) <= 19 and _passes_luhn(digits))


def _scan_phone_digits(text: str, start: int) -> tuple[int, int]:
    """Return the end offset and digit count of the phone number at ``start``."""
    number = text[start : _scan_forward(text, start, _PHONE_CHARS)].rstrip(" ().-")
    return start + len(number), sum(character in _DIGITS for character in number)


def _parse_phone(text: str, at: int, after: int, floor: int) -> ParseResult:
    end, n_digits = _scan_phone_digits(text, at + 1)
    return ParseResult(at, end, 8 <= n_digits <= 15)


def _parse_ipv6(text: str, at: int, after: int, floor: int) -> ParseResult:
    start = _scan_backward(text, at, _IPV6_CHARS, floor)
    end = _scan_forward(text, after, _IPV6_CHARS)
    address = text[start:end]
    has_word_boundaries = not (
        text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
    )
    try:
        return ParseResult(
            start,
            end,
            has_word_boundaries
            and len(address) >= 10
            and bool(ipaddress.IPv6Address(address)),
        )
    except ValueError:
        return ParseResult(start, end, False)


def _parse_url_userinfo(text: str, at: int, after: int, floor: int) -> ParseResult:
    parts, end = _parse_groups(text, after, _EMAIL_LOCAL_CHARS, ":", most=2)
    return ParseResult(after, end, bool(parts) and text.startswith("@", end))


def _parse_street_address(
    text: str, at: int, after: int, floor: int
) -> ParseResult | None:
    """Parse a house number and a one- or two-word street name before a suffix such as "street"."""
    if text[after : after + 1].isalnum():
        return None
    for _ in range(2):
        word_start = _scan_backward(text, at, _ALPHANUMERIC, floor)
        if (
            at - word_start < 3
            or text[word_start:at] == "the"
            or text[word_start - 1 : word_start] != " "
        ):
            return None
        at = word_start - 1
        number_start = _scan_backward(text, at, _DIGITS, floor)
        if (
            0 < at - number_start <= 5
            and not text[number_start - 1 : number_start].isalnum()
        ):
            return ParseResult(number_start, after, True)
    return None


def _make_keyword_parser(
    parse_value: Callable[[str, int], ParseResult],
) -> Callable[[str, int, int, int], ParseResult | None]:
    """Build a parser for the value that follows a keyword, as in ``Account no.: 12345678``."""

    def parse(text: str, at: int, after: int, floor: int) -> ParseResult | None:
        if text[at - 1 : at].isalnum() or text[after : after + 1].isalpha():
            return None
        start = _scan_forward(text, after, _KEYWORD_SEPARATORS)
        word_end = _scan_forward(text, start, _LETTERS)
        if (
            text[start:word_end] in ("number", "no", "nr")
            and text[word_end : word_end + 1] in _KEYWORD_SEPARATORS
        ):
            start = _scan_forward(text, word_end, _KEYWORD_SEPARATORS)
        result = parse_value(text, start)
        return result if result.is_valid else None

    return parse


def _parse_national_phone(text: str, start: int) -> ParseResult:
    end, n_digits = _scan_phone_digits(text, start)
    return ParseResult(start, end, 7 <= n_digits <= 15)


def _parse_short_card(text: str, start: int) -> ParseResult:
    groups, end = _parse_groups(text, start, _DIGITS, " -")
    digits = "".join(groups)
    return ParseResult(start, end, 13 <= len(digits) <= 15 and _passes_luhn(digits))


def _parse_iban(text: str, start: int) -> ParseResult:
    """Parse the longest sequence of groups that passes the ISO 13616 mod-97 checksum."""
    groups, _ = _parse_groups(text, start, _ALPHANUMERIC, " ", most=9)
    while groups:
        iban = "".join(groups)
        has_valid_format = (
            15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit()
        )
        if (
            has_valid_format
            and int(
                "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
            )
            % 97
            == 1
        ):
            break
        groups.pop()
    return ParseResult(start, start + len(" ".join(groups)), bool(groups))


def _parse_ssn(text: str, start: int) -> ParseResult:
    groups, end = _parse_groups(text, start, _DIGITS, " -", most=3)
    digits = "".join(groups)
    area = digits[:3]
    group = digits[3:5]
    serial = digits[5:]
    in_range = (
        "000" < area < "900" and area != "666" and group != "00" and serial != "0000"
    )
    return ParseResult(start, end, len(digits) == 9 and in_range)


def _parse_account_number(text: str, start: int) -> ParseResult:
    groups, end = _parse_groups(text, start, _DIGITS, "-")
    return ParseResult(start, end, 6 <= sum(map(len, groups)) <= 17)


BASE_RECOGNISERS = (
    Recogniser("email", ["@"], _parse_email),
    Recogniser("ip", [f"{digit}." for digit in string.digits], _parse_ipv4),
    Recogniser("card", list(string.digits), _parse_card),
    Recogniser("phone", [f"+{digit}" for digit in string.digits], _parse_phone),
)

RECOGNISERS = BASE_RECOGNISERS + (
    Recogniser("masked_email", ["[at]", "(at)", " [at] ", " (at) "], _parse_email),
    Recogniser(
        "ipv6", [f"{digit}:" for digit in string.digits + "abcdef"], _parse_ipv6
    ),
    Recogniser("url_account", ["://"], _parse_url_userinfo),
    Recogniser(
        "street",
        [" street", " avenue", " road", " boulevard", " lane"],
        _parse_street_address,
    ),
    Recogniser(
        "national_phone",
        ["tel", "sms", "fax", "phone", "telephone", "mobile"],
        _make_keyword_parser(_parse_national_phone),
    ),
    Recogniser(
        "short_card", ["card", "amex", "visa"], _make_keyword_parser(_parse_short_card)
    ),
    Recogniser("iban", ["iban"], _make_keyword_parser(_parse_iban)),
    Recogniser("ssn", ["ssn", "social security"], _make_keyword_parser(_parse_ssn)),
    Recogniser(
        "account",
        ["account", "acct", "konto", "compte", "cuenta"],
        _make_keyword_parser(_parse_account_number),
    ),
)


class PersonalDataScanner:
    """Callable that scans a batch of texts and returns a column of personal data spans."""

    def __init__(self, recognisers: Sequence[Recogniser]):
        self.recognisers = recognisers
        indices_by_anchor = defaultdict(list)
        for index, recogniser in enumerate(recognisers):
            for anchor in recogniser.anchors:
                indices_by_anchor[anchor].append(index)
        self.anchors = ahocorasick.Automaton()
        for anchor, recogniser_indices in indices_by_anchor.items():
            self.anchors.add_word(anchor, (len(anchor), recogniser_indices))
        self.anchors.make_automaton()

    def __call__(self, texts: pa.Array) -> list[list]:
        return [[self._spans(text) for text in pc.ascii_lower(texts).to_pylist()]]

    def _spans(self, text: str) -> list[tuple[str, int, int]]:
        spans = []
        resume_offsets = [0] * len(self.recognisers)
        for last_position, (length, recogniser_indices) in self.anchors.iter(text):
            at = last_position + 1 - length
            for index in recogniser_indices:
                floor = resume_offsets[index]
                if at >= floor and (
                    result := self.recognisers[index].parse(
                        text, at, last_position + 1, floor
                    )
                ):
                    resume_offsets[index] = result.end
                    if result.is_valid:
                        spans.append((index, result.start, result.end))
        return [
            (self.recognisers[index].kind, start, end)
            for index, start, end in sorted(spans)
        ]


def find_personal_data(
    documents: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    text: str = "text",
) -> DataFrame:
    """Add a ``personal_data`` column of (``kind``, ``start``, ``end``) spans, ordered by recogniser and then start.

    Offsets are in code points and ``end`` is exclusive. Spans of the same kind are leftmost and non-overlapping,
    and a number that fails validation is not rescanned for a shorter match. Spans of different kinds may overlap.
    Null or empty text yields an empty array.

    Texts are never truncated and no shuffle is needed. Returns one row per input row, including duplicates and rows
    with nulls; empty input produces empty output. The output column overwrites an input column of the same name.
    """
    schema = "personal_data array<struct<kind: string, start: bigint, end: bigint>>"
    return add_batch_columns(
        documents, sanitize_text(text), PersonalDataScanner(recognisers), schema
    )


def mask_personal_data(
    documents: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    text: str = "text",
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Null texts, empty texts, texts without matches and all other
    columns are unchanged. Texts are never truncated and no shuffle is needed. Returns one row per input row,
    including duplicates; empty input produces empty output.
    """
    return mask_findings(documents, PersonalDataScanner(recognisers), text)
