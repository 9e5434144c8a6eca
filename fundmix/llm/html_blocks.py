"""Parse HTML into leaf text blocks and compute a feature vector for each block.

The parser tolerates malformed HTML and runs in linear time: unmatched end tags are ignored, unclosed elements end
with their parent, and an unclosed comment, script or tag consumes the rest of the page.
"""

import html
import re
import sys
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa

from fundmix.llm.ragged import segment_sums
from fundmix.llm.words import Words, raw_bytes

# HTML element categories: not rendered as text, void (no end tag) and inline.
_NON_RENDERED_TAGS = (
    "script style title textarea noscript template iframe noembed noframes svg".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label link mark meta nobr
    picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
# The open elements that each start tag implicitly closes. Any block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "option": {"option"},
}

# Tags and class, id or role keywords that mark an element as boilerplate or main content.
_BOILERPLATE_TAGS = set("aside button dialog footer form menu nav select".split())
_BOILERPLATE_WORDS = set(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies copyright dialog disqus foot footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo rail recommended related replies reply share sharing
    side sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget""".split()
)
_CONTENT_TAGS = {"article", "main"}
_CONTENT_WORDS = set("article articlebody content entry main post story".split())
# A class such as "has-sidebar" or "category-social" describes the page, not the element.
_MODIFIER_WORDS = {"category", "has", "no", "tag", "with", "without"}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?""",
    re.DOTALL,
)
_NON_RENDERED_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Cap at eight digits: that already exceeds the Unicode range, and Python rejects integers with thousands of digits.
_NUMERIC_CHARREF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# Feature vector dimensions: hashed tags and class words on the DOM path, hashed bag of words, and layout features.
_TAG_BITS = 192
_CLASS_BITS = 64
_WORD_BUCKETS = 32
_MEASURES = 12
_PATH_BITS = _TAG_BITS + _CLASS_BITS


class Zone(IntEnum):
    """An element's classification based on its markup: unmarked, main content or boilerplate (``FURNITURE``)."""

    UNMARKED = 0
    CONTENT = 1
    FURNITURE = 2


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``path`` is a bitset of the hashed tags and class words on its path from the root.

    The element contains the page's blocks from index ``first`` up to, but excluding, ``end``.
    """

    tag: str
    parent: "Element | None" = None
    path: int = 0
    zone: Zone = Zone.UNMARKED
    first: int = 0
    end: int = sys.maxsize


class Block(NamedTuple):
    """A run of text between block-level tags, with character references decoded and whitespace collapsed."""

    text: str
    link_share: float
    element: Element


def _hash_to_bit(token: str, num_bits: int = _TAG_BITS) -> int:
    return 1 << crc32(token.encode()) % num_bits


def _extract_attribute_words(attributes: str) -> set[str]:
    """Return the words in an element's class, id, role and itemprop, plus "hidden" if it is not displayed."""
    words = set()
    for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), "".join(value_groups)
        if name in ("class", "id", "role", "itemprop"):
            for label in value.split():
                parts = {word.lower() for word in _NAME_WORD_PATTERN.findall(label)}
                words |= set() if parts & _MODIFIER_WORDS else parts - {"hidden"}
        elif (
            name == "hidden"
            or name == "style"
            and "display:none" in value.replace(" ", "")
        ):
            words.add("hidden")
    return words


def _classify_zone(tag: str, words: set[str], parent_zone: Zone) -> Zone:
    if tag == "main":
        return Zone.CONTENT
    is_page_header = (
        (tag == "header" or "header" in words)
        and parent_zone != Zone.CONTENT
        and not words & _CONTENT_WORDS
    )
    if (
        tag in _BOILERPLATE_TAGS
        or words & _BOILERPLATE_WORDS
        or "hidden" in words
        or is_page_header
    ):
        return Zone.FURNITURE
    return (
        max(parent_zone, Zone.CONTENT)
        if tag in _CONTENT_TAGS or words & _CONTENT_WORDS
        else parent_zone
    )


class _BlockParser:
    """Tracks the stack of open elements in a page and collects its blocks. An inline tag shares its parent's element."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.open = [("", Element(""))]
        self.open_tags = Counter()
        self.pieces, self.linked = [], 0

    def text(self, raw: str) -> None:
        self.pieces.append(
            html.unescape(_NUMERIC_CHARREF_PATTERN.sub(r"&#\1", raw))
            if "&" in raw
            else raw
        )
        if self.open_tags["a"]:
            self.linked += len(self.pieces[-1])

    def end_block(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append(
                    Block(text, min(self.linked / len(text), 1), self.open[-1][1])
                )
            self.pieces, self.linked = [], 0

    def start_tag(self, tag: str, attributes: str) -> None:
        # The html, head and body tags are optional, so they carry no information about a block.
        if tag in ("br", "html", "head", "body"):
            return self.text(" ")
        words = _extract_attribute_words(attributes) if attributes else set()
        is_block = (
            tag not in _INLINE_TAGS
            or tag not in _VOID_TAGS
            and _classify_zone(tag, words, Zone.CONTENT) == Zone.FURNITURE
        )
        if tag == "a":
            self.end_tag("a")
        if tag not in _INLINE_TAGS:
            while (
                current_tag := self.open[-1][1].tag
            ) == "p" or current_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end_tag(current_tag)
        element = self.open[-1][1]
        if is_block:
            self.end_block()
            path = (
                element.path
                | _hash_to_bit(tag)
                | sum({_hash_to_bit(word, _CLASS_BITS) for word in words}) << _TAG_BITS
            )
            element = Element(
                tag,
                element,
                path,
                _classify_zone(tag, words, element.zone),
                len(self.blocks),
            )
        if tag not in _VOID_TAGS:
            self.open.append((tag, element))
            self.open_tags[tag] += 1

    def end_tag(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self.open_tags[tag]:
            if self.open[-1][1] is not self.open[-2][1]:
                self.end_block()
                self.open[-1][1].end = len(self.blocks)
            closed_tag, _ = self.open.pop()
            self.open_tags[closed_tag] -= 1


def parse_blocks(page: str) -> list[Block]:
    """Return the non-empty text blocks of a page in document order."""
    parser, position = _BlockParser(), 0
    while markup := _MARKUP_PATTERN.search(page, position):
        if markup.start() > position:
            parser.text(page[position : markup.start()])
        position = markup.end()
        tag = (markup[2] or "").lower()
        if markup[1]:
            parser.end_tag(tag)
        elif tag == "svg" and markup[3].endswith("/"):
            continue
        elif tag in _NON_RENDERED_END_PATTERNS:
            end_match = _NON_RENDERED_END_PATTERNS[tag].search(page, position)
            position = end_match.end() if end_match else len(page)
        elif tag:
            parser.start_tag(tag, markup[3])
    parser.text(page[position:])
    parser.end_block()
    return parser.blocks


def _compute_block_features(blocks: Sequence[Block]) -> list[tuple]:
    """Compute each block's zone, length, link density and position relative to the page's main text and headline."""
    zones = [block.element.zone for block in blocks]
    parents = [block.element.parent or block.element for block in blocks]
    content_lengths = [
        len(block.text) * (1 - block.link_share) * (zone != Zone.FURNITURE)
        for block, zone in zip(blocks, zones)
    ]
    content_share = Counter()
    total_length = sum(content_lengths) + 1
    for parent, length in zip(parents, content_lengths):
        content_share[parent] += length / total_length
    main_container = max(content_share, key=content_share.get)
    headline_container = next(
        (
            block.element
            for block, length in zip(blocks, content_lengths)
            if length and block.element.tag == "h1"
        ),
        main_container,
    )
    while (
        headline_container.parent
        and headline_container.end - headline_container.first == 1
    ):
        headline_container = headline_container.parent
    has_content_zone = Zone.CONTENT in zones
    article_bit = _hash_to_bit("article")
    has_article = any(
        block.element.path & article_bit
        for block, length in zip(blocks, content_lengths)
        if length
    )
    return [
        (
            zone == Zone.CONTENT,
            zone == Zone.FURNITURE,
            zone == Zone.UNMARKED and has_content_zone,
            has_article and not block.element.path & article_bit,
            len(block.text).bit_length() / 10,
            block.link_share,
            content_share[parent],
            content_share.get(parent.parent, 0),
            main_container.first <= block_idx < main_container.end,
            headline_container.first <= block_idx < headline_container.end,
            block_idx == parent.first,
            block_idx + 1 == min(parent.end, len(blocks)),
        )
        for block_idx, (block, zone, parent) in enumerate(zip(blocks, zones, parents))
    ]


def vectorize_blocks(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return a feature matrix with one row per block: its tag path, hashed bag of words and layout features."""
    blocks = [block for page in pages for block in page]
    paths = b"".join(
        (b.element.path | _hash_to_bit(f">{b.element.tag}")).to_bytes(_PATH_BITS // 8)
        for b in blocks
    )
    path_bits = np.unpackbits(np.frombuffer(paths, np.uint8)).reshape(-1, _PATH_BITS)

    words = Words(pa.array([block.text for block in blocks], pa.large_string()))
    word_bytes, offsets = raw_bytes(words.all)
    byte_hashes = word_bytes.astype(np.uint32) ** 3 * np.uint32(0x9E3779B1)
    bucket_idx = (
        words.text_numbers * _WORD_BUCKETS
        + (segment_sums(byte_hashes, offsets).astype(np.int64) >> 16) % _WORD_BUCKETS
    )
    term_freqs = (
        np.bincount(bucket_idx, minlength=len(blocks) * _WORD_BUCKETS).reshape(
            -1, _WORD_BUCKETS
        )
        / words.counts[:, None]
    )

    layout = np.array(
        [row for page in pages if page for row in _compute_block_features(page)],
        np.float32,
    ).reshape(-1, _MEASURES)
    return np.hstack([path_bits, term_freqs, 3 * layout], dtype=np.float32)
