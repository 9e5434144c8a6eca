"""Synthetic training pages for the block labeller: real words in random layouts, so every label is known.

A crawl sample covers few templates, and labels can only be derived for pages that use semantic tags. Synthetic
pages cover the remaining cases: named containers, anonymous containers and boilerplate inside an article.
"""

import html
import random
from collections.abc import Sequence

from fundmix.llm.html_blocks import Block, parse_blocks

# Sentinel prefixed to each main-text block and stripped after the page is parsed.
_MAIN_TEXT_MARKER = "\ue000"

# Maps each page section to its semantic tags and equivalent class names.
_PAGE_SECTIONS = {
    "article": ("article main", "content post entry-content story article-body main"),
    "header": ("header", "header masthead topbar site-header"),
    "menu": ("nav", "menu navbar breadcrumbs pagination"),
    "sidebar": ("aside", "sidebar widget related trending"),
    "advert": ("aside", "ad advert sponsored promo banner share"),
    "notice": ("dialog", "cookie-notice consent popup"),
    "form": ("form", "newsletter subscribe signup"),
    "comments": ("", "comments comment-list replies"),
    "footer": ("footer", "footer copyright site-footer"),
}

# Each template takes a comment's author and body.
_COMMENT_TEMPLATES = (
    "<div><div><a>{}</a></div><p>{}</p></div>",
    "<div><b>{}</b><p>{}</p></div>",
    "<li><h4>{}</h4><div>{}</div></li>",
    "<div><p>{}: {}</p></div>",
    "<p>{}: {}</p>",
)


class _PageGenerator:
    def __init__(self, words: Sequence[str], rng: random.Random):
        self.words, self.chance = words, rng
        self.anonymity = rng.choice([0, 0, 0.3, 0.6, 1, 1])
        self.comment_form = rng.choice(_COMMENT_TEMPLATES)
        self.plain_tags = rng.choice(
            [
                ["div"],
                ["div"],
                ["div", "section"],
                ["div", "section"],
                ["div", "td", "td"],
            ]
        )

    def phrase(self, min_words: int, max_words: int) -> str:
        return html.escape(
            " ".join(
                self.chance.choices(
                    self.words, k=self.chance.randint(min_words, max_words)
                )
            )
        )

    def several(self, builder, min_count: int, max_count: int) -> str:
        return "".join(
            builder() for _ in range(self.chance.randint(min_count, max_count))
        )

    def plain_box(self, inner_html: str) -> str:
        tag = self.chance.choice(self.plain_tags)
        class_attr = self.several(
            lambda: "".join(self.chance.choices("bcdfgklmxz", k=4)) + " ", 0, 2
        )
        container = f'<{tag} class="{class_attr}">{inner_html}</{tag}>'
        return f"<table><tr>{container}</tr></table>" if tag == "td" else container

    def box(self, section: str, inner_html: str, may_be_plain: bool = True) -> str:
        tags, class_names = map(str.split, _PAGE_SECTIONS[section])
        if may_be_plain and self.chance.random() < self.anonymity:
            return self.plain_box(inner_html)
        if tags and self.chance.random() < 0.5:
            tag = self.chance.choice(tags)
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{self.chance.choice(class_names)}">{inner_html}</div>'

    def links(self, max_words: int) -> str:
        list_tag, item_tag = self.chance.choice(
            [("ul", "li"), ("ul", "li"), ("div", "span"), ("p", "span"), ("div", "div")]
        )
        items = self.several(
            lambda: f"<{item_tag}><a>{self.phrase(1, max_words)}</a> </{item_tag}>",
            2,
            6,
        )
        return f"<{list_tag}>{items}</{list_tag}>"

    def note(self, min_words: int, max_words: int) -> str:
        text = self.phrase(min_words, max_words) + self.several(
            lambda: f" <a>{self.phrase(1, 3)}</a>", 0, 1
        )
        return self.chance.choice(
            ["<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "{}", "{}"]
        ).format(text)

    def comment(self) -> str:
        return self.comment_form.format(self.phrase(1, 2), self.phrase(3, 80))

    def furniture(self, section: str, may_be_plain: bool = True) -> str:
        heading = self.chance.choice(["", "", "<h2>{}</h2>", "<h3>{}</h3>"]).format(
            self.phrase(1, 3)
        )
        site_title = self.chance.choice(
            ["", "", "<h1>{}</h1>", "<h1><a>{}</a></h1>"]
        ).format(self.phrase(1, 3))
        button = self.chance.choice(["", "<button>{}</button>"]).format(
            self.phrase(1, 2)
        )
        builders = {
            "header": lambda: site_title
            + self.chance.choice([self.note(1, 8), self.links(2)]),
            "menu": lambda: self.links(2),
            "sidebar": lambda: heading
            + self.several(lambda: self.note(5, 60), 0, 2)
            + self.links(9),
            "advert": lambda: self.note(2, 25),
            "notice": lambda: self.note(8, 40) + button,
            "form": lambda: f"{heading}{self.note(3, 15)}<input>{button}",
            "comments": lambda: heading + self.several(self.comment, 1, 4),
            "footer": lambda: self.several(lambda: self.links(3), 0, 1)
            + self.note(3, 25),
        }
        return self.box(section, builders[section](), may_be_plain)

    def some_furniture(self, sections: str, probability: float) -> str:
        return "".join(
            self.furniture(section)
            for section in sections.split()
            if self.chance.random() < probability
        )

    def perhaps_boxed(self, inner_html: str, probability: float) -> str:
        return (
            self.plain_box(inner_html)
            if self.chance.random() < probability
            else inner_html
        )

    def main_block(self, tag: str, min_words: int, max_words: int) -> str:
        link = (
            f" <a>{self.phrase(1, 4)}</a> {self.phrase(2, 20)}"
            if self.chance.random() < 0.15
            else ""
        )
        return f"<{tag}>{_MAIN_TEXT_MARKER}{self.phrase(min_words, max_words)}{link}</{tag}>"

    def passages(self, paragraph_tag: str, count: int) -> str:
        """Generate a paragraph followed by ``count`` random article elements."""
        builder_weights = {
            lambda: self.main_block(paragraph_tag, 15, 150): 12,
            lambda: self.main_block(paragraph_tag, 1, 15): 5,
            lambda: self.main_block(self.chance.choice(["h2", "h3"]), 1, 8): 2,
            lambda: self.main_block(
                self.chance.choice(["blockquote", "pre"]), 5, 40
            ): 1,
            lambda: f"<blockquote>{self.main_block('p', 5, 40)}</blockquote>": 0.5,
            lambda: f"<ul>{self.several(lambda: self.main_block('li', 1, 20), 2, 4)}</ul>": 1,
            lambda: f"<table><tr>{self.several(lambda: self.main_block('td', 1, 6), 2, 4)}</tr></table>": 0.5,
            lambda: self.perhaps_boxed(self.links(6), 0.5): 0.5,
            lambda: self.furniture(
                self.chance.choice(["advert", "advert", "form", "sidebar"]), False
            ): 1.5,
        }
        builders = self.chance.choices(
            list(builder_weights), list(builder_weights.values()), k=count
        )
        return self.main_block(paragraph_tag, 1, 120) + "".join(
            builder() for builder in builders
        )

    def body(self) -> str:
        paragraph_tag = self.chance.choice(["p"] * 7 + ["div"])
        if self.chance.random() < 0.8:
            return self.passages(paragraph_tag, self.chance.choice([0, 1, 3, 6, 9, 18]))
        has_headings = self.chance.randint(0, 1)

        def build_subsection() -> str:
            return self.main_block("h2", 1, 8) * has_headings + self.passages(
                paragraph_tag, self.chance.randint(0, 2)
            )

        return self.several(lambda: self.plain_box(build_subsection()), 2, 5)

    def article(self) -> str:
        title = self.main_block(self.chance.choice(["h1"] * 4 + ["h2"]), 1, 12) * (
            self.chance.random() < 0.9
        )
        # Always mark comments inside an article: anonymous ones would be indistinguishable from its subsections.
        comments = (
            self.furniture("comments", may_be_plain=False)
            if self.chance.random() < 0.15
            else ""
        )
        body = self.perhaps_boxed(self.body(), 0.3) + comments
        layout_weights = {
            self.box("article", self.perhaps_boxed(title, 0.15) + body): 10,
            self.plain_box(title + self.box("article", body)): 1,
            self.links(2) + title + body: 1,
        }
        return self.chance.choices(list(layout_weights), list(layout_weights.values()))[
            0
        ]

    def page(self) -> str:
        main_html = self.some_furniture("sidebar advert", 0.25) + self.article()
        main_html += self.some_furniture("advert comments form sidebar", 0.35)
        body_html = self.some_furniture("notice", 0.2) + self.some_furniture(
            "header menu", 0.7
        )
        body_html += self.some_furniture("notice", 0.2)
        body_html += self.chance.choice(
            [
                main_html,
                main_html,
                self.plain_box(main_html),
                f"<main>{main_html}</main>",
            ]
        )
        body_html += self.some_furniture("footer", 0.8) + self.some_furniture(
            "notice", 0.1
        )
        return (
            f"<html><body>{self.perhaps_boxed(body_html, 0.3)}"
            if self.chance.random() < 0.95
            else self.article()
        )


def generate_synthetic_page(
    words: Sequence[str], rng: random.Random
) -> tuple[list[Block], list[bool]]:
    """Generate a random page from ``words`` and return its blocks and their labels (True for main text)."""
    blocks = parse_blocks(_PageGenerator(words, rng).page())
    labels = [block.text.startswith(_MAIN_TEXT_MARKER) for block in blocks]
    return [
        block._replace(text=block.text[is_main:])
        for block, is_main in zip(blocks, labels)
    ], labels
