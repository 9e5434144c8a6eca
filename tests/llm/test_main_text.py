"""Tests for HTML block parsing, LSTM gradients and main text extraction on held-out synthetic pages."""

import random
from dataclasses import astuple

import numpy as np
import pytest

from fundmix.llm.html_blocks import vectorize_blocks, parse_blocks
from fundmix.llm.layouts import generate_synthetic_page
from fundmix.llm.lstm import BiLstm, train_lstm
from fundmix.llm.main_text import extract_main_text, train_block_labeller
from fundmix.llm.ragged import lengths_to_bounds
from fundmix.llm.tables import read_table
from tests.llm.corpus import collect_column, generate_words

TITLE, *PARAGRAPHS = [
    " ".join(generate_words(random.Random(size), size)) for size in (6, 70, 12, 45)
]
ARTICLE_HTML = f"<h1>{TITLE}</h1>" + "".join(
    f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS
)
UNRELATED_TEXT = " ".join(generate_words(random.Random(0), 30))
NAV_LINKS_HTML = (
    "<ul><li><a href=/>Home</a><li><a href='/a>b'>About us</a><li><a>Contact</a></ul>"
)

LAYOUTS = [
    f"""<header><h1><a>Site</a></h1><p>A motto</p></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article>
    <section id="comments"><h2>Replies</h2><article><div class="content"><p>{UNRELATED_TEXT}</p></div></article></section></main>
    <aside><p>{UNRELATED_TEXT}</p></aside><footer>{UNRELATED_TEXT}</footer>""",
    f"""<body class="single sidebar-right"><div class="cookieBanner">{UNRELATED_TEXT}<button>OK</button></div>
    <div id="page" class="has-sidebar"><div class="post-body">{ARTICLE_HTML}<div class="ad-slot"><p>{UNRELATED_TEXT}</p></div>
    <form><label>Your address</label><input></form></div><div id="sidebar"><p>{UNRELATED_TEXT}</p>{NAV_LINKS_HTML}</div></div>""",
    f"<div><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div>"
    "<div>Small print <a>Terms</a></div></div>",
    f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Small print <a>Terms</a></table>",
    f"<article><header><h1>{TITLE}</h1></header>{''.join(f'<div>{text}</div>' for text in PARAGRAPHS)}<footer>Tags",
    f"<form id=whole><div class=menu>{NAV_LINKS_HTML}</div><main>{ARTICLE_HTML}<p hidden>{UNRELATED_TEXT}</p></main></form>",
    ARTICLE_HTML,
]


@pytest.fixture(scope="module")
def labeller(spark, small_sample_dir):
    return train_block_labeller(read_table(spark, small_sample_dir, "pages"))


def extract_texts(spark, labeller, html_pages):
    pages_df = spark.createDataFrame(
        list(enumerate(html_pages)), "page_id bigint, html string"
    )
    return collect_column(extract_main_text(pages_df, labeller), "text", "page_id")


@pytest.mark.parametrize(
    "page, texts",
    [
        (
            "<p> a\n <b>b</b>c<br>d &amp;&nbsp;&#233;&lt;p&gt;<p>e",
            ["a bc d & é<p>", "e"],
        ),
        (
            "<title>t</title><script>'</p>'</SCRIPT ><style>p{}</style><!-- <p>x --><?x?>a",
            ["a"],
        ),
        ("<div>a<p>b</div>c</span></div>d", ["a", "b", "cd"]),
        ("<p title='>' class=it's>1 < 2 > 0", ["1 < 2 > 0"]),
        ("<p>an <svg><text>icon</text></svg>icon <svg/>in line", ["an icon in line"]),
        ("a<!-- open", ["a"]),
        ("a<script>open", ["a"]),
        ("a<p class='open", ["a"]),
        ("a&#" + "9" * 5000 + ";", ["a\ufffd"]),
        ("<div>" * 30_000 + "deep" + "</b>" * 30_000, ["deep"]),
        ('<a b="' * 30_000, []),
    ],
    ids=lambda value: str(value)[:30],
)
def test_parses_blocks_from_valid_and_malformed_html(page, texts):
    assert [block.text for block in parse_blocks(page)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    bounds = lengths_to_bounds([3, 0, 1, 4])
    network = BiLstm(
        *(
            rng.normal(0, 0.5, weights.shape)
            for weights in astuple(BiLstm.untrained(3, 2, rng))
        )
    )
    inputs = rng.normal(size=(8, 3))
    labels = rng.integers(2, size=8)
    for weights, gradients in zip(
        vars(network).values(), astuple(network.gradients(inputs, bounds, labels))
    ):
        for index in np.ndindex(weights.shape):
            losses = []
            for delta in (1e-6, -2e-6, 1e-6):
                weights[index] += delta
                losses.append(
                    -np.log(
                        np.abs(1 - labels - network.probabilities(inputs, bounds))
                    ).mean()
                )
            assert gradients[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-7
            )


def test_lstm_learns_bidirectional_context():
    markers = np.random.default_rng(4).random((1200, 8)) < 0.25
    is_between = (np.cumsum(markers, axis=1) > 0) & (
        np.cumsum(markers[:, ::-1], axis=1)[:, ::-1] > 0
    )
    inputs = 3 * markers.reshape(-1, 1).astype(np.float32)
    labels = is_between.ravel()
    network = train_lstm(inputs[:8000], lengths_to_bounds([8] * 1000), labels[:8000])
    assert (
        (network.probabilities(inputs[8000:], lengths_to_bounds([8] * 200)) >= 0.5)
        == labels[8000:]
    ).mean() > 0.98


def test_held_out_layouts_are_labelled_accurately(labeller):
    rng = random.Random(99)
    pages, labels = zip(
        *(generate_synthetic_page(UNRELATED_TEXT.split(), rng) for _ in range(200))
    )
    predicted = (
        labeller.probabilities(
            vectorize_blocks(pages), lengths_to_bounds([len(page) for page in pages])
        )
        >= 0.5
    )
    assert (predicted == np.concatenate(labels)).mean() > 0.97


def test_extracts_only_article_text_from_handwritten_layouts(spark, labeller):
    assert extract_texts(spark, labeller, LAYOUTS) == [
        "\n".join([TITLE, *PARAGRAPHS])
    ] * len(LAYOUTS)


def test_handles_empty_and_very_long_pages(spark, labeller):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<p>{TITLE}' * 20_000}</article><footer>{UNRELATED_TEXT}</footer>"
    html_pages = [None, "", "<html></html>", f"<nav>{NAV_LINKS_HTML}</nav>", long_page]
    assert extract_texts(spark, labeller, html_pages) == [
        "",
        "",
        "",
        "",
        "\n".join([TITLE] * 20_000),
    ]
