"""Main text extraction from web pages with a recurrent block labeller, based on Leonhardt, Anand and Khosla (2020).

A page is represented as a sequence of leaf blocks. A bidirectional LSTM runs over their tag-path and hashed-word
vectors, so each block is classified in the context of the whole page.
"""

import random
from collections.abc import Sequence
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmix.llm.batches import add_batch_columns, sanitize_text
from fundmix.llm.html_blocks import Block, Zone, vectorize_blocks, parse_blocks
from fundmix.llm.layouts import generate_synthetic_page
from fundmix.llm.lstm import BiLstm, train_lstm
from fundmix.llm.ragged import lengths_to_bounds, slice_by_budget
from fundmix.llm.sampling import hash_sample

# Maximum page count and page size for the hash-based training sample.
SAMPLE_PAGES = 200
SAMPLE_PAGE_BYTES = 2**18

SYNTHETIC_PAGES = 1200

_BLOCKS_PER_BATCH = 2**14


def fit_block_labeller(
    pages: Sequence[tuple[Sequence[Block], Sequence[bool]]],
) -> BiLstm:
    """Fit a block labeller on pages given as their :func:`parse_blocks` output and a main-text label per block."""
    blocks, labels = zip(*(page for page in pages if page[0]))
    bounds = lengths_to_bounds([len(page) for page in blocks])
    return train_lstm(
        vectorize_blocks(blocks), bounds, np.concatenate(labels).astype(np.float32)
    )


def train_block_labeller(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    synthetic_pages: int = SYNTHETIC_PAGES,
    html: str = "html",
) -> BiLstm:
    """Train a block labeller without manual labels, on a sample of at most ``sample_pages`` pages.

    A sampled page is labelled from its markup if that marks every block as content or boilerplate. The sample's
    words are also used to generate ``synthetic_pages`` random pages, the only training data if the input is empty.
    """
    html_or_empty = F.when(
        F.octet_length(html) <= SAMPLE_PAGE_BYTES, sanitize_text(html)
    ).otherwise("")
    sample_df = hash_sample(
        pages.select(html_or_empty.alias("html")), "html", sample_pages
    )
    parsed_pages = [parse_blocks(row.html) for row in sample_df.collect()]
    marked_pages = [
        page
        for page in parsed_pages
        if all(block.element.zone != Zone.UNMARKED for block in page)
    ]
    real_examples = [
        (page, [block.element.zone == Zone.CONTENT for block in page])
        for page in marked_pages
    ]
    words = [
        word
        for page in parsed_pages
        for block in page
        for word in block.text.split()
        if word.isprintable()
    ]
    rng = random.Random(0)
    synthetic_examples = [
        generate_synthetic_page(words or ["text"], rng) for _ in range(synthetic_pages)
    ]
    return fit_block_labeller(real_examples + synthetic_examples)


def _extract_batch(labeller: BiLstm, sources: pa.Array) -> list:
    pages = [parse_blocks(source) for source in sources.to_pylist()]
    texts = []
    main_block_counts = []
    block_counts = np.array([len(page) for page in pages])
    for batch in slice_by_budget(block_counts, _BLOCKS_PER_BATCH):
        bounds = lengths_to_bounds(block_counts[batch])
        is_main = labeller.probabilities(vectorize_blocks(pages[batch]), bounds) >= 0.5
        for page, main_mask in zip(pages[batch], np.split(is_main, bounds[1:-1])):
            texts.append("\n".join(block.text for block in compress(page, main_mask)))
            main_block_counts.append(main_mask.sum())
    return [texts, [len(text) for text in texts], block_counts, main_block_counts]


def extract_main_text(
    pages: DataFrame, labeller: BiLstm, html: str = "html"
) -> DataFrame:
    """Extract each page's main text, adding ``text``, ``n_chars``, ``n_blocks`` and ``n_main_blocks`` columns.

    ``text`` contains the main-text blocks in page order, one per line, with character references decoded and
    whitespace collapsed. ``n_chars`` is its length in code points. Pages that are null, empty or have no main-text
    blocks give an empty string. Malformed markup is parsed on a best-effort basis.

    Pages are never truncated and no shuffle is needed. Returns one row per input row, including duplicates and
    rows with nulls; empty input gives empty output. Output columns overwrite input columns of the same name.
    """
    schema = "text string, n_chars bigint, n_blocks bigint, n_main_blocks bigint"
    return add_batch_columns(
        pages, sanitize_text(html), partial(_extract_batch, labeller), schema
    )
