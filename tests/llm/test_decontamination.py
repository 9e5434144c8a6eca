"""Tests for benchmark n-gram decontamination against a brute-force reference implementation."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundmix.llm import decontamination
from fundmix.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column, documents


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id bigint, text string")


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple:
    words = tokenize_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        for ngram in filter(
            None,
            (
                item_words[pos : pos + ngram_size]
                for pos in range(max(len(item_words) - ngram_size + 1, 1))
            ),
        ):
            for pos in (
                pos
                for pos in range(len(words))
                if words[pos : pos + len(ngram)] == ngram
            ):
                hit_positions.update(range(pos, pos + len(ngram)))
                matched_item_ids.add(item_id)
    num_spans = sum(pos - 1 not in hit_positions for pos in hit_positions)
    return (
        len(words),
        len(hit_positions),
        num_spans,
        sorted(map(str, matched_item_ids - {None})),
        bool(hit_positions),
    )


@pytest.mark.parametrize(
    "setting", ["usual", "benchmark in parts", "all hashes collide"]
)
def test_find_contamination_matches_brute_force(spark, monkeypatch, setting):
    rng = random.Random(9)

    def generate_text(min_words: int, max_words: int) -> str:
        words = rng.choices(
            ["a", "A", "b", "c", "é", "É", "7"], k=rng.randint(min_words, max_words)
        )
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(item_id, generate_text(3, 9)) for item_id in range(14)] + [
        (3, "7 7"),
        (None, "c c c"),
        (20, None),
        (21, "?!"),
    ]
    texts = [generate_text(0, 30) for _ in range(300)] + [None, "7", "7", "7 unknown 7"]
    if setting == "all hashes collide":
        monkeypatch.setattr(decontamination, "_MULTIPLIER", np.uint64(0))
    broadcast_limit = 150 if setting == "benchmark in parts" else 10**6
    result_df = find_contamination(
        documents(spark, texts),
        benchmark(spark, items * 2),
        4,
        broadcast_text_bytes=broadcast_limit,
    )
    rows = collect_rows(
        result_df.select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("hit_spans"),
            "item_ids",
            "contaminated",
        )
    )
    assert sorted(rows) == [
        (doc_id, *brute_force_contamination(text, items, 4))
        for doc_id, text in enumerate(texts)
    ]


def test_removes_only_contaminated_spans_or_documents(spark):
    question = "Which of the nine made-up moons is the largest one?"
    texts = [
        f"Été 😀: {question.upper()} Then more. {question}",
        question.rpartition(" ")[0][:-8],
        *EDGE_CASE_TEXTS,
    ]
    texts.append("word " * 1_000_000 + question)
    documents_df = documents(spark, texts).withColumns(
        dict.fromkeys(["row", "contaminated", "hit_spans"], F.lit("mine"))
    )
    benchmark_df = benchmark(spark, [(1, question)])
    filtered_df = drop_contaminated(documents_df, benchmark_df)
    redacted_df = remove_contaminated_spans(documents_df, benchmark_df)
    assert filtered_df.columns == redacted_df.columns == documents_df.columns
    assert_same_rows(
        filtered_df.select("doc_id", "contaminated"),
        [(doc_id, "mine") for doc_id in range(1, len(texts) - 1)],
    )
    assert collect_column(redacted_df, "text") == [
        "Été 😀: ? Then more. ?",
        *texts[1:-1],
        "word " * 1_000_000 + "?",
    ]


def test_empty_benchmark_yields_no_contamination(spark):
    result_df = find_contamination(
        documents(spark, ["some words"]), benchmark(spark, [])
    )
    assert collect_rows(
        result_df.select("n_words", "n_hit", "item_ids", "contaminated")
    ) == [(2, 0, [], False)]
