"""Tests for mixed-language identification, using three synthetic languages and a script without spaces."""

import random

import pytest

from fundmix.llm.languages import (
    MAX_LANGUAGES,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import documents, generate_words

SYLLABLES = {
    "aa": "ka lo mi ne pu ra",
    "bb": "sch ung ei ber ra ge",
    "cc": "eau qué lo çon ti ai",
}


def generate_text(seed: int, **word_counts: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        word
        for language, count in word_counts.items()
        for word in generate_words(rng, count, SYLLABLES[language])
    )


def make_examples_df(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def identify(spark):
    rows = [
        (generate_text(seed, **{language: 200}), language)
        for language in SYLLABLES
        for seed in range(10)
    ]
    rows += [
        ("山川日月木水火土" * 20, "dd"),
        (generate_text(0, aa=5000), None),
        (None, "aa"),
        ("123", "never learnt"),
    ]
    model = train_language_model(make_examples_df(spark, rows))
    assert model.languages == ["aa", "bb", "cc", "dd"]
    return (
        lambda texts: identify_languages(documents(spark, texts), model)
        .drop("text")
        .orderBy("doc_id")
        .collect()
    )


def test_identifies_held_out_monolingual_texts(identify):
    cases = [(language, size) for language in SYLLABLES for size in (3, 10, 100, 3000)]
    results = identify(
        [
            generate_text(100 + size, **{language: size}).upper()
            for language, size in cases
        ]
    )
    assert [[tuple(entry) for entry in row.languages] for row in results] == [
        [(language, 1.0)] for language, _ in cases
    ]
    assert all(0.99 < row.score <= 1 for row in results)


def test_estimates_language_proportions_in_mixed_texts(identify):
    mixes = [
        {"bb": 300, "aa": 100},
        {"cc": 250, "aa": 150, "bb": 100},
        {"aa": 950, "cc": 50},
    ]
    for mix, row in zip(mixes, identify([generate_text(200, **mix) for mix in mixes])):
        assert [entry.lang for entry in row.languages] == list(
            mix
        ) and row.lang_pred == row.languages[0].lang
        assert dict(row.languages) == pytest.approx(
            {name: n / sum(mix.values()) for name, n in mix.items()}, abs=0.02
        )
        assert row.score == pytest.approx(row.languages[0].proportion, abs=1e-3)


def test_single_foreign_word_does_not_add_a_language(identify):
    assert [
        entry.lang
        for entry in identify([generate_text(300, aa=200, bb=1)])[0].languages
    ] == ["aa"]


def test_only_texts_without_letters_are_undetermined(identify):
    text_with_misleading_prefix = (
        generate_text(1, aa=2000) + f" {generate_text(2, bb=100)}" * 5000
    )
    results = identify(
        [
            None,
            "",
            "12 -- 😀 \u0301 ²",
            "Ж",
            "x",
            "山川日月木水" * 30 + " kalo mine",
            text_with_misleading_prefix,
        ]
    )
    assert [(row.lang_pred, row.score, row.languages) for row in results[:3]] == [
        ("und", 0.0, [])
    ] * 3
    assert all(row.lang_pred != "und" and 0 < row.score < 0.9 for row in results[3:5])
    assert [row.lang_pred for row in results[5:]] == ["dd", "bb"]


def test_breaks_ties_alphabetically(spark):
    model = train_language_model(
        make_examples_df(spark, [("same", "zz"), ("same", "yy")])
    )
    row = identify_languages(documents(spark, ["same"]), model).first()
    assert (row.lang_pred, row.score) == ("yy", 0.5)


def test_training_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="languages"):
        train_language_model(
            spark.range(MAX_LANGUAGES + 1).selectExpr("'text' AS text", "id AS lang")
        )
