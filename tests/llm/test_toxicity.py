"""Tests for toxicity features against hand-computed values and scoring on held-out texts. Insults and slang are synthetic."""

import random
from string import ascii_lowercase

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundmix.llm.abuse_features import FEATURES, fold, measure
from fundmix.llm.model_files import load_model, save_model
from fundmix.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column, documents, generate_words

SLANG = [f"grobl{suffix}" for suffix in ("a", "in", "ok", "ush", "et")]


def text(rng: random.Random, is_toxic: bool) -> str:
    words = generate_words(rng, rng.randint(10, 150)) + rng.sample(
        [*SLANG, "idiot", "MORON!"], 3 * is_toxic
    )
    return " ".join(rng.sample(words, len(words)))


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(5)
    true_labels = [int(i % 4 == 0) for i in range(400)]
    texts = [text(rng, is_toxic) for is_toxic in true_labels]
    # Add near-duplicates of one toxic text, whose neutral words must not be learnt, then duplicate and invalid labels.
    texts += [f"{texts[0]} harmless bystander {i}" for i in range(15)]
    label_rows = [
        *enumerate(true_labels + [1] * 15),
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
        (9999, 1),
    ]
    return train_toxicity_model(documents(spark, texts), labels(spark, label_rows))


def test_normalizes_obfuscated_words():
    spellings = ["IDIOT!!", "1d10t", "i.d.i.o.t", "“$tupid”", "Crétin", "2024", "..."]
    assert fold(pa.array(spellings)).to_pylist() == [
        "idiot",
        "idiot",
        "idiot",
        "stupid",
        "crétin",
        "",
        "",
    ]


def test_features_match_hand_computed_values():
    toxic_features, clean_features, empty_features = measure(
        ["grobl"], pa.array(["groblok a b c d e YOU utter 1d10t!!! idiot", "you", ""])
    )[0]
    assert dict(zip(FEATURES, toxic_features.as_py())) == pytest.approx(
        {
            "insults": 3,
            "distinct_insults": 2,
            "insult_density": 0.3,
            "common_insult_density": 0.2,
            "learnt_insult_density": 0.1,
            "second_person_proximity": 1 / 2 + 1 / 3,
            "capitals_rate": 0.1,
            "exclamation_rate": 0.1,
            "repeated_mark_rate": 0.1,
            "obfuscation_rate": 0.1,
        }
    )
    assert clean_features.as_py() == empty_features.as_py() == [0] * len(FEATURES)


def test_lexicon_includes_toxic_stem_and_excludes_neutral_words(model):
    assert "grobl" in model.terms and set(model.terms) <= {"grobl", "idiot ", "moron "}


def test_held_out_texts_get_calibrated_scores(spark, model):
    rng = random.Random(6)
    true_labels = [i % 4 == 0 for i in range(200)]
    scores = collect_column(
        score_toxicity(
            documents(spark, [text(rng, is_toxic) for is_toxic in true_labels]), model
        ),
        "score",
    )
    assert [score >= 0.5 for score in scores] == true_labels
    assert (
        sum(scores) == pytest.approx(sum(true_labels), rel=0.05)
        and 0 <= min(scores) <= max(scores) <= 1
    )


def test_learns_multilingual_insults_when_a_third_of_examples_are_near_duplicates(
    spark,
):
    rng = random.Random(8)
    # Map each synthetic language's syllables to its insult stem.
    languages = {
        "sch ber ung ein lich": "knorz",
        "eau oui que lon mé": "zigou",
        "ción ero lla dos ña": "churf",
    }

    def generate_example(index: int) -> tuple[str, int]:
        (syllables, stem), is_toxic = (
            list(languages.items())[index % 3],
            index % 10 == 0,
        )
        # A few non-toxic texts contain a single insult.
        suffixes = rng.sample("aeiou", 3 if is_toxic else int(index % 25 == 1))
        words = generate_words(rng, 60, syllables) + [
            stem + suffix for suffix in suffixes
        ]
        return " ".join(rng.sample(words, len(words))), int(is_toxic)

    toxic_text = " ".join([*generate_words(rng, 400), "you stupid idiot"])
    texts, true_labels = zip(
        *map(generate_example, range(600)),
        *((f"{toxic_text} {i}", 1) for i in range(300)),
    )
    model = train_toxicity_model(
        documents(spark, texts), labels(spark, enumerate(true_labels))
    )
    held_out_texts, expected = zip(*map(generate_example, range(150)))
    scores = collect_column(
        score_toxicity(documents(spark, held_out_texts), model), "score"
    )
    assert tuple(score >= 0.5 for score in scores) == expected
    assert set(languages.values()) <= set(
        model.terms
    ) and model.base_rate == pytest.approx(61 / 601)


def test_near_duplicates_count_once_per_label(spark):
    clean_text = " ".join(generate_words(random.Random(9), 100))
    texts = [f"{clean_text} {i}" for i in range(6)] + [
        f"{clean_text} idiot {i}" for i in range(2)
    ]
    assert (
        train_toxicity_model(
            documents(spark, texts), labels(spark, enumerate([0] * 6 + [1] * 2))
        ).base_rate
        == 0.5
    )


def test_learns_rare_insult_among_thousands_of_more_frequent_stems(spark):
    rng = random.Random(10)
    # Synthetic jargon with about 9,000 stems, each appearing in more toxic texts than the insult.
    jargon = ["".join(rng.choices(ascii_lowercase, k=13)) for _ in range(800)]
    toxic_docs = [rng.sample(jargon, 600) for _ in range(30)] + [
        [*generate_words(rng, 20), "groblok"] for _ in range(12)
    ]
    texts = map(" ".join, toxic_docs + [generate_words(rng, 400) for _ in range(300)])
    model = train_toxicity_model(
        documents(spark, texts), labels(spark, enumerate([1] * 42 + [0] * 300))
    )
    assert "groblok " in model.terms


def test_reloaded_model_produces_same_scores(spark, model, tmp_path):
    rng = random.Random(7)
    docs_df = documents(spark, [text(rng, i % 2 == 0) for i in range(20)])
    save_model(spark, model, str(tmp_path))
    scores = collect_column(
        score_toxicity(docs_df, load_model(spark, str(tmp_path))), "score"
    )
    assert scores == collect_column(score_toxicity(docs_df, model), "score") and min(
        scores
    ) < 0.5 < max(scores)


def test_filtering_preserves_edge_case_rows_and_colliding_columns(spark, model):
    text_with_trailing_insults = "word " * 1_000_000 + "gr0blok groblin idiot groblax"
    colliding_columns = [
        "score",
        "features",
        "label",
        "prediction",
        "rawPrediction",
        "probability",
    ]
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, text_with_trailing_insults]
    ).withColumns(dict.fromkeys(colliding_columns, F.lit("mine")))
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(collect_rows(filtered_df.drop("text"))) == [
        (doc_id, *["mine"] * 6) for doc_id in range(len(EDGE_CASE_TEXTS))
    ]


@pytest.mark.parametrize(
    "known, most_examples, score",
    [([(0, 0)], 9, 0.0), ([(0, 1), (1, 1)], 9, 1.0), ([(0, 1)], 0, 0.0)],
)
def test_falls_back_to_base_rate_when_a_class_is_missing(
    spark, known, most_examples, score
):
    docs_df = documents(spark, ["one", None])
    model = train_toxicity_model(docs_df, labels(spark, known), most_examples)
    assert collect_column(score_toxicity(docs_df, model), "score") == [score, score]
