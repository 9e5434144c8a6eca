"""Tests for near-deduplication against a brute-force reference, and for MinHash banding and pruning error rates."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundmix.llm.keepers import apply_dedup_decisions
from fundmix.llm.minhash import Shingles, MinHashConfig, filter_candidate_pairs
from fundmix.llm.near_dedup import find_near_duplicates
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_documents_df, generate_words


def shingle_set(text: str, width: int) -> set[tuple]:
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_near_dedup(texts: list[str], width: int) -> list[tuple]:
    shingle_sets = [shingle_set(text, width) for text in texts]
    components = np.arange(len(texts))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * len(left | right):
            components[components == max(components[i], components[j])] = min(
                components[i], components[j]
            )
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in enumerate(components.tolist())
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"edit{rng.random()}" if i in positions else word
        for i, word in enumerate(words)
    ]


def make_pair_signatures(shared: int, own: int, count: int) -> np.ndarray:
    """Return interleaved signatures for `count` text pairs with `shared` common words and `own` unique words per text."""
    pair_tokens = [
        [*range(shared), *(f"{side}{n}" for n in range(own))] for side in "ab"
    ]
    texts = [
        " ".join(f"{pair_id}-{token}" for token in tokens)
        for pair_id in range(count)
        for tokens in pair_tokens
    ]
    return Shingles(pa.array(texts), 1).signatures(MinHashConfig().signature_size)


@pytest.mark.parametrize("width", [1, 2, 5, 30])
def test_shingle_sets_are_exact_for_any_width(width):
    rng = random.Random(width)
    texts = [
        " ".join(rng.choices(["a", "A", "b", "É", "é", "c\xa0d"], k=rng.randint(0, 40)))
        for _ in range(60)
    ]
    shingle_ids, bounds = Shingles(pa.array(texts), width).sets()
    actual = list(map(set, np.split(shingle_ids, bounds[1:-1])))
    expected = [shingle_set(text, width) for text in texts]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_signature_is_independent_of_other_texts_in_batch():
    single = Shingles(pa.array(["a b c"]), 5)
    batch = Shingles(pa.array(["z", "", "A  b\nC", "d e"]), 5)
    assert (single.signatures(64)[0] == batch.signatures(64)[2]).all()


def test_threshold_pairs_pass_banding_and_pruning_and_dissimilar_pairs_are_pruned():
    config = MinHashConfig()
    left = np.arange(0, 6000, 2)
    signatures = make_pair_signatures(shared=40, own=5, count=3000)
    matches = signatures[left] == signatures[left + 1]
    assert matches.mean() == pytest.approx(0.8, abs=0.003)
    assert matches.sum(axis=1).std() == pytest.approx(
        np.sqrt(256 * 0.8 * 0.2), rel=0.05
    )
    bands = matches[:, : config.bands * config.band_size].reshape(
        len(left), config.bands, -1
    )
    assert bands.all(axis=2).any(axis=1).all() and len(
        filter_candidate_pairs(signatures, left, left + 1, config)
    ) == len(left)
    assert (
        len(
            filter_candidate_pairs(
                make_pair_signatures(shared=20, own=10, count=3000),
                left,
                left + 1,
                config,
            )
        )
        == 0
    )


def test_lower_miss_probability_prunes_less_and_infeasible_config_is_rejected():
    lenient = MinHashConfig(miss_probability=1e-2)
    strict = MinHashConfig(miss_probability=1e-9)
    assert (
        lenient.band_size > strict.band_size
        and np.greater(lenient.least_matches, strict.least_matches).all()
    )
    with pytest.raises(ValueError):
        MinHashConfig(threshold=0.1, signature_size=32)


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_components_match_brute_force_when_buckets_are_split_into_small_blocks(
    spark, broadcast_keys
):
    rng = random.Random(8)
    cluster_base = generate_words(rng, 100)
    boilerplate = generate_words(rng, 60)
    chain = [generate_words(rng, 100)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 4))
    texts = chain + [
        replace_random_words(rng, cluster_base, rng.randint(0, 9)) for _ in range(150)
    ]
    # Add cluster outliers that match only each other, and texts just below the similarity threshold.
    texts += [
        replace_random_words(rng, outlier, 3)
        for outlier in [replace_random_words(rng, cluster_base, 7) for _ in range(10)]
        for _ in range(3)
    ]
    texts += [boilerplate + generate_words(rng, rng.randint(6, 12)) for _ in range(60)]
    texts += [generate_words(rng, rng.randint(1, 50)) for _ in range(100)]
    texts = [" ".join(words) for words in rng.sample(texts, len(texts))]
    docs_df = documents(spark, texts)
    decisions_df = find_near_duplicates(
        docs_df,
        MinHashConfig(shingle_words=2),
        block_load=8,
        broadcast_keys=broadcast_keys,
    )
    assert_same_rows(decisions_df.drop("row_key"), brute_force_near_dedup(texts, 2))


def test_handles_edge_case_rows_threshold_boundary_and_column_name_collisions(
    spark, tmp_path, monkeypatch
):
    long_text = " ".join(map(str, range(300_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (3, " \n"),
        (4, "Few  words"),
        (5, "few words"),
        (6, "few words more"),
    ]
    # A Jaccard similarity of 4/5 is exactly at the threshold; 3/4 is below it.
    rows += [
        (7, "a b c d e f g h"),
        (8, "a b c d e f g h i"),
        (9, "k l m n o p q"),
        (10, "k l m n o p q r"),
    ]
    rows += [
        (11, "twice"),
        (11, "twice"),
        (11, "same id"),
        (None, "TWICE"),
        (None, "no id"),
    ]
    rows += [(12, long_text), (13, long_text + " end"), (14, long_text[:1_000_000])]
    docs_df = make_documents_df(spark, rows).withColumns(
        dict.fromkeys(["node", "rank", "signature", "kept"], F.lit("mine"))
    )
    monkeypatch.setattr(
        "fundmix.storage.scratch.shared_folder", lambda session: str(tmp_path)
    )
    decisions_df = find_near_duplicates(docs_df)
    assert len(list(tmp_path.iterdir())) == 1
    dropped_pairs = [(5, 4), (8, 7), (11, 11), (None, 11), (13, 12)]
    retained_ids = [1, 2, 3, 3, 4, 6, 7, 9, 10, 11, 11, None, 12, 14]
    expected = [(*pair, False) for pair in dropped_pairs] + [
        (doc_id, doc_id, True) for doc_id in retained_ids
    ]
    assert_same_rows(decisions_df.select("doc_id", "component_id", "kept"), expected)
    retained_ids.remove(3)
    assert_same_rows(
        apply_dedup_decisions(docs_df, decisions_df).select("doc_id", "kept"),
        [(doc_id, "mine") for doc_id in retained_ids],
    )
