"""Tests for transducer and BPE merge parity with the tokenizers library, and for round trips through Spark."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fundmix.llm import bpe
from fundmix.llm.queries import TOKENIZER_FILE
from fundmix.llm.transducer import Transducer, compile_lexicon
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_column, documents

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
    "'s",
    "'LL",
    "'",
    "e\u0301",
    "\u0338",
    "=",
    "İ",
    "ΟΣ",
    "ẞ",
    "ß",
    "À",
]
EDGE_CASE_FRAGMENTS += [
    "the",
    "The.",
    "1",
    "²",
    "...",
    " ",
    "\n",
    "\x1c",
    "\x85",
    "\xa0",
    "\u200b",
    "\u2000",
    "😀",
    "字",
    "ª",
    "×",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(TOKENIZER_DIR / TOKENIZER_FILE))


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(str(TOKENIZER_DIR / TOKENIZER_FILE))


def build_transducer(output_dir: Path, entries: dict[str, list[int]]) -> Transducer:
    (output_dir / "lexicon").write_bytes(
        compile_lexicon(list(entries), list(entries.values()))
    )
    return Transducer(str(output_dir / "lexicon"))


@pytest.fixture(scope="module")
def agree(tmp_path_factory, library, vocabulary):
    words = ["the", "then", "...", "'s", "é", "<|startoftext|>", "<|endoftext|>"]
    transducer = build_transducer(
        tmp_path_factory.mktemp("lexicon"),
        {word: library.encode(word).ids for word in words},
    )

    def assert_matches_reference(texts: list[str]) -> None:
        expected = [
            encoding.ids
            for encoding in library.encode_batch(texts, add_special_tokens=False)
        ]
        assert (
            vocabulary.encode(pa.array(texts, pa.string()), transducer).to_pylist()
            == expected
        )

    return assert_matches_reference


def test_common_suffixes_share_transducer_states(tmp_path):
    stems = {"walk": 1, "jump": 2, "climb": 3}
    suffixes = {"": [], "s": [7], "ing": [8, 9]}
    entries = {
        stem + suffix: [stem_id, *suffix_ids]
        for stem, stem_id in stems.items()
        for suffix, suffix_ids in suffixes.items()
    }
    transducer = build_transducer(tmp_path, entries)
    unknown_words = ["", "wal", "walki", "walkings", "zzz"]
    assert transducer.look_up(pa.array([*entries, *unknown_words])).to_pylist() == [
        *entries.values(),
        *[[]] * len(unknown_words),
    ]
    # One arc per stem letter, plus six shared suffix arcs: s, i, n, g and two end-of-word markers.
    assert len(transducer.keys) == len("".join(stems)) + 6
    assert not transducer.keys.flags.owndata


def test_empty_lexicon_lookup_returns_no_tokens(tmp_path):
    assert build_transducer(tmp_path, {}).look_up(pa.array(["a"])).to_pylist() == [[]]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4), max_size=12
        ).map("".join),
        max_size=5,
    )
)
def test_token_ids_match_reference_for_arbitrary_text(agree, texts):
    agree(texts)


def test_token_ids_match_reference_for_low_code_points_and_long_words(agree):
    rng = random.Random(7)
    agree([f"{c} a{c} {c}a a{c}. .{c}s" for c in map(chr, range(0x500))])
    for alphabet in ("a", "ab", "etaoinsé"):
        agree(
            ["".join(rng.choices(alphabet, k=length)) for length in (63, 64, 65, 3000)]
        )


def test_counts_words_across_documents(spark, vocabulary):
    counts_df = bpe.count_words(
        documents(spark, ["The cat's 11.", None, "the THE"] * 2), vocabulary
    )
    assert_same_rows(counts_df, [("the", 6), ("cat", 2), ("'s", 2), ("1", 4), (".", 2)])


@pytest.mark.parametrize("size", [0, 1000])
def test_round_trip_is_independent_of_lexicon_size(
    spark, tmp_path, library, vocabulary, size
):
    texts = ["It's  Unbelievable, ÉTÉ 42!<|endoftext|>😀"] * 2 + [
        text and text[:50_000] for text in EDGE_CASE_TEXTS
    ]
    documents_df = documents(spark, texts)
    encoded_df = bpe.encode(
        documents_df, bpe.build_lexicon(documents_df, vocabulary, str(tmp_path), size)
    )
    expected_ids = [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert collect_column(encoded_df, "token_ids") == expected_ids
    assert collect_column(
        bpe.decode(encoded_df, vocabulary), "decoded"
    ) == library.decode_batch(expected_ids, skip_special_tokens=False)
    readable_texts = collect_column(
        bpe.decode(encoded_df, vocabulary, readable=True), "decoded"
    )
    assert readable_texts[0] == "it 's unbelievable , été 4 2 ! <|endoftext|> 😀"
    assert [
        library.encode(text, add_special_tokens=False).ids for text in readable_texts
    ] == expected_ids


def test_decode_skips_null_and_out_of_range_ids(spark, vocabulary):
    token_id_lists = [None, [], [0, None, -5, 10**6, 1], [2]]
    encoded_df = spark.createDataFrame(
        enumerate(token_id_lists), "doc_id int, token_ids array<int>"
    )
    assert collect_column(
        bpe.decode(encoded_df.coalesce(1), vocabulary), "decoded"
    ) == ["", "", '! "', "#"]
