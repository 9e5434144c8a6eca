"""Byte-pair encoding (BPE) and decoding of a corpus, producing the same token ids as the ``tokenizers`` library.

Frequent words are encoded once and compiled into a transducer that every executor memory-maps. Encoding looks
each word up in this lexicon and falls back to BPE merges on a miss. The lexicon affects speed, never the result.
"""

import json
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fundmix.llm.batches import (
    BLOCK_BYTES,
    add_batch_columns,
    block_slices,
    sanitize_text,
)
from fundmix.llm.merges import SHORT_WORD_BYTES, MergeTable, byte_symbols
from fundmix.llm.ragged import to_list_array
from fundmix.llm.sampling import most_frequent
from fundmix.llm.transducer import Transducer, compile_lexicon
from fundmix.llm.words import Words
from fundmix.storage.filesystem import Folder
from fundmix.storage.scratch import cached

DEFAULT_LEXICON_SIZE = 2**16

# The supported tokenizer configuration: lowercase the text, drop whitespace and split numbers into single digits.
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Fast path: Latin-1 letters followed by ASCII punctuation other than ' and < only need lowercasing and one split.
_PLAIN_MARKS = '!"#$%&()*+,-./:;=>?@[\\]^_`{|}~'
_PLAIN_LETTERS = "^[A-Za-zÀ-ÖØ-öø-ÿ]*$"


class WordSplitter:
    """Normalizes text chunks that contain no ASCII whitespace and pre-tokenizes them into words for BPE."""

    def __init__(self, tokenizer: Tokenizer):
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer[0]
        self.special_ids = {
            token.content: token_id
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

    def split(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into words, keeping special tokens whole. Nearly all chunks take the vectorized fast path."""
        letters = pc.ascii_rtrim(chunks, _PLAIN_MARKS)
        is_plain = pc.match_substring_regex(letters, _PLAIN_LETTERS).to_numpy(
            zero_copy_only=False
        )
        letter_bytes = pc.binary_length(letters).to_numpy()
        chunk_bytes = pc.binary_length(chunks).to_numpy()
        letter_idx, punct_idx = (
            np.flatnonzero(is_plain & mask)
            for mask in (letter_bytes > 0, letter_bytes < chunk_bytes)
        )
        punctuation = pc.replace_substring_regex(
            chunks.take(punct_idx), r"^\pL+", "", max_replacements=1
        )
        fallback_idx = np.flatnonzero(~is_plain)
        fallback_words = pa.array(
            [self._split_one(chunk) for chunk in chunks.take(fallback_idx).to_pylist()],
            pa.list_(pa.string()),
        )
        words = pa.concat_arrays(
            [
                pc.utf8_lower(letters.take(letter_idx)),
                punctuation,
                fallback_words.flatten(),
            ]
        )
        chunk_idx = np.concatenate(
            [
                letter_idx,
                punct_idx,
                np.repeat(fallback_idx, fallback_words.value_lengths().to_numpy()),
            ]
        )
        order = np.argsort(chunk_idx, kind="stable")
        return to_list_array(chunk_idx[order], words.take(order), len(chunks))

    def _split_one(self, chunk: str) -> list[str]:
        words = []
        for part in self.specials.split(chunk):
            if part in self.special_ids:
                words.append(part)
            else:
                words += [
                    word
                    for word, _ in self.pre_tokenizer.pre_tokenize_str(
                        self.normalizer.normalize_str(part)
                    )
                ]
        return words


class Vocabulary:
    """Loads a ``tokenizers`` file for a byte-level BPE with an end-of-word suffix. Other kinds raise ``ValueError``."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        config = json.loads(tokenizer.to_str())
        model, normalizer, pre_tokenizer = (
            config[section] or {}
            for section in ("model", "normalizer", "pre_tokenizer")
        )
        self.word_end = model.get("end_of_word_suffix")
        normalizers = [step["type"] for step in normalizer.get("normalizers", [])]
        patterns = [
            step.get("pattern") for step in pre_tokenizer.get("pretokenizers", [])
        ]
        if (
            not self.word_end
            or normalizers != _NORMALIZERS
            or patterns != [{"Regex": _SPLIT_PATTERN}, None]
        ):
            raise ValueError(
                f"{path} is not a lower-casing byte-level BPE with word ends"
            )
        self.splitter = WordSplitter(tokenizer)
        self.merges = MergeTable(model["vocab"], model["merges"], self.word_end)
        self.tokens = pa.array(
            map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())), pa.string()
        )

    def encode(self, texts: pa.Array, transducer: Transducer) -> pa.ListArray:
        """Encode a block of texts as token ids, splitting each distinct chunk and encoding each distinct word once."""
        chunks = Words(texts)
        chunk_words = self.splitter.split(chunks.vocabulary)
        words = chunk_words.flatten().dictionary_encode()
        word_token_ids = self._encode_words(words.dictionary, transducer)
        chunk_token_ids = _joined(
            word_token_ids.take(words.indices), chunk_words.offsets.to_numpy()
        )
        return _joined(chunk_token_ids.take(chunks.ids), chunks.bounds)

    def _encode_words(self, words: pa.Array, transducer: Transducer) -> pa.ListArray:
        lexicon_ids = transducer.look_up(words)
        miss_idx = np.flatnonzero(lexicon_ids.value_lengths().to_numpy() == 0)
        take_idx = np.arange(len(words))
        take_idx[miss_idx] = len(words) + np.arange(len(miss_idx))
        return pa.concat_arrays(
            [lexicon_ids, self.merges.encode(words.take(miss_idx))]
        ).take(take_idx)

    def spellings(self) -> pa.Array:
        """Return the raw bytes of each token, with a trailing space for end-of-word and special tokens."""
        symbol_to_byte = {
            symbol: byte for byte, symbol in enumerate(byte_symbols())
        } | {" ": 32}
        spaced_tokens = [
            token.replace(self.word_end, " ") for token in self.tokens.to_pylist()
        ]
        for special_token, token_id in self.splitter.special_ids.items():
            spaced_tokens[token_id] = f"{special_token} "
        return pa.array(
            [bytes(map(symbol_to_byte.get, token)) for token in spaced_tokens],
            pa.binary(),
        )


def _joined(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


@dataclass(frozen=True)
class Lexicon:
    """A compiled transducer in shared storage and the vocabulary it was built with. Reusable on any corpus."""

    vocabulary: Vocabulary
    path: str


def count_words(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Return each distinct ``word`` in the corpus and its ``count``, using the vocabulary's pre-tokenizer."""
    splitter = vocabulary.splitter

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in block_slices(batch[0], 2 * BLOCK_BYTES):
                chunks = Words(batch[0][block])
                chunk_words = splitter.split(chunks.vocabulary)
                words = chunk_words.flatten().dictionary_encode()
                weights = np.repeat(
                    np.bincount(chunks.ids), chunk_words.value_lengths().to_numpy()
                )
                counts = np.bincount(words.indices.to_numpy(), weights).astype(np.int64)
                yield pa.record_batch({"word": words.dictionary, "count": counts})

    partial_counts = documents.select(sanitize_text(text)).mapInArrow(
        count_partition, "word string, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def build_lexicon(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    size: int = DEFAULT_LEXICON_SIZE,
    text: str = "text",
) -> Lexicon:
    """Compile the ``size`` most frequent repeated words, counted over all documents, into a new file in ``folder``."""
    special_ids = vocabulary.splitter.special_ids
    is_candidate = (
        (F.col("count") > 1)
        & (F.octet_length("word") <= SHORT_WORD_BYTES)
        & ~F.col("word").isin(*special_ids)
    )
    with cached(
        count_words(documents, vocabulary, text).filter(is_candidate)
    ) as counts:
        words = most_frequent(counts, "word", size).toArrow()["word"].combine_chunks()
    token_ids = vocabulary.merges.encode(words).to_pylist() + [
        [token_id] for token_id in special_ids.values()
    ]
    output_dir = Folder(documents.sparkSession, folder)
    filename = f"lexicon-{uuid.uuid4().hex}.arrow"
    output_dir.create_bytes(
        filename, compile_lexicon([*words.to_pylist(), *special_ids], token_ids)
    )
    return Lexicon(vocabulary, (output_dir / filename).uri)


def _make_encoder(
    spark: SparkSession, lexicon: Lexicon
) -> Callable[[pa.Array], pa.ListArray]:
    """Distribute the lexicon to all current and future executors, and return an encoder that reads the local copy."""
    spark.sparkContext.addFile(lexicon.path)
    filename = lexicon.path.rpartition("/")[2]
    vocabulary = lexicon.vocabulary
    return lambda texts: vocabulary.encode(texts, Transducer(SparkFiles.get(filename)))


def _join_token_pieces(
    id_lists: pa.ListArray, pieces: pa.Array, separator: str | bytes
) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    invalid_idx = np.flatnonzero((ids < 0) | (ids >= len(pieces)))
    offsets = id_lists.offsets.to_numpy()
    valid_offsets = (
        offsets - offsets[0] - np.searchsorted(invalid_idx, offsets - offsets[0])
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            valid_offsets, pieces.take(np.delete(ids, invalid_idx))
        ),
        separator,
    )


def encode(documents: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add a ``token_ids`` column, without inserting special tokens, truncating or padding.

    A special token that appears literally in a text is encoded as its id. Null, empty and blank texts have no tokens.

    Texts of any length are processed in full, without a shuffle. Each input row produces one output row, including
    duplicates and rows with nulls; empty input produces none. Output columns overwrite input columns of the same name.
    """
    encoder = _make_encoder(documents.sparkSession, lexicon)
    return add_batch_columns(
        documents,
        sanitize_text(text),
        lambda texts: [encoder(texts)],
        "token_ids array<int>",
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    readable: bool = False,
    token_ids: str = "token_ids",
) -> DataFrame:
    """Add a ``decoded`` column of space-separated token strings, matching ``tokenizers`` for this kind of tokenizer.

    With ``readable``, the column holds the normalized text instead, with one space between words. Null and unknown
    ids are skipped, and a null or empty list decodes to an empty string.
    """
    pieces, separator = (
        (vocabulary.spellings(), b"") if readable else (vocabulary.tokens, " ")
    )

    def decode_block(id_lists: pa.ListArray) -> list:
        joined = _join_token_pieces(id_lists, pieces, separator)
        return [
            (
                [
                    data.decode(errors="replace").rstrip(" ")
                    for data in joined.to_pylist()
                ]
                if readable
                else joined
            )
        ]

    return add_batch_columns(
        df, F.coalesce(token_ids, F.array()), decode_block, "decoded string"
    )


def encode_and_decode(
    documents: DataFrame, lexicon: Lexicon, text: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task instead of two.

    Also adds ``packed_ids``: the ids as little-endian unsigned 32-bit integers, the format used by training shards.
    """
    encoder = _make_encoder(documents.sparkSession, lexicon)
    tokens = lexicon.vocabulary.tokens

    def encode_and_decode_block(texts: pa.Array) -> list:
        id_lists = encoder(texts)
        packed = np.split(
            id_lists.flatten().to_numpy().astype("<u4"),
            np.cumsum(id_lists.value_lengths().to_numpy())[:-1],
        )
        return [
            id_lists,
            [ids.tobytes() for ids in packed],
            _join_token_pieces(id_lists, tokens, " "),
        ]

    return add_batch_columns(
        documents,
        sanitize_text(text),
        encode_and_decode_block,
        "token_ids array<int>, packed_ids binary, decoded string",
    )
