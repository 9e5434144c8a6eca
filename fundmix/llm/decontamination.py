"""Detect and remove benchmark contamination in training documents.

The word n-grams of the benchmark items are hashed into a broadcast index. Tasks slide a window over each
document, look up its hash, and verify every match word by word. The corpus is never shuffled.
"""

import math
import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmix.llm.batches import add_batch_columns, sanitize_text, temp_column_name
from fundmix.llm.ragged import to_list_array, count_distinct_pairs, concat_ranges
from fundmix.llm.words import Words, code_points_between
from fundmix.storage.scratch import Saved

WINDOW_WORDS = 10

# Bytes of benchmark text per broadcast. The broadcast index is about ten times this size.
BROADCAST_TEXT_BYTES = 8 * 2**20

_SEPARATORS = bytes(
    byte
    for byte in range(128)
    if chr(byte) not in string.ascii_lowercase + string.digits
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPANS_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)


def _split_words(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), _SEPARATORS)


def _hash_windows(ids: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` word ids."""
    ids = ids.astype(np.uint64) + np.uint64(2)
    hashes = np.zeros(max(len(ids) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes += ids[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
    return hashes


class _WindowSet(NamedTuple):
    """A hash table of the distinct benchmark n-grams of one width, indexed by the top bits of each hash.

    Window ``i`` starts at ``places[i]`` in the benchmark's word ids. Its entries in ``items`` start at ``item_bounds[i]``.
    """

    width: int
    shift: np.uint64
    slot_bounds: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, starts: np.ndarray, items: np.ndarray, width: int
    ) -> "_WindowSet":
        hashes = _hash_windows(ids, width)[starts]
        columns = [ids[starts + offset] for offset in range(width)]
        order = np.lexsort([*columns, hashes])
        is_new = np.any(
            [np.diff(column[order], prepend=-1) != 0 for column in columns], axis=0
        )
        window_idx, item_idx, _ = count_distinct_pairs(
            np.cumsum(is_new) - 1, items[order]
        )
        unique_idx = order[is_new]
        slot_bits = len(unique_idx).bit_length() + 1
        shift = np.uint64(64 - slot_bits)
        slot_bounds = np.searchsorted(
            hashes[unique_idx] >> shift, np.arange(2**slot_bits + 1, dtype=np.uint64)
        )
        item_bounds = np.searchsorted(window_idx, np.arange(len(unique_idx) + 1))
        int32_arrays = (
            array.astype(np.int32)
            for array in (starts[unique_idx], item_bounds, item_idx)
        )
        return cls(
            width,
            shift,
            slot_bounds.astype(np.int32),
            hashes[unique_idx],
            *int32_arrays,
        )

    def occurrences(
        self, ids: np.ndarray, run_lengths: np.ndarray, item_word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and window index of each match.

        ``run_lengths`` is the number of consecutive in-vocabulary words starting at each position.
        """
        starts = np.flatnonzero(run_lengths >= self.width)
        hashes = _hash_windows(ids, self.width)[starts]
        slots = (hashes >> self.shift).astype(np.int64)
        slot_sizes = self.slot_bounds[slots + 1] - self.slot_bounds[slots]
        window_idx = concat_ranges(self.slot_bounds[slots], slot_sizes)
        is_hash_match = self.hashes[window_idx] == np.repeat(hashes, slot_sizes)
        starts = np.repeat(starts, slot_sizes)[is_hash_match]
        window_idx = window_idx[is_hash_match]
        for offset in range(self.width):
            is_word_match = (
                ids[starts + offset] == item_word_ids[self.places[window_idx] + offset]
            )
            starts = starts[is_word_match]
            window_idx = window_idx[is_word_match]
        return starts, window_idx


def _build_benchmark_index(items: pa.Table, max_width: int) -> tuple:
    """Return the benchmark's sorted item ids, vocabulary, word ids and window sets as plain data for broadcasting."""
    items = items.sort_by("item_id")
    encoded_ids = (
        items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    words = _split_words(items["text"].combine_chunks())
    widths = np.minimum(words.counts, max_width)
    window_sets = []
    for width in np.unique(widths[widths > 0]).tolist():
        counts = np.where(widths == width, words.counts - width + 1, 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        item_idx = np.repeat(encoded_ids.indices.to_numpy(), counts)
        window_sets.append(tuple(_WindowSet.build(words.ids, starts, item_idx, width)))
    return encoded_ids.dictionary, words.vocabulary, words.ids, window_sets


def _scan_batch(
    texts: pa.Array,
    item_ids: pa.Array,
    vocabulary: pa.Array,
    item_word_ids: np.ndarray,
    window_sets: list,
) -> list:
    """Return the word count, matched spans and matched benchmark item ids for each text."""
    words = _split_words(texts)
    ids = (
        pc.index_in(words.all, vocabulary.cast(words.all.type)).fill_null(-1).to_numpy()
    )
    positions = np.arange(len(ids))
    stops = np.where(ids < 0, positions, np.repeat(words.bounds[1:], words.counts))
    run_lengths = np.minimum.accumulate(stops[::-1])[::-1] - positions

    is_hit = np.zeros(len(ids), bool)
    text_item_pairs = [np.zeros((2, 0), np.int64)]
    for windows in map(_WindowSet._make, window_sets):
        starts, window_idx = windows.occurrences(ids, run_lengths, item_word_ids)
        for offset in range(windows.width):
            is_hit[starts + offset] = True
        text_idx, window_idx, _ = count_distinct_pairs(
            words.text_numbers[starts], window_idx
        )
        counts = windows.item_bounds[window_idx + 1] - windows.item_bounds[window_idx]
        text_item_pairs.append(
            np.stack(
                [
                    np.repeat(text_idx, counts),
                    windows.items[
                        concat_ranges(windows.item_bounds[window_idx], counts)
                    ],
                ]
            )
        )
    text_idx, item_idx, _ = count_distinct_pairs(*np.hstack(text_item_pairs))
    return [
        words.counts,
        _hits_to_spans(words, np.flatnonzero(is_hit)),
        to_list_array(text_idx, item_ids.take(item_idx), len(texts)),
    ]


def _hits_to_spans(words: Words, hits: np.ndarray) -> pa.ListArray:
    """Group each text's consecutive matched words into spans with word and code point offsets."""
    gapped_hits = hits + words.text_numbers[hits]
    first = hits[np.diff(gapped_hits, prepend=-2) != 1]
    last = hits[np.diff(gapped_hits, append=-2) != 1]
    text_idx = words.text_numbers[first]
    byte_offsets = np.stack([words.starts[first], words.ends[last]])
    fields = [first - words.bounds[text_idx], last + 1 - words.bounds[text_idx]]
    fields += list(
        code_points_between(words.data, words.text_bounds[text_idx], byte_offsets)
    )
    spans = pa.StructArray.from_arrays(
        fields, ["first_word", "end_word", "start", "end"]
    )
    return to_list_array(text_idx, spans, len(words.counts))


def _scan_documents(
    documents: DataFrame, items: DataFrame, max_width: int, text: str
) -> DataFrame:
    index = documents.sparkSession.sparkContext.broadcast(
        _build_benchmark_index(items.toArrow(), max_width)
    )
    schema = f"n_words bigint, hit_spans {_SPANS_TYPE}, item_ids array<string>"
    return add_batch_columns(
        documents,
        sanitize_text(text),
        lambda texts: _scan_batch(texts, *index.value),
        schema,
    )


def _merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that are adjacent or overlapping."""

    def merge_or_append(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField(
            "end_word", F.greatest(last["end_word"], span["end_word"])
        )
        extended = extended.withField("end", F.greatest(last["end"], span["end"]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span["first_word"] <= last["end_word"], merged).otherwise(
            F.array_append(acc, span)
        )

    return F.aggregate(
        F.array_sort(spans), F.array().cast(_SPANS_TYPE), merge_or_append
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text: str = "text",
    broadcast_text_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Flag benchmark overlap by adding ``n_words``, ``hit_spans``, ``item_ids``, ``n_hit`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text`` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item's windows are
    its n-grams of ``window_words`` words, or the whole item if it is shorter. A document word is a hit if it falls
    within any occurrence of a window. ``hit_spans`` holds the runs of hits as word and code point offsets with
    exclusive ends, and ``item_ids`` holds the distinct matched item ids, sorted as strings.

    Null texts have no words. An item with a null id still matches but is omitted from ``item_ids``, and an empty
    benchmark matches nothing. The benchmark size is computed eagerly: if its text exceeds ``broadcast_text_bytes``,
    it is broadcast in shards of about that size, at the cost of one pass over the documents per shard.

    Texts of any length are processed in full and never shuffled. Each input row produces one output row, including
    duplicates and rows with nulls; empty input produces none. Output columns overwrite input columns of the same name.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"),
        sanitize_text("text").alias("text"),
    ).distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 1
    num_shards = math.ceil(total_bytes / broadcast_text_bytes)
    shard_id = F.pmod(F.xxhash64("item_id", "text"), num_shards)

    scanned_df = _scan_documents(
        documents, items.filter(shard_id == 0), window_words, text
    )
    prev_hits_col = temp_column_name()
    checkpoint = None
    for shard in range(1, num_shards):
        scanned_df = scanned_df.withColumn(
            prev_hits_col, F.struct("hit_spans", "item_ids")
        )
        checkpoint = (
            checkpoint.replaced_by(scanned_df) if checkpoint else Saved(scanned_df)
        )
        merged_cols = {
            "hit_spans": _merge_spans(
                F.concat("hit_spans", f"{prev_hits_col}.hit_spans")
            ),
            "item_ids": F.array_sort(
                F.array_union("item_ids", f"{prev_hits_col}.item_ids")
            ),
        }
        scanned_df = _scan_documents(
            checkpoint.rows, items.filter(shard_id == shard), window_words, text
        )
        scanned_df = scanned_df.withColumns(merged_cols).drop(prev_hits_col)
    n_hit = F.aggregate(
        "hit_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    return scanned_df.withColumns(
        {
            "item_ids": F.array_compact("item_ids"),
            "n_hit": n_hit,
            "contaminated": n_hit > 0,
        }
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text: str = "text",
) -> DataFrame:
    """Drop rows whose text contains a benchmark n-gram, leaving the other rows unchanged."""
    nested_df = documents.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return (
        find_contamination(nested_df, benchmark, window_words)
        .filter(~F.col("contaminated"))
        .select("row.*")
    )


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    text: str = "text",
) -> DataFrame:
    """Remove contaminated spans from each text, keeping every row. Uncontaminated and null texts are unchanged."""
    nested_df = documents.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    starts = F.array_prepend("hit_spans.end", F.lit(0).cast("long"))
    ends = F.array_append(
        "hit_spans.start", F.length(sanitize_text("text")).cast("long")
    )
    clean_segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(sanitize_text("text"), start + 1, end - start),
    )
    clean_text = F.when(
        F.col("contaminated"), F.array_join(clean_segments, "")
    ).otherwise(F.col("text"))
    temp_col = temp_column_name()
    scanned_df = find_contamination(nested_df, benchmark, window_words)
    return (
        scanned_df.select("row.*", clean_text.alias(temp_col))
        .withColumn(text, F.col(temp_col))
        .drop(temp_col)
    )
