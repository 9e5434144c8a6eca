"""Tests for the helpers that run vectorized code in Spark tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundmix.llm.batches import add_batch_columns, map_groups, sanitize_text
from fundmix.llm.ragged import slice_by_budget
from fundmix.llm.sampling import hash_sample, most_frequent
from fundmix.llm.words import Words
from tests.compare import assert_same_rows, collect_rows


@settings(deadline=None)
@given(st.lists(st.text("ab é😀\t\n\xa0", max_size=12), max_size=6), st.integers(0, 2))
def test_words_splits_each_text_on_ascii_whitespace(texts, offset):
    words = Words(pa.array(texts, pa.string())[offset:])
    expected = [
        [word.decode() for word in text.encode().split()] for text in texts[offset:]
    ]
    tokens = words.vocabulary.take(words.ids).to_pylist()
    assert [
        tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == expected


def test_slices_stay_within_budget_unless_single_item_exceeds_it():
    slices = slice_by_budget(np.array([2, 3, 0, 9, 1, 5]), 5)
    assert [(chunk.start, chunk.stop) for chunk in slices] == [
        (0, 3),
        (3, 4),
        (4, 5),
        (5, 6),
    ]


def test_add_batch_columns_preserves_row_alignment_and_replaces_conflicting_columns(
    spark,
):
    df = spark.range(500).selectExpr(
        "id", "repeat('x', int(id % 7)) AS text", "'old' AS SIZE", "id AS `a.b`", "id"
    )
    result_df = add_batch_columns(
        df,
        sanitize_text("text"),
        lambda texts: [pc.binary_length(texts)],
        "size int",
        block_bytes=20,
    )
    assert result_df.columns == ["id", "text", "a.b", "id", "size"]
    assert collect_rows(result_df) == [
        (n, "x" * (n % 7), n, n, n % 7) for n in range(500)
    ]


def test_sanitize_text_replaces_invalid_utf8(spark):
    # Deliberately corrupted: the middle byte is invalid UTF-8.
    df = spark.range(1).selectExpr("string(unhex('61FF62')) AS text")
    assert (
        add_batch_columns(
            df, sanitize_text("text"), lambda texts: [texts.to_pylist()], "text string"
        )
        .first()
        .text
        == "a\ufffdb"
    )


def test_map_groups_keeps_groups_intact_across_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = session.range(400).select(
        F.floor(F.sqrt("id")).alias("key"), "id", F.lit("x").alias("payload")
    )

    def compute_group_sizes(
        batch: pa.RecordBatch, bounds: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            {"key": batch["key"].take(bounds[:-1]), "size": np.diff(bounds)}
        )

    result_df = map_groups(
        df, ["key"], ["id"], compute_group_sizes, "key bigint, size bigint", "payload"
    )
    assert_same_rows(result_df, [(key, 2 * key + 1) for key in range(20)])


def test_top_k_and_hash_sample_match_full_sort(spark):
    df = spark.range(5000, numPartitions=7).selectExpr(
        "id % 4000 AS key", "5000 div (id + 1) AS count"
    )
    assert (
        collect_rows(most_frequent(df, "key", 300))
        == collect_rows(df.orderBy(F.desc("count"), "key"))[:300]
    )
    hash_sorted_df = (
        df.select("key").distinct().orderBy(F.shiftrightunsigned(F.xxhash64("key"), 1))
    )
    assert (
        collect_rows(hash_sample(df, "key", 50).select("key"))
        == collect_rows(hash_sorted_df)[:50]
    )
