"""Tests for the digest index: deduplication within and across batches and sessions, recovery and query plans."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from fundmix.llm.exact_dedup import DigestIndex, text_digest
from fundmix.llm.keepers import apply_dedup_decisions
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import make_documents_df
from tests.stops import Stop

DECISION_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def test_keeps_longest_duplicate_and_breaks_ties_by_smallest_id(spark, tmp_path):
    long_text = "word " * 1_000_000
    rows = [
        (1, "ab"),
        (3, "a b"),
        (2, "a\tb"),
        (4, "AB"),
        (5, "a\xa0b"),
        (6, None),
        (7, ""),
        (8, "\x0b\x0c\r\n"),
    ]
    rows += [
        (9, "twice"),
        (9, "twice"),
        (9, "same id"),
        (None, "x"),
        (10, "x"),
        (None, "y"),
    ]
    rows += [(11, long_text + "a"), (12, long_text + "b")]
    documents_df = make_documents_df(spark, rows).withColumns(
        dict.fromkeys(["digest", "kept", "rank", "row_key"], F.lit("mine"))
    )
    decisions_df = DigestIndex(spark, str(tmp_path)).add(documents_df, "first")
    expected = [(1, 2, 3, False), (2, 2, 3, True), (3, 2, 3, False)]
    expected += [(6, 8, 3, False), (7, 8, 3, False), (8, 8, 3, True)]
    expected += [
        (9, 9, 2, True),
        (9, 9, 2, False),
        (None, 10, 2, False),
        (10, 10, 2, True),
    ]
    expected += [(doc_id, doc_id, 1, True) for doc_id in (4, 5, 9, None, 11, 12)]
    assert_same_rows(decisions_df.select(DECISION_COLUMNS), expected)
    for deduplicated_df in (
        apply_dedup_decisions(documents_df, decisions_df),
        apply_dedup_decisions(documents_df, decisions_df, broadcast_keys=0),
    ):
        assert deduplicated_df.columns == documents_df.columns
        assert_same_rows(
            deduplicated_df.select("doc_id", "kept"),
            [(row[0], "mine") for row in expected if row[3]],
        )


def test_dropping_few_duplicates_does_not_shuffle_text(spark, tmp_path):
    documents_df = make_documents_df(spark, [(1, "copy"), (2, "copy"), (3, "alone")])
    deduplicated_df = apply_dedup_decisions(
        documents_df, DigestIndex(spark, str(tmp_path)).add(documents_df, "first")
    )
    assert_same_rows(deduplicated_df, [(1, "copy"), (3, "alone")])
    assert (
        "hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )


def test_deduplicates_against_existing_index_when_failed_batch_is_retried(
    spark, tmp_path
):
    with DigestIndex(spark, str(tmp_path / "an index"), buckets=3) as new_index:
        new_index.add(make_documents_df(spark, [(5, "old"), (6, "older")]), "first")
    index = DigestIndex(spark, str(tmp_path / "an index"), buckets=8)
    second_batch_df = make_documents_df(
        spark, [(1, " o l d "), (6, "older"), (2, "new"), (3, "new")]
    )
    with pytest.raises(Stop), patch(
        "fundmix.llm.exact_dedup.join_summary", side_effect=Stop
    ):
        index.add(second_batch_df, "second")
    expected = [(1, 5, 1, False), (6, 6, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
    assert_same_rows(
        index.add(second_batch_df, "second").select(DECISION_COLUMNS), expected
    )
    assert_same_rows(
        index.entries().drop("digest"), [(5, "first"), (6, "first"), (2, "second")]
    )
    assert index.buckets == 3


def test_bucketed_join_does_not_shuffle_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    skewed_df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'hot', string(id)) AS text"
    )
    assert collect_rows(
        index.add(skewed_df, "first").filter("doc_id = 2997").select(DECISION_COLUMNS)
    ) == [(2997, 0, 1000, False)]
    unseen_df = index.unseen(
        spark.range(6).select(text_digest(F.col("id").cast("string")).alias("digest"))
    )
    assert len(unseen_df.collect()) == 2
    plan = unseen_df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
    assert (
        re.search("SortMergeJoin.*LeftAnti", plan)
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
