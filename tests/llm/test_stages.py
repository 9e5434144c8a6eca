"""Tests for resuming an interrupted multi-stage pipeline."""

from unittest.mock import Mock

import pytest

from fundmix.llm.stages import run_stages
from fundmix.llm.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.stops import Stop


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, small_sample_dir, sample_dir
):
    filter_english = Mock(
        side_effect=lambda spark, docs, data_dir: docs.filter("lang = 'en'")
    )
    with pytest.raises(Stop):
        run_stages(
            spark,
            [("english", filter_english), ("ids", Mock(side_effect=Stop))],
            small_sample_dir,
            str(tmp_path),
        )
    stages = [
        ("english", filter_english),
        ("ids", lambda spark, docs, data_dir: docs.select("doc_id")),
    ]
    first_result, last_result = run_stages(
        spark, stages, small_sample_dir, str(tmp_path)
    )

    expected = collect_rows(
        read_table(spark, small_sample_dir, "documents")
        .filter("lang = 'en'")
        .select("doc_id")
    )
    assert (
        filter_english.call_count == 1
        and first_result.rows == last_result.rows == len(expected) > 0
    )
    assert_same_rows(spark.read.parquet(last_result.path), expected)
    for other_stages, data_dir in (
        (stages, sample_dir),
        (stages[1:], small_sample_dir),
    ):
        with pytest.raises(ValueError, match="was run on"):
            run_stages(spark, other_stages, data_dir, str(tmp_path))
