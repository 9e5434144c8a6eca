"""Tests that per-task memory, input and disk usage stay bounded as tables grow. All data is synthetic."""

from unittest.mock import patch

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from fundmix.analytics.prices import allocation_attribution
from fundmix.analytics.trends import rolling_allocation
from fundmix.audits.positions import duplicate_positions
from fundmix.network import look_through
from fundmix.operators import sizing
from fundmix.operators.allocation import sum_by_type
from fundmix.operators.neighbours import _apply_per_node
from fundmix.operators.pooling import year_to_date_sums
from fundmix.storage.directory import Directory
from fundmix.storage.scratch import Saved
from tests.builders import make_positions_df
from tests.compare import assert_same_rows
from tests.test_plans import get_final_plan


@pytest.fixture
def many_funds(spark, monkeypatch):
    """Enough positions to fill 16 tasks, in a session with four shuffle partitions."""
    monkeypatch.setattr(sizing, "TASK_ROWS", 100)
    rows = [
        (str(fund), month, "X", "bond", 1)
        for fund in range(800)
        for month in (202201, 202202)
    ]
    return make_positions_df(
        spark, "cnpj_fundo ref_month tp_ativo cd_ativo vl_merc_pos_final", rows
    )


def count_rows_per_task(df: DataFrame) -> list[int]:
    return (
        df.withColumn("task", F.spark_partition_id())
        .toPandas()["task"]
        .value_counts()
        .tolist()
    )


def test_task_count_scales_with_file_size_and_falls_back_to_row_count(
    spark, tmp_path, monkeypatch
):
    def make_parquet_df(row_count: int) -> DataFrame:
        spark.range(row_count).select(F.xxhash64("id")).write.parquet(
            str(tmp_path / str(row_count))
        )
        return spark.read.parquet(str(tmp_path / str(row_count)))

    monkeypatch.setattr(sizing, "TASK_ROWS", 1000)
    dfs = [make_parquet_df(row_count) for row_count in (0, 8000, 80_000)]
    empty_estimate, small_estimate, large_estimate = (
        sizing.estimate_task_count(df, by_size=True) for df in dfs
    )
    assert (
        empty_estimate == 4
        and small_estimate >= sizing.estimate_task_count(dfs[1])
        and large_estimate >= 9 * small_estimate
    )
    unknown_size_df = spark.sparkContext.range(16_000).toDF("long")
    assert sizing.estimate_task_count(unknown_size_df, by_size=True) == 16


def test_year_to_date_sums_bounds_rows_per_task(many_funds):
    row_counts = count_rows_per_task(
        year_to_date_sums(sum_by_type(many_funds, ["ref_month"]))
    )
    assert sum(row_counts) == 1600 and max(row_counts) <= 100


def test_allocation_attribution_repartitions_before_aggregating(many_funds):
    first_stage_plan = get_final_plan(allocation_attribution(many_funds)).rpartition(
        "Exchange"
    )[2]
    assert ", 32)" in first_stage_plan and "Aggregate" not in first_stage_plan


def test_hot_node_is_passed_to_python_once_per_bounded_group(spark):
    def describe_request(request):
        return pd.DataFrame(
            [
                {
                    "party": request.party,
                    "leads": request.leads,
                    "content": request.content,
                }
            ]
        )

    requests_df = spark.range(100).selectExpr(
        "7L AS node", "id AS home", "array('a', 'b') AS ids"
    )
    node_df = spark.range(7, 8).selectExpr("id AS node", "'residents' AS content")
    result_pdf = _apply_per_node(
        requests_df,
        node_df,
        describe_request,
        "party long, leads boolean, content string",
        20,
        4,
    ).toPandas()
    assert list(result_pdf["content"]) == ["residents"] * 100
    assert (
        result_pdf.groupby("party")["leads"].agg(["size", "sum"]).values.tolist()
        == [[10, 1]] * 10
    )


def test_rolling_allocation_bounds_rows_per_task(many_funds):
    row_counts = count_rows_per_task(rolling_allocation(many_funds))
    assert sum(row_counts) == 1600 and max(row_counts) <= 200


def test_large_csv_extract_is_split_into_files_for_parallel_reads(spark, tmp_path):
    directory = Directory(spark, str(tmp_path))
    directory.replace_csv("extract", spark.range(600_000, numPartitions=1))
    row_counts = [
        row["count"]
        for row in directory.read_csv("extract")
        .groupBy("_metadata.file_name")
        .count()
        .collect()
    ]
    assert sum(row_counts) == 600_000 and max(row_counts) <= 250_000


def test_look_through_materializes_one_row_per_fund_not_per_asset_type(spark):
    def save_and_record(*args, **metrics):
        saved_tables.append(Saved(*args, **metrics))
        return saved_tables[-1]

    cycle = {"A": "B", "B": "C", "C": "A"}
    asset_types = [f"type {number}" for number in range(9)]
    saved_tables = []
    rows = [
        (fund, asset_type, 1, None)
        for fund in cycle
        for asset_type in [*asset_types, "(unresolved)"]
    ]
    rows += [(fund, "Cotas", 10, held_fund) for fund, held_fund in cycle.items()]
    positions_df = make_positions_df(
        spark, "cnpj_fundo tp_ativo vl_merc_pos_final cnpj_fundo_cota", rows
    )
    with patch.object(look_through, "Saved", save_and_record):
        result_df = look_through.look_through_allocation(positions_df)
    shares = dict.fromkeys(asset_types, (1 - 0.5**13) / 10) | {
        "(unresolved)": (1 - 0.5**13) / 10 + 0.5**13
    }
    assert_same_rows(
        result_df,
        [(fund, 202212, *share) for fund in cycle for share in shares.items()],
    )
    assert max(
        table.count for table in saved_tables if "cnpj_fundo" in table.rows.columns
    ) == len(cycle)


def test_duplicate_positions_repartitions_before_aggregating(many_funds):
    first_stage_plan = get_final_plan(
        duplicate_positions(many_funds.union(many_funds))
    ).rpartition("Exchange")[2]
    assert ", 32)" in first_stage_plan and "Aggregate" not in first_stage_plan
