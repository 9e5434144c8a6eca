"""Physical plan tests for scan pruning, pre-shuffle aggregation and skew handling, which results alone cannot verify."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmix.operators.skew import salted_join, join_summary, prepare_for_skew_join
from fundmix.queries import analytics, audits, core, files
from fundmix.sources.deliveries import read_monthly_blocks
from fundmix.sources.tables import read_archives


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final AQE physical plan, without expression IDs."""
    df.toArrow()
    plan = df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
    return re.sub(r"#\d+L?", "", plan.toString())


@pytest.fixture
def large_session(spark):
    """A session that simulates large tables by disabling auto-broadcast and lowering the skew threshold."""
    session = spark.newSession()
    settings = {
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


@pytest.fixture
def one_hot_key(large_session):
    return large_session.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 1000) AS key"
    )


def test_allocation_prunes_columns_and_aggregates_before_shuffle(
    large_session, sample_dir
):
    plan = get_final_plan(core.allocation(large_session, sample_dir))
    assert (
        "ReadSchema: struct<cnpj_fundo:string,tp_ativo:string,vl_merc_pos_final:decimal(20,2)>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(cnpj_fundo)]" in plan
    assert "partial_sum" in plan.rpartition("Exchange")[2]


@pytest.mark.parametrize(
    "query",
    [
        core.allocation,
        core.allocation_matrix_listed_types,
        audits.share_sum_audit,
        analytics.pooled_versus_mean,
        analytics.rolling_allocation,
        analytics.allocation_drift,
        analytics.fund_concentration,
        analytics.long_short_exposure,
    ],
)
def test_per_fund_queries_use_no_joins_and_at_most_two_shuffles(
    large_session, sample_dir, query
):
    plan = get_final_plan(query(large_session, sample_dir))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") <= 2
    assert not re.search("Join|Python|SinglePartition", plan)


@pytest.mark.parametrize("query", [analytics.top_holders])
def test_two_branches_share_one_scan(large_session, sample_dir, query):
    assert get_final_plan(query(large_session, sample_dir)).count("FileScan") == 1


def test_top_holders_applies_group_limit_before_shuffle(large_session, sample_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(analytics.top_holders(large_session, sample_dir)),
    )


def test_month_filter_is_pushed_down_to_archive_scan(large_session, sample_dir):
    blocks = read_monthly_blocks(
        large_session, read_archives(large_session, sample_dir), [202212]
    )
    assert "StringEndsWith(file_path,_202212.zip)" in get_final_plan(blocks)


def test_read_year_does_not_decode_again_after_validation(large_session, sample_dir):
    plan = (
        files.read_year(large_session, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "MapInArrow" not in plan and "monthly_archives" not in plan


def test_aqe_skew_join_with_aggregate_requires_preparation(one_hot_key):
    counts = one_hot_key.groupBy("key").count()
    assert "skew=true" not in get_final_plan(one_hot_key.join(counts, "key"))
    assert "skew=true" in get_final_plan(
        one_hot_key.join(prepare_for_skew_join(counts), "key")
    )


def test_hot_key_stays_distributed_when_summary_is_too_large_to_broadcast(one_hot_key):
    def get_max_hot_rows_per_task(joined_df: DataFrame) -> int:
        joined_pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
        return joined_pdf[joined_pdf["key"] == -1]["task"].value_counts().max()

    counts = one_hot_key.groupBy("key").count()
    assert get_max_hot_rows_per_task(one_hot_key.join(counts, "key")) == 30_000
    joined_df = join_summary(
        one_hot_key, counts, ["key"], "count", broadcast_rows=10, hot_fraction=0.01
    )
    assert get_max_hot_rows_per_task(joined_df) == 30_000 / 8


def test_salted_join_distributes_hot_key_across_tasks(large_session):
    large_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    left, right = (
        large_session.range(400).selectExpr("greatest(id, 299) AS key", f"id AS {name}")
        for name in "ab"
    )
    pairs = (
        salted_join(left, right, ["key"], piece_rows=10)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert len(pairs) == len(pairs.drop_duplicates(["a", "b"])) == 300 * 300 + 100
    assert (
        list(pairs) == ["key", "a", "b", "task"]
        and pairs["task"].value_counts().max() < len(pairs) / 4
    )
