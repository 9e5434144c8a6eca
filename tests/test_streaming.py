"""Tests that streaming output is unaffected by input order, micro-batch boundaries and restarts."""

import os
from collections.abc import Callable
from datetime import datetime, timedelta
from typing import NamedTuple
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from fundmix.plans import quarantine
from fundmix.queries import streams
from fundmix.sources.folders import stream_folder
from fundmix.sources.tables import stream_table
from fundmix.storage.warehouse import Release, Warehouse
from fundmix.streaming import allocation, arrivals, deliveries, landing
from tests.builders import (
    HEADER,
    make_archive,
    blocks,
    read_rows,
    write_files,
    write_table,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.stops import crash_after_release, crash_before_release
from tests.test_plans import get_final_plan


class Job(NamedTuple):
    query: Callable
    start: Callable
    inputs: list[str]
    table: str


POSITION_TABLES = ["fund_positions"]
JOBS = [
    Job(
        streams.stream_archive_ingest,
        deliveries.ingest_archives,
        ["monthly_archives"],
        deliveries.MONTHLY_ALLOCATION,
    ),
    Job(
        streams.stream_block_completion,
        deliveries.release_complete_deliveries,
        ["block_files"],
        deliveries.COMPLETE_DELIVERIES,
    ),
    Job(
        streams.stream_allocation,
        allocation.maintain_annual_allocation,
        POSITION_TABLES,
        allocation.ANNUAL_ALLOCATION,
    ),
    Job(
        streams.stream_name_conflicts,
        allocation.maintain_directory,
        POSITION_TABLES,
        allocation.DIRECTORY,
    ),
    Job(
        streams.stream_deduplicate,
        landing.land_distinct_positions,
        POSITION_TABLES,
        landing.DISTINCT_POSITIONS,
    ),
    Job(
        streams.stream_amendments,
        landing.track_amendments,
        ["amended_filings"],
        landing.CURRENT_AMENDMENTS,
    ),
    Job(
        streams.stream_arrival_windows,
        arrivals.count_weekly_arrivals,
        POSITION_TABLES,
        arrivals.WEEKLY_ARRIVALS,
    ),
    Job(
        streams.stream_filing_sessions,
        arrivals.track_filing_sessions,
        POSITION_TABLES,
        arrivals.SESSIONS,
    ),
    Job(
        streams.stream_net_asset_match,
        arrivals.match_net_assets,
        [*POSITION_TABLES, "fund_net_assets"],
        arrivals.NET_ASSET_MATCHES,
    ),
]


def run(spark, folder, start_job, inputs) -> Warehouse:
    """Start or restart a streaming job and process all available input, one file per micro-batch."""
    warehouse = Warehouse(spark, str(folder / "warehouse"))
    start_job(
        *(stream_table(spark, str(folder), name, files_per_batch=1) for name in inputs),
        warehouse,
    ).awaitTermination()
    return warehouse


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.query.__name__)
def test_output_is_unaffected_by_batching_and_restarts(
    spark, tmp_path, awkward_dir, job
):
    def write_input_parts(*parts):
        for name in job.inputs:
            for part in parts:
                write_table(tmp_path, name, read_rows(awkward_dir, name)[part::4])

    write_input_parts(0, 1)
    with pytest.raises(StreamingQueryException, match="Stop"), crash_before_release(2):
        run(spark, tmp_path, job.start, job.inputs)
    write_input_parts(2)
    with pytest.raises(StreamingQueryException, match="Stop"), crash_after_release(2):
        run(spark, tmp_path, job.start, job.inputs)
    write_input_parts(3)
    warehouse = run(spark, tmp_path, job.start, job.inputs)

    assert warehouse.release_no == 4
    expected_df = job.query(spark, awkward_dir)
    actual_df = warehouse.read(job.table)
    if "percentual_ativo" in actual_df.columns:
        actual_df = allocation.read_allocation(
            warehouse, job.table, expected_df.columns[0]
        )
    assert_same_rows(actual_df.select(expected_df.columns), expected_df)


def test_allocation_matches_reference_sql_after_each_batch(
    spark, tmp_path, awkward_dir
):
    for part in range(3):
        write_table(
            tmp_path,
            "fund_positions",
            read_rows(awkward_dir, "fund_positions")[part::3],
        )
        warehouse = run(
            spark, tmp_path, allocation.maintain_annual_allocation, POSITION_TABLES
        )
        allocation_df = allocation.read_allocation(
            warehouse, allocation.ANNUAL_ALLOCATION, "ref_year"
        )
        assert_matches_sql(allocation_df, streams.STREAM_ALLOCATION_SQL, str(tmp_path))


def test_redelivered_positions_are_deduplicated(spark, tmp_path, awkward_dir):
    row_counts = []
    for _ in range(2):
        write_table(
            tmp_path, "fund_positions", read_rows(awkward_dir, "fund_positions")
        )
        warehouse = run(
            spark, tmp_path, landing.land_distinct_positions, POSITION_TABLES
        )
        row_counts.append(warehouse.read(landing.DISTINCT_POSITIONS).count())
    assert row_counts[0] == row_counts[1] > 0


@pytest.mark.parametrize("job", JOBS[2:5], ids=lambda job: job.query.__name__)
def test_single_row_batch_has_bounded_write_amplification(spark, tmp_path, job):
    fund_count = 3200
    write_table(
        tmp_path,
        "fund_positions",
        [{"cnpj_fundo": str(fund), "tp_ativo": "X"} for fund in range(fund_count)],
    )
    initial_files = set(
        run(spark, tmp_path, job.start, job.inputs).read(job.table).inputFiles()
    )
    write_table(
        tmp_path,
        "fund_positions",
        [{"cnpj_fundo": "7", "denom_social": "Renamed", "tp_ativo": "Y"}],
    )
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.shuffle.partitions", "17")
    result_df = run(new_session, tmp_path, job.start, job.inputs).read(job.table)
    assert result_df.count() == fund_count + 1
    assert (
        spark.read.parquet(*set(result_df.inputFiles()) - initial_files).count()
        < fund_count / 12
    )


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    write_table(tmp_path, "fund_positions", [{"cnpj_fundo": "prompt"}])
    run(spark, tmp_path, allocation.maintain_directory, POSITION_TABLES)
    write_table(tmp_path, "fund_positions", [{"cnpj_fundo": "late"}])
    old_mtime = datetime(2020, 1, 1).timestamp()
    os.utime(
        max((tmp_path / "fund_positions.parquet").iterdir()), (old_mtime, old_mtime)
    )
    assert (
        run(spark, tmp_path, allocation.maintain_directory, POSITION_TABLES)
        .read(allocation.DIRECTORY)
        .count()
        == 2
    )


def test_late_row_merges_adjacent_sessions(spark, tmp_path):
    def ingest_and_get_session_sizes(*hours):
        times = [datetime(2023, 1, 1) + timedelta(hours=hour) for hour in hours]
        write_table(
            tmp_path,
            "fund_positions",
            [{"cnpj_fundo": "A", "received_at": time} for time in times],
        )
        sessions = run(
            spark, tmp_path, arrivals.track_filing_sessions, POSITION_TABLES
        ).read(arrivals.SESSIONS)
        return [
            row.position_rows for row in sessions.orderBy("session_start").collect()
        ]

    assert ingest_and_get_session_sizes(0, 12, 18.001) == [1, 1, 1]
    assert ingest_and_get_session_sizes(6) == [3, 1]


def test_delivery_is_released_only_when_all_eight_blocks_arrive(spark, tmp_path):
    def ingest_and_collect_deliveries():
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
        inbox = stream_folder(spark, str(tmp_path / "inbox"))
        deliveries.release_complete_deliveries(inbox, warehouse).awaitTermination()
        return collect_rows(
            warehouse.read(deliveries.COMPLETE_DELIVERIES).select(
                "folder", "good_records", "total_value"
            )
        )

    *initial_blocks, last_block = blocks(202212, {1: f"{HEADER}\nA;n;X;2\n"}).items()
    write_files(tmp_path / "inbox" / "a", dict(initial_blocks))
    assert ingest_and_collect_deliveries() == []
    write_files(tmp_path / "inbox" / "a", dict([last_block]))
    assert ingest_and_collect_deliveries() == [("a", 1, 2)]
    write_files(tmp_path / "inbox" / "b", dict(initial_blocks))
    assert ingest_and_collect_deliveries() == [("a", 1, 2)]


def test_redelivered_archive_is_not_double_counted(spark, tmp_path):
    contents = make_archive(
        "a", 202212, {1: f"{HEADER}\nA;n;X;2\nA;n;X;bad\n"}
    ) | make_archive("b", 202212, {8: None})
    rows = [
        {"file_path": path, "file_bytes": content} for path, content in contents.items()
    ]
    for _ in range(2):
        write_table(tmp_path, "monthly_archives", rows)
    warehouse = run(spark, tmp_path, deliveries.ingest_archives, ["monthly_archives"])
    allocation_df = allocation.read_allocation(
        warehouse, deliveries.MONTHLY_ALLOCATION, "ref_month"
    )
    assert collect_rows(allocation_df) == [(202212, "A", "X", 2, 1.0)]
    assert [row.problem for row in warehouse.read(quarantine.QUARANTINE).collect()] == [
        "bad_amount"
    ]
    assert [
        row.reason for row in quarantine.rejected_archives(warehouse).collect()
    ] == ["missing blocks: 8"]


def test_stream_fails_when_tables_are_ahead_of_checkpoint(spark, tmp_path):
    write_table(tmp_path, "fund_positions", [{"cnpj_fundo": "A"}])
    with Warehouse(spark, str(tmp_path / "warehouse")).release() as release:
        release.progress["annual_allocation"] = 5
    with pytest.raises(StreamingQueryException, match="its tables are at batch 5"):
        run(spark, tmp_path, allocation.maintain_annual_allocation, POSITION_TABLES)


def test_first_batch_is_written_sorted_by_fund_without_staging(spark, tmp_path):
    funds = [f"{fund:03d}" for fund in range(200)]
    write_table(
        tmp_path, "fund_positions", [{"cnpj_fundo": fund} for fund in funds[::-1] * 2]
    )
    with patch.object(
        Release, "staged", side_effect=AssertionError("a scratch copy was written")
    ):
        df = run(
            spark, tmp_path, landing.land_distinct_positions, POSITION_TABLES
        ).read(landing.DISTINCT_POSITIONS)
    funds_per_file = sorted(
        [row.cnpj_fundo for row in spark.read.parquet(file).collect()]
        for file in df.inputFiles()
    )
    assert [fund for file_funds in funds_per_file for fund in file_funds] == funds


def test_batch_is_not_rescanned_for_row_count(spark, tmp_path, warehouse):
    def ingest_and_count_scans(rows):
        write_table(tmp_path, "fund_positions", rows)
        query = landing.land_distinct_positions(
            stream_table(spark, str(tmp_path), "fund_positions"), warehouse
        )
        query.awaitTermination()
        assert_matches_sql(
            warehouse.read(landing.DISTINCT_POSITIONS),
            streams.STREAM_DEDUPLICATE_SQL,
            str(tmp_path),
        )
        return sum(progress.numInputRows for progress in query.recentProgress) / len(
            rows
        )

    edge_cases = [
        {},
        {"cnpj_fundo": ""},
        {"cnpj_fundo": "A", "ds_ativo": ""},
        {"cnpj_fundo": "A"},
        {"vl_merc_pos_final": 0},
    ]
    assert ingest_and_count_scans(edge_cases * 2) == 2
    assert ingest_and_count_scans([*edge_cases, {"cnpj_fundo": "B"}]) == 1


def test_net_asset_match_scans_log_once_for_typical_portfolios(spark, tmp_path):
    def record_plan_and_upsert(release, table_name, df, *args):
        # Everything after the first InMemoryRelation is the plan that populated the cache.
        plan = get_final_plan(df)
        plan_stats.append(
            (
                plan.count("InMemoryTableScan"),
                plan.partition("InMemoryRelation")[0].count("Exchange"),
            )
        )
        original_upsert(release, table_name, df, *args)

    plan_stats, original_upsert = [], Release.upsert
    write_table(tmp_path, "fund_positions", [{"cnpj_fundo": "A"}])
    write_table(tmp_path, "fund_net_assets", [{"cnpj_fundo": "A", "vl_patrim_liq": 1}])
    with patch.object(Release, "upsert", record_plan_and_upsert):
        assert (
            streams.stream_net_asset_match(spark, str(tmp_path)).first().matched_rows
            == 1
        )
    [(scan_count, shuffle_count)] = plan_stats
    assert scan_count == 1 and shuffle_count <= 2
