"""Tests that stored tables are unaffected by input order, crashes and reruns."""

from datetime import datetime

import pytest

from fundmix.operators.allocation import allocation
from fundmix.plans import (
    amendments,
    backfill,
    directory,
    instruments,
    matrix_history,
    quarantine,
    refresh,
)
from fundmix.queries import maintenance
from fundmix.sources.tables import read_positions, read_table
from fundmix.storage.warehouse import Warehouse
from tests.builders import HEADER, make_archive, files, make_positions_df
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.stops import Stop, crash_before_release

# These batches are out of order, overlapping and repeated, but always contain complete months.
MONTH_FILTERS = [
    "ref_month >= 202211",
    "ref_month % 2 = 0",
    "ref_month < 202211",
    "ref_month = 202111",
]


def make_single_fund_archive(
    month: int, label: str = "X", folder: str = "a", **other_blocks
) -> dict[str, bytes]:
    block_contents = {
        int(name.removeprefix("block")): text for name, text in other_blocks.items()
    }
    return make_archive(
        folder, month, {1: f"{HEADER}\nA;Alfa;{label};1\n"} | block_contents
    )


def test_backfill_resumes_without_reprocessing_completed_months(spark, warehouse):
    source = files(
        spark,
        make_single_fund_archive(202201)
        | make_single_fund_archive(202202)
        | make_single_fund_archive(202203),
    )
    with pytest.raises(Stop), crash_before_release(2):
        backfill.backfill(source, warehouse, months_per_release=1)
    restarted = Warehouse(spark, warehouse.folder.uri)
    assert collect_rows(restarted.read(backfill.HISTORY)) == [(202201, "A", "X", 1.0)]
    assert backfill.backfill(source, restarted) == [202202, 202203]
    assert backfill.backfill(source, restarted) == []
    assert_same_rows(
        restarted.read(backfill.HISTORY),
        [(month, "A", "X", 1.0) for month in (202201, 202202, 202203)],
    )


def test_backfill_records_and_retries_failed_month(spark, warehouse):
    valid_archives = make_single_fund_archive(202201) | make_single_fund_archive(202202)
    backfill.backfill(
        files(
            spark,
            valid_archives | make_single_fund_archive(202202, folder="b", block7=None),
        ),
        warehouse,
    )
    assert_same_rows(
        warehouse.read(backfill.MONTH_STATUS), [(202201, "done"), (202202, "failed")]
    )
    expected_error = (202202, "b/cda_fi_202202.zip/cda_fi_BLC_7_202202.csv", "missing")
    assert collect_rows(warehouse.read(backfill.OFFENDING_FILES)) == [expected_error]
    assert warehouse.read(backfill.HISTORY).count() == 1

    assert backfill.backfill(
        files(spark, valid_archives | make_single_fund_archive(202202, folder="b")),
        warehouse,
    ) == [202202]
    assert_same_rows(
        warehouse.read(backfill.MONTH_STATUS), [(202201, "done"), (202202, "done")]
    )
    assert warehouse.read(backfill.OFFENDING_FILES).isEmpty()


def test_rebuild_overwrites_only_requested_months(spark, warehouse):
    backfill.backfill(
        files(
            spark, make_single_fund_archive(202201) | make_single_fund_archive(202202)
        ),
        warehouse,
    )
    backfill.rebuild_months(
        files(
            spark,
            make_single_fund_archive(202201, "Y")
            | make_single_fund_archive(202202, "Y"),
        ),
        warehouse,
        [202202],
    )
    assert_same_rows(
        warehouse.read(backfill.HISTORY),
        [(202201, "A", "X", 1.0), (202202, "A", "Y", 1.0)],
    )


def test_load_quarantines_invalid_data_and_is_idempotent(spark, warehouse):
    first_batch = make_single_fund_archive(
        202201, block2=f"{HEADER}\nB;n;X;1,5\n"
    ) | make_single_fund_archive(202202, block3=None)
    for _ in range(2):
        quarantine.load_archives(files(spark, first_batch), warehouse)
        assert collect_rows(warehouse.read(quarantine.POSITIONS)) == [
            (
                "a/cda_fi_202201.zip",
                "cda_fi_BLC_1_202201.csv",
                202201,
                1,
                "A",
                "Alfa",
                "X",
                1,
            )
        ]
        quarantined_df = warehouse.read(quarantine.QUARANTINE).select(
            "member_name", "record_no", "problem", "fields"
        )
        assert collect_rows(quarantined_df) == [
            ("cda_fi_BLC_2_202201.csv", 1, "bad_amount", ["B", "n", "X", "1,5"])
        ]
        rejected = ("a/cda_fi_202202.zip", 202202, "incomplete", "missing blocks: 3")
        assert collect_rows(quarantine.rejected_archives(warehouse)) == [rejected]

    quarantine.load_archives(
        files(
            spark,
            first_batch
            | make_single_fund_archive(202202, block3="CNPJ_FUNDO;NEW\nC;007"),
        ),
        warehouse,
    )
    assert quarantine.rejected_archives(warehouse).isEmpty()
    loaded_df = warehouse.read(quarantine.POSITIONS).select(
        "ref_month", "cnpj_fundo", "new"
    )
    assert_same_rows(
        loaded_df, [(202201, "A", None), (202202, "A", None), (202202, "C", "007")]
    )


def test_directory_upsert_is_independent_of_month_order(spark, warehouse, awkward_dir):
    for month_filter in MONTH_FILTERS:
        directory.merge_names(
            read_positions(spark, awkward_dir).filter(month_filter), warehouse
        )
    assert_matches_sql(
        directory.current_directory(warehouse),
        maintenance.DIRECTORY_UPSERT_SQL,
        awkward_dir,
    )


def test_year_to_date_is_independent_of_month_order(spark, warehouse, awkward_dir):
    for month_filter in MONTH_FILTERS:
        refresh.add_months_to_year_to_date(
            read_positions(spark, awkward_dir).filter(month_filter), warehouse
        )
    assert_matches_sql(
        warehouse.read(refresh.YEAR_TO_DATE),
        maintenance.YEAR_TO_DATE_REFRESH_SQL,
        awkward_dir,
    )


def test_amendments_are_order_independent_and_idempotent(spark, warehouse, awkward_dir):
    filings_df = read_table(spark, awkward_dir, "amended_filings")
    amendments.store_positions(read_positions(spark, awkward_dir), warehouse)
    for batch_filter in [
        "day(received_at) = 2 AND filing_id > 500",
        "day(received_at) = 1",
        "filing_id <= 500",
    ]:
        amendments.apply_amendments(filings_df.filter(batch_filter), warehouse)
    assert_matches_sql(
        amendments.current_positions(warehouse),
        maintenance.AMENDMENT_MERGE_SQL,
        awkward_dir,
    )
    paths_before_rerun = warehouse.locations(amendments.POSITIONS)
    amendments.apply_amendments(filings_df, warehouse)
    assert warehouse.locations(amendments.POSITIONS) == paths_before_rerun


def test_incremental_refresh_matches_full_rebuild(spark, warehouse, awkward_dir):
    positions_df = read_positions(spark, awkward_dir)
    cutoff = datetime(2023, 1, 4)
    refresh.publish_as_of(positions_df, warehouse, cutoff)
    unaffected_paths = [
        path for path in warehouse.locations(refresh.MONTHLY) if path.endswith("202110")
    ]
    for expected_actions in ({"insert", "update"}, {"update"}):
        changes_df = refresh.refresh_late_rows(positions_df, warehouse, cutoff)
        assert {row.action for row in changes_df.collect()} == expected_actions
        assert_same_rows(
            warehouse.read(refresh.MONTHLY), allocation(positions_df, ["ref_month"])
        )
    assert unaffected_paths and set(unaffected_paths) <= set(
        warehouse.locations(refresh.MONTHLY)
    )


def test_matrix_history_adds_columns_without_renaming_existing_ones(spark, warehouse):
    columns = "cnpj_fundo ref_month tp_ativo vl_merc_pos_final"
    february = [
        ("F", 202202, "A/B", 1),
        ("F", 202202, "A:B", 2),
        ("F", 202202, "S.A.", 1),
    ]
    for month_rows in ([("F", 202201, "A:B", 1)], february, february):
        matrix_history.append_months(
            make_positions_df(spark, columns, month_rows), warehouse
        )
    history_df = matrix_history.read_history(warehouse)
    assert history_df.columns == ["id_cnpj", "ref_month", "a_b", "a_b_2", "s.a."]
    assert_same_rows(
        history_df, [("F", 202201, 1.0, 0.0, 0.0), ("F", 202202, 0.5, 0.25, 0.25)]
    )
    mapping = [
        ("A:B", 1, "a_b", 202201),
        ("A/B", 2, "a_b_2", 202202),
        ("S.A.", 3, "s.a.", 202202),
    ]
    assert_same_rows(warehouse.read(matrix_history.COLUMNS), mapping)


def test_instrument_tables_are_plain_parquet_directories(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "fundmix.storage.scratch.shared_folder", lambda _: str(tmp_path)
    )
    result_df = maintenance.instrument_directory(spark, awkward_dir)
    (output_dir,) = tmp_path.glob("fundmix-instruments-*")
    stored_df = spark.read.parquet(str(output_dir / instruments.INSTRUMENTS))
    assert_matches_sql(stored_df, maintenance.INSTRUMENT_DIRECTORY_SQL, awkward_dir)
    conflicts_df = spark.read.parquet(str(output_dir / instruments.CONFLICTS))
    assert (
        conflicts_df.count()
        == sum(row.conflicting_rows for row in result_df.collect())
        > 0
    )
