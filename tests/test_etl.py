"""End-to-end tests for the publishing jobs, from input files to published tables, as functions and via the CLI."""

import csv
import json
from pathlib import Path
from unittest.mock import patch

import pytest
from fundmix.plans import backfill
from fundmix.plans.checked_year import run_checked_year
from fundmix.plans.etl import EXTRACT, EtlOptions, export_consolidated, run_monthly
from fundmix.sources import deliveries
from fundmix.sources.blocks import union_blocks
from fundmix.sources.deliveries import DecodedMonths, DeliveryError
from fundmix.storage.scratch import scratch_scope
from fundmix.streaming.deliveries import MONTHLY_ALLOCATION
from tests.builders import HEADER, make_archive, blocks, files, write_files
from tests.compare import assert_same_rows, collect_rows

DECEMBER_BLOCKS = {
    1: f"{HEADER}\nA;Alfa;Ações;75.00\nB;;Ouro;1\n",
    2: "TP_ATIVO;PROBLEM;VL_MERC_POS_FINAL;CNPJ_FUNDO;DENOM_SOCIAL\nCDB/RDB; a,b ;25;A;Alfa\n",
}


@pytest.fixture
def inbox(tmp_path):
    return write_files(
        tmp_path / "inbox", make_archive("sender", 202212, DECEMBER_BLOCKS)
    )


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def read_csv_rows(output_dir: str, table: str) -> list[dict]:
    """Read a table's CSV part files without Spark, as an external consumer would."""
    part_files = sorted(Path(output_dir, table).rglob("*.csv"))
    return [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text("utf-8").splitlines())
    ]


def test_monthly_job_writes_extract_and_three_tables(spark, inbox, output):
    tables = run_monthly(spark, 2022, 12, inbox, output)
    assert_same_rows(
        tables.directory, [("A", "Alfa"), ("B", "Sem denominacao social NaN")]
    )
    assert_same_rows(
        tables.long, [("A", "Ações", 0.75), ("A", "CDB/RDB", 0.25), ("B", "Ouro", 1.0)]
    )
    assert tables.matrix.columns == ["id_cnpj", "acoes", "cdb_rdb", "ouro"]
    assert_same_rows(tables.matrix, [("A", 0.75, 0.25, 0.0), ("B", 0.0, 0.0, 1.0)])
    assert list(read_csv_rows(output, EXTRACT)[0]) == [
        "ref_month",
        "block_no",
        *HEADER.split(";"),
        "PROBLEM",
    ]
    assert sorted(tuple(row.values()) for row in read_csv_rows(output, EXTRACT)) == [
        ("202212", "1", "A", "Alfa", "Ações", "75.00", ""),
        ("202212", "1", "B", "", "Ouro", "1", ""),
        ("202212", "2", "A", "Alfa", "CDB/RDB", "25", " a,b "),
    ]


def test_checked_year_overwrites_outputs_only_when_validation_passes(spark, output):
    contents = make_archive("a", 202202, DECEMBER_BLOCKS) | make_archive(
        "a", 202203, {1: f"{HEADER}\nA;Alfa;X;1\nA;;X;1\n;;X;1\n"}
    )
    contents |= make_archive("a", 202204, {2: None}) | make_archive(
        "a", 202205, {1: f"{HEADER}\nA;Alfa;;1\n"}
    )
    header = "CNPJ_FUNDO,DENOM_SOCIAL,TP_ATIVO,VL_MERC_POS_FINAL"
    february = (3, 3, header.replace("TP_", "PROBLEM,TP_"))
    may = (1, 0, header)
    assert collect_rows(
        run_checked_year(spark, 2022, files(spark, contents), output)
    ) == [
        (202201, "bad_input", None, None, None, None, None),
        (202202, "published", 3, 0, *february),
        (202203, "key_violation", 3, 1, *february),
        (202204, "bad_input", None, None, *february),
        (202205, "published", 1, 0, *may),
        *(
            (period, "bad_input", None, None, *may)
            for period in [*range(202206, 202213), 2022]
        ),
    ]


def test_checked_year_decodes_each_month_once(spark, output):
    with patch.object(
        deliveries, "files_of_months", wraps=deliveries.files_of_months
    ) as files_spy:
        log_df = run_checked_year(
            spark, 2022, files(spark, make_archive("a", 202204, {2: None})), output
        )
    assert [row.status for row in log_df.collect()] == ["bad_input"] * 13
    assert [
        month for call in files_spy.call_args_list for month in call.args[2]
    ] == list(range(202201, 202213))


def test_archive_table_is_scanned_once_and_reads_are_pruned_by_month(spark):
    source = files(
        spark,
        make_archive("a", 202211, {1: f"{HEADER}\nC;Gama;X;1\n"})
        | make_archive("a", 202212, DECEMBER_BLOCKS),
    )
    with scratch_scope(), patch.object(
        deliveries, "files_of_months", wraps=deliveries.files_of_months
    ) as files_spy:
        decoded = DecodedMonths(spark, source, [202211, 202212])
        assert files_spy.call_count == 1
        with patch.object(
            deliveries,
            "Saved",
            side_effect=AssertionError("the summary was written again"),
        ):
            november_df = union_blocks(decoded.sound_blocks([202211]))
        assert collect_rows(november_df) == [(202211, 1, "C", "Gama", "X", 1)]
        scan = november_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numFiles").value() == 1


@pytest.mark.parametrize("kind", ["table", "folder"])
def test_months_decoded_together_are_validated_independently(spark, tmp_path, kind):
    # The corrupt archive and the invalid amount are synthetic test data.
    contents = (
        make_archive("a", 202201, DECEMBER_BLOCKS)
        | make_archive("b", 202201, DECEMBER_BLOCKS)
        | {"a/notes_202201.zip": b"no archive"}
    )
    contents |= {"a/cda_fi_202202.zip": b"damaged"} | make_archive(
        "a", 202203, {2: None, 3: f"{HEADER}\nA;n;X;bad\n"}
    )
    contents |= make_archive("a", 202204, {1: f"{HEADER}\n;;;\n"}) | make_archive(
        "a", 202205, {}
    )
    source = (
        files(spark, contents | {None: b""})
        if kind == "table"
        else write_files(tmp_path, contents)
    )
    march_path_template = "a/cda_fi_202203.zip/cda_fi_BLC_{}_202203.csv"
    errors_by_month = {
        202202: [("a/cda_fi_202202.zip", "unreadable")],
        202203: [
            (march_path_template.format(2), "missing"),
            (march_path_template.format(3), "bad_records"),
        ],
        202206: [(None, "nothing delivered")],
    }
    with scratch_scope():
        decoded = DecodedMonths(spark, source, range(202201, 202207))
        for months, expected_count in [
            ([202201], 6),
            ([202204], 1),
            ([202205], 0),
            ([202201, 202204, 202205], 7),
        ]:
            assert union_blocks(decoded.sound_blocks(months)).count() == expected_count
        for month, expected in errors_by_month.items():
            with pytest.raises(DeliveryError) as exc_info:
                decoded.sound_blocks([202201, month])
            assert_same_rows(
                exc_info.value.findings(spark), [(month, *error) for error in expected]
            )


def test_empty_archive_table_raises_delivery_error(spark):
    with scratch_scope(), pytest.raises(
        DeliveryError, match="202212: nothing delivered"
    ):
        DecodedMonths(spark, files(spark, {}), [202211, 202212]).sound_blocks([202212])


@pytest.mark.parametrize(
    "fault", [None, f"{HEADER}\nA;n;X;1,5\n", f"{HEADER}\nA;n;X;1;extra\n"]
)
def test_invalid_delivery_publishes_nothing(spark, tmp_path, inbox, output, fault):
    write_files(Path(inbox), make_archive("other", 202212, {5: fault}))
    with pytest.raises(
        DeliveryError, match="other/cda_fi_202212.zip/cda_fi_BLC_5_202212.csv"
    ):
        run_monthly(spark, 2022, 12, inbox, output)
    assert not Path(output).exists()
