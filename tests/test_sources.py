"""Tests for reading CSV files and archives from folders: dialects, layouts, large files and corrupt files."""

import csv
import io
import zipfile
from decimal import Decimal
from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from fundmix.audits.files import block_completeness, column_profile
from fundmix.plans import backfill, quarantine
from fundmix.sources import decoding
from fundmix.sources.blocks import loose_blocks, union_blocks, zipped_blocks
from fundmix.sources.decoding import UNPACKED_BYTES
from fundmix.sources.delimited import (
    Dialect,
    csv_chunks,
    records,
    scan_csv,
    scan_zip_csv,
    unreadable_archives,
)
from fundmix.sources.deliveries import (
    DeliveryError,
    read_month,
    read_year,
    summarize_deliveries,
)
from fundmix.sources.folders import read_folder, stream_folder
from fundmix.sources.splitting import CHUNK_CHARACTERS, split_csv
from fundmix.storage.warehouse import Warehouse
from fundmix.streaming.deliveries import ingest_archives
from tests.builders import HEADER, make_archive, blocks, files, write_files, zipped
from tests.compare import assert_same_rows, collect_rows

CSV_SPLIT_EDGE_CASES = {
    "quoted.csv": b'\nA;"B"\r\n\r\n1;"x\n""y""\n\nz"\r\n"\n2";\xe7\n\n\n3\n"";""""\n4;5;6',
    "header only.csv": b"A;B\n\n",
}


def test_scan_csv_resolves_columns_by_name_and_unquotes_fields(spark, tmp_path):
    contents = {
        "one.csv": 'A;B\r\n"x;""y""\r\nz";007\r\n\r\n ç\\;NA'.encode("latin-1"),
        "with space/100% two.csv": b"B;C;A\n1;2;3\n4\n5;6;7;8\n",
        "header only.csv": b"A;B\n",
        "notes.txt": b"A;B\n1;2\n",
    }
    expected = [
        ("one.csv", 'x;"y"\r\nz', "007"),
        ("one.csv", " ç\\", None),
        ("with space/100% two.csv", "3", "1"),
        ("with space/100% two.csv", None, "4"),
    ]
    folder = write_files(tmp_path, contents)
    for source in (
        folder,
        files(spark, contents),
        read_folder(spark, folder, inline_bytes=0),
    ):
        assert_same_rows(scan_csv(spark, source, ["A", "B"]), expected)


def test_encoding_delimiter_and_null_tokens_are_configurable(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": "A,B,C\n株;x,NA,-\n".encode()})
    df = scan_csv(
        spark, folder, ["A", "B", "C"], Dialect("UTF-8", ",", missing_tokens=("-",))
    )
    assert collect_rows(df) == [("a.csv", "株;x", "NA", None)]


def test_scan_csv_reads_all_columns_by_default(spark):
    df = scan_csv(spark, files(spark, {"a.csv": b"B;A.X\n1;2\n", "b.csv": b"C\n3\n"}))
    assert df.columns == ["file_path", "a.x", "b", "c"]
    assert_same_rows(df, [("a.csv", "2", "1", None), ("b.csv", None, None, "3")])


def test_long_field_is_not_truncated(spark):
    long_text = "line\n" * 100_000
    df = scan_csv(spark, files(spark, {"a.csv": f'A\n"{long_text}"\n'.encode()}), ["A"])
    assert collect_rows(df) == [("a.csv", long_text)]


def test_source_columns_do_not_overwrite_reserved_columns(spark):
    source = files(
        spark,
        make_archive(
            "a", 202212, {1: f"{HEADER};REF_MONTH;PROBLEM\nA;n;X;1;never;none\n"}
        ),
    )
    row = read_month(spark, source, 2022, 12).first()
    assert (row.ref_month, row.ref_month_2, row.problem) == (202212, "never", "none")


def test_record_numbers_and_counts_span_chunks_of_a_file(spark):
    row_count = CHUNK_CHARACTERS // 5
    block_texts = {
        1: HEADER + "".join(f"\n{number};n;X;1" for number in range(1, row_count + 1))
    }
    archives = files(spark, make_archive("a", 202212, block_texts))
    assert (
        scan_zip_csv(spark, archives, ["CNPJ_FUNDO"])
        .filter("cnpj_fundo = record_no")
        .count()
        == row_count
    )
    profile = (
        column_profile(archives)
        .filter("block_no = 1 AND column_name = 'CNPJ_FUNDO'")
        .first()
    )
    assert (profile.files, profile.records, profile.distinct_values) == (
        1,
        row_count,
        row_count,
    )
    csv_files = blocks(202212, block_texts)
    audit = block_completeness(files(spark, csv_files)).first()
    assert (audit.records, audit.total_bytes, audit.empty_blocks) == (
        row_count,
        sum(map(len, csv_files.values())),
        7,
    )


@pytest.mark.parametrize("range_bytes", [1, 2, 7, 50, 10**6])
def test_byte_range_reads_match_whole_file_read(spark, tmp_path, range_bytes):
    whole_df = csv_chunks(files(spark, CSV_SPLIT_EDGE_CASES))
    split_df = csv_chunks(
        read_folder(spark, write_files(tmp_path, CSV_SPLIT_EDGE_CASES), inline_bytes=0),
        range_bytes=range_bytes,
    )
    expected, actual = (
        records(chunks, ["file_path", "file_size"], ["A", "B"], keep_empty=True)
        for chunks in (whole_df, split_df)
    )
    assert expected.count() == 6
    assert_same_rows(expected, actual)


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            ["A", "B", "ç", ";", ";", "\n", "\r\n", "\r", ';"x;""\n";', ';""\n', '"']
        ),
        max_size=25,
    ),
    st.sampled_from([1, 3, 10**6]),
    st.sampled_from([None, ["B", "absent", "A"]]),
)
def test_split_csv_matches_stdlib_csv_reader(tokens, piece_characters, columns):
    text = "".join(tokens)
    header, *rows = [
        row for row in csv.reader(io.StringIO(text, newline=""), delimiter=";") if row
    ] or [[]]
    column_indices = [
        header.index(name) if name in header else len(text) for name in columns or []
    ]
    expected_rows = [
        [row[i] if i < len(row) else None for i in column_indices] if columns else row
        for row in rows
    ]
    stream = io.BytesIO(text.encode("latin-1"))
    chunks = list(
        split_csv(stream, "latin-1", ";", columns, piece_characters=piece_characters)
    )
    assert chunks and all(chunk["header"] == header for chunk in chunks)
    assert [
        count for chunk in chunks for count in chunk.get("field_counts", [])
    ] == list(map(len, rows))
    assert [
        field.as_py() for chunk in chunks for field in chunk.get("fields", [])
    ] == sum(expected_rows, [])


def test_unescaped_quote_is_literal_in_whole_file_read_but_fails_range_split(
    spark, tmp_path
):
    contents = {"a.csv": b'A;B\n1;5" pipe\n' + b'2;"two\nlines"\n' * 50}
    whole_df = scan_csv(spark, files(spark, contents), ["B"])
    assert collect_rows(whole_df.select("b")) == [('5" pipe',)] + [("two\nlines",)] * 50
    with pytest.raises(PythonException, match="a.csv cannot be cut into ranges"):
        csv_chunks(
            read_folder(spark, write_files(tmp_path, contents), inline_bytes=0),
            range_bytes=100,
        ).collect()


@pytest.mark.parametrize("inline_bytes", [0, 2**20])
def test_all_jobs_report_corrupt_central_directory_offset_as_unreadable(
    spark, tmp_path, inline_bytes
):
    # Deliberately corrupt the central directory offset in the second archive's end record.
    [content] = make_archive("b", 202211, {}).values()
    corrupt = {
        "b/cda_fi_202211.zip": content[:-6]
        + (2**31).to_bytes(4, "little")
        + content[-2:]
    }
    folder = write_files(
        tmp_path / "inbox",
        make_archive("a", 202212, {1: f"{HEADER}\nA;n;X;1\n"}) | corrupt,
    )
    source = read_folder(spark, folder, inline_bytes=inline_bytes)
    assert scan_zip_csv(spark, source, ["CNPJ_FUNDO"]).count() == 1
    loaded, streamed, backfilled = (
        Warehouse(spark, str(tmp_path / name))
        for name in ("loaded", "streamed", "history")
    )
    quarantine.load_archives(source, loaded)
    ingest_archives(
        stream_folder(spark, folder, inline_bytes=inline_bytes), streamed
    ).awaitTermination()
    backfill.backfill(source, backfilled)
    rejected = [
        quarantine.rejected_archives(output).select("file_path", "status")
        for output in (loaded, streamed)
    ]
    for rejected_df in (
        *rejected,
        backfilled.read(backfill.OFFENDING_FILES).select("file", "problem"),
    ):
        assert collect_rows(rejected_df) == [("b/cda_fi_202211.zip", "unreadable")]


def test_read_archive_raises_storage_error_on_io_failure(monkeypatch):
    storage = Mock(
        **{
            "open_input_file.return_value": Mock(
                size=lambda: 100, read_at=Mock(side_effect=OSError)
            )
        }
    )
    monkeypatch.setattr(
        decoding, "fs", Mock(**{"FileSystem.from_uri.return_value": (storage, "a.zip")})
    )
    with pytest.raises(decoding.StorageError):
        list(
            decoding.read_archive(
                {"file_path": "a.zip", "file_uri": "s3://bucket/a.zip"}, split_csv
            )
        )


def test_archive_exceeding_memory_limit_is_streamed(spark):
    large_zip = zipped({"a.csv": b"A\n1\n", "padding.bin": bytes(UNPACKED_BYTES)})
    assert collect_rows(
        scan_zip_csv(spark, files(spark, {"a.zip": large_zip}), ["A"])
    ) == [("a.zip", "a.csv", 1, "1")]


def test_corrupt_archives_are_skipped_and_reported(spark, tmp_path):
    # Deliberately corrupt two archives: one is truncated, and the other's second member fails its checksum.
    valid_zip = zipped({"a.csv": b"A\n1\n", "b.txt": b"payload"}, zipfile.ZIP_STORED)
    contents = {
        "sound.zip": valid_zip,
        "cut.zip": valid_zip[:-30],
        "flipped.zip": valid_zip.replace(b"payload", b"paylord"),
    }
    folder = write_files(tmp_path, contents)
    for source in (folder, read_folder(spark, folder, inline_bytes=0)):
        assert collect_rows(scan_zip_csv(spark, source, ["A"])) == [
            ("sound.zip", "a.csv", 1, "1")
        ]
        assert {
            row.file_path for row in unreadable_archives(spark, source).collect()
        } == {"cut.zip", "flipped.zip"}


def test_zipped_and_unzipped_blocks_match_when_inlined_or_streamed(spark, tmp_path):
    block_texts = {
        1: f"{HEADER}\nA;Ação;X;1.50\nA;n;X;bad\n",
        2: "TP_ATIVO;CNPJ_FUNDO\nY;B",
        3: None,
    }
    folder = write_files(
        tmp_path, make_archive("a", 202212, block_texts) | blocks(202212, block_texts)
    )
    expected = [
        (202212, 1, "A", "Ação", "X", Decimal("1.50")),
        (202212, 2, "B", None, "Y", None),
    ]
    for inline_bytes in (0, 2**20):
        for read_blocks in (zipped_blocks, loose_blocks):
            chunks = read_blocks(read_folder(spark, folder, inline_bytes=inline_bytes))
            assert_same_rows(union_blocks(chunks), expected)
            assert collect_rows(
                summarize_deliveries(chunks).select("missing_blocks", "bad_blocks")
            ) == [([3], [1])]


def test_read_month_ignores_other_months(spark, tmp_path):
    contents = make_archive("a", 202203, {8: f"{HEADER};EXTRA\nA;n;X;2;007\n"}) | {
        "a/cda_fi_202204.zip": b"not an archive"
    }
    df = read_month(spark, write_files(tmp_path, contents), 2022, 3)
    assert df.columns[-1] == "extra"
    assert collect_rows(df) == [(202203, 8, "A", "n", "X", Decimal("2.00"), "007")]


def test_read_year_reports_all_validation_errors(spark):
    contents = {"b/cda_fi_202201.zip": b"not an archive"}
    for month in range(202201, 202212):
        contents |= make_archive(
            "a",
            month,
            {202202: {5: None}, 202203: {2: f"{HEADER}\nA;n;X;1,5\n"}}.get(month, {}),
        )
    with pytest.raises(DeliveryError) as exc_info:
        read_year(spark, files(spark, contents), 2022)
    assert str(exc_info.value).split("\n  ")[1:] == [
        "b/cda_fi_202201.zip: unreadable",
        "a/cda_fi_202202.zip/cda_fi_BLC_5_202202.csv: missing",
        "a/cda_fi_202203.zip/cda_fi_BLC_2_202203.csv: bad_records",
        "202212: nothing delivered",
    ]


def test_error_report_is_complete_when_message_is_truncated(spark):
    contents = {
        path: data
        for sender in range(60)
        for path, data in make_archive(f"s{sender}", 202212, {3: None}).items()
    }
    with pytest.raises(DeliveryError) as exc_info:
        read_month(spark, files(spark, contents), 2022, 12)
    assert exc_info.value.report in str(exc_info.value)
    expected = [
        (202212, f"{path}/cda_fi_BLC_3_202212.csv", "missing") for path in contents
    ]
    assert_same_rows(spark.read.parquet(exc_info.value.report), expected)
