"""Tests for the ZIP archive queries against a plain Python reference, since SQL cannot read the archives."""

import io
import re
import zipfile
from collections import defaultdict
from dataclasses import dataclass
from decimal import Decimal
from functools import cache
from itertools import pairwise

import pytest

from fundmix.queries import files, maintenance, streams
from fundmix.sources.delimited import MISSING_TOKENS
from tests.builders import read_rows
from tests.compare import assert_same_rows

FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*)"|([^;\r\n]*))(;|\r?\n|\Z)')
AMOUNT_PATTERN = re.compile(r"-?[0-9]{1,18}(\.[0-9]{1,2})?")


@dataclass
class Record:
    header: list[str]
    fields: list[str]

    def __getitem__(self, name: str) -> str | None:
        text = dict(zip(self.header, self.fields)).get(name)
        return None if text in MISSING_TOKENS else text

    @property
    def fits(self) -> bool:
        return len(self.fields) <= len(self.header)

    @property
    def good(self) -> bool:
        return self.fits and bool(
            AMOUNT_PATTERN.fullmatch(self["VL_MERC_POS_FINAL"] or "0")
        )

    @property
    def value(self) -> Decimal:
        return Decimal(self["VL_MERC_POS_FINAL"] or 0) + Decimal("0.00")


class Member:
    def __init__(self, content: bytes):
        rows, row = [], []
        for match in FIELD_PATTERN.finditer(content.decode("latin-1")):
            quoted, unquoted, terminator = match.groups()
            if row or unquoted != "" or terminator == ";":
                row.append(unquoted if quoted is None else quoted.replace('""', '"'))
            if terminator != ";" and row:
                rows, row = [*rows, row], []
        self.header = rows[0]
        self.records = [Record(self.header, fields) for fields in rows[1:]]


class Archive:
    def __init__(self, path: str, content: bytes):
        self.path, self.month = path, int(path[-10:-4])
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(content))
            extracted, self.readable = {
                name: zip_file.read(name) for name in zip_file.namelist()
            }, True
        except zipfile.BadZipFile:
            extracted, self.readable = {}, False
        self.members = {
            name: Member(data)
            for name, data in extracted.items()
            if name.endswith(".csv")
        }
        file_names = {
            block: f"cda_fi_BLC_{block}_{self.month}.csv" for block in range(1, 9)
        }
        self.blocks = {
            block: self.members[name]
            for block, name in file_names.items()
            if name in self.members
        }
        self.records = [
            (block, record)
            for block, member in self.blocks.items()
            for record in member.records
        ]
        self.complete = len(self.blocks) == 8


@cache
def archives_in(data_dir: str, first: int = 0, last: int = 999912) -> list[Archive]:
    archives = [
        Archive(row["file_path"], row["file_bytes"])
        for row in read_rows(data_dir, "monthly_archives")
    ]
    return [archive for archive in archives if first <= archive.month <= last]


def compute_shares(archives: list[Archive]) -> dict[tuple[str, str], float | None]:
    position_values = defaultdict(list)
    fund_totals = defaultdict(Decimal)
    for record in (
        record for archive in archives for _, record in archive.records if record.good
    ):
        fund_totals[record["CNPJ_FUNDO"]] += record.value
        position_values[record["CNPJ_FUNDO"], record["TP_ATIVO"]].append(record.value)
    zero_total_shares = {
        (True, True): None,
        (True, False): float("inf"),
        (False, True): float("-inf"),
        (False, False): 0.0,
    }
    return {
        (fund, asset_type): (
            float(sum(amounts) / fund_totals[fund])
            if fund_totals[fund]
            else zero_total_shares[max(amounts) > 0, min(amounts) < 0]
        )
        for (fund, asset_type), amounts in position_values.items()
        if fund is not None and asset_type is not None
    }


def compute_monthly_shares(archives: list[Archive]) -> list[tuple]:
    return [
        (month, fund, asset_type, share)
        for month in {archive.month for archive in archives}
        for (fund, asset_type), share in compute_shares(
            [archive for archive in archives if archive.month == month]
        ).items()
    ]


@pytest.mark.parametrize(
    "query, first", [(files.read_month, 202212), (files.read_year, 202201)]
)
def test_read_month_and_year(spark, data_dir, query, first):
    def get_typed_value(record: Record, name: str):
        return (
            record.value
            if name == "VL_MERC_POS_FINAL" and record[name]
            else record[name]
        )

    expected = [
        (
            archive.month,
            block,
            *(get_typed_value(record, name) for name in files.KNOWN_COLUMNS),
        )
        for archive in archives_in(data_dir, first, 202212)
        for block, record in archive.records
    ]
    assert_same_rows(query(spark, data_dir), expected)


def test_scan_zip_csv(spark, data_dir):
    expected = [
        (
            archive.path,
            name,
            row_number,
            *map(record.__getitem__, files.SCANNED_COLUMNS),
        )
        for archive in archives_in(data_dir)
        for name, member in archive.members.items()
        for row_number, record in enumerate(member.records, 1)
        if record.fits
    ]
    assert_same_rows(files.scan_zip_csv(spark, data_dir), expected)


def test_unreadable_archives(spark, data_dir):
    actual = files.unreadable_archives(spark, data_dir).collect()
    assert sorted(row.file_path for row in actual) == sorted(
        a.path for a in archives_in(data_dir) if not a.readable
    )
    assert actual and all(row.error for row in actual)


def test_header_drift(spark, data_dir):
    header_history = defaultdict(list)
    for archive in archives_in(data_dir):
        for block, member in archive.blocks.items():
            header_history[archive.path.split("/")[0], block].append(
                (archive.month, member.header)
            )
    expected = [
        (
            *key,
            month,
            previous_month,
            ",".join(sorted(set(header) - set(previous_header))),
            ",".join(sorted(set(previous_header) - set(header))),
            [name for name in header if name in previous_header]
            != [name for name in previous_header if name in header],
        )
        for key, headers in header_history.items()
        for (previous_month, previous_header), (month, header) in pairwise(
            sorted(headers)
        )
        if header != previous_header
    ]
    assert_same_rows(files.header_drift(spark, data_dir), expected)


def test_column_profile(spark, data_dir):
    type_patterns = {
        "empty": "(?!)",
        "integer": r"-?\d+",
        "decimal": r"-?\d+(\.\d+)?",
        "date": r"\d{4}-\d\d-\d\d",
    }
    members_by_column = defaultdict(list)
    for block, member in (
        item for archive in archives_in(data_dir) for item in archive.blocks.items()
    ):
        for name in member.header:
            members_by_column[block, name].append(member)
    expected = []
    for (block, name), members in members_by_column.items():
        values = [
            record[name]
            for member in members
            for record in member.records
            if record.fits
        ]
        distinct_values = set(values) - {None}
        matching_types = (
            type_name
            for type_name, pattern in type_patterns.items()
            if all(re.fullmatch(pattern, value) for value in distinct_values)
        )
        stats = (
            len(members),
            len(values),
            values.count(None),
            len(distinct_values),
            max(map(len, distinct_values), default=None),
        )
        expected.append((block, name, *stats, next(matching_types, "text")))
    assert_same_rows(files.column_profile(spark, data_dir), expected)


def test_history_backfill(spark, data_dir):
    archives = archives_in(data_dir)
    failed_months = {
        a.month
        for a in archives
        if not a.complete or not all(record.good for _, record in a.records)
    }
    assert failed_months
    expected = compute_monthly_shares(
        [archive for archive in archives if archive.month not in failed_months]
    )
    assert_same_rows(maintenance.history_backfill(spark, data_dir), expected)


def test_archive_load_quarantine(spark, data_dir):
    expected = []
    for archive in archives_in(data_dir):
        status = (
            "loaded"
            if archive.complete
            else "incomplete" if archive.readable else "unreadable"
        )
        records = [record for _, record in archive.records if archive.complete]
        valid_amounts = [record.value for record in records if record.good]
        expected.append(
            (
                archive.path,
                archive.month,
                status,
                len(valid_amounts),
                len(records) - len(valid_amounts),
                sum(valid_amounts),
            )
        )
    assert_same_rows(maintenance.archive_load_quarantine(spark, data_dir), expected)


def test_stream_archive_ingest(spark, data_dir):
    expected = compute_monthly_shares(
        [archive for archive in archives_in(data_dir) if archive.complete]
    )
    assert_same_rows(streams.stream_archive_ingest(spark, data_dir), expected)
