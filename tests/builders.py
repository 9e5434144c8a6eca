"""Builders for small input tables and files. All funds, names and IDs in the tests are synthetic."""

import io
import zipfile
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fundmix.sources.tables import SCHEMAS

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_AMOUNT = pa.decimal128(20, 2)
_FILES_SCHEMA = pa.schema(
    {"file_path": _TEXT, "arrived_at": _TIME, "file_bytes": pa.binary()}
)
_HOLDING_TYPE = pa.struct(
    {
        "block_no": _INT,
        "tp_ativo": _TEXT,
        "cd_ativo": _TEXT,
        "vl_merc_pos_final": _AMOUNT,
    }
)

ARROW_SCHEMAS = {
    "fund_positions": pa.schema(
        {
            "cnpj_fundo": _TEXT,
            "denom_social": _TEXT,
            "tp_ativo": _TEXT,
            "vl_merc_pos_final": _AMOUNT,
            "ref_month": _INT,
            "block_no": _INT,
            "cd_ativo": _TEXT,
            "ds_ativo": _TEXT,
            "qt_pos_final": pa.decimal128(20, 4),
            "cnpj_emissor": _TEXT,
            "cnpj_fundo_cota": _TEXT,
            "received_at": _TIME,
        }
    ),
    "monthly_archives": _FILES_SCHEMA,
    "block_files": _FILES_SCHEMA,
    "amended_filings": pa.schema(
        {
            "filing_id": _LONG,
            "cnpj_fundo": _TEXT,
            "ref_month": _INT,
            "received_at": _TIME,
            "holdings": pa.list_(_HOLDING_TYPE),
        }
    ),
    "fund_net_assets": pa.schema(
        {
            "cnpj_fundo": _TEXT,
            "ref_month": _INT,
            "vl_patrim_liq": _AMOUNT,
            "received_at": _TIME,
        }
    ),
    "fund_registry": pa.schema(
        {
            "registry_id": _LONG,
            "cnpj_fundo": _TEXT,
            "denom_social": _TEXT,
            "classe": _TEXT,
            "admin_id": _LONG,
            "situacao": _TEXT,
            "valid_from": pa.date32(),
        }
    ),
    "class_limits": pa.schema(
        {
            "limit_id": _LONG,
            "classe": _TEXT,
            "tp_ativo": _TEXT,
            "min_share": pa.decimal128(5, 4),
            "max_share": pa.decimal128(5, 4),
        }
    ),
}

_DEFAULTS = {
    "ref_month": 202212,
    "block_no": 4,
    "received_at": datetime(2023, 1, 5),
    "arrived_at": datetime(2023, 1, 5),
    "valid_from": date(2020, 1, 1),
    "registry_id": 1,
}

HEADER = "CNPJ_FUNDO;DENOM_SOCIAL;TP_ATIVO;VL_MERC_POS_FINAL"


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow input table, filling in defaults for non-nullable columns and coercing decimal values."""
    schema = ARROW_SCHEMAS[table]
    decimal_columns = [
        field.name for field in schema if pa.types.is_decimal(field.type)
    ]
    coerced_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_columns
            if row.get(name) is not None
        }
        for row in rows
    ]
    return pa.Table.from_pylist([_DEFAULTS | row for row in coerced_rows], schema)


def make_input_df(
    spark: SparkSession, table: str, columns: str, rows: Iterable[tuple]
) -> DataFrame:
    """Build an input DataFrame from tuples that match the space-separated ``columns``."""
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return spark.createDataFrame(make_arrow_table(table, records), SCHEMAS[table])


def make_positions_df(
    spark: SparkSession, columns: str, rows: Iterable[tuple]
) -> DataFrame:
    return make_input_df(spark, "fund_positions", columns, rows)


def files(spark: SparkSession, contents: Mapping[str, bytes]) -> DataFrame:
    return make_input_df(spark, "block_files", "file_path file_bytes", contents.items())


def write_table(data_dir: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Add one Parquet file to a table's directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
    )


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def write_files(output_dir: Path, contents: Mapping[str, bytes]) -> str:
    for name, content in contents.items():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_bytes(content)
    return str(output_dir)


def zipped(
    members: Mapping[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def blocks(month: int, overrides: Mapping[int, str | None]) -> dict[str, bytes]:
    """Build a month's block files. Unspecified blocks contain only a header; blocks set to None are omitted."""
    csv_by_block = {block: f"{HEADER}\n" for block in range(1, 9)} | overrides
    return {
        f"cda_fi_BLC_{block}_{month}.csv": text.encode("latin-1")
        for block, text in csv_by_block.items()
        if text
    }


def make_archive(
    folder: str, month: int, overrides: Mapping[int, str | None]
) -> dict[str, bytes]:
    return {f"{folder}/cda_fi_{month}.zip": zipped(blocks(month, overrides))}
