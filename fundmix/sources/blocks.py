"""Readers for block files: the eight CSV files, one per asset class, that hold a month's portfolios.

A *delivery* is one sender's eight blocks for one month, either zipped as ``FOLDER/cda_fi_YYYYMM.zip`` or
unzipped as ``FOLDER/cda_fi_BLC_N_YYYYMM.csv``. Other files and archive members are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmix.columns import BLOCK, MONTH, VALUE
from fundmix.functions.amounts import AMOUNT_TYPE, is_valid_amount
from fundmix.sources.delimited import (
    DISCLOSURE_DIALECT,
    Dialect,
    csv_chunks,
    header_names,
    records,
    drop_record_metadata,
    zip_chunks,
)

BLOCK_COUNT = 8

# Header names of the columns required to compute the allocation.
CORE_COLUMNS = ("CNPJ_FUNDO", "DENOM_SOCIAL", "TP_ATIVO", "VL_MERC_POS_FINAL")

# The only column required for record validation.
AMOUNT_ONLY = ("VL_MERC_POS_FINAL",)

ARCHIVE_GLOB = "cda_fi_*.zip"

_ARCHIVE_PATTERN = r"(?:\A|/)cda_fi_([0-9]{6})\.zip\z"
_BLOCK_FILE_PATTERN = r"(?:\A|/)cda_fi_BLC_([1-8])_([0-9]{6})\.csv\z"


def _extract_int(col_name: str, pattern: str, group: int) -> Column:
    return F.regexp_extract(col_name, pattern, group).try_cast("int")


def parent_folder(path_col: str) -> Column:
    """Return the path without its file name."""
    return F.regexp_extract(path_col, r"(?s)\A(.*)/", 1)


def block_file_name(block: Column, month: Column) -> Column:
    return F.format_string("cda_fi_BLC_%d_%06d.csv", block, month)


def all_blocks() -> Column:
    """Return an array of all block numbers."""
    return F.sequence(F.lit(1), F.lit(BLOCK_COUNT))


def monthly_archives(files: DataFrame) -> DataFrame:
    """Filter to files matching the monthly archive name pattern and add ``ref_month``."""
    return files.filter(F.col("file_path").rlike(_ARCHIVE_PATTERN)).withColumn(
        MONTH, _extract_int("file_path", _ARCHIVE_PATTERN, 1)
    )


def block_files(files: DataFrame) -> DataFrame:
    """Filter to files matching the block name pattern and add ``ref_month`` and ``block_no``."""
    parsed_cols = {
        MONTH: _extract_int("file_path", _BLOCK_FILE_PATTERN, 2),
        BLOCK: _extract_int("file_path", _BLOCK_FILE_PATTERN, 1),
    }
    return files.filter(F.col("file_path").rlike(_BLOCK_FILE_PATTERN)).withColumns(
        parsed_cols
    )


def zipped_blocks(
    files: DataFrame,
    dialect: Dialect = DISCLOSURE_DIALECT,
    columns: Sequence[str] | None = None,
    headers_only: bool = False,
) -> DataFrame:
    """Decode the block files in archives into chunks with ``delivery``, ``ref_month`` and ``block_no``.

    If ``columns`` is given, only those columns and the amount are decoded.
    """
    member_names = F.transform(
        all_blocks(), lambda block: block_file_name(block, F.col(MONTH))
    )
    chunks = monthly_archives(
        zip_chunks(
            monthly_archives(files),
            dialect,
            _with_amount(columns),
            headers_only,
            member_names,
        )
    )
    return chunks.withColumns(
        {
            BLOCK: _extract_int("member_name", _BLOCK_FILE_PATTERN, 1),
            "delivery": F.col("file_path"),
        }
    )


def loose_blocks(
    files: DataFrame,
    dialect: Dialect = DISCLOSURE_DIALECT,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Like :func:`zipped_blocks` for unzipped block files, using the parent folder as the ``delivery``."""
    chunks = csv_chunks(block_files(files), dialect, _with_amount(columns))
    return block_files(chunks).withColumn("delivery", parent_folder("file_path"))


def _with_amount(columns: Sequence[str] | None) -> list[str] | None:
    return None if columns is None else list(dict.fromkeys([*columns, *AMOUNT_ONLY]))


def filter_complete_archives(blocks: DataFrame) -> DataFrame:
    """Keep only chunks from archives that are readable and contain every block."""
    return blocks.filter(F.array_size("missing_members") == 0)


def source_columns(
    blocks: DataFrame, leading_cols: Sequence[str] = CORE_COLUMNS
) -> list[str]:
    """Return ``leading_cols`` followed by all other column names found in the headers."""
    return [
        *leading_cols,
        *(name for name in header_names(blocks) if name not in leading_cols),
    ]


def validate_records(
    blocks: DataFrame,
    lineage_cols: Sequence[str],
    columns: Sequence[str] = CORE_COLUMNS,
    keep_empty: bool = False,
) -> DataFrame:
    """Return block records as strings, with their chunk's ``lineage_cols`` and a ``problem`` column.

    ``problem`` is the first failed check among 'too_many_fields', 'bad_amount' and 'too_few_fields', or null.
    ``columns`` must include the amount.
    """
    records_df = records(blocks, lineage_cols, columns, keep_empty)
    field_count_diff = F.col("field_count") - F.col("header_count")
    problem = F.when(field_count_diff > 0, "too_many_fields").when(
        ~is_valid_amount(VALUE), "bad_amount"
    )
    return records_df.withColumn(
        "problem", problem.when(field_count_diff < 0, "too_few_fields")
    )


def is_valid_record() -> Column:
    """Return whether a validated record is usable. Short records are, because they are padded with nulls."""
    return F.coalesce(F.col("problem") == "too_few_fields", F.lit(True))


def union_raw_records(blocks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return all raw records under their original header names, with their month and block."""
    return drop_record_metadata(
        records(blocks, [MONTH, BLOCK], columns), [MONTH, BLOCK], columns
    )


def union_blocks(
    blocks: DataFrame,
    columns: Sequence[str] = CORE_COLUMNS,
    lineage_cols: Sequence[str] = (MONTH, BLOCK),
) -> DataFrame:
    """Union valid records by column name into positions. The amount is numeric; other fields stay strings."""
    valid_df = validate_records(blocks, lineage_cols, columns).filter(is_valid_record())
    typed_df = valid_df.withColumn(VALUE, F.col(VALUE).try_cast(AMOUNT_TYPE))
    return drop_record_metadata(typed_df, lineage_cols, map(str.lower, columns))
