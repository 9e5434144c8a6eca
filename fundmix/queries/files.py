"""Queries that read and audit the delivered CSV files and ZIP archives."""

from pyspark.sql import DataFrame, SparkSession

from fundmix.audits import files as audits
from fundmix.queries import fragments as sql
from fundmix.sources import blocks, delimited, deliveries
from fundmix.sources.tables import read_archives, read_block_files

YEAR, MONTH_OF_YEAR = 2022, 12

SCANNED_COLUMNS = (*blocks.CORE_COLUMNS, "DS_ATIVO")

# Union of the columns in all known block file schemas.
KNOWN_COLUMNS = (
    "CNPJ_FUNDO",
    "DENOM_SOCIAL",
    "DT_COMPTC",
    "TP_ATIVO",
    "VL_MERC_POS_FINAL",
    "QT_POS_FINAL",
    "CD_ATIVO",
    "DS_ATIVO",
    "CNPJ_EMISSOR",
    "CNPJ_FUNDO_COTA",
    "DT_VENC",
    "CD_SERIE",
    "EMISSOR_LIGADO",
)

SCAN_CSV_SQL = f"""
SELECT file_path, {sql.fields(*map(str.lower, SCANNED_COLUMNS))}
FROM {sql.CSV_RECORDS} WHERE len(fields) <= len(header)
"""


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all standalone CSV files as strings, matching columns by name."""
    return delimited.scan_csv(spark, read_block_files(spark, data_dir), SCANNED_COLUMNS)


def scan_zip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV members of all readable archives, tagging each record with its source."""
    return delimited.scan_zip_csv(
        spark, read_archives(spark, data_dir), SCANNED_COLUMNS
    )


def unreadable_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archives skipped by the scan, with the error raised when opening or extracting each."""
    return delimited.unreadable_archives(spark, read_archives(spark, data_dir))


UNION_BLOCKS_SQL = f"""
SELECT * REPLACE (vl_merc_pos_final::DECIMAL(20, 2) AS vl_merc_pos_final)
FROM (SELECT ref_month, block_no, {sql.fields(*map(str.lower, KNOWN_COLUMNS))}
      FROM {sql.CSV_RECORDS} WHERE good AND block_no IS NOT NULL)
"""


def union_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid records of all standalone block files into one typed DataFrame."""
    chunks = blocks.loose_blocks(
        read_block_files(spark, data_dir), columns=KNOWN_COLUMNS
    )
    return blocks.union_blocks(chunks, KNOWN_COLUMNS)


def read_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all archives for December 2022 and return their positions."""
    return deliveries.read_month(
        spark, read_archives(spark, data_dir), YEAR, MONTH_OF_YEAR, KNOWN_COLUMNS
    )


def read_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the archives for all twelve months of 2022 and return their positions."""
    return deliveries.read_year(
        spark, read_archives(spark, data_dir), YEAR, KNOWN_COLUMNS
    )


BLOCK_COMPLETENESS_AUDIT_SQL = f"""
WITH files AS (FROM {sql.CSV_FILES} WHERE block_no IS NOT NULL)
SELECT folder, ref_month, count(file_path)::INTEGER AS blocks_present,
       coalesce(string_agg(block_no, ',' ORDER BY block_no) FILTER (file_path IS NULL), '') AS missing_blocks,
       (count(*) FILTER (len(lines) <= 1))::INTEGER AS empty_blocks,
       coalesce(sum(len(lines[2:])), 0)::BIGINT AS records,
       coalesce(sum(file_size), 0)::BIGINT AS total_bytes, count(file_path) = 8 AS complete
FROM (SELECT DISTINCT folder FROM files)
JOIN (SELECT DISTINCT ref_month FROM files) ON true
JOIN range(1, 9) blocks(block_no) ON true
LEFT JOIN files USING (folder, ref_month, block_no)
GROUP BY ALL
"""


def block_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the present and missing standalone block files for each folder and month."""
    return audits.block_completeness(read_block_files(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in each block between consecutive archives in the same folder."""
    return audits.header_drift(read_archives(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and inferred type of each column in the archived blocks."""
    return audits.column_profile(read_archives(spark, data_dir))


BAD_RECORD_REPORT_SQL = f"""
SELECT file_path, record_no,
       CASE WHEN len(fields) > len(header) THEN 'too_many_fields'
            WHEN bad_amount THEN 'bad_amount'
            WHEN len(fields) < len(header) THEN 'too_few_fields' END AS problem,
       len(fields)::INTEGER AS field_count, len(header)::INTEGER AS header_count, raw_amount
FROM {sql.CSV_RECORDS} WHERE block_no IS NOT NULL AND problem IS NOT NULL
"""


def bad_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all malformed records in the standalone block files."""
    return audits.bad_record_report(read_block_files(spark, data_dir))
