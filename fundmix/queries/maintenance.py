"""Queries that run the table maintenance jobs.

Jobs that load new months incrementally run as they would in production: an initial load of the history,
followed by an incremental load of the latest month.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmix.columns import MONTH
from fundmix.plans import (
    amendments,
    backfill,
    directory,
    instruments,
    matrix_history,
    quarantine,
    refresh,
)
from fundmix.queries import fragments as sql
from fundmix.sources.tables import read_archives, read_positions, read_table
from fundmix.storage.directory import Directory
from fundmix.storage.scratch import new_scratch_path
from fundmix.storage.warehouse import create_scratch_warehouse

CUTOFF = datetime(2023, 1, 11)


def _split_at_latest_month(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    positions_df = read_positions(spark, data_dir)
    latest_month = positions_df.agg(F.max(MONTH)).first()[0]
    return [
        positions_df.filter(F.col(MONTH) < latest_month),
        positions_df.filter(F.col(MONTH) == latest_month),
    ]


def history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monthly allocation from all archives and return the history, excluding invalid months."""
    warehouse = create_scratch_warehouse(spark, "backfill")
    backfill.backfill(read_archives(spark, data_dir), warehouse)
    return warehouse.read(backfill.HISTORY)


def archive_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archives, quarantine invalid data and return the audit record for each archive."""
    warehouse = create_scratch_warehouse(spark, "archive-load")
    quarantine.load_archives(read_archives(spark, data_dir), warehouse)
    return warehouse.read(quarantine.LEDGER).drop("reason")


DIRECTORY_UPSERT_SQL = f"""
SELECT cnpj_fundo AS id_cnpj, {sql.FILLED_NAME} AS denom_social, name_month, first_month, last_month
FROM (SELECT cnpj_fundo, min(ref_month) AS first_month, max(ref_month) AS last_month
      FROM fund_positions WHERE cnpj_fundo IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT cnpj_fundo, denom_social, ref_month AS name_month FROM fund_positions WHERE denom_social IS NOT NULL
           QUALIFY row_number() OVER (
               PARTITION BY cnpj_fundo ORDER BY ref_month DESC, received_at DESC, denom_social) = 1) USING (cnpj_fundo)
"""


def directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all months into the fund directory and return it, with one row per fund."""
    warehouse = create_scratch_warehouse(spark, "directory")
    for batch_df in _split_at_latest_month(spark, data_dir):
        directory.merge_names(batch_df, warehouse)
    return directory.current_directory(warehouse)


FUND_NAME_HISTORY_SQL = """
WITH monthly AS (
    SELECT cnpj_fundo, ref_month, denom_social FROM fund_positions
    WHERE cnpj_fundo IS NOT NULL AND denom_social IS NOT NULL GROUP BY cnpj_fundo, ref_month, denom_social
    QUALIFY row_number() OVER (PARTITION BY cnpj_fundo, ref_month ORDER BY count(*) DESC, denom_social) = 1),
changes AS (
    FROM monthly
    QUALIFY denom_social IS DISTINCT FROM lag(denom_social) OVER (PARTITION BY cnpj_fundo ORDER BY ref_month))
SELECT cnpj_fundo AS id_cnpj, (row_number() OVER fund)::INTEGER AS version_no, denom_social,
       ref_month AS from_month, lead(ref_month) OVER fund AS until_month
FROM changes WINDOW fund AS (PARTITION BY cnpj_fundo ORDER BY ref_month)
"""


def fund_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fund name history (SCD Type 2), with the validity period of each name."""
    warehouse = create_scratch_warehouse(spark, "name-history")
    directory.publish_name_history(read_positions(spark, data_dir), warehouse)
    return warehouse.read(directory.NAME_HISTORY)


AMENDMENT_MERGE_SQL = f"""
SELECT cnpj_fundo, ref_month, block_no, tp_ativo, cd_ativo, vl_merc_pos_final, NULL::BIGINT AS filing_id
FROM fund_positions ANTI JOIN amended_filings USING (cnpj_fundo, ref_month) WHERE cnpj_fundo IS NOT NULL
UNION ALL
SELECT * FROM {sql.LATEST_HOLDINGS}
"""


def amendment_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the positions, merge in the amended filings and return the merged table."""
    warehouse = create_scratch_warehouse(spark, "amendments")
    amendments.store_positions(read_positions(spark, data_dir), warehouse)
    amendments.apply_amendments(
        read_table(spark, data_dir, "amended_filings"), warehouse
    )
    return amendments.current_positions(warehouse)


LATE_ROWS_REFRESH_SQL = f"""
WITH in_time AS (FROM fund_positions WHERE received_at < TIMESTAMP '{CUTOFF}')
SELECT ref_month, cnpj_fundo AS id_cnpj, tp_ativo AS nome_ativo,
       if(early.total IS NULL, 'insert', 'update') AS action, early.share AS share_before, whole.share AS share_after
FROM {sql.MONTHLY_SHARES} whole
SEMI JOIN (FROM fund_positions WHERE received_at >= TIMESTAMP '{CUTOFF}') USING (cnpj_fundo, ref_month)
LEFT JOIN {sql.shares("in_time", "cnpj_fundo, ref_month")} early USING (cnpj_fundo, ref_month, tp_ativo)
WHERE tp_ativo IS NOT NULL
"""


def late_rows_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly allocation as of ``CUTOFF``, apply late-arriving data and return the refreshed rows."""
    positions_df = read_positions(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, "late-rows")
    refresh.publish_as_of(positions_df, warehouse, CUTOFF)
    return refresh.refresh_late_rows(positions_df, warehouse, CUTOFF)


YEAR_TO_DATE_REFRESH_SQL = f"""
WITH pools AS (
    SELECT filed.cnpj_fundo, filed.ref_month, held.ref_month AS pooled_month, tp_ativo, vl_merc_pos_final
    FROM {sql.FUND_MONTHS} filed
    JOIN fund_positions held ON held.cnpj_fundo = filed.cnpj_fundo
                            AND held.ref_month BETWEEN filed.ref_month // 100 * 100 AND filed.ref_month)
SELECT ref_month, cnpj_fundo AS id_cnpj, tp_ativo AS nome_ativo, share AS percentual_ativo, months_pooled
FROM {sql.shares("pools", "cnpj_fundo, ref_month")}
JOIN (SELECT cnpj_fundo, ref_month, count(DISTINCT pooled_month)::INTEGER AS months_pooled
      FROM pools GROUP BY ALL) USING (cnpj_fundo, ref_month)
WHERE tp_ativo IS NOT NULL
"""


def year_to_date_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build and return the year-to-date allocation table for every fund and month."""
    warehouse = create_scratch_warehouse(spark, "year-to-date")
    for batch_df in _split_at_latest_month(spark, data_dir):
        refresh.add_months_to_year_to_date(batch_df, warehouse)
    return warehouse.read(refresh.YEAR_TO_DATE)


MATRIX_HISTORY_APPEND_SQL = f"""
WITH cells AS (FROM {sql.MONTHLY_SHARES} WHERE total <> 0),
labels AS (SELECT tp_ativo, min(ref_month) AS first_month,
                  (row_number() OVER (ORDER BY first_month, tp_ativo))::INTEGER AS column_no
           FROM cells WHERE tp_ativo IS NOT NULL GROUP BY tp_ativo)
SELECT ref_month, tp_ativo, column_no, column_name, first_month, count(*) FILTER (value <> 0) AS holders
FROM (SELECT DISTINCT ref_month FROM cells)
JOIN labels ON true
JOIN {sql.named_columns("labels", "'id_cnpj', 'denom_social', 'ref_month', ''")} USING (column_no)
LEFT JOIN cells USING (ref_month, tp_ativo)
GROUP BY ALL
"""


def matrix_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the monthly matrices to the wide history table and return holder counts per month and column."""
    warehouse = create_scratch_warehouse(spark, "matrix-history")
    for batch_df in _split_at_latest_month(spark, data_dir):
        matrix_history.append_months(batch_df, warehouse)
    return matrix_history.holders_per_column(warehouse)


INSTRUMENT_DIRECTORY_SQL = """
WITH held AS (FROM fund_positions WHERE cnpj_fundo IS NOT NULL AND cd_ativo IS NOT NULL),
winners AS (
    SELECT cd_ativo, field, text FROM (UNPIVOT held ON tp_ativo, cnpj_emissor, ds_ativo INTO NAME field VALUE text)
    GROUP BY cd_ativo, field, text
    QUALIFY row_number() OVER (PARTITION BY cd_ativo, field
                               ORDER BY count(DISTINCT (cnpj_fundo, ref_month)) DESC, text) = 1),
agreed AS (
    SELECT cd_ativo, max(text) FILTER (field = 'tp_ativo') AS kind, max(text) FILTER (field = 'cnpj_emissor') AS issuer,
           max(text) FILTER (field = 'ds_ativo') AS description
    FROM winners GROUP BY ALL)
SELECT cd_ativo, max(kind) AS tp_ativo, max(issuer) AS cnpj_emissor, max(description) AS ds_ativo,
       min(ref_month) AS first_month, max(ref_month) AS last_month, count(DISTINCT cnpj_fundo) AS funds,
       count(*) FILTER (held.tp_ativo <> kind OR held.cnpj_emissor <> issuer) AS conflicting_rows
FROM held LEFT JOIN agreed USING (cd_ativo) GROUP BY cd_ativo
"""


def instrument_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each instrument's canonical asset type, issuer and description, along with conflicting positions."""
    output_dir = Directory(spark, new_scratch_path(spark, "instruments"))
    return instruments.publish_instruments(read_positions(spark, data_dir), output_dir)
