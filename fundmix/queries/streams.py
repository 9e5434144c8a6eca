"""Queries that run a streaming job until all available input is processed, then return its output table."""

from pyspark.sql import DataFrame, SparkSession

from fundmix.columns import MONTH, YEAR
from fundmix.queries import fragments as sql
from fundmix.sources.tables import stream_table
from fundmix.storage.warehouse import create_scratch_warehouse
from fundmix.streaming import allocation, arrivals, deliveries, landing
from fundmix.streaming.runner import SHARD


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the monthly allocation from a stream of archives."""
    warehouse = create_scratch_warehouse(spark, "archive-ingest")
    deliveries.ingest_archives(
        stream_table(spark, data_dir, "monthly_archives"), warehouse
    ).awaitTermination()
    return allocation.read_allocation(
        warehouse, deliveries.MONTHLY_ALLOCATION, MONTH
    ).drop("type_value")


STREAM_BLOCK_COMPLETION_SQL = f"""
SELECT folder, ref_month, min(arrived_at) AS first_arrived_at, max(arrived_at) AS completed_at,
       count(*) FILTER (good) AS good_records, count(*) FILTER (NOT good) AS bad_records,
       coalesce(sum(amount), 0) AS total_value
FROM {sql.CSV_FILES} LEFT JOIN (SELECT file_path, good, amount FROM {sql.CSV_RECORDS}) USING (file_path)
GROUP BY ALL HAVING count(DISTINCT block_no) = 8
"""


def stream_block_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deliveries for which all eight standalone block files have arrived."""
    warehouse = create_scratch_warehouse(spark, "block-completion")
    deliveries.release_complete_deliveries(
        stream_table(spark, data_dir, "block_files"), warehouse
    ).awaitTermination()
    return warehouse.read(deliveries.COMPLETE_DELIVERIES)


STREAM_ALLOCATION_SQL = f"""
SELECT ref_year, cnpj_fundo AS id_cnpj, tp_ativo AS nome_ativo, value AS type_value, share AS percentual_ativo
FROM {sql.shares("(SELECT *, ref_month // 100 AS ref_year FROM fund_positions)", "cnpj_fundo, ref_year")}
WHERE tp_ativo IS NOT NULL
"""


def stream_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each fund's annual allocation from a stream of positions."""
    warehouse = create_scratch_warehouse(spark, "annual-allocation")
    allocation.maintain_annual_allocation(
        stream_table(spark, data_dir, "fund_positions"), warehouse
    ).awaitTermination()
    return allocation.read_allocation(warehouse, allocation.ANNUAL_ALLOCATION, YEAR)


STREAM_NAME_CONFLICTS_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY id_cnpj ORDER BY first_seen, denom_social) > 1 AS conflict
FROM (SELECT cnpj_fundo AS id_cnpj, {sql.FILLED_NAME} AS denom_social,
             min(received_at) AS first_seen, max(received_at) AS last_seen
      FROM fund_positions WHERE cnpj_fundo IS NOT NULL GROUP BY ALL)
"""


def stream_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the fund directory from a stream, flagging every name after a fund's first as a conflict."""
    warehouse = create_scratch_warehouse(spark, "name-conflicts")
    allocation.maintain_directory(
        stream_table(spark, data_dir, "fund_positions"), warehouse
    ).awaitTermination()
    return warehouse.read(allocation.DIRECTORY).drop(SHARD)


STREAM_DEDUPLICATE_SQL = "SELECT DISTINCT * EXCLUDE (received_at) FROM fund_positions"


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the position stream and return the stored rows."""
    warehouse = create_scratch_warehouse(spark, "distinct-positions")
    landing.land_distinct_positions(
        stream_table(spark, data_dir, "fund_positions"), warehouse
    ).awaitTermination()
    return warehouse.read(landing.DISTINCT_POSITIONS)


STREAM_AMENDMENTS_SQL = f"""
SELECT cnpj_fundo, ref_month, versions, filing_id, received_at, coalesce(held, 0) AS holding_rows,
       coalesce(value, 0) AS total_value, held IS NULL AS withdrawn
FROM {sql.LATEST_FILINGS}
JOIN (SELECT cnpj_fundo, ref_month, count(DISTINCT filing_id) AS versions FROM amended_filings GROUP BY ALL)
     USING (cnpj_fundo, ref_month)
LEFT JOIN (SELECT filing_id, count(*) AS held, sum(vl_merc_pos_final) AS value FROM {sql.LATEST_HOLDINGS} GROUP BY ALL)
     USING (filing_id)
"""


def stream_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest version of each amended portfolio, handling duplicate and out-of-order filings."""
    warehouse = create_scratch_warehouse(spark, "current-amendments")
    landing.track_amendments(
        stream_table(spark, data_dir, "amended_filings"), warehouse
    ).awaitTermination()
    return warehouse.read(landing.CURRENT_AMENDMENTS).drop("holdings")


STREAM_ARRIVAL_WINDOWS_SQL = """
SELECT date_trunc('week', received_at)::DATE AS week_start, ref_month, count(*) AS position_rows,
       coalesce(sum(vl_merc_pos_final), 0) AS total_value,
       count(*) FILTER (received_at >= make_date(ref_month // 100, ref_month % 100, 11) + INTERVAL 1 MONTH)
           AS overdue_rows,
       count(*) FILTER (cnpj_fundo IS NULL OR tp_ativo IS NULL) AS keyless_rows
FROM fund_positions GROUP BY week_start, ref_month
"""


def stream_arrival_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and overdue positions by arrival week and reference month."""
    warehouse = create_scratch_warehouse(spark, "weekly-arrivals")
    arrivals.count_weekly_arrivals(
        stream_table(spark, data_dir, "fund_positions"), warehouse
    ).awaitTermination()
    return warehouse.read(arrivals.WEEKLY_ARRIVALS)


STREAM_FILING_SESSIONS_SQL = """
WITH marked AS (
    SELECT *, received_at - INTERVAL 6 HOUR > lag(received_at) OVER (
                  PARTITION BY cnpj_fundo, ref_month ORDER BY received_at) AS after_silence
    FROM fund_positions WHERE cnpj_fundo IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (after_silence) OVER (
                  PARTITION BY cnpj_fundo, ref_month ORDER BY received_at) AS session_no
    FROM marked)
SELECT cnpj_fundo, ref_month, min(received_at) AS session_start, max(received_at) AS session_end,
       count(*) AS position_rows, coalesce(sum(vl_merc_pos_final), 0) AS total_value
FROM numbered GROUP BY cnpj_fundo, ref_month, session_no
"""


def stream_filing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each portfolio's position uploads into session windows."""
    warehouse = create_scratch_warehouse(spark, "filing-sessions")
    arrivals.track_filing_sessions(
        stream_table(spark, data_dir, "fund_positions"), warehouse
    ).awaitTermination()
    return warehouse.read(arrivals.SESSIONS)


STREAM_NET_ASSET_MATCH_SQL = """
SELECT declared.cnpj_fundo, declared.ref_month, declared.received_at AS declared_at, vl_patrim_liq,
       count(held.ref_month) AS matched_rows, coalesce(sum(vl_merc_pos_final), 0) AS matched_value
FROM (SELECT DISTINCT * FROM fund_net_assets WHERE cnpj_fundo IS NOT NULL AND vl_patrim_liq IS NOT NULL) declared
LEFT JOIN fund_positions held
       ON held.cnpj_fundo = declared.cnpj_fundo AND held.ref_month = declared.ref_month
      AND held.received_at BETWEEN declared.received_at - INTERVAL 72 HOUR AND declared.received_at + INTERVAL 72 HOUR
GROUP BY ALL
"""


def stream_net_asset_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each net-asset declaration to the positions received within 72 hours of it."""
    warehouse = create_scratch_warehouse(spark, "net-asset-match")
    positions, declarations = (
        stream_table(spark, data_dir, name)
        for name in ("fund_positions", "fund_net_assets")
    )
    arrivals.match_net_assets(positions, declarations, warehouse).awaitTermination()
    return warehouse.read(arrivals.NET_ASSET_MATCHES)
