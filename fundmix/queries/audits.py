"""Data quality checks on positions and reconciliation against other feeds."""

from pyspark.sql import DataFrame, SparkSession

from fundmix.audits import filings, positions
from fundmix.queries import fragments as sql
from fundmix.sources.tables import read_positions, read_table

SHARE_SUM_AUDIT_SQL = f"""
SELECT cnpj_fundo, ref_month,
       CASE WHEN total = 0 THEN 'zero_total' WHEN total < 0 THEN 'negative_total'
            WHEN untyped_value <> 0 THEN 'untyped_value' WHEN any_short THEN 'negative_share' END AS finding,
       total AS total_value, untyped_value, {sql.safe_divide("total - untyped_value", "total")} AS share_sum,
       null_value_rows
FROM (SELECT cnpj_fundo, ref_month, total, coalesce(sum(value) FILTER (tp_ativo IS NULL), 0) AS untyped_value,
             bool_or(tp_ativo IS NOT NULL AND value < 0) AS any_short
      FROM {sql.MONTHLY_SHARES} GROUP BY ALL)
JOIN (SELECT cnpj_fundo, ref_month, count(*) - count(vl_merc_pos_final) AS null_value_rows
      FROM fund_positions GROUP BY ALL) USING (cnpj_fundo, ref_month)
WHERE finding IS NOT NULL
"""


def share_sum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fund-months whose shares do not sum to 1 or fall outside [0, 1], with the reason for each."""
    return positions.share_sum_audit(read_positions(spark, data_dir))


DUPLICATE_POSITIONS_SQL = """
SELECT cnpj_fundo, ref_month, count(*) AS position_rows, count(*) FILTER (copy_no > 1) AS surplus_rows,
       coalesce(sum(vl_merc_pos_final), 0) AS total_value,
       coalesce(sum(vl_merc_pos_final) FILTER (copy_no > 1), 0) AS surplus_value, max(copy_no) AS max_copies
FROM (SELECT *, row_number() OVER (
          PARTITION BY cnpj_fundo, denom_social, tp_ativo, vl_merc_pos_final, ref_month, block_no, cd_ativo,
                       ds_ativo, qt_pos_final, cnpj_emissor, cnpj_fundo_cota) AS copy_no
      FROM fund_positions WHERE cnpj_fundo IS NOT NULL)
GROUP BY ALL HAVING max_copies > 1
"""


def duplicate_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate rows inflate each fund's monthly total."""
    return positions.duplicate_positions(read_positions(spark, data_dir))


FUND_ID_VARIANTS_SQL = """
SELECT cnpj_fundo, id_digits,
       first(cnpj_fundo) OVER (PARTITION BY id_digits ORDER BY position_rows DESC, cnpj_fundo) AS preferred_id,
       position_rows, total_value
FROM (SELECT cnpj_fundo, regexp_replace(cnpj_fundo, '[^0-9]', '', 'g') AS id_digits, count(*) AS position_rows,
             coalesce(sum(vl_merc_pos_final), 0) AS total_value
      FROM fund_positions GROUP BY ALL)
WHERE id_digits <> '' QUALIFY count(*) OVER (PARTITION BY id_digits) > 1
"""


def fund_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funds whose positions are split across different formats of the same tax ID."""
    return positions.fund_id_variants(read_positions(spark, data_dir))


FILING_GAPS_SQL = f"""
WITH filed AS (FROM {sql.FUND_MONTHS}),
horizon AS (SELECT max({sql.MONTH_INDEX}) FROM fund_positions),
skipped AS (
    FROM (SELECT cnpj_fundo, unnest(generate_series(first_filed, (FROM horizon))) AS month_index
          FROM (SELECT cnpj_fundo, min(month_index) AS first_filed FROM filed GROUP BY ALL))
    ANTI JOIN filed USING (cnpj_fundo, month_index))
SELECT cnpj_fundo, {sql.month_from_index("min(month_index)")} AS gap_start, {sql.month_from_index("max(month_index)")} AS gap_end,
       count(*)::INTEGER AS months_missing, max(month_index) < (FROM horizon) AS resumed
FROM (SELECT *, month_index - row_number() OVER (PARTITION BY cnpj_fundo ORDER BY month_index) AS run FROM skipped)
GROUP BY cnpj_fundo, run
"""


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of consecutive months in which each fund did not file."""
    return filings.filing_gaps(read_positions(spark, data_dir))


REGISTRY_COVERAGE_SQL = f"""
SELECT cnpj_fundo, ref_month,
       CASE WHEN registry_id IS NULL THEN 'not_registered'
            WHEN total IS NOT NULL AND situacao = 'ENCERRADO' THEN 'closed_but_filed'
            WHEN total IS NULL AND situacao = 'ATIVO' THEN 'active_not_filed' END AS finding,
       registry_id
FROM {sql.FUND_MONTHS} FULL JOIN {sql.EFFECTIVE_REGISTRATIONS} USING (cnpj_fundo, ref_month)
WHERE finding IS NOT NULL
"""


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which an unregistered or closed fund filed, or an active fund did not."""
    return filings.registry_coverage(
        read_positions(spark, data_dir), read_table(spark, data_dir, "fund_registry")
    )


NET_ASSET_RECONCILIATION_SQL = f"""
SELECT cnpj_fundo, ref_month, total AS portfolio_value, net_assets, total - net_assets AS difference,
       CASE WHEN total IS NULL THEN 'no_portfolio' WHEN net_assets IS NULL THEN 'no_declaration'
            WHEN abs(difference) * 100 <= abs(net_assets) THEN 'matched' ELSE 'mismatched' END AS status
FROM {sql.FUND_MONTHS} FULL JOIN {sql.NET_ASSETS} USING (cnpj_fundo, ref_month)
"""


def net_asset_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each monthly portfolio total against the fund's declared net assets, with a 1% tolerance."""
    declarations = read_table(spark, data_dir, "fund_net_assets")
    return filings.net_asset_reconciliation(
        read_positions(spark, data_dir), declarations
    )


AMENDMENT_IMPACT_SQL = f"""
SELECT cnpj_fundo, ref_month, tp_ativo, filing_id, value_before, value_after,
       {sql.safe_divide("value_before", "sum(value_before) OVER portfolio")} AS share_before,
       {sql.safe_divide("value_after", "sum(value_after) OVER portfolio")} AS share_after
FROM (SELECT cnpj_fundo, ref_month, tp_ativo,
             coalesce(sum(vl_merc_pos_final) FILTER (filing_id IS NULL), 0) AS value_before,
             coalesce(sum(vl_merc_pos_final) FILTER (filing_id IS NOT NULL), 0) AS value_after
      FROM (FROM fund_positions UNION ALL BY NAME FROM {sql.LATEST_HOLDINGS}) GROUP BY ALL)
JOIN {sql.LATEST_FILINGS} USING (cnpj_fundo, ref_month)
WINDOW portfolio AS (PARTITION BY cnpj_fundo, ref_month)
QUALIFY tp_ativo IS NOT NULL AND value_before <> value_after
"""


def amendment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the values and shares in amended filings with those originally published."""
    return filings.amendment_impact(
        read_positions(spark, data_dir), read_table(spark, data_dir, "amended_filings")
    )


PRICE_OUTLIERS_SQL = """
SELECT *, median(unit_price) OVER peers AS median_price, count(*) OVER peers AS peer_rows
FROM (SELECT cnpj_fundo, ref_month, cd_ativo, vl_merc_pos_final,
             vl_merc_pos_final::DOUBLE / qt_pos_final::DOUBLE AS unit_price
      FROM fund_positions
      WHERE cnpj_fundo IS NOT NULL AND cd_ativo IS NOT NULL AND vl_merc_pos_final <> 0 AND qt_pos_final <> 0)
WINDOW peers AS (PARTITION BY cd_ativo, ref_month)
QUALIFY peer_rows >= 5 AND abs(unit_price - median_price) > 0.2 * abs(median_price)
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions whose unit price deviates by more than 20% from the instrument's monthly median."""
    return positions.price_outliers(read_positions(spark, data_dir))
