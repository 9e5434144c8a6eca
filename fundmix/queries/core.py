"""Queries for fund asset allocation and its intermediate transformations."""

from pyspark.sql import DataFrame, SparkSession

from fundmix.audits.positions import normalized_text_counts
from fundmix.columns import ASSET, FUND, FUND_ID, INSTRUMENT, MONTH, NAME, TYPE, VALUE
from fundmix.operators import allocation as allocating
from fundmix.operators import integrity, matrix, positions, reports
from fundmix.plans.publish import TABLE_NAMES
from fundmix.queries import fragments as sql
from fundmix.sources.tables import read_positions
from fundmix.storage.scratch import Saved, cached
from fundmix.storage.warehouse import create_scratch_warehouse

LISTED_TYPES = ("Ações", "CDB/RDB", "Caixa", "Debêntures", "Ouro", "Criptoativos")

SELECT_POSITIONS_SQL = (
    "SELECT cnpj_fundo, denom_social, tp_ativo, vl_merc_pos_final FROM fund_positions"
)


def select_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fund ID, fund name, asset type and market value of every position."""
    return positions.select_positions(read_positions(spark, data_dir))


FILL_FUND_NAME_SQL = f"SELECT * REPLACE ({sql.FILLED_NAME} AS denom_social) FROM ({SELECT_POSITIONS_SQL})"


def fill_fund_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null fund names in the projected positions with a placeholder."""
    return positions.fill_fund_name(select_positions(spark, data_dir))


DROP_NULL_KEYS_SQL = (
    f"{SELECT_POSITIONS_SQL} WHERE cnpj_fundo IS NOT NULL AND tp_ativo IS NOT NULL"
)


def drop_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop projected positions with a null fund ID or asset type, since the allocation table requires both."""
    return positions.drop_null_keys(select_positions(spark, data_dir), [FUND, TYPE])


RENAME_OUTPUTS_SQL = f"SELECT * RENAME (cnpj_fundo AS id_cnpj, tp_ativo AS nome_ativo) FROM ({SELECT_POSITIONS_SQL})"


def rename_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the projected position columns to match the output schema."""
    return positions.rename_outputs(select_positions(spark, data_dir))


CLEAN_POSITIONS_SQL = f"""
SELECT cnpj_fundo AS id_cnpj, {sql.FILLED_NAME} AS denom_social, tp_ativo AS nome_ativo, vl_merc_pos_final
FROM fund_positions WHERE cnpj_fundo IS NOT NULL
"""


def clean_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the position columns, drop rows with a null fund ID and fill null fund names."""
    return positions.clean_positions(read_positions(spark, data_dir))


FUND_DIRECTORY_SQL = f"SELECT * FROM {sql.DIRECTORY}"


def fund_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pairs of fund ID and fund name."""
    return positions.fund_directory(read_positions(spark, data_dir))


FUND_TOTALS_SQL = """
SELECT cnpj_fundo, coalesce(sum(vl_merc_pos_final), 0) AS vl_merc_fundo, count(*) AS position_rows
FROM fund_positions WHERE cnpj_fundo IS NOT NULL GROUP BY ALL
"""


def fund_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's net market value and row count across all months."""
    return positions.fund_totals(read_positions(spark, data_dir))


ATTACH_FUND_TOTAL_SQL = f"""
SELECT *, coalesce(sum(vl_merc_pos_final) OVER (PARTITION BY cnpj_fundo), 0) AS vl_merc_fundo
FROM ({SELECT_POSITIONS_SQL}) WHERE cnpj_fundo IS NOT NULL
"""


def attach_fund_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the fund's total market value across all months to each projected position."""
    return positions.attach_fund_total(select_positions(spark, data_dir))


POSITION_SHARE_SQL = f"""
SELECT *, CASE WHEN vl_merc_fundo <> 0 THEN {sql.safe_divide("vl_merc_pos_final", "vl_merc_fundo")}
               WHEN vl_merc_pos_final > 0 THEN 'Infinity'::DOUBLE
               WHEN vl_merc_pos_final < 0 THEN '-Infinity'::DOUBLE END AS percentual_ativo
FROM (SELECT cnpj_fundo, ref_month, tp_ativo, cd_ativo, vl_merc_pos_final,
             coalesce(sum(vl_merc_pos_final) OVER (PARTITION BY cnpj_fundo, ref_month), 0) AS vl_merc_fundo
      FROM fund_positions WHERE cnpj_fundo IS NOT NULL)
"""


def position_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position with its fund's monthly total and its share of that total."""
    positions_df = read_positions(spark, data_dir).select(
        FUND, MONTH, TYPE, INSTRUMENT, VALUE
    )
    return positions.position_share(positions_df, [MONTH])


ALLOCATION_SQL = f"SELECT * FROM {sql.LONG_TABLE}"


def allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset type's share of each fund's market value, aggregated across all months."""
    return allocating.allocation(read_positions(spark, data_dir))


ORDER_BY_FUND_SQL = f"{ALLOCATION_SQL} ORDER BY id_cnpj, nome_ativo"


def order_by_fund(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allocation sorted by fund ID and asset type."""
    return reports.order_by_fund(allocation(spark, data_dir))


ALLOCATION_MATRIX_SQL = f"""
WITH defined AS (FROM {sql.LONG_TABLE} WHERE percentual_ativo IS NOT NULL),
labels AS (SELECT nome_ativo AS tp_ativo, (row_number() OVER (ORDER BY nome_ativo))::INTEGER AS column_no
           FROM defined GROUP BY nome_ativo)
SELECT funds.id_cnpj, column_no, column_name, coalesce(percentual_ativo, 0) AS share
FROM (SELECT DISTINCT id_cnpj FROM defined) funds
JOIN labels ON true
JOIN {sql.named_columns("labels")} USING (column_no)
LEFT JOIN defined ON defined.id_cnpj = funds.id_cnpj AND nome_ativo = tp_ativo
"""


def allocation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide allocation matrix, then read it back and unpivot it to one row per cell."""
    warehouse = create_scratch_warehouse(spark, "allocation-matrix")
    with cached(allocation(spark, data_dir)) as allocation_df:
        labels = matrix.matrix_labels(allocation_df)
        warehouse.publish(
            {TABLE_NAMES.matrix: matrix.allocation_matrix(allocation_df, labels)}
        )
    return matrix.matrix_cells(
        warehouse.read(TABLE_NAMES.matrix), [FUND_ID], labels
    ).drop(ASSET)


ALLOCATION_MATRIX_LISTED_TYPES_SQL = f"""
SELECT id_cnpj, ref_month, coalesce(COLUMNS(* EXCLUDE (id_cnpj, ref_month, total)), 0)::DOUBLE / total + 0.0
FROM (SELECT cnpj_fundo AS id_cnpj, ref_month, total::DOUBLE AS total,
             sum(value) FILTER (tp_ativo = 'Ações') AS acoes,
             sum(value) FILTER (tp_ativo = 'CDB/RDB') AS cdb_rdb,
             sum(value) FILTER (tp_ativo = 'Caixa') AS caixa,
             sum(value) FILTER (tp_ativo = 'Debêntures') AS debentures,
             sum(value) FILTER (tp_ativo = 'Ouro') AS ouro,
             sum(value) FILTER (tp_ativo = 'Criptoativos') AS criptoativos,
             sum(value) FILTER (tp_ativo NOT IN {LISTED_TYPES}) AS other_types,
             sum(value) FILTER (tp_ativo IS NULL) AS untyped
      FROM {sql.MONTHLY_SHARES} WHERE total <> 0 GROUP BY ALL)
"""


def allocation_matrix_listed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the monthly allocation on ``LISTED_TYPES``, with two extra columns for unlisted and null types."""
    return matrix.listed_types_matrix(read_positions(spark, data_dir), LISTED_TYPES)


STANDARDIZE_LABEL_SQL = f"""
SELECT source_column, raw_text, {sql.folded("raw_text")} AS folded_text, row_count
FROM (SELECT source_column, raw_text, count(*) AS row_count
      FROM fund_positions UNPIVOT (raw_text FOR source_column IN (tp_ativo, denom_social, ds_ativo)) GROUP BY ALL)
"""


def standardize_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct asset type, fund name and description with its lowercase ASCII form and row count."""
    return normalized_text_counts(read_positions(spark, data_dir))


STANDARDIZE_COLUMNS_SQL = f"""
WITH labels AS (SELECT tp_ativo, (row_number() OVER (ORDER BY tp_ativo))::INTEGER AS column_no
                FROM fund_positions WHERE tp_ativo IS NOT NULL GROUP BY tp_ativo)
SELECT tp_ativo, column_no, whole.column_name, cut.column_name AS short_name
FROM labels
JOIN {sql.named_columns("labels")} whole USING (column_no)
JOIN {sql.named_columns("labels", limit=63)} cut USING (column_no)
"""


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a unique column name per asset type, both in full and truncated to a database identifier limit."""
    return matrix.standardize_columns(read_positions(spark, data_dir))


FOLDED_LABEL_ALLOCATION_SQL = f"""
SELECT cnpj_fundo, ref_month, asset_key, {sql.safe_divide("sum(value)", "max(total)")} AS share,
       count(*)::INTEGER AS spellings
FROM {sql.MONTHLY_SHARES}
JOIN (SELECT tp_ativo, trim({sql.folded("tp_ativo")}, ' ') AS asset_key
      FROM (SELECT DISTINCT tp_ativo FROM fund_positions)) USING (tp_ativo)
WHERE total <> 0 AND asset_key <> '' GROUP BY ALL
"""


def folded_label_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly allocation by normalized asset type, merging spelling variants."""
    return allocating.folded_label_allocation(read_positions(spark, data_dir))


CHECK_PRIMARY_KEY_SQL = f"""
SELECT id_cnpj, count(*) AS directory_rows, min(denom_social) AS first_name, max(denom_social) AS last_name
FROM {sql.DIRECTORY} GROUP BY ALL HAVING count(*) > 1
"""


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funds with multiple names, which violate the fund directory's primary key."""
    return integrity.check_primary_key(fund_directory(spark, data_dir))


CHECK_FOREIGN_KEY_SQL = f"""
WITH orphans AS (FROM {sql.LONG_TABLE} ANTI JOIN fund_positions ON cnpj_fundo = id_cnpj AND denom_social IS NOT NULL)
SELECT 'tb_percentual' AS table_name, id_cnpj, count(*) AS orphan_rows FROM orphans GROUP BY ALL
UNION ALL
SELECT DISTINCT 'tb_one_hot', id_cnpj, 1 FROM orphans WHERE percentual_ativo IS NOT NULL
"""


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funds in either allocation table that are missing from the directory when null names are not filled."""
    type_sums_df = Saved(
        allocating.sum_by_type(read_positions(spark, data_dir), [NAME])
    ).rows
    allocation_df = allocating.allocation_from_sums(
        allocating.merge_type_sums(type_sums_df)
    )
    tables = {
        TABLE_NAMES.long: allocation_df,
        TABLE_NAMES.matrix: matrix.allocation_matrix(allocation_df, labels=[]),
    }
    return integrity.check_foreign_keys(
        positions.fund_directory(type_sums_df, placeholder=None), tables
    )
