"""Column names of the disclosure feeds and of the published tables."""

# Source columns.
FUND = "cnpj_fundo"
NAME = "denom_social"
TYPE = "tp_ativo"
VALUE = "vl_merc_pos_final"
QUANTITY = "qt_pos_final"
INSTRUMENT = "cd_ativo"
DESCRIPTION = "ds_ativo"
ISSUER = "cnpj_emissor"
HELD_FUND = "cnpj_fundo_cota"
MATURITY = "dt_venc"
MONTH = "ref_month"
BLOCK = "block_no"
RECEIVED_AT = "received_at"
NET_ASSETS = "vl_patrim_liq"
CLASS = "classe"
ADMIN = "admin_id"

# Output columns.
FUND_ID = "id_cnpj"
ASSET = "nome_ativo"
SHARE = "percentual_ativo"
FUND_TOTAL = "vl_merc_fundo"
YEAR = "ref_year"
