"""DuckDB SQL fragments shared across queries."""

import unicodedata

from fundmix.sources.delimited import MISSING_TOKENS

FILLED_NAME = "coalesce(denom_social, 'Sem denominacao social NaN')"

MONTH_INDEX = "(ref_month // 100 * 12 + ref_month % 100 - 1)"


def text(value: str) -> str:
    """Quote and escape ``value`` as a SQL string literal."""
    return "'" + value.replace("'", "''") + "'"


def month_from_index(index: str) -> str:
    """Build an expression that converts a ``MONTH_INDEX`` value back to a YYYYMM integer."""
    return f"(({index}) // 12 * 100 + ({index}) % 12 + 1)::INTEGER"


def safe_divide(numerator: str, denominator: str) -> str:
    """Build a double-precision division that yields null for a zero denominator and never yields negative zero."""
    return f"(({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE + 0.0)"


def shares(source: str = "fund_positions", keys: str = "cnpj_fundo") -> str:
    """Build a subquery of ``value``, group ``total`` and ``share`` by ``keys`` and asset type, including null types."""
    return f"""(
    SELECT {keys}, tp_ativo, value, total,
           CASE WHEN total <> 0 THEN {safe_divide("value", "total")}
                WHEN highest > 0 AND lowest < 0 THEN NULL
                WHEN highest > 0 THEN 'Infinity'::DOUBLE
                WHEN lowest < 0 THEN '-Infinity'::DOUBLE
                ELSE 0 END AS share
    FROM (SELECT *, sum(value) OVER (PARTITION BY {keys}) AS total
          FROM (SELECT {keys}, tp_ativo, coalesce(sum(vl_merc_pos_final), 0) AS value,
                       min(vl_merc_pos_final) AS lowest, max(vl_merc_pos_final) AS highest
                FROM {source} WHERE cnpj_fundo IS NOT NULL GROUP BY ALL)))"""


def weights(keys: str = "cnpj_fundo") -> str:
    """Build a subquery of ``weight`` by ``keys`` and asset type, over positive positions with a non-null type."""
    positive_positions = (
        "(FROM fund_positions WHERE tp_ativo IS NOT NULL AND vl_merc_pos_final > 0)"
    )
    return f"(SELECT {keys}, tp_ativo, share AS weight FROM {shares(positive_positions, keys)})"


POOLED_SHARES = shares()

MONTHLY_SHARES = shares(keys="cnpj_fundo, ref_month")

FUND_MONTHS = f"""(
    SELECT cnpj_fundo, ref_month, {MONTH_INDEX} AS month_index, coalesce(sum(vl_merc_pos_final), 0) AS total
    FROM fund_positions WHERE cnpj_fundo IS NOT NULL GROUP BY ALL)"""

DIRECTORY = f"""(
    SELECT DISTINCT cnpj_fundo AS id_cnpj, {FILLED_NAME} AS denom_social
    FROM fund_positions WHERE cnpj_fundo IS NOT NULL)"""

LONG_TABLE = f"""(
    SELECT cnpj_fundo AS id_cnpj, tp_ativo AS nome_ativo, share AS percentual_ativo
    FROM {POOLED_SHARES} WHERE tp_ativo IS NOT NULL)"""

NET_ASSETS = """(
    SELECT cnpj_fundo, ref_month, vl_patrim_liq AS net_assets
    FROM fund_net_assets WHERE cnpj_fundo IS NOT NULL AND vl_patrim_liq IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cnpj_fundo, ref_month ORDER BY received_at DESC, vl_patrim_liq DESC) = 1)"""

LATEST_FILINGS = """(
    FROM amended_filings WHERE cnpj_fundo IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cnpj_fundo, ref_month ORDER BY received_at DESC, filing_id DESC) = 1)"""

LATEST_HOLDINGS = f"""(
    SELECT cnpj_fundo, ref_month, holding.*, filing_id
    FROM (SELECT *, unnest(holdings) AS holding FROM {LATEST_FILINGS}) WHERE holding IS NOT NULL)"""

LATEST_REGISTRATIONS = """(
    FROM fund_registry
    QUALIFY row_number() OVER (PARTITION BY cnpj_fundo ORDER BY valid_from DESC, registry_id DESC) = 1)"""

EFFECTIVE_REGISTRATIONS = """(
    SELECT * FROM fund_registry
    JOIN (SELECT DISTINCT ref_month FROM fund_positions)
      ON valid_from <= last_day(make_date(ref_month // 100, ref_month % 100, 1))
    QUALIFY row_number() OVER (PARTITION BY cnpj_fundo, ref_month ORDER BY valid_from DESC, registry_id DESC) = 1)"""

# DuckDB has no NFKD normalization, so use a lookup table of the ASCII part of each character's decomposition.
# Only characters in the first two Unicode planes decompose to ASCII.
_ASCII_PARTS = {
    character: part
    for character in filter(unicodedata.decomposition, map(chr, range(0x80, 0x20000)))
    if (part := "".join(filter(str.isascii, unicodedata.normalize("NFKD", character))))
}


def folded(label: str) -> str:
    """Build an expression that normalizes ``label`` to lowercase ASCII and replaces ``:`` and ``/`` with ``_``."""
    replacements = f"string_split({text(chr(9).join(_ASCII_PARTS.values()))}, chr(9))"
    lookup_expr = (
        f"coalesce({replacements}[instr({text(''.join(_ASCII_PARTS))}, c)], '')"
    )
    ascii_chars = f"list_transform(string_split({label}, ''), lambda c: if(unicode(c) < 128, c, {lookup_expr}))"
    return f"translate(lower(array_to_string({ascii_chars}, '')), ':/', '__')"


def named_columns(
    labels: str, reserved: str = "'id_cnpj', 'denom_social', ''", limit: int = 2**20
) -> str:
    """Build a subquery that maps each ``column_no`` to a unique, normalized ``column_name``.

    The ``labels`` relation must have ``column_no`` and ``tp_ativo`` columns.
    """
    return f"""(
    WITH RECURSIVE wishes AS MATERIALIZED (SELECT column_no, {folded("tp_ativo")} AS wish FROM {labels}),
    granted(column_no, taken) AS (
        SELECT 0, [{reserved}]
        UNION ALL
        SELECT wishes.column_no, list_append(taken, list_filter(
                   list_transform([''] || list_transform(range(2, len(taken) + 3), lambda n: '_' || n),
                                  lambda suffix: left(wish, {limit} - length(suffix)) || suffix),
                   lambda name: NOT list_contains(taken, name))[1])
        FROM granted JOIN wishes ON wishes.column_no = granted.column_no + 1)
    SELECT column_no, taken[-1] AS column_name FROM granted WHERE column_no > 0)"""


# Casting a blob to text escapes non-ASCII and special bytes as \xNN. Parsing those as JSON \u00NN escapes
# decodes the file as ISO-8859-1.
CSV_FILES = r"""(
    SELECT file_path, arrived_at, octet_length(file_bytes) AS file_size, split_part(file_path, '/', 1) AS folder,
           try_cast(regexp_extract(file_path, '/cda_fi_BLC_([1-8])_(\d{6})\.csv$', 1) AS INTEGER) AS block_no,
           try_cast(regexp_extract(file_path, '/cda_fi_BLC_([1-8])_(\d{6})\.csv$', 2) AS INTEGER) AS ref_month,
           list_transform(
               regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+'),
               lambda line: list_transform(
                   regexp_extract_all(';' || line, ';((?:"[^"]*")+|[^;]*)', 1),
                   lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field))) AS lines
    FROM (SELECT *, json_extract_string('"' || replace(file_bytes::VARCHAR, '\x', '\u00') || '"', '$') AS body
          FROM block_files WHERE file_path LIKE '%.csv'))"""


def fields(*names: str) -> str:
    """Build a select list that extracts ``names`` from a row's ``header`` and ``fields`` arrays.

    Values in ``MISSING_TOKENS`` become null.
    """
    null_tokens = ", ".join(map(text, MISSING_TOKENS))
    exprs = {name: f"fields[list_position(header, '{name.upper()}')]" for name in names}
    return ",\n       ".join(
        f"if({expr} IN ({null_tokens}), NULL, {expr}) AS {name}"
        for name, expr in exprs.items()
    )


CSV_RECORDS = rf"""(
    SELECT * EXCLUDE (vl_merc_pos_final), vl_merc_pos_final AS raw_amount,
           coalesce(NOT regexp_full_match(raw_amount, '-?\d{{1,18}}(\.\d\d?)?'), false) AS bad_amount,
           len(fields) <= len(header) AND NOT bad_amount AS good,
           if(good, try_cast(raw_amount AS DECIMAL(20, 2)), NULL) AS amount
    FROM (SELECT *, {fields("vl_merc_pos_final")}
          FROM (SELECT * EXCLUDE (lines), lines[1] AS header,
                       unnest(lines[2:]) AS fields, unnest(range(1, len(lines))) AS record_no
                FROM {CSV_FILES})))"""
