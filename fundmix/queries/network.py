"""Graph queries over fund-of-funds holdings."""

from pyspark.sql import DataFrame, SparkSession

from fundmix.network import funds, look_through
from fundmix.queries import fragments as sql
from fundmix.sources.tables import read_positions

_LONG_ROWS = (
    "(FROM fund_positions WHERE cnpj_fundo IS NOT NULL AND vl_merc_pos_final > 0)"
)

LOOK_THROUGH_ALLOCATION_SQL = f"""
WITH RECURSIVE held AS MATERIALIZED (
    SELECT a.ref_month, a.cnpj_fundo AS holder, filer.cnpj_fundo AS link, coalesce(tp_ativo, '(untyped)') AS tp_ativo,
           {sql.safe_divide("vl_merc_pos_final", "sum(vl_merc_pos_final) OVER portfolio")} AS weight
    FROM {_LONG_ROWS} a
    LEFT JOIN (SELECT DISTINCT ref_month, cnpj_fundo FROM {_LONG_ROWS}) filer
           ON filer.ref_month = a.ref_month AND filer.cnpj_fundo = a.cnpj_fundo_cota
    WINDOW portfolio AS (PARTITION BY a.ref_month, a.cnpj_fundo)),
reached(ref_month, cnpj_fundo, link, tp_ativo, weight, links) AS (
    SELECT *, 0 FROM held
    UNION ALL
    SELECT held.ref_month, cnpj_fundo, held.link, held.tp_ativo, sum(reached.weight * held.weight), links + 1
    FROM reached JOIN held ON held.ref_month = reached.ref_month AND held.holder = reached.link
    WHERE links < 12 GROUP BY ALL)
SELECT cnpj_fundo, ref_month, if(link IS NULL, tp_ativo, '(unresolved)') AS tp_ativo, sum(weight) AS share
FROM reached WHERE link IS NULL OR links = 12 GROUP BY ALL
"""


def look_through_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly allocations, resolving holdings in other funds to underlying assets up to twelve levels deep."""
    return look_through.look_through_allocation(read_positions(spark, data_dir))


FUND_FAMILIES_SQL = """
WITH RECURSIVE held AS (SELECT DISTINCT cnpj_fundo AS a, cnpj_fundo_cota AS b FROM fund_positions WHERE a IS NOT NULL),
ties AS (SELECT a, a AS b FROM held UNION FROM held WHERE b IS NOT NULL
         UNION SELECT b, a FROM held WHERE b IS NOT NULL),
related(fund, other) AS (FROM ties UNION SELECT fund, b FROM related JOIN ties ON a = other)
SELECT fund AS cnpj_fundo, min(other) AS family_id, count(*) AS family_size, fund IN (SELECT a FROM held) AS has_filed
FROM related GROUP BY fund
"""


def fund_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group funds by connected component of the undirected holdings graph."""
    return funds.fund_families(read_positions(spark, data_dir))


HOLDING_CYCLES_SQL = f"""
WITH RECURSIVE links AS (SELECT ref_month, cnpj_fundo AS a, cnpj_fundo_cota AS b, sum(vl_merc_pos_final) AS value
                         FROM {_LONG_ROWS} WHERE b IS NOT NULL GROUP BY ALL),
reaches(ref_month, a, b) AS (
    SELECT ref_month, a, b FROM links
    UNION
    SELECT links.ref_month, reaches.a, links.b
    FROM reaches JOIN links ON links.ref_month = reaches.ref_month AND links.a = reaches.b)
SELECT ref_month, a AS cnpj_fundo, min(b) AS ring_id, count(*) AS ring_size, sum(value) AS value_in_ring
FROM (FROM reaches INTERSECT SELECT ref_month, b, a FROM reaches) LEFT JOIN links USING (ref_month, a, b)
GROUP BY ALL
"""


def holding_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funds that belong to a cycle in each month's holdings graph, including self-loops."""
    return funds.holding_cycles(read_positions(spark, data_dir))


INDIRECT_ISSUER_REACH_SQL = f"""
WITH RECURSIVE largest AS (
    SELECT ref_month, cnpj_emissor FROM {_LONG_ROWS} WHERE block_no = 6 AND cnpj_emissor IS NOT NULL
    GROUP BY ref_month, cnpj_emissor
    QUALIFY row_number() OVER (PARTITION BY ref_month ORDER BY sum(vl_merc_pos_final) DESC, cnpj_emissor) <= 10),
exposed(ref_month, cnpj_emissor, cnpj_fundo, hops) USING KEY (ref_month, cnpj_emissor, cnpj_fundo) AS (
    SELECT DISTINCT ref_month, cnpj_emissor, cnpj_fundo, 0
    FROM {_LONG_ROWS} JOIN largest USING (ref_month, cnpj_emissor)
    UNION ALL
    SELECT * FROM (
        SELECT DISTINCT exposed.ref_month, exposed.cnpj_emissor, holder.cnpj_fundo, hops + 1
        FROM exposed JOIN {_LONG_ROWS} holder
          ON holder.ref_month = exposed.ref_month AND holder.cnpj_fundo_cota = exposed.cnpj_fundo)
    ANTI JOIN recurring.exposed USING (ref_month, cnpj_emissor, cnpj_fundo))
SELECT * FROM exposed
"""


def indirect_issuer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funds with direct or indirect exposure to each month's ten largest private-credit issuers."""
    return funds.issuer_reach(read_positions(spark, data_dir))


FUND_IMPORTANCE_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a, b, {sql.safe_divide("value", "sum(value) OVER (PARTITION BY a)")} AS part
    FROM (SELECT cnpj_fundo AS a, cnpj_fundo_cota AS b, sum(vl_merc_pos_final) AS value
          FROM {_LONG_ROWS} WHERE a <> b GROUP BY ALL)),
funds AS MATERIALIZED (
    SELECT fund, fund NOT IN (SELECT a FROM links) AS holds_none, count(*) OVER () AS n
    FROM (SELECT a AS fund FROM links UNION SELECT b FROM links)),
scores(step, fund, holds_none, n, score) AS (
    SELECT 0, *, 1 / n FROM funds
    UNION ALL
    SELECT step + 1, fund, holds_none, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(holds_none, score, 0)) OVER () / n)
    FROM scores
    LEFT JOIN (SELECT b, sum(score * part) AS received FROM scores JOIN links ON a = fund GROUP BY b) ON b = fund
    WHERE step < 250)
SELECT fund AS cnpj_fundo, score, (SELECT count(*) FROM links WHERE b = fund) AS investors FROM scores WHERE step = 250
"""


def fund_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score funds by PageRank over the holdings graph, weighted by market value."""
    return funds.fund_importance(read_positions(spark, data_dir))
