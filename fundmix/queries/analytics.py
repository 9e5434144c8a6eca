"""Analytics queries for allocation trends, fund exposure, market aggregates and peer comparisons."""

from pyspark.sql import DataFrame, SparkSession

from fundmix.analytics import (
    administrators,
    exposure,
    market,
    maturities,
    mirrors,
    peers,
    prices,
    sketches,
    trends,
)
from fundmix.queries import fragments as sql
from fundmix.sources.tables import read_archives, read_positions, read_table
from fundmix.storage.warehouse import create_scratch_warehouse

POOLED_VERSUS_MEAN_SQL = f"""
WITH held AS (SELECT cnpj_fundo, ref_month, tp_ativo, value, share
              FROM {sql.MONTHLY_SHARES} WHERE total > 0 AND tp_ativo IS NOT NULL)
SELECT cnpj_fundo, ref_year, tp_ativo, count(*)::INTEGER AS months_counted,
       {sql.safe_divide("sum(value)", "sum(total)")} AS pooled_share, avg(coalesce(share, 0)) AS mean_share,
       min(coalesce(share, 0)) AS min_share, max(coalesce(share, 0)) AS max_share
FROM (SELECT *, ref_month // 100 AS ref_year FROM {sql.FUND_MONTHS} WHERE total > 0)
JOIN (SELECT DISTINCT cnpj_fundo, ref_month // 100 AS ref_year, tp_ativo FROM held) USING (cnpj_fundo, ref_year)
LEFT JOIN held USING (cnpj_fundo, ref_month, tp_ativo)
GROUP BY ALL
"""


def pooled_versus_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each year's value-weighted shares with the unweighted mean of its monthly shares."""
    return trends.pooled_versus_mean(read_positions(spark, data_dir))


ROLLING_ALLOCATION_SQL = f"""
WITH pools AS (
    SELECT filed.cnpj_fundo, filed.ref_month, held.month_index, tp_ativo, vl_merc_pos_final
    FROM {sql.FUND_MONTHS} filed
    JOIN (SELECT *, {sql.MONTH_INDEX} AS month_index FROM fund_positions) held
      ON held.cnpj_fundo = filed.cnpj_fundo AND filed.month_index - held.month_index BETWEEN 0 AND 11)
SELECT cnpj_fundo, ref_month, tp_ativo, value AS pooled_value, share, months_pooled
FROM {sql.shares("pools", "cnpj_fundo, ref_month")}
JOIN (SELECT cnpj_fundo, ref_month, count(DISTINCT month_index)::INTEGER AS months_pooled
      FROM pools GROUP BY ALL) USING (cnpj_fundo, ref_month)
WHERE tp_ativo IS NOT NULL AND total <> 0
"""


def rolling_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's allocation over a rolling 12-month window ending at each month it filed."""
    return trends.rolling_allocation(read_positions(spark, data_dir))


ALLOCATION_DRIFT_SQL = f"""
WITH held AS (FROM {sql.MONTHLY_SHARES}),
steps AS (SELECT cnpj_fundo, ref_month,
                 lag(ref_month) OVER (PARTITION BY cnpj_fundo ORDER BY ref_month) AS previous_month
          FROM {sql.FUND_MONTHS} WHERE total <> 0 QUALIFY previous_month IS NOT NULL),
moves AS (SELECT steps.*, tp_ativo, max(share) FILTER (held.ref_month = steps.ref_month) AS later,
                 max(share) FILTER (held.ref_month = previous_month) AS earlier
          FROM steps JOIN held
            ON held.cnpj_fundo = steps.cnpj_fundo AND held.ref_month IN (steps.ref_month, previous_month)
          GROUP BY ALL)
SELECT cnpj_fundo, ref_month, previous_month,
       coalesce(sum(abs(coalesce(later, 0) - coalesce(earlier, 0))) FILTER (tp_ativo IS NOT NULL), 0) / 2 AS drift,
       (count(tp_ativo) FILTER (earlier IS NULL))::INTEGER AS types_added,
       (count(tp_ativo) FILTER (later IS NULL))::INTEGER AS types_dropped
FROM moves GROUP BY ALL
"""


def allocation_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each fund's allocation drift since its previous filing."""
    return trends.allocation_drift(read_positions(spark, data_dir))


HOLDING_CHANGES_SQL = f"""
WITH filed AS (SELECT cnpj_fundo, ref_month, month_index FROM {sql.FUND_MONTHS}),
later AS (SELECT cnpj_fundo, {sql.MONTH_INDEX} AS month_index, cd_ativo,
                 coalesce(sum(qt_pos_final), 0) AS quantity_after
          FROM fund_positions WHERE cd_ativo IS NOT NULL GROUP BY ALL),
earlier AS (SELECT cnpj_fundo, month_index + 1 AS month_index, cd_ativo, quantity_after AS quantity_before FROM later)
SELECT cnpj_fundo, ref_month, cd_ativo,
       CASE WHEN quantity_before IS NULL THEN 'opened' WHEN quantity_after IS NULL THEN 'closed'
            WHEN quantity_after > quantity_before THEN 'increased' ELSE 'reduced' END AS change,
       quantity_before, quantity_after
FROM (FROM later FULL JOIN earlier USING (cnpj_fundo, month_index, cd_ativo))
JOIN filed USING (cnpj_fundo, month_index)
SEMI JOIN (SELECT cnpj_fundo, month_index + 1 AS month_index FROM filed) USING (cnpj_fundo, month_index)
WHERE quantity_before IS DISTINCT FROM quantity_after
"""


def holding_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdings each fund opened, closed, increased or reduced month over month."""
    return trends.holding_changes(read_positions(spark, data_dir))


DOMINANT_TYPE_TRANSITIONS_SQL = f"""
WITH dominant AS (
    SELECT cnpj_fundo, {sql.MONTH_INDEX} AS month_index, tp_ativo
    FROM {sql.MONTHLY_SHARES} WHERE tp_ativo IS NOT NULL AND value > 0
    QUALIFY row_number() OVER (PARTITION BY cnpj_fundo, ref_month ORDER BY value DESC, tp_ativo) = 1)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_type) AS probability
FROM (SELECT a.tp_ativo AS from_type, b.tp_ativo AS to_type, count(*) AS transitions,
             count(DISTINCT a.cnpj_fundo) AS funds
      FROM dominant a JOIN dominant b ON b.cnpj_fundo = a.cnpj_fundo AND b.month_index = a.month_index + 1
      GROUP BY ALL)
"""


def dominant_type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month transition counts and probabilities for funds' largest asset types."""
    return trends.dominant_type_transitions(read_positions(spark, data_dir))


FUND_CONCENTRATION_SQL = f"""
SELECT cnpj_fundo, ref_month, count(*)::INTEGER AS type_count, sum(weight * weight) AS hhi,
       1 / sum(weight * weight) AS effective_types, 0 - sum(weight * ln(weight)) AS entropy,
       first(tp_ativo ORDER BY value DESC, tp_ativo) AS top_type, max(weight) AS top_weight
FROM (SELECT *, {sql.safe_divide("value", "sum(value) OVER (PARTITION BY cnpj_fundo, ref_month)")} AS weight
      FROM {sql.MONTHLY_SHARES} WHERE tp_ativo IS NOT NULL AND value > 0)
GROUP BY cnpj_fundo, ref_month
"""


def fund_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute asset type concentration metrics, including HHI and entropy, for each fund-month."""
    return exposure.fund_concentration(read_positions(spark, data_dir))


ISSUER_CONCENTRATION_SQL = f"""
SELECT cnpj_fundo, ref_month, cnpj_emissor, sum(vl_merc_pos_final) AS exposure, net_assets,
       {sql.safe_divide("exposure", "net_assets")} AS exposure_share, count(DISTINCT cd_ativo) AS instruments
FROM fund_positions JOIN {sql.NET_ASSETS} USING (cnpj_fundo, ref_month)
WHERE block_no <> 1 AND cnpj_emissor IS NOT NULL AND net_assets > 0
GROUP BY cnpj_fundo, ref_month, cnpj_emissor, net_assets HAVING exposure * 5 > net_assets
"""


def issuer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find funds with more than 20% of their net assets in a single private issuer."""
    declarations = read_table(spark, data_dir, "fund_net_assets")
    return exposure.issuer_concentration(read_positions(spark, data_dir), declarations)


LONG_SHORT_EXPOSURE_SQL = f"""
SELECT cnpj_fundo, ref_month, tp_ativo,
       coalesce(sum(vl_merc_pos_final) FILTER (vl_merc_pos_final > 0), 0) AS long_value,
       coalesce(-sum(vl_merc_pos_final) FILTER (vl_merc_pos_final < 0), 0) AS short_value,
       {sql.safe_divide("long_value + short_value", "gross")} AS gross_share,
       {sql.safe_divide("long_value - short_value", "gross")} AS net_share
FROM (SELECT *, sum(abs(vl_merc_pos_final)) OVER (PARTITION BY cnpj_fundo, ref_month) AS gross FROM fund_positions)
WHERE cnpj_fundo IS NOT NULL AND tp_ativo IS NOT NULL GROUP BY cnpj_fundo, ref_month, tp_ativo, gross
"""


def long_short_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each monthly allocation into long and short exposure."""
    return exposure.long_short_exposure(read_positions(spark, data_dir))


LIMIT_BREACHES_SQL = f"""
WITH breaches AS (
    SELECT cnpj_fundo, ref_month, limit_id, tp_ativo, coalesce(share, 0) AS share,
           CASE WHEN coalesce(value, 0) < min_share * filed.total THEN 'below'
                WHEN coalesce(value, 0) > max_share * filed.total THEN 'above' END AS side,
           month_index - row_number() OVER (PARTITION BY cnpj_fundo, limit_id ORDER BY ref_month) AS run
    FROM {sql.FUND_MONTHS} filed
    JOIN {sql.EFFECTIVE_REGISTRATIONS} USING (cnpj_fundo, ref_month)
    JOIN class_limits USING (classe)
    LEFT JOIN {sql.MONTHLY_SHARES} USING (cnpj_fundo, ref_month, tp_ativo)
    WHERE filed.total > 0 AND side IS NOT NULL)
SELECT * EXCLUDE (run),
       (row_number() OVER (PARTITION BY cnpj_fundo, limit_id, run ORDER BY ref_month))::INTEGER AS months_running
FROM breaches
"""


def limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breaches of fund class allocation limits, with the number of consecutive months in breach."""
    registry = read_table(spark, data_dir, "fund_registry")
    limits = read_table(spark, data_dir, "class_limits")
    return exposure.limit_breaches(read_positions(spark, data_dir), registry, limits)


MARKET_ROLLUP_SQL = f"""
WITH held AS (SELECT * REPLACE (coalesce(tp_ativo, '(missing)') AS tp_ativo)
              FROM fund_positions WHERE cnpj_fundo IS NOT NULL),
levels AS (SELECT 'type' AS level, * FROM held
           UNION ALL SELECT 'block', * REPLACE ('(all)' AS tp_ativo) FROM held
           UNION ALL SELECT 'month', * REPLACE ('(all)' AS tp_ativo, 0 AS block_no) FROM held)
SELECT ref_month, level, block_no, tp_ativo, coalesce(sum(vl_merc_pos_final), 0) AS total_value,
       count(DISTINCT cnpj_fundo) AS funds, {sql.safe_divide("total_value", "market")} AS market_share
FROM levels JOIN (SELECT ref_month, sum(vl_merc_pos_final) AS market FROM held GROUP BY ALL) USING (ref_month)
GROUP BY ref_month, level, block_no, tp_ativo, market
"""


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the market-wide monthly allocation by block and asset type, with subtotals."""
    return market.market_rollup(read_positions(spark, data_dir))


TOP_HOLDERS_SQL = f"""
SELECT ref_month, tp_ativo, (row_number() OVER (holders ORDER BY value DESC, cnpj_fundo))::INTEGER AS place,
       cnpj_fundo, value AS held_value, {sql.safe_divide("value", "sum(value) OVER holders")} AS share_of_type,
       {sql.safe_divide("value", "total")} AS share_of_fund
FROM {sql.MONTHLY_SHARES} WHERE tp_ativo IS NOT NULL AND value > 0
WINDOW holders AS (PARTITION BY ref_month, tp_ativo) QUALIFY place <= 10
"""


def top_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest holders of each asset type per month."""
    return market.top_holders(read_positions(spark, data_dir))


CLASS_ALLOCATION_SQL = f"""
WITH members AS (SELECT cnpj_fundo, ref_month, coalesce(classe, '(unknown)') AS classe, total
                 FROM {sql.FUND_MONTHS} LEFT JOIN {sql.EFFECTIVE_REGISTRATIONS} USING (cnpj_fundo, ref_month)
                 WHERE total > 0)
SELECT ref_month, classe, tp_ativo, class_funds, count(*) AS holders,
       {sql.safe_divide("sum(value)", "max(pool)")} AS pooled_share, median(share) AS median_share
FROM members
JOIN (SELECT ref_month, classe, count(*) AS class_funds, sum(total) AS pool FROM members GROUP BY ALL)
     USING (ref_month, classe)
JOIN {sql.MONTHLY_SHARES} USING (cnpj_fundo, ref_month)
WHERE tp_ativo IS NOT NULL GROUP BY ALL
"""


def class_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled and median allocation per fund class, using each fund's point-in-time class."""
    return market.class_allocation(
        read_positions(spark, data_dir), read_table(spark, data_dir, "fund_registry")
    )


ASSET_TYPE_ITEMSETS_SQL = f"""
WITH held AS (SELECT (cnpj_fundo, ref_month) AS basket, tp_ativo
              FROM {sql.MONTHLY_SHARES} WHERE tp_ativo IS NOT NULL AND value > 0),
all_baskets AS (SELECT count(DISTINCT basket) FROM held),
items AS (SELECT *, count(*) OVER (PARTITION BY tp_ativo) / (FROM all_baskets) AS chance FROM held),
pairs AS (SELECT basket, [a.tp_ativo, b.tp_ativo] AS types, a.chance * b.chance AS chance
          FROM items a JOIN items b USING (basket) WHERE a.tp_ativo < b.tp_ativo),
triples AS (SELECT basket, list_append(types, tp_ativo), pairs.chance * items.chance
            FROM pairs JOIN items USING (basket) WHERE types[2] < tp_ativo)
SELECT array_to_string(types, ' | ') AS asset_types, len(types)::INTEGER AS set_size, baskets,
       baskets / (FROM all_baskets) AS support, baskets / (FROM all_baskets) / chance AS lift
FROM (SELECT types, count(*) AS baskets, max(chance) AS chance FROM (FROM pairs UNION ALL FROM triples) GROUP BY ALL)
WHERE baskets * 50 >= (FROM all_baskets)
"""


def asset_type_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs and triples of asset types that co-occur in at least 2% of monthly portfolios."""
    return market.asset_type_itemsets(read_positions(spark, data_dir))


SIMILAR_FUNDS_SQL = f"""
WITH units AS (SELECT cnpj_fundo, admin_id, tp_ativo,
                      weight / sqrt(sum(weight * weight) OVER (PARTITION BY cnpj_fundo)) AS part
               FROM {sql.weights()} JOIN {sql.LATEST_REGISTRATIONS} USING (cnpj_fundo))
SELECT cnpj_fundo, (row_number() OVER (PARTITION BY cnpj_fundo ORDER BY similarity DESC, other_fund))::INTEGER AS place,
       other_fund, admin_id, similarity
FROM (SELECT a.cnpj_fundo, b.cnpj_fundo AS other_fund, admin_id, round(sum(a.part * b.part), 6) AS similarity
      FROM units a JOIN units b USING (admin_id, tp_ativo) WHERE a.cnpj_fundo <> b.cnpj_fundo GROUP BY ALL)
WHERE similarity > 0 QUALIFY place <= 3
"""


def similar_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fund's top three peers under the same administrator by cosine similarity of allocations."""
    return peers.similar_funds(
        read_positions(spark, data_dir), read_table(spark, data_dir, "fund_registry")
    )


def approx_nearest_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fund's five approximate nearest neighbors by allocation across the whole market."""
    return peers.nearest_funds(read_positions(spark, data_dir))


def approx_mirror_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of funds that share at least 80% of their instruments in a month."""
    return mirrors.mirror_portfolios(read_positions(spark, data_dir))


def approx_distinct_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and use them to estimate distinct funds and instruments per type, by month and year."""
    warehouse = create_scratch_warehouse(spark, "holder-sketches")
    sketches.store_holder_sketches(read_positions(spark, data_dir), warehouse)
    return sketches.distinct_holders(warehouse)


def approx_share_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of funds' monthly shares for each asset type."""
    return sketches.share_quantiles(read_positions(spark, data_dir))


def approx_heavy_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: instruments that appear in roughly 0.5% or more of a month's rows."""
    return sketches.heavy_instruments(read_positions(spark, data_dir))


ADMINISTRATOR_CONSOLIDATION_SQL = f"""
WITH filers AS (SELECT cnpj_fundo, ref_month, admin_id
                FROM {sql.FUND_MONTHS} LEFT JOIN {sql.EFFECTIVE_REGISTRATIONS} USING (cnpj_fundo, ref_month)),
summed AS (
    SELECT own.ref_month, own.admin_id, count(DISTINCT own.cnpj_fundo) AS funds,
           coalesce(sum(vl_merc_pos_final), 0) AS gross_value,
           coalesce(sum(vl_merc_pos_final) FILTER (held.admin_id = own.admin_id), 0) AS internal_value,
           coalesce(sum(vl_merc_pos_final) FILTER (held.cnpj_fundo IS NOT NULL), 0) - internal_value AS external_value
    FROM fund_positions JOIN filers own USING (cnpj_fundo, ref_month)
    LEFT JOIN filers held ON held.cnpj_fundo = cnpj_fundo_cota AND held.ref_month = own.ref_month
    WHERE own.admin_id IS NOT NULL GROUP BY own.ref_month, own.admin_id)
SELECT *, gross_value - internal_value AS net_value,
       (row_number() OVER (PARTITION BY ref_month ORDER BY net_value DESC, admin_id))::INTEGER AS place
FROM summed
"""


def administrator_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank administrators by total fund value, net of cross-holdings between their own funds."""
    registry = read_table(spark, data_dir, "fund_registry")
    return administrators.administrator_consolidation(
        read_positions(spark, data_dir), registry
    )


ALLOCATION_ATTRIBUTION_SQL = f"""
WITH holdings AS (
    SELECT cnpj_fundo, {sql.MONTH_INDEX} AS month_index, [tp_ativo, cd_ativo, cnpj_fundo_cota] AS holding,
           coalesce(sum(vl_merc_pos_final), 0) AS value, sum(qt_pos_final) AS units,
           if(count(coalesce(cd_ativo, cnpj_fundo_cota)) > 0 AND count(vl_merc_pos_final + qt_pos_final) = count(*),
              {sql.safe_divide("value", "units")}, NULL) AS price
    FROM fund_positions WHERE cnpj_fundo IS NOT NULL GROUP BY 1, 2, 3),
types AS (
    SELECT cnpj_fundo, month_index, holding[1] AS tp_ativo,
           coalesce(sum(earlier.value), 0) AS before, coalesce(sum(later.value), 0) AS after,
           coalesce(sum(coalesce(if(earlier.price IS NULL, NULL, earlier.units * later.price), earlier.value)), 0)
               AS moved
    FROM (SELECT * REPLACE (month_index + 1 AS month_index) FROM holdings) earlier
    FULL JOIN holdings later USING (cnpj_fundo, month_index, holding) GROUP BY ALL),
shares AS (
    SELECT cnpj_fundo, {sql.month_from_index("month_index")} AS ref_month, tp_ativo,
           {sql.safe_divide("before", "sum(before) OVER portfolio")} AS share_before,
           {sql.safe_divide("after", "sum(after) OVER portfolio")} AS share_after,
           if(round(sum(moved) OVER portfolio, 2) = 0, NULL, moved / sum(moved) OVER portfolio) AS revalued
    FROM types WINDOW portfolio AS (PARTITION BY cnpj_fundo, month_index))
SELECT * EXCLUDE (revalued), revalued - share_before AS price_effect, share_after - revalued AS trade_effect
FROM shares WHERE tp_ativo IS NOT NULL AND share_before + share_after IS NOT NULL
"""


def allocation_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the monthly change in each asset type's share into price and trade effects."""
    return prices.allocation_attribution(read_positions(spark, data_dir))


PORTFOLIO_RISK_SQL = f"""
WITH filed AS (SELECT *, {sql.MONTH_INDEX} AS month_index, {sql.safe_divide("vl_merc_pos_final", "qt_pos_final")} AS quote
               FROM fund_positions WHERE cnpj_fundo IS NOT NULL),
prices AS (SELECT cd_ativo, month_index AS scenario, median(quote) AS price FROM filed WHERE quote > 0 GROUP BY ALL),
replays AS (
    SELECT cnpj_fundo, ref_month, month_index, cd_ativo, exposure,
           unnest(range(greatest(month_index - 11, (SELECT min(month_index) + 1 FROM filed)), month_index + 1))
               AS scenario
    FROM (SELECT cnpj_fundo, ref_month, month_index, cd_ativo, coalesce(sum(vl_merc_pos_final), 0) AS exposure
          FROM filed WHERE cd_ativo IS NOT NULL GROUP BY ALL)),
gains AS (
    SELECT *, exposure::DOUBLE * coalesce(price / earlier - 1, 0) AS gain
    FROM replays LEFT JOIN prices USING (cd_ativo, scenario)
    LEFT JOIN (SELECT cd_ativo, scenario + 1 AS scenario, price AS earlier FROM prices) USING (cd_ativo, scenario)),
together AS (
    SELECT cnpj_fundo, ref_month, count(*)::INTEGER AS scenarios, sum(priced) AS priced_exposure,
           min(gain) AS worst_gain, stddev_samp(gain) AS volatility
    FROM (SELECT cnpj_fundo, ref_month, scenario, sum(gain) AS gain,
                 coalesce(sum(abs(exposure)) FILTER (scenario = month_index AND price IS NOT NULL), 0) AS priced
          FROM gains GROUP BY ALL) GROUP BY ALL),
apart AS (
    SELECT cnpj_fundo, ref_month, sum(deviation) AS undiversified_volatility
    FROM (SELECT cnpj_fundo, ref_month, cd_ativo, stddev_samp(gain) AS deviation FROM gains GROUP BY ALL) GROUP BY ALL)
SELECT * FROM together JOIN apart USING (cnpj_fundo, ref_month) WHERE scenarios >= 2
"""


def portfolio_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each monthly portfolio's worst P&L and volatility by historical simulation over the past year."""
    return prices.portfolio_risk(read_positions(spark, data_dir))


def maturity_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value, share and mean remaining term of each fund's holdings in the archives, by maturity bucket."""
    return maturities.maturity_ladder(read_archives(spark, data_dir))
