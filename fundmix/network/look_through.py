"""Look-through allocation of funds that invest through other funds.

Two kinds of tables are used, per fund and month. *Links* hold a fund's ``share`` in another fund. *Terminal shares*
hold its shares by type in one map, ``types``, so a shuffle carries the fund id once and each type as a numeric id;
multiple rows for a fund are additive. Substituting terminal shares into links covers their combined depth. The
result is aggregated immediately, so its size never depends on the number of paths.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmix.columns import FUND, FUND_TOTAL, HELD_FUND, MONTH, TYPE, VALUE
from fundmix.functions.amounts import safe_divide
from fundmix.network.walks import default_walk_budget, count_two_hop_walks
from fundmix.operators.positions import long_positions
from fundmix.operators.sizing import estimate_task_count
from fundmix.operators.skew import salted_join, prepare_for_skew_join
from fundmix.storage.scratch import Saved, self_cleaning

UNTYPED, UNRESOLVED = "(untyped)", "(unresolved)"

_UNRESOLVED_TYPE_NO = -1


@self_cleaning
def look_through_allocation(
    positions: DataFrame, levels: int = 12, budget: int | None = None
) -> DataFrame:
    """Allocate each fund-month's long positions, expanding held funds into their holdings up to ``levels`` deep.

    Weight still in funds at the depth limit, which always occurs in a cycle, is reported as '(unresolved)'.

    The iterations cover only funds that are themselves held; all others are resolved in one final
    join. The depth per iteration doubles whenever that produces no more than ``budget`` links.
    """
    num_partitions = estimate_task_count(positions)
    holdings = long_positions(positions).withColumn(
        TYPE, F.coalesce(TYPE, F.lit(UNTYPED))
    )
    type_id = F.when(F.col(TYPE) == UNRESOLVED, _UNRESOLVED_TYPE_NO).otherwise(
        F.monotonically_increasing_id()
    )
    type_lookup = Saved(
        holdings.select(TYPE).distinct().withColumn("type_no", type_id)
    ).rows
    all_links, all_terminals = _direct_weights(
        holdings.join(type_lookup, TYPE), num_partitions
    )
    budget = default_walk_budget(all_links.count()) if budget is None else budget
    held_funds = prepare_for_skew_join(
        all_links.select(MONTH, F.col(HELD_FUND).alias(FUND)).distinct()
    )
    links, terminals = (
        Saved(df.join(held_funds, [MONTH, FUND], "semi"))
        for df in (all_links, all_terminals)
    )
    depth = 1
    while levels % (2 * depth) == 0 and _count_two_hop_links(links.rows) <= budget:
        terminals = terminals.replaced_by(
            _collect_terminal_shares(
                _expand_held_funds(
                    terminals.rows, links.rows, terminals.rows, num_partitions
                )
            )
        )
        links = links.replaced_by(_two_hop_links(links.rows))
        depth = 2 * depth

    unresolved_shares = F.create_map(
        F.lit(_UNRESOLVED_TYPE_NO).cast("long"), F.sum("share")
    ).alias("types")
    underlying = terminals.rows.unionByName(
        links.rows.groupBy(MONTH, FUND).agg(unresolved_shares)
    )
    for _ in range(levels // depth - 1):
        underlying = Saved(
            _collect_terminal_shares(
                _expand_held_funds(
                    terminals.rows, links.rows, underlying, num_partitions
                )
            )
        ).rows
    shares = _expand_held_funds(
        all_terminals, all_links, underlying, num_partitions
    ).join(type_lookup, "type_no", "left")
    return shares.select(
        FUND, MONTH, F.coalesce(TYPE, F.lit(UNRESOLVED)).alias(TYPE), "share"
    )


def _collect_terminal_shares(shares: DataFrame) -> DataFrame:
    shares_by_type = F.map_from_entries(F.collect_list(F.struct("type_no", "share")))
    return shares.groupBy(MONTH, FUND).agg(shares_by_type.alias("types"))


def _as_first_hop(links: DataFrame) -> DataFrame:
    return links.withColumnsRenamed({HELD_FUND: "via", "share": "stake"})


def _count_two_hop_links(links: DataFrame) -> float:
    return count_two_hop_walks(
        links.withColumnsRenamed({FUND: "src", HELD_FUND: "dst"}), [MONTH]
    )


def _two_hop_links(links: DataFrame) -> DataFrame:
    """Self-join the links into two-hop links, multiplying shares along each path and summing across paths."""
    paths = salted_join(
        _as_first_hop(links), links.withColumnRenamed(FUND, "via"), [MONTH, "via"]
    )
    return paths.groupBy(MONTH, FUND, HELD_FUND).agg(
        F.sum(F.col("stake") * F.col("share")).alias("share")
    )


def _expand_held_funds(
    terminals: DataFrame,
    links: DataFrame,
    held_terminals: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Sum each fund's ``share`` per type: its own terminal shares plus its held funds', weighted by each link."""
    indirect = (
        _as_first_hop(links)
        .join(held_terminals.withColumnRenamed(FUND, "via"), [MONTH, "via"])
        .drop("via")
    )
    combined = (
        terminals.withColumn("stake", F.lit(1.0))
        .unionByName(indirect)
        .repartition(num_partitions, MONTH, FUND)
    )
    shares = combined.select(
        FUND, MONTH, "stake", F.explode("types").alias("type_no", "share")
    )
    return shares.groupBy(FUND, MONTH, "type_no").agg(
        F.sum(F.col("stake") * F.col("share")).alias("share")
    )


def _direct_weights(
    holdings: DataFrame, num_partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Return links and terminal shares as filed. A holding is a link only if the held fund has long positions that month."""
    value_sum = F.sum(VALUE).alias(VALUE)
    # Most rows reference no held fund. They become terminal shares directly and skip the joins below.
    has_held_fund = F.col(HELD_FUND).isNotNull()
    direct_entries = F.collect_list(
        F.when(
            F.col("type_no").isNotNull(),
            F.struct("type_no", F.col(VALUE).cast("double")),
        )
    )
    shares_by_type = F.transform_values(
        F.map_from_entries("types"),
        lambda _, type_value: safe_divide(type_value, FUND_TOTAL),
    )
    filings = Saved(
        holdings.groupBy(
            MONTH, FUND, F.when(~has_held_fund, F.col("type_no")).alias("type_no")
        )
        .agg(value_sum)
        .repartition(num_partitions, MONTH, FUND)
        .groupBy(MONTH, FUND)
        .agg(F.sum(VALUE).alias(FUND_TOTAL), direct_entries.alias("types"))
        .withColumn("types", shares_by_type)
    ).rows
    filers = filings.select(
        MONTH, F.col(FUND).alias(HELD_FUND), F.lit(True).alias("is_link")
    )
    fund_holdings = Saved(
        holdings.filter(has_held_fund)
        .groupBy(MONTH, FUND, HELD_FUND, "type_no")
        .agg(value_sum)
        .join(filers, [MONTH, HELD_FUND], "left")
        .join(filings.drop("types"), [MONTH, FUND])
        .select(
            MONTH,
            FUND,
            HELD_FUND,
            "type_no",
            "is_link",
            safe_divide(VALUE, FUND_TOTAL).alias("share"),
        )
    ).rows
    unmatched_shares = (
        fund_holdings.filter("is_link IS NULL")
        .groupBy(MONTH, FUND, "type_no")
        .agg(F.sum("share").alias("share"))
    )
    links = fund_holdings.filter("is_link").select(MONTH, FUND, HELD_FUND, "share")
    return links, filings.drop(FUND_TOTAL).unionByName(
        _collect_terminal_shares(unmatched_shares)
    )
