"""Analyses of the fund holdings graph: families, cycles, issuer exposure and importance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmix.columns import BLOCK, FUND, HELD_FUND, ISSUER, MONTH, VALUE
from fundmix.functions.amounts import sum_money
from fundmix.network.components import connected_components, strong_components
from fundmix.network.walks import page_rank, shortest_hops
from fundmix.operators.ordering import top_rows
from fundmix.operators.positions import drop_null_keys, long_positions
from fundmix.operators.skew import join_summary
from fundmix.storage.scratch import Saved, self_cleaning

PRIVATE_CREDIT_BLOCK = 6


def _fund_holding_edges(positions: DataFrame, *by: str) -> DataFrame:
    """Build edges from holder (``src``) to held fund (``dst``), with the summed positive value as ``weight``."""
    endpoints = F.col(FUND).alias("src"), F.col(HELD_FUND).alias("dst")
    return (
        long_positions(positions, [HELD_FUND])
        .groupBy(*by, *endpoints)
        .agg(F.sum(VALUE).alias("weight"))
    )


@self_cleaning
def fund_families(positions: DataFrame) -> DataFrame:
    """Assign every fund, whether it files or is only held, to a family: its weakly connected component."""
    edges = Saved(
        drop_null_keys(positions).select(FUND, HELD_FUND).distinct().toDF("src", "dst")
    ).rows
    endpoints = drop_null_keys(
        edges.select(F.posexplode(F.array("src", "dst")).alias("side", "node")),
        ["node"],
    )
    funds = endpoints.groupBy("node").agg(
        F.bool_or(F.col("side") == 0).alias("has_filed")
    )
    with_components = funds.join(connected_components(edges), "node", "left")
    members = Saved(
        with_components.withColumn("component", F.coalesce("component", "node"))
    ).rows
    families = members.groupBy("component").agg(
        F.min("node").alias("family_id"), F.count("*").alias("family_size")
    )
    enriched = join_summary(members, families, ["component"], "family_size")
    return enriched.select(
        F.col("node").alias(FUND), "family_id", "family_size", "has_filed"
    )


@self_cleaning
def holding_cycles(positions: DataFrame) -> DataFrame:
    """Return each month's funds on a holding cycle, with their ring (strong component) and value invested in it."""
    edges = Saved(_fund_holding_edges(positions, MONTH)).rows
    components = strong_components(edges, [MONTH])
    # An unmatched fund forms a singleton component, whose only possible internal edge is a self-loop.
    for endpoint in ("src", "dst"):
        edges = edges.join(
            components.withColumnRenamed("node", endpoint), [MONTH, endpoint], "left"
        )
        edges = edges.withColumn(
            f"{endpoint}_ring", F.coalesce("component", endpoint)
        ).drop("component")
    ring_edges_by_fund = edges.filter("src_ring = dst_ring").groupBy(
        MONTH, "src_ring", F.col("src").alias(FUND)
    )
    members = Saved(
        ring_edges_by_fund.agg(sum_money("weight").alias("value_in_ring"))
    ).rows
    rings = members.groupBy(MONTH, "src_ring").agg(
        F.min(FUND).alias("ring_id"), F.count("*").alias("ring_size")
    )
    enriched = join_summary(members, rings, [MONTH, "src_ring"], "ring_size")
    return enriched.select(MONTH, FUND, "ring_id", "ring_size", "value_in_ring")


def issuer_reach(positions: DataFrame, top_n: int = 10) -> DataFrame:
    """Find the funds exposed to each month's largest private-credit issuers, with the hops to a direct holder."""
    issuer_positions = long_positions(positions, [ISSUER])
    credit_totals = (
        issuer_positions.filter(F.col(BLOCK) == PRIVATE_CREDIT_BLOCK)
        .groupBy(MONTH, ISSUER)
        .agg(F.sum(VALUE).alias(VALUE))
    )
    # Small enough to broadcast: at most ``top_n`` rows per calendar month.
    top_issuers = F.broadcast(
        top_rows(credit_totals, [MONTH], [F.desc(VALUE), ISSUER], top_n)
    )
    direct_holders = (
        issuer_positions.join(top_issuers, [MONTH, ISSUER], "semi")
        .select(MONTH, ISSUER, FUND)
        .toDF(MONTH, "origin", "node")
    )
    held_by_edges = (
        long_positions(positions, [HELD_FUND])
        .select(MONTH, HELD_FUND, FUND)
        .toDF(MONTH, "src", "dst")
    )
    return shortest_hops(direct_holders, held_by_edges, [MONTH]).withColumnsRenamed(
        {"origin": ISSUER, "node": FUND}
    )


@self_cleaning
def fund_importance(positions: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute the value-weighted PageRank and ``investors`` count of each fund that holds or is held by another."""
    edges = Saved(_fund_holding_edges(positions).filter("src != dst")).rows
    investor_counts = edges.groupBy(F.col("dst").alias("node")).count()
    ranked = page_rank(edges, damping).join(investor_counts, "node", "left")
    return ranked.select(
        F.col("node").alias(FUND), "score", F.zeroifnull("count").alias("investors")
    )
