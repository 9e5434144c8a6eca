"""Shortest paths and PageRank over a table of edges from ``src`` to ``dst``.

A naive implementation takes one Spark job per hop. Both use path doubling to need only about log(hops) jobs:
edges are repeatedly replaced by two-hop walks, as long as a count shows that the result stays within a fixed
multiple of the original edge count. When high-degree nodes prevent that, they continue at the current walk length.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmix.functions.amounts import total
from fundmix.operators.skew import ROWS_PER_SALT, salted_join, prepare_for_skew_join
from fundmix.storage.scratch import Saved, self_cleaning

# Number of hops PageRank propagates between scratch table writes once path doubling is no longer possible.
_HOPS_PER_PASS = 8


def default_walk_budget(edges: int) -> int:
    """Return the maximum walks per doubling step: eight per original edge, and at least one million."""
    return max(8 * edges, 1_000_000)


def count_two_hop_walks(edges: DataFrame, by: Sequence[str]) -> float:
    """Compute the row count of the edge self-join from node degrees, without running the join."""
    endpoints = edges.select(
        *by, F.posexplode(F.array("src", "dst")).alias("arriving", "node")
    )
    degree_product = F.sum("arriving").cast("double") * F.sum(1 - F.col("arriving"))
    return (
        endpoints.groupBy(*by, "node")
        .agg(degree_product.alias("through"))
        .agg(total("through"))
        .first()[0]
    )


class _FixedLengthWalks:
    """Walks of exactly ``length`` edges, each represented as a single edge between its endpoints."""

    def __init__(self, edges: DataFrame, by: Sequence[str], budget: int | None):
        self._by = list(by)
        self._saved = Saved(edges)
        self._budget = (
            default_walk_budget(self._saved.count) if budget is None else budget
        )
        self.length = 1

    @property
    def edges(self) -> DataFrame:
        return self._saved.rows

    def double(self) -> bool:
        """Double the walk length if that fits the budget. Once it does not, further doubling is disabled."""
        if not self._budget or count_two_hop_walks(self.edges, self._by) > self._budget:
            self._budget = 0
            return False
        first_hop = self.edges.withColumnRenamed("dst", "via")
        second_hop = self.edges.withColumnRenamed("src", "via")
        doubled = (
            salted_join(first_hop, second_hop, [*self._by, "via"])
            .select(*self._by, "src", "dst")
            .distinct()
        )
        self._saved, self.length = self._saved.replaced_by(doubled), 2 * self.length
        return True


@self_cleaning
def shortest_hops(
    seeds: DataFrame,
    edges: DataFrame,
    by: Sequence[str] = (),
    budget: int | None = None,
) -> DataFrame:
    """Return every ``node`` reachable from each ``origin``'s seed nodes, with the minimum number of ``hops``.

    Seeds and edges may contain duplicates. Each ``by`` group is a separate graph.
    """
    keys = [*by, "origin", "node"]
    hops = F.col("hops")
    walks = _FixedLengthWalks(
        edges.filter("src != dst").select(*by, "src", "dst").distinct(), by, budget
    )
    visited = Saved(
        seeds.select(*keys).distinct().withColumn("hops", F.lit(0)),
        furthest=F.max(hops),
    )
    # Invariant: all nodes within ``radius`` hops are visited. If none is at exactly that distance, none lies beyond.
    radius = 0
    while visited.metrics["furthest"] == radius:
        if radius:
            walks.double()
        frontier = visited.rows.filter(hops > radius - walks.length).withColumnRenamed(
            "node", "src"
        )
        expanded = frontier.join(walks.edges, [*by, "src"]).select(
            *by, "origin", "dst", hops + walks.length
        )
        distances = (
            visited.rows.union(expanded).groupBy(*keys).agg(F.min(hops).alias("hops"))
        )
        visited = visited.replaced_by(distances, furthest=F.max(hops))
        radius = radius + walks.length
    return visited.rows


@self_cleaning
def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    budget: int | None = None,
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score``, to a relative error of about ``tolerance``.

    ``edges`` has one row per pair, with a positive ``weight``; it is read more than once. Dangling nodes
    distribute their score over all nodes, which only scales the result. Every node therefore starts with a
    score of one, contributions propagate along the edges, scaled by ``damping`` at each hop, and the
    accumulated scores are normalized to sum to one.

    Path doubling is decided per node: a hub is deferred while its neighbours are bypassed, which often lowers its
    in-degree. Nodes that cannot be bypassed are handled by hop-by-hop propagation until convergence.
    """
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    transition_weight = (
        damping * F.col("weight").cast("double") / F.col("outgoing").cast("double")
    ).alias("weight")
    links = Saved(
        edges.join(prepare_for_skew_join(out_weights), "src").select(
            "src", "dst", transition_weight
        )
    )
    budget = default_walk_budget(links.count) if budget is None else budget
    initial_scores = edges.select(
        F.explode(F.array("src", "dst")).alias("node"), F.lit(1.0).alias("score")
    ).distinct()
    # Invariant: final scores = current scores + final scores propagated over the current links.
    nodes = _with_degrees(initial_scores, links.rows)
    while (nodes.metrics["error"] or 0) > tolerance and (
        level := _max_level_within_budget(nodes, budget)
    ) is not None:
        # A bypassed node propagates its current score, and its incoming links are rewired to its out-neighbours.
        sources = nodes.rows.select(F.col("node").alias("src"), "score", "level")
        active_links = links.rows
        deferred_links = links.rows.limit(0)
        if level < nodes.metrics["top_level"]:
            bypassed = sources.filter(F.col("level") <= level)
            active_links, deferred_links = (
                links.rows.join(bypassed, "src", how) for how in ("semi", "anti")
            )
        contributions = active_links.join(sources, "src").select(
            "dst", F.col("score") * F.col("weight")
        )
        first_hop = links.rows.toDF("holder", "src", "stake")
        is_skewed = nodes.metrics["most_links"] > ROWS_PER_SALT
        walks = (
            salted_join(first_hop, active_links, ["src"])
            if is_skewed
            else first_hop.join(active_links, "src")
        )
        next_links = deferred_links.union(
            walks.selectExpr("holder", "dst", "stake * weight")
        )
        stale_tables, links = [links, nodes], Saved(
            next_links.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
        )
        nodes = _with_degrees(
            nodes.rows.select("node", "score").union(contributions), links.rows
        )
        for table in stale_tables:
            table.discard()
    scores = nodes.rows.select("node", "score", F.col("score").alias("gain"))
    while (nodes.metrics["error"] or 0) > tolerance:
        residual_error = F.max(F.col("gain") / F.col("score")) / (1 - damping)
        nodes = nodes.replaced_by(
            _flow(scores, links.rows), mass=F.sum("score"), error=residual_error
        )
        scores = nodes.rows
    return scores.select(
        "node", (F.col("score") / (nodes.metrics["mass"] or 1)).alias("score")
    )


def _with_degrees(contributions: DataFrame, links: DataFrame) -> Saved:
    """Compute each node's summed ``score``, outgoing ``flow``, and log-scale bypass cost (``level``)."""
    entries = contributions.selectExpr(
        "node", "score", "double(NULL) AS arriving", "double(NULL) AS leaving"
    )
    entries = entries.union(
        links.selectExpr("stack(2, dst, 0D, weight, NULL, src, 0D, NULL, weight)")
    )
    walk_count = F.count("arriving").cast("double") * F.count("leaving")
    nodes = entries.groupBy("node").agg(
        F.sum("score").alias("score"),
        total("arriving").alias("intake"),
        (F.sum("score") * total("leaving")).alias("flow"),
        F.greatest(walk_count - F.count("leaving"), F.lit(0)).alias("added_links"),
        F.count("leaving").alias("links"),
        F.ceil(F.log2(walk_count + 1)).alias("level"),
    )
    size_metrics = {
        "top_level": F.max("level"),
        "most_links": F.max("links"),
        "doubled": F.expr("sum(links + added_links)"),
    }
    return Saved(
        nodes,
        mass=F.sum("score"),
        error=F.max("intake") * F.max("score"),
        **size_metrics,
    )


def _max_level_within_budget(nodes: Saved, budget: int) -> int | None:
    """Return the highest level up to which nodes can be bypassed within budget, or None if they carry too little flow."""
    if nodes.metrics["doubled"] <= budget:
        return nodes.metrics["top_level"]
    level_totals = (
        nodes.rows.groupBy("level").sum("added_links", "links", "flow").collect()
    )
    levels, added_counts, link_counts, flows = zip(*sorted(level_totals))
    num_within_budget = sum(
        sum(link_counts) + growth <= budget for growth in accumulate(added_counts)
    )
    return (
        levels[num_within_budget - 1]
        if 4 * sum(flows[:num_within_budget]) > sum(flows)
        else None
    )


def _flow(scores: DataFrame, links: DataFrame) -> DataFrame:
    """Propagate each node's score delta (``gain``) for several hops, starting only from nodes with a positive delta."""
    active_nodes = scores.filter("gain > 0").select(
        "node", F.col("gain").alias("score"), "gain"
    )
    frontier = active_nodes
    for _ in range(_HOPS_PER_PASS):
        messages = links.join(frontier.withColumnRenamed("node", "src"), "src")
        contributions = messages.selectExpr(
            "dst AS node", "score * weight AS score", "gain * weight AS gain"
        )
        frontier = _sum_node_scores(contributions, active_nodes)
    return _sum_node_scores(contributions, scores)


def _sum_node_scores(contributions: DataFrame, base_scores: DataFrame) -> DataFrame:
    entries = contributions.unionByName(base_scores.withColumn("gain", F.lit(0.0)))
    return entries.groupBy("node").agg(
        F.sum("score").alias("score"), F.sum("gain").alias("gain")
    )
