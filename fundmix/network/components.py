"""Connected and strongly connected components of a table of edges from ``src`` to ``dst``.

Both return every ``node`` in a component of two or more nodes, with the id of one member as its
``component``. Both rely on random node ranks, which are derived from a hash so that retries are deterministic.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmix.operators.skew import prepare_for_skew_join
from fundmix.storage.scratch import Saved, self_cleaning


def _join_node_attribute(
    edges: DataFrame, nodes: DataFrame, by: Sequence[str], column: str
) -> DataFrame:
    """Join a column of ``nodes`` to the edges as ``of_src`` and ``of_dst``, dropping edges with an unmatched endpoint."""
    for endpoint in ("src", "dst"):
        edges = edges.join(
            nodes.select(
                *by,
                F.col("node").alias(endpoint),
                F.col(column).alias(f"of_{endpoint}"),
            ),
            [*by, endpoint],
        )
    return edges


@self_cleaning
def connected_components(edges: DataFrame) -> DataFrame:
    """Find weakly connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

    Each iteration merges every node into the lowest-ranked node of its neighbourhood. The graph shrinks by a
    constant factor regardless of its shape, so even a long chain takes a logarithmic number of iterations.
    """

    def to_undirected(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        endpoints = F.least(src_col, dst_col).alias("src"), F.greatest(
            src_col, dst_col
        ).alias("dst")
        return df.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct()

    remaining = Saved(to_undirected(edges, "src", "dst"))
    mappings = []
    while remaining.count or not mappings:
        neighbours = remaining.rows.withColumn("node", F.explode(F.array("src", "dst")))
        neighbours = neighbours.withColumn(
            "neighbour", F.explode(F.array("src", "dst"))
        )
        representative = F.min_by(
            "neighbour", F.xxhash64("neighbour", F.lit(len(mappings)))
        )
        mappings.append(
            Saved(
                neighbours.groupBy("node").agg(representative.alias("component"))
            ).rows
        )
        contracted = _join_node_attribute(remaining.rows, mappings[-1], [], "component")
        remaining = remaining.replaced_by(to_undirected(contracted, "of_src", "of_dst"))

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = earlier.join(later.toDF("component", "final"), "component", "left")
        return joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )

    return reduce(compose_mappings, reversed(mappings))


@self_cleaning
def strong_components(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find strongly connected components, treating each ``by`` group as a separate graph.

    Based on the Multistep method (Slota, Rajamanickam and Madduri, 2014): edges that cannot lie on a cycle are
    trimmed, then label propagation resolves some components and splits the rest into independent subgraphs.
    """
    remaining = _trim_sources_and_sinks(
        edges.filter("src != dst").select(*by, "src", "dst").distinct(), by
    )
    components = []
    while remaining.count:
        # Nodes in a component share both labels. A node whose two labels are equal is in that label's component.
        labels = _propagate_reachability_labels(remaining.rows, by, len(components))
        labelled_edges = remaining.replaced_by(
            _join_node_attribute(remaining.rows, labels, by, "marks").filter(
                "of_src = of_dst"
            )
        ).rows
        is_resolved = F.col("of_src.ahead") == F.col("of_src.behind")
        components.append(
            labelled_edges.filter(is_resolved)
            .select(*by, "src", "of_src.ahead")
            .distinct()
        )
        remaining = _trim_sources_and_sinks(
            labelled_edges.filter(~is_resolved).select(*by, "src", "dst"), by
        )
    return reduce(DataFrame.union, components, remaining.rows).toDF(
        *by, "node", "component"
    )


def _trim_sources_and_sinks(edges: DataFrame, by: Sequence[str]) -> Saved:
    """Remove nodes with no incoming or no outgoing edges, repeating while that at least halves the edge count."""
    current = Saved(edges)
    previous_count = float("inf")
    while 0 < 2 * current.count <= previous_count:
        endpoints = current.rows.select(
            *by, F.posexplode(F.array("src", "dst")).alias("side", "node")
        )
        internal_nodes = (
            endpoints.groupBy(*by, "node")
            .agg((F.min("side") < F.max("side")).alias("passable"))
            .filter("passable")
        )
        internal_edges = _join_node_attribute(
            current.rows, prepare_for_skew_join(internal_nodes), by, "passable"
        ).select(*edges.columns)
        previous_count = current.count
        current = current.replaced_by(internal_edges)
    return current


def _propagate_reachability_labels(
    edges: DataFrame, by: Sequence[str], seed: int
) -> DataFrame:
    """Label each node (``marks``) with its lowest-ranked descendant (``ahead``) and ancestor (``behind``), itself included.

    Labels propagate along edges. Pointer jumping (adopting the label of one's label) speeds up long chains.
    """
    keys = [*by, "forward", "node"]
    two_way_edges = edges.select(*by, F.lit(True).alias("forward"), "src", "dst")
    two_way_edges = two_way_edges.union(edges.select(*by, F.lit(False), "dst", "src"))
    nodes = two_way_edges.select(
        *by, "forward", F.explode(F.array("src", "dst")).alias("node")
    ).distinct()
    initial_label = F.struct(
        F.xxhash64("node", F.lit(seed)).alias("rank"), F.col("node").alias("id")
    )
    labels = Saved(nodes.withColumn("mark", initial_label), moved=F.count("*"))
    while labels.metrics["moved"]:
        shortcuts = labels.rows.select(*keys, "mark.id")
        messages = two_way_edges.union(shortcuts).join(
            labels.rows.withColumnRenamed("node", "dst"), [*by, "forward", "dst"]
        )
        current_labels = labels.rows.select(*keys, "mark", F.col("mark").alias("old"))
        updated_labels = (
            current_labels.union(
                messages.select(*by, "forward", "src", "mark", F.lit(None))
            )
            .groupBy(*keys)
            .agg(
                F.min("mark").alias("mark"),
                (F.min("mark") < F.min("old")).alias("moved"),
            )
        )
        labels = labels.replaced_by(updated_labels, moved=F.count_if("moved"))
    forward_label, backward_label = (
        F.max(F.when(F.col("forward") == is_forward, F.col("mark.id")))
        for is_forward in (True, False)
    )
    label_pairs = labels.rows.groupBy(*by, "node").agg(
        F.struct(forward_label.alias("ahead"), backward_label.alias("behind")).alias(
            "marks"
        )
    )
    return labels.replaced_by(label_pairs).rows
