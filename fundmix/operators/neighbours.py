"""K-nearest-neighbour search within groups of any size, without comparing all pairs.

1. Points are sorted along a Z-order curve and split into *leaves* of bounded size, so nearby points
   tend to share a leaf. Consecutive leaves form the nodes of a tree, each with a bounding box.
2. Each point's initial candidates come from its own leaf and bound its search radius.
3. *Query batches* are routed down the tree, one join per level, pruning boxes outside each point's
   radius. Each leaf reached returns its top k candidates. In high dimensions, the number of boxes within
   the radius grows with the data, so approximate search probes only the closest few.

Python workers hold one node at a time, with a *chunk* of query batches totalling at most a few leaves of points.
"""

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmix.operators.ordering import number_rows, top_rows
from fundmix.operators.skew import prepare_for_skew_join
from fundmix.storage.scratch import Saved, self_cleaning

LEAF_POINTS = 512
FAN_OUT = 256

_ROOT = 0
_RUN_LEAVES = 64
_LEAVES_PER_BATCH = 8
_POINTS_PER_TASK = 4096
_BOUNDING_BOX_COLUMNS = ("low", "high", "centre")
_QUERY_BATCH_SCHEMA = "group bigint, node bigint, home bigint, ids array<string>, vectors binary, worst array<double>"
_NEIGHBOUR_SCHEMA = "asker string, other string, cost double"

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Distance:
    """Rank by Euclidean distance. The n-th distance found is at most ``factor`` times the true n-th plus ``slack``.

    With ``probes``, the bound holds for most points rather than all, and work per point stays flat as the data grows:
    each point searches its own leaf and at most ``probes`` others per tree level.
    """

    factor: float = 1.0
    slack: float = 0.0
    probes: int | None = None

    def cost(self, squared_distance: np.ndarray) -> np.ndarray:
        return np.sqrt(squared_distance)

    def squared_radius(self, cost: np.ndarray) -> np.ndarray:
        return np.where(
            cost < self.slack, -1, ((cost - self.slack) / self.factor) ** 2 + 1e-12
        )


@dataclass(frozen=True)
class Cosine:
    """Rank unit vectors exactly by cosine similarity, rounded to ``decimals``. The cost is the negated similarity."""

    decimals: int
    probes = None

    def cost(self, squared_distance: np.ndarray) -> np.ndarray:
        return np.round(squared_distance / 2 - 1, self.decimals)

    def squared_radius(self, cost: np.ndarray) -> np.ndarray:
        return 2 * (1 + cost + 10.0**-self.decimals)


@self_cleaning
def nearest_neighbours(
    points: DataFrame,
    count: int,
    measure: Distance | Cosine,
    leaf_points: int = LEAF_POINTS,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return each point's ``count`` lowest-cost neighbours within its group, breaking ties by smallest id.

    ``points`` has a numeric ``group``, a unique string ``id`` and a ``vector`` of values in [0, 1]. The
    result has ``group``, ``id``, ``place`` (1-based rank), ``other`` (neighbour id) and ``cost``.
    """
    # Among duplicate vectors, only the first count + 1 can be a neighbour of any point. The last of those has
    # the same neighbours as the remaining duplicates, so it serves as their representative.
    pruned = top_rows(points, ["group", "vector"], ["id"], count + 1)
    ordered = number_rows(
        pruned.withColumn("curve", F.arrow_udf(_z_order, "binary")("vector")),
        ["group", "curve", "id"],
    )
    candidates = _search_tree(ordered, count, measure, leaf_points, fan_out)
    top_k = top_rows(candidates, ["asker"], ["cost", "other"], count)
    representatives = ordered.where(F.col("place") == count + 1).select(
        "group", "vector", F.col("id").alias("stand_in")
    )
    queries = points.join(representatives, ["group", "vector"], "left").withColumn(
        "asker", F.least("id", "stand_in")
    )
    return queries.join(prepare_for_skew_join(top_k), "asker").select(
        "group", "id", "place", "other", "cost"
    )


def _search_tree(
    ordered: DataFrame,
    count: int,
    measure: Distance | Cosine,
    leaf_points: int,
    fan_out: int,
) -> DataFrame:
    def pack_leaf(points: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([_build_leaf(points, count, measure)])

    bucketed = ordered.select(
        "group", F.expr(f"(row_no - 1) div {leaf_points}").alias("node"), "id", "vector"
    )
    box_schema = ", ".join(f"{name} array<double>" for name in _BOUNDING_BOX_COLUMNS)
    packed = bucketed.groupBy("group", "node").applyInPandas(
        pack_leaf, f"{_QUERY_BATCH_SCHEMA}, {box_schema}"
    )
    leaves = Saved(packed, last=F.max("node"))

    levels, boxes = [], leaves.rows
    while fan_out ** len(levels) <= (leaves.metrics["last"] or 0):
        boxes = _build_parent_nodes(boxes, fan_out)
        levels.append(boxes.select("group", "node", "children"))

    max_points = ((leaves.metrics["last"] or 0) + 1) * leaf_points
    num_tasks = max(
        ordered.sparkSession.sparkContext.defaultParallelism,
        max_points // _POINTS_PER_TASK,
    )

    # An internal node may receive every query batch in its group, so replicate it per run of leaves to avoid skew.
    batches = leaves.rows.drop(*_BOUNDING_BOX_COLUMNS).withColumn(
        "node", F.lit(_ROOT).cast("bigint")
    )
    run = F.expr(f"home div {_RUN_LEAVES}")
    runs = batches.select("group", run.alias("run")).distinct()
    for height, nodes in reversed(list(enumerate(levels))):
        route = partial(
            _route_to_children, measure=measure, leaves_per_child=fan_out**height
        )
        replicas = nodes.join(runs, "group")
        batches = _apply_per_node(
            batches.withColumn("run", run),
            replicas,
            route,
            _QUERY_BATCH_SCHEMA,
            leaf_points,
            num_tasks,
        )
    leaf_nodes = leaves.rows.selectExpr(
        "group", "node", "ids AS leaf_ids", "vectors AS leaf_vectors"
    )
    search = partial(_search_leaf, count=count, measure=measure)
    return _apply_per_node(
        batches,
        leaf_nodes,
        search,
        _NEIGHBOUR_SCHEMA,
        _LEAVES_PER_BATCH * leaf_points,
        num_tasks,
    )


def _build_parent_nodes(boxes: DataFrame, fan_out: int) -> DataFrame:
    def reduce_children(field: str, op: Callable) -> Column:
        vectors = F.col(f"children.{field}")
        return F.aggregate(
            vectors,
            vectors[0],
            lambda acc, child: F.zip_with(acc, child, lambda a, b: op(a, b)),
        )

    parents = boxes.groupBy("group", F.expr(f"node div {fan_out}").alias("parent")).agg(
        F.collect_list(F.struct("node", *_BOUNDING_BOX_COLUMNS)).alias("children")
    )
    centre = F.transform(
        reduce_children("centre", add), lambda total: total / F.array_size("children")
    )
    box_cols = {
        "low": reduce_children("low", F.least),
        "high": reduce_children("high", F.greatest),
        "centre": centre,
    }
    return parents.withColumns(box_cols).withColumnRenamed("parent", "node")


def _apply_per_node(
    batches: DataFrame,
    nodes: DataFrame,
    func: Callable,
    schema: str,
    chunk_points: int,
    num_tasks: int,
) -> DataFrame:
    """Apply ``func`` to each query batch joined with its node, in chunks of about ``chunk_points`` points.

    A node's payload is much larger than most batches, so it is sent to Python only on the first row of each chunk.
    """
    keys = [name for name in nodes.columns if name in batches.columns]
    payload_cols = nodes.drop(*keys).columns

    def process_chunk(chunk: pd.DataFrame) -> pd.DataFrame:
        node = {name: chunk[name][chunk["leads"]].iloc[0] for name in payload_cols}
        results = (func(batch._replace(**node)) for batch in chunk.itertuples())
        return pd.concat(
            [result for result in results if len(result)] or [pd.DataFrame()],
            ignore_index=True,
        )

    node_window = Window.partitionBy(*keys).orderBy("home")
    joined = (
        batches.repartition(num_tasks, *keys)
        .withColumn(
            "party", F.ceil(F.sum(F.array_size("ids")).over(node_window) / chunk_points)
        )
        .withColumn(
            "leads", F.col("party") > F.lag("party", default=0).over(node_window)
        )
        .join(nodes.repartition(num_tasks, *keys).hint("merge"), keys)
        .withColumns(
            {name: F.when(F.col("leads"), F.col(name)) for name in payload_cols}
        )
    )
    return joined.groupBy(*keys, "party").applyInPandas(process_chunk, schema)


def _z_order(vectors: pa.Array) -> pa.Array:
    """Compute Z-order (Morton) keys by interleaving the coordinates' bits, most significant first."""
    coordinates = vectors.flatten().to_numpy().reshape(len(vectors), -1, 1)
    bits = np.unpackbits(
        np.clip(coordinates * 2**16, 0, 2**16 - 1).astype(">u2").view(np.uint8), axis=2
    )
    keys = np.packbits(bits.transpose(0, 2, 1).reshape(len(vectors), -1), axis=1)
    return pa.array(map(bytes, keys), pa.binary())


def _unpack_vectors(packed: bytes, ids: np.ndarray) -> np.ndarray:
    return np.frombuffer(packed).reshape(len(ids), -1)


def _top_k_neighbours(
    queries: np.ndarray,
    candidates: np.ndarray,
    exclude_self: bool,
    count: int,
    measure: Distance | Cosine,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes and costs of each query's ``count`` nearest candidates, padded with infinite costs."""
    squared = (
        (queries**2).sum(axis=1)[:, None]
        + (candidates**2).sum(axis=1)
        - 2 * queries @ candidates.T
    )
    costs = measure.cost(np.maximum(squared, 0))
    if exclude_self:
        np.fill_diagonal(costs, np.inf)
    query_indexes = np.arange(len(queries))
    indexes = []
    min_costs = []
    for _ in range(count):
        indexes.append(costs.argmin(axis=1))
        min_costs.append(costs[query_indexes, indexes[-1]])
        costs[query_indexes, indexes[-1]] = np.inf
    return np.column_stack(indexes), np.column_stack(min_costs)


def _build_leaf(points: pd.DataFrame, count: int, measure: Distance | Cosine) -> dict:
    """Build a leaf: its points sorted by id, its bounding box and each point's k-th in-leaf cost (``worst``)."""
    points = points.sort_values("id")
    vectors = np.stack(points["vector"])
    return {
        "group": points["group"].iloc[0],
        "node": points["node"].iloc[0],
        "home": points["node"].iloc[0],
        "ids": points["id"].to_numpy(),
        "vectors": vectors.tobytes(),
        "worst": _top_k_neighbours(vectors, vectors, True, count, measure)[1][:, -1],
        "low": vectors.min(axis=0),
        "high": vectors.max(axis=0),
        "centre": vectors.mean(axis=0),
    }


def _route_to_children(
    parcel, measure: Distance | Cosine, leaves_per_child: int
) -> pd.DataFrame:
    """Route a query batch to its node's children. The child containing its source leaf gets the whole batch."""
    vectors = _unpack_vectors(parcel.vectors, parcel.ids)
    sq_radius = measure.squared_radius(parcel.worst)
    children = sorted(parcel.children, key=lambda child: child["node"])
    batches = []
    sq_dists = np.array(
        [
            ((vectors - vectors.clip(child["low"], child["high"])) ** 2).sum(axis=1)
            for child in children
        ]
    )
    has_source_leaf = np.array(
        [[child["node"] == parcel.home // leaves_per_child] for child in children]
    )
    should_probe = (sq_dists <= sq_radius) & ~has_source_leaf
    if measure.probes:
        scores = np.sqrt(sq_dists) + [
            np.linalg.norm(vectors - child["centre"], axis=1) for child in children
        ]
        ranks = np.where(should_probe, scores, np.inf).argsort(axis=0).argsort(axis=0)
        should_probe &= ranks < (measure.probes if leaves_per_child == 1 else 1)
    for child, mask in zip(children, should_probe | has_source_leaf):
        if mask.any():
            points = {
                "ids": parcel.ids[mask],
                "vectors": vectors[mask].tobytes(),
                "worst": parcel.worst[mask],
            }
            batches.append(
                {
                    "group": parcel.group,
                    "node": child["node"],
                    "home": parcel.home,
                    **points,
                }
            )
    return pd.DataFrame(batches)


def _search_leaf(visit, count: int, measure: Distance | Cosine) -> pd.DataFrame:
    """Return a leaf's nearest candidates for each query point, dropping those above the point's cost bound."""
    queries = _unpack_vectors(visit.vectors, visit.ids)
    candidates = _unpack_vectors(visit.leaf_vectors, visit.leaf_ids)
    indexes, costs = _top_k_neighbours(
        queries, candidates, visit.node == visit.home, count, measure
    )
    mask = np.isfinite(costs) & (costs <= visit.worst[:, None] + 1e-7)
    return pd.DataFrame(
        {
            "asker": visit.ids[mask.nonzero()[0]],
            "other": visit.leaf_ids[indexes[mask]],
            "cost": costs[mask],
        }
    )
