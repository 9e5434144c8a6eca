"""Tests comparing the graph algorithms with brute force on difficult topologies: long paths, cycles and hubs."""

import random
from collections import defaultdict
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pytest

from fundmix.network import walks
from fundmix.network.components import connected_components, strong_components
from fundmix.network.look_through import look_through_allocation
from fundmix.network.walks import page_rank, shortest_hops
from tests.builders import make_positions_df
from tests.compare import assert_same_rows, collect_rows

EDGE_SCHEMA = "src string, dst string"


def make_path_edges(prefix: str, num_nodes: int) -> list[tuple[str, str]]:
    return list(pairwise(f"{prefix}{i:04d}" for i in range(num_nodes)))


def make_cycle_edges(prefix: str, num_nodes: int) -> list[tuple[str, str]]:
    return [
        *make_path_edges(prefix, num_nodes),
        (f"{prefix}{num_nodes - 1:04d}", f"{prefix}0000"),
    ]


def hub(num_spokes: int) -> list[tuple[str, str]]:
    return [
        edge
        for i in range(num_spokes)
        for edge in [(f"in{i}", "hub"), ("hub", f"out{i}")]
    ]


def make_random_edges(num_nodes: int, num_edges: int) -> list[tuple[str, str]]:
    rng = random.Random(num_edges)
    return [
        (f"t{rng.randrange(num_nodes)}", f"t{rng.randrange(num_nodes)}")
        for _ in range(num_edges)
    ]


def compute_hop_distances(
    start_nodes: set[str], edges: list[tuple[str, str]]
) -> dict[str, int]:
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    distances = dict.fromkeys(start_nodes, 0)
    queue = list(start_nodes)
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def to_component_sets(assignments) -> set[frozenset]:
    components = defaultdict(list)
    for node, component in assignments:
        components[component].append(node)
    assert all(len(nodes) == len(set(nodes)) for nodes in components.values())
    return set(map(frozenset, components.values()))


def test_connected_components(spark):
    edges = (
        make_path_edges("c", 2000)
        + make_cycle_edges("r", 50)
        + hub(300)
        + make_random_edges(200, 120)
        + [("alone", "alone")]
    )
    undirected_edges = edges + [(target, source) for source, target in edges]
    expected = set()
    for source, target in edges:
        if source != target and not any(source in component for component in expected):
            expected.add(frozenset(compute_hop_distances({source}, undirected_edges)))
    assert (
        to_component_sets(
            collect_rows(
                connected_components(spark.createDataFrame(edges, EDGE_SCHEMA))
            )
        )
        == expected
    )


def test_strongly_connected_components(spark):
    linked_cycles = (
        make_cycle_edges("a", 3) + make_cycle_edges("b", 2) + make_cycle_edges("d", 8)
    )
    linked_cycles += [("a0000", "bridge"), ("bridge", "b0000"), ("b0001", "d0003")]
    graphs = {
        1: make_cycle_edges("r", 60) + make_path_edges("c", 30) + linked_cycles,
        2: make_random_edges(40, 60) + make_path_edges("r", 60) + hub(10),
    }
    edges_df = spark.createDataFrame(
        [(month, *edge) for month in graphs for edge in graphs[month]],
        f"month int, {EDGE_SCHEMA}",
    )
    actual = collect_rows(strong_components(edges_df, ["month"]))
    for month, graph in graphs.items():
        reachable = {
            node: compute_hop_distances({node}, graph)
            for edge in graph
            for node in edge
        }
        expected = {
            frozenset(other for other in reachable[node] if node in reachable[other])
            for node in reachable
        }
        assert to_component_sets(row[1:] for row in actual if row[0] == month) == {
            nodes for nodes in expected if len(nodes) > 1
        }


@pytest.mark.parametrize(
    "edges, budget",
    [
        (make_path_edges("c", 1000) + make_cycle_edges("r", 7), None),
        (make_random_edges(40, 60) + make_path_edges("c", 9), 0),
        (make_random_edges(60, 130) + make_path_edges("c", 30), 500),
    ],
    ids=["doubling throughout", "no doubling", "doubling until the budget is spent"],
)
def test_shortest_hops(spark, edges, budget):
    seeds = {"one": {"c0000", "t1", "t2"}, "other": {"c0005", "r0003", "nowhere"}}
    duplicated_seeds = [
        (origin, node) for origin in seeds for node in seeds[origin]
    ] * 2
    seeds_df = spark.createDataFrame(duplicated_seeds, ["origin", "node"])
    expected = [
        (origin, *node_hops)
        for origin in seeds
        for node_hops in compute_hop_distances(seeds[origin], edges).items()
    ]
    assert_same_rows(
        shortest_hops(
            seeds_df, spark.createDataFrame(edges, EDGE_SCHEMA), budget=budget
        ),
        expected,
    )


@pytest.mark.parametrize(
    "edges, damping, growth, needs_hops",
    [
        (
            make_cycle_edges("r", 3) + make_path_edges("c", 40) + [("c0039", "r0000")],
            0.85,
            8,
            False,
        ),
        (hub(400) + [(f"out{i}", f"in{i}") for i in range(400)], 0.85, 8, False),
        (make_random_edges(60, 170), 0.5, 2, True),
        (hub(40) + make_cycle_edges("r", 2), 0.1, 0, True),
    ],
    ids=[
        "doubling throughout",
        "doubling around a hub",
        "doubling until the budget is spent",
        "no doubling",
    ],
)
def test_page_rank_matches_linear_system_solution(
    spark, edges, damping, growth, needs_hops
):
    rng = random.Random(4)
    weighted_edges = [(*edge, rng.randint(1, 9)) for edge in sorted(set(edges))]
    nodes = sorted({node for edge in edges for node in edge})
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in weighted_edges:
        transitions[nodes.index(target), nodes.index(source)] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transitions / transitions.sum(axis=0), teleport
    )
    edges_df = spark.createDataFrame(weighted_edges, f"{EDGE_SCHEMA}, weight int")
    with patch.object(walks, "_flow", wraps=walks._flow) as flow_spy:
        result_df = page_rank(edges_df, damping, budget=growth * len(weighted_edges))
    assert flow_spy.called == needs_hops
    assert_same_rows(result_df, zip(nodes, scores.tolist()), tolerance=2e-9)


@pytest.mark.parametrize("budget", [None, 0], ids=["doubling", "no doubling"])
def test_look_through_stops_at_thirteenth_hop(spark, budget):
    rows = [
        (holder, "Cotas", 1, investee) for holder, investee in make_path_edges("c", 14)
    ] + [("c0013", "Ouro", 1, None)]
    rows += [
        ("self", "Cotas", 1, "self"),
        ("self", None, 1, "never files"),
        ("self", "Short", -9, None),
    ]
    positions_df = make_positions_df(
        spark, "cnpj_fundo tp_ativo vl_merc_pos_final cnpj_fundo_cota", rows
    )
    result_df = look_through_allocation(positions_df, budget=budget).filter(
        "cnpj_fundo IN ('c0000', 'c0001', 'self')"
    )
    unresolved_share = 0.5**13
    expected = [("c0000", "(unresolved)", 1.0), ("c0001", "Ouro", 1.0)]
    expected += [
        ("self", "(unresolved)", unresolved_share),
        ("self", "(untyped)", 1 - unresolved_share),
    ]
    assert_same_rows(result_df.drop("ref_month"), expected)
