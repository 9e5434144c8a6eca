"""Tests for the large-data and skew-handling operators, with thresholds lowered so small inputs exercise them."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundmix.operators.median import exact_median
from fundmix.operators.neighbours import Cosine, Distance, nearest_neighbours
from fundmix.operators.skew import join_summary
from tests.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize("in_memory_rows", [0, 5, 10**6])
def test_median_is_exact_for_any_in_memory_threshold(spark, in_memory_rows):
    rng = random.Random(2)
    groups = {
        f"size {size}": [rng.gauss(0, 1) for _ in range(size)]
        for size in [1, 2, 3, 4, 9, 10, 90_000, 120_001]
    }
    groups |= {"ties": [1.0] * 500 + [2.0] * 500, "constant": [3.5] * 70_000}
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key string, x double",
    )
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert_same_rows(
        exact_median(df.repartition(7), ["key"], "x", in_memory_rows),
        expected,
        tolerance=1e-15,
    )


@pytest.mark.parametrize(
    "broadcast_rows, hot_fraction", [(1000, 0.1), (10, 0.1), (10, 0.9)]
)
def test_join_summary_matches_plain_join_for_all_strategies(
    spark, broadcast_rows, hot_fraction
):
    df = spark.range(900).select(
        "id", F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 100).alias("key")
    )
    summary_df = df.groupBy("key").count().filter("key != 7")
    for how in ("inner", "anti"):
        joined_df = join_summary(
            df, summary_df, ["key"], "count", how, broadcast_rows, hot_fraction
        )
        assert_same_rows(joined_df, df.join(summary_df, "key", how))


@pytest.fixture(scope="module")
def points():
    """Return sparse unit vectors, including a large group (a third exact or near duplicates) and groups of 1 and 2."""
    rng = np.random.default_rng(3)
    vectors = (
        rng.random((400, 7)) * (rng.random((400, 7)) < 0.5)
        + np.eye(7)[rng.integers(0, 7, 400)] * 0.1
    )
    vectors[:100] = vectors[0]
    vectors[100:130] = vectors[0] + rng.random((30, 7)) * 1e-5
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    groups = [1] * 350 + [2] * 47 + [3, 3, 4]
    return list(
        zip(groups, [f"{i:03d}" for i in rng.permutation(400)], vectors.tolist())
    )


def search(spark, points, measure, **tree_options):
    points_df = spark.createDataFrame(
        points, "group long, id string, vector array<double>"
    )
    return collect_rows(
        nearest_neighbours(points_df, 3, measure, **tree_options).select(
            "id", "place", "other", "cost"
        )
    )


def brute_force_neighbours(points, cost_fn):
    for group, point_id, vector in points:
        candidates = sorted(
            (cost_fn(np.array(vector), np.array(v)), n)
            for g, n, v in points
            if g == group and n != point_id
        )
        yield from (
            (point_id, rank, neighbour_id, float(cost))
            for rank, (cost, neighbour_id) in enumerate(candidates[:3], 1)
        )


@pytest.mark.parametrize("leaf_points, fan_out", [(1024, 256), (16, 3), (2, 20)])
def test_cosine_neighbours_are_exact_at_any_tree_depth(
    spark, points, leaf_points, fan_out
):
    actual = search(spark, points, Cosine(6), leaf_points=leaf_points, fan_out=fan_out)
    assert_same_rows(
        actual, brute_force_neighbours(points, lambda a, b: -round(a @ b, 6))
    )


def test_limited_probe_search_is_near_optimal_for_most_points(spark):
    rng = np.random.default_rng(4)
    vectors = rng.dirichlet(np.full(30, 0.1), 40)[
        rng.integers(40, size=1500)
    ] * rng.lognormal(0, 0.6, (1500, 30))
    vectors /= vectors.sum(axis=1, keepdims=True)
    rows = [(1, str(i), vector) for i, vector in enumerate(vectors.tolist())]
    actual = np.zeros((len(vectors), 3))
    for point_id, rank, _, cost in search(
        spark, rows, Distance(probes=3), leaf_points=32, fan_out=16
    ):
        actual[int(point_id), rank - 1] = cost
    exact = np.array(
        [np.sort(np.linalg.norm(vectors - vector, axis=1))[1:4] for vector in vectors]
    )
    assert (actual >= exact - 1e-7).all() and (actual > exact + 1e-7).any()
    assert (actual.mean(axis=1) <= 1.2 * exact.mean(axis=1) + 0.01).mean() >= 0.95


def test_approximate_neighbours_are_within_error_bound_for_every_point(spark, points):
    actual = search(spark, points, Distance(1.15, 0.005), leaf_points=16, fan_out=3)
    exact = {
        (point_id, rank): cost
        for point_id, rank, _, cost in brute_force_neighbours(
            points, lambda a, b: np.linalg.norm(a - b)
        )
    }
    vectors = {point_id: np.array(vector) for _, point_id, vector in points}
    assert sorted(row[:2] for row in actual) == sorted(exact)
    assert len(
        {
            (point_id, neighbour_id)
            for point_id, _, neighbour_id, _ in actual
            if point_id != neighbour_id
        }
    ) == len(actual)
    for point_id, rank, neighbour_id, cost in actual:
        assert cost == pytest.approx(
            np.linalg.norm(vectors[point_id] - vectors[neighbour_id]), abs=1e-7
        )
        assert cost <= 1.15 * exact[point_id, rank] + 0.005 + 1e-7
