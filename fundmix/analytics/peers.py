"""Nearest-neighbour search for each fund's peers by allocation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmix.columns import ADMIN, FUND
from fundmix.operators.mixes import build_weight_vectors
from fundmix.operators.neighbours import Cosine, Distance, nearest_neighbours
from fundmix.operators.positions import drop_null_keys
from fundmix.operators.versions import current_registrations

DEFAULT_APPROX_DISTANCE = Distance(factor=1.15, slack=0.005)


def similar_funds(
    positions: DataFrame, registry: DataFrame, count: int = 3
) -> DataFrame:
    """Return each fund's exact nearest neighbours among funds with the same current administrator.

    Uses the cosine similarity of weight vectors, rounded to six decimals. Funds with no overlap are excluded.
    """
    administrators = drop_null_keys(current_registrations(registry, [ADMIN]), [ADMIN])
    unit_vector = F.aggregate(
        "mix",
        F.lit(0.0),
        lambda acc, weight: acc + weight * weight,
        lambda sum_squares: F.transform(
            "mix", lambda weight: weight / F.sqrt(sum_squares)
        ),
    )
    points = (
        build_weight_vectors(positions)
        .rows.join(administrators, FUND)
        .select(
            F.col(ADMIN).alias("group"),
            F.col(FUND).alias("id"),
            unit_vector.alias("vector"),
        )
    )
    peers = nearest_neighbours(points, count, Cosine(decimals=6)).filter(
        F.col("cost") < 0
    )
    return peers.selectExpr(
        f"id AS {FUND}",
        "place",
        "other AS other_fund",
        f"group AS {ADMIN}",
        "-cost AS similarity",
    )


def nearest_funds(
    positions: DataFrame, count: int = 5, measure: Distance = DEFAULT_APPROX_DISTANCE
) -> DataFrame:
    """Return each fund's approximate nearest neighbours by weight vector across the whole market.

    By default the distance to the n-th peer is at most 1.15 times the true n-th distance, plus 0.005. The number
    of comparisons per fund grows with the number of funds. The returned distances are exact.
    """
    points = build_weight_vectors(positions).rows.selectExpr(
        "0L AS group", f"{FUND} AS id", "mix AS vector"
    )
    peers = nearest_neighbours(points, count, measure)
    return peers.selectExpr(
        f"id AS {FUND}", "place", "other AS other_fund", "cost AS distance"
    )
