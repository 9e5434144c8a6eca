"""Per-fund asset weight vectors over all months, for similarity analysis and machine learning."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmix.columns import FUND, TYPE
from fundmix.operators.allocation import long_weights
from fundmix.operators.vocabulary import collect_columns
from fundmix.storage.scratch import Saved


class WeightVectors(NamedTuple):
    """Fund weight vectors. ``rows`` holds each fund and its ``mix``, an array of weights aligned with ``labels``."""

    rows: DataFrame
    labels: list[str]
    fund_count: int


def build_weight_vectors(positions: DataFrame) -> WeightVectors:
    """Build a weight vector for each fund with a typed long position, with the most widely held types first."""
    weights = F.map_from_entries(F.collect_list(F.struct(TYPE, "weight")))
    funds = Saved(long_weights(positions).groupBy(FUND).agg(weights.alias("weights")))
    fund_counts = collect_columns(
        funds.rows.select(F.explode(F.map_keys("weights")).alias(TYPE))
        .groupBy(TYPE)
        .count()
    )
    labels = [
        label for _, label in sorted((-count, label) for label, count in fund_counts)
    ]
    vector = F.transform(
        F.lit(labels).cast("array<string>"),
        lambda label: F.coalesce(F.try_element_at("weights", label), F.lit(0.0)),
    )
    return WeightVectors(
        funds.rows.select(FUND, vector.alias("mix")), labels, funds.count
    )
