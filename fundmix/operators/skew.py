"""Skew-aware joins for data in which one fund or instrument accounts for a large share of the rows."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmix.storage.scratch import Saved

# Broadcast threshold: a narrow summary with this many rows takes only a few megabytes.
BROADCAST_ROWS = 200_000

# A key is hot if it holds more than this fraction of the rows, so there are fewer than 10,000 hot keys.
HOT_KEY_FRACTION = 1e-4

ROWS_PER_SALT = 256


def prepare_for_skew_join(aggregate: DataFrame) -> DataFrame:
    """Prepare an aggregate for a join on its own grouping keys, so that Spark can split hot keys.

    Adaptive execution splits a skewed join partition only when both sides come directly from a shuffle.
    Without the hint, the join would reuse the aggregate's shuffle, which prevents that optimization.
    """
    return aggregate.hint("rebalance")


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    count_col: str,
    how: Literal["inner", "anti"] = "inner",
    broadcast_rows: int = BROADCAST_ROWS,
    hot_fraction: float = HOT_KEY_FRACTION,
) -> DataFrame:
    """Join ``df`` with its summary, which has at most one row per key and that key's row count in ``count_col``.

    The summary is materialized first and broadcast if small. Otherwise only its hot keys are broadcast, so
    their rows are never shuffled, and the remaining keys go through a regular join.
    """
    keys = list(keys)
    saved = Saved(summary, all_rows=F.sum(count_col), most_rows=F.max(count_col))
    if saved.count <= broadcast_rows:
        return df.join(F.broadcast(saved.rows), keys, how)
    hot_threshold = saved.metrics["all_rows"] * hot_fraction
    if saved.metrics["most_rows"] <= hot_threshold:
        return df.join(saved.rows, keys, how)
    is_hot = F.col(count_col) > hot_threshold
    hot_summary = F.broadcast(saved.rows.filter(is_hot))
    non_skewed = df.join(hot_summary, keys, "anti").join(
        saved.rows.filter(~is_hot), keys, how
    )
    return (
        non_skewed
        if how == "anti"
        else non_skewed.unionByName(df.join(hot_summary, keys))
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    piece_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys. ``right`` is read twice.

    Adaptive execution splits a join by input size, not output size. Each key's right-side rows are therefore
    hashed into salt buckets, so a left row matches about ``piece_rows`` of them in any one task.
    """
    keys = list(keys)
    hot_keys = Saved(
        right.groupBy(*keys)
        .agg(F.ceil(F.count("*") / piece_rows).alias("_pieces"))
        .filter("_pieces > 1")
    )
    if not hot_keys.count:
        hot_keys.discard()
        return left.join(right, keys)
    n_salts = F.coalesce("_pieces", F.lit(1))
    salted = right.join(hot_keys.rows, keys, "left").withColumn(
        "_piece", F.pmod(F.xxhash64(*right.columns), n_salts)
    )
    exploded = left.join(hot_keys.rows, keys, "left").withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return exploded.join(salted.hint("merge"), [*keys, "_piece"]).drop(
        "_piece", "_pieces"
    )
