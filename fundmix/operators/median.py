"""Exact medians of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmix.operators.skew import join_summary
from fundmix.storage.scratch import Saved

# Spark's median() holds all values of a group in memory; it is used for groups up to this size.
IN_MEMORY_ROWS = 100_000

# The sketch's relative rank error is at most 1 / accuracy. The band around the median allows four times that.
_SKETCH_ACCURACY = 20_000
_BAND = [0.5 - 4 / _SKETCH_ACCURACY, 0.5 + 4 / _SKETCH_ACCURACY]


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    in_memory_rows: int = IN_MEMORY_ROWS,
) -> DataFrame:
    """Return the ``observations`` count and ``median`` per key, averaging the two middle values for even counts.

    Keys must be non-null and values must be finite doubles. ``df`` is read more than once.
    """
    keys = list(keys)
    df = df.select(*keys, F.col(value_col).alias("value"))
    large_groups = Saved(
        df.groupBy(*keys).count().filter(F.col("count") > in_memory_rows)
    )
    if not large_groups.count:
        large_groups.discard()
        return _median_in_memory(df, keys)
    small_group_medians = _median_in_memory(
        join_summary(df, large_groups.rows, keys, "count", "anti"), keys
    )
    return small_group_medians.unionByName(_median_by_band(df, large_groups.rows, keys))


def _median_in_memory(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count("*").alias("observations"), F.median("value").alias("median")
    )


def _median_by_band(
    df: DataFrame, large_groups: DataFrame, keys: list[str]
) -> DataFrame:
    """Find a narrow band containing the median with a quantile sketch, then rank only the values inside it.

    Values outside the band are only counted, so less than 0.1% of a group is sorted.
    """
    approx_band = F.percentile_approx("value", _BAND, _SKETCH_ACCURACY).alias("band")
    bands = (
        join_summary(df, large_groups, keys, "count")
        .groupBy(*keys, "count")
        .agg(approx_band)
    )
    value, band = F.col("value"), F.col("band")
    clamped = (
        F.when(value < band[0], float("-inf"))
        .when(value > band[1], float("inf"))
        .otherwise(value)
    )
    counts = (
        join_summary(df, bands, keys, "count")
        .groupBy(*keys, clamped.alias("value"))
        .count()
    )
    window = Window.partitionBy(*keys)
    ranked = counts.withColumns(
        {
            "last_rank": F.sum("count").over(window.orderBy("value")),
            "observations": F.sum("count").over(window),
        }
    )

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("last_rank") >= rank, value))

    half = F.col("observations") / 2
    median = (value_at(F.ceil(half)) + value_at(F.floor(half) + 1)) / 2
    validated = F.when(F.abs(median) < float("inf"), median).otherwise(
        F.raise_error("The band missed the median")
    )
    return ranked.groupBy(*keys, "observations").agg(validated.alias("median"))
