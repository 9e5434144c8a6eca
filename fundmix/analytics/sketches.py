"""Market-wide estimates from mergeable, bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmix.columns import FUND, FUND_TOTAL, INSTRUMENT, MONTH, TYPE
from fundmix.functions.amounts import safe_divide
from fundmix.functions.months import month_to_year
from fundmix.operators.allocation import TYPE_VALUE, monthly_type_values
from fundmix.operators.positions import drop_null_keys
from fundmix.storage.warehouse import Warehouse

HOLDER_SKETCHES_TABLE = "holder_sketches"

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def store_holder_sketches(positions: DataFrame, warehouse: Warehouse) -> None:
    """Upsert HLL sketches of funds and instruments per asset type and month. Input must cover complete months."""

    def build_sketch(column: str) -> Column:
        # Hash the values first because hll_sketch_agg ignores empty strings.
        return F.hll_sketch_agg(
            F.when(F.col(column).isNotNull(), F.xxhash64(column)), _HLL_LG_CONFIG_K
        )

    sketches = (
        drop_null_keys(positions, [FUND, TYPE])
        .groupBy(TYPE, MONTH)
        .agg(
            F.count("*").alias("position_rows"),
            build_sketch(FUND).alias("funds"),
            build_sketch(INSTRUMENT).alias("instruments"),
        )
    )
    with warehouse.release() as release:
        release.upsert(HOLDER_SKETCHES_TABLE, sketches, [MONTH])


def distinct_holders(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct funds and instruments per asset type, by month and by year, using only stored sketches."""

    def estimate(column: str) -> Column:
        # Union the sketch with itself to make the estimate independent of insertion order.
        merged = F.hll_union_agg(column)
        return F.hll_sketch_estimate(F.hll_union(merged, merged)).alias(column)

    return (
        warehouse.read(HOLDER_SKETCHES_TABLE)
        .withColumn("time_span", F.explode(F.array(MONTH, month_to_year(F.col(MONTH)))))
        .groupBy(TYPE, "time_span")
        .agg(
            F.sum("position_rows").alias("position_rows"),
            estimate("funds"),
            estimate("instruments"),
        )
    )


def share_quantiles(
    positions: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of funds' monthly shares per asset type. Each result is an observed share."""
    type_values = drop_null_keys(monthly_type_values(positions), [TYPE]).filter(
        F.col(FUND_TOTAL) != 0
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx(
        safe_divide(TYPE_VALUE, FUND_TOTAL), probabilities, math.ceil(1 / rank_error)
    )
    per_type = type_values.groupBy(TYPE).agg(
        F.count("*").alias("observations"), quantiles.alias("share")
    )
    exploded = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("percent"), "share")
    )
    return per_type.select(TYPE, "observations", exploded).select(
        TYPE, "percent", "observations", "share"
    )


def heavy_instruments(
    positions: DataFrame, threshold: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find instruments that appear in at least ``threshold`` of a month's rows, using a frequent-items sketch.

    Estimates are accurate to ``max_error`` times the month's row count, so instruments up to twice that margin below
    the threshold may also be reported. Only one sketch per task and month is shuffled.
    """
    cutoff = threshold - max_error
    # Sketch error is at most 3.5 / maxItemsTracked, and at most 1 / (cutoff - max_error) items can reach the cutoff.
    top_k = F.expr(
        f"approx_top_k({INSTRUMENT}, {math.ceil(1 / (cutoff - max_error))}, {math.ceil(3.5 / max_error)})"
    )
    per_month = drop_null_keys(positions, [INSTRUMENT]).groupBy(MONTH)
    return (
        per_month.agg(F.count("*").alias("month_rows"), top_k.alias("frequent"))
        .select(
            MONTH,
            "month_rows",
            F.inline("frequent").alias(INSTRUMENT, "estimated_rows"),
        )
        .filter(F.col("estimated_rows") >= cutoff * F.col("month_rows"))
        .select(MONTH, INSTRUMENT, "month_rows", "estimated_rows")
    )
