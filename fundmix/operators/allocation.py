"""Asset allocation: the fraction of each fund's market value held in each asset type.

Positions are first aggregated to *type sums*, one row per fund and type. Map-side partial aggregation
means that a fund with a third of all rows shuffles no more than any other, and all downstream steps
work on a few dozen rows per fund. Type sums from different batches can be merged, so the incremental
and streaming jobs store them as state.

``by`` lists extra grouping columns, such as the month, within which each fund is allocated separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmix.columns import FUND, FUND_TOTAL, MONTH, SHARE, TYPE, VALUE
from fundmix.functions.amounts import safe_divide, share, total
from fundmix.functions.labels import standardize_label
from fundmix.operators.positions import drop_null_keys, long_positions, rename_outputs
from fundmix.operators.sizing import estimate_task_count

TYPE_VALUE = "type_value"


def sum_by_type(positions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``type_value``, ``has_long`` and ``has_short`` per fund and type, including the null type."""
    value = F.col(VALUE)
    scale = getattr(positions.select(value).schema[0].dataType, "scale", None)
    # Cast to maximum precision up front so that the data type stays stable across repeated merges.
    type_value = (
        total(value) if scale is None else total(value).cast(f"decimal(38,{scale})")
    )
    return (
        drop_null_keys(positions)
        .groupBy(FUND, *by, TYPE)
        .agg(
            type_value.alias(TYPE_VALUE),
            F.bool_or(value > 0).alias("has_long"),
            F.bool_or(value < 0).alias("has_short"),
        )
    )


def merge_type_sums(
    type_sums: DataFrame, by: Sequence[str] = (), also_sum: Sequence[str] = ()
) -> DataFrame:
    """Merge type sums from several batches or a finer grain; equivalent to aggregating their positions directly."""
    return type_sums.groupBy(FUND, *by, TYPE).agg(
        *(F.sum(column).alias(column) for column in [TYPE_VALUE, *also_sum]),
        F.bool_or("has_long").alias("has_long"),
        F.bool_or("has_short").alias("has_short"),
    )


def with_fund_total(type_sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each fund's signed total, including the null type, to its type sums."""
    return type_sums.withColumn(
        FUND_TOTAL, F.sum(TYPE_VALUE).over(Window.partitionBy(FUND, *by))
    )


def with_shares(type_sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the fund's total and each type's share of it to type sums."""
    type_share = share(TYPE_VALUE, FUND_TOTAL, F.col("has_long"), F.col("has_short"))
    return with_fund_total(type_sums, by).withColumn(SHARE, type_share)


def allocation_from_sums(type_sums: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the long-format allocation from type sums. The null type is dropped, so shares need not sum to one."""
    return rename_outputs(
        drop_null_keys(with_shares(type_sums, by), [TYPE]).select(
            *by, FUND, TYPE, SHARE
        )
    )


def allocation(positions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per fund and type with its share: an unrounded fraction that may be negative or exceed one."""
    return allocation_from_sums(sum_by_type(positions, by), by)


def monthly_sums(positions: DataFrame) -> DataFrame:
    """Return monthly type sums, partitioned by fund so that downstream per-fund operations need no further shuffle."""
    return sum_by_type(positions, [MONTH]).repartition(
        estimate_task_count(positions), FUND
    )


def monthly_type_values(positions: DataFrame) -> DataFrame:
    """Return ``type_value`` and the fund's monthly total per fund, month and type, including the null type."""
    return with_fund_total(monthly_sums(positions), [MONTH]).select(
        FUND, MONTH, TYPE, TYPE_VALUE, FUND_TOTAL
    )


def monthly_portfolios(positions: DataFrame) -> DataFrame:
    """Return one row per fund and month, with its total and ``type_values``, a map from non-null type to sum."""
    type_entry = F.when(F.col(TYPE).isNotNull(), F.struct(TYPE, TYPE_VALUE))
    return (
        monthly_sums(positions)
        .groupBy(FUND, MONTH)
        .agg(
            F.sum(TYPE_VALUE).alias(FUND_TOTAL),
            F.map_from_entries(F.collect_list(type_entry)).alias("type_values"),
        )
    )


def explode_portfolios(portfolios: DataFrame) -> DataFrame:
    """Explode :func:`monthly_portfolios` into one row per non-null type, with ``type_value`` and ``share``."""
    exploded = portfolios.select(
        "*", F.explode("type_values").alias(TYPE, TYPE_VALUE)
    ).drop("type_values")
    return exploded.withColumn("share", safe_divide(TYPE_VALUE, FUND_TOTAL))


def positive_types(positions: DataFrame) -> DataFrame:
    """Return the monthly type sums of the non-null types in which a fund is net long."""
    return monthly_sums(drop_null_keys(positions, [TYPE])).filter(F.col(TYPE_VALUE) > 0)


def largest_type() -> Column:
    """Return an aggregate expression for the type with the largest sum, breaking ties by the smallest label."""
    return F.min_by(TYPE, F.struct(-F.col(TYPE_VALUE), TYPE))


def long_weights(positions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute a fund's asset mix: each type's ``weight`` among its long positions with a non-null type.

    Unlike shares, weights lie between zero and one and sum to one, which makes funds comparable.
    """
    type_sums = sum_by_type(long_positions(positions, [TYPE]), by).repartition(FUND)
    weight = safe_divide(TYPE_VALUE, FUND_TOTAL).alias("weight")
    return with_fund_total(type_sums, by).select(FUND, *by, TYPE, weight, FUND_TOTAL)


def folded_label_allocation(positions: DataFrame) -> DataFrame:
    """Compute the monthly allocation, grouping spelling variants of a type under a standardized ``asset_key``.

    A label that is empty after standardization is treated as null. Fund-months with a zero total are excluded.
    """
    asset_key = F.nullif(F.trim("folded"), F.lit(""))
    return (
        monthly_type_values(positions)
        .filter(F.col(FUND_TOTAL) != 0)
        .withColumn("folded", standardize_label(TYPE))
        .groupBy(FUND, MONTH, asset_key.alias("asset_key"))
        .agg(
            safe_divide(F.sum(TYPE_VALUE), F.max(FUND_TOTAL)).alias("share"),
            F.count(asset_key).cast("int").alias("spellings"),
        )
        .filter(F.col("spellings") > 0)
    )
