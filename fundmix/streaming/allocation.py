"""Incrementally update the published allocation and fund directory tables from a stream of positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundmix.columns import (
    FUND,
    FUND_ID,
    MONTH,
    NAME,
    RECEIVED_AT,
    SHARE,
    TYPE,
    VALUE,
    YEAR,
)
from fundmix.functions.months import month_to_year
from fundmix.operators.allocation import (
    TYPE_VALUE,
    merge_type_sums,
    sum_by_type,
    with_shares,
)
from fundmix.operators.positions import drop_null_keys, fill_fund_name, rename_outputs
from fundmix.operators.skew import prepare_for_skew_join
from fundmix.storage.warehouse import Release, Warehouse
from fundmix.streaming.runner import (
    SHARD,
    merge_batches,
    get_shard_column,
    union_with_stored_rows,
)

ANNUAL_ALLOCATION = "live_annual_allocation"
DIRECTORY = "live_directory"


def merge_into_allocation(
    positions: DataFrame,
    release: Release,
    table: str,
    period_col: str,
    shard_expr: Column,
) -> None:
    """Add positions to the stored totals per fund and asset type, and recompute the shares of the affected funds."""
    keys = [FUND, period_col]
    batch_sums_df = sum_by_type(positions, [period_col]).withColumn(SHARD, shard_expr)
    merged_sums_df = merge_type_sums(
        union_with_stored_rows(batch_sums_df, release, table, keys, SHARD),
        [period_col, SHARD],
    )
    release.upsert(table, with_shares(merged_sums_df, [period_col]), keys, SHARD)


def read_allocation(warehouse: Warehouse, table: str, period_col: str) -> DataFrame:
    """Read an allocation table in its output schema: value and share per period, fund and non-null asset type."""
    return rename_outputs(
        drop_null_keys(warehouse.read(table), [TYPE]).select(
            period_col, FUND, TYPE, TYPE_VALUE, SHARE
        )
    )


def maintain_annual_allocation(
    positions: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Update the annual allocation table after each micro-batch to reflect all rows received so far."""

    def merge_batch(batch_df: DataFrame, release: Release) -> None:
        merge_into_allocation(
            batch_df,
            release,
            ANNUAL_ALLOCATION,
            YEAR,
            get_shard_column(release, ANNUAL_ALLOCATION, FUND, YEAR),
        )

    input_df = positions.select(
        FUND, month_to_year(F.col(MONTH)).alias(YEAR), TYPE, VALUE
    )
    return merge_batches(input_df, warehouse, "annual_allocation", merge_batch, every)


def maintain_directory(
    positions: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Track every name reported for each fund, flagging all but the earliest received as a ``conflict``.

    Late data can change which name is earliest, so the flag is recomputed for all names of each fund in the batch.
    """

    def aggregate_seen_range(df: DataFrame) -> DataFrame:
        agg_exprs = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
            "last_seen"
        )
        return df.groupBy(FUND_ID, NAME, SHARD).agg(*agg_exprs)

    def merge_batch(batch_df: DataFrame, release: Release) -> None:
        batch_names_df = aggregate_seen_range(
            batch_df.withColumn(SHARD, get_shard_column(release, DIRECTORY, FUND_ID))
        )
        names_df = release.shared(
            aggregate_seen_range(
                union_with_stored_rows(
                    batch_names_df, release, DIRECTORY, [FUND_ID], SHARD
                )
            )
        )
        earliest_names_df = names_df.groupBy(FUND_ID).agg(
            F.min_by(NAME, F.struct("first_seen", NAME)).alias("first_name")
        )
        flagged_df = names_df.join(
            prepare_for_skew_join(earliest_names_df), FUND_ID
        ).withColumn("conflict", F.expr(f"{NAME} != first_name"))
        release.upsert(DIRECTORY, flagged_df.drop("first_name"), [FUND_ID], SHARD)

    cleaned_df = rename_outputs(fill_fund_name(drop_null_keys(positions)))
    input_df = cleaned_df.select(
        FUND_ID,
        NAME,
        F.col(RECEIVED_AT).alias("first_seen"),
        F.col(RECEIVED_AT).alias("last_seen"),
    )
    return merge_batches(input_df, warehouse, "directory", merge_batch, every)
