"""Streaming jobs that ingest archives into the monthly allocation and detect complete deliveries of block files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundmix.columns import MONTH
from fundmix.plans.quarantine import ingest_new_archives
from fundmix.sources.blocks import AMOUNT_ONLY, loose_blocks, union_blocks
from fundmix.sources.deliveries import summarize_deliveries
from fundmix.storage.warehouse import Release, Warehouse
from fundmix.streaming.allocation import merge_into_allocation
from fundmix.streaming.runner import merge_batches, merge_updates

MONTHLY_ALLOCATION = "live_monthly_allocation"
COMPLETE_DELIVERIES = "complete_deliveries"


def ingest_archives(
    archives: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Merge each archive into the monthly allocation as it arrives.

    Rejected archives and bad records are quarantined with their rejection reasons, as in the batch load.
    """

    def merge_batch(batch_df: DataFrame, release: Release) -> None:
        # Shard by month only: an archive covers many funds in one month, so sharding by fund would not reduce rewrites.
        merge_into_allocation(
            union_blocks(ingest_new_archives(batch_df, release)),
            release,
            MONTHLY_ALLOCATION,
            MONTH,
            F.col(MONTH),
        )

    return merge_batches(archives, warehouse, "archive_ingest", merge_batch, every)


def release_complete_deliveries(
    files: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append exactly one row per folder and month, as soon as all eight blocks have arrived.

    Incomplete deliveries are kept in Spark's state store as one small row each, so they survive a restart.
    """
    deliveries_df = summarize_deliveries(loose_blocks(files, columns=AMOUNT_ONLY))
    complete_df = deliveries_df.filter(F.array_size("missing_blocks") == 0)
    output_df = complete_df.withColumnsRenamed(
        {"delivery": "folder", "last_arrived_at": "completed_at"}
    ).select(
        "folder",
        MONTH,
        "first_arrived_at",
        "completed_at",
        "good_records",
        "bad_records",
        "total_value",
    )

    def merge_batch(updates_df: DataFrame, release: Release) -> None:
        existing_df = warehouse.read_or_empty(COMPLETE_DELIVERIES, updates_df)
        release.append(
            COMPLETE_DELIVERIES, updates_df.join(existing_df, ["folder", MONTH], "anti")
        )

    return merge_updates(output_df, warehouse, "block_completion", merge_batch, every)
