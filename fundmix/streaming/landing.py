"""Streaming ingestion of redelivered rows: deduplicate positions and track the latest version of amendments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundmix.columns import FUND, MONTH, RECEIVED_AT, VALUE
from fundmix.functions.amounts import MONEY_TYPE
from fundmix.operators.positions import drop_null_keys
from fundmix.operators.sizing import estimate_task_count
from fundmix.operators.skew import prepare_for_skew_join
from fundmix.operators.versions import winning_amendments
from fundmix.operators.vocabulary import distinct_months
from fundmix.storage.warehouse import Release, Warehouse
from fundmix.streaming.runner import (
    SHARD,
    merge_batches,
    get_shard_column,
    union_with_stored_rows,
)

DISTINCT_POSITIONS = "distinct_positions"
POSITION_DIGESTS = "position_digests"
CURRENT_AMENDMENTS = "current_amendments"
SEEN_FILINGS = "seen_filings"


def land_distinct_positions(
    positions: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append positions, deduplicating across all batches no matter how late a duplicate arrives.

    A single range shuffle on month and fund both co-locates a batch's duplicates and clusters its output files in an
    order that compresses well. Previously ingested rows are identified by SHA-256 digests stored in a narrow table,
    which each batch prunes to its own shards and months; stored positions are never rescanned. The stored digests are
    semi-joined against the batch, not the other way around, so a small batch avoids shuffling them.
    """

    def merge(batch_df: DataFrame, release: Release) -> None:
        def with_digest(df: DataFrame) -> DataFrame:
            df = df.withColumn(
                "digest", F.unhex(F.sha2(F.to_json(F.struct(*batch_df.columns)), 256))
            )
            return df.withColumn(
                SHARD, get_shard_column(release, POSITION_DIGESTS, "digest")
            )

        if warehouse.has(POSITION_DIGESTS):
            incoming_df = release.staged(with_digest(batch_df))
            pruning_filter = F.col(SHARD).isin(
                distinct_months(incoming_df, SHARD)
            ) & F.col(MONTH).isin(distinct_months(incoming_df))
            duplicate_digests_df = (
                warehouse.read(POSITION_DIGESTS)
                .filter(pruning_filter)
                .join(incoming_df, "digest", "semi")
            )
            new_df = incoming_df.join(
                prepare_for_skew_join(duplicate_digests_df), "digest", "anti"
            ).select(batch_df.columns)
            num_partitions = estimate_task_count(incoming_df)
        else:
            new_df = batch_df
            num_partitions = estimate_task_count(batch_df, by_size=True)
        sort_columns = [MONTH, FUND, *batch_df.drop(MONTH, FUND).columns]
        deduplicated_df = (
            new_df.repartitionByRange(num_partitions, *sort_columns)
            .distinct()
            .sortWithinPartitions(*sort_columns)
        )
        appended_df = release.appended(
            DISTINCT_POSITIONS, deduplicated_df, MONTH, rebalance=False
        )
        release.append(
            POSITION_DIGESTS,
            with_digest(appended_df).select("digest", MONTH, SHARD),
            SHARD,
        )

    return merge_batches(
        positions.drop(RECEIVED_AT), warehouse, "distinct_positions", merge, every
    )


def track_amendments(
    filings: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest version of each amended portfolio, with its holdings and ``versions`` count.

    The stored version is ranked together with incoming ones, so an older filing never overwrites it.
    """
    keys = [FUND, MONTH]
    holding_count = F.array_size("holdings")
    total_value = F.aggregate(
        f"holdings.{VALUE}",
        F.lit(0).cast(MONEY_TYPE),
        lambda acc, x: acc + F.zeroifnull(x),
    )
    summary_columns = {
        "holding_rows": holding_count.cast("bigint"),
        "total_value": total_value,
        "withdrawn": holding_count == 0,
    }

    def merge(batch_df: DataFrame, release: Release) -> None:
        filing_ids_df = union_with_stored_rows(
            batch_df.select(*keys, "filing_id").distinct(),
            release,
            SEEN_FILINGS,
            keys,
            MONTH,
        ).distinct()
        version_counts_df = filing_ids_df.groupBy(*keys).agg(
            F.count("*").alias("versions")
        )
        latest_df = winning_amendments(
            union_with_stored_rows(
                winning_amendments(batch_df), release, CURRENT_AMENDMENTS, keys, MONTH
            )
        )
        release.upsert(SEEN_FILINGS, filing_ids_df, keys, MONTH)
        release.upsert(
            CURRENT_AMENDMENTS,
            version_counts_df.join(latest_df, keys).withColumns(summary_columns),
            keys,
            MONTH,
        )

    return merge_batches(drop_null_keys(filings), warehouse, "amendments", merge, every)
