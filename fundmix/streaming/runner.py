"""Apply streaming micro-batches to a warehouse with exactly-once semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundmix.operators.skew import prepare_for_skew_join
from fundmix.operators.vocabulary import distinct_months
from fundmix.storage.scratch import Saved
from fundmix.storage.warehouse import Release, Warehouse

MergeFunction = Callable[[DataFrame, Release], None]

# Partition column for tables that are hash-partitioned by key.
SHARD = "shard"

_MIN_BUCKETS = 16


def merge_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    query_name: str,
    merge_fn: MergeFunction,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that applies ``merge_fn`` to a stateless stream, committing one release per micro-batch.

    The query processes the available data and stops, unless ``trigger_interval`` (e.g. '5 minutes') is set.
    The batch ID is committed with the tables, so a batch that Spark replays after a restart is
    detected and skipped. The checkpoint is stored in the warehouse under ``query_name``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _apply_batch_idempotently(batch_df, batch_id, warehouse, query_name, merge_fn)

    return _start_query(
        stream_df, "append", process_batch, warehouse, query_name, trigger_interval
    )


def merge_updates(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    query_name: str,
    merge_fn: MergeFunction,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`merge_batches`, but for a streaming aggregation: ``merge_fn`` receives the updated groups."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Reading the batch updates Spark's state store, so materialize it once and in full, even on a replay.
        updates = Saved(batch_df, reader=warehouse.spark)
        _apply_batch_idempotently(
            updates.rows, batch_id, warehouse, query_name, merge_fn
        )
        updates.discard()

    return _start_query(
        aggregated_df, "update", process_batch, warehouse, query_name, trigger_interval
    )


def _start_query(
    stream_df: DataFrame,
    output_mode: str,
    process_batch: Callable,
    warehouse: Warehouse,
    query_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(
        checkpointLocation=f"{warehouse.folder.uri}/_checkpoints/{query_name}"
    )


def _apply_batch_idempotently(
    batch_df: DataFrame,
    batch_id: int,
    warehouse: Warehouse,
    query_name: str,
    merge_fn: MergeFunction,
) -> None:
    last_batch_id = warehouse.progress.get(query_name, -1)
    if batch_id == last_batch_id:
        return
    if batch_id != last_batch_id + 1:
        raise RuntimeError(
            f"The checkpoint of {query_name} is at batch {batch_id}, but its tables are at batch {last_batch_id}"
        )
    with warehouse.release() as release:
        merge_fn(batch_df, release)
        release.progress[query_name] = batch_id


def get_shard_column(
    release: Release, table: str, key: str, period: str | None = None
) -> Column:
    """Return the shard expression for a table partitioned by period and by a hash of ``key``.

    Sharding lets a batch read and rewrite only the shards containing its keys. The bucket count per period is derived
    from the session's shuffle partitions on the first write; it is committed with the table and never changes.
    """
    warehouse = release.warehouse
    progress_key = f"{table} buckets"
    default_buckets = max(
        int(warehouse.spark.conf.get("spark.sql.shuffle.partitions")), _MIN_BUCKETS
    )
    num_buckets = release.progress[progress_key] = warehouse.progress.get(
        progress_key, default_buckets
    )
    return (F.col(period).cast("long") * num_buckets if period else 0) + F.pmod(
        F.xxhash64(key), num_buckets
    )


def union_with_stored_rows(
    new_df: DataFrame,
    release: Release,
    table: str,
    keys: Sequence[str],
    partition_by: str | None = None,
) -> DataFrame:
    """Union the new rows with the stored rows that have matching keys.

    If the table is partitioned by period or shard, only the affected partitions are read.
    """
    if not release.warehouse.has(table):
        return new_df
    stored_df = release.warehouse.read(table).select(*new_df.columns)
    new_df = release.shared(new_df)
    if partition_by:
        stored_df = stored_df.filter(
            F.col(partition_by).isin(distinct_months(new_df, partition_by))
        )
    return stored_df.join(
        prepare_for_skew_join(new_df.select(*keys).distinct()), list(keys), "semi"
    ).unionByName(new_df)
