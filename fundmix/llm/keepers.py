"""Apply deduplication decisions, which are computed on a narrow projection, to the full documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmix.llm.batches import sanitize_text, temp_column_name
from fundmix.storage.scratch import Saved

# A row key is at most 37 bytes, so this limits the broadcast to tens of megabytes.
MAX_BROADCAST_KEYS = 500_000


def row_key() -> Column:
    """Build a join key from the text hash and ``doc_id``, since ids alone may be null or duplicated."""
    return F.concat_ws(":", F.hex(F.xxhash64(sanitize_text("text"))), "doc_id")


def apply_dedup_decisions(
    documents: DataFrame, decisions: DataFrame, broadcast_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions``, with all their columns.

    ``decisions`` must have a ``row_key`` for every document. Rows with the same id and text are reduced to one.

    Keys with rows to drop are counted first. If there are at most ``broadcast_keys``, they are broadcast and only
    rows with duplicate keys are shuffled. Otherwise all texts are shuffled once by row key, which includes
    ``doc_id``, so a large group of identical texts does not cause skew.
    """
    key_col = temp_column_name()
    key_stats = decisions.groupBy(F.col("row_key").alias(key_col)).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys = Saved(
        key_stats.filter("rows > 1 OR NOT kept"), repeated=F.count_if("kept")
    )
    duplicate_keys = affected_keys.rows.filter("kept")
    dropped_keys = affected_keys.rows.filter("NOT kept")
    keyed_df = documents.withColumn(key_col, row_key())
    if affected_keys.count > broadcast_keys:
        return (
            keyed_df.dropDuplicates([key_col])
            .join(dropped_keys, key_col, "anti")
            .drop(key_col)
        )
    deduped_df = keyed_df.join(F.broadcast(affected_keys.rows), key_col, "anti")
    if affected_keys.metrics["repeated"]:
        deduped_df = deduped_df.union(
            keyed_df.join(F.broadcast(duplicate_keys), key_col, "semi").dropDuplicates(
                [key_col]
            )
        )
    return deduped_df.drop(key_col)
