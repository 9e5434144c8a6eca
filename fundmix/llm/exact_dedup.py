"""Exact deduplication against a persistent index of digests.

The index is a Parquet table bucketed and sorted by digest. Each batch is reduced to one narrow row per distinct text,
filtered with a sort-merge anti join against the index, and appended. Neither the index nor any text is shuffled.
"""

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmix.llm.batches import sanitize_text
from fundmix.llm.keepers import row_key
from fundmix.llm.words import WHITE_SPACE
from fundmix.operators.skew import join_summary
from fundmix.storage.filesystem import Folder
from fundmix.storage.scratch import Saved, self_cleaning

_BUCKET_COUNT_FILE = "bucket_count"


def text_digest(text: Column) -> Column:
    """Return the binary SHA-256 digest of a text with its ASCII whitespace removed."""
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE.decode(), text
    )
    return F.unhex(F.sha2(normalized, 256))


class DigestIndex:
    """An index with one row per distinct text: its ``digest`` and the retained document's ``keep_id`` and ``batch``.

    All state is stored under ``location``, so any later session can reopen the index. ``buckets`` applies only on
    creation and defaults to the session's shuffle partitions; aim for a few million texts per bucket. Concurrent
    writers are not supported. Exiting the ``with`` block drops the table from the catalog but keeps its files.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self._spark = spark
        folder = Folder(spark, location)
        if _BUCKET_COUNT_FILE not in folder.children():
            folder.create_text(
                _BUCKET_COUNT_FILE,
                str(buckets or spark.conf.get("spark.sql.shuffle.partitions")),
            )
        self.buckets = int(folder.read_text(_BUCKET_COUNT_FILE))
        if "digests" not in folder.children():
            folder.create_text("digests/_created", "")
        # Register a table because Spark reads bucketing metadata only from the catalog.
        self._table = (
            f"digest_index_{hashlib.sha256(folder.uri.encode()).hexdigest()[:24]}"
        )
        spark.sql(
            f"""
            CREATE EXTERNAL TABLE IF NOT EXISTS {self._table} (digest binary, keep_id bigint, batch string)
            USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION {{location}}
            """,
            location=(folder / "digests").uri,
        )

    def __enter__(self) -> "DigestIndex":
        return self

    def __exit__(self, *exc_info) -> None:
        self._spark.sql(f"DROP TABLE IF EXISTS {self._table}")

    def entries(self) -> DataFrame:
        """Refresh the index table and return its current contents."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index, partitioned to match the index's buckets."""
        return df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest", "anti"
        )

    @self_cleaning
    def add(self, documents: DataFrame, batch_id: str) -> DataFrame:
        """Deduplicate a batch internally and against all earlier batches, and append its new digests to the index.

        Texts of any length are compared in full, ignoring ASCII whitespace, so null, empty and blank texts form one
        group. A document from an earlier batch always takes precedence. Within a batch, the text with the most code
        points is kept, with ties broken by ascending ``doc_id``, nulls last. Among identical rows, exactly one is kept.

        Returns one row per input row with ``doc_id``, ``keep_id``, ``group_size`` (matching texts in this batch),
        ``kept``, ``digest`` and ``row_key``, the join key for :func:`apply_dedup_decisions`. Other input columns are
        ignored regardless of name, and empty input produces no rows. Rerunning a batch with the same ``batch_id`` is
        idempotent: it appends only missing digests and returns the same result, so an interrupted job can be retried.
        """
        text = sanitize_text("text")
        rank = F.struct(
            (-F.length(text)).alias("shortness"),
            F.isnull("doc_id").alias("lacks_id"),
            F.col("doc_id").alias("doc_id"),
            F.monotonically_increasing_id().alias("row"),
        )
        projected_df = documents.select(
            text_digest(text).alias("digest"),
            rank.alias("rank"),
            row_key().alias("row_key"),
        )
        digests_df = Saved(projected_df).rows
        groups_df = Saved(
            digests_df.groupBy("digest").agg(
                F.min("rank").alias("best"), F.count("*").alias("group_size")
            )
        ).rows

        candidates_df = groups_df.select(
            "digest",
            F.col("best.doc_id").alias("keep_id"),
            F.lit(batch_id).alias("batch"),
        )
        self.unseen(candidates_df).write.insertInto(self._table)

        indexed_df = groups_df.repartition(self.buckets, "digest").join(
            self.entries().hint("merge"), "digest"
        )
        is_kept = (F.col("rank") == F.col("best")) & (F.col("batch") == batch_id)
        is_kept &= F.col("rank.doc_id").eqNullSafe(F.col("keep_id"))
        joined_df = join_summary(digests_df, indexed_df, ["digest"], "group_size")
        return joined_df.select(
            "rank.doc_id",
            "keep_id",
            "group_size",
            is_kept.alias("kept"),
            "digest",
            "row_key",
        )
