"""Readers for the corpus tables, each stored as a Parquet file or directory ``NAME.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fundmix.storage.filesystem import Folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

# Typical size of a Parquet row group, the smallest unit that a scan can assign to a task.
_ROW_GROUP_BYTES = 128 * 2**20

# Minimum input size that justifies the overhead of a separate task.
_TASK_BYTES = 2**19


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. It has the columns in ``SCHEMAS`` and may have additional ones."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table for text processing, repartitioning it if it is a single small file that the scan cannot split."""
    df = read_table(spark, data_dir, name)
    size_bytes = Folder(spark, data_dir).size(f"{name}.parquet")
    if 2 * _TASK_BYTES <= size_bytes <= _ROW_GROUP_BYTES and len(df.inputFiles()) == 1:
        return df.repartition(
            min(size_bytes // _TASK_BYTES, spark.sparkContext.defaultParallelism)
        )
    return df
