"""Load a folder of delivered files as a table with ``file_path``, ``arrived_at`` and ``file_bytes``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fundmix.storage.filesystem import Folder

# Files above this size are not loaded inline. Tasks stream them from their ``file_uri`` instead.
INLINE_BYTES = 64 * 2**20

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_folder(
    spark: SparkSession,
    folder: str,
    glob_pattern: str = "*",
    inline_bytes: int = INLINE_BYTES,
) -> DataFrame:
    """Recursively read files whose name matches ``glob_pattern``, with paths relative to ``folder``."""
    listing = spark.read.load(
        str(folder),
        "binaryFile",
        _LISTING_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter=glob_pattern,
    )
    # Splitting large files across tasks adds several stages, so skip it when the folder has none.
    if listing.agg(F.max("length") > inline_bytes).first()[0]:
        return _as_file_table(listing, folder, inline_bytes)
    return listing.select(
        *_file_metadata_columns(listing, folder), F.col("content").alias("file_bytes")
    )


def stream_folder(
    spark: SparkSession,
    folder: str,
    glob_pattern: str = "*",
    max_files_per_trigger: int | None = None,
    inline_bytes: int = INLINE_BYTES,
) -> DataFrame:
    """Streaming version of :func:`read_folder`. Files must be moved into the folder atomically."""
    reader = stream_reader(spark, max_files_per_trigger).options(
        recursiveFileLookup=True, pathGlobFilter=glob_pattern
    )
    return _as_file_table(
        reader.load(str(folder), "binaryFile", _LISTING_SCHEMA), folder, inline_bytes
    )


def stream_reader(
    spark: SparkSession, max_files_per_trigger: int | None
) -> DataStreamReader:
    """Create a file stream reader that limits micro-batches to 1 GiB per core by default.

    Spark normally ignores files more than a week older than the latest one. A delivery can arrive months late
    with its original timestamp, so ``maxFileAge`` is effectively disabled.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option(
        "maxBytesPerTrigger", spark.sparkContext.defaultParallelism * 2**30
    )


def resolve_files(
    spark: SparkSession, source: DataFrame | str, glob_pattern: str = "*"
) -> DataFrame:
    """Return a file table unchanged, or read the files matching ``glob_pattern`` from a folder path."""
    return (
        source
        if isinstance(source, DataFrame)
        else read_folder(spark, source, glob_pattern)
    )


def _file_metadata_columns(listing: DataFrame, folder: str) -> list[Column]:
    root_uri = Folder(listing.sparkSession, folder).uri
    return [
        F.substr("path", F.lit(len(root_uri) + 2)).alias("file_path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        F.col("length").alias("file_size"),
    ]


def _as_file_table(listing: DataFrame, folder: str, inline_bytes: int) -> DataFrame:
    metadata_cols = _file_metadata_columns(listing, folder)
    small_files = listing.filter(F.col("length") <= inline_bytes).select(
        *metadata_cols, F.col("content").alias("file_bytes")
    )
    large_files = listing.filter(F.col("length") > inline_bytes).select(
        *metadata_cols, F.col("path").alias("file_uri")
    )
    return small_files.unionByName(large_files, allowMissingColumns=True)
