"""Split a large CSV file into record-aligned byte ranges that can be read in parallel.

A line break ends a record only outside quotes, and a task starting mid-file cannot know whether it is inside
a quoted field. Each task therefore counts the lines in its range for both cases, and the cumulative count of
preceding quotes selects the correct one. This requires an ASCII-compatible charset, and any field containing
a quote must itself be quoted; the task that reads a range validates the quoting.
"""

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmix.sources.decoding import open_file

RANGE_BYTES = 32 * 2**20

_RANGE_STATS_SCHEMA = "struct<quotes: bigint, lines: array<struct<count: bigint, first_starts: array<bigint>>>>"

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def task_count(splits: DataFrame) -> int:
    """Return the partition count for large-file splits: several per core, to offset hash partitioning skew.

    The count must be explicit, or Spark would coalesce these few small rows into a single partition.
    """
    return 4 * splits.sparkSession.sparkContext.defaultParallelism


def record_ranges(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Expand each file with a ``file_uri`` into one row per byte range, from ``start`` to ``stop``.

    ``records_before`` is the number of records preceding the range, and ``header_bytes`` is the length of the
    file's header. A file without records produces one empty range.
    """
    num_partitions = task_count(files)
    range_stats_udf = F.udf(_compute_range_stats, _RANGE_STATS_SCHEMA, useArrow=True)
    stats_df = (
        files.withColumn(
            "offset",
            F.explode(F.sequence(F.lit(0), F.col("file_size"), F.lit(range_bytes))),
        )
        .repartition(num_partitions, "file_path", "offset")
        .withColumn("census", range_stats_udf("file_uri", "offset", F.lit(range_bytes)))
    )
    file_window = Window.partitionBy("file_path")
    offset_window = file_window.orderBy("offset")
    preceding_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    in_quotes = (F.zeroifnull(F.sum("census.quotes").over(preceding_window)) % 2).cast(
        "int"
    )
    # The first line of the file is the header, so records in that range start at the second line.
    first_record_offset = F.get(
        "lines.first_starts", (F.col("lines_before") == 0).cast("int")
    )
    ranges_df = (
        stats_df.withColumn("lines", F.col("census.lines")[in_quotes])
        .withColumn(
            "lines_before", F.zeroifnull(F.sum("lines.count").over(preceding_window))
        )
        .withColumn("start", first_record_offset)
        .withColumn("header_bytes", F.min("start").over(file_window))
        .filter("start IS NOT NULL OR (header_bytes IS NULL AND offset = 0)")
    )
    return ranges_df.select(
        *files.columns,
        F.coalesce("header_bytes", "file_size").alias("header_bytes"),
        F.coalesce("start", "file_size").alias("start"),
        F.coalesce(F.lead("start").over(offset_window), "file_size").alias("stop"),
        F.greatest(F.col("lines_before") - 1, F.lit(0)).alias("records_before"),
    ).repartition(num_partitions, "file_path", "start")


def _compute_range_stats(uri: str, offset: int, size: int) -> dict:
    """Count a range's quotes and non-empty line starts, for both initial states: outside and inside quotes."""
    with open_file({"file_uri": uri}) as stream:
        stream.seek(max(offset - 1, 0))
        prev_byte = stream.read(1) if offset else b"\n"
        content = stream.read(size)
    starts_by_parity = _line_starts(content, prev_byte)
    line_stats = [
        {"count": len(starts), "first_starts": (starts[:2] + offset).tolist()}
        for starts in starts_by_parity
    ]
    return {"quotes": content.count(b'"'), "lines": line_stats}


def _line_starts(content: bytes, prev_byte: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets of non-empty lines in ``content``, grouped by even and odd preceding quote count."""
    byte_values = np.frombuffer(prev_byte + content, np.uint8)
    after_newline = np.flatnonzero(byte_values[:-1] == ord("\n"))
    starts = after_newline[~np.isin(byte_values[after_newline + 1], list(b"\r\n"))]
    is_odd = (
        np.searchsorted(np.flatnonzero(byte_values[1:] == ord('"')), starts) % 2 == 1
    )
    return starts[~is_odd], starts[is_odd]
