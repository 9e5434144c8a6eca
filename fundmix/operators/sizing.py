"""Shuffle partition sizing that keeps task size constant as tables grow.

Adaptive execution sizes tasks by compressed bytes and never exceeds the session's shuffle partition count. A step
that sorts or hashes its rows repeatedly needs many times that much memory, so it sets its own partition count.
"""

import math

from pyspark.sql import DataFrame

TASK_ROWS = 400_000

# Spark reports a size in the exabytes for sources of unknown size.
_LARGEST_KNOWN_BYTES = 2**50


def estimate_task_count(df: DataFrame, weight: int = 1, by_size: bool = False) -> int:
    """Return the task count, a multiple of the core count, that averages at most ``TASK_ROWS`` rows per task.

    The row count is multiplied by ``weight``. Rows are counted eagerly, which is cheap for a stored or cached table.
    Counting a micro-batch reads all of its columns, so ``by_size`` estimates the count from file sizes instead.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    row_count = _estimate_row_count(df) if by_size else df.count()
    return cores * max(1, math.ceil(row_count * weight / (TASK_ROWS * cores)))


def _estimate_row_count(df: DataFrame) -> int:
    """Estimate the row count from file sizes, assuming one byte per value, which errs towards smaller tasks.

    Falls back to ``count()`` if the source size is unknown.
    """
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        size_bytes // len(df.columns)
        if size_bytes < _LARGEST_KNOWN_BYTES
        else df.count()
    )
