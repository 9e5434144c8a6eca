"""Bounded sampling and top-k selection for tables of any size.

On its own, ``orderBy().limit(n)`` collects ``n`` rows from every partition in one place, so its cost grows with the
input. These functions first apply a threshold filter that leaves few more rows than requested.
"""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample at most ``size`` rows with distinct keys. Keys are selected by hash, independently of partitioning."""
    key_hash = F.shiftrightunsigned(F.xxhash64(key), 1)
    fraction = (4 * size + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash < fraction * 2.0**63)
        .dropDuplicates([key])
        .orderBy(key_hash)
        .limit(size)
    )


def most_frequent(counts: DataFrame, key: str, size: int) -> DataFrame:
    """Return the top ``size`` rows by ``count``, breaking ties by ascending key. ``counts`` is scanned twice."""
    log_bin = F.floor(8 * F.log2("count"))
    histogram = sorted(counts.groupBy(log_bin).count().collect(), reverse=True)
    cumulative_rows = accumulate(n_rows for _, n_rows in histogram)
    min_bin = next(
        (
            bin_id
            for (bin_id, _), n_rows in zip(histogram, cumulative_rows)
            if n_rows >= size
        ),
        0,
    )
    return counts.filter(log_bin >= min_bin).orderBy(F.desc("count"), key).limit(size)
