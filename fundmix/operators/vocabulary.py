"""Small lists of distinct values used to build plans: a table's months and its pivot labels.

These are collected to the driver, so each has a size bound that does not grow with the data.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fundmix.columns import MONTH


def distinct_months(df: DataFrame, column: str = MONTH) -> list[int]:
    """Return the sorted distinct months (or years, or shards). Their cardinality does not grow with the row count."""
    return sorted(row[column] for row in df.select(column).distinct().collect())


def collect_columns(df: DataFrame) -> list[Row]:
    """Collect a DataFrame that has one row per output column or vector element.

    Raises ``ValueError`` if the row count exceeds ``spark.sql.pivotMaxValues``, Spark's limit on pivot width.
    """
    max_columns = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = df.limit(max_columns + 1).collect()
    if len(rows) > max_columns:
        raise ValueError(
            f"The data would give more than {max_columns} columns; see spark.sql.pivotMaxValues"
        )
    return rows


def distinct_labels(df: DataFrame, column: str) -> list[str]:
    """Return the distinct non-null pivot labels in code-point order."""
    labels = df.select(column).filter(F.col(column).isNotNull()).distinct()
    return sorted(row[column] for row in collect_columns(labels))
