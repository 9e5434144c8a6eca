"""The allocation in wide form: one row per fund and one share column per asset type."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmix.columns import ASSET, FUND, FUND_ID, FUND_TOTAL, MONTH, SHARE, TYPE, VALUE
from fundmix.functions.amounts import safe_divide, total
from fundmix.functions.labels import (
    MAX_IDENTIFIER_LENGTH,
    RESERVED_NAMES,
    column_names,
    quoted,
)
from fundmix.operators.positions import drop_null_keys
from fundmix.operators.vocabulary import distinct_labels


def matrix_labels(allocation: DataFrame) -> list[str]:
    """Return the asset types with a non-null share in at least one fund, in column order."""
    return distinct_labels(drop_null_keys(allocation, [SHARE]), ASSET)


def pivot_shares(
    allocation: DataFrame,
    keys: Sequence[str],
    labels: Sequence[str],
    names: Sequence[str],
) -> DataFrame:
    """Pivot to one row per key and one column per label, named by ``names``. Missing shares become zero."""
    if not labels:
        return allocation.select(*keys).distinct()
    wide = (
        allocation.groupBy(*keys)
        .pivot(ASSET, list(labels))
        .agg(F.first(SHARE))
        .toDF(*keys, *names)
    )
    return wide.selectExpr(
        *keys, *(f"coalesce({name}, 0D) AS {name}" for name in map(quoted, names))
    )


def allocation_matrix(
    allocation: DataFrame,
    labels: Sequence[str] | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot the long allocation. By default, every asset type present gets a column with a standardized name.

    Null shares are dropped first, so funds and types with only null shares are omitted.
    """
    labels = matrix_labels(allocation) if labels is None else labels
    names = column_names(labels) if names is None else names
    return pivot_shares(drop_null_keys(allocation, [SHARE]), [FUND_ID], labels, names)


def matrix_cells(
    matrix: DataFrame, keys: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Unpivot a wide table whose columns other than ``keys`` are the shares of ``labels``, in order.

    Each cell becomes a row with its 1-based ``column_no``, ``column_name``, raw label and ``share``.
    """
    names = [name for name in matrix.columns if name not in keys]
    shares = F.expr(f"array({', '.join(map(quoted, names))})").cast("array<double>")
    index = F.col("at")
    return matrix.select(*keys, F.posexplode(shares).alias("at", "share")).select(
        *keys,
        (index + 1).alias("column_no"),
        F.lit(names).cast("array<string>")[index].alias("column_name"),
        F.lit(list(labels)).cast("array<string>")[index].alias(ASSET),
        "share",
    )


def listed_types_matrix(positions: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Build a monthly matrix whose schema does not depend on the data.

    It has one column per label plus ``other_types`` and ``untyped``, so every row sums to one.
    Fund-months with a zero total are excluded.
    """
    asset_type = F.col(TYPE)
    names = column_names(labels, [*RESERVED_NAMES, MONTH, "other_types", "untyped"])
    masks = {name: asset_type == label for name, label in zip(names, labels)}
    masks |= {
        "other_types": asset_type.isNotNull() & ~asset_type.isin(*labels),
        "untyped": asset_type.isNull(),
    }
    shares = [
        safe_divide(total(F.when(mask, F.col(VALUE))), total(VALUE)).alias(name)
        for name, mask in masks.items()
    ]
    return (
        drop_null_keys(positions)
        .groupBy(F.col(FUND).alias(FUND_ID), MONTH)
        .agg(F.struct(*shares).alias("shares"), total(VALUE).alias(FUND_TOTAL))
        .filter(F.col(FUND_TOTAL) != 0)
        .select(FUND_ID, MONTH, "shares.*")
    )


def standardize_columns(positions: DataFrame) -> DataFrame:
    """Map each asset type to its matrix column number, column name and a database-safe ``short_name``."""
    labels = distinct_labels(positions, TYPE)
    mapping = {
        TYPE: pa.array(labels, pa.string()),
        "column_no": pa.array(range(1, len(labels) + 1), pa.int32()),
        "column_name": pa.array(column_names(labels), pa.string()),
        "short_name": pa.array(
            column_names(labels, limit=MAX_IDENTIFIER_LENGTH), pa.string()
        ),
    }
    return positions.sparkSession.createDataFrame(pa.table(mapping))
