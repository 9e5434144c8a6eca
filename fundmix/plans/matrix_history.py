"""Wide history table of monthly matrices. Each new asset type adds a column; existing columns are never renamed."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmix.columns import FUND_ID, FUND_TOTAL, MONTH, SHARE, TYPE
from fundmix.functions.amounts import safe_divide
from fundmix.functions.labels import RESERVED_NAMES, column_names
from fundmix.operators.allocation import TYPE_VALUE, monthly_type_values
from fundmix.operators.matrix import matrix_cells, pivot_shares
from fundmix.operators.positions import drop_null_keys, rename_outputs
from fundmix.operators.vocabulary import collect_columns
from fundmix.storage.scratch import cached
from fundmix.storage.warehouse import Warehouse

HISTORY = "matrix_history"
COLUMNS = "matrix_history_columns"

_KEYS = [FUND_ID, MONTH]
_COLUMNS_SCHEMA = pa.schema(
    {
        TYPE: pa.string(),
        "column_no": pa.int32(),
        "column_name": pa.string(),
        "first_month": pa.int32(),
    }
)


def append_months(positions: DataFrame, warehouse: Warehouse) -> None:
    """Write one wide row per fund-month from complete months of positions, overwriting months already stored.

    Fund-months with a zero total are excluded. Adding columns does not rewrite earlier partitions.
    """
    with cached(
        monthly_type_values(positions).filter(F.col(FUND_TOTAL) != 0)
    ) as type_values:
        columns = _with_new_columns(_stored_columns(warehouse), type_values)
        shares = rename_outputs(
            type_values.withColumn(SHARE, safe_divide(TYPE_VALUE, FUND_TOTAL))
        )
        labels = [column[TYPE] for column in columns]
        names = [column["column_name"] for column in columns]
        mapping = warehouse.spark.createDataFrame(
            pa.Table.from_pylist(columns, _COLUMNS_SCHEMA)
        )
        with warehouse.release() as release:
            release.replace_partitions(
                HISTORY, pivot_shares(shares, _KEYS, labels, names), MONTH
            )
            release.replace(COLUMNS, mapping)


def read_history(warehouse: Warehouse) -> DataFrame:
    """Read the wide history table, zero-filling columns that were added after a month was written."""
    return warehouse.read(HISTORY).fillna(0.0)


def holders_per_column(warehouse: Warehouse) -> DataFrame:
    """Count the ``holders`` (funds with a nonzero share) for each stored month and history column."""
    labels = [column[TYPE] for column in _stored_columns(warehouse)]
    cells = matrix_cells(read_history(warehouse), _KEYS, labels)
    holders = cells.groupBy(MONTH, "column_no").agg(
        F.count_if(F.col("share") != 0).alias("holders")
    )
    return holders.join(warehouse.read(COLUMNS), "column_no").select(
        MONTH, *_COLUMNS_SCHEMA.names, "holders"
    )


def _stored_columns(warehouse: Warehouse) -> list[dict]:
    rows = collect_columns(warehouse.read(COLUMNS)) if warehouse.has(COLUMNS) else []
    return [row.asDict() for row in sorted(rows, key=lambda row: row.column_no)]


def _with_new_columns(columns: list[dict], type_values: DataFrame) -> list[dict]:
    """Return the column mapping with new asset types appended, ordered by first month and then by label."""
    known_types = {column[TYPE] for column in columns}
    first_months = collect_columns(
        drop_null_keys(type_values, [TYPE]).groupBy(TYPE).agg(F.min(MONTH))
    )
    new_types = sorted(
        (month, label) for label, month in first_months if label not in known_types
    )
    used_names = [
        *RESERVED_NAMES,
        MONTH,
        *(column["column_name"] for column in columns),
    ]
    names = column_names([label for _, label in new_types], used_names)
    return columns + [
        {TYPE: label, "column_no": column_no, "column_name": name, "first_month": month}
        for column_no, ((month, label), name) in enumerate(
            zip(new_types, names), len(columns) + 1
        )
    ]
