"""Long and wide reports: the fund directory joined with an allocation table, sorted by fund."""

from pyspark.sql import DataFrame

from fundmix.columns import ASSET, FUND_ID, NAME
from fundmix.functions.labels import make_unique_names
from fundmix.operators.ordering import number_rows


def _report_sort_keys(df: DataFrame) -> list[str]:
    """Return the sort keys: fund, name and, for long-form tables, asset type."""
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}
    return [name for name in (FUND_ID, NAME, ASSET) if name in string_cols]


def order_by_fund(df: DataFrame) -> DataFrame:
    """Sort any published table by fund, with name and type breaking ties."""
    return df.orderBy(*_report_sort_keys(df))


def report_long(directory: DataFrame, allocation: DataFrame) -> DataFrame:
    """Return numbered rows of fund, name, type and share. A fund's shares are repeated for each of its names."""
    return number_rows(directory.join(allocation, FUND_ID), [FUND_ID, NAME, ASSET])


def report_wide(directory: DataFrame, matrix: DataFrame) -> DataFrame:
    """Return numbered rows of fund, name and one share column per type."""
    [row_no] = make_unique_names(["row_no"], reserved=matrix.columns)
    return number_rows(directory.join(matrix, FUND_ID), [FUND_ID, NAME], row_no)
