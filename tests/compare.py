"""Helpers for order-insensitive row comparison and for running DuckDB reference queries."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from fundmix.queries import fragments
from fundmix.sources.tables import SCHEMAS


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        value if isinstance(value, float) else -math.inf for value in row
    ]


def _values_match(actual, expected, tolerance: float) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    is_negative_zero = actual == 0 and math.copysign(1, actual) < 0
    return (
        math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-13)
        and not is_negative_zero
    )


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order. Doubles use a relative ``tolerance`` and must not be negative zero."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def compute_exact_mixes(data_dir: str) -> pd.DataFrame:
    """Return portfolio weights pivoted to one row per fund and one column per asset type."""
    weights = connect_duckdb(data_dir).sql(f"FROM {fragments.weights()}").df()
    return weights.pivot(
        index="cnpj_fundo", columns="tp_ativo", values="weight"
    ).fillna(0)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(sql)
    actual = df.toArrow()
    assert actual.column_names == expected.columns
    assert duckdb.from_arrow(actual).types == expected.types
    assert_same_rows(
        zip(*(column.to_pylist() for column in actual.columns)), expected.fetchall()
    )
