"""Common interface and helpers for the targets that jobs publish tables to."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Literal, Protocol

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fundmix.functions.labels import column_names

Mode = Literal["error", "overwrite"]

_TABLE_NAME_PATTERN = re.compile(r"[^\W_][\w .-]*")


class TableExistsError(Exception):
    """Raised when publishing to existing tables without mode 'overwrite'."""


class NoSuchTableError(LookupError):
    """Raised when a requested table has not been published."""


class Target(Protocol):
    """An output destination, implemented by ``Directory``, ``Warehouse``, ``Catalog`` and ``Database``."""

    def has(self, table: str) -> bool:
        """Return whether the table has been published."""

    def read(self, table: str) -> DataFrame:
        """Read a published table."""

    def publish(self, tables: Mapping[str, DataFrame], mode: Mode = "error") -> None:
        """Write full tables. Raise if any already exist, unless ``mode`` is 'overwrite'."""

    def column_names(self, labels: Sequence[str]) -> list[str]:
        """Normalize labels into column names that are unique under the target's naming rules."""
        return column_names(labels)


def check_write_mode(target: Target, tables: Iterable[str], mode: Mode) -> None:
    """Fail before any computation or write if ``mode`` is invalid or forbids overwriting an existing table."""
    if mode not in ("error", "overwrite"):
        raise ValueError(f"The write mode must be 'error' or 'overwrite', not {mode!r}")
    if mode == "error" and (
        existing := [table for table in tables if target.has(table)]
    ):
        raise TableExistsError(
            f"{', '.join(existing)}: already published; use mode 'overwrite' to replace"
        )


def validate_table_name(table: str) -> str:
    """Validate and return a table name, rejecting hidden directory names and path traversal."""
    if not _TABLE_NAME_PATTERN.fullmatch(table):
        raise ValueError(f"{table!r} cannot name a table")
    return table


def write_concurrently(
    spark: SparkSession, write_fn: Callable, items: Iterable
) -> list:
    """Run ``write_fn`` on the items concurrently, so each Spark job can use cores the others leave idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_fn), item)
            for item in items
        ]
    return [future.result() for future in futures]
