"""Primary and foreign key checks. Spark tables cannot declare key constraints, so these queries find violations."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmix.columns import FUND_ID, NAME
from fundmix.storage.refusals import RefusalError

PRIMARY_KEY = "primary key"


class KeyViolationError(RefusalError):
    """Raised when tables about to be published violate their primary or foreign key constraints."""


def check_primary_key(directory: DataFrame) -> DataFrame:
    """Return null or duplicate fund ids, with their row count and minimum and maximum name."""
    return (
        directory.groupBy(FUND_ID)
        .agg(
            F.count("*").alias("directory_rows"),
            F.min(NAME).alias("first_name"),
            F.max(NAME).alias("last_name"),
        )
        .filter((F.col("directory_rows") > 1) | F.col(FUND_ID).isNull())
    )


def check_foreign_keys(
    directory: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count ``orphan_rows`` per ``table_name`` and fund id missing from the directory. Null ids are ignored."""
    fund_ids = (
        df.select(F.lit(table_name).alias("table_name"), FUND_ID)
        for table_name, df in tables.items()
    )
    counts = (
        df.groupBy("table_name", FUND_ID).agg(F.count("*").alias("orphan_rows"))
        for df in fund_ids
    )
    referenced_ids = reduce(DataFrame.unionByName, counts).filter(
        F.col(FUND_ID).isNotNull()
    )
    return referenced_ids.join(directory, FUND_ID, "anti").select(
        "table_name", FUND_ID, "orphan_rows"
    )


def validate_keys(directory: DataFrame, tables: Mapping[str, DataFrame]) -> None:
    """Raise :class:`KeyViolationError` on any key violation. Its report lists each ``key`` and offending fund."""
    pk_violations = check_primary_key(directory).select(
        F.lit(PRIMARY_KEY).alias("key"), FUND_ID
    )
    fk_violations = check_foreign_keys(directory, tables).select(
        F.concat(F.lit("foreign key of "), "table_name"), FUND_ID
    )
    message = F.format_string("fund '%s' breaks the %s", FUND_ID, "key")
    KeyViolationError.raise_for(
        pk_violations.union(fk_violations),
        "The tables break their keys",
        ["key", FUND_ID],
        message,
    )
