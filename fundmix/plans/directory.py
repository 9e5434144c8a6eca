"""Stored fund directories whose keys stay unique across renames: current names (SCD type 1) and history (type 2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmix.columns import FUND, FUND_ID, MONTH, NAME, RECEIVED_AT
from fundmix.functions.months import epoch_micros
from fundmix.operators.positions import drop_null_keys, fill_fund_name
from fundmix.storage.warehouse import Warehouse

CURRENT_NAMES = "fund_current_names"
NAME_HISTORY = "fund_name_history"


def merge_names(positions: DataFrame, warehouse: Warehouse) -> None:
    """Upsert fund names from ``positions`` into the stored directory, which has exactly one row per fund.

    Names are ranked by latest month, then latest received time, then ascending name. Stored and new rows
    go through the same aggregation, so merging is idempotent and independent of order and batching.
    """
    has_name = F.col(NAME).isNotNull()
    updates = drop_null_keys(positions).select(
        F.col(FUND).alias(FUND_ID),
        NAME,
        F.when(has_name, F.col(MONTH)).alias("name_month"),
        F.col(RECEIVED_AT).alias("name_received_at"),
        F.col(MONTH).alias("first_month"),
        F.col(MONTH).alias("last_month"),
    )
    month_bounds = [
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
    ]
    # Pre-aggregate to reduce the row count before the more expensive aggregation that compares names.
    per_name = (
        updates.unionByName(warehouse.read_or_empty(CURRENT_NAMES, updates))
        .groupBy(FUND_ID, NAME, "name_month")
        .agg(F.max("name_received_at").alias("name_received_at"), *month_bounds)
    )
    precedence = F.struct(
        -F.col("name_month"), -epoch_micros(F.col("name_received_at")), NAME
    )
    latest_name = F.min_by(
        F.struct(NAME, "name_month", "name_received_at"), F.when(has_name, precedence)
    )
    merged = per_name.groupBy(FUND_ID).agg(latest_name.alias("chosen"), *month_bounds)
    with warehouse.release() as release:
        release.replace(
            CURRENT_NAMES,
            merged.select(FUND_ID, "chosen.*", "first_month", "last_month"),
        )


def current_directory(warehouse: Warehouse) -> DataFrame:
    """Read the directory maintained by :func:`merge_names`, filling null fund names with a placeholder."""
    return fill_fund_name(warehouse.read(CURRENT_NAMES)).drop("name_received_at")


def name_history(positions: DataFrame) -> DataFrame:
    """Build the SCD type 2 name history. Each numbered version is valid from ``from_month`` until the next starts.

    A fund's name for a month is the most frequent one in its rows, with ties broken by ascending name.
    """
    name_counts = (
        drop_null_keys(positions, [FUND, NAME])
        .groupBy(F.col(FUND).alias(FUND_ID), MONTH, NAME)
        .count()
    )
    monthly = name_counts.groupBy(FUND_ID, MONTH).agg(
        F.min_by(NAME, F.struct(-F.col("count"), NAME)).alias(NAME)
    )
    fund_window = Window.partitionBy(FUND_ID).orderBy(MONTH)
    changes = monthly.withColumn("before", F.lag(NAME).over(fund_window)).filter(
        ~F.equal_null(NAME, "before")
    )
    return changes.select(
        FUND_ID,
        F.row_number().over(fund_window).alias("version_no"),
        NAME,
        F.col(MONTH).alias("from_month"),
        F.lead(MONTH).over(fund_window).alias("until_month"),
    )


def publish_name_history(positions: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the stored history table with the :func:`name_history` of ``positions``."""
    warehouse.publish({NAME_HISTORY: name_history(positions)}, "overwrite")
