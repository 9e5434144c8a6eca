"""A stored positions table in which amended portfolios replace a fund's original filing.

Amended rows record their filing id and received time. A withdrawn portfolio leaves a tombstone
row, hidden from readers, so that a late-arriving older filing cannot restore it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmix.columns import BLOCK, FUND, INSTRUMENT, MONTH, RECEIVED_AT, TYPE, VALUE
from fundmix.operators.positions import drop_null_keys
from fundmix.operators.versions import winning_amendments
from fundmix.storage.warehouse import Warehouse

POSITIONS = "current_positions"

_HOLDING_COLUMNS = [BLOCK, TYPE, INSTRUMENT, VALUE]


def store_positions(positions: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the table from the original positions. They are roughly clustered by month, so skip the shuffle."""
    amendment_defaults = {
        "filing_id": F.lit(None).cast("bigint"),
        "amended_at": F.lit(None).cast("timestamp_ntz"),
        "withdrawn": F.lit(False),
    }
    originals = (
        drop_null_keys(positions)
        .select(FUND, MONTH, *_HOLDING_COLUMNS)
        .withColumns(amendment_defaults)
    )
    with warehouse.release() as release:
        release.replace(POSITIONS, originals, MONTH, rebalance=False)


def apply_amendments(filings: DataFrame, warehouse: Warehouse) -> None:
    """Upsert or withdraw each fund-month for which ``filings`` has a newer version.

    Only the affected month partitions are rewritten. Applying filings is idempotent and order-independent.
    """
    applied = drop_null_keys(warehouse.read(POSITIONS), ["filing_id"]).select(
        FUND, MONTH, "amended_at", F.col("filing_id").alias("applied_id")
    )
    is_newer = F.expr(
        f"applied_id IS NULL OR ({RECEIVED_AT}, filing_id) > (amended_at, applied_id)"
    )
    newer_filings = (
        winning_amendments(filings)
        .join(applied.distinct(), [FUND, MONTH], "left")
        .filter(is_newer)
    )
    updates = newer_filings.select(
        FUND,
        MONTH,
        F.inline_outer("holdings"),
        "filing_id",
        F.col(RECEIVED_AT).alias("amended_at"),
        (F.array_size("holdings") == 0).alias("withdrawn"),
    )
    with warehouse.release() as release:
        release.upsert(POSITIONS, updates, [FUND, MONTH], MONTH)


def current_positions(warehouse: Warehouse) -> DataFrame:
    """Return the latest version of every portfolio; ``filing_id`` is null on rows that were never amended."""
    return (
        warehouse.read(POSITIONS)
        .filter(~F.col("withdrawn"))
        .select(FUND, MONTH, *_HOLDING_COLUMNS, "filing_id")
    )
