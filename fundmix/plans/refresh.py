"""Incrementally refresh allocation tables with late-arriving rows and new months."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundmix.columns import ASSET, FUND, FUND_ID, MONTH, RECEIVED_AT, SHARE, TYPE
from fundmix.functions.months import list_months
from fundmix.operators.allocation import (
    allocation,
    allocation_from_sums,
    sum_by_type,
    with_shares,
)
from fundmix.operators.pooling import year_to_date_sums
from fundmix.operators.positions import drop_null_keys, rename_outputs
from fundmix.operators.vocabulary import distinct_months
from fundmix.storage.scratch import Saved
from fundmix.storage.warehouse import Warehouse

MONTHLY = "monthly_allocation"
MONTHLY_SUMS = "monthly_type_sums"
YEAR_TO_DATE = "year_to_date_allocation"


def _received_before(cutoff: datetime) -> Column:
    return F.col(RECEIVED_AT) < F.lit(cutoff.isoformat()).cast("timestamp_ntz")


def publish_as_of(positions: DataFrame, warehouse: Warehouse, cutoff: datetime) -> None:
    """Publish the monthly allocation of the rows received before ``cutoff``."""
    with warehouse.release() as release:
        release.replace(
            MONTHLY,
            allocation(positions.filter(_received_before(cutoff)), [MONTH]),
            MONTH,
        )


def refresh_late_rows(
    positions: DataFrame, warehouse: Warehouse, cutoff: datetime
) -> DataFrame:
    """Recompute and upsert the fund-months that have a row received at or after ``cutoff``.

    A single late row changes the fund's total and therefore all of its shares for that month. Returns the
    upserted rows with the ``action`` taken, ``share_before`` and ``share_after``.
    """
    late_keys = Saved(
        drop_null_keys(positions)
        .filter(~_received_before(cutoff))
        .select(FUND, MONTH)
        .distinct()
    ).rows
    in_late_month = F.col(MONTH).isin(distinct_months(late_keys))
    sums = sum_by_type(positions.filter(in_late_month), [MONTH]).join(
        late_keys, [FUND, MONTH], "semi"
    )
    before = warehouse.read(MONTHLY).filter(in_late_month)
    with warehouse.release() as release:
        release.upsert(
            MONTHLY, allocation_from_sums(sums, [MONTH]), [FUND_ID, MONTH], MONTH
        )
    after = (
        warehouse.read(MONTHLY)
        .filter(in_late_month)
        .join(rename_outputs(late_keys), [FUND_ID, MONTH], "semi")
    )
    join_keys = [MONTH, FUND_ID, ASSET]
    previous_shares = before.select(
        *join_keys, F.lit("update").alias("action"), F.col(SHARE).alias("share_before")
    )
    changes = after.withColumnRenamed(SHARE, "share_after").join(
        previous_shares, join_keys, "left"
    )
    return changes.select(*join_keys, "action", "share_before", "share_after").fillna(
        {"action": "insert"}
    )


def add_months_to_year_to_date(positions: DataFrame, warehouse: Warehouse) -> None:
    """Add complete months of positions to the stored year-to-date results.

    Stored sums by asset type are reused to avoid rereading earlier positions. Reprocessing or backfilling
    a month overwrites its results and recomputes the later months of the same year.
    """
    with warehouse.release() as release:
        new_sums = release.shared(sum_by_type(positions, [MONTH]))
        new_months = distinct_months(new_sums)
        all_months = [
            month
            for year in {month // 100 for month in new_months}
            for month in list_months(year)
        ]
        other_months = [month for month in all_months if month not in new_months]
        affected_months = [
            m
            for m in all_months
            if any(new <= m and new // 100 == m // 100 for new in new_months)
        ]

        stored_sums = warehouse.read_or_empty(MONTHLY_SUMS, new_sums).filter(
            F.col(MONTH).isin(other_months)
        )
        ytd_sums = year_to_date_sums(new_sums.unionByName(stored_sums)).filter(
            F.col(MONTH).isin(affected_months)
        )
        ytd = drop_null_keys(with_shares(ytd_sums, [MONTH]), [TYPE]).select(
            MONTH, FUND, TYPE, SHARE, "months_pooled"
        )
        release.replace_partitions(MONTHLY_SUMS, new_sums, MONTH)
        release.replace_partitions(
            YEAR_TO_DATE, rename_outputs(ytd), MONTH, also=new_months
        )
