"""Backfill the monthly allocation history from the archived months."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmix.columns import MONTH
from fundmix.operators.allocation import allocation
from fundmix.operators.vocabulary import distinct_months
from fundmix.sources.blocks import (
    ARCHIVE_GLOB,
    CORE_COLUMNS,
    monthly_archives,
    union_blocks,
)
from fundmix.sources.deliveries import (
    read_monthly_blocks,
    delivery_problems,
    summarize_deliveries,
)
from fundmix.sources.folders import resolve_files
from fundmix.storage.scratch import Saved, scratch_scope
from fundmix.storage.warehouse import Warehouse

HISTORY = "allocation_history"
MONTH_STATUS = "backfill_months"
OFFENDING_FILES = "backfill_offending_files"


def backfill(
    source: DataFrame | str, warehouse: Warehouse, months_per_release: int = 12
) -> list[int]:
    """Process every archived month not yet marked done, and return the months attempted.

    Months are processed and committed in batches, so an interruption loses at most one batch. Failed months
    are retried on the next run, as their files may have been redelivered.
    """
    archived = distinct_months(
        monthly_archives(resolve_files(warehouse.spark, source, ARCHIVE_GLOB))
    )
    done = (
        distinct_months(warehouse.read(MONTH_STATUS).filter("status = 'done'"))
        if warehouse.has(MONTH_STATUS)
        else []
    )
    pending = [month for month in archived if month not in done]
    if not pending and not warehouse.has(HISTORY):
        rebuild_months(source, warehouse, [])
    for start in range(0, len(pending), months_per_release):
        rebuild_months(source, warehouse, pending[start : start + months_per_release])
    return pending


def rebuild_months(
    source: DataFrame | str, warehouse: Warehouse, months: list[int]
) -> None:
    """Overwrite the history and status partitions for ``months``, leaving other partitions unchanged.

    A month with an unreadable archive, a missing block or a bad record gets no rows. It is recorded as
    'failed', with the offending files, and the other months are still processed.
    """
    spark = warehouse.spark
    with scratch_scope():
        blocks = Saved(
            read_monthly_blocks(spark, source, months, columns=CORE_COLUMNS)
        ).rows
        deliveries = Saved(summarize_deliveries(blocks)).rows
        problems = delivery_problems(deliveries)
        done = sorted(set(distinct_months(deliveries)) - set(distinct_months(problems)))
        statuses = ["done" if month in done else "failed" for month in months]
        tables = {
            HISTORY: allocation(
                union_blocks(blocks.filter(F.col(MONTH).isin(done))), [MONTH]
            ),
            MONTH_STATUS: spark.createDataFrame(
                pa.table({MONTH: pa.array(months, pa.int32()), "status": statuses})
            ),
            OFFENDING_FILES: problems,
        }
        with warehouse.release() as release:
            for table, df in tables.items():
                release.replace_partitions(table, df, MONTH, also=months)
