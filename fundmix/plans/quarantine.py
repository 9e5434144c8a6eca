"""Permissive archive ingestion: quarantine bad records and track rejected archives instead of failing the run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmix.columns import BLOCK, MONTH
from fundmix.operators.vocabulary import distinct_months
from fundmix.sources.blocks import (
    ARCHIVE_GLOB,
    validate_records,
    is_valid_record,
    monthly_archives,
    filter_complete_archives,
    source_columns,
    union_blocks,
    zipped_blocks,
)
from fundmix.sources.deliveries import files_of_months, summarize_deliveries
from fundmix.sources.folders import resolve_files
from fundmix.storage.warehouse import Release, Warehouse

POSITIONS = "loaded_positions"
QUARANTINE = "quarantined_records"
LEDGER = "archive_ledger"

_LINEAGE_COLUMNS = ["file_path", "member_name", MONTH, BLOCK]


def load_archives(source: DataFrame | str, warehouse: Warehouse) -> None:
    """Append valid records from archives not yet loaded, including all source and lineage columns."""
    with warehouse.release() as release:
        accepted = ingest_new_archives(source, release)
        # Each archive contains a single month, so its records can be written without a shuffle.
        release.append(
            POSITIONS,
            union_blocks(accepted, source_columns(accepted), _LINEAGE_COLUMNS),
            MONTH,
            rebalance=False,
        )


def rejected_archives(warehouse: Warehouse) -> DataFrame:
    """Return the archives that were rejected entirely, with the ``reason`` for each."""
    return (
        warehouse.read(LEDGER)
        .filter("status != 'loaded'")
        .select("file_path", MONTH, "status", "reason")
    )


def ingest_new_archives(source: DataFrame | str, release: Release) -> DataFrame:
    """Record archives not yet loaded in ``release`` and return the block chunks of the accepted ones.

    Every archive gets a ledger row, and bad records are quarantined. The caller's writes to the release are
    committed together with the ledger, so no archive is loaded twice. Archives that are unreadable or missing
    a block are rejected entirely and are retried if they appear in a later run.
    """
    blocks = release.staged(zipped_blocks(_find_new_archives(source, release)))
    accepted = filter_complete_archives(blocks)
    release.upsert(LEDGER, _build_ledger_rows(blocks), ["file_path"])
    release.append(
        QUARANTINE,
        validate_records(accepted, _LINEAGE_COLUMNS)
        .filter(~is_valid_record())
        .hint("rebalance"),
    )
    return accepted


def _find_new_archives(source: DataFrame | str, release: Release) -> DataFrame:
    """Find unloaded archives, anti-joining only paths to the ledger so reruns do not shuffle old archive contents."""
    warehouse = release.warehouse
    archives = resolve_files(warehouse.spark, source, ARCHIVE_GLOB)
    if not warehouse.has(LEDGER):
        return archives
    loaded = warehouse.read(LEDGER).filter("status = 'loaded'")
    pending = release.shared(
        monthly_archives(archives.select("file_path")).join(loaded, "file_path", "anti")
    )
    return files_of_months(
        warehouse.spark, source, distinct_months(pending), "zip"
    ).join(pending, "file_path", "semi")


def _build_ledger_rows(blocks: DataFrame) -> DataFrame:
    is_unreadable = F.col("error").isNotNull()
    is_incomplete = F.array_size("missing_blocks") > 0
    missing_msg = F.concat(
        F.lit("missing blocks: "),
        F.array_join(F.col("missing_blocks").cast("array<string>"), ","),
    )
    metrics = {
        "loaded_rows": "good_records",
        "quarantined_rows": "bad_records",
        "loaded_value": "total_value",
    }
    return summarize_deliveries(blocks).select(
        F.col("delivery").alias("file_path"),
        MONTH,
        F.when(is_unreadable, "unreadable")
        .when(is_incomplete, "incomplete")
        .otherwise("loaded")
        .alias("status"),
        *(
            F.when(is_incomplete, 0).otherwise(F.col(source_col)).alias(name)
            for name, source_col in metrics.items()
        ),
        F.when(is_unreadable, F.col("error"))
        .when(is_incomplete, missing_msg)
        .alias("reason"),
    )
