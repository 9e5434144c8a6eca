"""Monthly and annual ETL jobs that load source files and write a consolidated CSV extract and three tables.

Nothing is written until every delivery has been validated as readable, complete and free of bad records,
because a missing block would silently understate fund totals.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import call

from pyspark.sql import DataFrame, SparkSession

from fundmix.functions.months import list_months
from fundmix.operators.integrity import validate_keys
from fundmix.operators.positions import MISSING_NAME
from fundmix.plans.publish import TABLE_NAMES, TableNames, Tables, allocation_tables
from fundmix.sources.blocks import CORE_COLUMNS, union_raw_records, union_blocks
from fundmix.sources.delimited import DISCLOSURE_DIALECT, Dialect, header_names
from fundmix.sources.deliveries import (
    DecodedMonths,
    read_monthly_blocks,
    validate_deliveries,
)
from fundmix.storage.directory import Directory
from fundmix.storage.scratch import Saved, scratch_scope
from fundmix.storage.target import Mode, Target, check_write_mode, write_concurrently

EXTRACT = "consolidated"

# A DataFrame of files, a directory path, or data already decoded from either.
Source = DataFrame | str | DecodedMonths


@dataclass(frozen=True)
class EtlOptions:
    """Job options other than the period, input, output and write mode."""

    zipped: bool = True
    """Whether the input contains ZIP archives rather than uncompressed block files."""

    dialect: Dialect = DISCLOSURE_DIALECT

    names: TableNames = TABLE_NAMES

    placeholder: str | None = MISSING_NAME
    """Placeholder for missing names in the fund directory; None excludes those rows from it."""

    target: Target | None = None
    """Target warehouse, catalog or database for the three tables; defaults to the output directory."""

    extract: bool = True
    """Whether to write the consolidated CSV."""

    validate: bool = False
    """Whether to fail before writing anything if the tables would violate their key constraints."""


DEFAULT_OPTIONS = EtlOptions()


def run_monthly(
    spark: SparkSession,
    year: int,
    month: int,
    source: Source,
    output: str,
    mode: Mode = "error",
    options: EtlOptions = DEFAULT_OPTIONS,
) -> Tables:
    """Publish one month from ``source``, a directory or a DataFrame of files, and return the reloaded tables.

    The extract, ``OUTPUT/consolidated``, is always overwritten. Tables are overwritten only if ``mode`` is 'overwrite'.
    """
    return _run(spark, list_months(year, month), source, output, mode, options)


def run_annual(
    spark: SparkSession,
    year: int,
    source: Source,
    output: str,
    mode: Mode = "error",
    options: EtlOptions = DEFAULT_OPTIONS,
) -> Tables:
    """Like :func:`run_monthly`, but sum values over all twelve months before computing shares."""
    return _run(spark, list_months(year), source, output, mode, options)


def export_consolidated(
    spark: SparkSession,
    months: Sequence[int],
    source: Source,
    output: str,
    options: EtlOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Overwrite only the consolidated extract in ``output`` and return the reloaded data."""
    directory = Directory(spark, output)
    with scratch_scope():
        _write_extract(
            _load_validated_blocks(spark, months, source, options, None), directory
        )
    return directory.read_csv(EXTRACT)


def _write_extract(blocks: DataFrame, directory: Directory) -> None:
    """Write all source columns to CSV under their original header names, with the core columns first."""
    names = header_names(blocks)
    columns = [name for name in CORE_COLUMNS if name in names] + [
        name for name in names if name not in CORE_COLUMNS
    ]
    directory.replace_csv(EXTRACT, union_raw_records(blocks, columns))


def _load_validated_blocks(
    spark: SparkSession,
    months: Sequence[int],
    source: Source,
    options: EtlOptions,
    columns: Sequence | None,
) -> DataFrame:
    """Return validated block chunks for ``months``, materialized in a scratch table to decode them only once."""
    if isinstance(source, DecodedMonths):
        return source.sound_blocks(months)
    blocks = Saved(
        read_monthly_blocks(
            spark, source, months, options.zipped, options.dialect, columns
        )
    ).rows
    validate_deliveries(blocks, months)
    return blocks


def _run(
    spark: SparkSession,
    months: list[int],
    source: Source,
    output: str,
    mode: Mode,
    options: EtlOptions,
) -> Tables:
    directory = Directory(spark, output)
    target = options.target or directory
    names = options.names
    check_write_mode(target, names.given(), mode)
    if EXTRACT in names:
        raise ValueError(f"{EXTRACT!r} names the extract, and cannot name a table")
    with scratch_scope():
        blocks = _load_validated_blocks(
            spark, months, source, options, None if options.extract else CORE_COLUMNS
        )
        with allocation_tables(
            union_blocks(blocks), target, names, options.placeholder
        ) as tables:
            if options.validate:
                validate_keys(
                    tables.directory,
                    tables.by_name(
                        TableNames(None, names.long or "shares", names.matrix)
                    ),
                )
            writes = [
                lambda: target.publish(tables.by_name(names), mode),
                lambda: _write_extract(blocks, directory),
            ]
            write_concurrently(spark, call, writes if options.extract else writes[:1])
    return tables.reloaded(target, names)
