"""Publish the asset allocation of investment funds from their monthly portfolio disclosures."""

import inspect
import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from fundmix.functions.months import list_months
from fundmix.plans import backfill, etl, publish, quarantine
from fundmix.queries import all_queries
from fundmix.session import get_session
from fundmix.sources.blocks import ARCHIVE_GLOB
from fundmix.sources.delimited import Dialect
from fundmix.sources.folders import stream_folder
from fundmix.storage.catalog import Catalog
from fundmix.storage.database import Database
from fundmix.storage.directory import Directory
from fundmix.storage.refusals import RefusalError
from fundmix.storage.target import NoSuchTableError, TableExistsError, Target
from fundmix.storage.warehouse import Warehouse
from fundmix.streaming.deliveries import ingest_archives


def _monthly(spark: SparkSession, args: Namespace) -> None:
    """Publish one month: the consolidated CSV and the three tables."""
    etl.run_monthly(
        spark,
        args.year,
        args.month,
        args.input,
        args.output,
        args.mode,
        _build_etl_options(spark, args),
    )
    _tables(spark, args)


def _annual(spark: SparkSession, args: Namespace) -> None:
    """Publish twelve months pooled: the consolidated CSV and the three tables."""
    etl.run_annual(
        spark,
        args.year,
        args.input,
        args.output,
        args.mode,
        _build_etl_options(spark, args),
    )
    _tables(spark, args)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write only the consolidated CSV, of a year or of one month."""
    options = etl.EtlOptions(
        zipped=not args.loose, dialect=Dialect(args.charset, args.separator)
    )
    etl.export_consolidated(
        spark, list_months(args.year, args.month), args.input, args.output, options
    )
    _tables(spark, args)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the long or the wide report over the published tables, as CSV in fund order."""
    directory = Directory(spark, args.output)
    report_of = (
        publish.long_report_of if args.layout == "long" else publish.wide_report_of
    )
    report = report_of(
        _build_target(spark, args) or directory, publish.TableNames(*args.tables)
    )
    directory.replace_csv(f"report_{args.layout}", report)
    _tables(spark, args)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Add every archived month that is not done yet to the allocation history."""
    warehouse = Warehouse(spark, args.output)
    if backfill.backfill(args.input, warehouse):
        for month, status in sorted(warehouse.read(backfill.MONTH_STATUS).collect()):
            print(month, status)
    _tables(spark, args)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load new archives into a positions table, setting aside what is broken."""
    quarantine.load_archives(args.input, Warehouse(spark, args.output))
    _tables(spark, args)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stream archives into the monthly allocation as they land."""
    archives = stream_folder(spark, args.input, ARCHIVE_GLOB, args.files_per_batch)
    ingest_archives(
        archives, Warehouse(spark, args.output), args.every
    ).awaitTermination()
    _tables(spark, args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a folder of input tables, and publish its result under its name."""
    Directory(spark, args.output).publish(
        {args.name: all_queries()[args.name](spark, args.data)}, "overwrite"
    )
    _tables(spark, args)


def _tables(spark: SparkSession, args: Namespace) -> None:
    """Show the folders that hold the current files of each table."""
    warehouse = Warehouse(spark, args.output)
    for table in (
        name for name in warehouse.folder.children() if not name.startswith("_")
    ):
        for location in (
            warehouse.locations(table)
            if warehouse.has(table)
            else [(warehouse.folder / table).uri]
        ):
            print(f"{table}\t{location}")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table that a stream or repeated loads have left in many small files."""
    Warehouse(spark, args.output).compact(args.table)
    _tables(spark, args)


def _stale(spark: SparkSession, args: Namespace) -> None:
    """Show the folders that no current table needs, for a retention job."""
    for folder in Warehouse(spark, args.output).stale_folders():
        print(folder)


def _build_target(spark: SparkSession, args: Namespace) -> Target | None:
    if args.jdbc:
        options = {
            name: str(value)
            for name, value in json.loads(Path(args.jdbc).read_text()).items()
        }
        return Database(spark, options.pop("url"), options)
    return Catalog(spark, args.catalog) if args.catalog else None


def _build_etl_options(spark: SparkSession, args: Namespace) -> etl.EtlOptions:
    return etl.EtlOptions(
        zipped=not args.loose,
        dialect=Dialect(args.charset, args.separator),
        names=publish.TableNames(*args.tables),
        placeholder=(
            None if args.keep_missing_names else etl.DEFAULT_OPTIONS.placeholder
        ),
        target=_build_target(spark, args),
        extract=not args.no_extract,
        validate=args.validate,
    )


def _build_parser() -> ArgumentParser:
    source, period, tables, publishing = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    source.add_argument(
        "--input", required=True, help="folder of delivered files, at any depth"
    )
    period.add_argument("--year", type=int, required=True)
    period.add_argument(
        "--loose", action="store_true", help="read block files instead of ZIP archives"
    )
    period.add_argument("--charset", default=Dialect.charset)
    period.add_argument("--separator", default=Dialect.separator)
    tables.add_argument(
        "--tables",
        nargs=3,
        default=publish.TABLE_NAMES,
        metavar=("DIRECTORY", "LONG", "MATRIX"),
    )
    elsewhere = tables.add_mutually_exclusive_group()
    elsewhere.add_argument(
        "--catalog", metavar="DATABASE", help="the tables are in this catalog database"
    )
    elsewhere.add_argument(
        "--jdbc",
        metavar="FILE",
        help="the tables are in a SQL database: JSON of url and options",
    )
    publishing.add_argument(
        "--mode",
        choices=["error", "overwrite"],
        default="error",
        help="if the tables exist",
    )
    publishing.add_argument(
        "--keep-missing-names", action="store_true", help="use no placeholder name"
    )
    publishing.add_argument(
        "--no-extract", action="store_true", help="skip the consolidated CSV"
    )
    publishing.add_argument(
        "--validate", action="store_true", help="write nothing unless the keys hold"
    )

    parser = ArgumentParser(prog="fundmix", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *parents: ArgumentParser) -> ArgumentParser:
        about = inspect.getdoc(run)
        sub = commands.add_parser(
            run.__name__.lstrip("_"), parents=parents, help=about, description=about
        )
        sub.add_argument("--output", required=True, help="folder of published tables")
        sub.set_defaults(run=run)
        return sub

    month = {"type": int, "choices": range(1, 13), "metavar": "MONTH"}
    command(_monthly, source, period, tables, publishing).add_argument(
        "--month", required=True, **month
    )
    command(_annual, source, period, tables, publishing)
    command(_export, source, period).add_argument("--month", **month)
    command(_report, tables).add_argument("layout", choices=["long", "wide"])
    command(_backfill, source)
    command(_load, source)
    ingest = command(_ingest, source)
    ingest.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '5 minutes'",
    )
    ingest.add_argument("--files-per-batch", type=int)
    query = command(_query)
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument("--data", required=True, help="folder of the input tables")
    command(_tables)
    command(_compact).add_argument("table")
    command(_stale)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. A run that is refused or finds faulty input says why and returns 1."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(SparkSession.getActiveSession() or get_session(), args)
    except (RefusalError, TableExistsError, NoSuchTableError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
