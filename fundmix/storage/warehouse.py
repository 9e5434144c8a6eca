"""A directory of Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes a table before rewriting it and cannot span tables, so a job that fails
midway exposes partial data to readers. Here, every write goes to a new subdirectory, and a small numbered
release manifest, written last, lists the subdirectories that make up each table::

    _releases/00000002.json
    tb_percentual/fundmix_write=w5c1f09d2/part-00000.parquet
    allocation_history/fundmix_write=w90ab33e7/ref_month=202201/part-00000.parquet

Data is never deleted, so readers of earlier releases are unaffected. A retention job can use ``stale_folders``
to find directories the current release no longer references. Concurrent writers are not supported.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from fundmix.storage.filesystem import Folder
from fundmix.storage.scratch import Saved, cached, new_scratch_path
from fundmix.storage.table_files import TableFiles
from fundmix.storage.target import (
    Mode,
    NoSuchTableError,
    Target,
    validate_table_name,
    check_write_mode,
    write_concurrently,
)

_RELEASES_DIR = "_releases"

# Takes the table root and the current snapshot (if any), writes the data and returns the next snapshot.
TableUpdate = Callable[[Folder, TableFiles | None], TableFiles]


class Warehouse(Target):
    """Versioned tables under ``root``. An instance sees the latest release when opened, plus its own later commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.release_no = 0
        self.progress: dict[str, int] = {}
        self._tables: dict[str, TableFiles] = {}
        manifest_files = [
            name
            for name in self.folder.children(_RELEASES_DIR)
            if name.endswith(".json")
        ]
        if manifest_files:
            manifest = json.loads(
                self.folder.read_text(f"{_RELEASES_DIR}/{manifest_files[-1]}")
            )
            self.release_no = manifest["release_no"]
            self.progress = manifest["progress"]
            self._tables = {
                name: TableFiles(**files) for name, files in manifest["tables"].items()
            }

    def tables(self) -> list[str]:
        return sorted(self._tables)

    def has(self, table: str) -> bool:
        return table in self._tables

    def read(self, table: str) -> DataFrame:
        """Read the table's current snapshot. Later releases do not affect the returned DataFrame."""
        if not self.has(table):
            raise NoSuchTableError(f"{self.folder.uri} has no table {table}")
        return self._tables[table].read(self.spark, self.folder / table)

    def read_or_empty(self, table: str, template_df: DataFrame) -> DataFrame:
        """Read the table with the columns of ``template_df``, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(table).select(template_df.columns)
            if self.has(table)
            else template_df.limit(0)
        )

    def locations(self, table: str) -> list[str]:
        """List the table's current data directories, for use by external readers."""
        return [
            f"{self.folder.uri}/{table}/{folder}"
            for folder in self._tables[table].folders
        ]

    def stale_folders(self) -> list[str]:
        """List the current tables' unreferenced directories, left by earlier releases and failed writes.

        Call this only while no job is writing.
        """
        return [
            f"{self.folder.uri}/{table}/{folder}"
            for table, files in self._tables.items()
            for folder in files.unused_folders(self.folder / table)
        ]

    def publish(self, tables: Mapping[str, DataFrame], mode: Mode = "error") -> None:
        """Write full tables in a single release."""
        with self.release() as release:
            release.publish(tables, mode)

    def compact(self, table: str) -> None:
        """Rewrite a table to compact the small files left by repeated appends."""
        with self.release() as release:
            df, files = self.read(table), self._tables[table]
            output_df = df if files.partition_by else df.hint("rebalance")
            release.replace(table, output_df, files.partition_by)

    @contextmanager
    def release(self) -> Iterator["Release"]:
        """Collect table updates, then write them concurrently and commit them atomically on exit."""
        with ExitStack() as exit_stack:
            release = Release(self, exit_stack)
            yield release

            def write_table(table: str) -> tuple[str, TableFiles]:
                return table, release.changes[table](
                    self.folder / table, self._tables.get(table)
                )

            tables = self._tables | dict(
                write_concurrently(self.spark, write_table, release.changes)
            )
        self._commit(self.release_no + 1, tables, self.progress | release.progress)

    def _commit(
        self, release_no: int, tables: dict[str, TableFiles], progress: dict[str, int]
    ) -> None:
        entries = {table: asdict(files) for table, files in tables.items()}
        manifest_json = json.dumps(
            {"release_no": release_no, "progress": progress, "tables": entries}
        )
        self.folder.create_text(f"{_RELEASES_DIR}/{release_no:08d}.json", manifest_json)
        self.release_no, self._tables, self.progress = release_no, tables, progress


def create_scratch_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, purpose))


class Release:
    """A warehouse transaction, with at most one update per table.

    ``partition_by`` names a non-null integer column, such as the month. Partitions unaffected by an update
    are neither read nor rewritten. ``write_options`` are forwarded to :meth:`TableFiles.write`. ``progress``
    holds counters that are committed with the tables.
    """

    def __init__(self, warehouse: Warehouse, exit_stack: ExitStack):
        self.warehouse = warehouse
        self.changes: dict[str, TableUpdate] = {}
        self.progress: dict[str, int] = {}
        self._caches = exit_stack

    def shared(self, df: DataFrame) -> DataFrame:
        """Cache a DataFrame used by multiple updates until the release is written."""
        return self._caches.enter_context(cached(df))

    def staged(self, df: DataFrame) -> DataFrame:
        """Like :meth:`shared`, but materialize to a scratch table. Use this for data too large to cache."""
        saved = Saved(df)
        self._caches.callback(saved.discard)
        return saved.rows

    def publish(self, tables: Mapping[str, DataFrame], mode: Mode = "error") -> None:
        """Write full tables. Raise if any already exist, unless ``mode`` is 'overwrite'."""
        check_write_mode(self.warehouse, tables, mode)
        for table, df in tables.items():
            self.replace(table, df)

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        **write_options,
    ) -> None:
        """Overwrite the table with ``df``."""
        self._add(
            table,
            lambda table_dir, old_files: TableFiles.write(
                df, table_dir, partition_by, **write_options
            ),
        )

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        **write_options,
    ) -> None:
        """Append ``df`` to the table, merging any new columns into its schema."""

        def apply_update(table_dir: Folder, old_files: TableFiles | None) -> TableFiles:
            new_files = TableFiles.write(df, table_dir, partition_by, **write_options)
            return old_files.plus(new_files) if old_files else new_files

        self._add(table, apply_update)

    def appended(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        **write_options,
    ) -> DataFrame:
        """Like :meth:`append`, but write eagerly and read the new rows back for use in other updates."""
        table_dir = self.warehouse.folder / validate_table_name(table)
        new_files = TableFiles.write(df, table_dir, partition_by, **write_options)
        self._add(
            table,
            lambda _, old_files: old_files.plus(new_files) if old_files else new_files,
        )
        return new_files.read(self.warehouse.spark, table_dir)

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: str, also: Iterable[int] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, plus those listed in ``also`` even if ``df`` has no rows for them."""
        extra_partitions = {f"{partition_by}={value}" for value in also}

        def apply_update(table_dir: Folder, old_files: TableFiles | None) -> TableFiles:
            new_files = TableFiles.write(df, table_dir, partition_by)
            return (
                old_files.without(new_files.partitions | extra_partitions).plus(
                    new_files
                )
                if old_files
                else new_files
            )

        self._add(table, apply_update)

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_by: str | None = None,
    ) -> None:
        """Upsert ``df``, replacing all existing rows with a matching key. A key must always map to the same partition."""
        spark = self.warehouse.spark

        def apply_update(table_dir: Folder, old_files: TableFiles | None) -> TableFiles:
            new_files = TableFiles.write(df, table_dir, partition_by)
            if old_files and old_files.partitions & new_files.partitions:
                # A dedicated shuffle on each side of the join lets AQE split skewed partitions.
                new_keys_df = (
                    new_files.read(spark, table_dir)
                    .select(*keys)
                    .distinct()
                    .hint("rebalance")
                )
                existing_df = old_files.without(
                    old_files.partitions - new_files.partitions
                ).read(spark, table_dir)
                new_files = new_files.plus(
                    TableFiles.write(
                        existing_df.join(new_keys_df, list(keys), "anti"),
                        table_dir,
                        partition_by,
                    )
                )
            return (
                old_files.without(new_files.partitions).plus(new_files)
                if old_files
                else new_files
            )

        self._add(table, apply_update)

    def _add(self, table: str, update: TableUpdate) -> None:
        if validate_table_name(table) in self.changes:
            raise ValueError(f"This release already changes {table}")
        self.changes[table] = update
