"""Publish tables to plain directories at fixed paths, readable by any Parquet or CSV reader."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundmix.storage.filesystem import Folder
from fundmix.storage.target import (
    Mode,
    NoSuchTableError,
    Target,
    validate_table_name,
    check_write_mode,
    write_concurrently,
)

# Standard CSV dialect for compatibility with other tools: UTF-8, comma-delimited, quotes escaped by doubling.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_CSV_WRITE_OPTIONS = {
    **_CSV_OPTIONS,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Multiline CSV files are not splittable, so cap their size instead. At up to 500 bytes per record,
    # a file stays within Spark's default input partition size of 128 MB.
    "maxRecordsPerFile": 250_000,
}

# Null is written as an empty field and the empty string as "". Spark reads both as null unless nullValue
# is set to something else, so use a Unicode noncharacter as a sentinel.
_CSV_READ_OPTIONS = {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\uffff"}

_SPARK_FILES = ("part-", "_SUCCESS", "_temporary")


class Directory(Target):
    """Target that writes each table to a subdirectory of the same name, using Spark's overwrite mode.

    Overwrites are not atomic; use a ``Warehouse`` if readers must never see a partially written table.
    A subdirectory containing anything other than Spark output files is never overwritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._schemas: dict[str, StructType] = {}

    def location(self, table: str) -> str:
        return (self.folder / validate_table_name(table)).uri

    def has(self, table: str) -> bool:
        return bool(self.folder.children(validate_table_name(table)))

    def read(self, table: str) -> DataFrame:
        return self._load(table, "parquet")

    def publish(self, tables: Mapping[str, DataFrame], mode: Mode = "error") -> None:
        check_write_mode(self, tables, mode)
        write_concurrently(
            self.spark,
            lambda table: self._save(table, tables[table], "parquet"),
            tables,
        )

    def read_csv(self, table: str) -> DataFrame:
        """Read a CSV table with its original schema if this instance wrote it, otherwise with string columns."""
        return self._load(table, "csv", **_CSV_READ_OPTIONS)

    def replace_csv(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, as comma-separated UTF-8 files with a header."""
        self._save(table, df, "csv", **_CSV_WRITE_OPTIONS)

    def _load(self, table: str, format: str, **options) -> DataFrame:
        if not self.has(table):
            raise NoSuchTableError(f"{self.folder.uri} has no table {table}")
        return self.spark.read.load(
            self.location(table), format, self._schemas.get(table), **options
        )

    def _save(self, table: str, df: DataFrame, format: str, **options) -> None:
        location = self.location(table)
        if unexpected_files := [
            name
            for name in self.folder.children(table)
            if not name.startswith(_SPARK_FILES)
        ]:
            raise FileExistsError(
                f"{location} is not replaced, as it holds {unexpected_files[0]}"
            )
        df.write.save(location, format, "overwrite", **options)
        self._schemas[table] = df.schema
