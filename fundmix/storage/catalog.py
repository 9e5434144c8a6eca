"""Publish tables to the Spark catalog."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fundmix.functions.labels import quoted
from fundmix.storage.scratch import new_scratch_path
from fundmix.storage.target import Mode, Target, check_write_mode


class Catalog(Target):
    """Target backed by an existing catalog database. Tables are written sequentially, not in one atomic commit."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database

    def _qualified(self, table: str) -> str:
        return f"{self.database}.{quoted(table)}"

    def has(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def publish(self, tables: Mapping[str, DataFrame], mode: Mode = "error") -> None:
        check_write_mode(self, tables, mode)
        for table, df in tables.items():
            df.write.saveAsTable(self._qualified(table), mode=mode)


@contextmanager
def scratch_catalog(spark: SparkSession) -> Iterator[Catalog]:
    """Create a temporary catalog database in the shared scratch directory and drop it on exit."""
    database = f"fundmix_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {{folder}}",
        folder=new_scratch_path(spark, "catalog"),
    )
    try:
        yield Catalog(spark, database)
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
