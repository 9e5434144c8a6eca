"""Table snapshots, each a list of immutable Spark output directories that are read together."""

import uuid
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fundmix.functions.labels import quoted
from fundmix.storage.filesystem import Folder

# Each write's directory is named like a Hive-style partition so that a single scan can span multiple writes.
WRITE_KEY = "fundmix_write"


@dataclass(frozen=True)
class TableFiles:
    """A table snapshot. ``folders`` are relative to the table root ``home``; each is a write or one of its partitions."""

    schema: dict
    format: str
    partition_by: str | None
    folders: list[str]

    @classmethod
    def write(
        cls,
        df: DataFrame,
        home: Folder,
        partition_by: str | None,
        rebalance: bool = True,
    ) -> "TableFiles":
        """Write ``df`` to a new directory under ``home``.

        ``rebalance`` evens out the file sizes of a partitioned table by coalescing small partitions and splitting
        large ones across tasks. Disable it to skip the shuffle when the rows are already clustered by partition.
        """
        writer = df.write
        if partition_by:
            if WRITE_KEY in map(str.lower, df.columns):
                raise ValueError(
                    f"{WRITE_KEY} cannot name a column of a partitioned table"
                )
            writer = (
                df.hint("rebalance", partition_by) if rebalance else df
            ).write.partitionBy(partition_by)
        write_dir = f"{WRITE_KEY}=w{uuid.uuid4().hex[:16]}"
        writer.parquet(f"{home.uri}/{write_dir}")
        return cls(
            df.schema.jsonValue(),
            "parquet",
            partition_by,
            _list_partition_dirs(write_dir, home, partition_by),
        )

    def read(self, spark: SparkSession, home: Folder) -> DataFrame:
        """Read the snapshot. Columns added after a directory was written are null for its rows."""
        schema = StructType.fromJson(self.schema)
        if not self.folders:
            return spark.createDataFrame([], schema).limit(0)
        paths = [f"{home.uri}/{folder}" for folder in self.folders]
        if not self.partition_by:
            return spark.read.load(paths, self.format, schema)
        df = spark.read.load(paths, self.format, schema, basePath=home.uri)
        return df.selectExpr(*map(quoted, schema.names))

    @property
    def partitions(self) -> set[str]:
        """Partition names, such as 'ref_month=202201'. An unpartitioned table has the single partition ''."""
        return {_partition_from_path(folder) for folder in self.folders}

    def without(self, partitions: Collection[str]) -> "TableFiles":
        return replace(
            self,
            folders=[
                folder
                for folder in self.folders
                if _partition_from_path(folder) not in partitions
            ],
        )

    def plus(self, other: "TableFiles") -> "TableFiles":
        """Return a snapshot with the directories of both snapshots and their merged schema."""
        if (self.format, self.partition_by) != (other.format, other.partition_by):
            raise ValueError(
                f"The table is stored as {self.format}, partitioned by {self.partition_by}"
            )
        fields = {field["name"]: field for field in self.schema["fields"]}
        for field in other.schema["fields"]:
            stored_type = fields.setdefault(field["name"], field)["type"]
            if stored_type != field["type"]:
                raise ValueError(
                    f"{field['name']} is stored as {stored_type}, not as {field['type']}"
                )
        schema = self.schema | {"fields": list(fields.values())}
        return replace(self, schema=schema, folders=self.folders + other.folders)

    def unused_folders(self, home: Folder) -> list[str]:
        """List the data directories under ``home`` that this snapshot does not reference."""
        write_dirs = [
            name for name in home.children() if name.startswith(f"{WRITE_KEY}=")
        ]
        data_dirs = [
            folder
            for name in write_dirs
            for folder in _list_partition_dirs(name, home, self.partition_by)
        ]
        return sorted(set(data_dirs) - set(self.folders))


def _partition_from_path(path: str) -> str:
    return path.partition("/")[2]


def _list_partition_dirs(
    write_dir: str, home: Folder, partition_by: str | None
) -> list[str]:
    if not partition_by:
        return [write_dir]
    return [
        f"{write_dir}/{child}"
        for child in home.children(write_dir)
        if child.startswith(f"{partition_by}=")
    ]
