"""Read zipped or unzipped delimited files with differing schemas into rows aligned by column name.

Files are decoded, usually in the task that scans them, into *chunks*: rows that hold a file's
``header`` and a few thousand of its ``records``, with their ``field_counts``. Each record holds the fields listed
in ``columns``: the requested ones, or all by default. :func:`records` then explodes chunks into rows.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fundmix.functions.labels import make_unique_names
from fundmix.operators.vocabulary import distinct_labels
from fundmix.sources import decoding
from fundmix.sources.folders import resolve_files
from fundmix.sources.ranges import RANGE_BYTES, record_ranges, task_count
from fundmix.sources.splitting import split_csv

# Exact field values treated as null in any column; matches the pandas CSV reader's defaults.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Metadata columns that :func:`records` returns alongside the named fields.
RECORD_METADATA_COLUMNS = ("record_no", "field_count", "header_count", "fields")


@dataclass(frozen=True)
class Dialect:
    """CSV format options. The quote character is always ``"``, escaped by doubling."""

    charset: str = "ISO-8859-1"
    separator: str = ";"
    missing_tokens: tuple[str, ...] = MISSING_TOKENS

    @property
    def extends_ascii(self) -> bool:
        """Whether quotes and line breaks can be found in the raw bytes, so a file can be split without decoding."""
        return '"\n'.encode(self.charset) == b'"\n' and self.separator.isascii()


DISCLOSURE_DIALECT = Dialect()


def csv_chunks(
    files: DataFrame,
    dialect: Dialect = DISCLOSURE_DIALECT,
    columns: Sequence[str] | None = None,
    headers_only: bool = False,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Decode unzipped CSV files into chunks. Batch reads split large files into ranges of ``range_bytes``."""
    decode = partial(
        _decode, dialect=dialect, columns=columns, headers_only=headers_only
    )
    if (
        headers_only
        or "file_uri" not in files.columns
        or files.isStreaming
        or not dialect.extends_ascii
    ):
        return decode(files, decoding.read_loose_file)
    is_large = F.col("file_uri").isNotNull()
    small_file_chunks = decode(files.where(~is_large), decoding.read_loose_file)
    return small_file_chunks.unionByName(
        decode(record_ranges(files.where(is_large), range_bytes), decoding.read_range)
    )


def zip_chunks(
    archives: DataFrame,
    dialect: Dialect = DISCLOSURE_DIALECT,
    columns: Sequence[str] | None = None,
    headers_only: bool = False,
    members: Column | None = None,
) -> DataFrame:
    """Decode the given ``members`` of each archive into chunks, defaulting to all '.csv' members.

    Each archive also produces one row with a null ``member_name``. An unreadable archive produces only that
    row, with ``error`` set. Every row of an archive lists its ``missing_members``.
    """
    decode = partial(
        _decode, dialect=dialect, columns=columns, headers_only=headers_only
    )
    archives_with_members = archives.withColumn(
        "wanted_members", F.lit(members).cast("array<string>")
    )
    if headers_only or "file_uri" not in archives.columns:
        return decode(archives_with_members, decoding.read_archive)
    is_large = F.col("file_uri").isNotNull()
    small_archive_chunks = decode(
        archives_with_members.where(~is_large), decoding.read_archive
    )
    # Only validate and list large archives at first, so their members can be decoded in separate tasks.
    member_listing = decode(
        archives_with_members.where(is_large), decoding.read_archive, headers_only=True
    )
    repartitioned_members = member_listing.repartition(
        task_count(member_listing), "file_path", "member_name"
    )
    return small_archive_chunks.unionByName(
        decode(repartitioned_members, decoding.read_member)
    )


def _decode(
    files: DataFrame,
    read: Callable,
    dialect: Dialect,
    columns: Sequence[str] | None,
    headers_only: bool,
) -> DataFrame:
    if "file_uri" not in files.columns:
        files = files.withColumns(
            {
                "file_size": F.length("file_bytes"),
                "file_uri": F.lit(None).cast("string"),
            }
        )
    if "deal_out" in files.columns:
        files = files.repartition(
            files.sparkSession.sparkContext.defaultParallelism, "file_path"
        )
    split = partial(
        split_csv,
        charset=dialect.charset,
        separator=dialect.separator,
        columns=columns,
        headers_only=headers_only,
    )
    to_chunks = partial(
        decoding.to_chunks,
        read=read,
        split=split,
        missing_tokens=dialect.missing_tokens,
    )
    return files.mapInArrow(
        to_chunks, from_arrow_schema(decoding.CHUNK_SCHEMA, prefer_timestamp_ntz=True)
    )


def records(
    chunks: DataFrame,
    lineage_cols: Sequence[str],
    columns: Sequence[str],
    keep_empty: bool = False,
) -> DataFrame:
    """Explode chunks into one row per record, with ``columns`` as string columns under lowercase names.

    A field is null if it is a missing-value token or is absent from the file or record. Rows also include their
    chunk's ``lineage_cols``, a 1-based ``record_no``, ``field_count``, ``header_count`` and the decoded
    ``fields`` array. With ``keep_empty``, an empty chunk produces one row with a null ``record_no``.
    """
    output_names = make_unique_names(
        (column.lower() for column in columns),
        [*lineage_cols, *RECORD_METADATA_COLUMNS, "problem", ""],
    )
    # Resolve each column index once per chunk, before exploding the records.
    index_cols = {
        f"_at{i}": (F.array_position("columns", column) - 1).cast("int")
        for i, column in enumerate(columns)
    }
    explode_fn = F.posexplode_outer if keep_empty else F.posexplode
    exploded_df = chunks.withColumns(index_cols).select(
        "*", explode_fn("records").alias("_offset", "fields")
    )
    return exploded_df.select(
        *lineage_cols,
        (F.col("first_record_no") + F.col("_offset")).alias("record_no"),
        F.get("field_counts", "_offset").alias("field_count"),
        F.array_size("header").alias("header_count"),
        "fields",
        *(
            F.get("fields", index_col).alias(name)
            for index_col, name in zip(index_cols, output_names)
        ),
    )


def drop_record_metadata(
    records_df: DataFrame, lineage_cols: Sequence[str], field_names: Iterable[str]
) -> DataFrame:
    """Keep the lineage and field columns of :func:`records`, applying ``field_names`` and resolving name collisions."""
    unique_names = make_unique_names(field_names, [*lineage_cols, ""], key=str.lower)
    return records_df.drop(*RECORD_METADATA_COLUMNS, "problem").toDF(
        *lineage_cols, *unique_names
    )


def header_names(chunks: DataFrame) -> list[str]:
    """Return the sorted, distinct column names across all headers."""
    return distinct_labels(chunks.select(F.explode("header").alias("name")), "name")


def _scan(
    read_chunks: Callable[..., DataFrame],
    lineage_cols: Sequence[str],
    columns: Sequence[str] | None,
) -> DataFrame:
    columns = columns or header_names(read_chunks(headers_only=True))
    records_df = records(
        read_chunks(columns=columns),
        [name for name in lineage_cols if name != "record_no"],
        columns,
    )
    valid_df = records_df.where(F.col("field_count") <= F.col("header_count")).drop(
        *set(RECORD_METADATA_COLUMNS) - set(lineage_cols)
    )
    return valid_df.toDF(
        *lineage_cols, *make_unique_names(map(str.lower, columns), [*lineage_cols, ""])
    )


def scan_csv(
    spark: SparkSession,
    source: DataFrame | str,
    columns: Sequence[str] | None = None,
    dialect: Dialect = DISCLOSURE_DIALECT,
) -> DataFrame:
    """Read every '.csv' file in a folder or file table, returning ``file_path`` and ``columns`` as strings.

    If ``columns`` is omitted, an initial pass over the headers discovers all columns. Short records are padded
    with nulls. Records with more fields than their header are dropped.
    """
    files = resolve_files(spark, source, "*.csv").where(
        F.col("file_path").endswith(".csv")
    )
    return _scan(partial(csv_chunks, files, dialect), ["file_path"], columns)


def scan_zip_csv(
    spark: SparkSession,
    source: DataFrame | str,
    columns: Sequence[str] | None = None,
    dialect: Dialect = DISCLOSURE_DIALECT,
) -> DataFrame:
    """Like :func:`scan_csv` for the CSV members of archives, adding ``member_name`` and ``record_no``.

    Unreadable archives are skipped with a warning in the task log; :func:`unreadable_archives` lists them.
    """
    read_chunks = partial(zip_chunks, resolve_files(spark, source, "*.zip"), dialect)
    return _scan(read_chunks, ["file_path", "member_name", "record_no"], columns)


def unreadable_archives(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Return ``file_path`` and ``error`` for each archive that cannot be opened or has a corrupt member."""
    chunks = zip_chunks(resolve_files(spark, source, "*.zip"), headers_only=True)
    return chunks.where(F.col("error").isNotNull()).select("file_path", "error")
