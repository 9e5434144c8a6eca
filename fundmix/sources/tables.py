"""Readers for the input tables, each stored as a ``NAME.parquet`` file or directory under the data directory.

Explicit schemas avoid a schema inference job on every read and allow the tables to be read as streams.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundmix.sources.folders import stream_reader
from fundmix.storage.filesystem import Folder

# Typical size of a Parquet row group, the smallest unit a scan can assign to a task.
_ROW_GROUP_BYTES = 128 * 2**20

_FILES_SCHEMA = "file_path string, arrived_at timestamp_ntz, file_bytes binary"

SCHEMAS = {
    "fund_positions": """
        cnpj_fundo string, denom_social string, tp_ativo string, vl_merc_pos_final decimal(20,2),
        ref_month int, block_no int, cd_ativo string, ds_ativo string, qt_pos_final decimal(20,4),
        cnpj_emissor string, cnpj_fundo_cota string, received_at timestamp_ntz
    """,
    "monthly_archives": _FILES_SCHEMA,
    "block_files": _FILES_SCHEMA,
    "amended_filings": """
        filing_id bigint, cnpj_fundo string, ref_month int, received_at timestamp_ntz,
        holdings array<struct<block_no: int, tp_ativo: string, cd_ativo: string, vl_merc_pos_final: decimal(20,2)>>
    """,
    "fund_net_assets": "cnpj_fundo string, ref_month int, vl_patrim_liq decimal(20,2), received_at timestamp_ntz",
    "fund_registry": """
        registry_id bigint, cnpj_fundo string, denom_social string, classe string, admin_id bigint,
        situacao string, valid_from date
    """,
    "class_limits": """
        limit_id bigint, classe string, tp_ativo string, min_share decimal(5,4), max_share decimal(5,4)
    """,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the positions fact table, with one row per reported holding."""
    return read_table(spark, data_dir, "fund_positions")


def read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered ZIP archives, one per row."""
    return _mark_if_small(
        read_table(spark, data_dir, "monthly_archives"), data_dir, "monthly_archives"
    )


def read_block_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the block files that were delivered unzipped, one per row."""
    return _mark_if_small(
        read_table(spark, data_dir, "block_files"), data_dir, "block_files"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new Parquet files."""
    reader = stream_reader(spark, files_per_batch).schema(SCHEMAS[name])
    # The streaming file source requires a directory or a glob. This glob matches either a directory or a single file.
    stream_df = reader.parquet(f"{data_dir}/{{{name}.parquet}}")
    return (
        _mark_if_small(stream_df, data_dir, name)
        if SCHEMAS[name] == _FILES_SCHEMA
        else stream_df
    )


def _mark_if_small(files_df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """Add the ``deal_out`` flag if a table of files is too small for its scan to use every core.

    Decoding a file is far more expensive than reading it, so the decoder repartitions the files left to decode.
    """
    spark = files_df.sparkSession
    bytes_per_core = (
        Folder(spark, data_dir).size(f"{name}.parquet")
        // spark.sparkContext.defaultParallelism
    )
    return (
        files_df.withColumn("deal_out", F.lit(True))
        if bytes_per_core < _ROW_GROUP_BYTES
        else files_df
    )
