"""Summarize and validate deliveries, and read them by month or year."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundmix.columns import BLOCK, MONTH, VALUE
from fundmix.functions.amounts import AMOUNT_TYPE, sum_money, total
from fundmix.functions.months import list_months
from fundmix.sources.blocks import (
    AMOUNT_ONLY,
    all_blocks,
    block_file_name,
    validate_records,
    is_valid_record,
    loose_blocks,
    source_columns,
    union_blocks,
    zipped_blocks,
)
from fundmix.sources.delimited import DISCLOSURE_DIALECT, Dialect
from fundmix.sources.folders import resolve_files
from fundmix.storage.refusals import RefusalError
from fundmix.storage.scratch import Saved, scratch_scope


class DeliveryError(RefusalError):
    """The delivered files are incomplete or corrupt, so fund totals computed from them would be wrong."""


def summarize_deliveries(blocks: DataFrame) -> DataFrame:
    """Aggregate batch or streaming block chunks into one row per ``delivery`` and month.

    The result includes ``error`` for unreadable archives; the block numbers in ``missing_blocks``,
    ``empty_blocks`` and ``bad_blocks``; ``good_records``, ``bad_records`` and the ``total_value`` of valid
    records; ``total_bytes``; and ``first_arrived_at`` and ``last_arrived_at``.
    """
    lineage_cols = [
        "delivery",
        MONTH,
        BLOCK,
        "error",
        "arrived_at",
        "file_size",
        "member_name",
    ]
    records_df = validate_records(blocks, lineage_cols, AMOUNT_ONLY, keep_empty=True)
    is_record = F.col("record_no").isNotNull()
    is_first_file_row = F.col("member_name").isNull() & (
        F.coalesce("record_no", F.lit(1)) == 1
    )
    # Encode sets of blocks as bitmasks so Spark can use hash aggregation, its fastest strategy.
    block_bit = F.expr(f"coalesce(shiftleft(1, {BLOCK}), 0)")
    summary = records_df.groupBy("delivery", MONTH, "error").agg(
        F.bit_or(block_bit).alias("present"),
        F.bit_or(F.when(is_record, block_bit).otherwise(0)).alias("filled"),
        F.bit_or(F.when(is_valid_record(), 0).otherwise(block_bit)).alias("spoilt"),
        F.count_if(is_record & is_valid_record()).alias("good_records"),
        F.count_if(~is_valid_record()).alias("bad_records"),
        sum_money(F.when(is_valid_record(), F.col(VALUE).try_cast(AMOUNT_TYPE))).alias(
            "total_value"
        ),
        total(F.when(is_first_file_row, F.col("file_size"))).alias("total_bytes"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )
    block_list_cols = {
        "missing_blocks": _blocks_from_bitmask(F.bitwise_not("present")),
        "empty_blocks": _blocks_from_bitmask(F.col("present") - F.col("filled")),
        "bad_blocks": _blocks_from_bitmask(F.col("spoilt")),
    }
    return summary.withColumns(block_list_cols).drop("present", "filled", "spoilt")


def _blocks_from_bitmask(bitmask: Column) -> Column:
    return F.filter(all_blocks(), lambda block: F.getbit(bitmask, block) == 1)


def delivery_problems(deliveries: DataFrame) -> DataFrame:
    """List each invalid ``file`` in a delivery summary with its ``problem``: unreadable, missing or bad_records."""

    def build_block_problems(blocks_col: str, problem: str) -> Column:
        def to_problem_struct(block: Column) -> Column:
            file_path = F.concat_ws(
                "/",
                F.nullif("delivery", F.lit("")),
                block_file_name(block, F.col(MONTH)),
            )
            return F.struct(file_path.alias("file"), F.lit(problem).alias("problem"))

        return F.transform(blocks_col, to_problem_struct)

    archive_problems = F.array(
        F.struct(F.col("delivery").alias("file"), F.lit("unreadable").alias("problem"))
    )
    block_problems = F.concat(
        build_block_problems("missing_blocks", "missing"),
        build_block_problems("bad_blocks", "bad_records"),
    )
    problems = F.when(F.col("error").isNotNull(), archive_problems).otherwise(
        block_problems
    )
    return deliveries.select(MONTH, F.inline(problems))


def validate_deliveries(
    blocks: DataFrame, months: Sequence[int], summary: Saved | None = None
) -> None:
    """Raise a :class:`DeliveryError` if a month or block is missing or a file is invalid.

    The error report has ``ref_month``, ``file`` and ``problem``; ``file`` is null for 'nothing delivered'.
    If a :func:`materialize_summary` result covering at least these months is passed, valid months trigger no Spark job.
    """
    with scratch_scope():
        deliveries = summary or materialize_summary(blocks)
        missing_month_rows = [
            (month, None, "nothing delivered")
            for month in months
            if month not in deliveries.metrics["months"]
        ]
        faulty_months = [
            month
            for month in deliveries.metrics["faulty_months"]
            if summary is None or month in months
        ]
        if missing_month_rows or faulty_months:
            problems = delivery_problems(
                deliveries.rows.filter(F.col(MONTH).isin(faulty_months))
            )
            problems = problems.union(
                blocks.sparkSession.createDataFrame(
                    missing_month_rows, "month int, file string, why string"
                )
            )
            message = F.concat_ws(
                ": ", F.coalesce("file", F.col(MONTH).cast("string")), "problem"
            )
            DeliveryError.raise_for(
                problems, "The delivered files cannot be used", [MONTH, "file"], message
            )


def materialize_summary(blocks: DataFrame) -> Saved:
    """Materialize the summary columns used for validation and counts, with ``months`` and ``faulty_months`` metrics."""
    required_cols = [
        "delivery",
        MONTH,
        "error",
        "missing_blocks",
        "bad_blocks",
        "good_records",
    ]
    faulty_months = F.collect_set(F.when(_is_faulty(), F.col(MONTH)))
    return Saved(
        summarize_deliveries(blocks).select(required_cols),
        months=F.collect_set(MONTH),
        faulty_months=faulty_months,
    )


def _is_faulty() -> Column:
    return F.array_size("missing_blocks") + F.array_size("bad_blocks") > 0


def files_of_months(
    spark: SparkSession, source: DataFrame | str, months: Sequence[int], extension: str
) -> DataFrame:
    """Select the files for ``months`` by name, using a glob for a folder or a scan filter for a table."""
    suffixes = [f"_{month:06d}.{extension}" for month in months]
    files = resolve_files(spark, source, f"*{{{','.join(suffixes)}}}")
    return files.filter(
        reduce(or_, map(F.col("file_path").endswith, suffixes), F.lit(False))
    )


def read_monthly_blocks(
    spark: SparkSession,
    source: DataFrame | str,
    months: Sequence[int],
    zipped: bool = True,
    dialect: Dialect = DISCLOSURE_DIALECT,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read the block chunks for ``months`` from a folder or file table, without decoding any other files."""
    extension, read_blocks = ("zip", zipped_blocks) if zipped else ("csv", loose_blocks)
    files = files_of_months(spark, source, months, extension)
    if len(months) == 1 and isinstance(source, DataFrame):
        # Request a repartition: even in a large table, one month's files tend to cluster in a few input splits.
        files = files.withColumn("deal_out", F.lit(True))
    return read_blocks(files, dialect, columns)


def _repartition_by_month(files: DataFrame, months: Sequence[int]) -> DataFrame:
    """Give each month its own partitions, one per core, so that no further repartitioning is needed."""
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    month = F.regexp_extract("file_path", r"_([0-9]{6})\.\w+\z", 1).try_cast("int")
    partition_id = (
        F.array_position(F.lit(list(months)), month) - 1
    ) * parallelism + F.pmod(F.hash("file_path"), parallelism)
    return files.drop("deal_out").repartitionById(
        len(months) * parallelism, partition_id.cast("int")
    )


class DecodedMonths:
    """Monthly source data with all columns, decoded and summarized once for reuse across runs.

    A file table is scanned once for all months; a folder is globbed once per month. Chunks are stored in
    scratch files until the enclosing ``scratch_scope`` exits, and each run reads only the files for its months.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: DataFrame | str,
        months: Sequence[int],
        zipped: bool = True,
        dialect: Dialect = DISCLOSURE_DIALECT,
    ):
        def materialize_blocks(
            files: DataFrame | str, selected_months: Sequence[int]
        ) -> DataFrame:
            saved = Saved(
                read_monthly_blocks(spark, files, selected_months, zipped, dialect)
            )
            return saved.rows.withColumn("scratch_file", F.col("_metadata.file_name"))

        if isinstance(source, DataFrame):
            self._blocks = materialize_blocks(
                _repartition_by_month(source, months), months
            )
        else:
            self._blocks = reduce(
                DataFrame.unionByName,
                (materialize_blocks(source, [month]) for month in months),
            )
        observation = Observation()
        month_file_pairs = F.collect_set(F.struct(MONTH, "scratch_file"))
        self._summary = materialize_summary(
            self._blocks.observe(observation, month_file_pairs.alias("places"))
        )
        self._places = observation.get["places"] if self._summary.count else []
        self.deliveries = self._summary.rows

    def sound_blocks(self, months: Sequence[int]) -> DataFrame:
        """Return the block chunks for ``months``, raising if any of their deliveries fails validation."""
        scratch_files = [file for month, file in self._places if month in months]
        blocks = self._blocks.filter(
            F.col("scratch_file").isin(scratch_files) & F.col(MONTH).isin(*months)
        )
        validate_deliveries(blocks, months, self._summary)
        return blocks.drop("scratch_file")


def _read_validated(
    blocks: DataFrame, months: Sequence[int], columns: Sequence[str] | None
) -> DataFrame:
    """Validate blocks and return their positions, using a scratch table to avoid decoding twice."""
    blocks = Saved(blocks).rows
    validate_deliveries(blocks, months)
    return union_blocks(blocks, columns or source_columns(blocks))


def read_month(
    spark: SparkSession,
    source: DataFrame | str,
    year: int,
    month: int,
    columns: Sequence[str] | None = None,
    zipped: bool = True,
    dialect: Dialect = DISCLOSURE_DIALECT,
) -> DataFrame:
    """Read one month's positions, with all source columns by default. Raise if any delivery fails validation."""
    months = list_months(year, month)
    return _read_validated(
        read_monthly_blocks(spark, source, months, zipped, dialect, columns),
        months,
        columns,
    )


def read_year(
    spark: SparkSession,
    source: DataFrame | str,
    year: int,
    columns: Sequence[str] | None = None,
    zipped: bool = True,
    dialect: Dialect = DISCLOSURE_DIALECT,
) -> DataFrame:
    """Like :func:`read_month` for the twelve months of a year, all of which must have been delivered."""
    months = list_months(year)
    return _read_validated(
        read_monthly_blocks(spark, source, months, zipped, dialect, columns),
        months,
        columns,
    )
