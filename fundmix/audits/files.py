"""Source file audits: completeness, schema drift, column profiling and malformed records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmix.columns import BLOCK, MONTH, VALUE
from fundmix.functions.amounts import total
from fundmix.operators.positions import drop_null_keys
from fundmix.operators.vocabulary import distinct_months
from fundmix.sources.blocks import (
    AMOUNT_ONLY,
    BLOCK_COUNT,
    all_blocks,
    block_files,
    validate_records,
    parent_folder,
    loose_blocks,
    zipped_blocks,
)
from fundmix.sources.deliveries import summarize_deliveries

# Regex patterns for inferring a string column's type, narrowest type first.
_TYPE_PATTERNS = {
    "integer": r"\A-?[0-9]+\z",
    "decimal": r"\A-?[0-9]+(\.[0-9]+)?\z",
    "date": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def block_completeness(files: DataFrame) -> DataFrame:
    """Report received and missing blocks for every folder and every month found in any block file name."""
    months = F.lit(distinct_months(block_files(files))).cast("array<int>")
    stats = F.struct(
        "missing_blocks", "empty_blocks", "good_records", "bad_records", "total_bytes"
    )
    expected_deliveries = (
        summarize_deliveries(loose_blocks(files, columns=AMOUNT_ONLY))
        .groupBy(F.col("delivery").alias("folder"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct(MONTH, stats))).alias("by_month")
        )
        .withColumn(MONTH, F.explode(months))
    )
    month_stats = F.try_element_at("by_month", MONTH)
    missing_blocks = F.coalesce(month_stats["missing_blocks"], all_blocks())
    return expected_deliveries.select(
        "folder",
        MONTH,
        (BLOCK_COUNT - F.array_size(missing_blocks)).alias("blocks_present"),
        F.array_join(missing_blocks.cast("array<string>"), ",").alias("missing_blocks"),
        F.zeroifnull(F.array_size(month_stats["empty_blocks"])).alias("empty_blocks"),
        F.zeroifnull(month_stats["good_records"] + month_stats["bad_records"]).alias(
            "records"
        ),
        F.zeroifnull(month_stats["total_bytes"]).alias("total_bytes"),
        (F.array_size(missing_blocks) == 0).alias("complete"),
    )


def header_drift(archives: DataFrame) -> DataFrame:
    """Report blocks whose header differs from their previous readable delivery in the same folder."""
    headers = drop_null_keys(zipped_blocks(archives, headers_only=True), [BLOCK])
    window = Window.partitionBy("folder", BLOCK).orderBy(MONTH)
    with_previous = headers.select(
        parent_folder("file_path").alias("folder"), BLOCK, MONTH, "header"
    ).withColumns(
        {
            "previous_month": F.lag(MONTH).over(window),
            "previous": F.lag("header").over(window),
        }
    )

    def format_difference(left_col: str, right_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_except(left_col, right_col)), ",")

    return with_previous.filter(F.col("header") != F.col("previous")).select(
        "folder",
        BLOCK,
        MONTH,
        "previous_month",
        format_difference("header", "previous").alias("added_columns"),
        format_difference("previous", "header").alias("removed_columns"),
        (
            F.array_intersect("header", "previous")
            != F.array_intersect("previous", "header")
        ).alias("reordered"),
    )


def column_profile(archives: DataFrame) -> DataFrame:
    """Profile each source column per block: file, record, null and distinct counts, max length and inferred type.

    Records with more fields than their header are excluded. To decode each archive only once, a null sentinel
    record representing the header is prepended to each file's first chunk and used to count files.
    """
    blocks = drop_null_keys(zipped_blocks(archives), [BLOCK])
    with_header = F.concat(F.array(F.lit(None)), F.col("records"))
    records = F.when(F.col("first_record_no") == 1, with_header).otherwise(
        F.col("records")
    )
    is_header = F.col("is_header")
    value = F.col("value")
    value_counts = (
        blocks.select(BLOCK, "header", F.explode(records).alias("fields"))
        .withColumn("is_header", F.col("fields").isNull())
        .filter(is_header | (F.array_size("fields") <= F.array_size("header")))
        .select("*", F.posexplode("header").alias("at", "column_name"))
        .groupBy(BLOCK, "column_name", is_header, F.get("fields", "at").alias("value"))
        .count()
    )
    inferred_type = F.when(F.count(value) == 0, "empty")
    for type_name, pattern in _TYPE_PATTERNS.items():
        inferred_type = inferred_type.when(F.bool_and(value.rlike(pattern)), type_name)
    return value_counts.groupBy(BLOCK, "column_name").agg(
        total(F.when(is_header, F.col("count"))).alias("files"),
        total(F.when(~is_header, F.col("count"))).alias("records"),
        total(F.when(~is_header & value.isNull(), F.col("count"))).alias("null_values"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        inferred_type.otherwise("text").alias("inferred_type"),
    )


def bad_record_report(files: DataFrame) -> DataFrame:
    """List malformed records in unarchived block files by path, number and ``problem``, for the provider to fix."""
    validated_records = validate_records(
        loose_blocks(files, columns=AMOUNT_ONLY), ["file_path"], AMOUNT_ONLY
    )
    return drop_null_keys(validated_records, ["problem"]).select(
        "file_path",
        "record_no",
        "problem",
        "field_count",
        "header_count",
        F.col(VALUE).alias("raw_amount"),
    )
