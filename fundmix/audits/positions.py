"""Audit position rows for invalid shares, duplicates, fund ID variants, text variants and price outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmix.columns import (
    DESCRIPTION,
    FUND,
    FUND_TOTAL,
    INSTRUMENT,
    MONTH,
    NAME,
    QUANTITY,
    RECEIVED_AT,
    TYPE,
    VALUE,
)
from fundmix.functions.amounts import sum_money, safe_divide
from fundmix.functions.labels import extract_digits, standardize_label
from fundmix.operators.median import exact_median
from fundmix.operators.positions import drop_null_keys, fund_totals
from fundmix.operators.sizing import estimate_task_count
from fundmix.operators.skew import join_summary

_DIGEST_LENGTH = 64


def share_sum_audit(positions: DataFrame) -> DataFrame:
    """Return fund-months whose shares do not sum to 1 or fall outside [0, 1], with the reason."""
    per_type = (
        drop_null_keys(positions)
        .groupBy(FUND, MONTH, TYPE)
        .agg(
            F.sum(VALUE).alias("value"),
            F.count_if(F.col(VALUE).isNull()).alias("null_values"),
        )
    )
    is_untyped = F.col(TYPE).isNull()
    per_fund = per_type.groupBy(FUND, MONTH).agg(
        sum_money("value").alias("total_value"),
        sum_money(F.when(is_untyped, F.col("value"))).alias("untyped_value"),
        F.min(F.when(~is_untyped, F.col("value"))).alias("least_typed"),
        F.sum("null_values").alias("null_value_rows"),
    )
    finding = (
        F.when(F.col("total_value") == 0, "zero_total")
        .when(F.col("total_value") < 0, "negative_total")
        .when(F.col("untyped_value") != 0, "untyped_value")
        .when(F.col("least_typed") < 0, "negative_share")
    )
    share_sum = safe_divide(
        F.col("total_value") - F.col("untyped_value"), "total_value"
    ).alias("share_sum")
    return per_fund.filter(finding.isNotNull()).select(
        FUND,
        MONTH,
        finding.alias("finding"),
        "total_value",
        "untyped_value",
        share_sum,
        "null_value_rows",
    )


def duplicate_positions(positions: DataFrame) -> DataFrame:
    """Return the extra rows and value that duplicates add per fund-month, ignoring ``received_at`` when matching."""
    # Hash long descriptions to reduce shuffle size. Unhashed ones are too short to collide with a SHA-256 digest.
    description = F.col(DESCRIPTION)
    desc_key = F.when(
        F.octet_length(description) < _DIGEST_LENGTH, description
    ).otherwise(F.sha2(description, 256))
    df = drop_null_keys(positions).drop(RECEIVED_AT).withColumn(DESCRIPTION, desc_key)
    row_count = F.col("count")
    # Repartition first: most rows are unique, so map-side aggregation would hold a whole input split in memory.
    return (
        df.repartition(estimate_task_count(positions), *df.columns)
        .groupBy(*df.columns)
        .agg(F.count("*").alias("count"), F.sum(VALUE).alias("all_copies"))
        .groupBy(FUND, MONTH)
        .agg(
            F.sum(row_count).alias("position_rows"),
            F.sum(row_count - 1).alias("surplus_rows"),
            sum_money("all_copies").alias("total_value"),
            sum_money(F.col("all_copies") - F.col(VALUE)).alias("surplus_value"),
            F.max(row_count).alias("max_copies"),
        )
        .filter(F.col("surplus_rows") > 0)
    )


def fund_id_variants(positions: DataFrame) -> DataFrame:
    """Return all variants of tax IDs that appear in multiple formats, with the most frequent as the preferred ID."""
    id_totals = fund_totals(positions.filter(F.col(FUND).rlike("[0-9]"))).withColumn(
        "id_digits", extract_digits(FUND)
    )
    id_window = Window.partitionBy("id_digits")
    preferred_id = F.min_by(FUND, F.struct(-F.col("position_rows"), FUND)).over(
        id_window
    )
    return (
        id_totals.withColumns(
            {"preferred_id": preferred_id, "variants": F.count("*").over(id_window)}
        )
        .filter(F.col("variants") > 1)
        .select(
            FUND,
            "id_digits",
            "preferred_id",
            "position_rows",
            F.col(FUND_TOTAL).alias("total_value"),
        )
    )


def normalized_text_counts(
    positions: DataFrame, columns: Sequence[str] = (TYPE, NAME, DESCRIPTION)
) -> DataFrame:
    """Return each column's distinct non-null values with their normalized form and row count."""
    texts = drop_null_keys(
        positions.unpivot([], list(columns), "source_column", "raw_text"), ["raw_text"]
    )
    counts = texts.groupBy("source_column", "raw_text").agg(
        F.count("*").alias("row_count")
    )
    return counts.select(
        "source_column",
        "raw_text",
        standardize_label("raw_text").alias("folded_text"),
        "row_count",
    )


def price_outliers(
    positions: DataFrame, tolerance: float = 0.2, min_peers: int = 5
) -> DataFrame:
    """Return positions whose unit price is outside a relative ``tolerance`` of the instrument's monthly median."""
    unit_prices = (
        drop_null_keys(positions, [FUND, INSTRUMENT])
        .filter((F.col(VALUE) != 0) & (F.col(QUANTITY) != 0))
        .select(
            FUND,
            MONTH,
            INSTRUMENT,
            VALUE,
            safe_divide(VALUE, QUANTITY).alias("unit_price"),
        )
    )
    peer_stats = (
        exact_median(unit_prices, [INSTRUMENT, MONTH], "unit_price")
        .withColumnsRenamed({"median": "median_price", "observations": "peer_rows"})
        .filter(F.col("peer_rows") >= min_peers)
    )
    median = F.col("median_price")
    return (
        join_summary(unit_prices, peer_stats, [INSTRUMENT, MONTH], "peer_rows")
        .filter(F.abs(F.col("unit_price") - median) > tolerance * F.abs(median))
        .select(*unit_prices.columns, "median_price", "peer_rows")
    )
