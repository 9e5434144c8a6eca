"""Month-over-month trends in fund allocations and holdings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmix.columns import FUND, FUND_TOTAL, INSTRUMENT, MONTH, QUANTITY, TYPE, YEAR
from fundmix.functions.amounts import MONEY_TYPE, safe_divide
from fundmix.functions.months import shift_month, month_to_year
from fundmix.operators.allocation import (
    TYPE_VALUE,
    explode_portfolios,
    largest_type,
    monthly_portfolios,
    monthly_sums,
    positive_types,
    with_fund_total,
)
from fundmix.operators.pooling import trailing_sums
from fundmix.operators.positions import drop_null_keys
from fundmix.operators.skew import prepare_for_skew_join


def _lag_by_fund(column: str) -> Column:
    """Return the column's value from the fund's previous row. Assumes one row per fund and month."""
    return F.lag(column).over(Window.partitionBy(FUND).orderBy(MONTH))


def _is_consecutive_month() -> Column:
    """Check whether the fund's previous row is from the preceding calendar month."""
    return _lag_by_fund(MONTH) == shift_month(F.col(MONTH), -1)


def pooled_versus_mean(positions: DataFrame) -> DataFrame:
    """Compute the value-weighted share and the mean, min and max monthly share per fund, year and asset type.

    Only months with a positive total are included. A type not held in one of those months has a share of zero.
    """
    fund_year_window = Window.partitionBy(FUND, YEAR)
    portfolios = (
        monthly_portfolios(positions)
        .filter(F.col(FUND_TOTAL) > 0)
        .withColumn(YEAR, month_to_year(F.col(MONTH)))
        .withColumn("months_counted", F.count("*").over(fund_year_window).cast("int"))
        .withColumn("year_total", F.sum(FUND_TOTAL).over(fund_year_window))
    )
    zero_if_absent = F.when(F.count("*") < F.col("months_counted"), 0.0)
    return (
        explode_portfolios(portfolios)
        .groupBy(FUND, YEAR, TYPE, "months_counted")
        .agg(
            safe_divide(F.sum(TYPE_VALUE), F.max("year_total")).alias("pooled_share"),
            safe_divide(F.sum("share"), "months_counted").alias("mean_share"),
            F.least(F.min("share"), zero_if_absent).alias("min_share"),
            F.greatest(F.max("share"), zero_if_absent).alias("max_share"),
        )
    )


def rolling_allocation(positions: DataFrame, lookback_months: int = 12) -> DataFrame:
    """Compute each filed fund-month's allocation over a rolling window of ``lookback_months`` calendar months."""
    rolling_sums = with_fund_total(
        trailing_sums(monthly_sums(positions), lookback_months), [MONTH]
    )
    return drop_null_keys(rolling_sums.filter(F.col(FUND_TOTAL) != 0), [TYPE]).select(
        FUND,
        MONTH,
        TYPE,
        F.col(TYPE_VALUE).cast(MONEY_TYPE).alias("pooled_value"),
        safe_divide(TYPE_VALUE, FUND_TOTAL).alias("share"),
        "months_pooled",
    )


def allocation_drift(positions: DataFrame) -> DataFrame:
    """Compute drift from each fund's previous allocation as half the sum of absolute share changes.

    Months with a zero fund total have no shares and are skipped.
    """
    shares = F.transform_values(
        "type_values", lambda _, value: safe_divide(value, FUND_TOTAL)
    )
    with_previous = (
        monthly_portfolios(positions)
        .filter(F.col(FUND_TOTAL) != 0)
        .select(FUND, MONTH, shares.alias("now"))
        .withColumns(
            {"previous_month": _lag_by_fund(MONTH), "then": _lag_by_fund("now")}
        )
    )
    abs_changes = F.map_zip_with(
        "now",
        "then",
        lambda _, curr, prev: F.abs(F.zeroifnull(curr) - F.zeroifnull(prev)),
    )
    current_types = F.map_keys("now")
    previous_types = F.map_keys("then")
    return drop_null_keys(with_previous, ["previous_month"]).select(
        FUND,
        MONTH,
        "previous_month",
        (
            F.aggregate(F.map_values(abs_changes), F.lit(0.0), lambda acc, x: acc + x)
            / 2
        ).alias("drift"),
        F.array_size(F.array_except(current_types, previous_types)).alias(
            "types_added"
        ),
        F.array_size(F.array_except(previous_types, current_types)).alias(
            "types_dropped"
        ),
    )


def holding_changes(positions: DataFrame) -> DataFrame:
    """Return the holdings each fund opened, closed, increased or reduced between consecutive monthly filings."""
    filings = drop_null_keys(positions).select(FUND, MONTH).distinct()
    consecutive_filings = (
        filings.withColumn("follows", _is_consecutive_month())
        .filter("follows")
        .drop("follows")
    )
    # Each row is used twice: as its own month's quantity and as the next month's baseline.
    month_offset = F.col("ahead")
    quantity = F.zeroifnull(QUANTITY)
    holdings = (
        drop_null_keys(positions, [FUND, INSTRUMENT])
        .withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(FUND, shift_month(F.col(MONTH), month_offset).alias(MONTH), INSTRUMENT)
        .agg(
            F.sum(F.when(month_offset == 1, quantity))
            .cast("decimal(38,4)")
            .alias("quantity_before"),
            F.sum(F.when(month_offset == 0, quantity))
            .cast("decimal(38,4)")
            .alias("quantity_after"),
        )
    )
    before = F.col("quantity_before")
    after = F.col("quantity_after")
    change_type = (
        F.when(before.isNull(), "opened")
        .when(after.isNull(), "closed")
        .when(after > before, "increased")
    )
    return (
        holdings.filter(~before.eqNullSafe(after))
        .join(prepare_for_skew_join(consecutive_filings), [FUND, MONTH])
        .select(
            FUND,
            MONTH,
            INSTRUMENT,
            change_type.otherwise("reduced").alias("change"),
            before,
            after,
        )
    )


def dominant_type_transitions(positions: DataFrame) -> DataFrame:
    """Compute month-over-month transition counts, fund counts and probabilities for funds' largest asset type."""
    dominant_types = (
        positive_types(positions)
        .groupBy(FUND, MONTH)
        .agg(largest_type().alias("to_type"))
    )
    transitions = dominant_types.withColumns(
        {"from_type": _lag_by_fund("to_type"), "follows": _is_consecutive_month()}
    )
    transition_counts = (
        transitions.filter("follows")
        .groupBy(FUND, "from_type", "to_type")
        .count()
        .groupBy("from_type", "to_type")
        .agg(F.sum("count").alias("transitions"), F.count("*").alias("funds"))
    )
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_type"))
    return transition_counts.withColumn(
        "probability", safe_divide("transitions", outgoing_total)
    )
