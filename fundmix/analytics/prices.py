"""Price-based analytics: attribution of allocation changes and portfolio risk by historical simulation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmix.columns import FUND, HELD_FUND, INSTRUMENT, MONTH, QUANTITY, TYPE, VALUE
from fundmix.functions.amounts import sum_money, safe_divide, total
from fundmix.functions.months import month_index, shift_month
from fundmix.operators.median import exact_median
from fundmix.operators.positions import drop_null_keys
from fundmix.operators.sizing import estimate_task_count
from fundmix.operators.skew import prepare_for_skew_join


def allocation_attribution(positions: DataFrame) -> DataFrame:
    """Decompose each asset type's month-over-month share change into a ``price_effect`` and a ``trade_effect``.

    The previous portfolio is revalued at the fund's own reported prices for the current month. The resulting share
    change is the price effect, and the residual is the trade effect. Only holdings priced in both months are
    revalued. Both months must have a nonzero total, and the effects are null if the revalued total is zero.
    """

    def when_offset(month_offset: int, column: Column) -> Column:
        return F.when(F.col("ahead") == month_offset, column)

    # Each row is used twice: as its own month's value and as the next month's baseline.
    # Holding keys are nearly unique, so repartition first: map-side aggregation would hold a whole split in memory.
    holdings = (
        drop_null_keys(positions)
        .repartition(
            estimate_task_count(positions, weight=2), FUND, TYPE, INSTRUMENT, HELD_FUND
        )
        .withColumn("ahead", F.explode(F.lit([0, 1])))
        .groupBy(
            FUND,
            shift_month(F.col(MONTH), F.col("ahead")).alias(MONTH),
            TYPE,
            INSTRUMENT,
            HELD_FUND,
        )
        .agg(
            total(when_offset(1, F.col(VALUE))).alias("before"),
            total(when_offset(0, F.col(VALUE))).alias("after"),
            F.sum(when_offset(1, F.col(QUANTITY))).alias("units_before"),
            F.sum(when_offset(0, F.col(QUANTITY))).alias("units_after"),
            F.bool_and(F.col(VALUE).isNotNull() & F.col(QUANTITY).isNotNull()).alias(
                "is_stated"
            ),
        )
    )
    has_identifier = F.coalesce(INSTRUMENT, HELD_FUND).isNotNull()
    is_priced = (
        has_identifier
        & F.col("is_stated")
        & (F.col("units_before") != 0)
        & (F.col("units_after") != 0)
    )
    # The revalued amount is the current value, kept exact, plus the value of the units sold since last month.
    sold_value = F.col("after").cast("double") * safe_divide(
        F.col("units_before") - F.col("units_after"), "units_after"
    )
    type_values = holdings.groupBy(FUND, MONTH, TYPE).agg(
        F.sum("before").alias("before"),
        F.sum("after").alias("after"),
        F.sum(F.when(is_priced, F.col("after")).otherwise(F.col("before"))).alias(
            "kept"
        ),
        total(F.when(is_priced, sold_value)).alias("sold"),
    )
    window = Window.partitionBy(FUND, MONTH)
    totals = type_values.withColumns(
        {f"all_{name}": F.sum(name).over(window) for name in type_values.columns[3:]}
    )
    revalued, revalued_total = (
        F.col(f"{prefix}kept").cast("double") + F.col(f"{prefix}sold")
        for prefix in ("", "all_")
    )
    share_before = safe_divide("before", "all_before")
    share_after = safe_divide("after", "all_after")
    share_revalued = F.when(
        F.abs(revalued_total) >= 0.005, safe_divide(revalued, revalued_total)
    )
    return drop_null_keys(
        totals.filter("all_before != 0 AND all_after != 0"), [TYPE]
    ).select(
        FUND,
        MONTH,
        TYPE,
        share_before.alias("share_before"),
        share_after.alias("share_after"),
        (share_revalued - share_before).alias("price_effect"),
        (share_after - share_revalued).alias("trade_effect"),
    )


def portfolio_risk(positions: DataFrame, lookback_months: int = 12) -> DataFrame:
    """Estimate each monthly portfolio's risk by historical simulation over the trailing ``lookback_months``.

    An instrument's price is its monthly median across all funds, and its return is zero where a price is missing.
    Each month after the table's first is a scenario, and a portfolio needs at least two. ``undiversified_volatility``
    sums the standalone instrument volatilities, so its excess over ``volatility`` is the diversification benefit.
    """
    valid_positions = drop_null_keys(positions)
    lags = range(lookback_months)
    first_month_idx = (
        valid_positions.agg(F.min(month_index(F.col(MONTH)))).first()[0] or 0
    )
    num_scenarios = F.least(
        month_index(F.col(MONTH)) - first_month_idx, F.lit(lookback_months)
    )
    holdings = drop_null_keys(valid_positions, [INSTRUMENT])
    exposures = (
        holdings.filter(num_scenarios >= 2)
        .groupBy(FUND, MONTH, INSTRUMENT)
        .agg(total(VALUE).alias("exposure"))
    )
    histories = _build_return_histories(holdings, lookback_months).filter(
        num_scenarios >= 2
    )
    histories = histories.withColumn(
        "deviation", _array_stddev(F.slice("returns", 1, num_scenarios))
    )

    exposure = F.col("exposure").cast("double")
    portfolios = (
        exposures.join(prepare_for_skew_join(histories), [INSTRUMENT, MONTH], "left")
        .groupBy(FUND, MONTH)
        .agg(
            sum_money(F.when(F.col("is_priced"), F.abs("exposure"))).alias(
                "priced_exposure"
            ),
            F.array(*(total(exposure * F.col("returns")[lag]) for lag in lags)).alias(
                "gains"
            ),
            total(F.abs(exposure) * F.col("deviation")).alias(
                "undiversified_volatility"
            ),
        )
    )
    gains = F.slice("gains", 1, num_scenarios)
    return portfolios.select(
        FUND,
        MONTH,
        num_scenarios.alias("scenarios"),
        "priced_exposure",
        (F.array_min(gains) + 0.0).alias("worst_gain"),
        _array_stddev(gains).alias("volatility"),
        "undiversified_volatility",
    )


def _build_return_histories(holdings: DataFrame, lookback_months: int) -> DataFrame:
    """Build an ``is_priced`` flag and trailing ``returns``, most recent first, per instrument and month."""
    quotes = holdings.select(
        INSTRUMENT, MONTH, safe_divide(VALUE, QUANTITY).alias("price")
    ).filter("price > 0")
    lags = list(range(lookback_months + 1))
    lagged_prices = exact_median(quotes, [INSTRUMENT, MONTH], "price").withColumn(
        "lag", F.explode(F.lit(lags))
    )
    prices = [F.max(F.when(F.col("lag") == lag, F.col("median"))) for lag in lags]
    returns = F.array(
        *(
            F.coalesce(curr / prev - 1, F.lit(0.0))
            for curr, prev in zip(prices, prices[1:])
        )
    )
    by_as_of_month = lagged_prices.groupBy(
        INSTRUMENT, shift_month(F.col(MONTH), F.col("lag")).alias(MONTH)
    )
    return by_as_of_month.agg(
        prices[0].isNotNull().alias("is_priced"), returns.alias("returns")
    )


def _array_stddev(values: Column) -> Column:
    """Return the sample standard deviation of an array of at least two numbers."""
    count, zero = F.array_size(values), F.lit(0.0)

    def sum_squared_deviations(values_sum: Column) -> Column:
        return F.aggregate(
            values, zero, lambda acc, x: acc + (x - values_sum / count) ** 2
        )

    return F.sqrt(
        F.aggregate(values, zero, lambda acc, x: acc + x, sum_squared_deviations)
        / (count - 1)
    )
