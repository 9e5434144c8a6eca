"""Next-month weight forecasts from a first-order autoregression per asset type."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmix.columns import FUND, MONTH, TYPE
from fundmix.functions.months import shift_month
from fundmix.operators.allocation import long_weights
from fundmix.operators.skew import prepare_for_skew_join

# Below either threshold no regression is fitted, and the forecast falls back to the current weight.
MIN_PAIRS = 10
MIN_VARIANCE = 1e-9


def allocation_forecast(positions: DataFrame) -> DataFrame:
    """Return next month's ``forecast_weight`` for each asset type in a fund's latest month.

    For each type, a least-squares regression predicts a fund's weight one calendar month later from its current
    weight. The target is zero if the fund then filed without the type. Forecasts are clipped to 0..1 but not
    renormalized.
    """
    next_month = shift_month(F.col(MONTH), 1)
    weight = F.col("weight")
    next_weight = F.col("later")
    fund_type_window = Window.partitionBy(FUND, TYPE).orderBy(MONTH)
    lead_weight = F.when(
        F.lead(MONTH).over(fund_type_window) == next_month,
        F.lead(weight).over(fund_type_window),
    ).otherwise(0.0)
    weights = long_weights(positions, [MONTH]).withColumn(
        "filed", F.collect_set(MONTH).over(Window.partitionBy(FUND))
    )

    pairs = weights.withColumn("later", lead_weight).filter(
        F.array_contains("filed", next_month)
    )
    can_fit = (F.count("*") >= MIN_PAIRS) & (F.var_pop(weight) >= MIN_VARIANCE)
    coefficients = pairs.groupBy(TYPE).agg(
        F.count("*").alias("pairs"),
        F.when(can_fit, F.regr_slope(next_weight, weight)).alias("slope"),
        F.regr_intercept(next_weight, weight).alias("intercept"),
    )

    forecast = F.coalesce(F.col("intercept") + F.col("slope") * weight, weight)
    latest = weights.filter(F.col(MONTH) == F.array_max("filed"))
    return latest.join(prepare_for_skew_join(coefficients), TYPE, "left").select(
        FUND,
        TYPE,
        MONTH,
        weight,
        F.zeroifnull("pairs").alias("training_pairs"),
        F.least(F.greatest(forecast, F.lit(0.0)), F.lit(1.0)).alias("forecast_weight"),
    )
