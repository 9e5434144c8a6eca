"""Concentration, gross exposure and limit breaches within each fund's monthly portfolio."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmix.columns import (
    BLOCK,
    CLASS,
    FUND,
    FUND_TOTAL,
    INSTRUMENT,
    ISSUER,
    MONTH,
    TYPE,
    VALUE,
)
from fundmix.functions.amounts import excess_over_fraction, sum_money, safe_divide
from fundmix.functions.months import month_index
from fundmix.operators.allocation import (
    TYPE_VALUE,
    largest_type,
    monthly_portfolios,
    positive_types,
    with_fund_total,
)
from fundmix.operators.positions import drop_null_keys
from fundmix.operators.skew import prepare_for_skew_join
from fundmix.operators.versions import declared_net_assets, with_registration

GOVERNMENT_BONDS_BLOCK = 1


def fund_concentration(positions: DataFrame) -> DataFrame:
    """Compute the Herfindahl index and entropy of each fund-month over its net long asset types."""
    weight = safe_divide(TYPE_VALUE, FUND_TOTAL)
    hhi = F.sum(weight * weight)
    return (
        with_fund_total(positive_types(positions), [MONTH])
        .groupBy(FUND, MONTH)
        .agg(
            F.count("*").cast("int").alias("type_count"),
            hhi.alias("hhi"),
            (1 / hhi).alias("effective_types"),
            (0.0 - F.sum(weight * F.ln(weight))).alias("entropy"),
            largest_type().alias("top_type"),
            F.max(weight).alias("top_weight"),
        )
    )


def issuer_concentration(
    positions: DataFrame, declarations: DataFrame, limit: Decimal = Decimal("0.2")
) -> DataFrame:
    """Return single-issuer exposures above ``limit`` of declared net assets, excluding government bonds."""
    exposures = (
        drop_null_keys(positions, [FUND, ISSUER])
        .filter(F.col(BLOCK) != GOVERNMENT_BONDS_BLOCK)
        .groupBy(FUND, MONTH, ISSUER)
        .agg(
            sum_money(VALUE).alias("exposure"),
            F.count_distinct(INSTRUMENT).alias("instruments"),
        )
    )
    net_assets = F.col("net_assets")
    exposure_share = safe_divide("exposure", net_assets).alias("exposure_share")
    return (
        exposures.join(
            prepare_for_skew_join(
                declared_net_assets(declarations).filter(net_assets > 0)
            ),
            [FUND, MONTH],
        )
        .filter(excess_over_fraction(F.col("exposure"), F.lit(limit), net_assets) > 0)
        .select(
            FUND, MONTH, ISSUER, "exposure", net_assets, exposure_share, "instruments"
        )
    )


def long_short_exposure(positions: DataFrame) -> DataFrame:
    """Compute long and short exposure per asset type as shares of gross fund value, which hedges do not offset."""
    value = F.col(VALUE)
    long = F.col("long_value")
    short = F.col("short_value")
    exposures = (
        drop_null_keys(positions)
        .groupBy(FUND, MONTH, TYPE)
        .agg(
            sum_money(F.when(value > 0, value)).alias("long_value"),
            sum_money(F.when(value < 0, -value)).alias("short_value"),
        )
        .withColumn("gross", F.sum(long + short).over(Window.partitionBy(FUND, MONTH)))
    )
    shares = {
        "gross_share": safe_divide(long + short, "gross"),
        "net_share": safe_divide(long - short, "gross"),
    }
    return drop_null_keys(exposures, [TYPE]).withColumns(shares).drop("gross")


def limit_breaches(
    positions: DataFrame, registry: DataFrame, limits: DataFrame
) -> DataFrame:
    """Return each fund's monthly breaches of its class limits, with a running count of consecutive months.

    Only months with a positive total are checked. Bounds are cross-multiplied to keep the comparisons exact.
    """
    portfolios = with_registration(
        monthly_portfolios(positions).filter(F.col(FUND_TOTAL) > 0), registry, [CLASS]
    )
    value = F.zeroifnull(F.try_element_at("type_values", TYPE))
    fund_total = F.col(FUND_TOTAL)
    over_min, over_max = (
        excess_over_fraction(value, F.col(bound), fund_total)
        for bound in ("min_share", "max_share")
    )
    breach_side = F.when(over_min < 0, "below").when(over_max > 0, "above")
    limit_checks = portfolios.join(limits, CLASS).select(
        FUND,
        MONTH,
        "limit_id",
        TYPE,
        safe_divide(value, fund_total).alias("share"),
        breach_side.alias("side"),
    )
    month_idx = month_index(F.col(MONTH))
    window = Window.partitionBy(FUND, "limit_id").orderBy(MONTH)
    run_start = F.when(
        ~F.equal_null(F.lag(month_idx).over(window), month_idx - 1), month_idx
    )
    breaches = drop_null_keys(limit_checks, ["side"]).withColumn("run_start", run_start)
    return breaches.withColumn(
        "months_running", month_idx - F.max("run_start").over(window) + 1
    ).drop("run_start")
