"""Audit fund filings against the calendar, the registry, declared net assets and amendments."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmix.columns import FUND, FUND_TOTAL, MONTH, TYPE, VALUE
from fundmix.functions.amounts import (
    MONEY_TYPE,
    excess_over_fraction,
    sum_money,
    safe_divide,
)
from fundmix.functions.months import month_from_index, month_index
from fundmix.operators.allocation import TYPE_VALUE, sum_by_type
from fundmix.operators.positions import drop_null_keys, fund_totals
from fundmix.operators.versions import (
    declared_net_assets,
    in_period,
    registration_periods,
    winning_amendments,
)
from fundmix.operators.vocabulary import distinct_months

# Registry status values for active and closed funds.
ACTIVE, CLOSED = "ATIVO", "ENCERRADO"


def filing_gaps(positions: DataFrame) -> DataFrame:
    """Return each range of missing months between a fund's first filing and the latest month in the table."""
    end_index = positions.agg(month_index(F.max(MONTH)) + 1).scalar()
    filed = (
        drop_null_keys(positions)
        .select(FUND, MONTH)
        .distinct()
        .withColumn("index", month_index(F.col(MONTH)))
    )
    with_next = filed.withColumn(
        "next", F.lead("index").over(Window.partitionBy(FUND).orderBy("index"))
    )
    start = F.col("index") + 1
    stop = F.coalesce("next", end_index)
    gaps = with_next.select(
        FUND,
        month_from_index(start).alias("gap_start"),
        month_from_index(stop - 1).alias("gap_end"),
        (stop - start).alias("months_missing"),
        F.col("next").isNotNull().alias("resumed"),
    )
    return gaps.filter(F.col("months_missing") > 0)


def registry_coverage(positions: DataFrame, registry: DataFrame) -> DataFrame:
    """Return fund-months where filings and registry status disagree, with the registry entry in effect."""
    months = F.lit(distinct_months(positions)).cast("array<int>")
    registered = registration_periods(registry, ["registry_id", "situacao"]).select(
        FUND,
        F.explode(F.filter(months, in_period)).alias(MONTH),
        "registry_id",
        "situacao",
    )
    filings = (
        drop_null_keys(positions)
        .select(FUND, MONTH)
        .distinct()
        .withColumn("filed", F.lit(True))
    )
    has_filed = F.col("filed").isNotNull()
    status = F.col("situacao")
    finding = (
        F.when(F.col("registry_id").isNull(), "not_registered")
        .when(has_filed & (status == CLOSED), "closed_but_filed")
        .when(~has_filed & (status == ACTIVE), "active_not_filed")
    )
    joined = filings.join(registered, [FUND, MONTH], "full")
    return joined.filter(finding.isNotNull()).select(
        FUND, MONTH, finding.alias("finding"), "registry_id"
    )


def net_asset_reconciliation(
    positions: DataFrame, declarations: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Reconcile each fund-month's portfolio total with its declared net assets, within a relative tolerance."""
    totals = fund_totals(positions, [MONTH]).select(
        FUND, MONTH, F.col(FUND_TOTAL).alias("portfolio_value")
    )
    portfolio = F.col("portfolio_value")
    declared = F.col("net_assets")
    status = (
        F.when(portfolio.isNull(), "no_portfolio")
        .when(declared.isNull(), "no_declaration")
        .when(
            excess_over_fraction(
                F.abs(portfolio - declared), F.lit(tolerance), F.abs(declared)
            )
            <= 0,
            "matched",
        )
        .otherwise("mismatched")
    )
    joined = totals.join(declared_net_assets(declarations), [FUND, MONTH], "full")
    return joined.withColumns(
        {"difference": (portfolio - declared).cast(MONEY_TYPE), "status": status}
    )


def amendment_impact(positions: DataFrame, filings: DataFrame) -> DataFrame:
    """Return the value and share before and after the effective amendment, for each asset type it revalues."""
    amended = filings.select(FUND, MONTH).distinct()
    before = (
        sum_by_type(positions, [MONTH])
        .join(amended, [FUND, MONTH], "semi")
        .select(FUND, MONTH, TYPE, TYPE_VALUE)
    )
    after = winning_amendments(filings).select(
        FUND, MONTH, "filing_id", F.inline_outer("holdings")
    )
    type_totals = (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy(FUND, MONTH, TYPE)
        .agg(
            F.max("filing_id").alias("filing_id"),
            sum_money(TYPE_VALUE).alias("value_before"),
            sum_money(VALUE).alias("value_after"),
        )
    )
    portfolio_window = Window.partitionBy(FUND, MONTH)
    with_shares = type_totals.withColumns(
        {
            "filing_id": F.max("filing_id").over(portfolio_window),
            "share_before": safe_divide(
                "value_before", F.sum("value_before").over(portfolio_window)
            ),
            "share_after": safe_divide(
                "value_after", F.sum("value_after").over(portfolio_window)
            ),
        }
    )
    return drop_null_keys(with_shares, [TYPE]).filter(
        F.col("value_before") != F.col("value_after")
    )
