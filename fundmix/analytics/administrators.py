"""Consolidate funds by administrator, netting out cross-holdings to avoid double counting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmix.columns import ADMIN, FUND, HELD_FUND, MONTH, VALUE
from fundmix.functions.amounts import sum_money
from fundmix.operators.ordering import number_within
from fundmix.operators.positions import drop_null_keys
from fundmix.operators.versions import with_registration
from fundmix.storage.scratch import Saved, self_cleaning


@self_cleaning
def administrator_consolidation(positions: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate gross and net fund value by month and administrator as of that month.

    ``internal_value`` is invested in the administrator's own funds and is excluded from ``net_value``.
    ``external_value`` is invested in any other fund that filed that month. ``place`` is the rank by net value.
    """
    holdings = Saved(
        drop_null_keys(positions)
        .groupBy(MONTH, FUND, HELD_FUND)
        .agg(F.sum(VALUE).alias(VALUE))
    ).rows
    fund_totals = holdings.groupBy(MONTH, FUND).agg(F.sum(VALUE).alias("gross"))
    filers = Saved(with_registration(fund_totals, registry, [ADMIN])).rows
    cross_holdings = (
        drop_null_keys(holdings, [HELD_FUND])
        .join(filers.select(MONTH, FUND, ADMIN), [MONTH, FUND])
        .join(
            filers.select(MONTH, FUND, ADMIN).toDF(MONTH, HELD_FUND, "held_admin"),
            [MONTH, HELD_FUND],
        )
    )
    is_internal = F.col(ADMIN).eqNullSafe(F.col("held_admin"))
    combined = filers.unionByName(cross_holdings.drop(FUND), allowMissingColumns=True)
    consolidated = (
        drop_null_keys(combined, [ADMIN])
        .groupBy(MONTH, ADMIN)
        .agg(
            F.count(FUND).alias("funds"),
            sum_money("gross").alias("gross_value"),
            sum_money(F.when(is_internal, F.col(VALUE))).alias("internal_value"),
            sum_money(F.when(~is_internal, F.col(VALUE))).alias("external_value"),
        )
    )
    netted = consolidated.withColumn(
        "net_value", F.col("gross_value") - F.col("internal_value")
    )
    return number_within(netted, MONTH, [F.desc("net_value"), ADMIN])
