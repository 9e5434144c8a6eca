"""Monthly asset type sums aggregated over year-to-date or trailing windows.

For every month a fund filed, both return the type sums over the window and ``months_pooled``, the number
of filed months in it. A type stays in the result while it is in the window, even if it is no longer held.
This takes one shuffle by fund, and each fund's row count is bounded by its months times its types.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundmix.columns import FUND, MONTH, TYPE
from fundmix.functions.months import month_from_index, month_index, month_to_year
from fundmix.operators.allocation import TYPE_VALUE
from fundmix.operators.sizing import estimate_task_count

_MEASURES = (TYPE_VALUE, "has_long", "has_short")


def _fill_missing_months(sums: DataFrame, last_window_end: Column) -> DataFrame:
    """Add rows with null measures for filed months in which a type is absent but still within the window.

    ``index`` numbers the months consecutively. ``last_window_end`` is the last index whose window includes a row.
    """
    index = F.col("index")
    next_index = F.lead(index).over(Window.partitionBy(FUND, TYPE).orderBy(index))
    spans = (
        sums.withColumn("index", month_index(F.col(MONTH)))
        .withColumn("filed", F.collect_set(index).over(Window.partitionBy(FUND)))
        .withColumn("through", F.least(last_window_end, next_index - 1))
    )
    window_ends = F.filter(
        "filed", lambda month: month.between(index, F.col("through"))
    )
    return spans.select("*", F.explode(window_ends).alias("pool")).select(
        FUND,
        month_from_index(F.col("pool")).alias(MONTH),
        TYPE,
        F.col("pool").alias("index"),
        "filed",
        *(
            F.when(F.col("pool") == index, F.col(measure)).alias(measure)
            for measure in _MEASURES
        ),
    )


def year_to_date_sums(monthly_sums: DataFrame) -> DataFrame:
    """Compute cumulative sums per fund and asset type, resetting each January."""
    by_fund = monthly_sums.repartition(
        estimate_task_count(monthly_sums, weight=2), FUND
    )
    filled = _fill_missing_months(
        by_fund, month_to_year(F.col(MONTH)) * 12 + 11
    ).withColumn("year", month_to_year(F.col(MONTH)))
    ytd_window = Window.partitionBy(FUND, TYPE, "year").orderBy("index")
    return filled.select(
        FUND,
        MONTH,
        TYPE,
        F.sum(TYPE_VALUE).over(ytd_window).alias(TYPE_VALUE),
        F.bool_or("has_long").over(ytd_window).alias("has_long"),
        F.bool_or("has_short").over(ytd_window).alias("has_short"),
        F.dense_rank()
        .over(Window.partitionBy(FUND, "year").orderBy("index"))
        .alias("months_pooled"),
    )


def trailing_sums(monthly_sums: DataFrame, months: int) -> DataFrame:
    """Compute rolling sums over the last ``months`` calendar months, including the current one."""
    filled = _fill_missing_months(monthly_sums, F.col("index") + months - 1)
    months_in_window = F.filter(
        "filed", lambda month: (F.col("index") - month).between(0, months - 1)
    )
    # Subtracting two running sums keeps the cost independent of the window length.
    running_window = Window.partitionBy(FUND, TYPE).orderBy("index")
    expired_sum = F.sum(TYPE_VALUE).over(
        running_window.rangeBetween(Window.unboundedPreceding, -months)
    )
    rolling_sum = F.sum(TYPE_VALUE).over(running_window) - F.zeroifnull(expired_sum)
    with_counts = filled.withColumn("months_pooled", F.array_size(months_in_window))
    return with_counts.select(
        FUND, MONTH, TYPE, rolling_sum.alias(TYPE_VALUE), "months_pooled"
    )
