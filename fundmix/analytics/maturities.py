"""Maturity profile of each fund's holdings, based on the maturity dates in the source archives."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundmix.columns import FUND, MATURITY, MONTH, VALUE
from fundmix.functions.amounts import sum_money, safe_divide
from fundmix.functions.months import month_to_date
from fundmix.operators.positions import drop_null_keys
from fundmix.sources.blocks import filter_complete_archives, union_blocks, zipped_blocks

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def maturity_ladder(
    archives: DataFrame, short_days: int = 365, medium_days: int = 1825
) -> DataFrame:
    """Compute value, share and the value-weighted mean term of long positions per fund, month and ``band``.

    The term is the number of days from month end to maturity. Bands are 'due' (zero or less), 'short' (up to
    ``short_days``), 'medium' (up to ``medium_days``), 'long' (beyond that) and 'undated' (no valid date).
    Unreadable archives and archives with a missing block are skipped entirely, and malformed records are dropped.
    """
    columns = [name.upper() for name in (FUND, VALUE, MATURITY)]
    holdings = drop_null_keys(
        union_blocks(
            filter_complete_archives(zipped_blocks(archives, columns=columns)), columns
        )
    )
    maturity = F.when(
        F.col(MATURITY).rlike(_DATE_PATTERN), F.col(MATURITY).try_cast("date")
    )
    term = F.col("term")
    long_value = F.when(F.col(VALUE) > 0, F.col(VALUE))
    band = (
        F.when(term.isNull(), "undated")
        .when(term <= 0, "due")
        .when(term <= short_days, "short")
    )
    bands = (
        holdings.withColumn(
            "term", F.datediff(maturity, F.last_day(month_to_date(F.col(MONTH), 1)))
        )
        .groupBy(
            FUND,
            MONTH,
            band.when(term <= medium_days, "medium").otherwise("long").alias("band"),
        )
        .agg(
            sum_money(VALUE).alias("band_value"),
            safe_divide(F.sum(long_value * term), F.sum(long_value)).alias("mean"),
        )
    )
    share = safe_divide(
        "band_value", F.sum("band_value").over(Window.partitionBy(FUND, MONTH))
    )
    return bands.select(
        FUND,
        MONTH,
        "band",
        "band_value",
        share.alias("share"),
        F.col("mean").alias("mean_term"),
    )
