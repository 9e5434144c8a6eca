"""Select and clean positions, and derive the fund directory and fund totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundmix.columns import ASSET, FUND, FUND_ID, FUND_TOTAL, NAME, SHARE, TYPE, VALUE
from fundmix.functions.amounts import AMOUNT_TYPE, sum_money, safe_divide
from fundmix.operators.skew import join_summary

# Placeholder for filings without a fund name.
MISSING_NAME = "Sem denominacao social NaN"


def select_positions(
    holdings: DataFrame,
    fund_col: str = FUND,
    name_col: str = NAME,
    type_col: str = TYPE,
    value_col: str = VALUE,
    value_type: str = AMOUNT_TYPE,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Project any holdings table onto the four analytic columns plus ``extra_cols``.

    The ``*_col`` arguments name the source columns. NaN is treated as null; any other value that
    cannot be cast to ``value_type`` fails the job instead of silently lowering a fund's total.
    """
    raw = F.col(value_col)
    [(_, raw_type)] = holdings.select(raw).dtypes
    if raw_type in ("float", "double"):
        raw = F.when(~F.isnan(raw), raw)
    cast_error = F.raise_error(
        F.concat(F.lit(f"{value_col} is no {value_type}: "), raw.cast("string"))
    )
    amount = F.coalesce(raw.try_cast(value_type), F.when(raw.isNotNull(), cast_error))
    projection = {
        FUND: F.col(fund_col),
        NAME: F.col(name_col),
        TYPE: F.col(type_col),
        VALUE: amount,
    }
    return holdings.select(
        *(column.alias(name) for name, column in projection.items()), *extra_cols
    )


def fill_fund_name(
    positions: DataFrame, placeholder: str | None = MISSING_NAME
) -> DataFrame:
    """Fill null fund names with ``placeholder``, unless it is None. Empty strings are left unchanged."""
    return positions.withColumn(NAME, F.coalesce(NAME, F.lit(placeholder)))


def drop_null_keys(df: DataFrame, keys: Sequence[str] = (FUND,)) -> DataFrame:
    """Drop rows with a null in any key. Unlike ``dropna``, the filter is pushed down to the file scan."""
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    return df


def long_positions(positions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return positions with a positive value, a non-null fund id and non-null ``keys``."""
    return drop_null_keys(positions, [FUND, *keys]).filter(F.col(VALUE) > 0)


def rename_outputs(df: DataFrame) -> DataFrame:
    """Rename the fund id and asset type columns to their published names."""
    return df.withColumnsRenamed({FUND: FUND_ID, TYPE: ASSET})


def clean_positions(positions: DataFrame) -> DataFrame:
    """Select the four analytic columns, drop null fund ids, fill null names and apply the published column names."""
    return rename_outputs(fill_fund_name(drop_null_keys(select_positions(positions))))


def fund_directory(
    positions: DataFrame, placeholder: str | None = MISSING_NAME
) -> DataFrame:
    """Return the distinct fund and name pairs. If ``placeholder`` is None, funds with only null names are omitted."""
    named = drop_null_keys(
        fill_fund_name(positions.select(FUND, NAME), placeholder), [FUND, NAME]
    )
    return rename_outputs(named.distinct())


def fund_totals(positions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the net market value and row count (``position_rows``), grouped by fund and the ``by`` columns."""
    return (
        drop_null_keys(positions)
        .groupBy(FUND, *by)
        .agg(sum_money(VALUE).alias(FUND_TOTAL), F.count("*").alias("position_rows"))
    )


def attach_fund_total(positions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the fund total to each position, dropping rows with a null fund id."""
    joined = join_summary(
        drop_null_keys(positions),
        fund_totals(positions, by),
        [FUND, *by],
        "position_rows",
    )
    return joined.select(*positions.columns, FUND_TOTAL)


def position_share(positions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the fund total and each position's share of it. A non-zero value over a zero total gives +/- infinity."""
    value = F.col(VALUE)
    signed_inf = F.when(value > 0, float("inf")).when(value < 0, float("-inf"))
    return attach_fund_total(positions, by).withColumn(
        SHARE, F.coalesce(safe_divide(value, FUND_TOTAL), signed_inf)
    )
