"""Sums and shares of market values.

Values are summed as exact decimals and divided once, as doubles. Decimal division would limit
every share to a few digits of precision.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(20,2)"
MONEY_TYPE = "decimal(38,2)"

# Amount format in the source files: optional minus sign, 1 to 18 digits, at most two decimal places.
_AMOUNT_PATTERN = r"\A-?[0-9]{1,18}(\.[0-9]{1,2})?\z"


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def total(column: Column | str) -> Column:
    """Return the signed sum, treating nulls as zero so that an all-null group sums to zero."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_money(column: Column | str) -> Column:
    """Return :func:`total` cast to ``MONEY_TYPE``, the output type for monetary sums."""
    return total(column).cast(MONEY_TYPE)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null for a zero denominator and normalizing -0.0 to 0.0."""
    return (
        F.try_divide(
            _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
        )
        + 0.0
    )


def excess_over_fraction(amount: Column, fraction: Column, base: Column) -> Column:
    """Return ``amount - fraction * base``, exact for fractions with up to four decimal places.

    Check the sign of the result instead of comparing directly, where Spark would first reduce the product to cents.
    """
    return amount - fraction * base


def share(
    group_value: Column | str,
    fund_total: Column | str,
    has_long: Column,
    has_short: Column,
) -> Column:
    """Return a position group's share of the fund total.

    With a zero total, long positions have a share of Infinity and short positions -Infinity. The group's
    share is then Infinity if it is long-only, -Infinity if it is short-only, undefined (null) if it has both,
    and zero if it has neither.
    """
    return (
        F.when(_to_column(fund_total) != 0, safe_divide(group_value, fund_total))
        .when(has_long & has_short, None)
        .when(has_long, float("inf"))
        .when(has_short, float("-inf"))
        .otherwise(0.0)
    )


def is_valid_amount(text: Column | str) -> Column:
    """Check whether the text is a well-formed amount. Returns null for null input."""
    return _to_column(text).rlike(_AMOUNT_PATTERN)
