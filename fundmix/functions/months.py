"""Calendar arithmetic on months encoded as YYYYMM integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def list_months(year: int, month: int | None = None) -> list[int]:
    """List the given month as YYYYMM, or all twelve months of the year if ``month`` is None."""
    if month is not None and not 1 <= month <= 12:
        raise ValueError(f"There is no month {month}")
    return [
        year * 100 + month_number
        for month_number in (range(1, 13) if month is None else [month])
    ]


def month_to_year(month: Column) -> Column:
    """Extract the calendar year from a YYYYMM month."""
    return F.floor(month / 100).cast("int")


def month_index(month: Column) -> Column:
    """Return the months since January of year zero, so consecutive months differ by one across year boundaries."""
    return month_to_year(month) * 12 + month % 100 - 1


def month_from_index(index: Column) -> Column:
    """Convert a :func:`month_index` value back to YYYYMM."""
    return (F.floor(index / 12) * 100 + F.pmod(index, 12) + 1).cast("int")


def shift_month(month: Column, offset: Column | int) -> Column:
    """Add ``offset`` calendar months to a month. The offset may be negative."""
    return month_from_index(month_index(month) + offset)


def date_to_month(date: Column) -> Column:
    """Convert a date to its YYYYMM month."""
    return F.year(date) * 100 + F.month(date)


def month_to_date(month: Column, day: int) -> Column:
    """Build a date from a YYYYMM month and a day of the month."""
    return F.make_date(month_to_year(month), month % 100, F.lit(day))


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch, regardless of the session time zone."""
    seconds = (timestamp - F.lit("1970-01-01").cast("timestamp_ntz")).cast(
        "decimal(18,6)"
    )
    return (seconds * 1_000_000).cast("bigint")
