"""Expressions for dates and validity periods (``from_date`` to ``to_date``, inclusive)."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    datediff,
    dayofmonth,
    floor,
    last_day,
    lit,
    month,
    when,
)

from rollbook.functions import ColumnOrName, as_column
from rollbook.functions.numbers import MONTHS_PER_YEAR, rounded_ratio

OPEN_END_DATE = date(9999, 1, 1)
DAYS_PER_YEAR = 365

DateLike = ColumnOrName | date


def utc_today() -> date:
    """Return today's date in UTC, regardless of the system or session time zone."""
    return datetime.now(timezone.utc).date()


def is_valid_on(day: DateLike) -> Column:
    """Check whether a row's period includes ``day``. Periods with a null bound never match."""
    return (col("from_date") <= as_column(day)) & (col("to_date") >= as_column(day))


def has_valid_period() -> Column:
    """Check that both period bounds are non-null and ``from_date <= to_date``."""
    return col("from_date") <= col("to_date")


def in_period(day: ColumnOrName, start: date, end: date) -> Column:
    """Check whether ``day`` is between ``start`` and ``end``, inclusive."""
    return as_column(day).between(as_column(start), as_column(end))


def in_year(day: ColumnOrName, year: int) -> Column:
    """Check whether ``day`` is in ``year``, using a range to allow Parquet predicate pushdown."""
    return in_period(day, date(year, 1, 1), date(year, 12, 31))


def before_year(day: ColumnOrName, year: int) -> Column:
    """Check whether ``day`` is before ``year``, allowing Parquet predicate pushdown."""
    return as_column(day) < as_column(date(year, 1, 1))


def days_between(start: DateLike, end: DateLike) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return datediff(as_column(end), as_column(start))


def years_between(start: DateLike, end: DateLike, places: int) -> Column:
    """Return the number of 365-day years from ``start`` to ``end``, rounded to ``places``."""
    return rounded_ratio(days_between(start, end), DAYS_PER_YEAR, places)


def count_anniversaries(start: DateLike, end: DateLike) -> Column:
    """Count the anniversaries of ``start`` on or before ``end``, negative if ``end`` is earlier.

    In non-leap years, the anniversary of 29 February falls on 1 March.
    """

    def to_yyyymmdd(day: Column) -> Column:
        return F.year(day).cast("bigint") * 10_000 + month(day) * 100 + dayofmonth(day)

    return floor(
        (to_yyyymmdd(as_column(end)) - to_yyyymmdd(as_column(start))) / 10_000
    ).cast("int")


def completed_years(start: DateLike, end: DateLike) -> Column:
    """Return the number of full years from ``start`` to ``end``, or null if ``end`` is earlier."""
    return when(as_column(start) <= as_column(end), count_anniversaries(start, end))


def last_completed_year(day: DateLike) -> Column:
    """Return the latest calendar year that ends on or before ``day``."""
    return F.year(date_add(as_column(day), 1)) - 1


def epoch_month(day: DateLike) -> Column:
    """Return the month of ``day`` as the number of months since January 1970."""
    return (F.year(as_column(day)) - 1970) * MONTHS_PER_YEAR + month(as_column(day)) - 1


def last_completed_month(day: DateLike) -> Column:
    """Return the ``epoch_month`` of the latest month that ends on or before ``day``."""
    return epoch_month(date_add(as_column(day), 1)) - 1


def month_end(month_index: ColumnOrName) -> Column:
    """Return the last day of the month for an ``epoch_month`` value."""
    return last_day(add_months(lit(date(1970, 1, 1)), as_column(month_index)))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null for invalid input or years before 1000.

    A cast alone would also accept padding, a bare year or a trailing time component.
    """
    text = as_column(text)
    return when(
        text.rlike(r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
