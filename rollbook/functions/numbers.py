"""Exact division and rounding.

Binary floating point cannot distinguish a rounding tie from a nearby value, and its sums depend
on the order of addition. Monetary amounts are therefore summed and divided as integers, and
converted to double only after rounding.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

from rollbook.functions import ColumnOrName, as_column

MONTHS_PER_YEAR = 12


def to_wide_decimal(value: ColumnOrName | int) -> Column:
    """Cast to ``decimal(38,0)``, for products and sums that could overflow 64 bits."""
    return as_column(value).cast("decimal(38,0)")


def truncated_divide(dividend: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Divide integers, truncating towards zero."""
    return call_function("div", as_column(dividend), as_column(divisor))


def rounded_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers, rounding half away from zero. The divisor must be positive."""
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    return truncated_divide(2 * dividend + rounding_offset, 2 * divisor)


def rounded_ratio(
    total: ColumnOrName, count: ColumnOrName | int, places: int = 2
) -> Column:
    """Return ``total / count`` rounded once, half away from zero, or null unless ``count > 0``.

    Only the remainder is scaled before dividing, to avoid overflow on large totals.
    """
    total = as_column(total)
    count = as_column(count)
    scale = lit(10**places).cast("bigint")
    scaled = truncated_divide(total, count) * scale + rounded_divide(
        total % count * scale, count
    )
    return when(count > 0, scaled / scale)


def rounded_mean(value: ColumnOrName, places: int = 2) -> Column:
    """Aggregate an integer column to its exactly rounded mean, ignoring nulls."""
    return rounded_ratio(F.sum(value), F.count(value), places)


def monthly_cents(annual_amount: ColumnOrName) -> Column:
    """Convert an annual amount to a monthly amount in integer cents."""
    return rounded_divide(
        as_column(annual_amount).cast("bigint") * 100, lit(MONTHS_PER_YEAR)
    )


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to an amount with two decimal places."""
    return as_column(cents).cast("double") / 100


def abs_diff(left: ColumnOrName, right: ColumnOrName | int) -> Column:
    """Return the absolute difference of two 32-bit values, widened to 64 bits to avoid overflow."""
    return F.abs(as_column(left).cast("bigint") - as_column(right))
