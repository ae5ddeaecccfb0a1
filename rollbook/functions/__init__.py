"""Column expressions that use only built-in Spark functions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

ColumnOrName = Column | str


def as_column(value: object) -> Column:
    """Convert to a Column, treating strings as column names and other plain values as literals.

    Dates are cast from ISO strings because PySpark's own conversion fails on very early years.
    """
    if isinstance(value, date):
        return lit(value.isoformat()).cast("date")
    return col(value) if isinstance(value, str) else lit(value)
