"""Raise history features shared by the salary and attrition models."""

from math import log

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from rollbook.functions.dates import DAYS_PER_YEAR, days_between
from rollbook.plans.workforce.pay_history import deduplicate_salaries

# A salary that doubles or halves in a single change is treated as a data entry error.
MAX_LOG_RAISE = log(2)


def career_window() -> WindowSpec:
    """Return a window over an employee's salary records, from the first to the current row."""
    return Window.partitionBy("emp_no").orderBy("from_date")


def is_plausible_raise(log_raise: Column) -> Column:
    """Check whether the magnitude of a salary change is below the outlier threshold."""
    return F.abs(log_raise) < MAX_LOG_RAISE


def raise_history(salaries: DataFrame) -> DataFrame:
    """Return deduplicated positive salary records with point-in-time raise features.

    ``log_raise`` is the log ratio to the previous salary. ``gained`` is the running total of
    plausible log raises, and ``years_observed`` is the total time those raises span.
    """
    years = (
        days_between(lag("from_date").over(career_window()), "from_date")
        / DAYS_PER_YEAR
    )

    def running_total(column: str) -> Column:
        plausible_value = when(
            is_plausible_raise(col("log_raise")), col(column)
        ).otherwise(0.0)
        return F.sum(plausible_value).over(career_window())

    return (
        deduplicate_salaries(salaries.filter(col("salary") > 0))
        .withColumns(
            {
                "log_raise": F.log(col("salary") / lag("salary").over(career_window())),
                "years": years,
            }
        )
        .withColumns(
            {
                "gained": running_total("log_raise"),
                "years_observed": running_total("years"),
            }
        )
    )
