"""Salary aggregations shared by several reports.

Totals cover every assignment-salary pair, but the cost stays linear in the size of the two history
tables, even when they are heavily skewed towards one employee.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, count, year

from rollbook.functions.numbers import rounded_ratio, to_wide_decimal
from rollbook.operators.crowding import route_by_skew
from rollbook.operators.duplicates import COPIES_COLUMN, count_per_key
from rollbook.operators.joins import skew_join, snapshot_as_of


def salary_totals() -> list[Column]:
    """Return aggregate expressions for the ``total`` and ``count`` of non-null salaries."""
    return [F.sum("salary").alias("total"), count("salary").alias("count")]


def mean_salary() -> Column:
    """Compute ``avg_salary`` from the ``total`` and ``count`` columns."""
    return rounded_ratio("total", "count").alias("avg_salary")


def _pay_by_dept(
    assignments: DataFrame,
    salaries: DataFrame,
    *keys: str,
    how: str = "inner",
    only: DataFrame | None = None
) -> DataFrame:
    """Aggregate salary ``total`` and ``count`` over all assignment-salary pairs.

    Results are grouped by department and by the ``keys`` columns of ``salaries``.
    """
    salary_records = salaries.select(
        "emp_no",
        *keys,
        col("salary").alias("total"),
        col("salary").isNotNull().cast("int").alias("count"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("total", "count")]

    def join_salaries(assignments: DataFrame, salaries: DataFrame) -> DataFrame:
        filtered_assignments = (
            assignments
            if only is None
            else skew_join(assignments, only, ["dept_no"], "left_semi")
        )
        return filtered_assignments.join(salaries, "emp_no", how)

    def join_preaggregated(assignments: DataFrame, salaries: DataFrame) -> DataFrame:
        totals = salaries.groupBy("emp_no", *keys).agg(*sum_exprs)
        weighted_columns = {
            "total": to_wide_decimal("total") * col(COPIES_COLUMN),
            "count": col("count") * col(COPIES_COLUMN),
        }
        return (
            join_salaries(count_per_key(assignments, assignments.columns), totals)
            .withColumns(weighted_columns)
            .drop(COPIES_COLUMN)
        )

    if how == "left":
        # Pre-aggregate: Spark cannot split skewed partitions on the right side of a left join.
        salary_records = salary_records.groupBy("emp_no", *keys).agg(*sum_exprs)
    joined_df = route_by_skew(
        [assignments.select("emp_no", "dept_no"), salary_records],
        "emp_no",
        join_salaries,
        join_preaggregated,
    )
    return joined_df.groupBy("dept_no", *keys).agg(*sum_exprs)


def current_pay_by_dept(
    salaries: DataFrame, dept_emp: DataFrame, as_of: date
) -> DataFrame:
    """Return salary ``total`` and ``count`` per department for records active on ``as_of``."""
    return _pay_by_dept(
        snapshot_as_of(dept_emp, as_of), snapshot_as_of(salaries, as_of)
    )


def yearly_pay_by_dept(
    salaries: DataFrame,
    dept_emp: DataFrame,
    with_unpaid: bool = False,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return salary ``total`` and ``count`` per department and salary start year.

    Assignments and salaries are joined regardless of their dates. ``with_unpaid`` includes the
    departments of employees with no salary records under a null year. ``only`` optionally
    restricts the result to the ``dept_no`` values it contains.
    """
    salaries_with_year = salaries.withColumn("salary_year", year("from_date"))
    how = "left" if with_unpaid else "inner"
    return _pay_by_dept(dept_emp, salaries_with_year, "salary_year", how=how, only=only)


def yearly_means(yearly_totals: DataFrame) -> DataFrame:
    """Compute the mean salary per department and year from ``yearly_pay_by_dept`` output."""
    return yearly_totals.select("dept_no", "salary_year", mean_salary())


def running_means(yearly_totals: DataFrame) -> DataFrame:
    """Compute each department's cumulative mean from ``yearly_pay_by_dept``, null year first."""
    cumulative_window = Window.partitionBy("dept_no").orderBy(
        asc_nulls_first("salary_year")
    )
    return yearly_totals.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in ("total", "count")}
    ).select("dept_no", "salary_year", mean_salary())
