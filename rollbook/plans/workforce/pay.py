"""Average salary reports by year and department."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, year

from rollbook.functions.dates import before_year, has_valid_period
from rollbook.functions.numbers import rounded_mean, rounded_ratio
from rollbook.operators.expansion import explode_range
from rollbook.operators.overlaps import yearly_overlap_totals
from rollbook.operators.periods import clip, count_distinct_members_per_point
from rollbook.plans.workforce import REPORT_DATE
from rollbook.plans.workforce.totals import (
    current_pay_by_dept,
    mean_salary,
    running_means,
    salary_totals,
    yearly_means,
    yearly_pay_by_dept,
)
from rollbook.sources.inputs import read_table, read_tables

# Default exclusive upper bound for the yearly reports.
CUTOFF_YEAR = 2005


def current_avg_salary_by_dept(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the average current salary per department, ordered by department.

    If a salary changes on the as-of date, both amounts are included. An employee with two current
    assignments is counted in both departments.
    """
    salaries, dept_emp = read_tables(spark, data_dir, "salaries", "dept_emp")
    totals = current_pay_by_dept(salaries, dept_emp, as_of)
    return totals.select("dept_no", mean_salary()).orderBy("dept_no")


def _mean_by_start_year(salaries: DataFrame) -> DataFrame:
    by_year = salaries.groupBy(year("from_date").alias("salary_year"))
    return by_year.agg(rounded_mean("salary").alias("avg_salary"))


def avg_salary_by_year(
    spark: SparkSession, data_dir: str, before: int = CUTOFF_YEAR
) -> DataFrame:
    """Return the average salary for each start year before the cutoff, ordered by year."""
    salaries = read_table(spark, data_dir, "salaries").filter(
        before_year("from_date", before)
    )
    return _mean_by_start_year(salaries).orderBy("salary_year")


def avg_salary_by_year_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average salary by start year, grouping null start dates under a null year."""
    return _mean_by_start_year(read_table(spark, data_dir, "salaries"))


def avg_salary_by_dept_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average salary by department and start year, over all past and present staff.

    A salary record is counted once per assignment of the employee, even if their periods do not
    overlap. Use ``avg_salary_by_dept_active_year`` to count only salary earned in the department.
    """
    return yearly_means(
        yearly_pay_by_dept(*read_tables(spark, data_dir, "salaries", "dept_emp"))
    )


def running_avg_salary_by_dept_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running average salary by department and start year, over past and present staff.

    Records with no start date are grouped under a null year, which sorts first. Employees with no
    salary records also produce a null year for their department.
    """
    salaries, dept_emp = read_tables(spark, data_dir, "salaries", "dept_emp")
    return running_means(yearly_pay_by_dept(salaries, dept_emp, with_unpaid=True))


def avg_salary_by_active_year(
    spark: SparkSession, data_dir: str, before: int = CUTOFF_YEAR
) -> DataFrame:
    """Return the average salary and distinct employee count for records active in each year."""
    year_ranges = (
        read_table(spark, data_dir, "salaries")
        .filter(
            has_valid_period()
            & before_year("from_date", before)
            & col("salary").isNotNull()
        )
        .withColumns(
            {
                "first": year("from_date"),
                "last": least(year("to_date"), lit(before - 1)),
            }
        )
    )
    range_totals = year_ranges.groupBy("first", "last").agg(*salary_totals())
    yearly_totals = (
        explode_range(range_totals, "first", "last", "point")
        .groupBy("point")
        .agg(F.sum("total").alias("total"), F.sum("count").alias("count"))
    )
    return yearly_totals.join(
        count_distinct_members_per_point(year_ranges, [], "emp_no"), "point"
    ).select(
        col("point").alias("report_year"),
        col("count").alias("pay_records"),
        col("members").alias("people"),
        mean_salary(),
    )


def avg_salary_by_dept_active_year(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the average salary by department and year, where salary and assignment overlap.

    ``avg_salary`` counts each assignment-salary pair once per year; ``weighted_salary`` weights
    it by its days of overlap in that year. Days after the as-of date are excluded.
    """
    histories = read_tables(spark, data_dir, "salaries", "dept_emp")
    salaries, dept_emp = (clip(history, until=as_of) for history in histories)
    return yearly_overlap_totals(
        dept_emp, salaries, "emp_no", "dept_no", "salary"
    ).select(
        "dept_no",
        col("year").alias("report_year"),
        col("pairs").cast("bigint"),
        rounded_ratio("total", "pairs").alias("avg_salary"),
        rounded_ratio("day_total", "days").alias("weighted_salary"),
    )
