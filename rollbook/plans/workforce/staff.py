"""Employee roster, tenure and retention reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_sub,
    greatest,
    least,
    lit,
    when,
    year,
)

from rollbook.functions.dates import (
    count_anniversaries,
    days_between,
    has_valid_period,
    utc_today,
    years_between,
)
from rollbook.functions.text import full_name
from rollbook.operators.expansion import explode_range
from rollbook.operators.joins import skew_join, snapshot_as_of, get_unmatched_rows
from rollbook.operators.periods import count_distinct_members_per_point, merge_periods
from rollbook.plans.workforce import REPORT_DATE
from rollbook.sources.inputs import read_table, read_tables


def staff_roster_today(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return known employees with their department and salary on ``as_of`` (default: today, UTC).

    Assignments without a current salary record are included with a null salary.
    """
    dept_emp, salaries, employees = read_tables(
        spark, data_dir, "dept_emp", "salaries", "employees"
    )
    snapshot_date = as_of or utc_today()
    assignments = snapshot_as_of(dept_emp, snapshot_date)
    current_salaries = snapshot_as_of(salaries, snapshot_date)
    unmatched_assignments = get_unmatched_rows(
        assignments, current_salaries, ["emp_no"]
    )
    return (
        assignments.join(current_salaries, "emp_no")
        .unionByName(unmatched_assignments, allowMissingColumns=True)
        .transform(skew_join, employees, ["emp_no"])
        .select("emp_no", full_name(), "dept_no", "salary")
    )


def employee_tenure(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each employee's tenure in days, 365-day years and completed years.

    All three are null if the hire date is null or later than ``as_of``.
    """
    valid_hire_date = when(col("hire_date") <= as_of, col("hire_date"))
    return read_table(spark, data_dir, "employees").select(
        "emp_no",
        full_name(),
        year("hire_date").alias("hire_year"),
        days_between(valid_hire_date, as_of).alias("service_days"),
        years_between(valid_hire_date, as_of, places=2).alias("service_years"),
        count_anniversaries(valid_hire_date, as_of).alias("completed_years"),
    )


def service_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's continuous service periods with their distinct department counts.

    A period ends only at a gap of at least one full day with no assignment in any department.
    """
    dept_emp = read_table(spark, data_dir, "dept_emp")
    return merge_periods(
        dept_emp, "emp_no", count_distinct("dept_no").alias("departments")
    )


def hire_cohort_retention(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the share of each hire-year cohort with an active assignment on each anniversary.

    Only hire anniversaries reached by ``as_of`` are included. Rehired employees count as
    retained again.
    """
    employees, dept_emp = read_tables(spark, data_dir, "employees", "dept_emp")
    hires = employees.filter(col("hire_date") < as_of).select(
        "emp_no",
        "hire_date",
        year("hire_date").alias("hire_year"),
        count_anniversaries("hire_date", as_of).alias("reached"),
    )
    cohorts = (
        explode_range(
            hires.groupBy("hire_year", "reached").count(), 1, "reached", "point"
        )
        .groupBy("hire_year", "point")
        .agg(F.sum("count").alias("people"))
    )
    anniversaries_before_start = count_anniversaries(
        "hire_date", date_sub("from_date", 1)
    )
    anniversary_bounds = {
        "first": greatest(anniversaries_before_start + 1, lit(1)),
        "last": least(count_anniversaries("hire_date", "to_date"), "reached"),
    }
    assignments = skew_join(dept_emp.filter(has_valid_period()), hires, ["emp_no"])
    active_counts = count_distinct_members_per_point(
        assignments.withColumns(anniversary_bounds), ["hire_year"], "emp_no"
    )
    retained = coalesce("members", lit(0))
    return cohorts.join(active_counts, ["hire_year", "point"], "left").select(
        "hire_year",
        col("point").alias("anniversary"),
        "people",
        retained.alias("retained"),
        (retained / col("people")).alias("retention"),
    )
