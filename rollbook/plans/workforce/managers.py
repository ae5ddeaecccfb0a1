"""Seniority and succession reports for department managers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    lit,
    nullif,
)

from rollbook.functions.dates import (
    OPEN_END_DATE,
    completed_years,
    days_between,
    has_valid_period,
    is_valid_on,
    years_between,
)
from rollbook.functions.text import full_name
from rollbook.operators.expansion import repeat_rows
from rollbook.operators.joins import skew_join, snapshot_as_of
from rollbook.operators.periods import find_gaps_and_overlaps
from rollbook.operators.ranking import nth_per_group, filter_max_score
from rollbook.operators.windows import number_rows
from rollbook.plans.workforce import REPORT_DATE
from rollbook.sources.inputs import read_table, read_tables
from rollbook.sources.workspace import checkpoint


def _get_earliest_hired_managers(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    dept_manager, employees = read_tables(spark, data_dir, "dept_manager", "employees")
    current_terms = snapshot_as_of(dept_manager, as_of).join(employees, "emp_no")
    return filter_max_score(current_terms, days_between("hire_date", as_of)).withColumn(
        "experience", years_between("hire_date", as_of, places=4)
    )


def senior_manager(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the earliest-hired current managers and their tenure, one row per current term."""
    return _get_earliest_hired_managers(spark, data_dir, as_of).select(
        "emp_no", "dept_no", "hire_date", "last_name", "experience"
    )


def senior_manager_with_salary(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the earliest-hired current managers joined to their current salary records.

    Managers are ranked before the join, so one with no current salary is dropped, not replaced.
    """
    salaries = snapshot_as_of(read_table(spark, data_dir, "salaries"), as_of)
    return skew_join(
        salaries, _get_earliest_hired_managers(spark, data_dir, as_of), ["emp_no"]
    ).select("emp_no", full_name(), "dept_no", "hire_date", "salary", "experience")


def _get_longest_serving_managers(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    """Return current managers with the company-wide max completed years, and their min dept_no."""
    dept_manager, employees = read_tables(spark, data_dir, "dept_manager", "employees")
    experience = completed_years("hire_date", as_of).cast("bigint")
    longest_serving = filter_max_score(
        employees.withColumn("experience", experience), "experience"
    )
    by_manager = snapshot_as_of(dept_manager, as_of).groupBy("emp_no")
    return by_manager.agg(F.min("dept_no").alias("dept_no")).join(
        longest_serving, "emp_no"
    )


def senior_manager_whole_years(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the current manager whose completed years of service equal the company maximum.

    Ties are broken by lowest ``emp_no``. The maximum is taken over all employees, including
    former ones, so the result may be empty.
    """
    return (
        _get_longest_serving_managers(spark, data_dir, as_of)
        .select("emp_no", "dept_no", "hire_date", "last_name", "experience")
        .orderBy("emp_no")
        .limit(1)
    )


def senior_manager_whole_years_with_salary(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the currently paid manager whose completed years of service equal the company maximum.

    Ties are broken by lowest ``emp_no``, then by lowest current salary.
    """
    salaries = snapshot_as_of(read_table(spark, data_dir, "salaries"), as_of)
    return (
        skew_join(
            salaries, _get_longest_serving_managers(spark, data_dir, as_of), ["emp_no"]
        )
        .select("emp_no", full_name(), "dept_no", "hire_date", "salary", "experience")
        .orderBy("emp_no", asc_nulls_last("salary"))
        .limit(1)
    )


def _get_top_managers_by_tenure(
    spark: SparkSession, data_dir: str, as_of: date, measure: str, places: int
) -> DataFrame:
    """Return the managers with the highest ``measure``, one row per current term and salary."""
    dept_manager, employees, salaries = read_tables(
        spark, data_dir, "dept_manager", "employees", "salaries"
    )
    managers = (
        dept_manager.filter(is_valid_on(as_of))
        .groupBy("emp_no")
        .agg(F.max("from_date").alias("appointed"), count("*").alias("terms"))
        .join(employees, "emp_no")
    )
    # The candidates are read twice; checkpoint them to avoid rescanning the salary history.
    candidates = checkpoint(
        skew_join(snapshot_as_of(salaries, as_of), managers, ["emp_no"]).select(
            "emp_no",
            "last_name",
            "salary",
            "hire_date",
            years_between("appointed", as_of, places).alias("as_manager"),
            years_between("hire_date", as_of, places).alias("total_experience"),
            "terms",
        )
    )
    return repeat_rows(filter_max_score(candidates, measure), "terms")


def manager_tenure_by_hire(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the currently paid managers with the longest company tenure.

    ``as_manager`` is the number of years since the start of the manager's latest current term.
    """
    return _get_top_managers_by_tenure(
        spark, data_dir, as_of, "total_experience", places=4
    )


def manager_tenure_by_role(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the currently paid managers with the longest tenure in their latest current term.

    Years are rounded to two decimal places, so terms that start a few days apart can tie.
    """
    return _get_top_managers_by_tenure(spark, data_dir, as_of, "as_manager", places=2)


def nth_manager_per_dept(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Return the manager for each department's n-th term (the second by default).

    Terms are ordered by ``from_date`` (nulls first), then ``emp_no``. A department is omitted if
    it has fewer than ``n`` terms or the manager has no match in ``employees``.
    """
    dept_manager, employees = read_tables(spark, data_dir, "dept_manager", "employees")
    nth_terms = nth_per_group(dept_manager, ["dept_no"], ["from_date", "emp_no"], n)
    return nth_terms.join(employees, "emp_no").select(
        "emp_no",
        full_name(),
        "dept_no",
        col("from_date").alias("manager_promotion"),
        "hire_date",
    )


def manager_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's sequence of manager terms with handover details.

    ``handover_days`` is the number of days from the previous term's end to this term's start. It
    is negative for an overlap and null if the previous term is open-ended. ``from_inside`` flags
    managers assigned to the department before their term. Invalid periods and duplicate rows are
    dropped.
    """
    dept_manager, dept_emp = (
        history.filter(has_valid_period())
        for history in read_tables(spark, data_dir, "dept_manager", "dept_emp")
    )
    order_by = ["from_date", "emp_no", "to_date"]
    terms = number_rows(
        dept_manager.distinct(), ["dept_no"], order_by, "term_no", previous="previous"
    )
    first_assignments = dept_emp.groupBy("dept_no", "emp_no").agg(
        F.min("from_date").alias("joined")
    )
    previous_end = nullif(col("previous.to_date"), lit(OPEN_END_DATE))
    return skew_join(terms, first_assignments, ["dept_no", "emp_no"], "left").select(
        "dept_no",
        "term_no",
        "emp_no",
        "from_date",
        "to_date",
        col("previous.emp_no").alias("previous_emp_no"),
        days_between(previous_end, "from_date").alias("handover_days"),
        coalesce(col("joined") < col("from_date"), lit(False)).alias("from_inside"),
    )


def manager_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps between terms during which a department had no manager."""
    conflicts = find_gaps_and_overlaps(
        read_table(spark, data_dir, "dept_manager"), "dept_no"
    )
    return conflicts.filter(col("problem") == "gap").select(
        "dept_no",
        date_add("covered_until", 1).alias("vacant_from"),
        date_sub("from_date", 1).alias("vacant_to"),
        (days_between("covered_until", "from_date") - 1).alias("days"),
    )
