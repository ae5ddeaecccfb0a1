"""Common extracts and summaries of the workforce tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    desc_nulls_last,
    last_value,
    lit,
    nullif,
    struct,
    timestamp_diff,
)

from rollbook.functions.dates import (
    OPEN_END_DATE,
    in_year,
    utc_today,
    is_valid_on,
    years_between,
)
from rollbook.functions.numbers import (
    MONTHS_PER_YEAR,
    abs_diff,
    from_cents,
    monthly_cents,
    rounded_mean,
    rounded_ratio,
)
from rollbook.functions.text import full_name
from rollbook.operators.joins import point_in_time_join, skew_join, snapshot_as_of
from rollbook.operators.ranking import filter_max_score
from rollbook.operators.windows import number_rows, running_totals
from rollbook.plans.workforce import REPORT_DATE
from rollbook.plans.workforce.departments import intake_by_dept_year
from rollbook.plans.workforce.totals import (
    current_pay_by_dept,
    mean_salary,
    salary_totals,
)
from rollbook.sources.inputs import read_table, read_tables


def employee_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's full name."""
    return read_table(spark, data_dir, "employees").select("emp_no", full_name())


def hire_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar year in which each employee was hired."""
    employees = read_table(spark, data_dir, "employees")
    return employees.select("emp_no", F.year("hire_date").alias("hire_year"))


def newest_hires_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort employees by hire date descending (nulls last), then by employee number."""
    employees = read_table(spark, data_dir, "employees")
    return employees.orderBy(desc_nulls_last("hire_date"), "emp_no")


def latest_hire_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees hired in the most recent year with any hires."""
    return filter_max_score(
        read_table(spark, data_dir, "employees"), F.year("hire_date")
    )


def assignment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all assignments with an ``is_open`` flag and, for closed ones, the end date."""
    return read_table(spark, data_dir, "dept_emp").select(
        "*",
        (col("to_date") == OPEN_END_DATE).alias("is_open"),
        nullif(col("to_date"), lit(OPEN_END_DATE)).alias("ended_on"),
    )


def current_assignments(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the assignments valid on the as-of date."""
    return read_table(spark, data_dir, "dept_emp").filter(is_valid_on(as_of))


def years_in_current_post(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the tenure of each current assignment in 365-day years."""
    return current_assignments(spark, data_dir, as_of).select(
        "emp_no", "dept_no", years_between("from_date", as_of, places=4).alias("years")
    )


def department_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct employees ever assigned to each department."""
    return (
        read_table(spark, data_dir, "dept_emp").select("dept_no", "emp_no").distinct()
    )


def assignments_in_led_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return assignments where the employee managed the same department at any time."""
    dept_emp, dept_manager = read_tables(spark, data_dir, "dept_emp", "dept_manager")
    join_keys = ["emp_no", "dept_no"]
    return skew_join(
        dept_emp, dept_manager.select(*join_keys).distinct(), join_keys, "left_semi"
    )


def intake_and_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new assignments per department and year, left-joined to manager appointment counts."""
    appointments = (
        read_table(spark, data_dir, "dept_manager")
        .groupBy("dept_no", F.year("from_date").alias("year"))
        .agg(count("*").alias("appointments"))
    )
    return intake_by_dept_year(spark, data_dir).join(
        appointments, ["dept_no", "year"], "left"
    )


def intake_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense-rank departments by new assignment count within each year.

    Assignments with a null start date are ranked under a null year.
    """
    intake = intake_by_dept_year(spark, data_dir)
    # k distinct counts require at least k * (k + 1) / 2 assignments, so this window stays small.
    rank_window = Window.partitionBy("year").orderBy(desc("quantity"))
    # Wrap the join key in a struct to make the comparison null-safe.
    join_key = struct("year", "quantity").alias("level")
    ranks = (
        intake.select("year", "quantity")
        .distinct()
        .select(
            join_key, dense_rank().over(rank_window).cast("bigint").alias("intake_rank")
        )
    )
    return skew_join(intake.select("*", join_key), ranks, ["level"]).drop("level")


def managers_today(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manager terms valid on the current UTC date."""
    return read_table(spark, data_dir, "dept_manager").filter(is_valid_on(utc_today()))


def departments_with_many_managers(
    spark: SparkSession, data_dir: str, above: int = 3
) -> DataFrame:
    """Return departments with more than ``above`` manager terms."""
    by_dept = read_table(spark, data_dir, "dept_manager").groupBy("dept_no")
    return by_dept.agg(count("*").alias("terms")).filter(col("terms") > above)


def manager_terms_with_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join each manager term to the manager's full employee record."""
    dept_manager, employees = read_tables(spark, data_dir, "dept_manager", "employees")
    terms = dept_manager.withColumnRenamed("emp_no", "manager_no")
    return terms.join(employees, col("manager_no") == col("emp_no"))


def days_to_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from hire to term start for each manager term with a matching employee."""
    hired_at, promoted_at = (
        col(name).cast("timestamp_ntz") for name in ("hire_date", "from_date")
    )
    return manager_terms_with_holders(spark, data_dir).select(
        "emp_no", "dept_no", timestamp_diff("DAY", hired_at, promoted_at).alias("days")
    )


def numbered_manager_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each department's manager terms, ordered by start date, employee and end date."""
    terms = read_table(spark, data_dir, "dept_manager")
    return number_rows(
        terms, ["dept_no"], ["from_date", "emp_no", "to_date"], "term_no"
    )


def current_manager_pay(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Join current manager terms to the manager's name and each of their current salary records."""
    dept_manager, employees, salaries = read_tables(
        spark, data_dir, "dept_manager", "employees", "salaries"
    )
    managers = snapshot_as_of(dept_manager, as_of).join(employees, "emp_no")
    return skew_join(snapshot_as_of(salaries, as_of), managers, ["emp_no"]).select(
        "dept_no", "emp_no", full_name(), "salary"
    )


def current_pay_by_assignment(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Join each current assignment to the employee's current salary records."""
    dept_emp, salaries = read_tables(spark, data_dir, "dept_emp", "salaries")
    return point_in_time_join(dept_emp, salaries, ["emp_no"], as_of)


def cumulative_dept_payroll(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each current monthly salary with the sum of equal or lower ones in its department."""
    pairs = (
        current_pay_by_assignment(spark, data_dir, as_of)
        .withColumn("cents", monthly_cents("salary"))
        .filter(col("cents").isNotNull())
    )
    totals_by_salary = pairs.groupBy("dept_no", "cents").agg(
        F.sum("cents").alias("amount")
    )
    cumulative_totals = running_totals(
        totals_by_salary, ["dept_no"], "cents", ["amount"]
    )
    return skew_join(pairs, cumulative_totals, ["dept_no", "cents"]).select(
        "dept_no",
        "emp_no",
        from_cents("cents").alias("month_salary"),
        from_cents("amount_so_far").alias("cum_sum"),
    )


def departments_above_company_mean(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return departments whose mean current salary exceeds the mean over all current pairs."""
    totals = current_pay_by_dept(
        *read_tables(spark, data_dir, "salaries", "dept_emp"), as_of
    )
    company_avg = totals.agg(rounded_ratio(F.sum("total"), F.sum("count")))
    return totals.select(
        "dept_no", mean_salary(), company_avg.scalar().alias("company_avg")
    ).filter(col("avg_salary") > col("company_avg"))


def pay_records_in_band(
    spark: SparkSession, data_dir: str, above: int = 50_000, up_to: int = 100_000
) -> DataFrame:
    """Return open-ended salary records where ``above < salary <= up_to``."""
    in_band = (col("salary") > above) & (col("salary") <= up_to)
    return read_table(spark, data_dir, "salaries").filter(
        in_band & (col("to_date") == OPEN_END_DATE)
    )


def pay_records_of_year(
    spark: SparkSession, data_dir: str, year: int = REPORT_DATE.year
) -> DataFrame:
    """Return the salary records that start in the given calendar year."""
    return read_table(spark, data_dir, "salaries").filter(in_year("from_date", year))


def pay_on_latest_hire_day(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the salary records valid on the latest hire date on or before ``as_of``."""
    salaries, employees = read_tables(spark, data_dir, "salaries", "employees")
    latest_hire = employees.filter(col("hire_date") <= as_of).agg(F.max("hire_date"))
    return salaries.filter(is_valid_on(latest_hire.scalar()))


def highest_pay_records(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` records by salary, breaking ties by ascending ``emp_no`` and period."""
    salaries = read_table(spark, data_dir, "salaries").filter(col("salary").isNotNull())
    return salaries.orderBy(desc("salary"), "emp_no", "from_date", "to_date").limit(k)


def monthly_pay_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's annual salary to a monthly amount, rounded to the cent."""
    return read_table(spark, data_dir, "salaries").select(
        "emp_no",
        "from_date",
        rounded_ratio("salary", MONTHS_PER_YEAR).alias("month_salary"),
    )


def distance_from_target_pay(
    spark: SparkSession, data_dir: str, target: int = 75_000
) -> DataFrame:
    """Compute the absolute difference between each record's salary and ``target``."""
    return read_table(spark, data_dir, "salaries").select(
        "emp_no", "from_date", "salary", abs_diff("salary", target).alias("distance")
    )


def avg_salary_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's mean salary, without weighting records by duration."""
    by_employee = read_table(spark, data_dir, "salaries").groupBy("emp_no")
    return by_employee.agg(rounded_mean("salary").alias("avg_salary"))


def peak_salary_by_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's highest salary and the start date of their latest salary record."""
    by_employee = read_table(spark, data_dir, "salaries").groupBy("emp_no")
    return by_employee.agg(
        F.max("salary").alias("peak_salary"), F.max("from_date").alias("latest_change")
    )


def pay_beside_year_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each salary record to the mean for its start year; null years form their own group."""
    salaries = read_table(spark, data_dir, "salaries")
    records = salaries.select(
        "emp_no", "salary", F.year("from_date").alias("salary_year")
    )
    # Broadcast the means (one row per year) to avoid shuffling the salary records.
    avg_salaries = records.groupBy("salary_year").agg(
        rounded_mean("salary").alias("avg_salary")
    )
    same_year = col("salary_year").eqNullSafe(col("year"))
    return records.join(
        broadcast(avg_salaries.toDF("year", "avg_salary")), same_year
    ).drop("year")


def career_avg_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employee's running mean salary as of each salary change date."""
    running_window = Window.partitionBy("emp_no").orderBy("from_date")
    return (
        read_table(spark, data_dir, "salaries")
        .filter(col("from_date").isNotNull())
        .groupBy("emp_no", "from_date")
        .agg(*salary_totals())
        .withColumns(
            {name: F.sum(name).over(running_window) for name in ("total", "count")}
        )
        .select("emp_no", "from_date", mean_salary())
    )


def starts_beside_latest_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's assignment start dates with their most recently joined department.

    If several assignments start on the same date, the highest ``dept_no`` is used.
    """
    employee_window = (
        Window.partitionBy("emp_no")
        .orderBy("from_date")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        read_table(spark, data_dir, "dept_emp")
        .filter(col("from_date").isNotNull())
        .groupBy("emp_no", "from_date")
        .agg(F.max("dept_no").alias("dept_no"))
        .withColumn("latest_dept", last_value("dept_no").over(employee_window))
    )
