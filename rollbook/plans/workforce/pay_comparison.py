"""Reports comparing employee salaries within each department."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    struct,
    when,
)

from rollbook.functions.dates import is_valid_on
from rollbook.functions.numbers import rounded_ratio, to_wide_decimal
from rollbook.operators.duplicates import COPIES_COLUMN, count_per_key
from rollbook.operators.expansion import explode_range
from rollbook.operators.joins import (
    point_in_time_join,
    with_reusable_shuffle,
    skew_join,
)
from rollbook.operators.windows import running_totals
from rollbook.plans.workforce import REPORT_DATE
from rollbook.sources.inputs import read_tables

TOP_GAPS = 10


def top_salary_gap_current(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, k: int = TOP_GAPS
) -> DataFrame:
    """Return the top ``k`` current salaries by absolute deviation from the department mean.

    Duplicate rows contribute to the mean, but each (employee, department, salary) is ranked once.
    """
    histories = read_tables(spark, data_dir, "salaries", "dept_emp")
    salaries, dept_emp = (history.filter(is_valid_on(as_of)) for history in histories)
    return _get_top_pay_gaps(salaries, dept_emp, as_of, k).drop(COPIES_COLUMN)


def top_salary_gap_history(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE, k: int = TOP_GAPS
) -> DataFrame:
    """Return the all-time top ``k`` salaries by absolute gap from the current department mean.

    Each assignment-salary pair is ranked separately, so all rows may belong to one employee.
    """
    salaries, dept_emp = read_tables(spark, data_dir, "salaries", "dept_emp")
    gaps = _get_top_pay_gaps(salaries, dept_emp, as_of, k)
    exploded = explode_range(gaps, 1, least(COPIES_COLUMN, lit(k)), "copy").drop(
        "copy", COPIES_COLUMN
    )
    return _top_k_by_difference(exploded, k, "salary").withColumnRenamed(
        "avg_salary", "avg_dept"
    )


def _top_k_by_difference(
    rows: DataFrame, k: int, *extra_tie_breakers: str
) -> DataFrame:
    return rows.orderBy(
        desc("difference"), "emp_no", "dept_no", *extra_tie_breakers
    ).limit(k)


def _max_gap_to_mean(*salaries: str) -> Column:
    """Return the max absolute gap between ``salaries`` and the unrounded mean ``total / count``."""
    scaled_gaps = [
        F.abs(to_wide_decimal(salary) * col("count") - col("total"))
        for salary in salaries
    ]
    return rounded_ratio(greatest(lit(0), *scaled_gaps), "count").alias("difference")


def _get_member_pay_ranges(
    salaries: DataFrame, assignments: DataFrame, as_of: date
) -> DataFrame:
    """Return ``low`` and ``high`` salary per employee and department, with department totals."""
    current_salary = when(is_valid_on(as_of), col("salary"))
    salary_stats = salaries.groupBy("emp_no").agg(
        F.min("salary").alias("low"),
        F.max("salary").alias("high"),
        F.sum(current_salary).alias("total"),
        count(current_salary).alias("count"),
    )
    assignment_counts = count_per_key(
        assignments,
        ["emp_no", "dept_no"],
        count_if(is_valid_on(as_of)).alias("current"),
    )
    members = with_reusable_shuffle(
        skew_join(assignment_counts, salary_stats, ["emp_no"])
    )
    dept_totals = (
        members.groupBy("dept_no")
        .agg(
            *[
                F.sum(to_wide_decimal(name) * col("current")).alias(name)
                for name in ("total", "count")
            ]
        )
        .filter(col("count") > 0)
    )
    return skew_join(members.drop("total", "count"), dept_totals, ["dept_no"])


def _get_top_pay_gaps(
    salaries: DataFrame, assignments: DataFrame, as_of: date, k: int
) -> DataFrame:
    """Return the top ``k`` distinct (employee, department, salary) rows by gap, with pair counts.

    An employee's largest gap in a department comes from their minimum or maximum salary. The top
    ``k`` (employee, department) keys by that gap therefore cover every result row, so only their
    salary records are joined.
    """
    salaries = salaries.filter(col("salary").isNotNull())
    members = _get_member_pay_ranges(salaries, assignments, as_of)
    candidates = _top_k_by_difference(
        members.select("*", _max_gap_to_mean("low", "high")), k
    )
    gaps = (
        salaries.join(broadcast(candidates), "emp_no")
        .groupBy("emp_no", "dept_no", "salary", "total", "count")
        .agg(F.sum(least(COPIES_COLUMN, lit(k))).alias(COPIES_COLUMN))
        .select(
            "emp_no",
            "dept_no",
            "salary",
            rounded_ratio("total", "count", places=4).alias("avg_salary"),
            _max_gap_to_mean("salary"),
            COPIES_COLUMN,
        )
    )
    return _top_k_by_difference(gaps, k, "salary")


def pay_position_in_dept(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each current salary with its department mean, rank and count of lower salaries.

    ``pay_rank`` is a dense rank within the department, starting at 1 for the highest salary.
    """
    salaries, dept_emp = read_tables(spark, data_dir, "salaries", "dept_emp")
    non_null_salaries = salaries.filter(col("salary").isNotNull())
    dept_salaries = point_in_time_join(dept_emp, non_null_salaries, ["emp_no"], as_of)
    levels = (
        dept_salaries.groupBy("dept_no", "salary")
        .count()
        .withColumns({"total": col("count") * col("salary"), "levels": lit(1)})
    )
    ranks = running_totals(
        levels, ["dept_no"], "salary", ["total", "count", "levels"]
    ).select(
        "dept_no",
        "salary",
        rounded_ratio("total_in_all", "count_in_all").alias("avg_salary"),
        (col("levels_in_all") - col("levels_so_far") + 1).alias("pay_rank"),
        (col("count_so_far") - col("count")).alias("paid_less"),
    )
    return skew_join(dept_salaries, ranks, ["dept_no", "salary"]).select(
        "dept_no", "emp_no", "salary", "avg_salary", "pay_rank", "paid_less"
    )


def staff_paid_above_manager(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return current employees who earn more than their department's highest-paid current manager.

    Each employee's highest current salary is used. Ties between managers are broken by lowest
    ``emp_no``.
    """
    salaries, dept_emp, dept_manager = (
        history.filter(is_valid_on(as_of))
        for history in read_tables(
            spark, data_dir, "salaries", "dept_emp", "dept_manager"
        )
    )
    max_salaries = (
        salaries.dropna(subset=["salary"])
        .groupBy("emp_no")
        .agg(F.max("salary").alias("salary"))
    )

    def with_salary(assignments: DataFrame) -> DataFrame:
        return skew_join(
            assignments.select("dept_no", "emp_no"), max_salaries, ["emp_no"]
        )

    highest_paid = F.min(struct(-col("salary").cast("bigint"), "emp_no", "salary"))
    managers = (
        with_salary(dept_manager)
        .groupBy("dept_no")
        .agg(
            highest_paid["emp_no"].alias("manager_no"),
            highest_paid["salary"].alias("manager_salary"),
        )
    )
    return (
        skew_join(with_salary(dept_emp), managers, ["dept_no"])
        .filter(col("salary") > col("manager_salary"))
        .select("dept_no", "emp_no", "salary", "manager_no", "manager_salary")
        .distinct()
    )
