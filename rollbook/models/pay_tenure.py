"""Linear regression of salary on tenure."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from rollbook.functions.dates import DAYS_PER_YEAR, days_between
from rollbook.functions.numbers import truncated_divide, to_wide_decimal
from rollbook.operators.joins import skew_join, snapshot_as_of
from rollbook.plans.workforce import REPORT_DATE
from rollbook.sources.inputs import read_tables


def pay_tenure_regression(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Fit a least-squares regression of current salary on years of tenure for each department.

    Departments with fewer than two distinct tenures are omitted. If all salaries in a department
    are equal, the slope is 0 and ``r_squared`` is null.

    The fit uses exact sums of tenure in days (``x``) and salary (``y``). These can be aggregated
    per employee before the join, and distinguish zero from near-zero variance without a tolerance.
    """
    salaries, dept_emp, employees = read_tables(
        spark, data_dir, "salaries", "dept_emp", "employees"
    )
    salary = col("salary").cast("bigint")
    salary_sums = (
        snapshot_as_of(salaries, as_of)
        .filter(salary.isNotNull())
        .groupBy("emp_no")
        .agg(
            count("*").alias("n"),
            F.sum(salary).alias("y"),
            F.sum(to_wide_decimal(salary * salary)).alias("yy"),
        )
    )
    employee_sums = salary_sums.join(
        employees.filter(col("hire_date").isNotNull()), "emp_no"
    )

    n = col("n")
    tenure_days = to_wide_decimal(days_between("hire_date", as_of))
    terms = {
        "n": n,
        "x": tenure_days * n,
        "y": to_wide_decimal("y"),
        "xx": tenure_days * tenure_days * n,
        "xy": tenure_days * col("y"),
        "yy": col("yy"),
    }
    dept_stats = (
        skew_join(snapshot_as_of(dept_emp, as_of), employee_sums, ["emp_no"])
        .groupBy("dept_no")
        .agg(*[F.sum(term).alias(name) for name, term in terms.items()])
        .withColumns(
            {a + b: _centred_cross_product(a, b) for a, b in ("xx", "xy", "yy")}
        )
        .filter(col("xx") > 0)
    )
    daily_slope = col("xy") / col("xx")
    return dept_stats.select(
        "dept_no",
        n.alias("pairs"),
        (daily_slope * DAYS_PER_YEAR).alias("slope"),
        ((col("y") - daily_slope * col("x")) / n).alias("intercept"),
        try_divide(daily_slope * col("xy"), "yy").alias("r_squared"),
    )


def _centred_cross_product(a: str, b: str) -> Column:
    """Compute the sum of ``(a - mean a) * (b - mean b)`` from the raw sums ``a``, ``b`` and ``ab``.

    The integer parts of the means are subtracted exactly, which limits floating-point arithmetic
    to the small remainders.
    """
    n = col("n")
    quotient_a = truncated_divide(a, n)
    quotient_b = truncated_divide(b, n)
    remainder_a = col(a) % n
    remainder_b = col(b) % n
    exact_part = (
        col(a + b) - quotient_a * col(b) - to_wide_decimal(quotient_b) * remainder_a
    )
    return (
        exact_part.cast("double")
        - remainder_a.cast("double") * remainder_b.cast("double") / n
    )
