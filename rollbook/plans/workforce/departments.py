"""Department headcount, intake and transfer reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    explode,
    lag,
    lit,
    struct,
    year,
)

from rollbook.functions.dates import last_completed_year
from rollbook.functions.numbers import truncated_divide, to_wide_decimal
from rollbook.operators.crowding import route_by_skew
from rollbook.operators.expansion import explode_range
from rollbook.operators.joins import with_reusable_shuffle, skew_join, snapshot_as_of
from rollbook.operators.periods import clip, count_distinct_members_per_point
from rollbook.operators.ranking import filter_max_score_per_group
from rollbook.operators.windows import number_rows
from rollbook.plans.workforce import REPORT_DATE
from rollbook.plans.workforce.totals import (
    mean_salary,
    running_means,
    salary_totals,
    yearly_means,
    yearly_pay_by_dept,
)
from rollbook.sources.inputs import read_table, read_tables

# A department is large if its assignment count exceeds LARGE_DEPARTMENT or total / EQUAL_SHARES.
LARGE_DEPARTMENT = 15_000
EQUAL_SHARES = 9


def large_departments(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    threshold: int = LARGE_DEPARTMENT,
    shares: int = EQUAL_SHARES,
) -> DataFrame:
    """Return departments whose current assignment count exceeds a fixed or relative threshold.

    The relative threshold, intended for smaller companies, is the total current assignment count
    divided by ``shares`` and rounded down. A department appears once per threshold it exceeds.
    """
    dept_counts = (
        snapshot_as_of(read_table(spark, data_dir, "dept_emp"), as_of)
        .groupBy("dept_no")
        .agg(count("*").alias("emp_quantity"))
    )
    thresholds = create_map(
        lit("fixed"), lit(threshold).cast("bigint"), lit("relative"), col("share")
    )
    return (
        dept_counts.withColumn(
            "share",
            dept_counts.agg(truncated_divide(F.sum("emp_quantity"), shares)).scalar(),
        )
        .select(
            explode(thresholds).alias("rule", "threshold"), "dept_no", "emp_quantity"
        )
        .filter(col("emp_quantity") > col("threshold"))
    )


def intake_by_dept_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assignments by department and start year, including those with a null start date."""
    return (
        read_table(spark, data_dir, "dept_emp")
        .groupBy("dept_no", year("from_date").alias("year"))
        .agg(count("*").alias("quantity"))
    )


def _get_top_intake_depts_and_pay(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    """Return each year's top departments by intake and ``yearly_pay_by_dept`` filtered to them."""
    top_depts = with_reusable_shuffle(
        filter_max_score_per_group(
            intake_by_dept_year(spark, data_dir), "year", "quantity"
        )
    )
    salaries, dept_emp = read_tables(spark, data_dir, "salaries", "dept_emp")
    return [top_depts, yearly_pay_by_dept(salaries, dept_emp, only=top_depts)]


def top_intake_dept_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departments with the most new assignments per year, with that year's mean salary.

    The mean matches ``avg_salary_by_dept_year``. A top department with no row in that report is
    dropped, without falling back to the next-ranked department.
    """
    top_depts, yearly_pay = _get_top_intake_depts_and_pay(spark, data_dir)
    avg_salaries = yearly_means(yearly_pay)
    return (
        top_depts.join(
            avg_salaries.withColumnRenamed("salary_year", "year"), ["dept_no", "year"]
        )
        .select(
            col("year").alias("report_year"),
            "dept_no",
            "avg_salary",
            col("quantity").alias("max_quant"),
        )
        .orderBy("report_year", "dept_no")
    )


def top_intake_dept_per_year_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departments with the most new assignments per year, with running mean salary.

    The mean matches ``running_avg_salary_by_dept_year``. It is null for assignments with a null
    start date and for years in which no salary record starts for the department's employees.
    """
    top_depts, yearly_pay = _get_top_intake_depts_and_pay(spark, data_dir)
    avg_salaries = running_means(yearly_pay)
    return top_depts.join(
        avg_salaries.withColumnRenamed("salary_year", "year"),
        ["dept_no", "year"],
        "left",
    ).select("year", "dept_no", "quantity", "avg_salary")


def largest_dept_by_headcount(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the departments with the highest headcount on each 31 December up to ``as_of``.

    ``avg_salary`` is the mean of their employees' salary records valid on that date.
    """

    def with_year_end_range(history: DataFrame) -> DataFrame:
        return clip(history, until=as_of).withColumns(
            {"first": year("from_date"), "last": last_completed_year("to_date")}
        )

    salaries, assignments = map(
        with_year_end_range, read_tables(spark, data_dir, "salaries", "dept_emp")
    )
    top_depts = filter_max_score_per_group(
        count_distinct_members_per_point(assignments, ["dept_no"], "emp_no"),
        "point",
        "members",
    )
    top_dept_employees = (
        skew_join(assignments, top_depts, ["dept_no"])
        .filter(col("point").between(col("first"), col("last")))
        .select("point", "dept_no", "members", "emp_no")
        .distinct()
    )
    employee_salary_totals = (
        explode_range(salaries, "first", "last", "point")
        .groupBy("emp_no", "point")
        .agg(*salary_totals())
    )
    return (
        top_dept_employees.join(employee_salary_totals, ["emp_no", "point"], "left")
        .withColumnsRenamed({"point": "report_year", "members": "headcount"})
        .groupBy("report_year", "dept_no", "headcount")
        .agg(
            F.sum(to_wide_decimal("total")).alias("total"),
            F.sum("count").alias("count"),
        )
        .select("report_year", "dept_no", "headcount", mean_salary())
    )


def dept_transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers and distinct employees by year, source department and target department.

    A transfer is an assignment whose department differs from the employee's previous one.
    Assignments are ordered by start date, with ties broken by department. Those with a null start
    date are excluded.
    """
    order_cols = ["from_date", "dept_no"]
    assignments = (
        read_table(spark, data_dir, "dept_emp")
        .filter(col("from_date").isNotNull())
        .select("emp_no", *order_cols)
    )
    return (
        _with_previous_entry(assignments, order_cols)
        .filter(col("previous.dept_no") != col("dept_no"))
        .groupBy(
            year("from_date").alias("move_year"),
            col("previous.dept_no").alias("from_dept"),
            col("dept_no").alias("to_dept"),
        )
        .agg(count("*").alias("moves"), count_distinct("emp_no").alias("people"))
    )


def _with_previous_entry(assignments: DataFrame, order_cols: list[str]) -> DataFrame:
    """Deduplicate assignments and add the employee's ``previous`` assignment to each row.

    For non-skewed keys, the deduplication and the window share a single shuffle.
    """

    def lag_unskewed(df: DataFrame) -> DataFrame:
        previous = lag(struct(*order_cols)).over(
            Window.partitionBy("emp_no").orderBy(*order_cols)
        )
        return df.repartition("emp_no").distinct().withColumn("previous", previous)

    def lag_skewed(df: DataFrame) -> DataFrame:
        return number_rows(
            df.distinct(), ["emp_no"], order_cols, "_", previous="previous"
        ).drop("_")

    return route_by_skew([assignments], "emp_no", lag_unskewed, lag_skewed)
