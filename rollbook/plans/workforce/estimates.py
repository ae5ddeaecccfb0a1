"""Workforce metrics computed from compact histograms and sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    year,
)

from rollbook.functions.numbers import to_wide_decimal
from rollbook.functions.sketches import distinct_sketch
from rollbook.operators.duplicates import COPIES_COLUMN, count_per_key
from rollbook.operators.joins import skew_join, snapshot_as_of
from rollbook.operators.windows import running_totals
from rollbook.plans.workforce import REPORT_DATE
from rollbook.sources import files
from rollbook.sources.inputs import read_table, read_tables
from rollbook.sources.origins import reserve_output
from rollbook.sources.tables import publish

PERCENTILES = (10, 25, 50, 75, 90)


def approx_salary_quantiles_by_dept(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute current salary percentiles for each department.

    Each percentile is the lowest salary whose cumulative share of the department's ``pairs``
    reaches that percentage. Results are exact because they come from a histogram of pair counts
    per salary. Duplicate rows are pre-aggregated into counts before the join.
    """
    salaries, dept_emp = read_tables(spark, data_dir, "salaries", "dept_emp")
    assignment_counts = count_per_key(
        snapshot_as_of(dept_emp, as_of), ["emp_no", "dept_no"]
    )
    salary_counts = (
        snapshot_as_of(salaries, as_of)
        .dropna(subset="salary")
        .groupBy("emp_no", "salary")
        .count()
    )
    histogram = (
        skew_join(assignment_counts, salary_counts, ["emp_no"])
        .groupBy("dept_no", "salary")
        .agg(F.sum(col(COPIES_COLUMN) * col("count")).alias("pairs"))
    )
    return (
        running_totals(histogram, ["dept_no"], "salary", ["pairs"])
        .withColumn("pct", explode(lit(list(PERCENTILES))))
        .filter(
            to_wide_decimal("pairs_so_far") * 100
            >= to_wide_decimal("pairs_in_all") * col("pct")
        )
        .groupBy("dept_no", "pct", col("pairs_in_all").alias("pairs"))
        .agg(F.min("salary").alias("salary"))
    )


def yearly_staff_sketches(salaries: DataFrame) -> DataFrame:
    """Return the record count and a mergeable HLL ``sketch`` of employees per salary start year."""
    return (
        salaries.filter(col("from_date").isNotNull())
        .groupBy(year("from_date").alias("salary_year"))
        .agg(
            count("*").alias("pay_records"),
            distinct_sketch("emp_no").alias("sketch"),
        )
    )


def estimate_paid_staff_between(
    sketches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """From ``yearly_staff_sketches``, the people with a new pay record in a range of years."""
    return sketches.filter(col("salary_year").between(first_year, last_year)).agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("people_estimate")
    )


def approx_paid_staff_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate yearly and cumulative distinct counts of employees with a new salary record.

    Writes one small HLL sketch per year and computes the estimates from those sketches alone.
    """
    table_name = "yearly_staff_sketches"
    base_dir = reserve_output(
        spark, data_dir, output_dir, table_name, ["salaries"], [table_name]
    )
    salaries = read_table(spark, data_dir, "salaries")
    sketches = publish(
        yearly_staff_sketches(salaries), files.join(base_dir, table_name)
    )
    # The unpartitioned window is safe because there is only one row per year.
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("salary_year"))
    return sketches.select(
        "salary_year",
        "pay_records",
        hll_sketch_estimate("sketch").alias("people_estimate"),
        hll_sketch_estimate(cumulative_sketch).alias("people_so_far_estimate"),
    )
