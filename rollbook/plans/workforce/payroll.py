"""Monthly payroll reports: budget coverage and month-end totals."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, when
from pyspark.sql.types import DoubleType

from rollbook.functions.dates import last_completed_month, month_end, epoch_month
from rollbook.functions.numbers import (
    from_cents,
    monthly_cents,
    rounded_ratio,
    to_wide_decimal,
)
from rollbook.operators.crowding import route_by_skew
from rollbook.operators.duplicates import COPIES_COLUMN, count_per_key
from rollbook.operators.expansion import repeat_rows
from rollbook.operators.joins import join_without_broadcast, skew_join, snapshot_as_of
from rollbook.operators.periods import clip, sum_spans_per_point
from rollbook.operators.windows import running_totals
from rollbook.plans.workforce import REPORT_DATE
from rollbook.sources import files
from rollbook.sources.inputs import read_tables
from rollbook.sources.schemas import BIGINT, DATE, TEXT, schema_of
from rollbook.sources.snapshots import SnapshotTable
from rollbook.sources.workspace import output_folder

# Default monthly payroll budget per department.
MONTHLY_BUDGET = 500_000


def payroll_within_budget(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    budget: int = MONTHLY_BUDGET,
) -> DataFrame:
    """Return the employees covered by each department's monthly budget, paying the lowest first.

    ``cum_sum`` is the total monthly pay of the department's current assignment-salary pairs at or
    below the row's salary. Equal salaries share one value, so either all or none are covered.
    """
    costs = _get_monthly_pay_costs(spark, data_dir, as_of, budget)
    paid_levels = (
        _pay_levels(costs, budget)
        .filter("paid")
        .select("dept_no", "cents", "amount_so_far")
    )
    within_budget = skew_join(costs, paid_levels, ["dept_no", "cents"]).select(
        "dept_no",
        "emp_no",
        from_cents("cents").alias("month_salary"),
        from_cents("amount_so_far").alias("cum_sum"),
        "pairs",
    )
    return repeat_rows(within_budget, "pairs")


def payroll_shortfall_by_dept(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DATE,
    budget: int = MONTHLY_BUDGET,
) -> DataFrame:
    """Return the count and total of salaries within and over each department's monthly budget."""
    is_paid = col("paid")

    def sum_if(measure: str, condition: Column) -> Column:
        return F.sum(when(condition, col(measure)).otherwise(0))

    levels = _pay_levels(_get_monthly_pay_costs(spark, data_dir, as_of, budget), budget)
    return levels.groupBy("dept_no").agg(
        sum_if("pairs", is_paid).alias("paid_count"),
        sum_if("pairs", ~is_paid).alias("waiting_count"),
        from_cents(sum_if("amount", is_paid)).alias("paid_amount"),
        from_cents(sum_if("amount", ~is_paid)).alias("waiting_amount"),
        from_cents(F.max(when(is_paid, col("cents")))).alias("highest_paid"),
    )


def _sum_by_pay_level(costs: DataFrame, group_key: str) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("pairs", "amount")]
    return costs.groupBy(group_key, "cents").agg(*sums)


def _pay_levels(costs: DataFrame, budget: int) -> DataFrame:
    """Return the running cost per department and pay level, flagged ``paid`` if within budget."""
    levels = running_totals(
        _sum_by_pay_level(costs, "dept_no"), ["dept_no"], "cents", ["amount"]
    )
    return levels.withColumn("paid", col("amount_so_far") <= budget * 100)


def _get_monthly_pay_costs(
    spark: SparkSession, data_dir: str, as_of: date, budget: int
) -> DataFrame:
    """Join current assignments to current monthly salaries in ``cents``.

    Each row represents ``pairs`` assignment-salary pairs with a total cost of ``amount``.
    """
    salaries, dept_emp = read_tables(spark, data_dir, "salaries", "dept_emp")
    current_assignments = snapshot_as_of(dept_emp, as_of)
    cents = monthly_cents("salary")
    current_pay = (
        snapshot_as_of(salaries, as_of)
        .filter(cents.isNotNull())
        .select(
            "emp_no", cents.alias("cents"), lit(1).alias("pairs"), cents.alias("amount")
        )
    )

    def join_preaggregated(assignments: DataFrame, pay: DataFrame) -> DataFrame:
        limit_cents = budget * 100 + _max_negative_pay_offset(
            current_assignments, current_pay
        )
        levels = _collapse_over_budget_levels(
            _sum_by_pay_level(pay, "emp_no"), limit_cents
        )
        row_count = col(COPIES_COLUMN)
        weighted_cols = {
            "pairs": col("pairs") * row_count,
            "amount": to_wide_decimal("amount") * row_count,
        }
        assignment_counts = count_per_key(assignments, ["emp_no", "dept_no"])
        return (
            assignment_counts.join(levels, "emp_no")
            .withColumns(weighted_cols)
            .drop(COPIES_COLUMN)
        )

    return route_by_skew(
        [current_assignments, current_pay],
        "emp_no",
        ordinary=lambda assignments, pay: assignments.join(pay, "emp_no"),
        crowded=join_preaggregated,
    )


def _max_negative_pay_offset(assignments: DataFrame, pay: DataFrame) -> int:
    """Return the largest amount, in cents, by which negative pay offsets any department's costs."""
    negative_pay = (
        pay.filter(col("cents") < 0)
        .groupBy("emp_no")
        .agg(F.sum("cents").alias("cents"))
    )
    by_dept = skew_join(assignments, negative_pay, ["emp_no"]).groupBy("dept_no")
    (min_total,) = (
        by_dept.agg(F.sum("cents").alias("cents")).agg(F.min("cents")).first()
    )
    return -(min_total or 0)


def _collapse_over_budget_levels(levels: DataFrame, limit_cents: int) -> DataFrame:
    """Collapse each employee's over-budget pay levels into a single cutoff level.

    The cutoff is the first level where the employee's own running total exceeds ``limit_cents``.
    No level from there up is paid in any of their departments, so ``paid`` flags are unaffected
    while the number of levels per employee stays bounded by the budget.
    """
    cutoffs = (
        running_totals(levels, ["emp_no"], "cents", ["amount"])
        .filter(col("amount_so_far") > limit_cents)
        .groupBy("emp_no")
        .agg(F.min("cents").alias("cutoff"))
    )
    with_cutoff = skew_join(levels, cutoffs, ["emp_no"], "left")
    return _sum_by_pay_level(
        with_cutoff.withColumn("cents", least("cents", "cutoff")), "emp_no"
    )


def month_end_payroll(
    salaries: DataFrame, dept_emp: DataFrame, since: date, until: date
) -> DataFrame:
    """Aggregate active salaries by department for each month end from ``since`` to ``until``."""
    weighted = salaries.withColumn("weight", lit(1))
    return with_mean_pay(month_end_totals(weighted, dept_emp, since, until))


def with_mean_pay(totals: DataFrame) -> DataFrame:
    """Filter ``month_end_totals`` output to rows with ``pairs > 0`` and add ``avg_salary``."""
    avg_salary = rounded_ratio("annual_payroll", "pairs")
    return totals.filter(col("pairs") > 0).withColumn("avg_salary", avg_salary)


def month_end_totals(
    salaries: DataFrame, dept_emp: DataFrame, since: date, until: date
) -> DataFrame:
    """Compute monthly ``pairs`` and ``annual_payroll``, weighting each salary by ``weight``.

    Each assignment-salary pair is tracked only by its start and end month. Totals are expanded to
    one row per month last, after aggregating to a single series per department.
    """
    measures = ["pairs", "annual_payroll"]
    assignments, pay = (
        clip(history, since, until).withColumns(
            {"first": epoch_month("from_date"), "last": last_completed_month("to_date")}
        )
        for history in (dept_emp, salaries.filter(col("salary").isNotNull()))
    )
    weight = col("weight").cast("bigint")
    pay = pay.withColumns({"pairs": weight, "annual_payroll": col("salary") * weight})

    def intersect_month_ranges(assignments: DataFrame, pay: DataFrame) -> DataFrame:
        pay = pay.withColumnsRenamed({"first": "paid_from", "last": "paid_to"})
        return assignments.join(pay, "emp_no").select(
            "dept_no",
            greatest("first", "paid_from").alias("first"),
            least("last", "paid_to").alias("last"),
            *measures,
        )

    def join_monthly_totals(assignments: DataFrame, pay: DataFrame) -> DataFrame:
        """Multiply an employee's pay in each month by their assignment count per department."""
        assignment_counts = sum_spans_per_point(
            assignments.withColumn("n", lit(1)), ["emp_no", "dept_no"], ["n"]
        )
        pay_totals = sum_spans_per_point(pay, ["emp_no"], measures)
        return join_without_broadcast(
            assignment_counts, pay_totals, ["emp_no", "point"]
        ).select(
            "dept_no",
            col("point").alias("first"),
            col("point").alias("last"),
            *[(col(name) * col("n")).alias(name) for name in measures],
        )

    month_ranges = route_by_skew(
        [assignments, pay], "emp_no", intersect_month_ranges, join_monthly_totals
    )
    totals = sum_spans_per_point(month_ranges, ["dept_no"], measures)
    return totals.select(month_end("point").alias("month_end"), "dept_no", *measures)


def payroll_snapshots(spark: SparkSession, folder: str) -> SnapshotTable:
    """Return the snapshot table that stores ``month_end_payroll`` results under ``folder``."""
    schema = schema_of(
        month_end=DATE,
        dept_no=TEXT,
        pairs=BIGINT,
        annual_payroll=BIGINT,
        avg_salary=DoubleType(),
    )
    return SnapshotTable(
        spark, files.join(folder, "monthly_dept_payroll"), schema, "month_end"
    )


def monthly_dept_payroll_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = date.min,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Backfill each department's month-end payroll and return the full snapshot table.

    The backfill covers ``since`` through ``as_of``. Rerunning into the same folder overwrites only
    the months in that run's date range.
    """
    table = payroll_snapshots(spark, output_folder(spark, data_dir, output_dir))
    salaries, dept_emp = read_tables(spark, data_dir, "salaries", "dept_emp")
    table.replace(month_end_payroll(salaries, dept_emp, since, as_of), since, as_of)
    return table.read()
