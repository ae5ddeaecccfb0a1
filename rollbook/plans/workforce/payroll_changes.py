"""Year-over-year payroll changes and restatements for retroactive salary corrections."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when, year

from rollbook.functions.dates import last_completed_year
from rollbook.operators.expansion import explode_range
from rollbook.operators.joins import skew_join
from rollbook.operators.periods import clip
from rollbook.plans.workforce import REPORT_DATE
from rollbook.plans.workforce.pay_history import salary_history_merge
from rollbook.plans.workforce.payroll import (
    month_end_payroll,
    month_end_totals,
    payroll_snapshots,
    with_mean_pay,
)
from rollbook.sources import files
from rollbook.sources.inputs import read_tables
from rollbook.sources.origins import reserve_output
from rollbook.sources.tables import publish

_PAYROLL_KEYS = ["month_end", "dept_no"]


def payroll_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Merge salary changes, restate the month-end payroll snapshots and return the changed totals.

    Only employees with a salary change are recomputed, and their deltas are added to the stored
    totals. The changes are published as ``restated_payroll`` before any snapshot is restated, so
    the old values survive an interrupted run. Months before the first change are not rewritten.
    """
    input_tables = ["salaries", "dept_emp", "salary_changes"]
    name = "restated_payroll"
    folder = reserve_output(
        spark, data_dir, output_dir, name, input_tables, [name], as_of=as_of
    )
    salaries, dept_emp, salary_changes = read_tables(spark, data_dir, *input_tables)
    snapshots = payroll_snapshots(spark, folder)
    original = month_end_payroll(salaries, dept_emp, date.min, as_of)
    snapshots.replace(original, date.min, as_of, once_as="before_restatement")

    def filter_affected(history: DataFrame) -> DataFrame:
        return skew_join(
            history, salary_changes.select("emp_no").distinct(), ["emp_no"], "left_semi"
        )

    merged = salary_history_merge(spark, data_dir, folder).drop("origin")
    weighted = merged.withColumn("weight", lit(1)).union(
        salaries.withColumn("weight", lit(-1))
    )
    deltas = month_end_totals(
        filter_affected(weighted), filter_affected(dept_emp), date.min, as_of
    )
    changed = publish(
        _apply_payroll_deltas(snapshots.read(), deltas), files.join(folder, name)
    )

    first_month, last_month = changed.agg(
        F.min("month_end"), F.max("month_end")
    ).first()
    if first_month:
        totals = changed.select(*_PAYROLL_KEYS, "new_pairs", "new_payroll")
        restated = with_mean_pay(totals.toDF(*_PAYROLL_KEYS, "pairs", "annual_payroll"))
        unchanged = snapshots.read().join(changed, _PAYROLL_KEYS, "left_anti")
        snapshots.replace(
            unchanged.unionByName(restated),
            first_month,
            last_month,
            once_as="restatement",
        )
    return changed


def _apply_payroll_deltas(existing: DataFrame, deltas: DataFrame) -> DataFrame:
    old_pairs, old_payroll = (
        coalesce(name, lit(0)) for name in ("pairs", "annual_payroll")
    )
    return (
        deltas.toDF(*_PAYROLL_KEYS, "more_pairs", "more_payroll")
        .filter((col("more_pairs") != 0) | (col("more_payroll") != 0))
        .join(existing, _PAYROLL_KEYS, "left")
        .select(
            *_PAYROLL_KEYS,
            old_pairs.alias("old_pairs"),
            (old_pairs + col("more_pairs")).alias("new_pairs"),
            old_payroll.alias("old_payroll"),
            (old_payroll + col("more_payroll")).alias("new_payroll"),
        )
    )


def payroll_change_bridge(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Break down each department's year-over-year payroll change, up to the as-of date.

    A member is an employee with an active salary and assignment on 31 December. Their highest
    active salary counts in full in each of their departments. Employees entering or leaving a
    department are transfers if they are a member of any department at the other year end, and
    otherwise joiners or leavers. The result satisfies
    ``closing = opening + joiners + transfers_in + raises - transfers_out - leavers``.
    """
    salaries, dept_emp = read_tables(spark, data_dir, "salaries", "dept_emp")
    join_keys = ["emp_no", "report_year"]
    pay = _values_at_year_boundaries(
        salaries.dropna(subset="salary"), col("salary").cast("bigint"), as_of
    )
    assignments = _values_at_year_boundaries(dept_emp, lit(True), as_of, "dept_no")
    assignments = assignments.withColumnsRenamed(
        {"before": "was_here", "after": "is_here"}
    )
    employment_flags = assignments.groupBy(*join_keys).agg(
        F.max("was_here"), F.max("is_here")
    )
    # Opening and closing salary per employee, or null if they had no assignment on that date.
    members = pay.join(
        employment_flags.toDF(*join_keys, "was", "is").hint("merge"), join_keys
    ).select(
        *join_keys,
        when(col("was"), col("before")).alias("before"),
        when(col("is"), col("after")).alias("after"),
    )

    opening_salary = col("before")
    closing_salary = col("after")
    dept_opening = when(col("was_here"), opening_salary)
    dept_closing = when(col("is_here"), closing_salary)
    amounts = {
        "opening": dept_opening,
        "joiners": when(opening_salary.isNull(), dept_closing),
        "transfers_in": when(
            dept_opening.isNull() & opening_salary.isNotNull(), dept_closing
        ),
        "raises": dept_closing - dept_opening,
        "transfers_out": when(
            dept_closing.isNull() & closing_salary.isNotNull(), dept_opening
        ),
        "leavers": when(closing_salary.isNull(), dept_opening),
        "closing": dept_closing,
    }
    return (
        skew_join(assignments, members.hint("merge"), join_keys)
        .filter(dept_opening.isNotNull() | dept_closing.isNotNull())
        .groupBy("dept_no", "report_year")
        .agg(
            *[
                coalesce(F.sum(amount), lit(0)).alias(name)
                for name, amount in amounts.items()
            ]
        )
    )


def _values_at_year_boundaries(
    history: DataFrame, value: Column, as_of: date, *keys: str
) -> DataFrame:
    """Return the maximum active ``value`` at each year boundary, per employee, ``keys`` and year.

    ``before`` is the value at the previous year end and ``after`` is the value at this year end.
    """
    year_ranges = clip(history, until=as_of).withColumns(
        {"first": year("from_date"), "last": last_completed_year("to_date")}
    )
    first_year = col("first")
    last_year = col("last")
    report_year = col("report_year")
    last_report_year = least(last_year + 1, last_completed_year(as_of))
    return (
        explode_range(
            year_ranges.filter(first_year <= last_year),
            first_year,
            last_report_year,
            "report_year",
        )
        .groupBy("emp_no", *keys, "report_year")
        .agg(
            F.max(when(report_year > first_year, value)).alias("before"),
            F.max(when(report_year <= last_year, value)).alias("after"),
        )
    )
