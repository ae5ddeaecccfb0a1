"""Reports and maintenance jobs for employee salary history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    lag,
    last_value,
    least,
    lit,
    posexplode,
    row_number,
    when,
)

from rollbook.functions.dates import OPEN_END_DATE, days_between, has_valid_period
from rollbook.operators.constraints import REASON, filter_valid, filter_rejected
from rollbook.operators.duplicates import last_per_key
from rollbook.operators.joins import skew_join
from rollbook.operators.layering import resolve_overlapping_periods
from rollbook.operators.overlaps import overlap_join
from rollbook.operators.periods import find_gaps_and_overlaps
from rollbook.sources import files
from rollbook.sources.inputs import read_table, read_tables
from rollbook.sources.origins import reserve_output
from rollbook.sources.tables import publish, publish_all
from rollbook.sources.workspace import materialize


def deduplicate_salaries(salaries: DataFrame) -> DataFrame:
    """Deduplicate salaries by employee and start date, keeping the highest amount.

    This also limits each employee to one row per date, which bounds window partition sizes.
    """
    non_null = salaries.filter(col("salary").isNotNull() & col("from_date").isNotNull())
    return non_null.groupBy("emp_no", "from_date").agg(F.max("salary").alias("salary"))


def pay_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's salary sequence with raises, days between changes and final salary."""
    window = Window.partitionBy("emp_no").orderBy("from_date")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return deduplicate_salaries(read_table(spark, data_dir, "salaries")).select(
        "*",
        row_number().over(window).cast("bigint").alias("record_no"),
        (col("salary").cast("bigint") - lag("salary").over(window)).alias(
            "raise_amount"
        ),
        days_between(lag("from_date").over(window), "from_date").alias(
            "days_since_previous"
        ),
        last_value("salary").over(unbounded_window).alias("last_salary"),
    )


def salary_period_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salary period gaps and overlaps, where as-of reports miss or double-count employees."""
    return find_gaps_and_overlaps(read_table(spark, data_dir, "salaries"), "emp_no")


def pay_assignment_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a combined timeline of each employee's salaries and department assignments.

    The output has one row per distinct assignment and distinct salary record that overlap by at
    least one day.
    """
    name = "pay_assignment_timeline"
    input_tables = ["dept_emp", "salaries"]
    folder = reserve_output(spark, data_dir, output_dir, name, input_tables, [name])
    dept_emp, salaries = read_tables(spark, data_dir, *input_tables)
    timeline = overlap_join(dept_emp.distinct(), salaries.distinct(), "emp_no").select(
        "emp_no", "dept_no", "salary", "from_date", "to_date"
    )
    return publish(timeline, files.join(folder, name))


def pay_history_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a non-overlapping salary history, merging adjacent periods with the same salary.

    Where records overlap, the latest start date takes precedence, then the highest salary. An
    older record therefore resumes after a shorter one nested in it. Records with a null salary or
    an invalid period are quarantined in ``unusable_salaries`` with a rejection reason.
    """
    output_tables = ["repaired_salaries", "unusable_salaries"]
    folder = reserve_output(
        spark, data_dir, output_dir, "pay_history_repair", ["salaries"], output_tables
    )
    rejection_reason = (
        when(col("salary").isNull(), "missing_salary")
        .when(has_valid_period().isNull(), "missing_date")
        .when(~has_valid_period(), "reversed_period")
    )
    validated = read_table(spark, data_dir, "salaries").withColumn(
        REASON, rejection_reason
    )
    tables = resolve_overlapping_periods(
        filter_valid(validated), "emp_no", "salary"
    ), filter_rejected(validated)
    return publish_all(folder, dict(zip(output_tables, tables, strict=True)))[
        "repaired_salaries"
    ]


def salary_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert changes into the salary history and publish it along with the rejected changes."""
    input_tables = ["salaries", "salary_changes"]
    output_tables = ["salaries", "refused_salary_changes"]
    output_dir = reserve_output(
        spark, data_dir, output_dir, "salary_history_merge", input_tables, output_tables
    )
    salaries, salary_changes = read_tables(spark, data_dir, *input_tables)
    salary_changes = salary_changes.withColumn(
        REASON,
        when(col("salary").isNull(), "missing_salary").when(
            col("from_date").isNull(), "missing_date"
        ),
    )
    tables = {
        "salaries": merge_notices(salaries, filter_valid(salary_changes)),
        "refused_salary_changes": filter_rejected(salary_changes),
    }
    return publish_all(output_dir, tables)["salaries"]


def merge_notices(salaries: DataFrame, salary_changes: DataFrame) -> DataFrame:
    """Upsert validated ``salary_changes`` into the history, tagging each row with its ``origin``.

    Changes are deduplicated by employee and start date, keeping the latest recorded. A change
    updates the records with the same start date (``corrected``). If none match, it adds a new
    record (``inserted``) and closes the records active on that date. All other records have the
    origin ``stored``.
    """
    merge_keys = ["emp_no", "from_date"]
    latest_changes = last_per_key(
        salary_changes, merge_keys, "recorded_at", "change_no"
    ).select(*merge_keys, "salary")
    edits = materialize(_build_history_edits(salaries, latest_changes))
    inserted = edits.filter("inserts").select(
        "emp_no",
        col("notified").alias("salary"),
        "from_date",
        least("next_day", lit(OPEN_END_DATE)).alias("to_date"),
        lit("inserted").alias("origin"),
    )
    is_truncated = col("next_insert") < col("to_date")
    existing = skew_join(
        salaries, edits.filter(~col("inserts")), merge_keys, "left"
    ).select(
        "emp_no",
        coalesce("notified", "salary").alias("salary"),
        "from_date",
        when(is_truncated, col("next_insert"))
        .otherwise(col("to_date"))
        .alias("to_date"),
        when(col("notified").isNull(), "stored").otherwise("corrected").alias("origin"),
    )
    return existing.union(inserted)


def _build_history_edits(salaries: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the effective dates of changes and the start dates of records truncated by an insert.

    Edits are derived from a per-employee timeline of period boundaries and change dates. An
    inserted record ends at the next date on that timeline. End dates count too: a record that
    ends before the next start must have been active at the insert, so the insert splits it.
    """
    affected = skew_join(
        salaries, latest_changes.select("emp_no").distinct(), ["emp_no"], "left_semi"
    )
    boundary_dates = array("from_date", when(has_valid_period(), col("to_date")))
    boundaries = affected.select(
        "emp_no", "to_date", posexplode(boundary_dates).alias("end", "day")
    )
    change_events = latest_changes.select(
        "emp_no", col("from_date").alias("day"), "salary"
    )
    is_start = col("end") == 0
    timeline = (
        boundaries.filter(col("day").isNotNull())
        .unionByName(change_events, allowMissingColumns=True)
        .groupBy("emp_no", col("day").alias("from_date"))
        .agg(
            F.max("salary").alias("notified"),
            F.max(when(is_start, col("to_date"))).alias("runs_until"),
            (F.max("salary").isNotNull() & (count_if(is_start) == 0)).alias("inserts"),
        )
    )
    desc_window = Window.partitionBy("emp_no").orderBy(desc("from_date"))
    return timeline.withColumns(
        {
            "next_day": lag("from_date").over(desc_window),
            "next_insert": F.min(when(col("inserts"), col("from_date"))).over(
                desc_window
            ),
        }
    ).filter(col("notified").isNotNull() | (col("next_insert") < col("runs_until")))
