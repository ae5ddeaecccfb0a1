"""Streaming jobs for salary records and salary change events."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct
from pyspark.sql.types import StructType

from rollbook.functions.numbers import rounded_mean, to_wide_decimal
from rollbook.operators.duplicates import COPIES_COLUMN, count_per_key
from rollbook.operators.joins import skew_join, snapshot_as_of
from rollbook.plans.workforce import REPORT_DATE
from rollbook.plans.workforce.totals import mean_salary, salary_totals
from rollbook.sources import files
from rollbook.sources.inputs import MICRO_BATCH_BYTES, read_stream, read_table
from rollbook.sources.tables import cached
from rollbook.streaming.running import (
    deduplicate_stream,
    snapshot_static_table,
    open_keyed_table,
    maintain_aggregate_table,
    run_queries,
    stream_folder,
)

_REPORT_SCHEMA = "dept_no string, pairs bigint, avg_salary double, total decimal(38, 0)"


def stream_current_avg_salary_by_dept(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = MICRO_BATCH_BYTES,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Maintain the average current salary per department as salary records arrive.

    Salaries are pre-aggregated per employee before the join to department assignments. A stream
    cannot keep state for these two chained aggregations, so each micro-batch merges its totals
    into the stored report, which includes the ``total`` salary for that purpose.
    """
    name = f"current_avg_salary_by_dept/as_of={as_of}"
    folder = stream_folder(spark, data_dir, output_dir, ["dept_emp"], name)
    assignments_df = snapshot_as_of(read_table(spark, data_dir, "dept_emp"), as_of)
    assignments_table = snapshot_static_table(
        count_per_key(assignments_df, assignments_df.columns), folder, name, "emp_no"
    )
    report_table = open_keyed_table(
        spark, files.join(folder, name), StructType.fromDDL(_REPORT_SCHEMA), "dept_no"
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            snapshot_as_of(batch_df, as_of).groupBy("emp_no").agg(*salary_totals())
        ) as employee_totals_df:
            joined_df = skew_join(
                assignments_table.look_up(employee_totals_df),
                employee_totals_df,
                ["emp_no"],
            )
            with cached(_dept_totals(joined_df, col(COPIES_COLUMN))) as batch_totals_df:
                previous_totals_df = report_table.look_up(batch_totals_df).select(
                    "dept_no", "total", "pairs"
                )
                totals_df = _dept_totals(
                    batch_totals_df.union(previous_totals_df), lit(1)
                )
                updates_df = totals_df.select(
                    "*", col("count").alias("pairs"), mean_salary()
                )
                report_table.upsert(updates_df, batch_id)

    salaries_df = read_stream(spark, data_dir, "salaries", batch_bytes)
    run_queries(
        spark, folder, {name: salaries_df.writeStream.foreachBatch(merge_batch)}, every
    )
    return report_table.read().drop("total")


def _dept_totals(rows: DataFrame, weight: Column) -> DataFrame:
    weighted_sums = [
        F.sum(to_wide_decimal(name) * weight).alias(name) for name in ("total", "count")
    ]
    return rows.groupBy("dept_no").agg(*weighted_sums)


def stream_latest_salary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Maintain each employee's latest salary from a change feed with late and duplicate events.

    Events are ordered by effective date, so a backdated change never overwrites one that takes
    effect later. Events with a null salary or effective date are ignored.
    """
    changes_df = read_stream(spark, data_dir, "salary_changes", batch_bytes)
    latest_change = F.max(struct("from_date", "recorded_at", "change_no", "salary"))
    latest_df = (
        deduplicate_stream(
            changes_df.dropna(subset=["salary", "from_date"]), ["change_no"]
        )
        .groupBy("emp_no")
        .agg(
            *[
                latest_change[name].alias(name)
                for name in ("change_no", "salary", "from_date")
            ],
            count("*").alias("notices"),
        )
    )
    folder = stream_folder(spark, data_dir, output_dir, [], "latest_salary")
    return maintain_aggregate_table(
        latest_df, ["emp_no"], folder, "latest_salary", every
    )


def stream_daily_salary_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Maintain the daily salary change count, backdated change count and average salary.

    Each event is counted once, on the day it was recorded, even if it is late or duplicated.
    """
    changes_df = read_stream(spark, data_dir, "salary_changes", batch_bytes)
    daily_df = (
        deduplicate_stream(changes_df, ["change_no"])
        .withColumn("recorded_day", col("recorded_at").cast("date"))
        .groupBy("recorded_day")
        .agg(
            count("*").alias("notices"),
            count_if(col("from_date") < col("recorded_day")).alias("back_dated"),
            rounded_mean("salary").alias("avg_salary"),
        )
    )
    folder = stream_folder(spark, data_dir, output_dir, [], "daily_salary_changes")
    return maintain_aggregate_table(
        daily_df, ["recorded_day"], folder, "daily_salary_changes", every
    )
