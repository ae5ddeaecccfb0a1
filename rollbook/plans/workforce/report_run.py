"""Publishing the standard workforce reports for one date."""

import inspect
from collections.abc import Callable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from rollbook.operators.joins import snapshot_as_of
from rollbook.plans.workforce import (
    REPORT_DATE,
    departments,
    managers,
    pay,
    pay_comparison,
    payroll,
)
from rollbook.sources import files
from rollbook.sources.inputs import read_table
from rollbook.sources.origins import reserve_output
from rollbook.sources.tables import cached, run_concurrently, create, read_folders

STANDARD_REPORTS = (
    pay.avg_salary_by_year,
    pay.avg_salary_by_year_all,
    pay.current_avg_salary_by_dept,
    pay.avg_salary_by_dept_year,
    pay.running_avg_salary_by_dept_year,
    departments.large_departments,
    departments.top_intake_dept_per_year,
    departments.top_intake_dept_per_year_running,
    pay_comparison.top_salary_gap_current,
    pay_comparison.top_salary_gap_history,
    payroll.payroll_within_budget,
    managers.senior_manager,
    managers.senior_manager_with_salary,
    managers.senior_manager_whole_years,
    managers.senior_manager_whole_years_with_salary,
    managers.manager_tenure_by_hire,
    managers.manager_tenure_by_role,
    managers.nth_manager_per_dept,
)


def hr_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Publish every standard workforce report for one date, and count the rows of each.

    A report goes to ``<report>/as_of=<date>``, so runs for several dates can share a folder, and
    a run that was stopped writes only the reports still missing. Current pay, which many reports
    need, is cached, and Spark substitutes it into those reports' plans.
    """
    tables = {report: f"{report.__name__}/as_of={as_of}" for report in STANDARD_REPORTS}
    reads = ["employees", "salaries", "dept_emp", "dept_manager"]
    folder = reserve_output(
        spark, data_dir, output_dir, "hr_report_run", reads, [*tables.values()]
    )

    def run(report: Callable[..., DataFrame]) -> DataFrame:
        dated = (
            {"as_of": as_of} if "as_of" in inspect.signature(report).parameters else {}
        )
        path = files.join(folder, tables[report])
        if not files.exists(spark, path):
            create(report(spark, data_dir, **dated), path)
        return read_folders(spark, [path], StructType()).agg(
            lit(report.__name__).alias("report"),
            lit(as_of).alias("as_of"),
            count("*").alias("row_count"),
        )

    with cached(snapshot_as_of(read_table(spark, data_dir, "salaries"), as_of)):
        counts = run_concurrently(
            spark, *[partial(run, report) for report in STANDARD_REPORTS]
        )
    return reduce(DataFrame.union, counts)
