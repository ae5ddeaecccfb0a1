"""Test that approximate aggregates stay within their stated error bounds."""

from collections import defaultdict
from datetime import date

import pytest
from rollbook.functions.dates import OPEN_END_DATE
from rollbook.plans.school.enrolments import approx_distinct_students_per_teacher
from rollbook.plans.workforce import estimates
from rollbook.plans.workforce.listings import current_pay_by_assignment
from tests.support import (
    row_multiset,
    input_rows,
    collect_rows,
    run_sql,
    sample_folder,
    write_tables,
)


@pytest.fixture(params=["sf0.1", "awkward", "crowded", "empty"])
def data_dir(request) -> str:
    name = request.param
    return (
        sample_folder(name) if name.startswith("sf") else request.getfixturevalue(name)
    )


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_employee_with_many_assignments_does_not_affect_other_departments(
    spark, sample, tmp_path
):
    extra_assignments = [(-1, "elsewhere", date(2000, 1, 1), OPEN_END_DATE)] * 33
    tables = {name: input_rows(sample, name) for name in ("salaries", "dept_emp")}
    skewed_dir = write_tables(
        tmp_path, **tables | {"dept_emp": tables["dept_emp"] + extra_assignments}
    )
    before_df, after_df = (
        estimates.approx_salary_quantiles_by_dept(spark, path)
        for path in (sample, skewed_dir)
    )
    assert row_multiset(before_df) == row_multiset(after_df)


def test_paid_staff_counts_are_estimated_from_stored_sketches(spark, data_dir, output):
    employees_by_year = defaultdict(list)
    for emp_no, _, start_date, _ in input_rows(data_dir, "salaries"):
        if start_date:
            employees_by_year[start_date.year].append(emp_no)

    def count_distinct_employees(start_year, end_year):
        return len(
            {
                emp_no
                for year in employees_by_year
                if start_year <= year <= end_year
                for emp_no in employees_by_year[year]
            }
        )

    assert sorted(
        collect_rows(estimates.approx_paid_staff_by_year(spark, data_dir, output))
    ) == [
        (
            year,
            len(employees_by_year[year]),
            approx_count(count_distinct_employees(year, year)),
            approx_count(count_distinct_employees(0, year)),
        )
        for year in sorted(employees_by_year)
    ]
    sketches_df = spark.read.parquet(f"{output}/yearly_staff_sketches")
    range_estimate_df = estimates.estimate_paid_staff_between(sketches_df, 2003, 2011)
    assert collect_rows(range_estimate_df) == [
        (approx_count(count_distinct_employees(2003, 2011)),)
    ]


def test_distinct_students_per_teacher(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """SELECT teacher_no, count(*), count(DISTINCT student_no)
           FROM students JOIN teachers USING (teacher_no) GROUP BY ALL ORDER BY ALL""",
    )
    assert sorted(
        collect_rows(approx_distinct_students_per_teacher(spark, data_dir))
    ) == [
        (teacher_no, row_count, approx_count(student_count))
        for teacher_no, row_count, student_count in collect_rows(exact_counts)
    ]
