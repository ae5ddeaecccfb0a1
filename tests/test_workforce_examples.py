"""Tests for the workforce reports against hand-calculated results for five synthetic employees.

Employee 2 was hired on a leap day and has a salary change on the report date. Employee 3 changes
department, employees 3 and 4 have the same salary, and employee 5 has no salary record.
"""

from collections import Counter
from datetime import date

import pytest

from rollbook.functions.dates import OPEN_END_DATE
from rollbook.plans.workforce import (
    departments,
    managers,
    pay,
    pay_comparison,
    payroll,
    staff,
)
from rollbook.plans.workforce.pay_history import merge_notices
from rollbook.sources.inputs import read_tables
from tests.support import row_multiset, write_tables


@pytest.fixture(scope="module")
def firm(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("firm"),
        employees=[
            (1, "Ada", "Reed", date(2010, 1, 15)),
            (2, "Bo", "Lund", date(2012, 2, 29)),
            (3, "Cy", "Moss", date(2014, 5, 1)),
            (4, "Di", "Park", date(2016, 9, 1)),
            (5, "Ed", "Roy", date(2019, 3, 1)),
        ],
        salaries=[
            (1, 60_000, date(2018, 1, 1), date(2019, 1, 1)),
            (1, 78_000, date(2019, 1, 1), OPEN_END_DATE),
            (2, 48_000, date(2018, 6, 30), date(2020, 6, 30)),
            (2, 54_000, date(2020, 6, 30), OPEN_END_DATE),
            (3, 36_000, date(2019, 5, 1), OPEN_END_DATE),
            (4, 36_000, date(2019, 9, 1), OPEN_END_DATE),
        ],
        dept_emp=[
            (1, "A", date(2010, 1, 15), OPEN_END_DATE),
            (2, "A", date(2012, 2, 29), OPEN_END_DATE),
            (3, "A", date(2014, 5, 1), date(2016, 1, 1)),
            (3, "B", date(2016, 1, 1), OPEN_END_DATE),
            (4, "B", date(2016, 9, 1), OPEN_END_DATE),
            (5, "B", date(2019, 3, 1), OPEN_END_DATE),
        ],
        dept_manager=[
            (2, "A", date(2013, 1, 1), date(2019, 1, 1)),
            (1, "A", date(2019, 1, 1), OPEN_END_DATE),
            (3, "B", date(2017, 1, 1), OPEN_END_DATE),
        ],
    )


ADA_HIRE_DATE = date(2010, 1, 15)

EXAMPLES = {
    "the cutoff year is left out": (
        pay.avg_salary_by_year,
        {"before": 2020},
        [(2018, 54_000), (2019, 50_000)],
    ),
    "a change of pay on the report date counts twice": (
        pay.current_avg_salary_by_dept,
        {},
        [("A", 60_000), ("B", 36_000)],
    ),
    "a day later only the new pay counts": (
        pay.current_avg_salary_by_dept,
        {"as_of": date(2020, 7, 1)},
        [("A", 66_000), ("B", 36_000)],
    ),
    "later pay counts for a former department": (
        pay.avg_salary_by_dept_year,
        {},
        [
            ("A", 2018, 54_000),
            ("A", 2019, 57_000),
            ("A", 2020, 54_000),
            ("B", 2019, 36_000),
        ],
    ),
    "the running mean has a null year for the unpaid": (
        pay.running_avg_salary_by_dept_year,
        {},
        [
            ("A", 2018, 54_000),
            ("A", 2019, 55_500),
            ("A", 2020, 55_200),
            ("B", None, None),
            ("B", 2019, 36_000),
        ],
    ),
    "a threshold must be exceeded": (
        departments.large_departments,
        {"threshold": 2, "shares": 2},
        [("fixed", 2, "B", 3), ("relative", 2, "B", 3)],
    ),
    "intake winners without a mean drop out": (
        departments.top_intake_dept_per_year,
        {},
        [(2019, "B", 36_000, 1)],
    ),
    "the running variant keeps them": (
        departments.top_intake_dept_per_year_running,
        {},
        [
            (2010, "A", 1, None),
            (2012, "A", 1, None),
            (2014, "A", 1, None),
            (2016, "B", 2, None),
            (2019, "B", 1, 36_000),
        ],
    ),
    "seniority goes by hire date": (
        managers.senior_manager,
        {},
        [(1, "A", ADA_HIRE_DATE, "Reed", 10.463)],
    ),
    "whole years are completed years": (
        managers.senior_manager_whole_years_with_salary,
        {},
        [(1, "Ada Reed", "A", ADA_HIRE_DATE, 78_000, 10)],
    ),
    "no manager need reach the longest service": (
        managers.senior_manager_whole_years,
        {"as_of": date(2018, 1, 1)},
        [],
    ),
    "time in the role picks someone else": (
        managers.manager_tenure_by_role,
        {},
        [(3, "Moss", 36_000, date(2014, 5, 1), 3.5, 6.17)],
    ),
    "the widest current gap": (
        pay_comparison.top_salary_gap_current,
        {"k": 1},
        [(1, "A", 78_000, 60_000, 18_000)],
    ),
    "a past assignment has the widest gap of all": (
        pay_comparison.top_salary_gap_history,
        {"k": 1},
        [(3, "A", 36_000, 60_000, 24_000)],
    ),
    "only one department had a second manager": (
        managers.nth_manager_per_dept,
        {},
        [(1, "Ada Reed", "A", date(2019, 1, 1), ADA_HIRE_DATE)],
    ),
    "equal earners are cut together": (
        payroll.payroll_within_budget,
        {"budget": 5_000},
        [("A", 2, 4_000, 4_000)],
    ),
    "the budget can be spent to the cent": (
        payroll.payroll_shortfall_by_dept,
        {"budget": 6_000},
        [("A", 1, 2, 4_000, 11_000, 4_000), ("B", 2, 0, 6_000, 0, 3_000)],
    ),
    "the roster keeps unpaid staff": (
        staff.staff_roster_today,
        {"as_of": date(2018, 1, 1)},
        [
            (1, "Ada Reed", "A", 60_000),
            (2, "Bo Lund", "A", None),
            (3, "Cy Moss", "B", None),
            (4, "Di Park", "B", None),
        ],
    ),
}


@pytest.mark.parametrize("case", EXAMPLES)
def test_report_matches_expected_rows(spark, firm, case):
    job, options, expected = EXAMPLES[case]
    assert row_multiset(job(spark, firm, **options)) == Counter(expected)


def test_merge_notices_is_idempotent_for_salaries_and_dates(spark, awkward):
    salaries_df, changes_df = read_tables(spark, awkward, "salaries", "salary_changes")
    changes_df = changes_df.dropna()
    merged_df = merge_notices(salaries_df, changes_df).drop("origin")
    assert row_multiset(merged_df) != row_multiset(salaries_df)
    assert row_multiset(
        merge_notices(merged_df, changes_df).drop("origin")
    ) == row_multiset(merged_df)
