"""Test window and period reports on three synthetic employees against hand-calculated results.

Employee 1 has two salary records with the same start date and a temporary raise overlapping both.
Employee 2 leaves and is rehired into another department, where employee 3 earns the same salary.
Employee 3 also has rows with null dates.
"""

from collections import Counter
from datetime import date

import pytest

from rollbook.functions.dates import OPEN_END_DATE
from rollbook.plans.workforce import (
    departments,
    listings,
    managers,
    pay,
    pay_history,
    payroll_changes,
    staff,
)
from tests.support import row_multiset, write_tables

JAN_17, JAN_18, JAN_19 = (date(year, 1, 1) for year in (2017, 2018, 2019))
DEC_17 = date(2017, 12, 31)
DEC_18 = date(2018, 12, 31)
RAISE = date(2018, 1, 1), date(2018, 3, 14)


@pytest.fixture(scope="module")
def firm(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("firm"),
        employees=[
            (1, "Ada", None, JAN_17),
            (2, "Bo", None, JAN_17),
            (3, "Cy", None, JAN_18),
        ],
        salaries=[
            (1, 1_200, JAN_17, OPEN_END_DATE),
            (1, 2_400, JAN_17, DEC_18),
            (1, 6_000, *RAISE),
            (2, 3_600, JAN_17, DEC_17),
            (2, 4_800, JAN_19, OPEN_END_DATE),
            (3, 4_800, JAN_18, OPEN_END_DATE),
            (3, 100, None, DEC_17),
        ],
        dept_emp=[
            (1, "A", JAN_17, OPEN_END_DATE),
            (2, "A", JAN_17, DEC_17),
            (2, "B", JAN_19, OPEN_END_DATE),
            (3, "A", JAN_18, DEC_18),
            (3, "B", JAN_19, OPEN_END_DATE),
            (3, "B", None, None),
            (4, "C", JAN_17, JAN_17),
        ],
        dept_manager=[(1, "A", JAN_17, DEC_17), (3, "A", RAISE[1], DEC_18)],
    )


EXAMPLES = {
    "undated pay is a year of its own": (
        listings.pay_beside_year_mean,
        [
            *[
                (1, 1_200, 2017, 2_400),
                (1, 2_400, 2017, 2_400),
                (2, 3_600, 2017, 2_400),
            ],
            *[(1, 6_000, 2018, 5_400), (3, 4_800, 2018, 5_400)],
            *[(2, 4_800, 2019, 4_800), (3, 100, None, 100)],
        ],
    ),
    "records of one day enter the running mean together": (
        listings.career_avg_salary,
        [
            *[(1, JAN_17, 1_800), (1, JAN_18, 3_200)],
            *[(2, JAN_17, 3_600), (2, JAN_19, 4_200), (3, JAN_18, 4_800)],
        ],
    ),
    "equal earners share a running sum": (
        listings.cumulative_dept_payroll,
        [("A", 1, 100, 100), ("B", 2, 400, 800), ("B", 3, 400, 800)],
    ),
    "terms are numbered by their start": (
        listings.numbered_manager_terms,
        [(1, "A", JAN_17, DEC_17, 1), (3, "A", RAISE[1], DEC_18, 2)],
    ),
    "undated intake is ranked too": (
        listings.intake_ranking,
        [
            *[("A", 2017, 2, 1), ("C", 2017, 1, 2)],
            *[("A", 2018, 1, 1), ("B", 2019, 2, 1), ("B", None, 1, 1)],
        ],
    ),
    "every start sees the last department": (
        listings.starts_beside_latest_department,
        [
            *[(1, JAN_17, "A", "A"), (2, JAN_17, "A", "B"), (2, JAN_19, "B", "B")],
            *[(3, JAN_18, "A", "B"), (3, JAN_19, "B", "B"), (4, JAN_17, "C", "C")],
        ],
    ),
    "overlaps and gaps in pay": (
        pay_history.salary_period_conflicts,
        [
            (1, JAN_17, OPEN_END_DATE, DEC_18, "overlap"),
            (1, *RAISE, OPEN_END_DATE, "overlap"),
            (2, JAN_19, OPEN_END_DATE, DEC_17, "gap"),
        ],
    ),
    "older pay applies again after a short record": (
        pay_history.pay_history_repair,
        [
            *[(1, 2_400, JAN_17, DEC_17), (1, 6_000, *RAISE)],
            *[(1, 2_400, date(2018, 3, 15), DEC_18), (1, 1_200, JAN_19, OPEN_END_DATE)],
            *[(2, 3_600, JAN_17, DEC_17), (2, 4_800, JAN_19, OPEN_END_DATE)],
            (3, 4_800, JAN_18, OPEN_END_DATE),
        ],
    ),
    "a transfer continues a spell and a break ends it": (
        staff.service_spells,
        [
            *[
                (1, 1, JAN_17, OPEN_END_DATE, 1),
                (2, 1, JAN_17, DEC_17, 1),
                (2, 2, JAN_19, OPEN_END_DATE, 1),
            ],
            *[(3, 1, JAN_18, OPEN_END_DATE, 2), (4, 1, JAN_17, JAN_17, 1)],
        ],
    ),
    "someone who returns is retained again": (
        staff.hire_cohort_retention,
        [
            *[(2017, 1, 2, 1, 0.5), (2017, 2, 2, 2, 1), (2017, 3, 2, 2, 1)],
            *[(2018, 1, 1, 1, 1), (2018, 2, 1, 1, 1)],
        ],
    ),
    "a successor from inside, after a vacancy": (
        managers.manager_succession,
        [
            ("A", 1, 1, JAN_17, DEC_17, None, None, False),
            ("A", 2, 3, RAISE[1], DEC_18, 1, 73, True),
        ],
    ),
    "the largest department at each year end": (
        departments.largest_dept_by_headcount,
        [(2017, "A", 2, 2_400), (2018, "A", 2, 2_800), (2019, "B", 2, 4_800)],
    ),
    "moves count even after a break": (
        departments.dept_transfer_flows,
        [(2019, "A", "B", 2, 2)],
    ),
    "a raise for a fifth of the year weighs a fifth": (
        pay.avg_salary_by_dept_active_year,
        [
            *[("A", 2017, 3, 2_400, 2_400), ("A", 2018, 4, 3_600, 3_000)],
            *[("A", year, 1, 1_200, 1_200) for year in (2019, 2020)],
            *[("B", year, 2, 4_800, 4_800) for year in (2019, 2020)],
        ],
    ),
    "joiners, leavers, transfers and a pay cut": (
        payroll_changes.payroll_change_bridge,
        [
            ("A", 2017, 0, 6_000, 0, 0, 0, 0, 6_000),
            ("A", 2018, 6_000, 4_800, 0, 0, 0, 3_600, 7_200),
            ("A", 2019, 7_200, 0, 0, -1_200, 4_800, 0, 1_200),
            ("B", 2019, 0, 4_800, 4_800, 0, 0, 0, 9_600),
        ],
    ),
}


@pytest.mark.parametrize("case", EXAMPLES)
def test_job_matches_hand_calculated_result(spark, firm, case):
    job, expected = EXAMPLES[case]
    assert row_multiset(job(spark, firm)) == Counter(expected)
