"""Test the models on held-out data and with insufficient training data."""

import math
from collections import defaultdict
from datetime import date, timedelta
from random import Random
from statistics import mean, median
from string import ascii_lowercase

import pytest

from rollbook.functions.dates import OPEN_END_DATE
from rollbook.models import student_match
from rollbook.models.attrition import attrition_risk_model
from rollbook.models.next_salary import next_salary_model
from rollbook.models.pay_tenure import pay_tenure_regression
from rollbook.models.student_match import student_match_model
from rollbook.plans.workforce import REPORT_DATE
from rollbook.sources import files
from rollbook.sources.inputs import table_bytes
from rollbook.sources.workspace import shared_folder
from tests.support import input_rows, collect_rows, read_output_rows, write_tables


def is_later(day) -> bool:
    return day is not None and day > REPORT_DATE


@pytest.mark.parametrize("tables", ["sample", "awkward", "crowded", "empty"])
def test_predicts_for_all_employees_paid_before_and_after_report_date(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    salary_histories = defaultdict(dict)
    for emp_no, salary, start, _ in input_rows(data_dir, "salaries"):
        if start and salary and salary > salary_histories[emp_no].get(start, 0):
            salary_histories[emp_no][start] = salary
    expected = []
    for emp_no, history in sorted(salary_histories.items()):
        past_dates = [day for day in history if not is_later(day)]
        future_dates = list(filter(is_later, history))
        if past_dates and future_dates:
            expected.append(
                (
                    emp_no,
                    history[max(past_dates)],
                    min(future_dates),
                    history[min(future_dates)],
                )
            )

    rows = sorted(collect_rows(next_salary_model(spark, data_dir)))
    assert [row[:4] for row in rows] == expected
    assert all(0 < row[4] < math.inf for row in rows)


def test_salary_model_halves_baseline_error_without_data_leakage(
    spark, sample, tmp_path, output
):
    rows = sorted(collect_rows(next_salary_model(spark, sample, output)))
    model_error = median(
        abs(predicted - actual) / actual for *_, actual, predicted in rows
    )
    baseline_error = median(
        abs(last_salary - actual) / actual for _, last_salary, _, actual, _ in rows
    )
    assert model_error <= baseline_error / 2
    (metrics,) = read_output_rows(
        spark, output, f"next_salary_model/as_of={REPORT_DATE}/metrics"
    )
    assert metrics == pytest.approx((len(rows), model_error, baseline_error), rel=0.01)

    masked_salaries = [
        (emp_no, 1 if salary and is_later(start) else salary, start, end)
        for emp_no, salary, start, end in input_rows(sample, "salaries")
    ]
    masked_rows = sorted(
        collect_rows(
            next_salary_model(spark, write_tables(tmp_path, salaries=masked_salaries))
        )
    )
    assert [row[4] for row in masked_rows] == pytest.approx(
        [row[4] for row in rows], rel=1e-9
    )


@pytest.mark.parametrize("past_years", [[2019], [2018, 2019], [2017, 2018, 2019]])
def test_salary_model_handles_minimal_training_data(spark, tmp_path, past_years):
    salaries = [(1, 50_000, date(year, 1, 1), None) for year in [*past_years, 2021]]
    (row,) = collect_rows(
        next_salary_model(spark, write_tables(tmp_path, salaries=salaries))
    )
    assert row[4] == pytest.approx(50_000)


@pytest.mark.parametrize("tables", ["sample", "awkward", "crowded", "empty"])
def test_attrition_model_scores_all_current_employees(spark, request, tables):
    data_dir = request.getfixturevalue(tables)

    def get_active_employees(day):
        assignments = input_rows(data_dir, "dept_emp")
        return {
            emp_no
            for emp_no, _, start, end in assignments
            if start and end and start <= day <= end
        }

    retained = get_active_employees(date(2023, 6, 30))
    rows = sorted(collect_rows(attrition_risk_model(spark, data_dir)))
    assert [row[:2] for row in rows] == [
        (n, n not in retained) for n in sorted(get_active_employees(REPORT_DATE))
    ]
    assert all(0 <= risk <= 1 for *_, risk in rows)


def test_attrition_model_meets_auc_threshold_without_data_leakage(
    spark, sample, tmp_path, output
):
    rows = sorted(collect_rows(attrition_risk_model(spark, sample, output)))
    positive_scores, negative_scores = (
        [risk for _, has_left, risk in rows if has_left is label]
        for label in (True, False)
    )
    auc = mean((a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores)
    assert auc >= 0.7
    (metrics,) = read_output_rows(
        spark, output, f"attrition_risk_model/as_of={REPORT_DATE}/metrics"
    )
    assert metrics == pytest.approx(
        (len(positive_scores), len(negative_scores), auc), rel=1e-3
    )

    def read_as_of_report_date(table):
        return [
            (*values, start, OPEN_END_DATE if is_later(end) else end)
            for *values, start, end in input_rows(sample, table)
            if not is_later(start)
        ]

    snapshot_dir = write_tables(
        tmp_path,
        employees=[
            row for row in input_rows(sample, "employees") if not is_later(row[3])
        ],
        salaries=read_as_of_report_date("salaries"),
        dept_emp=read_as_of_report_date("dept_emp"),
    )
    snapshot_rows = sorted(collect_rows(attrition_risk_model(spark, snapshot_dir)))
    assert [row[2] for row in snapshot_rows] == pytest.approx(
        [row[2] for row in rows], rel=1e-6
    )


def test_tenure_regression_fits_constant_and_linear_salaries_exactly(spark, tmp_path):
    open_period = (date(1990, 1, 1), OPEN_END_DATE)
    salaries = {
        1: 2**31 - 1,
        2: 2**31 - 1,
        3: 2**31 - 1,
        4: 44_000,
        5: 45_000,
        6: 46_000,
    }
    data_dir = write_tables(
        tmp_path,
        employees=[(n, None, None, REPORT_DATE - timedelta(365 * n)) for n in salaries],
        salaries=[(n, salary, *open_period) for n, salary in salaries.items()],
        dept_emp=[(n, "flat" if n < 4 else "straight", *open_period) for n in salaries]
        + [(1, "one length of service", *open_period)] * 3,
    )
    constant_fit, linear_fit = sorted(
        collect_rows(pay_tenure_regression(spark, data_dir))
    )
    assert constant_fit == ("flat", 3, 0, 2**31 - 1, None)
    assert linear_fit[1:] == pytest.approx((3, 1_000, 40_000, 1))


def generate_people(rng: Random, count: int) -> list[tuple]:
    """Generate synthetic (name, email, birth date) tuples."""
    people = []
    for index in range(count):
        given_name, family_name = (
            "".join(rng.choices(["ka", "lo", "mi", "ru", "te", "vos"], k=3))
            for _ in range(2)
        )
        birth_date = date(2001, 1, 1) + timedelta(rng.randrange(2_000))
        people.append(
            (
                f"{given_name} {family_name}",
                f"{given_name}.{family_name}{index}@post.example",
                birth_date,
            )
        )
    return people


def run_match_model(spark, input_dir, students: dict, output=None) -> dict:
    data_dir = write_tables(
        input_dir, students=[(n, 1, 1, *row) for n, row in students.items()]
    )
    return {
        row.student_no: row
        for row in student_match_model(spark, data_dir, output).collect()
    }


def test_matches_injected_duplicates_but_not_siblings(spark, tmp_path, output):
    # The misspelled names are synthetic.
    *people, first, second, third = generate_people(Random(1), 4_003)
    duplicates = {}
    for student_no, (name, email, birth_date) in enumerate(people[:300]):
        duplicates[student_no] = [
            (name.upper(), email, None),
            (name[:-1] + "x", email.replace("@", ".home@"), birth_date),
            (f" {name}", None, birth_date),
        ][student_no % 3]
    for student_no in range(310, 314):
        name, email, birth_date = people[student_no]
        duplicates[student_no] = (", ".join(reversed(name.split())), email, birth_date)
    siblings = {
        student_no: (name, people[student_no][1], birth_date)
        for student_no, (name, _, birth_date) in enumerate([first, second, third], 300)
    }
    students = dict(enumerate(people)) | {
        n + 10_000: row for n, row in (duplicates | siblings).items()
    }

    matches = run_match_model(spark, tmp_path / "school", students, output)
    predicted_pairs = {
        tuple(sorted(row[:2]))
        for row in matches.values()
        if (row.match_probability or 0) > 0.5
    }
    expected_pairs = {(student_no, student_no + 10_000) for student_no in duplicates}
    assert len(predicted_pairs & expected_pairs) >= 0.98 * max(
        len(predicted_pairs), len(expected_pairs)
    )
    assert {
        (student_no, student_no + 10_000) for student_no in range(310, 314)
    } <= predicted_pairs
    assert all(
        matches[a].cluster_no == matches[b].cluster_no for a, b in predicted_pairs
    )
    for student_no in siblings:
        assert matches[student_no].partner_no == student_no + 10_000
        assert (
            matches[student_no].match_probability < 0.5
            and matches[student_no].cluster_no == student_no
        )
    rates = {
        row[:2]: row[2:] for row in read_output_rows(spark, output, "agreement_rates")
    }
    assert rates["name", "one_edit"][0] == pytest.approx(1 / 3, abs=0.05)


def test_clusters_triplicates_without_siblings_regardless_of_id_order(spark, tmp_path):
    rng = Random(2)
    people = generate_people(rng, 3_100)
    students = dict(enumerate(people[:3_000]))
    for student_no, (name, email, birth_date) in enumerate(people[:100]):
        sibling_name, _, sibling_birth_date = people[3_000 + student_no]
        students[10_000 + student_no] = (name, email, None)
        students[20_000 + student_no] = (
            name + "x" * (student_no % 2),
            email,
            birth_date,
        )
        students[30_000 + student_no] = (sibling_name, email, sibling_birth_date)

    def compute_clusters(input_dir, id_mapping):
        matches = run_match_model(
            spark, input_dir, {id_mapping[n]: row for n, row in students.items()}
        )
        clusters = defaultdict(set)
        for student_no in students:
            clusters[matches[id_mapping[student_no]].cluster_no].add(student_no)
        return set(map(frozenset, clusters.values()))

    original_clusters = compute_clusters(
        tmp_path / "as given", {n: n for n in students}
    )
    for student_no in range(100):
        (members,) = (cluster for cluster in original_clusters if student_no in cluster)
        assert {
            10_000 + student_no,
            20_000 + student_no,
        } < members and 30_000 + student_no not in members
    shuffled_ids = dict(zip(students, rng.sample(list(students), len(students))))
    assert compute_clusters(tmp_path / "renumbered", shuffled_ids) == original_clusters


def test_students_without_candidates_are_written_to_only_one_intermediate_table(
    spark, tmp_path, output
):
    # The names and email addresses are synthetic.
    rng = Random(3)
    students = {}
    for student_no in range(20_000):
        given_name, family_name = (
            "".join(rng.choices(ascii_lowercase, k=8)) for _ in range(2)
        )
        birth_date = date(2001, 1, 1) + timedelta(rng.randrange(100))
        students[student_no] = (
            f"{given_name} {family_name}",
            f"{given_name}.{family_name}@post.example",
            birth_date,
        )
    students[20_000] = students[0]

    bytes_before = files.size(spark, shared_folder(spark))
    matches = run_match_model(spark, tmp_path / "school", students, output)
    bytes_written = files.size(spark, shared_folder(spark)) - bytes_before
    assert {n: row.cluster_no for n, row in matches.items()} == {
        n: n % 20_000 for n in students
    }
    assert bytes_written < 1.5 * table_bytes(
        spark, str(tmp_path / "school"), "students"
    )


def test_candidate_prefiltering_does_not_change_matches(spark, tmp_path, monkeypatch):
    # Synthetic names and email addresses with low cardinality, so that many match by chance.
    rng = Random(4)
    students = {
        student_no: (
            "".join(rng.choices("abc", k=rng.randrange(7))),
            rng.choice([None, "@{}", "m.{}@one", "m.{}@two", "m.{}+tag@one"]),
            rng.choice([None, *(date(2001, 1, day) for day in range(1, 25))]),
        )
        for student_no in range(1_500)
    }
    students = {
        student_no: (name, email and email.format(rng.randrange(900)), birth_date)
        for student_no, (name, email, birth_date) in students.items()
    }
    prefiltered_matches = run_match_model(spark, tmp_path / "sifted", students)
    for name in ("sharing_a_block", "spelled_alike"):
        monkeypatch.setattr(student_match, name, lambda df, *_, **__: df)
    assert prefiltered_matches == run_match_model(spark, tmp_path / "whole", students)
    assert (
        0.2 < mean(row.partner_no is None for row in prefiltered_matches.values()) < 0.8
    )


@pytest.mark.parametrize("tables", ["awkward", "crowded", "empty"])
def test_match_model_returns_one_row_per_student_without_self_matches(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    rows = collect_rows(student_match_model(spark, data_dir))
    student_numbers = {row[0] for row in input_rows(data_dir, "students")}
    assert sorted(row[0] for row in rows) == sorted(student_numbers)
    for student_no, partner_no, probability, *_, cluster_no in rows:
        assert cluster_no <= student_no != partner_no
        assert probability is None if partner_no is None else 0 <= probability <= 1
