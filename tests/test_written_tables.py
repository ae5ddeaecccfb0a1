"""Tests for the tables that jobs write alongside their results, including crash recovery."""

from collections import Counter
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from rollbook.functions.dates import OPEN_END_DATE
from rollbook.plans.school import build, changes, checks, duplicates, intake, storage
from rollbook.plans.school.design import BIRTH_RANGES
from rollbook.plans.workforce import integrity, pay_history, payroll
from rollbook.plans.workforce.payroll_changes import payroll_restatement
from rollbook.sources.inputs import read_table
from rollbook.sources.origins import OtherOrigin
from rollbook.sources.schemas import STUDENT_INTAKE, STUDENTS, TABLES, TEACHER_INTAKE
from tests.support import (
    Stopped,
    row_multiset,
    run_with_crashes,
    input_rows,
    collect_rows,
    run_sql,
    crash_after_renames,
    read_output_rows,
    write_tables,
)

RESTARTABLE_JOBS = [
    build.school_build_linked,
    build.school_build_partitioned,
    intake.insert_rows,
    intake.constrained_append,
    intake.keyless_append_audit,
    intake.teacher_intake_load,
    intake.student_upsert,
    changes.cascade_delete,
    changes.cascade_update,
    duplicates.students_deduplicate,
    pay_history.salary_history_merge,
    pay_history.pay_history_repair,
]


def count_output_rows(output_dir) -> Counter:
    return Counter(
        (path.parent.relative_to(output_dir), row)
        for path in Path(output_dir).rglob("*.parquet")
        for row in collect_rows(pq.ParquetFile(path).read())
    )


@pytest.mark.parametrize("job", RESTARTABLE_JOBS, ids=lambda job: job.__name__)
def test_output_after_repeated_crashes_matches_uninterrupted_run(
    spark, awkward, tmp_path, monkeypatch, job
):
    expected = row_multiset(job(spark, awkward, str(tmp_path / "unbroken")))
    for rename_limit in count(1):
        with monkeypatch.context() as patch:
            crash_after_renames(patch, rename_limit)
            try:
                job(spark, awkward, str(tmp_path / "stopped"))
            except Stopped:
                continue
        break
    assert rename_limit > 1
    assert row_multiset(job(spark, awkward, str(tmp_path / "stopped"))) == expected
    assert count_output_rows(tmp_path / "stopped") == count_output_rows(
        tmp_path / "unbroken"
    )


def test_failed_backfill_preserves_existing_months(
    spark, awkward, empty, output, monkeypatch
):
    payroll.monthly_dept_payroll_backfill(spark, awkward, output)
    before = count_output_rows(output)
    crash_after_renames(monkeypatch, 0)
    with pytest.raises(Stopped):
        payroll.monthly_dept_payroll_backfill(spark, empty, output)
    assert count_output_rows(output) == before


def test_restatement_preserves_previous_values_across_crashes(
    spark, tmp_path, output, monkeypatch
):
    april, may, june = (date(2020, month, 1) for month in (4, 5, 6))
    data_dir = write_tables(
        tmp_path / "firm",
        salaries=[(1, 100, april, OPEN_END_DATE)],
        dept_emp=[(1, "A", april, OPEN_END_DATE), (2, "B", june, OPEN_END_DATE)],
        salary_changes=[(n, n, 60 * n, may, datetime(2024, 10, 1)) for n in (1, 2)],
    )
    diff_df = run_with_crashes(
        monkeypatch, payroll_restatement, spark, data_dir, output
    )
    assert sorted(
        (month_end.month, *values) for month_end, *values in collect_rows(diff_df)
    ) == [
        (5, "A", 1, 1, 100, 60),
        (6, "A", 1, 1, 100, 60),
        (6, "B", 0, 1, 0, 120),
    ]
    payroll_rows = read_output_rows(
        spark, output, "monthly_dept_payroll", "month_end", "dept_no", "avg_salary"
    )
    restated = sorted(
        (month_end.month, *values) for month_end, *values in payroll_rows.elements()
    )
    assert restated == [(4, "A", 100), (5, "A", 60), (6, "A", 60), (6, "B", 120)]


@pytest.mark.parametrize(
    "job", [build.school_build_linked, build.school_build_partitioned]
)
def test_accepted_and_rejected_rows_reconcile_with_input(spark, crowded, output, job):
    job(spark, crowded, output)
    for table in ("teachers", "courses", "students"):
        accepted_rows = read_output_rows(spark, output, table, *TABLES[table].names)
        rejected_rows = read_output_rows(
            spark, output, f"refused_{table}", *TABLES[table].names
        )
        assert accepted_rows + rejected_rows == Counter(input_rows(crowded, table))


def test_insert_preserves_referential_integrity(spark, awkward, output):
    initial_count = build.school_build_linked(spark, awkward, output).count()
    inserted_count = (
        intake.insert_rows(spark, awkward, output)
        .filter("outcome = 'inserted'")
        .count()
    )
    assert (
        inserted_count
        and read_table(spark, output, "students").count()
        == initial_count + inserted_count
    )
    assert not checks.check_foreign_key(spark, awkward).isEmpty()
    assert checks.check_foreign_key(spark, output).isEmpty()


def test_append_preserves_uniqueness_and_partitioning_while_key_is_enforced(
    spark, awkward, output
):
    def read_key_counts():
        return read_output_rows(
            spark, output, "students", "student_no", "birth_date", "partition_name"
        )

    initial_count = build.school_build_partitioned(spark, awkward, output).count()
    intake.constrained_append(spark, awkward, output, load="007")
    assert len(read_key_counts()) > initial_count and set(
        read_key_counts().values()
    ) == {1}
    assert all(
        partition == BIRTH_RANGES.name_of_year(birth_date.year)
        for _, birth_date, partition in read_key_counts()
    )

    audit_rows = collect_rows(
        intake.keyless_append_audit(spark, awkward, output, load="7")
    )
    student_no_counts = read_output_rows(spark, output, "students", "student_no")
    assert {row[:1]: row[1] for row in audit_rows} == {
        key: n for key, n in student_no_counts.items() if n > 1
    }
    assert max(read_key_counts().values()) > 1


def test_rejects_output_dir_equal_to_data_dir(spark, empty):
    with pytest.raises(ValueError, match="must differ"):
        changes.cascade_delete(spark, empty, f"file://{empty}/")


def test_partitioned_build_keeps_lowest_teacher_no_per_phone(spark, crowded, output):
    build.school_build_partitioned(spark, crowded, output)
    base_query = "SELECT min(teacher_no), phone_no FROM teachers WHERE length(teacher_name) <= 255"
    expected = run_sql(crowded, f"{base_query} GROUP BY phone_no")
    assert read_output_rows(
        spark, output, "teachers", "teacher_no", "phone_no"
    ) == row_multiset(expected)
    reasons = {
        reason
        for (reason,) in read_output_rows(spark, output, "refused_students", "reason")
    }
    assert reasons == {"missing_value", "too_long", "surplus_copy", "conflicting_key"}


def test_insert_appends_valid_rows_and_quarantines_rejected_rows_unchanged(
    spark, awkward, output
):
    outcomes = {
        row[0]: row[2:]
        for row in collect_rows(intake.insert_rows(spark, awkward, output))
    }
    expected_students = input_rows(awkward, "students")
    expected_rejected = []
    for row in input_rows(awkward, "student_intake"):
        birth_date, outcome = outcomes[row[0]]
        if outcome == "inserted":
            expected_students.append((*row[3:-1], birth_date))
        else:
            expected_rejected.append((*row, outcome))
    assert read_output_rows(spark, output, "students", *STUDENTS.names) == Counter(
        expected_students
    )
    columns = [*STUDENT_INTAKE.names, "reason"]
    assert read_output_rows(
        spark, output, "refused_student_intake", *columns
    ) == Counter(expected_rejected)


def test_duplicates_are_appended_only_without_key_constraint(spark, tmp_path):
    # A synthetic student that appears three times in one batch.
    student = (37, 2, 11, "Mira Holt", "mira@post.example", "2001-06-01")
    data_dir = write_tables(
        tmp_path / "school",
        students=[(1, 2, 11, "Ivo Lane", None, date(2000, 5, 5))],
        student_intake=[
            (row_id, 1, datetime(2024, 7, 1), *student) for row_id in range(3)
        ],
    )
    assert collect_rows(intake.constrained_append(spark, data_dir)) == [
        (1, 3, "duplicate_key")
    ]
    assert collect_rows(intake.keyless_append_audit(spark, data_dir)) == [(37, 3, 3)]


def test_incremental_load_builds_on_previous_load(spark, tmp_path, output):
    # Synthetic teachers and phone numbers.
    teachers = [(7, "Ana", 100)]
    july_dir = write_tables(
        tmp_path / "july", teachers=teachers, teacher_intake=[(1, None, "Bo", 101)]
    )
    august_rows = [(1, None, "Cy", 101), (2, 8, "Di", 102), (3, None, "Ed", 103)]
    august_dir = write_tables(
        tmp_path / "august", teachers=teachers, teacher_intake=august_rows
    )

    intake.teacher_intake_load(spark, july_dir, output, load="july")
    outcomes = sorted(
        collect_rows(
            intake.teacher_intake_load(spark, august_dir, output, load="august")
        )
    )
    assert [row[2] for row in outcomes] == [
        "duplicate_phone",
        "duplicate_key",
        "inserted",
    ]
    assert set(read_output_rows(spark, output, "teachers")) == {
        (7, "Ana", 100, "initial"),
        (8, "Bo", 101, "july"),
        (9, "Ed", 103, "august"),
    }
    rejected_rows = read_output_rows(
        spark, output, "refused_teacher_intake", *TEACHER_INTAKE.names
    )
    assert rejected_rows == Counter(august_rows[:2])


@pytest.mark.parametrize("load", ["initial", "../elsewhere", ""])
def test_rejects_invalid_load_names(spark, empty, output, load):
    with pytest.raises(ValueError, match="load name"):
        intake.insert_rows(spark, empty, output, load)


def test_cascade_delete_removes_parents_without_creating_orphans(
    spark, awkward, output
):
    changes.cascade_delete(spark, awkward, output)
    for table, key_col, change_log in changes.PARENTS:
        keys_to_delete = {
            old_key
            for _, old_key, new_key in input_rows(awkward, change_log)
            if new_key is None
        }
        parent_rows = input_rows(awkward, table)
        remaining_rows = read_output_rows(spark, output, table, *TABLES[table].names)
        assert remaining_rows == Counter(
            row for row in parent_rows if row[0] not in keys_to_delete
        )
        deleted_keys = {row[:1] for row in parent_rows if row[0] in keys_to_delete}
        assert deleted_keys and deleted_keys.isdisjoint(
            read_output_rows(spark, output, "students", key_col)
        )


def test_cascade_update_preserves_foreign_key_relationships(spark, awkward, output):
    changes.cascade_update(spark, awkward, output)
    for table, key_col, _ in changes.PARENTS:
        before = {key: values for key, *values in input_rows(awkward, table)}
        after = {
            key: values
            for key, *values in read_output_rows(
                spark, output, table, *TABLES[table].names
            )
        }
        assert len(after) == len(before) and after != before
        for old_key, new_key in read_output_rows(
            spark, output, "students", f"old_{key_col}", key_col
        ):
            assert (
                after[new_key] == before[old_key]
                if old_key in before
                else new_key == old_key
            )


@pytest.mark.parametrize("tables", ["sample", "crowded", "empty"])
def test_deduplication_keeps_most_complete_row_without_data_loss(
    spark, request, tables, output
):
    data_dir = request.getfixturevalue(tables)
    students = input_rows(data_dir, "students")
    min_null_counts = {}
    for row in students:
        min_null_counts[row[0]] = min(row.count(None), min_null_counts.get(row[0], 3))
    key_counts = Counter(row[0] for row in students)

    deduplicated_rows = collect_rows(
        duplicates.students_deduplicate(spark, data_dir, output)
    )
    assert sorted(
        (row[0], row.count(None), *row[6:]) for row in deduplicated_rows
    ) == sorted(
        (key, null_count, null_count, key_counts[key])
        for key, null_count in min_null_counts.items()
    )
    duplicate_rows = read_output_rows(
        spark, output, "surplus_students", *STUDENTS.names
    )
    assert read_output_rows(
        spark, output, "students", *STUDENTS.names
    ) + duplicate_rows == Counter(students)


def test_deduplication_is_independent_of_row_order(spark, awkward, tmp_path):
    reversed_dir = write_tables(
        tmp_path, students=reversed(input_rows(awkward, "students"))
    )
    original_df, reversed_df = (
        duplicates.students_deduplicate(spark, data_dir)
        for data_dir in (awkward, reversed_dir)
    )
    assert row_multiset(original_df) == row_multiset(reversed_df)


def test_invalid_salary_changes_are_quarantined_with_reason(spark, awkward, output):
    pay_history.salary_history_merge(spark, awkward, output)
    assert read_output_rows(spark, output, "refused_salary_changes") == Counter(
        (*row, "missing_salary" if row[2] is None else "missing_date")
        for row in input_rows(awkward, "salary_changes")
        if None in row
    )


def test_pay_history_repair_is_idempotent_and_quarantines_invalid_rows(
    spark, awkward, tmp_path, output
):
    repaired_rows = collect_rows(pay_history.pay_history_repair(spark, awkward, output))
    rerun_df = pay_history.pay_history_repair(
        spark, write_tables(tmp_path / "in", salaries=repaired_rows)
    )
    assert row_multiset(rerun_df) == Counter(repaired_rows)
    invalid_rows = [
        row for row in input_rows(awkward, "salaries") if None in row or row[2] > row[3]
    ]
    quarantined_rows = read_output_rows(
        spark, output, "unusable_salaries", *TABLES["salaries"].names
    )
    assert quarantined_rows == Counter(invalid_rows)


@pytest.mark.parametrize(
    "job",
    [
        pay_history.salary_history_merge,
        integrity.hr_integrity_report,
        storage.partition_scan,
    ],
)
def test_reusing_output_with_different_input_raises_provenance_mismatch(
    spark, awkward, empty, output, job
):
    job(spark, empty, output)
    with pytest.raises(OtherOrigin, match="another output folder"):
        job(spark, awkward, output)


def test_rows_with_unparseable_birth_date_are_stored_unchanged(spark, awkward, output):
    typed_null_count = (
        build.typed_student_intake(spark, awkward, output)
        .filter("birth_date IS NULL")
        .count()
    )
    unparsed_rows = read_output_rows(
        spark, output, "undated_student_intake", "birth_date", "reason"
    )
    input_null_count = sum(
        row[-1] is None for row in input_rows(awkward, "student_intake")
    )
    assert (
        "2001-02-29",
        "bad_date",
    ) in unparsed_rows and unparsed_rows.total() == typed_null_count - input_null_count


def test_integrity_report_writes_violating_rows(spark, awkward, output):
    integrity.hr_integrity_report(spark, awkward, output)
    violations = read_output_rows(spark, output, "faults/salaries")
    null_salary_rows = Counter(
        row for row in input_rows(awkward, "salaries") if row[1] is None
    )
    assert {
        row[:4]: row[5] for row in violations if row[4] == "missing_salary"
    } == null_salary_rows
