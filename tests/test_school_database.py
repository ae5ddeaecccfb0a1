"""Test sequences of jobs against one persisted database. All personal data is synthetic."""

from collections import Counter
from datetime import date, datetime
from itertools import count

import pytest

from rollbook.plans.school import (
    build,
    changes,
    duplicates,
    intake,
    lifecycles,
    storage,
)
from rollbook.sources.origins import OtherOrigin
from tests.support import (
    row_multiset,
    run_with_crashes,
    collect_rows,
    read_output_rows,
    write_tables,
)

BIRTH_DATE = date(2001, 5, 5)
JULY = datetime(2024, 7, 1)
OCTOBER = datetime(2024, 10, 1)
SCHOOL = {
    "teachers": [(1, "Ana", 101), (2, "Bo", 102)],
    "courses": [(10, "Latin", None, None), (20, "Logic", None, None)],
    "students": [
        (1, 1, 10, "Ivo", "s1@post.example", BIRTH_DATE),
        (2, 2, 10, "Ivo", "s2@post.example", BIRTH_DATE),
        (3, None, 20, "Ivo", "s3@post.example", BIRTH_DATE),
    ],
}


def make_intake_rows(*students, sent=JULY, first_row=0):
    """Build intake rows from (batch, student_no, teacher_no, course_no) tuples."""
    return [
        (
            row_no,
            batch,
            sent,
            student_no,
            teacher_no,
            course_no,
            "Ivo",
            f"S{student_no}@post.example",
            str(BIRTH_DATE),
        )
        for row_no, (batch, student_no, teacher_no, course_no) in enumerate(
            students, first_row
        )
    ]


@pytest.fixture
def folder(tmp_path):
    """Return a factory that writes SCHOOL, merged with the given tables, to a new directory."""
    counter = count()
    return lambda **tables: write_tables(
        tmp_path / f"input{next(counter)}", **SCHOOL | tables
    )


def read_enrolments(spark, output):
    return sorted(
        read_output_rows(
            spark, output, "students", "student_no", "teacher_no"
        ).elements()
    )


def test_build_insert_delete_and_insert_again(spark, folder, output):
    july_rows = make_intake_rows((1, 4, 2, 20), (1, 5, 1, 20))
    july_dir = folder(student_intake=july_rows, teacher_changes=[(1, 2, None)])
    build.school_build_linked(spark, july_dir, output)
    intake.insert_rows(spark, july_dir, output, load="july")
    assert read_enrolments(spark, output) == [(1, 1), (2, 2), (3, None), (4, 2), (5, 1)]

    assert changes.cascade_delete(spark, july_dir, output).count() == 3
    august_dir = folder(student_intake=make_intake_rows((1, 6, 2, 10), (1, 7, 1, 10)))
    outcomes = intake.insert_rows(spark, august_dir, output, load="august").select(
        "outcome"
    )
    assert row_multiset(outcomes) == Counter([("unknown_teacher",), ("inserted",)])

    intake.insert_rows(spark, july_dir, output, load="july")
    assert changes.cascade_delete(spark, july_dir, output).count() == 3
    assert read_enrolments(spark, output) == [(1, 1), (3, None), (5, 1), (7, 1)]
    assert set(read_output_rows(spark, output, "teachers", "teacher_no")) == {(1,)}


def test_reusing_output_name_with_different_input_or_job_raises(spark, folder, output):
    july_dir, august_dir = (
        folder(student_intake=make_intake_rows((1, student_no, 1, 10)))
        for student_no in (4, 5)
    )
    intake.insert_rows(spark, july_dir, output)
    with pytest.raises(OtherOrigin, match="student_intake"):
        intake.insert_rows(spark, august_dir, output)
    with pytest.raises(OtherOrigin, match="job = insert_rows"):
        intake.student_upsert(spark, july_dir, output, load="inserted_rows")
    with pytest.raises(FileExistsError, match="students"):
        build.school_build_linked(spark, july_dir, output)

    duplicates.students_deduplicate(spark, july_dir, output)
    intake.insert_rows(spark, august_dir, output, load="august")
    with pytest.raises(OtherOrigin, match="have changed"):
        duplicates.students_deduplicate(spark, july_dir, output)
    assert [student_no for student_no, _ in read_enrolments(spark, output)] == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_duplicates_are_rejected_until_primary_key_is_dropped(spark, folder, output):
    data_dir = folder(
        student_intake=make_intake_rows((1, 1, 1, 10), (2, 4, 1, 10), (3, 4, 2, 10))
    )
    build.school_build_partitioned(spark, data_dir, output)
    outcomes = sorted(collect_rows(intake.insert_rows(spark, data_dir, output)))
    assert [row[-1] for row in outcomes] == [
        "duplicate_key",
        "inserted",
        "duplicate_key",
    ]

    intake.keyless_append_audit(spark, folder(), output)
    outcomes = collect_rows(intake.insert_rows(spark, data_dir, output, load="again"))
    assert [row[-1] for row in outcomes] == ["inserted"] * 3
    assert read_output_rows(spark, output, "students", "partition_name") == {("p4",): 7}


def test_append_and_upsert_enforce_foreign_keys(spark, folder, output):
    data_dir = folder(
        student_intake=make_intake_rows((1, 4, 1, 99), (1, 5, 1, 10), (2, 6, 1, 10))
    )
    build.school_build_linked(spark, data_dir, output)
    batch_status_df = intake.constrained_append(spark, data_dir, output)
    assert sorted(collect_rows(batch_status_df)) == [
        (1, 2, "invalid"),
        (2, 1, "admitted"),
    ]
    merged_df = intake.student_upsert(spark, data_dir, output).select(
        "student_no", "origin"
    )
    assert sorted(collect_rows(merged_df))[3:] == [(5, "inserted"), (6, "updated")]


def test_lookups_reflect_appends_and_cascading_deletes(spark, folder, output):
    data_dir = folder(
        student_intake=make_intake_rows((1, 2, 1, 20)), teacher_changes=[(1, 2, None)]
    )

    def lookup_courses():
        result = storage.student_email_lookup(
            spark, data_dir, output, "s2@post.example"
        )
        return sorted(row[2] for row in collect_rows(result))

    assert lookup_courses() == [10]
    intake.insert_rows(spark, data_dir, output)
    assert lookup_courses() == [10, 20]
    changes.cascade_delete(spark, data_dir, output)
    assert lookup_courses() == [20]


def test_linked_lifecycle_recovers_from_crashes(spark, folder, output, monkeypatch):
    october_rows = make_intake_rows(
        (2, 6, 2, 10), (2, 7, 1, 10), sent=OCTOBER, first_row=2
    )
    data_dir = folder(
        student_intake=make_intake_rows((1, 4, 2, 20), (1, 5, 1, 20)) + october_rows,
        teacher_changes=[(1, 1, 2), (2, 2, None)],
    )
    job = lifecycles.school_linked_lifecycle
    result = run_with_crashes(monkeypatch, job, spark, data_dir, output)
    assert sorted(
        collect_rows(result.select("student_no", "teacher_no", "teacher_name"))
    ) == [
        (1, 2, "Ana"),
        (3, None, None),
        (5, 2, "Ana"),
        (6, 2, "Ana"),
    ]


def test_keyed_lifecycle_recovers_from_crashes(spark, folder, output, monkeypatch):
    duplicate_key_rows = [(9, 1, 10, name, None, BIRTH_DATE) for name in ("Ivo", "Eve")]
    batches = (
        (1, 4, 1, 10),
        (2, 4, 2, 10),
        (2, 5, 2, 10),
        (3, 6, 1, None),
        (4, 9, 1, 10),
    )
    data_dir = folder(
        students=SCHOOL["students"] + duplicate_key_rows,
        student_intake=make_intake_rows(*batches),
    )
    job = lifecycles.school_keyed_lifecycle
    result = run_with_crashes(monkeypatch, job, spark, data_dir, output)
    assert sorted(
        collect_rows(result.select("student_no", "partition_name", "origin", "copies"))
    ) == [
        *((student_no, "p4", "built", 1) for student_no in (1, 2, 3)),
        (4, "p4", "keyed", 2),
        (4, "p4", "keyless", 2),
        (5, "p4", "keyless", 1),
        (9, "p4", "keyed", 1),
    ]
