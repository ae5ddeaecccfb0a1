"""Test batch admission and change log replay against sequential reference implementations.

Small values of ``task_rows`` force the large-input code path, with many blocks and passes.
"""

import re
from collections import Counter, defaultdict
from datetime import date
from random import Random

import pytest

from rollbook.operators.admission import find_conflicting_batches
from rollbook.operators.ordered_blocks import assign_blocks, is_oversized
from rollbook.operators.replay import replay_changes
from rollbook.operators.tasks import TASK_ROWS
from rollbook.plans.school import changes
from rollbook.plans.school.intake import constrained_append
from rollbook.sources.schemas import STUDENTS, TABLES
from tests.support import (
    row_multiset,
    make_dataframe,
    input_rows,
    collect_rows,
    read_output_rows,
)


def make_conflicting_claims():
    rng = Random(1)
    chain = [(batch, key) for batch in range(100, 160) for key in (batch, batch + 1)]
    hot_key = [(batch, -1) for batch in range(200, 300)] + [(200, -2), (199, -2)]
    oversized_batch = [(batch, key) for key in range(400, 480) for batch in (399, key)]
    rejected_oversized_batch = [
        (batch, key) for key in range(500, 580) for batch in {510, key}
    ]
    random_claims = [
        (rng.randrange(-30, 30), rng.randrange(1_000, 1_060)) for _ in range(90)
    ]
    return sorted(
        {*chain, *hot_key, *oversized_batch, *rejected_oversized_batch, *random_claims}
    )


@pytest.mark.parametrize("task_rows", [TASK_ROWS, 45])
def test_batches_conflict_only_with_earlier_admitted_batches(spark, task_rows):
    claims = make_conflicting_claims()
    keys_by_batch = defaultdict(set)
    for batch, key in claims:
        keys_by_batch[batch].add(key)
    admitted_keys, expected = set(), []
    for batch, keys in keys_by_batch.items():
        if keys & admitted_keys:
            expected.append((batch,))
        else:
            admitted_keys |= keys
    claims_df = make_dataframe(spark, claims, "batch long, key int")
    assert (
        sorted(
            collect_rows(
                find_conflicting_batches(claims_df, "batch", ["key"], task_rows)
            )
        )
        == expected
    )


def test_blocks_are_bounded_and_preserve_event_order_per_key(spark):
    event_keys_df = make_dataframe(
        spark, make_conflicting_claims(), "event long, key int"
    )
    blocks_df = assign_blocks(event_keys_df, ["key"], task_rows=45)
    rows = sorted(
        collect_rows(blocks_df.select("key", "event", "block", is_oversized()))
    )
    assert (
        max(Counter(block for *_, block, oversized in rows if not oversized).values())
        < 90
    )
    assert {event for _, event, _, oversized in rows if oversized} == {399, 510}
    assert rows == sorted(rows, key=lambda row: (row[0], row[2], row[1]))


def replay_sequentially(keys, change_log):
    current_to_original = {key: key for key in keys}
    change_counts = Counter()
    for _, old_key, new_key in sorted(change_log):
        if old_key in current_to_original and new_key not in current_to_original:
            original_key = current_to_original.pop(old_key)
            change_counts[original_key] += 1
            if new_key is not None:
                current_to_original[new_key] = original_key
    final_keys = {
        original_key: key for key, original_key in current_to_original.items()
    }
    return {key: (final_keys.get(key), change_counts[key]) for key in keys}


@pytest.mark.parametrize("task_rows", [TASK_ROWS, 60])
def test_replay_handles_chains_swaps_and_reused_keys(spark, task_rows):
    rng = Random(2)
    keys = [*range(12), 100, 200, 201, 300, 500, 510, 520, 521]
    chain = [(key, key + 1) for key in range(100, 180)]
    swaps = [(200, 299), (201, 200), (299, 201)] * 7
    hot_key_changes = [(300, target) for target in range(301, 400)]
    isolated_changes = [
        (500, 501),
        (510, None),
        (520, 521),
        (530, 531),
        (540, None),
        (521, 521),
    ]
    random_changes = [
        (rng.randrange(20), rng.choice([None, *range(20)])) for _ in range(120)
    ]
    queues = [chain, swaps, hot_key_changes, isolated_changes, random_changes]
    dequeue_order = [queue for queue in queues for _ in queue]
    rng.shuffle(dequeue_order)
    change_log = [
        (index * 3 - 50, *queue.pop(0)) for index, queue in enumerate(dequeue_order)
    ]

    result = replay_changes(
        make_dataframe(spark, [(key,) for key in keys], "number long"),
        make_dataframe(spark, change_log, "place long, old long, new long"),
        task_rows,
    )
    outcomes = replay_sequentially(keys, change_log)
    assert sorted(collect_rows(result)) == [
        (key, *outcome) for key, outcome in outcomes.items() if outcome[1]
    ]


@pytest.mark.parametrize(
    ("job", "parent", "tables", "task_rows"),
    [
        (changes.teacher_change_replay, changes.TEACHERS, "sample", TASK_ROWS),
        (changes.teacher_change_replay, changes.TEACHERS, "crowded", TASK_ROWS),
        (changes.teacher_change_replay, changes.TEACHERS, "crowded", 20),
        (changes.teacher_change_replay, changes.TEACHERS, "empty", TASK_ROWS),
        (changes.course_change_replay, changes.COURSES, "awkward", TASK_ROWS),
        (changes.course_change_replay, changes.COURSES, "awkward", 20),
    ],
)
def test_replayed_changes_cascade_to_students(
    spark, request, output, job, parent, tables, task_rows
):
    data_dir = request.getfixturevalue(tables)
    parent_rows = input_rows(data_dir, parent.table)
    students = input_rows(data_dir, "students")
    outcomes = replay_sequentially(
        [row[0] for row in parent_rows], input_rows(data_dir, parent.requests)
    )
    foreign_key_index = STUDENTS.names.index(parent.key)
    enrolments = Counter(row[foreign_key_index] for row in students)

    def apply_key_changes(rows, key_index):
        return Counter(
            (
                (*row[:key_index], outcomes[row[key_index]][0], *row[key_index + 1 :])
                if row[key_index] in outcomes
                else row
            )
            for row in rows
            if row[key_index] not in outcomes or outcomes[row[key_index]][0] is not None
        )

    result = job(spark, data_dir, output, task_rows=task_rows)
    columns = TABLES[parent.table].names
    assert row_multiset(result) == Counter(
        (key, *outcome, enrolments[key]) for key, outcome in outcomes.items()
    )
    assert read_output_rows(spark, output, parent.table, *columns) == apply_key_changes(
        parent_rows, 0
    )
    assert read_output_rows(
        spark, output, "students", *STUDENTS.names
    ) == apply_key_changes(students, foreign_key_index)


def parse_student(student_no, teacher_no, course_no, name, email, birth_date):
    """Return the row as stored in the table with a primary key, or None if it is malformed."""
    if (
        None in (student_no, course_no, name, birth_date)
        or len(name) > 255
        or len(email or "") > 65
    ):
        return None
    if not re.fullmatch(r"[1-9]\d{3}-\d\d-\d\d", birth_date, re.ASCII):
        return None
    try:
        return (
            student_no,
            teacher_no,
            course_no,
            name,
            email,
            date.fromisoformat(birth_date),
        )
    except ValueError:
        return None


@pytest.mark.parametrize(
    ("tables", "task_rows"),
    [
        *((name, TASK_ROWS) for name in ("sample", "awkward", "crowded", "empty")),
        ("sample", 60),
    ],
)
def test_constrained_append(spark, request, tables, task_rows, output):
    data_dir = request.getfixturevalue(tables)
    students, batches = input_rows(data_dir, "students"), defaultdict(list)
    for _, batch, _, *values in input_rows(data_dir, "student_intake"):
        batches[batch].append(parse_student(*values))
    existing_keys = {(row[0], row[5]) for row in students}
    expected = []
    for batch, rows in sorted(batches.items()):
        keys = {(row[0], row[5]) for row in rows if row}
        if None in rows:
            status = "invalid"
        elif len(keys) < len(rows) or keys & existing_keys:
            status = "duplicate_key"
        else:
            status = "admitted"
            existing_keys |= keys
            students += rows
        expected.append((batch, len(rows), status))

    batch_status_df = constrained_append(spark, data_dir, output, task_rows=task_rows)
    assert sorted(collect_rows(batch_status_df)) == expected
    assert read_output_rows(spark, output, "students", *STUDENTS.names) == Counter(
        students
    )
