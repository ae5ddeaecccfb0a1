"""Tests that streaming results match batch results regardless of batching, order or restarts."""

import time
from collections import Counter
from concurrent.futures import Future
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from rollbook.streaming import school, workforce
from rollbook.streaming.keyed_table import KeyedTable
from tests.support import (
    LOW_SKEW_THRESHOLD_CONFIG,
    add_file,
    row_multiset,
    executed_plan,
    make_dataframe,
    collect_rows,
    settings,
    read_output_rows,
    write_tables,
)

SOURCE_TABLE_BY_JOB = {
    school.stream_student_intake: "student_intake",
    school.stream_students_per_teacher: "students",
    school.stream_duplicate_keys: "student_intake",
    workforce.stream_current_avg_salary_by_dept: "salaries",
    workforce.stream_latest_salary: "salary_changes",
    workforce.stream_daily_salary_changes: "salary_changes",
}

SINK_TABLE_BY_JOB = {
    school.stream_student_intake: "students",
    school.stream_students_per_teacher: "students_per_teacher",
    school.stream_duplicate_keys: "duplicate_keys",
    workforce.stream_current_avg_salary_by_dept: "current_avg_salary_by_dept",
    workforce.stream_latest_salary: "latest_salary",
    workforce.stream_daily_salary_changes: "daily_salary_changes",
}


def delete_latest_checkpoint_commits(output_dir: str) -> None:
    """Simulate a crash between writing a micro-batch and committing it to the checkpoint."""
    commit_dirs = list(Path(output_dir).glob("_checkpoints/**/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        latest_batch_id = max(
            int(commit_file.name) for commit_file in commit_dir.glob("[0-9]*")
        )
        assert latest_batch_id >= 2
        for name in (str(latest_batch_id), f".{latest_batch_id}.crc"):
            (commit_dir / name).unlink(missing_ok=True)


def wait_for_path(path: Path, job: Future) -> None:
    deadline = time.monotonic() + 120
    while not path.exists():
        assert not job.done() and time.monotonic() < deadline
        time.sleep(0.1)


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_JOB, ids=lambda job: job.__name__)
def test_stream_without_input_files_returns_empty_result(spark, tmp_path, job):
    data_dir = write_tables(tmp_path)
    (tmp_path / f"{SOURCE_TABLE_BY_JOB[job]}.parquet" / "part-0000.parquet").unlink()
    assert job(spark, data_dir).isEmpty()


def test_stream_quarantines_invalid_rows_with_reason(spark, awkward, output):
    school.stream_student_intake(spark, awkward, output)
    reasons = {
        reason
        for (reason,) in read_output_rows(
            spark, output, "refused_student_intake", "reason"
        )
    }
    assert reasons == {
        "missing_value",
        "too_long",
        "bad_date",
        "unknown_course",
        "unknown_teacher",
    }
    assert set(
        read_output_rows(spark, output, "refused_student_intake", "row_id").values()
    ) == {1}


def test_keyed_table_exposes_latest_row_per_key_to_all_readers(spark, output):
    def make_batch_df(pairs):
        return make_dataframe(spark, pairs, "key int, value int")

    table = KeyedTable.open(spark, output, make_batch_df([]).schema, ["key"], buckets=3)
    assert spark.read.parquet(output).isEmpty()
    expected = {}
    for batch_id in range(8, 14):
        updates = {None: batch_id, batch_id % 4: batch_id}
        expected |= updates
        table.upsert(make_batch_df(updates.items()), batch_id)
        table.upsert(make_batch_df([(0, -1)]), batch_id)
        assert (
            row_multiset(table.read())
            == row_multiset(spark.read.parquet(output))
            == Counter(expected.items())
        )


def test_small_micro_batch_reads_and_rewrites_only_affected_bucket(spark, output):
    initial_df = spark.range(1_000).withColumn("value", lit(0))
    table = KeyedTable.open(spark, output, initial_df.schema, ["id"], buckets=8)
    table.upsert(initial_df, 0)
    update_df = make_dataframe(spark, [(7, 1)], "id long, value int")
    assert len(table.look_up(update_df).inputFiles()) == 1
    table.upsert(update_df, 1)
    assert (
        collect_rows(table.look_up(update_df)) == [(7, 1)]
        and table.read().count() == 1_000
    )
    assert len(list(Path(output).glob("_history/*/replaced/*.parquet"))) == 1


def test_validation_uses_skew_join_for_hot_course_key(spark, tmp_path, monkeypatch):
    # Synthetic students, a third of them in course 0.
    course_ids = [0 if row_id % 3 == 0 else row_id for row_id in range(24_000)]
    sent_at = datetime(2024, 7, 1)
    rows = [
        (n, 1, sent_at, n, None, course_id, "Al", None, None)
        for n, course_id in enumerate(course_ids)
    ]
    data_dir = write_tables(tmp_path, courses=[(0, "Latin", None, None)])
    for file_index in range(4):
        add_file(data_dir, "student_intake", rows[file_index::4])
    plans = []
    original_publish_split = school.publish_split

    def publish_split_spy(validated_df, *args):
        plans.append(executed_plan(validated_df))
        return original_publish_split(validated_df, *args)

    monkeypatch.setattr(school, "publish_split", publish_split_spy)
    with settings(spark, LOW_SKEW_THRESHOLD_CONFIG):
        assert school.stream_student_intake(spark, data_dir).count() == 8_000
    assert len(plans) == 1 and "skew=true" in plans[0]
