"""Deletes and key updates on teachers and courses, cascaded to their students.

These jobs modify the database in ``output_dir``, falling back to the input for any missing table.
Each batch of change requests is applied once under the name ``load``; a new batch needs a new name.
"""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, when

from rollbook.operators.cascades import delete_cascading, renumber_cascading
from rollbook.operators.joins import skew_join
from rollbook.operators.replay import replay_changes
from rollbook.operators.tasks import TASK_ROWS
from rollbook.plans.school.database import SchoolDatabase, Step
from rollbook.sources.tables import run_concurrently
from rollbook.sources.workspace import materialize


class ParentTable(NamedTuple):
    """A table referenced by students, with its primary key and its change request table."""

    table: str
    key: str
    requests: str


TEACHERS = ParentTable("teachers", "teacher_no", "teacher_changes")
COURSES = ParentTable("courses", "course_no", "course_changes")
PARENTS = (TEACHERS, COURSES)


def _replace_tables(step: Step, tables: Mapping[str, DataFrame]) -> None:
    run_concurrently(
        step.school.spark, *[partial(step.replace, *table) for table in tables.items()]
    )


def cascade_delete(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load: str = "deletions",
) -> DataFrame:
    """Delete the requested teachers and courses, cascading to their students.

    Key update requests are ignored. Writes all three tables and returns the students.
    """
    db = SchoolDatabase.at(spark, data_dir, output_dir)
    delete_parents(db, load)
    return db.written("students", load)


def delete_parents(db: SchoolDatabase, load: str) -> None:
    """Apply the delete step for ``cascade_delete``."""

    def delete(step: Step) -> None:
        tables = {"students": db.read("students")}
        for table, key, changes_table in PARENTS:
            deletions = db.given(changes_table).filter(col(f"new_{key}").isNull())
            tables[table], tables["students"] = delete_cascading(
                db.read(table), tables["students"], key, deletions
            )
        _replace_tables(step, tables)

    db.apply(load, "cascade_delete", [parent.requests for parent in PARENTS], delete)


def _get_non_conflicting_updates(
    requests: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    """Return the key updates that can be applied in one batch without creating duplicate keys."""
    new_key = f"new_{key}"
    existing_keys = parent.select(col(key).alias(new_key))
    candidates = skew_join(
        requests.filter(col(new_key).isNotNull()), parent, [key], "left_semi"
    )
    return (
        candidates.join(existing_keys, new_key, "left_anti")
        .groupBy(key)
        .agg(
            min_by(new_key, "change_no").alias(new_key),
            F.min("change_no").alias("change_no"),
        )
        .groupBy(new_key)
        .agg(min_by(key, "change_no").alias(key))
    )


def cascade_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load: str = "renumberings",
) -> DataFrame:
    """Update teacher and course keys in one batch, cascading to their students.

    The old key must exist and the new key must be unused. Conflicts are resolved by keeping the
    earliest request per old key, then per new key. Writes all three tables and returns the
    students, with their previous keys in ``old_teacher_no`` and ``old_course_no``.
    """
    db = SchoolDatabase.at(spark, data_dir, output_dir)
    renumber_parents(db, load)
    return db.written("students", load)


def renumber_parents(db: SchoolDatabase, load: str) -> None:
    """Apply the key update step for ``cascade_update``."""

    def update_keys(step: Step) -> None:
        old_key_cols = {f"old_{key}": col(key) for _, key, _ in PARENTS}
        tables = {"students": db.read("students").withColumns(old_key_cols)}
        for table, key, changes_table in PARENTS:
            parent = db.read(table)
            key_updates = _get_non_conflicting_updates(
                db.given(changes_table), parent, key
            )
            tables[table], tables["students"] = renumber_cascading(
                parent, tables["students"], key, key_updates, f"new_{key}"
            )
        _replace_tables(step, tables)

    db.apply(
        load, "cascade_update", [parent.requests for parent in PARENTS], update_keys
    )


def teacher_change_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load: str = "teacher_replay",
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Replay teacher key updates and deletes in order, including chained updates and swaps.

    Each request applies to the row holding its key at that point, and freed keys can be reused.
    Writes the final teachers and students, and returns the outcome for each teacher.
    """
    return _replay_key_changes(
        SchoolDatabase.at(spark, data_dir, output_dir), load, TEACHERS, task_rows
    )


def course_change_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load: str = "course_replay",
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Replay course key updates and deletes in order, including chained updates and swaps.

    Writes the final courses and students, and returns the outcome for each course.
    """
    return _replay_key_changes(
        SchoolDatabase.at(spark, data_dir, output_dir), load, COURSES, task_rows
    )


def _replay_key_changes(
    db: SchoolDatabase, load: str, parent: ParentTable, task_rows: int
) -> DataFrame:
    table, key, changes_table = parent

    def replay(step: Step) -> None:
        parents = db.read(table)
        students = db.read("students")
        outcomes = replay_changes(
            parents.select(key), db.given(changes_table), task_rows
        )
        outcomes = materialize(outcomes.withColumnRenamed("original", key))
        is_deleted = col("final").isNull()
        remaining = delete_cascading(
            parents, students, key, outcomes.filter(is_deleted)
        )
        final_parents, final_students = renumber_cascading(
            *remaining, key, outcomes.filter(~is_deleted), "final"
        )
        _replace_tables(step, {table: final_parents, "students": final_students})

        final_key = when(col("applied").isNull(), col(key)).otherwise(col("final"))
        report = (
            parents.join(outcomes, key, "left")
            .join(students.groupBy(key).count(), key, "left")
            .select(
                key,
                final_key.alias(f"final_{key}"),
                coalesce("applied", lit(0)).alias("changes_applied"),
                coalesce("count", lit(0)).alias("student_rows"),
            )
        )
        step.keep(f"replayed_{table}", report)

    db.apply(load, f"replay of {changes_table}", [changes_table], replay)
    return db.written(f"replayed_{table}", load)
