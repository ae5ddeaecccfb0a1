"""Create and load the school database using either of its two designs.

Input rows that violate a constraint are quarantined with a rejection reason. Constraints are stored
with the tables and enforced by later jobs on the same directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from rollbook.operators.constraints import (
    REASON,
    RowRules,
    filter_valid,
    conform_to_schema,
    filter_rejected,
    validate,
)
from rollbook.operators.duplicates import enforce_primary_key
from rollbook.operators.joins import skew_join
from rollbook.plans.school.database import SchoolDatabase, Step
from rollbook.plans.school.design import (
    COURSE_RULES,
    STUDENT_KEY,
    STUDENT_RULES,
    TEACHER_RULES,
    require_key_columns,
    student_foreign_keys,
)
from rollbook.sources import schemas
from rollbook.sources.inputs import read_table
from rollbook.sources.origins import reserve_output
from rollbook.sources.tables import FIRST_LOAD, LOAD, run_concurrently, publish_all

_TABLES = ("teachers", "courses", "students")


def school_build_linked(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the database with foreign keys from students to courses and teachers.

    Parent tables load first, so rejecting a parent row also rejects its students. Students have no
    primary key and their teacher is optional. Returns stored students with teacher and course names.
    """
    db = SchoolDatabase.at(spark, data_dir, output_dir)
    build_linked(db)
    return students_with_names(db)


def build_linked(db: SchoolDatabase) -> None:
    """Apply the initial load step for ``school_build_linked``."""

    def build(step: Step) -> None:
        step.design.references = True
        teachers, courses, students = map(db.given, _TABLES)
        parents = run_concurrently(
            db.spark,
            partial(step.create, "teachers", validate(teachers, TEACHER_RULES)),
            partial(step.create, "courses", validate(courses, COURSE_RULES)),
        )
        step.create(
            "students",
            validate(students, STUDENT_RULES, student_foreign_keys(*parents)),
        )

    db.apply(FIRST_LOAD, "school_build_linked", _TABLES, build)


def students_with_names(db: SchoolDatabase) -> DataFrame:
    """Return the stored students of a linked database, joined to their teacher and course names."""
    teachers, courses, students = map(db.read, _TABLES)
    return (
        students.join(teachers, "teacher_no", "left")
        .join(courses, "course_no")
        .select(*students.columns, "teacher_name", "course_name")
    )


def school_build_partitioned(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the database with unique phones, a student primary key and birth-year partitions.

    For a duplicate phone, the teacher with the lowest ``teacher_no`` is kept. Students sharing a key
    are deduplicated if identical and all rejected if they conflict. Foreign keys are not checked.
    Returns the stored students with their partition name.
    """
    db = SchoolDatabase.at(spark, data_dir, output_dir)
    build_keyed(db)
    return db.read_loads("students").drop(LOAD)


def build_keyed(db: SchoolDatabase) -> None:
    """Apply the initial load step for ``school_build_partitioned``."""

    def build(step: Step) -> None:
        step.design.student_key = step.design.unique_phones = (
            step.design.birth_ranges
        ) = True
        teachers, courses, students = map(db.given, _TABLES)
        students = enforce_primary_key(
            validate(students, require_key_columns(STUDENT_RULES)), STUDENT_KEY
        )
        teachers = _flag_duplicate_phones(validate(teachers, TEACHER_RULES))
        run_concurrently(
            db.spark,
            partial(step.create, "students", students),
            partial(step.create, "teachers", teachers),
            partial(step.create, "courses", validate(courses, COURSE_RULES)),
        )

    db.apply(FIRST_LOAD, "school_build_partitioned", _TABLES, build)


def _flag_duplicate_phones(teachers: DataFrame) -> DataFrame:
    phone_owners = (
        filter_valid(teachers)
        .groupBy("phone_no")
        .agg(F.min("teacher_no").alias("owner"))
    )
    duplicate_reason = when(col("teacher_no") != col("owner"), "duplicate_phone")
    return (
        skew_join(teachers, phone_owners, ["phone_no"], "left")
        .withColumn(REASON, coalesce(REASON, duplicate_reason))
        .select(*teachers.columns)
    )


def typed_student_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast incoming student rows to the student schema and write them, unless the table exists.

    No rows are rejected. A birth date that is not a valid YYYY-MM-DD date becomes null, and the
    raw row is also written to ``undated_student_intake``.
    """
    intake = read_table(spark, data_dir, "student_intake")
    tables = {
        "typed_student_intake": conform_to_schema(intake, schemas.STUDENTS),
        "undated_student_intake": filter_rejected(
            validate(intake, RowRules(date_texts=("birth_date",)))
        ),
    }
    job = "typed_student_intake"
    folder = reserve_output(
        spark, data_dir, output_dir, job, ["student_intake"], list(tables)
    )
    return publish_all(folder, tables)[job]
