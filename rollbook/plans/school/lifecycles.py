"""Multi-step pipelines that modify a single school database.

Each stage is recorded as a database step, so a restarted job resumes where it stopped.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from rollbook.operators.constraints import REASON
from rollbook.operators.duplicates import COPIES_COLUMN, find_duplicate_keys
from rollbook.operators.joins import skew_join
from rollbook.plans.school.build import build_keyed, build_linked, students_with_names
from rollbook.plans.school.changes import delete_parents, renumber_parents
from rollbook.plans.school.database import SchoolDatabase, Step
from rollbook.plans.school.design import LOOKUPS
from rollbook.plans.school.intake import (
    drop_student_key,
    insert_students,
    insert_teachers,
    offer_batches,
)
from rollbook.plans.school.storage import ensure_lookup_table
from rollbook.sources.schemas import STUDENTS
from rollbook.sources.tables import FIRST_LOAD, LOAD
from rollbook.sources.year_ranges import PARTITION

# Default effective date for deletes and key updates.
TERM_START = date(2024, 9, 1)


def school_linked_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    term_start: date = TERM_START,
) -> DataFrame:
    """Build the linked database, insert students, delete and rekey parent rows, then insert again.

    Rows sent before ``term_start`` are inserted first, so the changes propagate to them. Foreign
    keys in later rows resolve against the updated parent tables. Returns the final students with
    their teacher and course names.
    """
    school = SchoolDatabase.at(spark, data_dir, output_dir)
    sent_before_term = f"sent_at < TIMESTAMP_NTZ '{term_start}'"
    build_linked(school)
    insert_students(school, "early_intake", sent_before_term)
    delete_parents(school, "deletions")
    renumber_parents(school, "renumberings")
    insert_students(school, "late_intake", f"NOT ({sent_before_term})")
    return students_with_names(school)


def school_keyed_lifecycle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the keyed database, load all batches, drop the key and retry duplicate-key rejects.

    Returns the final students with their partition, their ``origin`` (``built``, ``keyed`` or
    ``keyless``) and ``copies``, the row count for their student number.
    """
    school = SchoolDatabase.at(spark, data_dir, output_dir)

    def load_all_batches(step: Step) -> None:
        offer_batches(step, school.given("student_intake"))

    def retry_duplicate_key_batches(step: Step) -> None:
        rejected = school.written("refused_student_intake", "keyed")
        offer_batches(
            step, rejected.filter(col(REASON) == "duplicate_key").drop(REASON)
        )

    job = "school_keyed_lifecycle"
    build_keyed(school)
    school.apply("keyed", job, ["student_intake"], load_all_batches)
    school.apply("key_dropped", job, [], drop_student_key)
    school.apply("keyless", job, [], retry_duplicate_key_batches)

    students = school.read_loads("students")
    return skew_join(
        students, find_duplicate_keys(students, ["student_no"]), ["student_no"], "left"
    ).select(
        *STUDENTS.names,
        PARTITION,
        when(col(LOAD) == FIRST_LOAD, "built").otherwise(col(LOAD)).alias("origin"),
        coalesce(COPIES_COLUMN, lit(1)).alias(COPIES_COLUMN),
    )


def lookups_after_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the lookup tables, append both intakes, then look up every incoming email and phone.

    Returns one row per matching student or teacher. ``appended`` flags rows added by these loads.
    """
    school = SchoolDatabase.at(spark, data_dir, output_dir)
    by_email = "students_by_email"
    by_phone = "teachers_by_phone_no"
    student_load = "inserted_rows"
    teacher_load = "new_teachers"
    ensure_lookup_table(school, by_email)
    ensure_lookup_table(school, by_phone)
    insert_students(school, student_load)
    insert_teachers(school, teacher_load)

    def find_matches(lookup_name: str, entity: str, load: str) -> DataFrame:
        table, layout = LOOKUPS[lookup_name]
        return layout.find_all(
            school.path(lookup_name), school.given(f"{entity}_intake")
        ).select(
            lit(table).alias("table_name"),
            col("lookup_value").cast("string"),
            col(f"{entity}_no").alias("key_no"),
            col(f"{entity}_name").alias("name"),
            (col(LOAD) == load).alias("appended"),
        )

    return find_matches(by_email, "student", student_load).union(
        find_matches(by_phone, "teacher", teacher_load)
    )
