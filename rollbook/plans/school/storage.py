"""Storage layouts that reduce the data scanned by common queries on the school tables.

Lookup tables belong to the database in ``output_dir`` and stay in sync with later changes to it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from rollbook.plans.school.database import SchoolDatabase
from rollbook.plans.school.design import BIRTH_RANGES, LOOKUPS, PLACEHOLDER_EMAIL
from rollbook.sources import files
from rollbook.sources.inputs import read_table, table_bytes
from rollbook.sources.origins import reserve_output
from rollbook.sources.sorted_files import publish_sorted


def _path(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: str
) -> str:
    """Reserve and return the output path for a partitioned or sorted copy of the input students."""
    base_dir = reserve_output(spark, data_dir, output_dir, table, ["students"], [table])
    return files.join(base_dir, table)


def students_by_birth_range(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write students range-partitioned by birth year and return them with their partition name."""
    path = _path(spark, data_dir, output_dir, "students_by_birth_range")
    return BIRTH_RANGES.publish(read_table(spark, data_dir, "students"), path)


def partition_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    partition: str = "p5",
) -> DataFrame:
    """Read one birth-year partition by name, writing the partitioned table first if needed."""
    return BIRTH_RANGES.scan(
        students_by_birth_range(spark, data_dir, output_dir), partition
    )


def students_born_in_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2002
) -> DataFrame:
    """Read the students born in ``year``, pruning the scan to a single partition."""
    return BIRTH_RANGES.scan_year(
        students_by_birth_range(spark, data_dir, output_dir), year
    )


def ensure_lookup_table(school: SchoolDatabase, name: str) -> str:
    """Return the path of a table in ``LOOKUPS``, building it first if it does not exist."""
    school.apply(name, "lookup", [], lambda step: step.add_lookup(name))
    return school.path(name)


def _look_up(school: SchoolDatabase, name: str, value: object) -> DataFrame:
    return LOOKUPS[name].layout.find(
        school.spark, ensure_lookup_table(school, name), value
    )


def teacher_phone_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    phone_no: int | None = None,
) -> DataFrame:
    """Find teachers by phone number, building the lookup table first if needed.

    ``phone_no`` defaults to the phone number of the teacher with the lowest ``teacher_no``.
    """
    school = SchoolDatabase.at(spark, data_dir, output_dir)
    if phone_no is None:
        phone_no = (
            school.read("teachers").agg(min_by("phone_no", "teacher_no")).first()[0]
        )
    return _look_up(school, "teachers_by_phone_no", phone_no)


def student_email_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    email: str = PLACEHOLDER_EMAIL,
) -> DataFrame:
    """Find students by email, building the lookup table first if needed.

    Matching is case-insensitive for ASCII letters; all other characters must match exactly.
    """
    return _look_up(
        SchoolDatabase.at(spark, data_dir, output_dir), "students_by_email", email
    )


def student_number_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    student_no: int | None = None,
) -> DataFrame:
    """Find a student's enrolments, building the lookup table first if needed.

    ``student_no`` defaults to the lowest student number.
    """
    school = SchoolDatabase.at(spark, data_dir, output_dir)
    if student_no is None:
        student_no = school.read("students").agg(F.min("student_no")).first()[0]
    return _look_up(school, "students_by_student_no", student_no)


def students_sorted_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all students, globally sorted by student number when files are read in name order.

    Returns the exported rows with their position in the ascending sort order.
    """
    return publish_sorted(
        read_table(spark, data_dir, "students"),
        ["student_no"],
        _path(spark, data_dir, output_dir, "students_sorted"),
        table_bytes(spark, data_dir, "students"),
    )
