"""Read-only data quality checks that report constraint violations in the school tables."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, lit

from rollbook.operators.constraints import (
    RowRules,
    find_dangling_references,
    length_violations,
    null_violations,
    primary_key_violations,
    unique_violations,
)
from rollbook.plans.school.design import (
    STUDENT_INTAKE_RULES,
    STUDENT_KEY,
    TEACHER_INTAKE_RULES,
    student_foreign_keys,
)
from rollbook.sources.inputs import read_table, read_tables

INTAKE_RULES = {
    "student_intake": STUDENT_INTAKE_RULES,
    "teacher_intake": TEACHER_INTAKE_RULES,
}


def _with_table_name(table: str, violations: DataFrame) -> DataFrame:
    return violations.select(lit(table).alias("table_name"), "*")


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return student and teacher primary keys that are duplicated or contain a null.

    Stored and incoming teachers are checked together; their ``birth_date`` is null in the result.
    """
    students, teachers, intake = read_tables(
        spark, data_dir, "students", "teachers", "teacher_intake"
    )
    teacher_keys = (
        teachers.select("teacher_no").union(intake.select("teacher_no")).toDF("key_no")
    )
    student_violations = primary_key_violations(students, STUDENT_KEY)
    return _with_table_name(
        "students", student_violations.withColumnRenamed("student_no", "key_no")
    ).unionByName(
        _with_table_name("teachers", primary_key_violations(teacher_keys, ["key_no"])),
        allowMissingColumns=True,
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate phone numbers across stored and incoming teachers, with the stored count."""
    teachers, intake = read_tables(spark, data_dir, "teachers", "teacher_intake")
    phones = teachers.select("phone_no", lit(True).alias("stored")).union(
        intake.select("phone_no", lit(False))
    )
    return unique_violations(
        phones, ["phone_no"], count_if("stored").alias("stored_count")
    )


def _check_intake_tables(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[DataFrame, RowRules], DataFrame],
) -> DataFrame:
    violations = [
        _with_table_name(table, check(read_table(spark, data_dir, table), rules))
        for table, rules in INTAKE_RULES.items()
    ]
    return reduce(DataFrame.union, violations)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return NOT NULL violations in incoming students and teachers. Empty strings are allowed."""
    return _check_intake_tables(
        spark, data_dir, lambda df, rules: null_violations(df, "row_id", rules.required)
    )


def check_max_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incoming names and emails that exceed their column's maximum length in code points."""
    return _check_intake_tables(
        spark,
        data_dir,
        lambda df, rules: length_violations(df, "row_id", rules.max_lengths),
    )


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reference from a student row to a nonexistent teacher or course."""
    students, teachers, courses = read_tables(
        spark, data_dir, "students", "teachers", "courses"
    )
    return find_dangling_references(
        students, student_foreign_keys(teachers, courses), "student_no"
    )
