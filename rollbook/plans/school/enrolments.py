"""Enrolment aggregates and extracts by teacher and course."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_estimate,
    least,
)

from rollbook.functions.dates import completed_years, days_between
from rollbook.functions.sketches import distinct_sketch
from rollbook.sources.inputs import read_table, read_tables

# Minimum share of all enrolments for a course to count as popular.
POPULAR_SHARE = 0.002


def with_teacher_names(counts: DataFrame, teachers: DataFrame) -> DataFrame:
    """Join each teacher's enrolment ``count`` to their name, dropping unknown teachers."""
    return teachers.join(counts, "teacher_no").select(
        "teacher_no", "teacher_name", "count"
    )


def students_per_teacher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolment rows per known teacher, omitting teachers with none."""
    students, teachers = read_tables(spark, data_dir, "students", "teachers")
    return with_teacher_names(students.groupBy("teacher_no").count(), teachers)


def teacher_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each teacher's enrolment, distinct student and course counts, and course date range.

    Teachers with no enrolments get zero counts. Unknown courses are counted but contribute no dates.
    """
    teachers, students, courses = read_tables(
        spark, data_dir, "teachers", "students", "courses"
    )
    student_counts = students.groupBy("teacher_no").agg(
        count_distinct("student_no").alias("student_count")
    )
    course_stats = (
        students.groupBy("teacher_no", "course_no")
        .count()
        .join(courses, "course_no", "left")
        .groupBy("teacher_no")
        .agg(
            F.sum("count").alias("enrolments"),
            count("course_no").alias("course_count"),
            F.min("start_date").alias("first_start"),
            F.max("end_date").alias("last_end"),
        )
    )
    count_cols = ("enrolments", "student_count", "course_count")
    return (
        teachers.join(student_counts, "teacher_no", "left")
        .join(course_stats, "teacher_no", "left")
        .fillna(0, subset=count_cols)
        .select("teacher_no", "teacher_name", *count_cols, "first_start", "last_end")
    )


def approx_distinct_students_per_teacher(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the approximate distinct student count and exact row count per known teacher."""
    students, teachers = read_tables(spark, data_dir, "students", "teachers")
    estimate = hll_sketch_estimate(distinct_sketch("student_no"))
    estimates = students.groupBy("teacher_no").agg(
        count("*").alias("enrolments"),
        least(estimate, count("*")).alias("students_estimate"),
    )
    return estimates.join(teachers.select("teacher_no"), "teacher_no")


def approx_popular_courses(
    spark: SparkSession, data_dir: str, share: float = POPULAR_SHARE
) -> DataFrame:
    """Return the courses with at least ``share`` of all enrolments (0.2% by default).

    A frequent-items sketch yields at most 2 / share candidates, with no false negatives.
    Only those are counted, so the shuffle size does not grow with the number of courses.
    """
    students = read_table(spark, data_dir, "students")
    candidates = students.freqItems(["course_no"], share / 2).select(
        explode("course_no_freqItems").alias("course_no")
    )
    return (
        students.join(broadcast(candidates), "course_no", "left_semi")
        .groupBy("course_no")
        .agg(count("*").alias("enrolments_estimate"))
        .withColumn("total_rows", students.agg(count("*")).scalar())
        .filter(col("enrolments_estimate") / col("total_rows") >= share)
    )


def all_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full student table."""
    return read_table(spark, data_dir, "students")


def first_teachers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` teachers ordered by ``teacher_no``."""
    return read_table(spark, data_dir, "teachers").orderBy("teacher_no").limit(n)


def course_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each course's duration in days, negative if it ends before it starts."""
    return read_table(spark, data_dir, "courses").select(
        "course_no", "course_name", days_between("start_date", "end_date").alias("days")
    )


def enrolments_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count enrolments per course number: in total, with a teacher, and with an email."""
    by_course = read_table(spark, data_dir, "students").groupBy("course_no")
    return by_course.agg(
        count("*").alias("enrolments"),
        count("teacher_no").alias("with_teacher"),
        count("email").alias("with_email"),
    )


def enrolments_with_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrolment in a known course, with the course name and start date."""
    students, courses = read_tables(spark, data_dir, "students", "courses")
    return students.join(courses, "course_no").select(
        "course_no", "student_no", "student_name", "course_name", "start_date"
    )


def enrolments_with_teacher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrolment with its teacher's name and phone, both null if no teacher matches."""
    students, teachers = read_tables(spark, data_dir, "students", "teachers")
    return students.join(teachers, "teacher_no", "left").select(
        "student_no", "course_no", "teacher_no", "teacher_name", "phone_no"
    )


def ages_at_course_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the student's age in whole years at course start, per enrolment in a known course."""
    students, courses = read_tables(spark, data_dir, "students", "courses")
    return students.join(courses, "course_no").select(
        "student_no",
        "course_no",
        completed_years("birth_date", "start_date").alias("age"),
    )
