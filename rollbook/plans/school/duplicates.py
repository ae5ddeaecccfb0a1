"""Detect and remove duplicate student records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, explode, lit

from rollbook.functions.text import normalise_name
from rollbook.operators.components import connected_components, links_to_lowest
from rollbook.operators.duplicates import (
    COPIES_COLUMN,
    last_per_key,
    find_duplicate_keys,
    find_discarded_rows,
    enumerate_duplicates,
)
from rollbook.operators.joins import skew_join
from rollbook.operators.similarity import find_pairs_within_one_edit
from rollbook.operators.tasks import TASK_ROWS
from rollbook.plans.school.database import SchoolDatabase, Step
from rollbook.plans.school.design import normalized_email
from rollbook.sources.inputs import read_table
from rollbook.sources.origins import OtherOrigin

OPTIONAL_FIELDS = ("teacher_no", "email", "birth_date")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return student numbers that appear in more than one row, ignoring the other columns.

    The count column is deliberately misspelled ``dublicate``, as existing consumers expect.
    """
    students = read_table(spark, data_dir, "students")
    return find_duplicate_keys(students, ["student_no"]).withColumnRenamed(
        COPIES_COLUMN, "dublicate"
    )


def duplicate_surplus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a student number after the first, numbered from 2."""
    return enumerate_duplicates(
        read_table(spark, data_dir, "students"), ["student_no"], "row_num"
    )


def duplicate_full_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return student rows that are exact duplicates across all columns, with their counts."""
    students = read_table(spark, data_dir, "students")
    return find_duplicate_keys(students, students.columns)


def students_deduplicate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load: str = "deduplicated",
) -> DataFrame:
    """Deduplicate by student number, writing the discarded rows to ``surplus_students``.

    Keeps the row with the fewest nulls, without merging rows. The database in ``output_dir`` is
    modified once per ``load`` name; use a new name to deduplicate again. Returns the retained rows.
    """
    db = SchoolDatabase.at(spark, data_dir, output_dir)

    def deduplicate(step: Step) -> None:
        students = db.read("students")
        null_count = sum(col(name).isNull().cast("int") for name in OPTIONAL_FIELDS)
        most_complete = last_per_key(students, ["student_no"], -null_count).select(
            *students.columns, null_count.alias("null_fields"), COPIES_COLUMN
        )
        deduplicated = step.replace("students", most_complete)
        step.keep(
            "surplus_students",
            find_discarded_rows(students, deduplicated, ["student_no"]),
        )

    db.apply(load, "students_deduplicate", [], deduplicate)
    if db.loads("students") != [load]:
        raise OtherOrigin(
            f"the students have changed since the load {load!r}; use another name"
        )
    return db.written("students", load)


def student_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all student number pairs with the same birth date and names within edit distance 1.

    Names are lowercased and stripped of extra spaces before comparison.
    """
    students = read_table(spark, data_dir, "students")
    normalised = students.withColumn("student_name", normalise_name("student_name"))
    pairs = find_pairs_within_one_edit(
        normalised, "student_no", "birth_date", "student_name"
    )
    return pairs.withColumnsRenamed({"a": "student_no_a", "b": "student_no_b"})


def student_identity_clusters(
    spark: SparkSession, data_dir: str, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Resolve student identities as connected components over shared email addresses.

    Returns each student number with its cluster's ID (the lowest student number in it) and size.
    """
    students = read_table(spark, data_dir, "students")
    # The explode makes Spark normalise each address once, rather than in every downstream filter.
    address = explode(array(normalized_email())).alias("address")
    addresses = students.select("student_no", address)
    edges = links_to_lowest(addresses, "student_no", ["address"])
    clusters = connected_components(edges, task_rows).toDF("student_no", "cluster_no")
    cluster_sizes = clusters.groupBy("cluster_no").agg(count("*").alias("cluster_size"))
    return (
        students.select("student_no")
        .distinct()
        .join(skew_join(clusters, cluster_sizes, ["cluster_no"]), "student_no", "left")
        .select(
            "student_no",
            coalesce("cluster_no", "student_no").alias("cluster_no"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )
