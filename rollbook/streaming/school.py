"""Streaming jobs for student records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rollbook.operators.constraints import REASON, conform_to_schema, validate
from rollbook.plans.school.design import (
    BIRTH_RANGES,
    STUDENT_INTAKE_RULES,
    student_foreign_keys,
)
from rollbook.plans.school.enrolments import with_teacher_names
from rollbook.sources import files, schemas
from rollbook.sources.inputs import (
    MICRO_BATCH_BYTES,
    read_stream,
    read_table,
    read_tables,
)
from rollbook.sources.tables import (
    FIRST_LOAD,
    create,
    load_folder_path,
    empty_dataframe,
    publish_split,
)
from rollbook.sources.year_ranges import PARTITION
from rollbook.streaming.running import (
    deduplicate_stream,
    snapshot_static_table,
    maintain_aggregate_table,
    run_queries,
    stream_folder,
)


def stream_student_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Validate, deduplicate and append incoming students, partitioned by birth-year range.

    The first query validates each micro-batch as a batch job, so Spark can split a skewed course
    key. It writes valid rows to ``student_intake`` and rejected rows, with the reason, to
    ``refused_student_intake``. A second, stateful query drops exact duplicates from the valid rows.
    """
    valid_table = "student_intake"
    rejected_table = "refused_student_intake"
    folder = stream_folder(
        spark, data_dir, output_dir, [], "students", valid_table, rejected_table
    )
    foreign_keys = student_foreign_keys(
        *read_tables(spark, data_dir, "teachers", "courses")
    )

    def validate_batch(batch_df: DataFrame, batch_id: int) -> None:
        paths = (
            load_folder_path(files.join(folder, name), str(batch_id))
            for name in (valid_table, rejected_table)
        )
        publish_split(
            validate(batch_df, STUDENT_INTAKE_RULES, foreign_keys), REASON, *paths
        )

    intake_df = read_stream(spark, data_dir, "student_intake", batch_bytes)
    create(
        empty_dataframe(spark, intake_df.schema),
        load_folder_path(files.join(folder, valid_table), FIRST_LOAD),
    )
    typed_df = conform_to_schema(
        read_stream(spark, folder, valid_table, batch_bytes), schemas.STUDENTS
    )
    students_df = BIRTH_RANGES.assign(deduplicate_stream(typed_df, typed_df.columns))
    path = files.join(folder, "students")
    sink = (
        students_df.writeStream.format("parquet")
        .partitionBy(PARTITION)
        .option("path", path)
    )
    writers = {
        valid_table: intake_df.writeStream.foreachBatch(validate_batch),
        "students": sink,
    }
    run_queries(spark, folder, writers, every)
    return spark.read.schema(students_df.schema).parquet(path)


def stream_students_per_teacher(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Maintain a running enrolment count for each known teacher."""
    name = "students_per_teacher"
    folder = stream_folder(spark, data_dir, output_dir, ["teachers"], name)
    teachers_table = snapshot_static_table(
        read_table(spark, data_dir, "teachers"), folder, name, "teacher_no"
    )
    return maintain_aggregate_table(
        read_stream(spark, data_dir, "students", batch_bytes)
        .groupBy("teacher_no")
        .count(),
        ["teacher_no"],
        folder,
        name,
        every,
        finish=lambda counts_df: with_teacher_names(
            counts_df, teachers_table.look_up(counts_df)
        ),
    )


def stream_duplicate_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Track incoming student numbers duplicated in the stream or already in ``students``."""
    intake_counts_df = (
        read_stream(spark, data_dir, "student_intake", batch_bytes)
        .filter(col("student_no").isNotNull())
        .groupBy("student_no")
        .agg(
            count("*").alias("streamed_rows"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    name = "duplicate_keys"
    folder = stream_folder(spark, data_dir, output_dir, ["students"], name)
    counts_df = read_table(spark, data_dir, "students").groupBy("student_no").count()
    counts_table = snapshot_static_table(
        counts_df.toDF("student_no", "stored_rows"), folder, name, "student_no"
    )

    def find_duplicates(updates_df: DataFrame) -> DataFrame:
        return (
            counts_table.look_up(updates_df)
            .join(updates_df, "student_no", "right")
            .fillna(0, subset=["stored_rows"])
            .filter(col("stored_rows") + col("streamed_rows") > 1)
        )

    return maintain_aggregate_table(
        intake_counts_df, ["student_no"], folder, name, every, finish=find_duplicates
    )
