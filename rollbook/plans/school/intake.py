"""Ingest incoming students and teachers into the stored tables.

These jobs write to the database in ``output_dir``, initializing a missing target table from the
input table. Each job enforces its documented checks plus the constraints stored with the database.
Loads are idempotent on the ``load`` name, so each new load needs a unique name.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from rollbook.functions.dates import parse_iso_date
from rollbook.operators.admission import assess_batches, with_batch_reason
from rollbook.operators.constraints import (
    REASON,
    filter_valid,
    find_key_conflicts,
    assign_keys,
    conform_to_schema,
    filter_rejected,
    validate,
    with_rejection_reason,
)
from rollbook.operators.duplicates import last_per_key, find_duplicate_keys, upsert
from rollbook.operators.tasks import TASK_ROWS
from rollbook.plans.school.database import SchoolDatabase, Step
from rollbook.plans.school.design import (
    STUDENT_INTAKE_RULES,
    STUDENT_KEY,
    TEACHER_INTAKE_RULES,
    require_key_columns,
    student_foreign_keys,
)
from rollbook.sources import schemas
from rollbook.sources.inputs import read_tables
from rollbook.sources.tables import LOAD, run_concurrently
from rollbook.sources.workspace import materialize


def _outcome_column() -> Column:
    return coalesce(REASON, lit("inserted")).alias("outcome")


def _if_inserted(value: Column, name: str) -> Column:
    return when(col(REASON).isNull(), value).alias(name)


def _validate_students(
    step: Step, rows: DataFrame, references: bool = False, key: bool = False
) -> DataFrame:
    """Add a rejection ``reason`` from row-level validation, including the stored constraints."""
    rules = (
        require_key_columns(STUDENT_INTAKE_RULES)
        if key or step.design.student_key
        else STUDENT_INTAKE_RULES
    )
    if not (references or step.design.references):
        return validate(rows, rules)
    return validate(
        rows,
        rules,
        student_foreign_keys(*map(step.school.read, ["teachers", "courses"])),
    )


def _append_and_quarantine(
    step: Step, source: str, table: str, validated: DataFrame
) -> None:
    """Append valid rows to ``table`` and quarantine rejected rows unchanged."""
    run_concurrently(
        step.school.spark,
        partial(step.append, table, filter_valid(validated)),
        partial(step.keep, f"refused_{source}", filter_rejected(validated)),
    )


def insert_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load: str = "inserted_rows",
) -> DataFrame:
    """Append incoming students that pass validation and reference a known course and teacher.

    Duplicates are inserted unless the database enforces the student key. If it does, a row whose
    key exists in the table or in an earlier valid row is rejected as ``duplicate_key``. Returns
    the outcome of every row.
    """
    school = SchoolDatabase.at(spark, data_dir, output_dir)
    insert_students(school, load)
    return school.written("student_verdicts", load).select(
        "row_id",
        "student_no",
        _if_inserted(parse_iso_date("birth_date"), "birth_date"),
        _outcome_column(),
    )


def insert_students(school: SchoolDatabase, load: str, which: str = "true") -> None:
    """Apply the ``insert_rows`` step to incoming rows matching the SQL predicate ``which``."""

    def insert(step: Step) -> None:
        incoming = school.given("student_intake").filter(which)
        validated = _validate_students(step, incoming, references=True)
        if step.design.student_key:
            parsed = filter_valid(validated).withColumn(
                "birth_date", parse_iso_date("birth_date")
            )
            conflicts = find_key_conflicts(
                parsed, school.read("students"), STUDENT_KEY, "row_id"
            )
            validated = with_rejection_reason(
                validated, conflicts, "row_id", "duplicate_key"
            )
        _append_and_quarantine(
            step, "student_intake", "students", step.keep("student_verdicts", validated)
        )

    school.apply(load, "insert_rows", ["student_intake"], insert, which=which)


def offer_batches(
    step: Step, rows: DataFrame, key: bool = False, task_rows: int = TASK_ROWS
) -> None:
    """Validate student batches, append the accepted ones and quarantine the rest.

    Set ``key`` to enforce the student key even if the database has no such constraint.
    """
    batch_results = assess_batches(
        _validate_students(step, rows, key=key),
        step.school.read("students"),
        "batch_no",
        STUDENT_KEY if key or step.design.student_key else (),
        task_rows,
    )
    validated = with_batch_reason(
        rows, "batch_no", step.keep("batch_verdicts", batch_results)
    )
    _append_and_quarantine(step, "student_intake", "students", validated)


def drop_student_key(step: Step) -> None:
    """Drop the student key constraint, leaving the other stored constraints in place."""
    step.design.student_key = False


def constrained_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load: str = "keyed_batches",
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Append each batch of incoming students atomically and in order, enforcing the student key.

    A batch is rejected as ``invalid`` if any row is malformed, or as ``duplicate_key`` if a key
    repeats within the batch or already exists in the table or an earlier accepted batch. Rejected
    batches reserve no keys, so a corrected batch can follow. Returns the outcome of every batch.
    """
    school = SchoolDatabase.at(spark, data_dir, output_dir)
    incoming = school.given("student_intake")
    append_batches = partial(
        offer_batches, rows=incoming, key=True, task_rows=task_rows
    )
    school.apply(load, "constrained_append", ["student_intake"], append_batches)
    return school.written("batch_verdicts", load)


def keyless_append_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load: str = "keyless_batches",
) -> DataFrame:
    """Permanently drop the student key, append valid batches and report duplicate student numbers.

    The audit reads the stored table. ``appended`` counts the occurrences added by this load.
    """
    school = SchoolDatabase.at(spark, data_dir, output_dir)

    def append(step: Step) -> None:
        drop_student_key(step)
        offer_batches(step, school.given("student_intake"))

    school.apply(load, "keyless_append_audit", ["student_intake"], append)
    appended_count = count_if(col(LOAD) == load).alias("appended")
    return find_duplicate_keys(
        school.read_loads("students"), ["student_no"], appended_count
    )


def teacher_verdicts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to incoming teachers and assign missing keys to accepted rows."""
    validated = validate(incoming, TEACHER_INTAKE_RULES)
    well_formed = filter_valid(validated)
    for column, reason in (
        ("teacher_no", "duplicate_key"),
        ("phone_no", "duplicate_phone"),
    ):
        conflicts = find_key_conflicts(well_formed, existing, [column], "row_id")
        validated = with_rejection_reason(validated, conflicts, "row_id", reason)
    validated = materialize(validated)
    accepted = assign_keys(filter_valid(validated), existing, "teacher_no", "row_id")
    return accepted.drop("generated").unionByName(
        filter_rejected(validated), allowMissingColumns=True
    )


def teacher_intake_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load: str = "new_teachers",
) -> DataFrame:
    """Append incoming teachers, enforcing unique keys and phones and generating missing keys.

    A teacher or phone number conflicts if it exists in the table or in an earlier well-formed
    incoming row, even if that row was itself rejected. Returns the outcome of every incoming row.
    """
    school = SchoolDatabase.at(spark, data_dir, output_dir)
    insert_teachers(school, load)
    return school.written("teacher_verdicts", load).select(
        "row_id", _if_inserted(col("teacher_no"), "teacher_no"), _outcome_column()
    )


def insert_teachers(school: SchoolDatabase, load: str) -> None:
    """Apply the ``teacher_intake_load`` step to the database."""

    def insert(step: Step) -> None:
        validated = teacher_verdicts(
            school.given("teacher_intake"), school.read("teachers")
        )
        _append_and_quarantine(
            step, "teacher_intake", "teachers", step.keep("teacher_verdicts", validated)
        )

    school.apply(load, "teacher_intake_load", ["teacher_intake"], insert)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing teacher numbers with consecutive keys above the highest one in use.

    Keys are assigned in ``row_id`` order. Nothing is validated or stored.
    """
    incoming, teachers = read_tables(spark, data_dir, "teacher_intake", "teachers")
    return assign_keys(incoming, teachers, "teacher_no", "row_id")


def student_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load: str = "upsert",
) -> DataFrame:
    """Upsert incoming students, using the most recently sent row for each student key.

    That row replaces all existing rows with its key, and its nulls overwrite existing values.
    Invalid rows are quarantined.
    """
    school = SchoolDatabase.at(spark, data_dir, output_dir)

    def merge(step: Step) -> None:
        validated = _validate_students(step, school.given("student_intake"), key=True)
        latest = last_per_key(filter_valid(validated), STUDENT_KEY, "sent_at", "row_id")
        updates = materialize(conform_to_schema(latest, schemas.STUDENTS))
        merged = upsert(school.read("students"), updates, STUDENT_KEY)
        run_concurrently(
            spark,
            partial(step.replace, "students", merged),
            partial(step.keep, "refused_student_intake", filter_rejected(validated)),
        )

    school.apply(load, "student_upsert", ["student_intake"], merge)
    return school.written("students", load)
