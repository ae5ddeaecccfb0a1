"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema from the given columns, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


EMPLOYEES = schema_of(emp_no=BIGINT, first_name=TEXT, last_name=TEXT, hire_date=DATE)
SALARIES = schema_of(emp_no=BIGINT, salary=INT, from_date=DATE, to_date=DATE)
DEPT_EMP = schema_of(emp_no=BIGINT, dept_no=TEXT, from_date=DATE, to_date=DATE)
DEPT_MANAGER = DEPT_EMP
SALARY_CHANGES = schema_of(
    change_no=BIGINT, emp_no=BIGINT, salary=INT, from_date=DATE, recorded_at=TIMESTAMP
)

TEACHERS = schema_of(teacher_no=BIGINT, teacher_name=TEXT, phone_no=BIGINT)
COURSES = schema_of(course_no=BIGINT, course_name=TEXT, start_date=DATE, end_date=DATE)
STUDENTS = schema_of(
    student_no=BIGINT,
    teacher_no=BIGINT,
    course_no=BIGINT,
    student_name=TEXT,
    email=TEXT,
    birth_date=DATE,
)
STUDENT_INTAKE = schema_of(
    row_id=BIGINT,
    batch_no=BIGINT,
    sent_at=TIMESTAMP,
    student_no=BIGINT,
    teacher_no=BIGINT,
    course_no=BIGINT,
    student_name=TEXT,
    email=TEXT,
    birth_date=TEXT,
)
TEACHER_INTAKE = schema_of(
    row_id=BIGINT, teacher_no=BIGINT, teacher_name=TEXT, phone_no=BIGINT
)
TEACHER_CHANGES = schema_of(change_no=BIGINT, teacher_no=BIGINT, new_teacher_no=BIGINT)
COURSE_CHANGES = schema_of(change_no=BIGINT, course_no=BIGINT, new_course_no=BIGINT)

TABLES = {
    "employees": EMPLOYEES,
    "salaries": SALARIES,
    "dept_emp": DEPT_EMP,
    "dept_manager": DEPT_MANAGER,
    "salary_changes": SALARY_CHANGES,
    "teachers": TEACHERS,
    "courses": COURSES,
    "students": STUDENTS,
    "student_intake": STUDENT_INTAKE,
    "teacher_intake": TEACHER_INTAKE,
    "teacher_changes": TEACHER_CHANGES,
    "course_changes": COURSE_CHANGES,
}
