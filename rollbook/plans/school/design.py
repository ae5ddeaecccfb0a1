"""Constraints and storage layout of the school tables."""

from dataclasses import dataclass, field, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from rollbook.functions.text import ascii_lower, normalise_email
from rollbook.operators.constraints import ForeignKey, RowRules
from rollbook.sources.lookup import LookupLayout
from rollbook.sources.schemas import STUDENTS, TEACHERS
from rollbook.sources.year_ranges import YearRanges

# Maximum lengths of names and email addresses, in Unicode code points.
MAX_NAME_LENGTH = 255
MAX_EMAIL_LENGTH = 65

# Placeholder values for students who did not provide an email address or birth date.
PLACEHOLDER_EMAIL = "office@campus.example"
PLACEHOLDER_BIRTH_DATE = date(2000, 1, 1)

# Students are partitioned into seven birth-year ranges; these are the exclusive upper bounds.
BIRTH_RANGES = YearRanges("birth_date", (1998, 1999, 2000, 2001, 2002, 2003))

STUDENT_KEY = ("student_no", "birth_date")

TEACHER_RULES = RowRules(
    ("teacher_no", "teacher_name", "phone_no"), {"teacher_name": MAX_NAME_LENGTH}
)
COURSE_RULES = RowRules(("course_no", "course_name"), {"course_name": MAX_NAME_LENGTH})
STUDENT_RULES = RowRules(
    ("student_no", "course_no", "student_name"),
    {"student_name": MAX_NAME_LENGTH, "email": MAX_EMAIL_LENGTH},
)

# Incoming teachers may have a null teacher_no, and incoming birth dates are unparsed strings.
TEACHER_INTAKE_RULES = replace(TEACHER_RULES, required=("teacher_name", "phone_no"))
STUDENT_INTAKE_RULES = replace(STUDENT_RULES, date_texts=("birth_date",))

BY_PHONE = LookupLayout(TEACHERS, "phone_no")
BY_EMAIL = LookupLayout(STUDENTS, "email", fold=ascii_lower)
BY_STUDENT_NO = LookupLayout(STUDENTS, "student_no")


class Lookup(NamedTuple):
    """A copy of a table, bucketed for lookups by key."""

    table: str
    layout: LookupLayout


LOOKUPS = {
    "teachers_by_phone_no": Lookup("teachers", BY_PHONE),
    "students_by_email": Lookup("students", BY_EMAIL),
    "students_by_student_no": Lookup("students", BY_STUDENT_NO),
}


@dataclass
class DatabaseDesign:
    """Metadata for a stored database: its tables, lookups and table-level constraints.

    ``references`` enforces foreign keys from students to courses and teachers. ``student_key``
    enforces uniqueness of STUDENT_KEY. ``unique_phones`` stays true once it holds, because every
    teacher intake checks it. ``birth_ranges`` partitions students by birth year.
    """

    tables: list[str] = field(default_factory=list)
    lookups: list[str] = field(default_factory=list)
    references: bool = False
    student_key: bool = False
    unique_phones: bool = False
    birth_ranges: bool = False

    def lookups_of(self, table: str) -> list[str]:
        """Return the names of the lookups built from ``table``."""
        return [name for name in self.lookups if LOOKUPS[name].table == table]


def require_key_columns(rules: RowRules) -> RowRules:
    """Return a copy of the student ``rules`` that also requires every primary key column."""
    return replace(rules, required=tuple(dict.fromkeys(rules.required + STUDENT_KEY)))


def student_foreign_keys(teachers: DataFrame, courses: DataFrame) -> list[ForeignKey]:
    """Return the student table's foreign keys in validation order."""
    return [
        ForeignKey("course_no", courses, "unknown_course"),
        ForeignKey("teacher_no", teachers, "unknown_teacher"),
    ]


def normalized_email() -> Column:
    """Return the normalised email as ``address``, or null if it is empty or the placeholder."""
    address = normalise_email("email")
    return when(~address.isin("", PLACEHOLDER_EMAIL), address).alias("address")
