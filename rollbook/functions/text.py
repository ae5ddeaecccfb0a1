"""Normalisation and fuzzy matching for names and email addresses."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    char_length,
    concat_ws,
    expr,
    levenshtein,
    lit,
    lower,
    regexp_replace,
    substr,
    translate,
    trim,
    when,
)

from rollbook.functions import ColumnOrName, as_column

# Spark's levenshtein is quadratic in string length, so it is only used up to this length.
SHORT_TEXT_THRESHOLD = 64


def full_name() -> Column:
    """Concatenate ``first_name`` and ``last_name`` with a space, skipping nulls."""
    return concat_ws(" ", "first_name", "last_name").alias("full_name")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged.

    ``translate`` is slow, so a regex check skips it for the many values with no uppercase letters.
    """
    text = as_column(text)
    lowered = translate(text, ascii_uppercase, ascii_lowercase)
    return when(text.rlike("[A-Z]"), lowered).otherwise(text)


def normalise_email(email: ColumnOrName) -> Column:
    """Trim spaces from an email address and lowercase its ASCII letters."""
    return trim(ascii_lower(email))


def normalise_name(name: ColumnOrName) -> Column:
    """Trim a name, collapse repeated spaces and apply Unicode lowercasing."""
    name = as_column(name)
    single_spaced = when(
        name.contains("  "), regexp_replace(name, " +", " ")
    ).otherwise(name)
    return lower(trim(single_spaced))


def is_within_one_edit(left: Column, right: Column) -> Column:
    """Check whether two strings have a Levenshtein distance of at most one code point.

    For long strings, binary search finds the longest common prefix. The remaining suffixes must
    match after skipping the first mismatch in one or both strings.
    """

    def suffixes_match(prefix_len: Column) -> Column:
        left_suffix = substr(left, prefix_len + 2)
        right_suffix = substr(right, prefix_len + 2)
        return (
            (left_suffix == right_suffix)
            | (left_suffix == substr(right, prefix_len + 1))
            | (right_suffix == substr(left, prefix_len + 1))
        )

    def extend_prefix(prefix_len: Column, step: Column) -> Column:
        end = prefix_len + step
        return when(F.left(left, end) == F.left(right, end), end).otherwise(prefix_len)

    search_steps = expr("transform(sequence(29, 0), bit -> shiftleft(1, bit))")
    return (
        when(left == right, True)
        .when(
            char_length(left) <= SHORT_TEXT_THRESHOLD, levenshtein(left, right, 1) >= 0
        )
        .otherwise(aggregate(search_steps, lit(0), extend_prefix, suffixes_match))
    )
