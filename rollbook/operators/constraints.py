"""Integrity constraints that a relational database enforces but Parquet does not."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    char_length,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DateType, StringType, StructField, StructType

from rollbook.functions.dates import parse_iso_date
from rollbook.operators.joins import flag_matches, skew_join
from rollbook.operators.windows import number_rows
from rollbook.sources.workspace import materialize

REASON = "reason"


@dataclass(frozen=True)
class RowRules:
    """Row-level validation rules. Lengths are measured in Unicode code points."""

    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    date_texts: tuple[str, ...] = ()

    def first_fault(self) -> Column:
        """Return the first violation (``missing_value``, ``too_long``, ``bad_date``), or null."""
        checks = {
            "missing_value": [col(name).isNull() for name in self.required],
            "too_long": [
                char_length(name) > limit for name, limit in self.max_lengths.items()
            ],
            "bad_date": [
                col(name).isNotNull() & parse_iso_date(name).isNull()
                for name in self.date_texts
            ],
        }
        return coalesce(
            *[
                when(reduce(or_, conditions, lit(False)), reason)
                for reason, conditions in checks.items()
            ]
        )


@dataclass(frozen=True)
class ForeignKey:
    """Requires ``column`` to be null or a key of ``parent``; ``fault`` is the rejection reason."""

    column: str
    parent: DataFrame
    fault: str


def validate(
    rows: DataFrame, rules: RowRules, foreign_keys: Sequence[ForeignKey] = ()
) -> DataFrame:
    """Add a ``reason`` column with the row's first rule or foreign key violation, or null.

    Rows are joined to the missing keys rather than to the parent tables. The missing keys are
    materialized first so Spark knows their size and can avoid shuffling the rows when they are few.
    """
    validated = rows.withColumn(REASON, rules.first_fault())
    if not foreign_keys:
        return validated
    dangling = materialize(find_dangling_references(rows, foreign_keys, distinct=True))
    for key in foreign_keys:
        missing_keys = dangling.filter(col("column_name") == key.column).select(
            "missing_no"
        )
        validated = (
            flag_matches(
                validated, missing_keys.toDF(key.column), [key.column], "_missing"
            )
            .withColumn(REASON, coalesce(REASON, when(col("_missing"), key.fault)))
            .drop("_missing")
        )
    return validated


def find_dangling_references(
    rows: DataFrame,
    foreign_keys: Sequence[ForeignKey],
    *id_cols: str,
    distinct: bool = False
) -> DataFrame:
    """Return the ``column_name`` and ``missing_no`` of each foreign key violation in one scan."""
    reference_cols = ["column_name", "missing_no"]
    references = rows.unpivot(
        list(id_cols), [key.column for key in foreign_keys], *reference_cols
    )
    references = references.dropna(subset=reference_cols)
    keys_per_parent = (
        key.parent.unpivot([], key.column, *reference_cols) for key in foreign_keys
    )
    parent_keys = reduce(lambda acc, df: acc.union(df), keys_per_parent)
    dangling = skew_join(
        references.distinct() if distinct else references,
        parent_keys,
        reference_cols,
        "anti",
    )
    return dangling.select(*id_cols, *reference_cols)


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(col(REASON).isNull()).drop(REASON)


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection reason."""
    return validated.filter(col(REASON).isNotNull())


def conform_to_schema(
    rows: DataFrame, schema: StructType, columns: Sequence[str] = ()
) -> DataFrame:
    """Cast ``rows`` to ``schema`` by column name, first renaming by position to any ``columns``.

    Missing columns and date strings that are not in YYYY-MM-DD format become null.
    """
    if columns:
        rows = rows.toDF(*columns)

    def resolve_column(target: StructField) -> Column:
        if target.name not in rows.columns:
            return lit(None)
        is_string = rows.schema[target.name].dataType == StringType()
        if is_string and target.dataType == DateType():
            return parse_iso_date(target.name)
        return col(target.name)

    return rows.select(
        *[resolve_column(f).cast(f.dataType).alias(f.name) for f in schema]
    )


def primary_key_violations(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return row counts for keys with a null (``null_key``) or duplicates (``repeated_key``)."""
    has_null = reduce(or_, [col(key).isNull() for key in keys])
    violation = when(has_null, "null_key").when(col("row_count") > 1, "repeated_key")
    return (
        rows.groupBy(*keys)
        .agg(count("*").alias("row_count"))
        .withColumn("problem", violation)
        .filter(col("problem").isNotNull())
    )


def unique_violations(
    rows: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return duplicate values with ``row_count`` and any ``aggregates``. Nulls are ignored."""
    return (
        rows.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(count("*").alias("row_count"), *aggregates)
        .filter(col("row_count") > 1)
    )


def _explode_violations(
    rows: DataFrame, id_col: str, checks: Sequence[tuple[Column, Column]]
) -> DataFrame:
    """Return one row per input row and failed check, given (failure condition, details) pairs."""
    invalid_rows = rows.filter(reduce(or_, [condition for condition, _ in checks]))
    details = array(*[when(condition, detail) for condition, detail in checks])
    return (
        invalid_rows.select(id_col, explode(details).alias("finding"))
        .filter(col("finding").isNotNull())
        .select(id_col, "finding.*")
    )


def _violation_struct(column: str, **details: Column) -> Column:
    detail_cols = [value.alias(name) for name, value in details.items()]
    return struct(lit(column).alias("column_name"), *detail_cols)


def null_violations(rows: DataFrame, id_col: str, required: Sequence[str]) -> DataFrame:
    """Return one row for each null in a ``required`` column."""
    return _explode_violations(
        rows,
        id_col,
        [(col(name).isNull(), _violation_struct(name)) for name in required],
    )


def length_violations(
    rows: DataFrame, id_col: str, max_lengths: Mapping[str, int]
) -> DataFrame:
    """Return one row for each string that exceeds its column's maximum length in code points."""
    checks = [
        (
            char_length(name) > limit,
            _violation_struct(
                name, char_count=char_length(name), max_length=lit(limit)
            ),
        )
        for name, limit in max_lengths.items()
    ]
    return _explode_violations(rows, id_col, checks)


def find_orphans(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return child rows whose keys are not in ``parent``, ignoring keys that contain a null."""
    return child.dropna(subset=list(keys)).join(parent, list(keys), "left_anti")


def find_key_conflicts(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return rows whose non-null ``keys`` are in ``existing`` or an earlier row by ``order_col``."""
    first_occurrences = (
        rows.select(*keys, order_col)
        .unionByName(existing.select(*keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.min(order_col).alias("_first"),
            bool_or(col(order_col).isNull()).alias("_stored"),
        )
    )
    is_duplicate = col("_stored") | (col(order_col) > col("_first"))
    return (
        skew_join(rows, first_occurrences, keys)
        .filter(is_duplicate)
        .select(*rows.columns)
    )


def with_rejection_reason(
    validated: DataFrame, invalid_rows: DataFrame, id_col: str, reason: str
) -> DataFrame:
    """Set ``reason`` on rows that appear in ``invalid_rows``, unless they already have one."""
    return (
        flag_matches(validated, invalid_rows, [id_col], "_faulty")
        .withColumn(REASON, coalesce(REASON, when(col("_faulty"), reason)))
        .drop("_faulty")
    )


def assign_keys(
    rows: DataFrame, existing: DataFrame, key: str, order_col: str
) -> DataFrame:
    """Fill null ``key`` values with sequential IDs by ``order_col``, flagged as ``generated``.

    IDs start one above the maximum key in ``rows`` and ``existing``, or at 1 if there is none.
    """
    max_key = (
        rows.select(key).union(existing.select(key)).agg(coalesce(F.max(key), lit(0)))
    )
    with_generated_keys = (
        number_rows(rows.filter(col(key).isNull()), [], [order_col], "_place")
        .withColumns({key: max_key.scalar() + col("_place"), "generated": lit(True)})
        .drop("_place")
    )
    with_explicit_keys = rows.filter(col(key).isNotNull()).withColumn(
        "generated", lit(False)
    )
    return with_explicit_keys.unionByName(with_generated_keys)
