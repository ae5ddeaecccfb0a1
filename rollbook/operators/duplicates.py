"""Duplicate detection and deduplication for rows and keys.

Skewed keys use aggregations rather than window functions. Partial aggregation collapses their
duplicates before the shuffle, so no single task has to hold them all.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    dense_rank,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from rollbook.operators.constraints import REASON, filter_valid, filter_rejected
from rollbook.operators.crowding import route_by_skew
from rollbook.operators.expansion import repeat_rows, explode_large_range
from rollbook.operators.joins import flag_matches, get_common_keys, skew_join

COPIES_COLUMN = "copies"


def count_per_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Count the rows per distinct value of ``keys`` as ``copies``, treating nulls as equal."""
    return rows.groupBy(*keys).agg(count("*").alias(COPIES_COLUMN), *aggregates)


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the ``count_per_key`` results for keys that occur more than once."""
    return count_per_key(rows, keys, *aggregates).filter(col(COPIES_COLUMN) > 1)


def enumerate_duplicates(
    rows: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Return ``keys`` for each occurrence after the first, numbered from 2 in ``output_col``."""
    return explode_large_range(
        find_duplicate_keys(rows, keys), 2, COPIES_COLUMN, output_col
    ).drop(COPIES_COLUMN)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the last row per key by ``order_by``, with the key's row count as ``copies``.

    The remaining columns break ties, so the result does not depend on input order.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    sort_struct = struct(struct(*order_by).alias("_order"), *value_cols)
    return (
        count_per_key(rows, keys, F.max(sort_struct).alias("_last"))
        .select(*keys, COPIES_COLUMN, "_last.*")
        .select(*rows.columns, COPIES_COLUMN)
    )


def find_discarded_rows(
    rows: DataFrame, deduplicated: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``rows`` minus one copy of each row in ``deduplicated`` (from ``last_per_key``)."""
    row_struct = struct(*rows.columns)
    retained = deduplicated.filter(col(COPIES_COLUMN) > 1).select(
        *keys, row_struct.alias("_kept")
    )
    is_retained = bool_or(row_struct == col("_kept")).cast("int").alias("_is_kept")
    row_counts = count_per_key(
        skew_join(rows, retained, keys), rows.columns, is_retained
    )
    discarded_count = (col(COPIES_COLUMN) - col("_is_kept")).alias(COPIES_COLUMN)
    return repeat_rows(row_counts.select(*rows.columns, discarded_count), COPIES_COLUMN)


def enforce_primary_key(validated: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Set ``reason`` on rows that violate the primary key and are not already rejected.

    Among exact duplicates, one row passes and the rest are marked ``surplus_copy``. Rows that share
    a key but differ are all marked ``conflicting_key``, since the correct one cannot be determined.
    """
    data_cols = [name for name in validated.columns if name != REASON]
    key_violation = when(col("_conflict"), "conflicting_key").when(
        col("_copy") > 1, "surplus_copy"
    )
    output_cols = [*data_cols, coalesce(REASON, key_violation).alias(REASON)]

    def validate_with_window(rows: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*keys, REASON).orderBy(*data_cols)
        full_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = rows.withColumns(
            {
                "_copy": row_number().over(key_window),
                "_variant": dense_rank().over(key_window),
            }
        )
        has_conflict = F.max("_variant").over(full_window) > 1
        return ranked.withColumn("_conflict", has_conflict).select(output_cols)

    def validate_with_aggregation(rows: DataFrame) -> DataFrame:
        row_counts = count_per_key(filter_valid(rows), data_cols).withColumn(
            REASON, lit(None)
        )
        row_counts = flag_matches(
            row_counts, find_duplicate_keys(row_counts, keys), keys, "_conflict"
        )
        checked = explode_large_range(row_counts, 1, COPIES_COLUMN, "_copy").select(
            output_cols
        )
        return checked.union(filter_rejected(rows).select(*data_cols, REASON))

    hashed = validated.withColumn("_key", xxhash64(*keys))
    return route_by_skew(
        [hashed], "_key", validate_with_window, validate_with_aggregation
    )


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``source``, which must be unique on ``keys``, replacing all matching ``target`` rows.

    ``origin`` records whether each output row was ``kept``, ``updated`` or ``inserted``.
    """
    unchanged = skew_join(target, source, keys, "left_anti").withColumn(
        "origin", lit("kept")
    )
    upserted = flag_matches(
        source, get_common_keys(target, source, keys), keys, "_stored"
    ).select(
        *target.columns,
        when(col("_stored"), "updated").otherwise("inserted").alias("origin")
    )
    return upserted.unionByName(unchanged)
