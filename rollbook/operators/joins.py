"""Join operators for data with skewed keys."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rollbook.functions.dates import is_valid_on

_ROUTE = "_route"


def skew_join(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that Spark can split skewed keys across tasks, even next to an aggregation.

    Adaptive execution splits a skewed join partition only if both inputs come directly from a
    shuffle and nothing downstream relies on the join's partitioning. Joining rows to their own
    per-key totals breaks the first condition, and grouping by the key afterwards breaks the
    second, leaving the skewed key in one task. Adding a hash of the keys as an extra join key
    forces dedicated shuffles without changing which rows match. A side that Spark measures as
    small is still broadcast.
    """
    key_schema = rows.select(*keys).union(facts.select(*keys)).schema
    key_hash = F.hash(*[col(field.name).cast(field.dataType) for field in key_schema])
    return (
        rows.withColumn(_ROUTE, key_hash)
        .join(facts.withColumn(_ROUTE, key_hash), [*keys, _ROUTE], how)
        .drop(_ROUTE)
    )


def with_reusable_shuffle(rows: DataFrame) -> DataFrame:
    """Add a shuffle that all consumers in a plan can reuse, so ``rows`` is computed once.

    Spark reuses an exchange only if its consumers prune the same columns. Repartitioning by every
    column prevents any of them from being pruned.
    """
    return rows.repartition(*rows.columns)


def join_without_broadcast(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join exploded tables with a sort-merge join, so neither side is broadcast.

    Spark's size estimate ignores the rows an explode adds and could treat a huge side as small.
    """
    return left.join(right.hint("merge"), list(keys))


def flag_matches(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true where the row's keys are in ``lookup``, whose keys must be unique."""
    flagged_keys = lookup.select(*keys, lit(True).alias(flag_col))
    return skew_join(rows, flagged_keys, keys, "left").select(
        *rows.columns, col(flag_col).isNotNull().alias(flag_col)
    )


def get_common_keys(
    large: DataFrame, small: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct non-null keys that occur in both tables.

    Spark filters ``large`` before its shuffle if ``small`` can be broadcast.
    """
    lookup_keys = small.select(*keys).distinct()
    return large.select(*keys).distinct().join(lookup_keys, list(keys), "left_semi")


def get_unmatched_rows(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in ``lookup``. Either table may be skewed.

    Spark cannot split the right side of a left join. If that side may be skewed, replace the left
    join with the union of an inner join and these rows.
    """
    return skew_join(rows, lookup.select(*keys).distinct(), keys, "left_anti")


def snapshot_as_of(history: DataFrame, as_of: date) -> DataFrame:
    """Return the history rows valid on ``as_of``, without their period columns."""
    return history.filter(is_valid_on(as_of)).drop("from_date", "to_date")


def point_in_time_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], as_of: date
) -> DataFrame:
    """Join two history tables as of a date. The date filters are pushed down to both scans."""
    return snapshot_as_of(left, as_of).join(snapshot_as_of(right, as_of), list(keys))
