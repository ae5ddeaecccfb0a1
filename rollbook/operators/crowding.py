"""Skewed key detection and routing.

Joining a person's assignments to their pay records is cheap for real careers. A placeholder ID
or a repeated load can put millions of rows from both tables under one key, and no amount of
repartitioning helps with that many pairs. Skewed keys use a separate strategy that avoids the
per-key Cartesian product, and all other keys skip its extra shuffles.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rollbook.operators.joins import skew_join
from rollbook.sources.workspace import materialize

CROWD_ROWS = 32
# Maximum number of skewed keys to inline in an IN filter; larger sets use a join.
LISTED_KEYS = 2_000

SkewSplitter = Callable[[DataFrame], tuple[DataFrame, DataFrame]]
SkewStrategy = Callable[..., DataFrame]


def detect_skewed_keys(
    rows: DataFrame, key: str, skew_threshold: int | None = None
) -> SkewSplitter | None:
    """Detect keys with more than ``skew_threshold`` rows (default: CROWD_ROWS).

    Returns a function that splits any DataFrame into its non-skewed and skewed rows, or None if no
    key is skewed. ``key`` must be a non-null integer column.
    """
    threshold = CROWD_ROWS if skew_threshold is None else skew_threshold
    skewed_keys = rows.groupBy(key).count().filter(col("count") > threshold).select(key)
    key_values = sorted(value for (value,) in skewed_keys.take(LISTED_KEYS + 1))
    if not key_values:
        return None
    if len(key_values) <= LISTED_KEYS:
        is_skewed = expr(
            f"`{key}` IN ({', '.join(f'{value:d}' for value in key_values)})"
        )
        return lambda df: (df.filter(~is_skewed), df.filter(is_skewed))
    skewed_keys = materialize(skewed_keys)
    return lambda df: (
        skew_join(df, skewed_keys, [key], "left_anti"),
        skew_join(df, skewed_keys, [key], "left_semi"),
    )


def route_by_skew(
    tables: Sequence[DataFrame],
    key: str,
    ordinary: SkewStrategy,
    crowded: SkewStrategy,
    skew_threshold: int | None = None,
) -> DataFrame:
    """Apply ``crowded`` to keys that are skewed in the first table and ``ordinary`` to the rest.

    Each strategy receives its subset of every table. ``ordinary`` can safely use joins and windows,
    since its keys have at most ``skew_threshold`` rows (default: CROWD_ROWS) in the first table.
    That table is scanned an extra time to count its keys, so it should be the smallest.
    """
    splitter = detect_skewed_keys(tables[0], key, skew_threshold)
    if splitter is None:
        return ordinary(*tables)
    non_skewed_tables, skewed_tables = zip(*map(splitter, tables), strict=True)
    return ordinary(*non_skewed_tables).unionByName(crowded(*skewed_tables))
