"""Cascading deletes and key updates from a parent table to its child table.

Both functions return the updated parent and child tables. ``key`` must be unique in the parent and
have the same name in the child. Keys that are not in the parent are ignored, so existing orphan
rows in the child are left unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from rollbook.operators.joins import skew_join


def delete_cascading(
    parent: DataFrame, child: DataFrame, key: str, keys_to_delete: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Delete the parent rows whose ``key`` is in ``keys_to_delete``, and their child rows."""
    matched_keys = keys_to_delete.select(key).distinct().join(parent, key, "left_semi")

    def apply_deletes(df: DataFrame) -> DataFrame:
        return skew_join(df, matched_keys, [key], "left_anti").select(*df.columns)

    return apply_deletes(parent), apply_deletes(child)


def renumber_cascading(
    parent: DataFrame, child: DataFrame, key: str, mapping: DataFrame, new_key: str
) -> tuple[DataFrame, DataFrame]:
    """Update ``key`` to ``new_key`` in both tables. ``mapping`` must have one row per old key."""
    key_updates = mapping.select(key, col(new_key).alias("_new")).join(
        parent, key, "left_semi"
    )

    def apply_updates(df: DataFrame) -> DataFrame:
        joined = skew_join(df, key_updates, [key], "left")
        return joined.withColumn(key, coalesce("_new", key)).select(*df.columns)

    return apply_updates(parent), apply_updates(child)
