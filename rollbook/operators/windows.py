"""Running totals and row numbers for groups too large for one task.

A window function processes each group in a single task. These operators split a group into
consecutive chunks, apply the window per chunk, and combine the results using one summary row each.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lag,
    lit,
    shiftright,
    spark_partition_id,
    struct,
)

from rollbook.functions import ColumnOrName, as_column
from rollbook.sources.workspace import checkpoint

CHUNK_BITS = 16

_CHUNK_COLUMN = "_piece"


def running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, measures: Sequence[str]
) -> DataFrame:
    """Add inclusive running totals ``<measure>_so_far`` and group totals ``<measure>_in_all``.

    ``df`` must have one row per non-null ``keys`` and ``order_col``, an integer with roughly the
    magnitude of a salary. Its high bits are the chunk ID, so no window partition holds many more
    than 2 ** CHUNK_BITS rows.
    """
    chunk_keys = [*keys, _CHUNK_COLUMN]
    # A nullable chunk ID would add a null check to only one branch, making Spark scan twice.
    chunked = df.withColumn(
        _CHUNK_COLUMN, coalesce(shiftright(order_col, CHUNK_BITS), lit(0))
    )
    group_window = Window.partitionBy(*keys).orderBy(_CHUNK_COLUMN)
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chunk_offsets = (
        chunked.groupBy(*chunk_keys)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            *chunk_keys,
            *[
                (F.sum(name).over(group_window) - col(name)).alias(f"_{name}")
                for name in measures
            ],
            *[
                F.sum(name).over(full_group_window).alias(f"{name}_in_all")
                for name in measures
            ],
        )
    )
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(order_col)
    return chunked.join(chunk_offsets, chunk_keys).select(
        *df.columns,
        *[
            (col(f"_{n}") + F.sum(n).over(chunk_window)).alias(f"{n}_so_far")
            for n in measures
        ],
        *[f"{name}_in_all" for name in measures],
    )


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    weight: ColumnOrName | int = 1,
    previous: str | None = None,
) -> DataFrame:
    """Number rows from 1 by ascending ``order_cols``, per group or globally if ``keys`` is empty.

    Each row increments the number by ``weight``. If set, ``previous`` names an extra struct
    column holding the preceding row's ``order_cols`` values.

    Chunks are sampled range partitions, so they are evenly sized regardless of key skew. They are
    checkpointed because resampling would produce different boundaries.
    """
    chunked = checkpoint(
        rows.withColumn(_CHUNK_COLUMN, spark_partition_id())
        .repartitionByRange(*keys, *order_cols, _CHUNK_COLUMN)
        .withColumn(_CHUNK_COLUMN, spark_partition_id())
    ).withColumn("_group", struct(lit(0), *keys))
    increment = as_column(weight)
    sort_key = struct(*order_cols)

    # Only a chunk's first group can start in an earlier chunk, so each has at most one offset row.
    group_window = Window.partitionBy("_group").orderBy(_CHUNK_COLUMN)
    chunk_offsets = (
        chunked.groupBy(_CHUNK_COLUMN, "_group")
        .agg(F.sum(increment).alias("_size"), F.max(sort_key).alias("_last"))
        .select(
            _CHUNK_COLUMN,
            "_group",
            (F.sum("_size").over(group_window) - col("_size")).alias("_offset"),
            lag("_last").over(group_window).alias("_before"),
        )
        .filter(col("_before").isNotNull())
    )

    chunk_window = Window.partitionBy(_CHUNK_COLUMN, "_group").orderBy(*order_cols)
    running_total = F.sum(increment).over(
        chunk_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    new_cols = [(coalesce("_offset", lit(0)) + running_total).alias(output_col)]
    if previous:
        new_cols.append(
            coalesce(lag(sort_key).over(chunk_window), "_before").alias(previous)
        )
    joined = chunked.join(broadcast(chunk_offsets), [_CHUNK_COLUMN, "_group"], "left")
    return joined.select(*rows.columns, *new_cols)
