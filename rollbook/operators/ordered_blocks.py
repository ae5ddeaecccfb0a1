"""Partitioning of order-dependent events for parallel processing.

An event's outcome depends only on earlier events that access one of its keys. Dependent events
are grouped, kept in order and split into blocks of bounded size. All blocks are processed in
parallel. An event that shares a key with an unresolved event in an earlier block is deferred to
a later pass, so a dependency chain costs one pass per block that it spans rather than one per
dependency.

The input is a table of key accesses: an integer ``event``, which sets the order, and key columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from rollbook.functions.numbers import truncated_divide
from rollbook.operators.components import connected_components, links_to_lowest
from rollbook.operators.joins import skew_join
from rollbook.operators.windows import number_rows
from rollbook.sources.workspace import materialize


def assign_single_block(accesses: DataFrame) -> DataFrame:
    """Put accesses known to fit one task in one block, in ``flag_block_dependencies`` format."""
    return accesses.withColumns({"block": lit(1), "waits": lit(False)})


def assign_blocks(
    accesses: DataFrame, keys: Sequence[str], task_rows: int
) -> DataFrame:
    """Add a ``block`` ID that is non-decreasing in ``event`` order within each key.

    A block contains complete events and fewer than ``2 * task_rows`` accesses, except that an event
    with more than ``task_rows`` accesses gets its own block; see ``is_oversized``.
    """
    edges = links_to_lowest(accesses, "event", keys)
    components = connected_components(edges, task_rows).withColumnRenamed(
        "node", "event"
    )
    events = (
        accesses.groupBy("event")
        .agg(count("*").alias("size"))
        .join(components, "event", "left")
        .withColumn("component", coalesce("component", "event"))
    )
    numbered = number_rows(events, [], ["component", "event"], "reached", weight="size")
    fits_in_task = (col("size") <= task_rows).cast("int")
    blocks = numbered.select(
        "event",
        (2 * truncated_divide("reached", task_rows) + fits_in_task).alias("block"),
    )
    return materialize(skew_join(accesses, blocks, ["event"]))


def is_oversized() -> Column:
    """Return whether the row's block is a single event too large for one task."""
    return col("block") % 2 == 0


def flag_block_dependencies(accesses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``waits``, true where an earlier block accesses the same key."""
    first_blocks = accesses.groupBy(*keys).agg(F.min("block").alias("first_block"))
    return skew_join(accesses, first_blocks, keys).select(
        *accesses.columns, (col("block") > col("first_block")).alias("waits")
    )
