"""Operators that explode ranges and counts into rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
)

from rollbook.functions import ColumnOrName, as_column
from rollbook.session import SHUFFLE_PARTITIONS

CHUNK_ROWS = 1_000


def explode_range(
    rows: DataFrame, start: ColumnOrName | int, end: ColumnOrName | int, output_col: str
) -> DataFrame:
    """Repeat each row for every integer in ``[start, end]``; an empty range drops the row.

    Intended for short calendar ranges, such as years or months.
    """
    start, end = as_column(start), as_column(end)
    return rows.filter(start <= end).withColumn(
        output_col, explode(sequence(start, end))
    )


def explode_large_range(
    rows: DataFrame, start_value: int, end_col: str, output_col: str
) -> DataFrame:
    """Explode ranges of any length, with the same semantics as ``explode_range``.

    Short ranges are exploded without a shuffle. Long ranges are first split into chunks and
    repartitioned; if there are none, adaptive execution skips that stage. Chunk size grows with the
    square root of the range length, keeping both the size and number of chunks small. The partition
    count is explicit because adaptive execution would coalesce the small chunk rows into one task.
    """
    spark = rows.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, int(spark.conf.get(SHUFFLE_PARTITIONS))
    )
    start = lit(start_value).cast("bigint")
    end = col(end_col).cast("bigint")
    is_long = end - start >= CHUNK_ROWS
    chunk_size = greatest(ceil(sqrt(end - start)), lit(CHUNK_ROWS))
    chunks = (
        rows.filter(is_long)
        .withColumn("_chunk", explode(sequence(start, end, chunk_size)))
        .repartition(num_partitions, *rows.columns, "_chunk")
    )
    exploded = explode_range(
        chunks, "_chunk", least(col("_chunk") + chunk_size - 1, end), output_col
    )
    return explode_range(rows.filter(~is_long), start, end, output_col).union(
        exploded.drop("_chunk")
    )


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column."""
    return explode_large_range(rows, 1, count_col, "_copy").drop("_copy", count_col)
