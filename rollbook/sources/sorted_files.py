"""Tables that are globally sorted when their files are read in filename order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from rollbook.sources.tables import publish

FILE_BYTES = 256 * 2**20
# Spark pads part-file numbers to five digits; beyond that, lexical and numeric order differ.
MAX_FILES = 100_000


def publish_sorted(
    rows: DataFrame, sort_columns: Sequence[str], path: str, table_bytes: int
) -> DataFrame:
    """Write ``rows`` in ascending ``sort_columns`` order and read them back with a ``row_num``.

    The input partition ID breaks ties during range partitioning, so a hot key is spread across
    several files instead of overloading one task.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    file_count = min(max(table_bytes // FILE_BYTES, parallelism), MAX_FILES)
    sorted_df = (
        rows.withColumn("_split", spark_partition_id())
        .repartitionByRange(file_count, *sort_columns, "_split")
        .drop("_split")
        .sortWithinPartitions(*sort_columns)
    )
    return _with_row_numbers(
        publish(sorted_df, path, options={"maxRecordsPerFile": "0"})
    )


def _with_row_numbers(stored_df: DataFrame) -> DataFrame:
    """Add a global ``row_num`` from per-file row indexes, shuffling only per-file row counts."""
    indexed_df = stored_df.select(
        "*",
        col("_metadata.file_name").alias("_file"),
        col("_metadata.row_index").alias("_index"),
    )
    # One row per file, so MAX_FILES bounds both the window and the broadcast.
    offsets = (
        indexed_df.groupBy("_file")
        .count()
        .select(
            "_file",
            (F.sum("count").over(Window.orderBy("_file")) - col("count")).alias(
                "_offset"
            ),
        )
    )
    return indexed_df.join(broadcast(offsets), "_file").select(
        (col("_offset") + col("_index") + 1).alias("row_num"), *stored_df.columns
    )
