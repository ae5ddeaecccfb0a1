"""Readers for input tables, each stored as a Parquet file or directory in the data directory.

Tables are named ``<table>.parquet`` or just ``<table>``, so one job's output directory can be the
next job's data directory.
"""

import re

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources import files
from rollbook.sources.schemas import TABLES

MICRO_BATCH_BYTES = 8 * 2**30
# By default, the file source ignores files over a week older than the latest file it has seen.
MAX_FILE_AGE = "36500d"


def _resolve_table_filename(spark: SparkSession, data_dir: str, table: str) -> str:
    for name in (f"{table}.parquet", table):
        if files.exists(spark, files.join(data_dir, name)):
            return name
    raise FileNotFoundError(f"there is no table {table!r} in {data_dir}")


def table_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return the path of an input table's file or directory."""
    return files.join(data_dir, _resolve_table_filename(spark, data_dir, table))


def table_bytes(spark: SparkSession, data_dir: str, table: str) -> int:
    """Return an input table's size on disk, used to choose the number of output files."""
    return files.size(spark, table_path(spark, data_dir, table))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = table_path(spark, data_dir, table)
    return _select_declared_columns(
        spark.read.schema(TABLES[table]).parquet(path), table
    )


def _select_declared_columns(rows: DataFrame, table: str) -> DataFrame:
    """Drop extra columns added by partition discovery."""
    return (
        rows
        if rows.columns == TABLES[table].names
        else rows.select(*TABLES[table].names)
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_stream(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Read an input table as a file stream, about ``batch_bytes`` per micro-batch.

    The file source rejects a plain path to a single file, so the table name is wrapped in a
    single-alternative glob, which matches either a file or a directory.
    """
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    return (
        spark.readStream.schema(TABLES[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("recursiveFileLookup", True)
        .parquet(
            files.join(
                escaped_dir, "{" + _resolve_table_filename(spark, data_dir, table) + "}"
            )
        )
    )
