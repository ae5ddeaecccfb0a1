"""Output tables, written atomically as plain Parquet directories.

An interrupted job is safe to rerun: it skips existing tables and writes the rest.
``origins.reserve_output`` is responsible for checking the provenance of existing tables.
Incremental tables have one partition per load, named ``load=<name>``.
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from rollbook.sources import files

CONCURRENT_JOBS = 6

LOAD = "load"
FIRST_LOAD = "initial"

_NO_REASON = "none"

Result = TypeVar("Result")


def create(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``rows`` to ``path`` unless the table already exists."""
    spark = rows.sparkSession
    if not files.exists(spark, path):
        with files.staged(spark, path) as staging:
            rows.write.options(**(options or {})).parquet(
                staging, partitionBy=list(partition_by)
            )


def publish(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """``create`` a table and read it back."""
    create(rows, path, partition_by, options)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_split(
    rows: DataFrame,
    reason: str,
    path: str,
    refused_path: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Publish valid rows (null ``reason``) to ``path`` and rejected rows to ``refused_path``.

    A single write partitioned by ``reason`` produces both tables, so ``rows`` is neither
    recomputed nor cached. Returns the table at ``path``.
    """
    spark = rows.sparkSession
    schema = rows.drop(reason).schema
    if not files.exists(spark, path):
        with files.staged(spark, path) as valid_staging, files.staged(
            spark, refused_path
        ) as split_staging:
            rows.fillna({reason: _NO_REASON}).write.partitionBy(
                reason, *partition_by
            ).parquet(split_staging)
            reasons = set(files.partition_values(spark, split_staging, reason))
            # An empty table still needs a Parquet file to store its schema.
            if _NO_REASON in reasons:
                files.rename(
                    spark,
                    files.join(split_staging, f"{reason}={_NO_REASON}"),
                    valid_staging,
                )
            else:
                empty_dataframe(spark, schema).write.parquet(valid_staging)
            if reasons <= {_NO_REASON}:
                empty_dataframe(spark, rows.schema).write.parquet(
                    split_staging, mode="append"
                )
    return spark.read.schema(schema).parquet(path)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def publish_all(
    output_dir: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Publish each table under its name in ``output_dir``, and read them all back."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(publish, df, files.join(output_dir, name))
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes), strict=True))


def check_load_name(load: str) -> None:
    """Raise ValueError unless ``load`` is safe to use in a directory name."""
    if not re.fullmatch(r"[\w.-]+", load):
        raise ValueError(
            f"a load name consists of letters, digits, '_', '.' and '-': {load!r}"
        )


def load_folder_path(table_dir: str, load: str) -> str:
    """Return the partition path for one load of an incremental table."""
    return files.join(table_dir, f"{LOAD}={load}")


def read_loads(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """Read an incremental table, including ``load`` and any other partition columns."""
    return read_folders(
        spark, [table_dir], StructType([*schema, StructField(LOAD, StringType())])
    )


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read published directories into one DataFrame, which is empty if ``paths`` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_dataframe(spark, schema)
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *[lit(None).cast(f.dataType).alias(f.name) for f in schema]
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across several writes, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
