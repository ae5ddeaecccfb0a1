"""Test helpers for building small input datasets and comparing results."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.catalog import Job, read_result_sql
from rollbook.sources import files
from rollbook.sources.schemas import TABLES

# Unrounded floating-point columns, compared with a tolerance; all others must match exactly.
INEXACT_COLUMNS = {"slope", "intercept", "r_squared"}

# Small tables would otherwise be broadcast or coalesced into one task, hiding partitioning bugs.
CLUSTER_LIKE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}

# Lower the thresholds so that AQE treats a few thousand rows as a skewed partition.
LOW_SKEW_THRESHOLD_CONFIG = CLUSTER_LIKE_CONFIG | {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def _arrow_table(spark_schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    schema = to_arrow_schema(spark_schema)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def add_file(
    folder: Path | str, table: str, rows: Iterable[Sequence] | pa.Table
) -> None:
    """Atomically add a Parquet file to an input table so streams never read a partial file."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows if isinstance(rows, pa.Table) else _arrow_table(TABLES[table], rows)
    )
    file_name = f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    pq.write_table(arrow_table, table_dir / f"_{file_name}")
    (table_dir / f"_{file_name}").rename(table_dir / file_name)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given input tables, create all others empty, and return the folder path."""
    for table in TABLES:
        add_file(folder, table, tables.pop(table, []))
    assert not tables, f"unknown tables: {list(tables)}"
    return str(folder)


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"threads": 2})
    for table in TABLES:
        path = Path(data_dir) / f"{table}.parquet"
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{source}')"
        )
    return connection


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not require a Python worker."""
    return spark.createDataFrame(_arrow_table(StructType.fromDDL(schema), rows))


def input_rows(data_dir: str, table: str) -> list[tuple]:
    return collect_rows(pq.read_table(Path(data_dir) / f"{table}.parquet"))


def read_output_rows(
    spark: SparkSession, output_dir: str, table: str, *columns: str
) -> Counter:
    """Read an output table as a plain Parquet directory and return its rows as a multiset."""
    df = spark.read.parquet(f"{output_dir}/{table}")
    return row_multiset(df.select(*columns) if columns else df)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    return pa.table(_connect_duckdb(data_dir).sql(sql).arrow())


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def row_multiset(result: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each row, for order-independent comparison."""
    return Counter(collect_rows(result))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    inexact_cols = [name for name in actual.column_names if name in INEXACT_COLUMNS]
    actual_rows = row_multiset(actual.drop_columns(inexact_cols))
    expected_rows = row_multiset(expected.drop_columns(inexact_cols))
    unexpected = list((actual_rows - expected_rows).items())[:5]
    missing = list((expected_rows - actual_rows).items())[:5]
    assert (
        not unexpected and not missing
    ), f"surplus rows {unexpected}, missing rows {missing}"
    for name in inexact_cols:
        columns = (
            table.sort_by(actual.column_names[0])[name] for table in (actual, expected)
        )
        for actual_value, expected_value in zip(
            *(column.to_pylist() for column in columns), strict=True
        ):
            assert actual_value == expected_value or math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-6
            ), name


def assert_matches_sql(job: Job, result_df: DataFrame, data_dir: str) -> int:
    """Assert that a job's result matches its reference SQL, and return the row count."""
    expected = run_sql(data_dir, read_result_sql(job))
    assert_same_rows(result_df.toArrow(), expected)
    return expected.num_rows


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def crash_after_renames(monkeypatch, max_renames: int) -> None:
    """Patch ``files.rename`` to raise Stopped on every call after the first ``max_renames``."""
    call_counter = count()
    original_rename = files.rename

    def rename_or_crash(*args):
        if next(call_counter) >= max_renames:
            raise Stopped
        original_rename(*args)

    monkeypatch.setattr(files, "rename", rename_or_crash)


def run_with_crashes(monkeypatch, job: Job, *args) -> DataFrame:
    """Retry a job with progressively later simulated crashes until it succeeds, then rerun it once."""
    for max_renames in count(3, 2):
        with monkeypatch.context() as patch:
            crash_after_renames(patch, max_renames)
            try:
                job(*args)
            except Stopped:
                continue
        assert max_renames > 3
        return job(*args)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its physical plan after adaptive query execution."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        df.collect()
        return df._jdf.queryExecution().executedPlan().toString()
