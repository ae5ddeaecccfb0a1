"""Hash-bucketed tables for point lookups, in place of a database index.

The lookup key's hash selects one bucket directory per load. Files are sorted by that hash, so row
group statistics and the page index prune the scan to the few pages that can contain the key.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from rollbook.operators.joins import skew_join
from rollbook.sources import files
from rollbook.sources.tables import (
    FIRST_LOAD,
    LOAD,
    load_folder_path,
    read_folders,
    read_loads,
)

BUCKET_BYTES = 256 * 2**20
MIN_BUCKETS = 16
MAX_BUCKETS = 2**18

_HASH_COLUMN = "lookup_hash"
_BUCKET_COUNT_COLUMN = "lookup_buckets"
_BUCKET_COLUMN = "lookup_bucket"


def choose_bucket_count(table_bytes: int) -> int:
    """Return the bucket count for a table of the given size."""
    return min(max(table_bytes // BUCKET_BYTES, MIN_BUCKETS), MAX_BUCKETS)


@dataclass(frozen=True)
class LookupLayout:
    """Bucketed layout for lookups on one column. ``fold`` normalizes keys before comparison."""

    schema: StructType
    column: str
    fold: Callable[[Column], Column] | None = None

    def _folded(self, value: Column) -> Column:
        return self.fold(value) if self.fold else value

    @staticmethod
    def load_folder(path: str, buckets: int, load: str) -> str:
        """Return a load's path. It encodes the bucket count so readers cannot use a wrong one."""
        return load_folder_path(
            files.join(path, f"{_BUCKET_COUNT_COLUMN}={buckets}"), load
        )

    @staticmethod
    def bucket_count(spark: SparkSession, path: str) -> int:
        """Return the bucket count of the table at ``path``."""
        if not (counts := files.partition_values(spark, path, _BUCKET_COUNT_COLUMN)):
            raise FileNotFoundError(f"there is no lookup table at {path}")
        return int(counts[0])

    def create(self, rows: DataFrame, path: str, buckets: int = MIN_BUCKETS) -> None:
        """Write ``rows`` as a lookup table unless ``path`` already exists."""
        if not files.exists(rows.sparkSession, path):
            with files.staged(rows.sparkSession, path) as staging:
                self.write_load(
                    rows, self.load_folder(staging, buckets, FIRST_LOAD), buckets
                )

    def write_load(self, rows: DataFrame, load_dir: str, buckets: int) -> None:
        """Write one load to its ``load_folder`` path, partitioned by bucket.

        The rebalance hint splits buckets skewed by a hot key across several tasks.
        """
        bucketed_df = (
            rows.to(self.schema)
            .withColumn(_HASH_COLUMN, xxhash64(self._folded(col(self.column))))
            .withColumn(_BUCKET_COLUMN, pmod(_HASH_COLUMN, lit(buckets)))
            .hint("rebalance", _BUCKET_COLUMN)
            .sortWithinPartitions(_BUCKET_COLUMN, _HASH_COLUMN)
        )
        bucketed_df.write.parquet(load_dir, partitionBy=_BUCKET_COLUMN)

    def find(self, spark: SparkSession, path: str, value: object) -> DataFrame:
        """Return the rows whose lookup key matches ``value``; null matches nothing.

        Only the matching bucket is listed and read, so the cost does not grow with the table.
        """
        buckets = self.bucket_count(spark, path)
        lookup_key = self._folded(lit(value).cast(self.schema[self.column].dataType))
        (key_hash,) = (
            spark.range(1, numPartitions=1).select(xxhash64(lookup_key)).first()
        )
        loads = files.partition_values(
            spark, files.join(path, f"{_BUCKET_COUNT_COLUMN}={buckets}"), LOAD
        )
        bucket_dirs = (
            files.join(
                self.load_folder(path, buckets, load),
                f"{_BUCKET_COLUMN}={key_hash % buckets}",
            )
            for load in loads
        )
        stored_schema = StructType(
            [*self.schema, StructField(_HASH_COLUMN, LongType())]
        )
        return (
            read_folders(
                spark,
                [
                    bucket_dir
                    for bucket_dir in bucket_dirs
                    if files.exists(spark, bucket_dir)
                ],
                stored_schema,
            )
            .filter(
                (col(_HASH_COLUMN) == key_hash)
                & (self._folded(col(self.column)) == lookup_key)
            )
            .drop(_HASH_COLUMN)
        )

    def find_all(self, path: str, keys_df: DataFrame) -> DataFrame:
        """Return the rows matching any value in the lookup column of ``keys_df``.

        Each row includes its normalized key as ``lookup_value``, and its ``load``.
        """
        spark = keys_df.sparkSession
        table_dir = files.join(
            path, f"{_BUCKET_COUNT_COLUMN}={self.bucket_count(spark, path)}"
        )
        lookup_key = self._folded(col(self.column)).alias("lookup_value")
        stored_df = read_loads(spark, table_dir, self.schema).select(
            lookup_key, *self.schema.names, LOAD
        )
        return skew_join(
            stored_df,
            keys_df.select(lookup_key).distinct(),
            ["lookup_value"],
            "left_semi",
        )
