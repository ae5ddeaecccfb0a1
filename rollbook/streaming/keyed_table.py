"""A Parquet table hash-bucketed by key and upserted one micro-batch at a time."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from rollbook.operators.constraints import conform_to_schema
from rollbook.sources import files
from rollbook.sources.revisions import RevisedFolder
from rollbook.sources.tables import cached, empty_dataframe, read_folders

_BUCKET = "bucket"
_CREATION = "creation"


@dataclass(frozen=True)
class KeyedTable:
    """A table stored as one Parquet file per bucket.

    The files contain only current rows, so any Parquet reader can query them directly.
    A micro-batch reads and rewrites only the buckets that its keys hash to.
    """

    folder: RevisedFolder
    schema: StructType
    keys: Sequence[str]
    buckets: int

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: int,
    ) -> "KeyedTable":
        """Open the table at ``path``, creating it with the given bucket count if it is missing."""
        folder = RevisedFolder.open(spark, path)
        if folder.note(_CREATION) is None:
            with folder.revise(
                _CREATION, {"keys": list(keys), "buckets": buckets}
            ) as revision:
                staging_path = files.join(revision.staging, "written")
                empty_dataframe(spark, schema).write.parquet(staging_path)
                files.rename(
                    spark,
                    _get_single_file(spark, staging_path),
                    revision.add("schema.parquet"),
                )
        metadata = folder.note(_CREATION)
        if metadata["keys"] != list(keys):
            raise ValueError(f"the table at {path} has the key {metadata['keys']}")
        return cls(folder, schema, keys, metadata["buckets"])

    def read(self) -> DataFrame:
        """Read the full table."""
        return read_folders(self.folder.spark, [self.folder.path], self.schema)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the micro-batch has been committed."""
        return self.folder.note(str(batch_id)) is not None

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose keys are in ``keys_df``, scanning only the relevant buckets.

        ``keys_df`` is evaluated twice.
        """
        return self._matching(self._read(self._files_for(keys_df)), keys_df, "semi")

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows``, replacing all rows with matching keys. Skip committed batches."""
        if self.has_batch(batch_id):
            return
        spark = self.folder.spark
        rows = conform_to_schema(rows, self.schema)
        with cached(rows), self.folder.revise(str(batch_id)) as revision:
            staging_path = files.join(revision.staging, "written")
            (
                self._matching(self._read(self._files_for(rows)), rows, "anti")
                .union(rows)
                .withColumn(_BUCKET, self._bucket())
                .repartitionById(self.buckets, _BUCKET)
                .write.option("maxRecordsPerFile", 0)
                .parquet(staging_path, partitionBy=_BUCKET)
            )
            for bucket in files.partition_values(spark, staging_path, _BUCKET):
                staged_file = _get_single_file(
                    spark, files.join(staging_path, f"{_BUCKET}={bucket}")
                )
                files.rename(
                    spark, staged_file, revision.replace(_file_name(int(bucket)))
                )

    def _bucket(self) -> Column:
        typed_keys = [col(key).cast(self.schema[key].dataType) for key in self.keys]
        return pmod(xxhash64(*typed_keys), lit(self.buckets)).cast("int")

    def _files_for(self, rows: DataFrame) -> list[str]:
        """List the existing bucket files that may contain the keys in ``rows``."""
        existing_files = files.names(self.folder.spark, self.folder.path)
        if not any(name.startswith(_BUCKET) for name in existing_files):
            return []
        bucket_ids = rows.select(self._bucket()).distinct().collect()
        return sorted(
            {_file_name(bucket) for (bucket,) in bucket_ids}.intersection(
                existing_files
            )
        )

    def _read(self, file_names: Sequence[str]) -> DataFrame:
        paths = [files.join(self.folder.path, name) for name in file_names]
        return read_folders(self.folder.spark, paths, self.schema)

    def _matching(
        self, stored_df: DataFrame, keys_df: DataFrame, how: str
    ) -> DataFrame:
        join_keys_df = keys_df.select(struct(*self.keys).alias("_key"))
        return stored_df.join(join_keys_df, struct(*self.keys) == col("_key"), how)


def _file_name(bucket: int) -> str:
    return f"{_BUCKET}-{bucket:05d}.parquet"


def _get_single_file(spark: SparkSession, folder: str) -> str:
    (name,) = (name for name in files.names(spark, folder) if name.endswith(".parquet"))
    return files.join(folder, name)
