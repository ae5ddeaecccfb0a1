"""Output and checkpoint locations, always on shared storage so results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rollbook.session import apply_defaults, is_local_mode
from rollbook.sources import files

LOW_DISK_CONFIG = {
    # Without this, shuffle files remain on disk until driver garbage collection triggers cleanup.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every machine can reach.

    Where it is unset, a single-machine session gets a temporary folder and a cluster an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return sc.getCheckpointDir()


def _new_folder(spark: SparkSession, prefix: str) -> str:
    return files.join(shared_folder(spark), "rollbook", f"{prefix}-{uuid.uuid4().hex}")


def output_folder(spark: SparkSession, data_dir: str, output_dir: str | None) -> str:
    """Return ``output_dir``, or a unique path on shared storage if it is not given.

    It must differ from ``data_dir``, or input tables would be mistaken for completed output.
    """
    if not output_dir:
        return _new_folder(spark, "output")
    if files.qualify_path(spark, output_dir) == files.qualify_path(spark, data_dir):
        raise ValueError(
            f"the output folder must differ from the data folder: {output_dir}"
        )
    return output_dir


@contextmanager
def sparing_disk(spark: SparkSession) -> Iterator[None]:
    """Reduce disk usage with zstd compression and shuffle file cleanup after each action.

    Applies to the whole session while the context is active. User settings take precedence.
    """
    applied_keys = apply_defaults(spark, LOW_DISK_CONFIG)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, preserving partitioning."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    Iterative jobs use this instead of ``checkpoint``: a written table has accurate size
    statistics, whereas a checkpoint inherits estimates that compound with each iteration's joins.
    """
    spark = rows.sparkSession
    path = _new_folder(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
