"""File and directory operations for any Hadoop-compatible file system."""

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return posixpath.join(str(folder), *names)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the normalized, fully qualified URI of ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def version(spark: SparkSession, path: str) -> str:
    """Return a fingerprint of ``path`` from its URI, file count, size and modification time."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    status = fs.getFileStatus(hadoop_path)
    return (
        f"{qualify_path(spark, path)} ({summary.getFileCount()} files, {summary.getLength()} bytes, "
        f"changed at {status.getModificationTime()})"
    )


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or [] if it is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the values of any ``column=value`` partitions directly under ``folder``."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in names(spark, folder)
        if name.startswith(prefix)
    ]


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file, or return None if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(content, indent=2).encode())


def rename(spark: SparkSession, folder: str, target: str) -> None:
    """Rename ``folder`` to ``target``, which must not already exist."""
    fs, source = _get_filesystem_and_path(spark, folder)
    _, destination = _get_filesystem_and_path(spark, target)
    fs.mkdirs(destination.getParent())
    if not fs.rename(source, destination):
        raise OSError(f"could not rename {folder} to {target}")


@contextmanager
def staged(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path to write to, then commit it to ``path`` with a single rename.

    If the write fails or another writer commits first, only the staging path is deleted.
    Spark readers ignore staging paths left behind by a killed process.
    """
    fs, target = _get_filesystem_and_path(spark, path)
    staging = join(target.getParent().toString(), f"_staging-{uuid.uuid4().hex}")
    try:
        yield staging
        if not fs.exists(target):
            rename(spark, staging, path)
    finally:
        fs.delete(_get_filesystem_and_path(spark, staging)[1], True)
