"""Shared streaming utilities: deduplication, triggers and the keyed upsert sink."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rollbook.operators.tasks import runs_in_tasks
from rollbook.session import (
    SHUFFLE_PARTITIONS,
    ROCKSDB_STATE_CONFIG,
    apply_defaults,
    is_local_mode,
)
from rollbook.sources import files
from rollbook.sources.origins import reserve_output
from rollbook.sources.tables import cached, empty_dataframe
from rollbook.streaming.keyed_table import KeyedTable

POLL_SECONDS = 1


@runs_in_tasks
def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distinct = (
            pa.table(batch)
            .group_by(batch.schema.names, use_threads=False)
            .aggregate([])
        )
        yield from distinct.to_batches()


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Streaming deduplication has no map-side step, so all duplicates of a hot row would be shuffled
    to one task. Deduplicating each Arrow batch before the shuffle prevents that skew.
    """
    return stream_df.mapInArrow(_deduplicate_batches, stream_df.schema).dropDuplicates(
        list(keys)
    )


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults, which streaming queries copy at startup.

    Clusters keep state on disk in RocksDB. Local mode uses one state store per core, since Spark's
    default of 200 would spend most of each micro-batch committing empty stores.
    """
    local_config = {SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism)}
    applied_keys = apply_defaults(
        spark, local_config if is_local_mode(spark) else ROCKSDB_STATE_CONFIG
    )
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def stream_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    static_tables: Sequence[str],
    *output_tables: str
) -> str:
    """Reserve and return a stream's output folder, tied to ``data_dir`` and its static tables."""
    source = files.qualify_path(spark, data_dir)
    return reserve_output(
        spark,
        data_dir,
        output_dir,
        "a stream",
        static_tables,
        output_tables,
        source=source,
    )


def run_queries(
    spark: SparkSession,
    output_dir: str,
    writers: Mapping[str, DataStreamWriter],
    trigger_interval: str | None,
) -> None:
    """Run named streaming queries, each of which may read the output of earlier ones.

    Without ``trigger_interval``, the queries process all available data sequentially. With it,
    they run concurrently until stopped or until one fails.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    queries = []
    try:
        for name, writer in writers.items():
            checkpoint_dir = files.join(output_dir, "_checkpoints", name)
            with _state_store_defaults(spark):
                queries.append(
                    writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
                )
            if not trigger_interval:
                queries[-1].awaitTermination()
        while queries:
            queries = [
                query for query in queries if not query.awaitTermination(POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def open_keyed_table(
    spark: SparkSession, path: str, schema: StructType, *keys: str
) -> KeyedTable:
    """Open the table at ``path``, creating it with one bucket per state store if it is missing."""
    with _state_store_defaults(spark):
        num_buckets = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return KeyedTable.open(spark, path, schema, keys, num_buckets)


def snapshot_static_table(
    rows: DataFrame, output_dir: str, name: str, *keys: str
) -> KeyedTable:
    """Return a lookup snapshot of ``rows``, taken when the stream ``name`` first started."""
    path = files.join(output_dir, "_fixed", name)
    table = open_keyed_table(rows.sparkSession, path, rows.schema, *keys)
    table.upsert(rows, batch_id=0)
    return table


def maintain_aggregate_table(
    aggregate_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    name: str,
    trigger_interval: str | None,
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Keep the table ``name`` in sync with a streaming aggregate and return its contents.

    ``finish`` transforms the aggregates updated by a micro-batch into the rows to upsert.
    """
    spark = aggregate_df.sparkSession
    schema = finish(empty_dataframe(spark, aggregate_df.schema)).schema
    table = open_keyed_table(spark, files.join(output_dir, name), schema, *keys)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only when a micro-batch is fully consumed, so force evaluation
        # even on a replay where the upsert is skipped.
        with cached(updates_df):
            updates_df.count()
            table.upsert(finish(updates_df), batch_id)

    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    run_queries(spark, output_dir, {name: writer}, trigger_interval)
    return table.read()
