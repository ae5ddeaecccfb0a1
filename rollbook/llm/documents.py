"""Helpers for document keys, vectorised text processing with Arrow, and document filtering."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    make_valid_utf8,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from rollbook.llm import ragged
from rollbook.operators.joins import get_unmatched_rows
from rollbook.sources.inputs import table_path

# Bytes of text per vectorised call, sized so that temporary arrays fit in the CPU cache.
SLICE_BYTES = 2**19

# Maximum size of the doc_id Bloom filter, in 64-bit words (16 MiB).
MAX_FILTER_WORDS = 2**21
_IDS_PER_FILTER_WORD = 4
_MAX_OVERLOAD = 8
_FILTER_TASKS = 4

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[np.ndarray | pa.Array | list]


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``labels`` or ``benchmark`` with all of its columns."""
    return spark.read.parquet(table_path(spark, data_dir, table))


def sanitise_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias(column)


def document_key() -> Column:
    """Build ``doc_key``, a non-null composite key of id and text hash that sorts null ids last."""
    text_hash = xxhash64(coalesce(col("text").cast("string"), lit("")))
    key = struct(col("doc_id").isNull(), "doc_id", text_hash)
    # Match the type read back from Parquet; otherwise a join would add a cast and another shuffle.
    return key.cast("struct<unnamed: boolean, doc_id: long, text_hash: long>").alias(
        "doc_key"
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_key`` and ``text``."""
    return docs.select(document_key(), "text")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def release_memory() -> None:
    """Release unused memory from the Arrow memory pools to the operating system."""
    for pool in (pa.system_memory_pool(), pa.default_memory_pool()):
        # release_unused() acts on the current default pool, whichever pool it is called on.
        pa.set_memory_pool(pool)
        pool.release_unused()


def map_in_arrow(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow``, releasing each task's working memory when the task ends.

    Spark reuses Python workers, so that memory would otherwise stay allocated in later stages.
    During the task, Arrow shares the system allocator with numpy, because its default allocator
    never releases all of its memory.
    """

    def run_with_cleanup(batches: Batches) -> Batches:
        original_pool = pa.default_memory_pool()
        pa.set_memory_pool(pa.system_memory_pool())
        try:
            yield from func(batches)
        finally:
            pa.set_memory_pool(original_pool)
            release_memory()

    return rows.mapInArrow(run_with_cleanup, schema)


def map_batches(
    rows: DataFrame,
    input_cols: Sequence[str],
    func: Callable[..., Iterator[Columns]],
    output_ddl: str,
) -> DataFrame:
    """Replace ``input_cols`` with the columns declared in ``output_ddl``, row for row.

    ``func`` receives one Arrow array per input column and yields the output columns in row order,
    in any number of chunks. Other columns are passed through unless an output column has the
    same name.
    """
    outputs = StructType.fromDDL(output_ddl)
    names = [name.lower() for name in rows.columns]
    types = to_arrow_schema(outputs).types
    input_indices = [names.index(name) for name in input_cols]
    passthrough = [
        i for i, name in enumerate(names) if name not in {*input_cols, *outputs.names}
    ]
    fields = [*(rows.schema[i] for i in passthrough), *outputs]
    # Use positional column names because mapInArrow does not support every name Spark allows.
    schema = StructType(
        [StructField(f"_{i}", field.dataType) for i, field in enumerate(fields)]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            offset = 0
            for columns in func(*batch.select(input_indices).columns):
                arrays = [pa.array(*args) for args in zip(columns, types, strict=True)]
                passthrough_arrays = (
                    batch.select(passthrough).slice(offset, len(arrays[0])).columns
                )
                offset += len(arrays[0])
                yield pa.record_batch([*passthrough_arrays, *arrays], schema.names)

    renamed_df = rows.toDF(*(f"_{i}" for i in range(len(names))))
    return map_in_arrow(renamed_df, process_batches, schema).toDF(
        *(field.name for field in fields)
    )


def slice_texts(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Split an array of texts into slices of about ``size`` bytes, without splitting any text."""
    return (
        texts[rows] for rows in ragged.row_slices(ragged.flat_bytes(texts)[1], size)
    )


def map_texts(
    rows: DataFrame,
    func: Callable[[pa.Array], Columns],
    output_ddl: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace a text column with the output of ``func``, run on slices of about ``slice_bytes``."""
    return map_batches(
        rows.withColumn(column, sanitise_text(column)),
        [column],
        lambda texts: map(func, slice_texts(texts, slice_bytes)),
        output_ddl,
    )


def build_doc_id_prefilter(ids_df: DataFrame) -> Column:
    """Build a Bloom filter predicate that matches every ``doc_id`` in ``ids_df``.

    Apply it before an exact join to keep other documents, except for a few false positives, out of
    the shuffle. The filter is capped at MAX_FILTER_WORDS. Tens of millions of ids would saturate
    it, in which case the predicate matches every row and results are unaffected. ``ids_df`` is
    scanned twice.
    """
    size = (
        ids_df.agg(approx_count_distinct("doc_id")).first()[0] // _IDS_PER_FILTER_WORD
        + 1
    )
    if size > _MAX_OVERLOAD * MAX_FILTER_WORDS:
        return lit(True)
    size = min(size, MAX_FILTER_WORDS)
    id_hash = xxhash64(col("doc_id").cast("long"))
    one = lit(1).cast("long")
    word_idx = pmod(id_hash, lit(size))
    bit_positions = (
        shiftrightunsigned(id_hash, shift) % 64 for shift in (40, 46, 52, 58)
    )
    bits = (
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = (
        ids_df.select(word_idx.alias("word"), mask.alias("bits"))
        .union(ids_df.sparkSession.range(size).withColumn("bits", lit(0)))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .coalesce(_FILTER_TASKS)
        .agg(sort_array(collect_list(struct("word", "bits")))["bits"])
    )
    return get(bloom_filter.scalar(), word_idx.cast("int")).bitwiseAND(mask) == mask


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``doc_key``, preserving all columns."""
    is_candidate = build_doc_id_prefilter(excluded.select("doc_key.doc_id"))
    retained = get_unmatched_rows(
        _to_keyed_structs(docs.where(is_candidate)), excluded, ["doc_key"]
    )
    return docs.where(~is_candidate).union(retained.select("row.*"))


def drop_duplicate_documents(docs: DataFrame, dedup_results: DataFrame) -> DataFrame:
    """Deduplicate the documents in ``dedup_results``, retaining one row for each marked ``kept``.

    Documents that do not appear in ``dedup_results`` are retained.
    """
    is_candidate = build_doc_id_prefilter(dedup_results.select("doc_key.doc_id"))
    deduplicated = _to_keyed_structs(docs.where(is_candidate)).dropDuplicates(
        ["doc_key"]
    )
    dropped_keys = dedup_results.where(~col("kept")).select("doc_key").distinct()
    retained = deduplicated.join(dropped_keys, "doc_key", "anti")
    return docs.where(~is_candidate).union(retained.select("row.*"))


def _to_keyed_structs(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), struct("*").alias("row"))
