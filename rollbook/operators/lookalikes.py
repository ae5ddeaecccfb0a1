"""Blocking prefilters that drop rows with no fuzzy match candidate before pair generation.

Pair generation shuffles each row many times, once per match key. These filters shuffle it once,
by its blocking key. They allow false positives but no false negatives, so the downstream matching
step still determines the final result.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, struct, substring, xxhash64

from rollbook.operators.crowding import route_by_skew
from rollbook.operators.similarity import explode_text_halves
from rollbook.operators.tasks import runs_in_tasks

# A block with more rows than this is never sent to a single task.
BLOCK_ROWS = 200_000
# Strings one edit apart have prefixes that are equal after at most one deletion in each. Comparing
# prefixes of this length therefore bounds task memory without missing any match.
PREFIX_LENGTH = 32


def sharing_a_block(
    rows: DataFrame, block: Column, any_of: Sequence[str] = ()
) -> DataFrame:
    """Return rows that match another row on ``block`` and, if given, any column in ``any_of``.

    Nulls never match. Blocks with more than BLOCK_ROWS rows pass through unfiltered.
    """

    def is_duplicated(*columns: str) -> Column:
        return count(columns[-1]).over(Window.partitionBy(*columns)) > 1

    def filter_candidates(small_blocks: DataFrame) -> DataFrame:
        conditions = [is_duplicated("_block", name) for name in any_of] or [
            is_duplicated("_block")
        ]
        return (
            small_blocks.withColumn("_kept", reduce(or_, conditions))
            .filter("_kept")
            .drop("_kept")
        )

    blocked = rows.filter(block.isNotNull()).withColumn("_block", xxhash64(block))
    return route_by_skew(
        [blocked], "_block", filter_candidates, _identity, BLOCK_ROWS
    ).select(*rows.columns)


def spelled_alike(rows: DataFrame, block: Column, text_col: str) -> DataFrame:
    """Return rows whose text may be within edit distance 1 of another row in the same block.

    Blocks with more than BLOCK_ROWS rows are split into sub-blocks by text halves, so their rows
    may be returned more than once. Sub-blocks that are still too large pass through unfiltered.
    """

    def filter_candidates(small_blocks: DataFrame) -> DataFrame:
        sorted_rows = small_blocks.repartition("_block").sortWithinPartitions("_block")
        with_prefix = sorted_rows.withColumn(
            "_start", substring(text_col, 1, PREFIX_LENGTH)
        )
        return with_prefix.mapInArrow(_filter_candidate_batches, small_blocks.schema)

    def split_and_filter(large_blocks: DataFrame) -> DataFrame:
        entries = large_blocks.select(struct(*rows.columns), "_block", text_col).toDF(
            "row", "block", "text"
        )
        sub_blocks = explode_text_halves(entries).select(
            "row.*", col("half").alias("_block")
        )
        return route_by_skew(
            [sub_blocks], "_block", filter_candidates, _identity, BLOCK_ROWS
        )

    blocked = rows.filter(block.isNotNull() & (col(text_col) != ""))
    blocked = blocked.withColumn("_block", xxhash64(block))
    return route_by_skew(
        [blocked], "_block", filter_candidates, split_and_filter, BLOCK_ROWS
    ).select(*rows.columns)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@runs_in_tasks
def _filter_candidate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for table in _rebatch_by_block(batches):
        is_candidate = _has_shared_deletion_variant(
            table["_block"].to_numpy(), table["_start"].to_numpy()
        )
        yield from table.drop_columns("_start").filter(is_candidate).to_batches()


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by block into tables, so that no block spans two tables."""
    buffer = []
    for batch in filter(len, batches):
        blocks = batch["_block"].to_numpy()
        if buffer and buffer[-1]["_block"][-1].as_py() != blocks[-1]:
            split_index = np.searchsorted(blocks, blocks[-1])
            yield pa.Table.from_batches([*buffer, batch.slice(0, split_index)])
            buffer, batch = [], batch.slice(split_index)
        buffer.append(batch)
    if buffer:
        yield pa.Table.from_batches(buffer)


def _has_shared_deletion_variant(blocks: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Flag texts that share a hash with another in their block after at most one deletion each."""
    code_points = (
        texts.astype(f"U{PREFIX_LENGTH + 1}").view(np.uint32).reshape(len(texts), -1).T
    )
    weights = np.random.default_rng(0).integers(
        2**64, size=len(code_points), dtype=np.uint64
    )
    # Each hash is a weighted sum of the code points. Its low bits are replaced by the row index.
    index_mask = np.uint64((1 << len(texts).bit_length()) - 1)
    row_indices = np.arange(len(texts), dtype=np.uint64)
    hashes = blocks.view(np.uint64) + weights @ code_points
    variants = [hashes & ~index_mask | row_indices]
    # Update hashes incrementally: deleting one position earlier changes only that position.
    for position in reversed(range(PREFIX_LENGTH)):
        delta = code_points[position + 1].astype(np.uint64) - code_points[position]
        hashes += delta * weights[position]
        variants.append((hashes & ~index_mask | row_indices)[delta != 0])
    variants = np.concatenate(variants)
    variants.sort()
    match_indices = np.flatnonzero((variants[:-1] ^ variants[1:]) <= index_mask)
    has_match = np.zeros(len(texts), dtype=bool)
    has_match[
        variants[np.concatenate([match_indices, match_indices + 1])] & index_mask
    ] = True
    return has_match
