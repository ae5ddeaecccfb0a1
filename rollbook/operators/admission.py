"""Atomic batch admission: accept or reject each batch as a whole, in arrival order."""

from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, when
from pyspark.sql.types import StructType

from rollbook.operators.constraints import REASON, filter_valid, conform_to_schema
from rollbook.operators.duplicates import (
    COPIES_COLUMN,
    count_per_key,
    find_duplicate_keys,
)
from rollbook.operators.joins import flag_matches, get_common_keys, skew_join
from rollbook.operators.ordered_blocks import (
    assign_single_block,
    assign_blocks,
    is_oversized,
    flag_block_dependencies,
)
from rollbook.operators.tasks import TASK_ROWS, runs_in_tasks
from rollbook.sources.workspace import materialize


def assess_batches(
    validated: DataFrame,
    existing: DataFrame,
    batch_col: str,
    key: Sequence[str] = (),
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Return each batch's ``row_count`` and ``verdict``, as if inserted into ``existing`` in order.

    A batch is ``invalid`` if any row has a ``reason``. Given a primary ``key``, it is a
    ``duplicate_key`` if it repeats a key or has one already in ``existing`` or in an earlier
    admitted batch. All other batches are ``admitted``. Valid rows must have non-null key columns.
    """
    incoming = validated.drop(REASON)
    has_invalid_rows = bool_or(col(REASON).isNotNull())
    batches = validated.groupBy(batch_col).agg(
        count("*").alias("row_count"),
        when(has_invalid_rows, "invalid").otherwise("admitted").alias("verdict"),
    )
    if not key:
        return batches

    claim_schema = StructType(
        [incoming.schema[batch_col], *(existing.schema[name] for name in key)]
    )
    valid_keys = conform_to_schema(
        filter_valid(with_batch_reason(incoming, batch_col, batches)), claim_schema
    )
    claims = materialize(count_per_key(valid_keys, claim_schema.names))
    conflicting_batches = materialize(
        flag_matches(claims, get_common_keys(existing, claims, key), key, "_taken")
        .filter(col("_taken") | (col(COPIES_COLUMN) > 1))
        .select(batch_col)
        .distinct()
    )
    remaining_claims = skew_join(claims, conflicting_batches, [batch_col], "left_anti")
    duplicate_key_batches = conflicting_batches.union(
        find_conflicting_batches(remaining_claims, batch_col, key, task_rows)
    )
    verdict = when(col("_duplicate"), "duplicate_key").otherwise(col("verdict"))
    return flag_matches(
        batches, duplicate_key_batches, [batch_col], "_duplicate"
    ).select(batch_col, "row_count", verdict.alias("verdict"))


def with_batch_reason(
    incoming: DataFrame, batch_col: str, verdicts: DataFrame
) -> DataFrame:
    """Add a ``reason`` column with the verdict of the row's batch, or null if it was admitted."""
    rejected_batches = verdicts.filter(col("verdict") != "admitted")
    reasons = rejected_batches.select(batch_col, col("verdict").alias(REASON))
    return skew_join(incoming, reasons, [batch_col], "left").select(
        *incoming.columns, REASON
    )


def find_conflicting_batches(
    claims: DataFrame, batch_col: str, keys: Sequence[str], task_rows: int = TASK_ROWS
) -> DataFrame:
    """Return the batches rejected because they share a key with an earlier admitted batch.

    ``claims`` must have one row per batch and key. Batches are processed in ascending order. A
    rejected batch reserves no keys, so a verdict can depend on a chain of earlier verdicts. Only
    keys that appear in multiple batches can conflict, so all others are filtered out first.
    """
    claims = claims.select(col(batch_col).cast("bigint").alias("event"), *keys)
    conflicting_claims = materialize(
        skew_join(claims, find_duplicate_keys(claims, keys), keys, "left_semi")
    )
    if conflicting_claims.count() <= task_rows:
        admitted = _admit_in_blocks(assign_single_block(conflicting_claims))
    else:
        admitted = _admit_in_passes(
            assign_blocks(conflicting_claims, keys, task_rows), keys
        )
    rejected = (
        conflicting_claims.select("event")
        .distinct()
        .join(admitted, "event", "left_anti")
    )
    return rejected.withColumnRenamed("event", batch_col)


def _admit_in_passes(pending: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Admit batches iteratively, dropping those that contain a newly reserved key after each pass."""
    admitted_per_pass = []
    while not pending.isEmpty():
        flagged = flag_block_dependencies(pending, keys)
        oversized_batches = (
            flagged.filter(is_oversized())
            .groupBy("event")
            .agg(bool_or("waits").alias("waits"))
        )
        admitted = materialize(
            _admit_in_blocks(flagged.filter(~is_oversized())).union(
                oversized_batches.filter(~col("waits")).select("event")
            )
        )
        reserved_keys = skew_join(pending, admitted, ["event"], "left_semi")
        resolved_batches = (
            skew_join(pending, reserved_keys, keys, "left_semi")
            .select("event")
            .distinct()
        )
        pending = materialize(
            skew_join(pending, resolved_batches, ["event"], "left_anti")
        )
        admitted_per_pass.append(admitted)
    return reduce(DataFrame.union, admitted_per_pass)


def _admit_in_blocks(claims: DataFrame) -> DataFrame:
    return claims.groupBy("block").applyInArrow(_admit_block, "event long")


@runs_in_tasks
def _admit_block(claims: pa.Table) -> pa.Table:
    """Return the batches in a block that are admitted regardless of earlier blocks' outcomes."""
    claims = claims.sort_by("event")
    key_columns = claims.drop_columns(["event", "block", "waits"]).to_pydict().values()
    rows = zip(
        claims["event"].to_pylist(), claims["waits"].to_pylist(), zip(*key_columns)
    )
    admitted = []
    reserved_keys = set()
    unresolved_keys = set()
    for batch_id, batch_rows in groupby(rows, key=itemgetter(0)):
        _, dependency_flags, batch_keys = zip(*batch_rows)
        if not reserved_keys.isdisjoint(batch_keys):
            continue
        if any(dependency_flags) or not unresolved_keys.isdisjoint(batch_keys):
            unresolved_keys.update(batch_keys)
        else:
            reserved_keys.update(batch_keys)
            admitted.append(batch_id)
    return pa.table({"event": pa.array(admitted, pa.int64())})
