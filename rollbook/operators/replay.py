"""Replay of an ordered log of renumber and delete events against a set of unique numbers."""

from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from rollbook.operators.duplicates import find_duplicate_keys
from rollbook.operators.joins import flag_matches, skew_join
from rollbook.operators.ordered_blocks import (
    assign_single_block,
    assign_blocks,
    flag_block_dependencies,
)
from rollbook.operators.tasks import TASK_ROWS, runs_in_tasks
from rollbook.sources.workspace import materialize

# Each number's holder and that holder's change count after replaying events up to ``settled_to``.
# ``holder`` is null for an unassigned number, and ``number`` is null for a deleted holder.
_STATE_COLUMNS = ("number", "holder", "applied", "settled_to")


def replay_changes(
    numbers: DataFrame, change_log: DataFrame, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Return each affected ``original`` number, its ``final`` value and ``applied`` change count.

    ``numbers`` has one column. ``change_log`` has three: the event's unique sequence ID, the number
    whose current holder it targets, and the new number, or null to delete the holder. An event is
    a no-op if, at that point in the log, its number is unassigned or the new number is in use.

    Events that share no number with any other event are resolved using joins alone.
    """
    touches = materialize(
        _build_key_accesses(
            numbers.toDF("number"), change_log.toDF("event", "old", "new")
        )
    )
    dependent = touches.filter("linked").drop("linked")
    if dependent.count() <= task_rows:
        states = _replay_in_blocks(assign_single_block(dependent))
    else:
        states = _replay_in_passes(assign_blocks(dependent, ["number"], task_rows))
    return (
        states.select("holder", "number", "applied")
        .union(_replay_independent(touches.filter(~col("linked"))))
        .filter(col("applied") > 0)
        .groupBy(col("holder").alias("original"))
        .agg(
            max_by("number", "applied").alias("final"),
            F.max("applied").alias("applied"),
        )
    )


def _build_key_accesses(numbers: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return one row per event and referenced number, with that number's initial holder."""
    old_and_new = array(
        struct(col("old").cast("bigint").alias("number"), lit(True).alias("leaves")),
        struct(col("new").cast("bigint").alias("number"), lit(False).alias("leaves")),
    )
    touches = (
        change_log.filter(col("old").isNotNull() & ~col("old").eqNullSafe(col("new")))
        .select(col("event").cast("bigint"), inline(old_and_new))
        .filter(col("number").isNotNull())
    )
    conflicting = skew_join(
        touches, find_duplicate_keys(touches, ["number"]), ["number"], "left_semi"
    )
    touches = flag_matches(
        touches, conflicting.select("event").distinct(), ["event"], "linked"
    )
    initial_state = {
        "holder": when(col("held"), col("number")),
        "applied": lit(0).cast("bigint"),
    }
    return (
        flag_matches(touches, numbers, ["number"], "held")
        .withColumns(initial_state)
        .drop("held")
    )


def _is_applicable() -> Column:
    """Check the event's precondition: an old number must be in use, a new number unassigned."""
    return col("holder").isNotNull() == col("leaves")


def _replay_independent(touches: DataFrame) -> DataFrame:
    return (
        touches.groupBy("event")
        .agg(
            F.max("holder").alias("holder"),
            F.max(when(~col("leaves"), col("number"))).alias("number"),
            bool_and(_is_applicable()).cast("bigint").alias("applied"),
        )
        .drop("event")
    )


def _replay_in_passes(pending: DataFrame) -> DataFrame:
    """Replay events iteratively, propagating each pass's updated state to the deferred events."""
    pass_results = []
    while not pending.isEmpty():
        states = materialize(
            _replay_in_blocks(flag_block_dependencies(pending, ["number"]))
        )
        updates = states.select(
            "number", "settled_to", struct("holder", "applied").alias("state")
        )
        deferred = (
            skew_join(pending, updates, ["number"], "left")
            .filter(col("settled_to").isNull() | (col("event") > col("settled_to")))
            .withColumn("state", coalesce("state", struct("holder", "applied")))
            .select("event", "block", "number", "leaves", "state.*")
        )
        pending = materialize(_drop_blocked_requests(materialize(deferred)))
        pass_results.append(states)
    return reduce(DataFrame.union, pass_results)


def _drop_blocked_requests(touches: DataFrame) -> DataFrame:
    """Drop events whose precondition fails on a number that no earlier event could change.

    This resolves the events for a heavily skewed number in one pass instead of block by block.
    """
    first_applicable = F.min(when(_is_applicable(), col("event")))
    first_events = touches.groupBy("number").agg(first_applicable.alias("first"))
    noop_events = (
        skew_join(touches, first_events, ["number"])
        .filter(col("first").isNull() | (col("event") < col("first")))
        .select("event")
    )
    return touches.join(noop_events, "event", "left_anti")


def _replay_in_blocks(touches: DataFrame) -> DataFrame:
    schema = ", ".join(f"{name} long" for name in _STATE_COLUMNS)
    return touches.groupBy("block").applyInArrow(_replay_block, schema)


@runs_in_tasks
def _replay_block(touches: pa.Table) -> pa.Table:
    """Apply one block's events in order, deferring those that depend on earlier blocks."""
    columns = touches.sort_by(
        [("event", "ascending"), ("leaves", "descending")]
    ).to_pydict()
    state = dict(zip(columns["number"], zip(columns["holder"], columns["applied"])))
    unresolved = {
        number
        for number, is_deferred in zip(columns["number"], columns["waits"])
        if is_deferred
    }
    last_resolved, deleted = {}, []
    for event, pairs in groupby(
        zip(columns["event"], columns["number"]), key=itemgetter(0)
    ):
        referenced_numbers = [number for _, number in pairs]
        if not unresolved.isdisjoint(referenced_numbers):
            unresolved.update(referenced_numbers)
            continue
        last_resolved.update(dict.fromkeys(referenced_numbers, event))
        old, *new = referenced_numbers
        holder, applied_count = state[old]
        if holder is None or (new and state[new[0]][0] is not None):
            continue
        state[old] = (None, 0)
        if new:
            state[new[0]] = (holder, applied_count + 1)
        else:
            deleted.append((None, holder, applied_count + 1, event))
    results = [
        (number, *state[number], event) for number, event in last_resolved.items()
    ] + deleted
    return pa.table(
        {
            name: pa.array([result[index] for result in results], pa.int64())
            for index, name in enumerate(_STATE_COLUMNS)
        }
    )
