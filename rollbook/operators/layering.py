"""Resolution of overlapping periods, so that each key has one value per day.

The period with the latest start date takes precedence. Ties on start date are broken by the
highest value.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, desc, unix_date

from rollbook.operators.crowding import route_by_skew
from rollbook.operators.tasks import runs_in_tasks

_BATCH_ROWS = 50_000
_END_DAY_SENTINEL = 2**31

# (key, first day, last day, value), with days counted from the Unix epoch.
Period = tuple[int, int, int, int]


def resolve_overlapping_periods(
    periods: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Return each key's maximal date ranges over which the effective ``value_col`` is constant.

    Keys and values must be integers, with no null columns or reversed periods. Each key's periods
    are streamed through a sweep-line pass. For skewed keys, periods that are fully superseded by
    another with the same start date are pruned before the key is shuffled to a single task.
    """
    first = unix_date("from_date").alias("first")
    last = unix_date("to_date").alias("last")

    def prune_superseded(rows: DataFrame) -> DataFrame:
        longest_first = Window.partitionBy(key, "first").orderBy(desc("last"))
        preceding_max = F.max(value_col).over(
            longest_first.rowsBetween(Window.unboundedPreceding, -1)
        )
        max_values = rows.groupBy(key, "first", "last").agg(
            F.max(value_col).alias(value_col)
        )
        flagged = max_values.withColumn(
            "shown", preceding_max.isNull() | (col(value_col) > preceding_max)
        )
        return flagged.filter("shown").drop("shown")

    resolved = (
        route_by_skew(
            [periods.select(key, first, last, value_col)],
            key,
            lambda rows: rows,
            prune_superseded,
        )
        .repartition(key)
        .sortWithinPartitions(key, "first", value_col)
        .mapInArrow(_sweep_batches, "key long, first long, last long, value long")
    )
    return resolved.select(
        col("key").cast(periods.schema[key].dataType).alias(key),
        col("value").cast(periods.schema[value_col].dataType).alias(value_col),
        date_from_unix_date("first").alias("from_date"),
        date_from_unix_date("last").alias("to_date"),
    )


@runs_in_tasks
def _sweep_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(c.to_numpy().tolist() for c in batch.columns))
    )
    segments = (
        segment
        for _, periods in groupby(rows, itemgetter(0))
        for segment in _merge_adjacent_segments(_iter_visible_segments(periods))
    )
    while batch_rows := list(islice(segments, _BATCH_ROWS)):
        yield pa.record_batch(
            list(zip(*batch_rows, strict=True)), ["key", "first", "last", "value"]
        )


def _iter_visible_segments(periods: Iterable[Period]) -> Iterator[Period]:
    """Yield the effective segments of one key's periods, given in ascending order of precedence."""
    stack: list[Period] = []
    current_day = -_END_DAY_SENTINEL
    for period in chain(periods, [(0, _END_DAY_SENTINEL, 0, 0)]):
        start = period[1]
        while stack and current_day < start:
            key, _, end, value = stack[-1]
            if end < current_day:
                stack.pop()
            else:
                yield key, current_day, min(end, start - 1), value
                current_day = end + 1
        stack.append(period)
        current_day = start


def _merge_adjacent_segments(segments: Iterator[Period]) -> Iterator[Period]:
    """Merge contiguous segments that have the same value."""
    key, start, end, value = next(segments)
    for _, next_start, next_end, next_value in segments:
        if (next_start, next_value) != (end + 1, value):
            yield key, start, end, value
            start, value = next_start, next_value
        end = next_end
    yield key, start, end, value
