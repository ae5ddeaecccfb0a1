"""Operators on a single table of periods.

Every window here runs over rows pre-aggregated to one per key and point in time. Window partition
size is therefore bounded by the number of distinct dates, however many rows a key has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    make_date,
    struct,
    when,
    year,
)

from rollbook.functions import as_column
from rollbook.functions.dates import days_between, has_valid_period
from rollbook.operators.expansion import explode_range, repeat_rows
from rollbook.operators.joins import skew_join

_WORD_BITS = 64


def _aggregate_by_start_date(periods: DataFrame, key: str) -> DataFrame:
    """Return the row count, max end date and max end of earlier periods per key and start date."""
    date_window = Window.partitionBy(key).orderBy("from_date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        periods.groupBy(key, "from_date")
        .agg(F.max("to_date").alias("to_date"), count("*").alias("starting"))
        .withColumn("covered_until", F.max("to_date").over(preceding_window))
    )


def _classify_gap_or_overlap() -> Column:
    days_since_end = days_between("covered_until", "from_date")
    return when(days_since_end < 0, "overlap").when(days_since_end > 1, "gap")


def merge_periods(periods: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Merge each key's overlapping or adjacent periods, numbering the results in ``spell_no``.

    ``aggregates`` are computed over the rows of each merged period.
    """
    periods = periods.filter(has_valid_period())
    running_gap_count = count_if(_classify_gap_or_overlap() == "gap").over(
        Window.partitionBy(key).orderBy("from_date")
    )
    numbered = _aggregate_by_start_date(periods, key).select(
        key, "from_date", (running_gap_count + 1).alias("spell_no")
    )
    return (
        skew_join(periods, numbered, [key, "from_date"])
        .groupBy(key, "spell_no")
        .agg(
            F.min("from_date").alias("from_date"),
            F.max("to_date").alias("to_date"),
            *aggregates,
        )
    )


def find_gaps_and_overlaps(periods: DataFrame, key: str) -> DataFrame:
    """Return periods that start before, or more than a day after, the latest preceding end date.

    Periods are ordered by start, then end. ``covered_until`` holds the latest preceding end date,
    and ``problem`` is ``overlap`` or ``gap``. Only start dates that are duplicated or show a gap or
    overlap are checked row by row.
    """
    periods = periods.filter(has_valid_period()).select(key, "from_date", "to_date")
    candidate_starts = (
        _aggregate_by_start_date(periods, key)
        .filter(_classify_gap_or_overlap().isNotNull() | (col("starting") > 1))
        .select(key, "from_date", col("covered_until").alias("by_earlier_starts"))
    )
    period_counts = (
        skew_join(periods, candidate_starts, [key, "from_date"])
        .groupBy(key, "from_date", "to_date", "by_earlier_starts")
        .count()
    )

    def build_coverage(previous_end: Column, copies: Column) -> Column:
        covered_until = greatest("by_earlier_starts", previous_end)
        return struct(
            covered_until.alias("covered_until"), copies.cast("bigint").alias("copies")
        )

    same_start_window = Window.partitionBy(key, "from_date").orderBy("to_date")
    first_copy = build_coverage(col("shorter_end"), lit(1))
    other_copies = build_coverage(col("to_date"), col("count") - 1)
    violations = (
        period_counts.withColumn("shorter_end", lag("to_date").over(same_start_window))
        .select(*periods.columns, inline(array(first_copy, other_copies)))
        .withColumn("problem", _classify_gap_or_overlap())
        .filter(col("problem").isNotNull())
    )
    return repeat_rows(violations, "copies")


def clip(
    periods: DataFrame, since: date = date.min, until: date = date.max
) -> DataFrame:
    """Clip periods to ``[since, until]``, dropping those entirely outside that range."""
    start, end = as_column(since), as_column(until)
    return (
        periods.filter(
            has_valid_period() & (col("from_date") <= end) & (col("to_date") >= start)
        )
        .withColumn("from_date", greatest("from_date", start))
        .withColumn("to_date", least("to_date", end))
    )


def split_by_year(periods: DataFrame, year_col: str) -> DataFrame:
    """Split each period at calendar year boundaries and add each segment's year as ``year_col``."""
    years = explode_range(periods, year("from_date"), year("to_date"), year_col)
    return years.withColumns(
        {
            "from_date": greatest("from_date", make_date(year_col, lit(1), lit(1))),
            "to_date": least("to_date", make_date(year_col, lit(12), lit(31))),
        }
    )


def count_distinct_members_per_point(
    spans: DataFrame, keys: Sequence[str], member_col: str
) -> DataFrame:
    """Count the distinct ``members`` whose spans cover each integer ``point``, grouped by ``keys``.

    A span covers ``first`` to ``last`` inclusive. Each member's spans are combined as bitmasks, so
    about one row per member is shuffled rather than one per member and point.
    """
    words = explode_range(
        spans.filter(col("first") <= col("last")),
        floor(col("first") / _WORD_BITS).cast("int"),
        floor(col("last") / _WORD_BITS).cast("int"),
        "word",
    )
    word_offset = col("word") * _WORD_BITS
    low_bit = greatest(col("first") - word_offset, lit(0))
    high_bit = least(col("last") - word_offset, lit(_WORD_BITS - 1))
    all_ones = lit(-1).cast("bigint")
    mask = call_function("shiftleft", all_ones, low_bit).bitwiseAND(
        call_function("shiftrightunsigned", all_ones, _WORD_BITS - 1 - high_bit)
    )
    masks = words.groupBy(*keys, member_col, "word").agg(
        bit_or(mask).alias("mask"),
        F.min(low_bit).alias("low"),
        F.max(high_bit).alias("high"),
    )
    return (
        explode_range(masks, "low", "high", "bit")
        .filter(bit_get("mask", "bit") == 1)
        .groupBy(*keys, (word_offset + col("bit")).alias("point"))
        .agg(count("*").alias("members"))
    )


def _net_changes(
    spans: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return the net change in each measure's total over active spans per ``keys`` and ``point``."""

    def build_delta(point: Column, sign: int) -> Column:
        signed_measures = [(sign * col(name)).alias(name) for name in measures]
        return struct(point.alias("point"), *signed_measures)

    return (
        spans.filter(col("first") <= col("last"))
        .select(
            *keys,
            inline(
                array(build_delta(col("first"), 1), build_delta(col("last") + 1, -1))
            ),
        )
        .groupBy(*keys, "point")
        .agg(*[F.sum(name).alias(name) for name in measures])
    )


def sum_spans_per_point(
    spans: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` over the spans covering each integer ``point``, grouped by ``keys``.

    A span covers ``first`` to ``last`` inclusive and produces two delta rows regardless of length.
    Only the running totals are exploded to one row per point. Points in gaps sum to zero.
    """
    point_window = Window.partitionBy(*keys).orderBy("point")
    running_totals = _net_changes(spans, keys, measures).select(
        *keys,
        col("point").alias("first"),
        (lead("point").over(point_window) - 1).alias("last"),
        *[F.sum(name).over(point_window).alias(name) for name in measures],
    )
    return explode_range(running_totals, "first", "last", "point").drop("first", "last")
