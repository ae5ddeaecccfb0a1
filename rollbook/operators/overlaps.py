"""Interval joins and aggregations over two tables whose periods overlap within a key."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    unix_date,
    when,
)

from rollbook.functions.dates import days_between, has_valid_period
from rollbook.functions.numbers import to_wide_decimal
from rollbook.operators.crowding import route_by_skew
from rollbook.operators.expansion import explode_range
from rollbook.operators.joins import join_without_broadcast, skew_join
from rollbook.operators.periods import split_by_year

# 2 ** 22 days cover the full 10,000-year range of four-digit years.
_CELL_LEVELS = 22


def overlap_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join overlapping periods on ``key``, returning one row per pair with its intersection."""
    return route_by_skew(
        [left.filter(has_valid_period()), right.filter(has_valid_period())],
        key,
        ordinary=lambda left_rows, right_rows: _join_and_filter(
            left_rows, right_rows, key
        ),
        crowded=lambda left_rows, right_rows: _join_by_cells(
            left_rows, right_rows, key
        ),
    )


def _rename_right_bounds(periods: DataFrame) -> DataFrame:
    return periods.withColumnsRenamed(
        {"from_date": "_other_from", "to_date": "_other_to"}
    )


def _intersect_periods(pairs: DataFrame) -> DataFrame:
    intersection = {
        "from_date": greatest("from_date", "_other_from"),
        "to_date": least("to_date", "_other_to"),
    }
    return (
        pairs.withColumns(intersection)
        .drop("_other_from", "_other_to")
        .filter(has_valid_period())
    )


def _join_and_filter(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    return _intersect_periods(left.join(_rename_right_bounds(right), key))


def _join_by_cells(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Generate only overlapping pairs by matching each start date to the periods containing it."""
    right = _rename_right_bounds(right)
    left_start = unix_date("from_date")
    left_end = unix_date("to_date")
    right_start = unix_date("_other_from")
    right_end = unix_date("_other_to")
    join_keys = [key, "_level", "_cell"]
    left_cells = _split_range_into_cells(left, left_start, left_end)
    right_cells = _split_range_into_cells(right, right_start + 1, right_end)
    right_starts_in_left = join_without_broadcast(
        left_cells, _explode_containing_cells(right, right_start), join_keys
    )
    left_starts_in_right = join_without_broadcast(
        _explode_containing_cells(left, left_start), right_cells, join_keys
    )
    return _intersect_periods(
        right_starts_in_left.unionByName(left_starts_in_right).drop("_level", "_cell")
    )


def _cell_index(day: Column) -> Column:
    return call_function("shiftright", day, col("_level"))


def _explode_containing_cells(rows: DataFrame, day: Column) -> DataFrame:
    """Emit one row for each aligned cell of 1, 2, 4, ... days that contains ``day``."""
    return explode_range(rows, 0, _CELL_LEVELS, "_level").withColumn(
        "_cell", _cell_index(day)
    )


def _split_range_into_cells(rows: DataFrame, start: Column, end: Column) -> DataFrame:
    """Split ``[start, end]`` into the fewest aligned (dyadic) cells, at most two per level."""
    low = _cell_index(start - 1) + 1
    high = _cell_index(end + 1) - 1
    boundary_cells = array(when(pmod(low, 2) == 1, low), when(pmod(high, 2) == 0, high))
    return (
        explode_range(rows, 0, _CELL_LEVELS, "_level")
        .filter(low <= high)
        .withColumn("_cell", explode(boundary_cells))
    )


def yearly_overlap_totals(
    left: DataFrame, right: DataFrame, key: str, group_col: str, value_col: str
) -> DataFrame:
    """Aggregate the ``overlap_join`` pairs by the left table's ``group_col`` and calendar ``year``.

    ``pairs`` counts the pairs that overlap in the year and ``total`` sums their right-side
    ``value_col``. ``days`` and ``day_total`` are the same measures weighted by days of overlap.
    """
    partial_totals = route_by_skew(
        [
            left.filter(has_valid_period()),
            right.filter(has_valid_period() & col(value_col).isNotNull()),
        ],
        key,
        ordinary=lambda left_rows, right_rows: _partial_totals_from_pairs(
            left_rows, right_rows, key, group_col, value_col
        ),
        crowded=lambda left_rows, right_rows: _partial_totals_from_running_sums(
            left_rows, right_rows, key, group_col, value_col
        ),
    )
    return (
        partial_totals.groupBy(group_col, "year")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("pairs", "total", "days", "day_total")
            ]
        )
        .filter(col("pairs") > 0)
    )


def _partial_totals_from_pairs(
    left: DataFrame, right: DataFrame, key: str, group_col: str, value_col: str
) -> DataFrame:
    overlap_days = (days_between("from_date", "to_date") + 1).cast("bigint")
    return split_by_year(_join_and_filter(left, right, key), "year").select(
        group_col,
        "year",
        lit(1).alias("pairs"),
        col(value_col).alias("total"),
        overlap_days.alias("days"),
        to_wide_decimal(overlap_days * col(value_col)).alias("day_total"),
    )


def _edges(periods: DataFrame) -> DataFrame:
    """Emit two events per period: its start ``day`` (``opens`` is true) and its exclusive end."""
    start_event = struct(unix_date("from_date").alias("day"), lit(True).alias("opens"))
    end_event = struct(
        (unix_date("to_date") + 1).alias("day"), lit(False).alias("opens")
    )
    return periods.select("*", inline(array(start_event, end_event))).drop(
        "from_date", "to_date"
    )


def _partial_totals_from_running_sums(
    left: DataFrame, right: DataFrame, key: str, group_col: str, value_col: str
) -> DataFrame:
    """Compute each left period's totals from right-side running sums at its two boundaries.

    The overlapping right periods are those opened before its end, minus those closed by its start.
    The overlap in days is their cumulative duration at its end, minus that at its start.
    """
    left_boundaries = _edges(split_by_year(left, "year"))
    events = _edges(right).unionByName(
        left_boundaries.select(key, "day"), allowMissingColumns=True
    )
    is_start, day = col("opens"), col("day")
    timeline = events.groupBy(key, "day").agg(
        count_if(is_start).alias("opened_count"),
        count_if(~is_start).alias("closed_count"),
        F.sum(when(is_start, col(value_col)).otherwise(0)).alias("opened_sum"),
        F.sum(when(~is_start, col(value_col)).otherwise(0)).alias("closed_sum"),
    )

    def build_running_sums(measure: str) -> Column:
        window = Window.partitionBy(key).orderBy("day")
        opened = to_wide_decimal(f"opened_{measure}")
        closed = to_wide_decimal(f"closed_{measure}")
        delta = opened - closed
        return struct(
            (F.sum(opened).over(window) - opened).alias("opened_before"),
            F.sum(closed).over(window).alias("closed_by"),
            (day * F.sum(delta).over(window) - F.sum(day * delta).over(window)).alias(
                "run"
            ),
        ).alias(measure)

    def get_overlap_term(sums: Column) -> Column:
        return when(is_start, -sums["closed_by"]).otherwise(sums["opened_before"])

    def get_day_weighted_term(sums: Column) -> Column:
        return when(is_start, -sums["run"]).otherwise(sums["run"])

    running_sums = timeline.select(
        key, "day", build_running_sums("count"), build_running_sums("sum")
    )
    return skew_join(left_boundaries, running_sums, [key, "day"]).select(
        group_col,
        "year",
        get_overlap_term(col("count")).alias("pairs"),
        get_overlap_term(col("sum")).alias("total"),
        get_day_weighted_term(col("count")).alias("days"),
        get_day_weighted_term(col("sum")).alias("day_total"),
    )
