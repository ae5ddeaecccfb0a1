"""Tests for running totals, row numbering and range expansion across partition boundaries."""

from collections import Counter
from itertools import accumulate, groupby
from operator import itemgetter
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id

from rollbook.operators.expansion import explode_large_range
from rollbook.operators.periods import count_distinct_members_per_point
from rollbook.operators.windows import number_rows, running_totals
from tests.support import (
    CLUSTER_LIKE_CONFIG,
    row_multiset,
    make_dataframe,
    collect_rows,
    settings,
)

MULTI_PARTITION_CONF = CLUSTER_LIKE_CONFIG | {"spark.sql.shuffle.partitions": "11"}


def test_running_totals_span_negative_and_positive_buckets(spark):
    rng = Random(1)
    rows = sorted(
        (key, level, rng.randint(-5, 9))
        for key in "ab"
        for level in [
            -1,
            0,
            2**16 - 1,
            2**16,
            *rng.sample(range(-(2**19), 2**19, 7), 50),
        ]
    )
    expected = []
    for _, group in groupby(rows, key=itemgetter(0)):
        group = list(group)
        prefix_sums = list(accumulate(amount for *_, amount in group))
        expected += [
            (*row, total, prefix_sums[-1])
            for row, total in zip(group, prefix_sums, strict=True)
        ]
    df = make_dataframe(spark, rows, "key string, level int, amount long")
    assert row_multiset(running_totals(df, ["key"], "level", ["amount"])) == Counter(
        expected
    )


def test_group_is_numbered_consecutively_across_partitions(spark):
    rng = Random(2)
    rows = [
        (rng.choice([None, "hot", "hot", "hot", "z"]), rng.randrange(40))
        for _ in range(400)
    ]
    expected = []
    for key in (None, "hot", "z"):
        values = sorted(value for row_key, value in rows if row_key == key)
        expected += [
            (key, value, row_number, previous)
            for row_number, (value, previous) in enumerate(
                zip(values, [None, *values]), start=1
            )
        ]
    with settings(spark, MULTI_PARTITION_CONF):
        df = make_dataframe(spark, rows, "key string, value int").repartition(4)
        numbered_df = number_rows(df, ["key"], ["value"], "place", previous="before")
        result = row_multiset(numbered_df.withColumn("before", col("before.value")))
    assert result == Counter(expected)


def test_weighted_row_numbers_equal_cumulative_weights(spark):
    rows = [(position * 2**40, position % 5) for position in range(-50, 50)]
    with settings(spark, MULTI_PARTITION_CONF):
        df = make_dataframe(spark, rows, "id long, size int")
        result = sorted(
            collect_rows(number_rows(df, [], ["id"], "reached", weight="size"))
        )
    assert [total for *_, total in result] == list(accumulate(size for _, size in rows))


def test_large_range_is_exploded_across_multiple_partitions(spark):
    ranges_df = make_dataframe(
        spark, [("long", 2_000_001), ("one", 2), ("none", 1)], "key string, last long"
    )
    exploded_df = explode_large_range(ranges_df, 2, "last", "n").withColumn(
        "task", spark_partition_id()
    )
    summary_df = exploded_df.groupBy("key").agg(
        F.min("n"), F.max("n"), count("n"), F.sum("n"), count_distinct("task") > 1
    )
    assert sorted(collect_rows(summary_df)) == [
        ("long", 2, 2_000_001, 2_000_000, sum(range(2, 2_000_002)), True),
        ("one", 2, 2, 1, 2, False),
    ]


def test_counts_distinct_members_across_bitmask_word_boundaries(spark):
    rng = Random(3)
    endpoints = [-65, -64, -1, 0, 63, 64, 127, 128, 200]
    intervals = [
        (rng.randrange(6), rng.choice(endpoints), rng.choice(endpoints))
        for _ in range(25)
    ]
    member_points = {
        (member, point)
        for member, first, last in intervals
        for point in range(first, last + 1)
    }
    result_df = count_distinct_members_per_point(
        make_dataframe(spark, intervals, "member int, first int, last int"),
        [],
        "member",
    )
    assert dict(collect_rows(result_df)) == Counter(point for _, point in member_points)
