"""Tests for table publishing and the storage layouts that reduce the data scanned."""

from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from rollbook.functions.text import ascii_lower
from rollbook.plans.school import storage
from rollbook.plans.school.design import BIRTH_RANGES, BY_PHONE
from rollbook.plans.workforce.payroll import monthly_dept_payroll_backfill
from rollbook.sources.inputs import read_table
from rollbook.sources.lookup import LookupLayout
from rollbook.sources.snapshots import SnapshotTable
from rollbook.sources.sorted_files import FILE_BYTES, publish_sorted
from rollbook.sources.tables import publish, publish_split
from rollbook.sources.workspace import shared_folder
from rollbook.sources.year_ranges import YearRanges
from tests.support import (
    assert_matches_sql,
    row_multiset,
    make_dataframe,
    input_rows,
    collect_rows,
    read_output_rows,
)


def test_publish_does_not_overwrite_existing_table(spark, output):
    publish(spark.range(2), output)
    assert row_multiset(publish(spark.range(5), output)) == Counter([(0,), (1,)])


def test_failed_publish_leaves_no_partial_table(spark, tmp_path):
    failing_df = spark.range(8).select(
        when(col("id") < 7, 1).otherwise(raise_error("stop"))
    )
    with pytest.raises(PySparkException):
        publish(failing_df.toDF("value"), str(tmp_path / "table"))
    assert not (tmp_path / "table").exists()
    assert publish(spark.range(3), str(tmp_path / "table")).count() == 3


@pytest.mark.parametrize("reasons", [[None, "odd", None, "late"], [None], ["odd"], []])
def test_publish_split_writes_both_tables_even_if_empty(spark, output, reasons):
    rows = list(enumerate(reasons))
    df = make_dataframe(spark, rows, "id int, reason string")
    publish_split(df, "reason", f"{output}/good", f"{output}/bad")
    assert read_output_rows(spark, output, "good") == Counter(
        (id_,) for id_, reason in rows if not reason
    )
    assert read_output_rows(spark, output, "bad") == Counter(
        row for row in rows if row[1]
    )


def mock_cluster_session(checkpoint_dir):
    """Return a mock SparkSession with a YARN master and the given checkpoint directory."""
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert shared_folder(mock_cluster_session("hdfs:///scratch")) == "hdfs:///scratch"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session(None))


def test_partitions_are_disjoint_and_complete(spark, awkward, output):
    names = BIRTH_RANGES.names
    partitions = [
        row_multiset(storage.partition_scan(spark, awkward, output, name))
        for name in names
    ]
    assert sum(partitions, Counter()) == Counter(input_rows(awkward, "students"))
    assert {row[5] for row in partitions[0]} == {
        None,
        date(1000, 1, 1),
        date(1997, 12, 31),
    }


@pytest.mark.parametrize("year", [1000, 1997, 1998, 2003])
def test_partition_is_filtered_to_requested_birth_year(spark, awkward, output, year):
    expected = [
        row for row in input_rows(awkward, "students") if row[5] and row[5].year == year
    ]
    assert expected
    assert row_multiset(
        storage.students_born_in_year(spark, awkward, output, year)
    ) == Counter(expected)


def test_rejects_unknown_partition_and_unsorted_bounds(spark, empty, output):
    with pytest.raises(ValueError, match="p7"):
        storage.partition_scan(spark, empty, output, "p7")
    with pytest.raises(ValueError, match="ascending"):
        YearRanges("day", (2001, 2000))


def test_lookup_is_case_insensitive_for_ascii_only(spark, output):
    # Synthetic email addresses.
    emails = [
        "Ann@post.example",
        "ann@POST.example",
        " ann@post.example",
        "É@x",
        "é@x",
        "",
        None,
    ]
    df = make_dataframe(spark, enumerate(emails), "id int, email string")
    layout = LookupLayout(df.schema, "email", fold=ascii_lower)
    layout.create(df, output, buckets=50)
    layout.create(df, output, buckets=3)
    expected_ids = {
        "ANN@post.example": [0, 1],
        "É@X": [3],
        "": [5],
        "nobody": [],
        None: [],
    }
    for lookup_key, ids in expected_ids.items():
        matched_df = layout.find(spark, output, lookup_key)
        assert sorted(collect_rows(matched_df)) == [(id_, emails[id_]) for id_ in ids]


def test_missing_table_raises_file_not_found(spark, output):
    with pytest.raises(FileNotFoundError, match="students"):
        read_table(spark, output, "students")
    with pytest.raises(FileNotFoundError, match="lookup table"):
        BY_PHONE.find(spark, output, 1)


def read_exported_files(export_dir):
    return [
        collect_rows(pq.read_table(path))
        for path in sorted(Path(export_dir).glob("*.parquet"))
    ]


@pytest.mark.parametrize("tables", ["sample", "crowded", "empty"])
def test_export_is_sorted_across_files(spark, request, tables, output):
    data_dir = request.getfixturevalue(tables)
    result = sorted(
        collect_rows(storage.students_sorted_export(spark, data_dir, output))
    )
    exported_rows = [
        row for rows in read_exported_files(f"{output}/students_sorted") for row in rows
    ]
    assert result == [
        (row_number, *row) for row_number, row in enumerate(exported_rows, start=1)
    ]
    assert [row[0] for row in exported_rows] == sorted(row[0] for row in exported_rows)
    assert Counter(exported_rows) == Counter(input_rows(data_dir, "students"))


def test_export_splits_skewed_sort_key_across_files(spark, output):
    skewed_df = spark.range(0, 4_000, numPartitions=8).select(lit(7).alias("number"))
    publish_sorted(skewed_df, ["number"], output, table_bytes=4 * FILE_BYTES)
    assert max(map(len, read_exported_files(output))) <= 1_500


def test_replacing_date_range_preserves_other_dates(spark, output):
    def make_daily_df(version, *days):
        return make_dataframe(
            spark,
            [(date(2020, 1, day), version) for day in days],
            "day date, version int",
        )

    table = SnapshotTable(spark, output, make_daily_df(0).schema, "day")
    assert table.read().isEmpty()
    table.replace(make_daily_df(1, 1, 2, 3, 4, 5), date.min, date(2020, 1, 5))
    table.replace(make_daily_df(2, 2, 9), date(2020, 1, 2), date(2020, 1, 4))
    version_by_day = {day.day: version for day, version in collect_rows(table.read())}
    assert version_by_day == {1: 1, 2: 2, 5: 1}
    assert row_multiset(
        spark.read.parquet(output).select("day", "version")
    ) == row_multiset(table.read())
    table.replace(make_daily_df(3, 4), date.min, date.max)
    assert collect_rows(table.read()) == [(date(2020, 1, 4), 3)]


def test_overlapping_partial_backfills_match_full_backfill(spark, crowded, output):
    monthly_dept_payroll_backfill(spark, crowded, output, as_of=date(2010, 3, 15))
    result_df = monthly_dept_payroll_backfill(
        spark, crowded, output, since=date(2004, 12, 31)
    )
    assert assert_matches_sql(monthly_dept_payroll_backfill, result_df, crowded)
    assert read_output_rows(
        spark, output, "monthly_dept_payroll", *result_df.columns
    ) == row_multiset(result_df)
