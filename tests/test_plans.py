"""Test physical plan properties that cannot be verified from results on small tables."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from rollbook.operators.constraints import ForeignKey, RowRules, validate
from rollbook.operators.expansion import repeat_rows
from rollbook.operators.joins import skew_join
from rollbook.plans.school import checks, enrolments, storage
from rollbook.plans.workforce import managers, pay, pay_comparison
from tests.support import (
    CLUSTER_LIKE_CONFIG,
    LOW_SKEW_THRESHOLD_CONFIG,
    executed_plan,
    make_dataframe,
    collect_rows,
    settings,
)


def scan_details(plan: str, field: str) -> list[str]:
    return re.findall(
        rf"{field}: (\[.*?\]|struct<.*>)", plan.split("== Initial Plan ==")[0]
    )


def test_report_date_filter_is_pushed_down_to_both_scans(spark, sample):
    plan = executed_plan(pay.current_avg_salary_by_dept(spark, sample))
    pushed_filters = scan_details(plan, "PushedFilters")
    assert len(pushed_filters) == 2
    for filters in pushed_filters:
        assert "LessThanOrEqual(from_date,2020-06-30)" in filters
        assert "GreaterThanOrEqual(to_date,2020-06-30)" in filters


def test_year_cutoff_is_pushed_down_and_unused_columns_are_pruned(spark, sample):
    plan = executed_plan(pay.avg_salary_by_year(spark, sample))
    assert "LessThan(from_date,2005-01-01)" in scan_details(plan, "PushedFilters")[0]
    assert scan_details(plan, "ReadSchema") == ["struct<salary:int,from_date:date>"]


def test_students_per_teacher_prunes_student_scan_to_one_column(spark, sample):
    plan = executed_plan(enrolments.students_per_teacher(spark, sample))
    assert "struct<teacher_no:bigint>" in scan_details(plan, "ReadSchema")


def final_plan(df) -> str:
    return executed_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    ("job", "scans", "shuffles"),
    [
        (pay.current_avg_salary_by_dept, 2, 4),
        (pay.running_avg_salary_by_dept_year, 2, 5),
        (pay_comparison.top_salary_gap_current, 3, 9),
        (checks.check_foreign_key, 3, 2),
    ],
)
def test_plan_has_no_redundant_scans_or_shuffles(spark, sample, job, scans, shuffles):
    with settings(spark, CLUSTER_LIKE_CONFIG):
        plan = final_plan(job(spark, sample))
    assert (plan.count("FileScan"), plan.count("- Exchange ")) == (scans, shuffles)


def test_short_ranges_are_expanded_without_a_shuffle(spark):
    df = spark.range(9).withColumn("copies", col("id") % 3)
    assert "Exchange" not in final_plan(repeat_rows(df, "copies"))


def test_foreign_key_check_against_large_parent_avoids_shuffle(spark):
    foreign_key = ForeignKey("id", spark.range(2, 20_000), "unknown")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        validated_df = validate(spark.range(20_000), RowRules(), [foreign_key])
        assert "- Exchange " not in final_plan(validated_df)
    assert sorted(collect_rows(validated_df.dropna())) == [
        (0, "unknown"),
        (1, "unknown"),
    ]


def test_nth_manager_applies_window_group_limit_before_shuffle(spark, sample):
    with settings(spark, CLUSTER_LIKE_CONFIG):
        plan = executed_plan(managers.nth_manager_per_dept(spark, sample))
    assert re.search(r"WindowGroupLimit .*, 2, Partial", plan)


@pytest.mark.parametrize("job", [storage.partition_scan, storage.students_born_in_year])
def test_scan_is_pruned_to_one_birth_year_partition(spark, sample, output, job):
    (partition_filters,) = scan_details(
        executed_plan(job(spark, sample, output)), "PartitionFilters"
    )
    assert re.search(r"partition_name#\d+ = p5", partition_filters)


@pytest.mark.parametrize(
    "job",
    [
        storage.teacher_phone_lookup,
        storage.student_email_lookup,
        storage.student_number_lookup,
    ],
)
def test_lookup_reads_one_file_and_pushes_down_hash_filter(spark, sample, output, job):
    result = job(spark, sample, output)
    assert (
        "EqualTo(lookup_hash,"
        in scan_details(executed_plan(result), "PushedFilters")[0]
    )
    assert len(result.inputFiles()) == 1 < len(list(Path(output).rglob("*.parquet")))


def test_lookup_files_are_sorted_by_hash(spark, sample, output):
    storage.student_email_lookup(spark, sample, output)
    for path in Path(output, "students_by_email").rglob("*.parquet"):
        hashes = pq.ParquetFile(path).read()["lookup_hash"].to_pylist()
        assert hashes == sorted(hashes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_between_aggregations_splits_hot_key(spark, how):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 30_000, numPartitions=8).select(
        key, xxhash64("id").alias("value")
    )
    counts_df = skewed_df.groupBy("key").count().filter("key % 2 = 0")

    def get_aggregation_plan(joined_df):
        return executed_plan(
            joined_df.groupBy("key").agg(F.max(joined_df.columns[-1]), F.min("value"))
        )

    with settings(spark, LOW_SKEW_THRESHOLD_CONFIG):
        assert "skew=true" not in get_aggregation_plan(
            skewed_df.join(counts_df, "key", how)
        )
        assert "skew=true" in get_aggregation_plan(
            skew_join(skewed_df, counts_df, ["key"], how)
        )


def test_skew_join_preserves_standard_join_semantics(spark):
    int_key_df = make_dataframe(spark, [(1,), (2,), (None,)], "key int")
    long_key_df = make_dataframe(
        spark, [(1, "one"), (None, "null")], "key long, name string"
    )
    result = skew_join(int_key_df, long_key_df, ["key"], "left")
    assert set(collect_rows(result)) == {(1, "one"), (2, None), (None, None)}
