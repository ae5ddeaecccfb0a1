"""Test table constraints on tables outside the school dataset."""

from collections import Counter
from datetime import date

import pytest

from rollbook.operators import constraints
from rollbook.operators.constraints import ForeignKey, RowRules
from rollbook.operators.crowding import CROWD_ROWS
from rollbook.operators.duplicates import enforce_primary_key
from rollbook.sources.schemas import COURSES
from tests.support import row_multiset, make_dataframe, collect_rows


def test_conform_to_schema_maps_column_list_by_position(spark):
    df = make_dataframe(
        spark, [("2024-09-02", 7, "Algebra")], "a string, b int, c string"
    )
    conformed_df = constraints.conform_to_schema(
        df, COURSES, ["start_date", "course_no", "course_name"]
    )
    assert conformed_df.schema.simpleString() == COURSES.simpleString()
    assert collect_rows(conformed_df) == [(7, "Algebra", date(2024, 9, 2), None)]


def test_validate_reports_first_violation_per_row(spark):
    rules = RowRules(required=("code",), max_lengths={"note": 2}, date_texts=("day",))
    shelf_fk = ForeignKey(
        "shelf", make_dataframe(spark, [(1,)], "shelf long"), "unknown_shelf"
    )
    expected = [
        (None, "abc", "soon", 9, "missing_value"),
        ("", "abc", "soon", 9, "too_long"),
        ("", "🌿🌿", "soon", 9, "bad_date"),
        ("", None, None, 9, "unknown_shelf"),
        ("", None, "2024-02-29", None, None),
        ("", "  ", None, 1, None),
    ]
    schema = "code string, note string, day string, shelf int"
    df = make_dataframe(spark, [row[:-1] for row in expected], schema)
    assert row_multiset(constraints.validate(df, rules, [shelf_fk])) == Counter(
        expected
    )


def test_partially_null_composite_keys(spark):
    df = make_dataframe(
        spark, [(1, 1), (1, 1), (1, 2), (2, None), (2, None)], "a int, b int"
    )
    key_cols = ["a", "b"]
    assert set(collect_rows(constraints.primary_key_violations(df, key_cols))) == {
        (1, 1, 2, "repeated_key"),
        (2, None, 2, "null_key"),
    }
    assert collect_rows(constraints.unique_violations(df, key_cols)) == [(1, 1, 2)]
    assert collect_rows(constraints.find_orphans(df, df.filter("b = 1"), key_cols)) == [
        (1, 2)
    ]


def test_assigned_keys_start_at_one_for_empty_table(spark):
    df = make_dataframe(spark, [(20, None), (-5, None)], "entered long, id long")
    keyed_df = constraints.assign_keys(df, df.limit(0), "id", "entered")
    assert sorted(collect_rows(keyed_df)) == [(-5, 1, True), (20, 2, True)]


@pytest.mark.parametrize("copies", [3, 10 * CROWD_ROWS])
def test_primary_key_keeps_one_exact_duplicate_and_rejects_conflicting_rows(
    spark, copies
):
    duplicate_rows = [(1, None, None)] * copies + [(1, "long", "too_long")] * 2
    conflicting_rows = [(2, "", None)] * copies + [(2, None, None)]
    unique_rows = [(3, "", None)]
    df = make_dataframe(
        spark,
        duplicate_rows + conflicting_rows + unique_rows,
        "id int, note string, reason string",
    )
    assert row_multiset(enforce_primary_key(df, ["id"])) == {
        (1, None, None): 1,
        (1, None, "surplus_copy"): copies - 1,
        (1, "long", "too_long"): 2,
        (2, "", "conflicting_key"): copies,
        (2, None, "conflicting_key"): 1,
        (3, "", None): 1,
    }
