"""Test column expressions against exact reference calculations in Python."""

from datetime import date, timedelta
from fractions import Fraction
from math import floor

from hypothesis import example, given, settings
from hypothesis import strategies as st

from rollbook.functions import dates, numbers, text
from tests.support import make_dataframe, collect_rows


def reference_round(numerator: int, denominator: int, places: int) -> float:
    scaled = Fraction(numerator, denominator) * 10**places
    magnitude = floor(abs(scaled) + Fraction(1, 2))
    return (-magnitude if scaled < 0 else magnitude) / 10**places


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-(2**31), 2**31), st.integers(1, 2**31), st.integers(0))
    )
)
@example(
    [(0, 200, remainder) for remainder in range(200)]
    + [(-1, 200, remainder) for remainder in range(200)]
)
def test_rounded_ratio_rounds_once_half_away_from_zero(spark, cases):
    rows = [
        (quotient * count + remainder % count, count)
        for quotient, count, remainder in cases
    ]
    result = make_dataframe(spark, rows, "total long, count long").select(
        numbers.rounded_ratio("total", "count"),
        numbers.rounded_ratio("total", "count", places=4),
    )
    assert collect_rows(result) == [
        (reference_round(*row, 2), reference_round(*row, 4)) for row in rows
    ]


def test_rounded_ratio_is_null_for_zero_or_null_denominator(spark):
    df = make_dataframe(spark, [(None, 0), (0, 0), (5, None)], "total long, count long")
    assert (
        collect_rows(df.select(numbers.rounded_ratio("total", "count")))
        == [(None,)] * 3
    )


def test_monthly_cents_and_abs_diff_handle_int32_limits(spark):
    amounts = [-(2**31), -3, 0, 3, 100_001, 2**31 - 1]
    result = make_dataframe(
        spark, [(amount,) for amount in amounts], "salary int"
    ).select(
        numbers.from_cents(numbers.monthly_cents("salary")),
        numbers.abs_diff("salary", 75_000),
    )
    assert collect_rows(result) == [
        (reference_round(amount, 12, 2), abs(amount - 75_000)) for amount in amounts
    ]


def test_leap_day_anniversary_is_march_first_in_non_leap_years(spark):
    end_dates = [
        "2000-02-28",
        "2000-02-29",
        "2001-02-28",
        "2001-03-01",
        "2004-02-28",
        "2004-02-29",
    ]
    df = make_dataframe(
        spark, [(date.fromisoformat(end),) for end in end_dates], "day date"
    )
    start = date(2000, 2, 29)
    result = df.select(
        dates.count_anniversaries(start, "day"), dates.completed_years(start, "day")
    )
    assert collect_rows(result) == [(-1, None), (0, 0), (0, 0), (1, 1), (3, 3), (4, 4)]


def test_month_ends_before_and_after_1970(spark):
    days = [date(1968, 1, 1) + timedelta(offset) for offset in range(1_200)]
    month_ends = [day - timedelta(1) for day in days if day.day == 1]
    result = make_dataframe(spark, [(day,) for day in days], "day date").select(
        dates.month_end(dates.last_completed_month("day"))
    )
    assert collect_rows(result) == [
        (max(end for end in month_ends if end <= day),) for day in days
    ]


def test_parse_iso_date_accepts_only_strict_iso_format(spark):
    valid = ["1000-01-01", "1582-10-10", "2000-02-29", "9999-12-31"]
    # Synthetic, deliberately malformed values.
    invalid = [
        None,
        "",
        "2001",
        "2001-02-29",
        "0999-12-31",
        "2001-2-03",
        "2001-02-03\n",
        "2001-02-03T",
    ]
    result = make_dataframe(
        spark, [(value,) for value in valid + invalid], "text string"
    ).select(dates.parse_iso_date("text"))
    assert collect_rows(result) == [(date.fromisoformat(value),) for value in valid] + [
        (None,)
    ] * len(invalid)


def test_normalisation_changes_only_spaces_and_specified_letters(spark):
    result = make_dataframe(
        spark, [("  ÉVA   Мороз\t ",), (None,)], "text string"
    ).select(text.normalise_name("text"), text.normalise_email("text"))
    assert collect_rows(result) == [("éva мороз\t", "Éva   Мороз\t"), (None, None)]
