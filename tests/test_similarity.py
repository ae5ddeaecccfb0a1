"""Test each code path of the edit-distance join against brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pytest

from rollbook.functions.text import is_within_one_edit
from rollbook.operators import crowding
from rollbook.operators.similarity import find_pairs_within_one_edit
from tests.support import make_dataframe, collect_rows


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        previous_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            substitution_cost = previous_costs[column] + (left_char != right_char)
            costs.append(
                min(substitution_cost, previous_costs[column + 1] + 1, costs[-1] + 1)
            )
    return costs[-1]


@pytest.mark.parametrize(
    ("crowd_rows", "listed_keys"), [(10_000, 0), (0, 10_000), (6, 10_000), (6, 0)]
)
def test_pairs_within_one_edit_match_brute_force(
    spark, monkeypatch, crowd_rows, listed_keys
):
    monkeypatch.setattr(crowding, "CROWD_ROWS", crowd_rows)
    monkeypatch.setattr(crowding, "LISTED_KEYS", listed_keys)
    rng = Random(1)
    rows = [
        (
            rng.randrange(400),
            rng.choice([None, 1, 1, 2]),
            "".join(rng.choices("aa🌿é", k=length)),
        )
        for length in rng.choices(range(10), k=450)
    ]
    rows += [*rows[:20], (500, 1, None), (501, 1, None)]

    expected = {}
    for left, right in combinations(
        sorted(row for row in rows if row[1] and row[2]), 2
    ):
        if left[0] != right[0] and left[1] == right[1]:
            distance = edit_distance(left[2], right[2])
            if distance <= expected.get((left[0], right[0]), 1):
                expected[left[0], right[0]] = distance

    df = make_dataframe(spark, rows, "id long, day int, name string")
    result = sorted(collect_rows(find_pairs_within_one_edit(df, "id", "day", "name")))
    assert result == sorted((*pair, distance) for pair, distance in expected.items())


@pytest.mark.parametrize("crowd_rows", [10_000, 0])
def test_long_strings_are_compared_without_truncation(spark, monkeypatch, crowd_rows):
    monkeypatch.setattr(crowding, "CROWD_ROWS", crowd_rows)
    prefix = "".join(Random(2).choices("abcdef", k=1_998))
    rows = [(1, 0, prefix + "xy"), (2, 0, prefix + "xz"), (3, 0, prefix + "uv")]
    df = make_dataframe(spark, rows, "id long, day int, name string")
    assert collect_rows(find_pairs_within_one_edit(df, "id", "day", "name")) == [
        (1, 2, 1)
    ]


def test_is_within_one_edit_is_consistent_for_short_and_long_strings(spark):
    rng = Random(3)
    words = ["".join(rng.choices("a🌿", k=rng.randrange(5))) for _ in range(400)]
    pairs = list(zip(words, reversed(words)))
    padded_pairs = [
        (prefix + left + suffix, prefix + right + suffix)
        for prefix, suffix in [
            ("", ""),
            ("é" * 70, ""),
            ("", "a" * 70),
            ("é" * 31, "b" * 31),
        ]
        for left, right in pairs
    ]
    df = make_dataframe(spark, padded_pairs, "one string, other string")
    actual = collect_rows(df.select(is_within_one_edit(df.one, df.other)))
    assert actual == [(edit_distance(*pair) <= 1,) for pair in pairs] * 4
