"""Tests for fuzzy matching against a dynamic programming edit distance reference.

The benchmark items are synthetic.
"""

from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm.decontamination import PassageMatcher, flag_contaminated
from rollbook.llm.edit_distance import (
    WORD_BITS,
    substring_distance,
    substring_distances,
)
from tests.llm.corpus import (
    LONG_TEXT,
    make_documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import row_multiset, make_dataframe, collect_rows

QUESTION = (
    "Which river, rising in the Black Forest, flows through ten countries to the sea?"
)


def reference_edit_distance(pattern: str, text: str) -> int:
    row = np.zeros(len(text) + 1, int)
    positions = np.arange(len(text) + 1)
    for char in pattern:
        mismatches = np.array(list(text), "U1") != char
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + mismatches))
        row = np.minimum.accumulate(row - positions) + positions
    return row.min()


@given(st.text("abc", min_size=1, max_size=150), st.text("abc", max_size=150))
def test_bit_vector_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)
    prefix = pattern[:WORD_BITS]
    patterns, texts = (
        np.array([[*s.encode()]]) for s in (prefix.ljust(WORD_BITS, "a"), text)
    )
    assert substring_distances(
        patterns, np.array([len(prefix)]), texts
    ) == reference_edit_distance(prefix, text)


@pytest.mark.parametrize("rate", [0, 0.01, 0.1, 0.25])
def test_finds_all_matches_within_max_edit_distance(rate):
    rng = Random(rate)

    def random_string(size):
        return "".join(rng.choices("abš", k=size))

    def random_padding():
        return random_string(rng.choice([0, 30]))

    def apply_random_edits(item):
        for _ in range(rng.randint(0, int(1.6 * rate * len(item)) + 1)):
            pos = rng.randrange(len(item))
            item = (
                item[:pos]
                + random_string(rng.randint(0, 1))
                + item[pos + rng.randint(0, 1) :]
            )
        return item

    items = [random_string(size) for size in (12, 64, 65, 230)] + ["ab" * 20]
    texts = [
        random_padding() + apply_random_edits(item) + random_padding()
        for item in items * 20
    ]
    distances = [
        [reference_edit_distance(item, text) for item in items] for text in texts
    ]
    assert PassageMatcher(items, rate, min_chars=1).search(texts) == [
        {
            i: distance
            for i, distance in enumerate(row)
            if distance <= rate * len(items[i])
        }
        for row in distances
    ]


def make_benchmark(spark, rows):
    return make_dataframe(spark, rows, "item_id long, text string")


@pytest.mark.parametrize("block_chars", [10_000, 60])
def test_flags_contamination_despite_case_punctuation_and_small_edits(
    spark, block_chars
):
    texts = [
        f"{random_text(1, 50)} {QUESTION} {random_text(2, 50)}",
        QUESTION.upper().replace(" ", "!\n"),
        QUESTION.replace("ten", "two"),
        QUESTION[:50],
        "Yes!",
        "Yes, it does.",
    ]
    benchmark_df = make_benchmark(
        spark, [(7, QUESTION), (8, QUESTION), (9, "yes"), (10, random_text(3, 8))]
    )
    result = flag_contaminated(
        make_documents(spark, enumerate(texts)), benchmark_df, block_chars=block_chars
    )
    assert sorted(collect_rows(result)) == [
        *[
            (0, True, 2, 7, 0),
            (1, True, 2, 7, 0),
            (2, True, 2, 7, 2),
            (3, False, 0, None, None),
        ],
        *[(4, True, 1, 9, 0), (5, False, 0, None, None)],
    ]


def test_handles_edge_case_rows(spark):
    suffix = LONG_TEXT[-200:]
    benchmark_df = make_benchmark(
        spark,
        [(1, None), (2, " ?"), (3, suffix), (3, suffix), (None, random_text(1, 30))],
    )
    assert row_multiset(
        flag_contaminated(make_edge_case_documents(spark), benchmark_df)
    ) == Counter(
        [
            *[(doc_id, False, 0, None, None) for doc_id in (1, 2, 3, 4, None)],
            *[(doc_id, True, 1, None, 0) for doc_id in (4, 4, None)],
            *[(doc_id, True, 1, 3, 0) for doc_id in (5, 6)],
        ]
    )
