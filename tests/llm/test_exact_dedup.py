"""Tests for each comparison stage of exact deduplication."""

from collections import Counter

from rollbook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import make_documents, make_edge_case_documents
from tests.support import CLUSTER_LIKE_CONFIG, row_multiset, collect_rows, settings


def run_exact_dedup(docs_df, **options):
    return find_exact_duplicates(docs_df, **options).drop("doc_key")


def test_distinguishes_texts_at_each_stage(spark):
    texts = ["a  b\t\nc", "a b c", "a\x0b\x0cb\rc"]
    texts += ["a b d", "x b c", "a b c ", "A b c", "a\xa0b c"]
    with settings(spark, CLUSTER_LIKE_CONFIG):
        result = sorted(
            collect_rows(
                run_exact_dedup(make_documents(spark, enumerate(texts)), prefix_chars=3)
            )
        )
    assert result == [
        *[(0, 0, 3, True), (1, 0, 3, False), (2, 0, 3, False)],
        *[(doc_id, doc_id, 1, True) for doc_id in range(3, 8)],
    ]


def test_handles_skew_from_heavily_duplicated_text(spark):
    rows = [(n, "hot" if n % 3 == 1 else f"text {n}") for n in range(9_000)]
    expected = [
        (n, 1, 3_000, n == 1) if n % 3 == 1 else (n, n, 1, True) for n in range(9_000)
    ]
    assert (
        sorted(collect_rows(run_exact_dedup(make_documents(spark, rows)))) == expected
    )


def test_handles_edge_case_rows(spark):
    assert row_multiset(run_exact_dedup(make_edge_case_documents(spark))) == Counter(
        [
            *[(1, 1, 2, True), (2, 1, 2, False), (3, 3, 1, True)],
            *[(4, 4, 3, True), (4, 4, 3, True), (None, 4, 3, False)],
            *[
                (4, 4, 1, True),
                (None, None, 1, True),
                (5, 5, 2, True),
                (6, 5, 2, False),
            ],
        ]
    )


def test_handles_empty_input(spark):
    assert drop_exact_duplicates(make_documents(spark, [])).isEmpty()
