"""Test the block-max index against a full scan, and scores on held-out texts. The insults are made up."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm import ragged
from rollbook.llm.block_max import BlockMaxIndex, SparseRows
from rollbook.llm.toxicity import (
    ToxicitySettings,
    isotonic_regression,
    score_toxicity,
    tf_idf,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import make_dataframe

INSULTS = ["gronk", "blatherer", "snivet", "wuzzock"]


@given(
    st.integers(0, 10_000), st.integers(0, 400), st.integers(1, 9), st.integers(1, 20)
)
def test_index_top_k_matches_full_scan(seed, num_rows, block_size, k):
    rng = np.random.default_rng(seed)
    # Use small integer weights to produce many ties.
    query, *rows = (
        rng.integers(1, 4, (num_rows + 1, 12))
        * (rng.random((num_rows + 1, 12)) < 0.25)
        * 1.0
    )
    matrix = np.reshape(rows, (num_rows, 12))
    offsets = ragged.lengths_to_offsets((matrix > 0).sum(axis=1))
    sparse_rows = SparseRows(matrix.nonzero()[1], matrix[matrix > 0], offsets)
    index = BlockMaxIndex(sparse_rows, 12, block_size)
    top_k = index.nearest(query.nonzero()[0], query[query > 0], k)
    expected = sorted(
        (-product, row) for row, product in enumerate(matrix @ query) if product
    )
    assert [(-product, row) for row, product in zip(*top_k)] == expected[:k]


def test_tf_idf_vectors_are_l2_normalised():
    vectors = tf_idf(
        pa.array([[0, 1], [], [1]]), pa.array([[1, 1], [], [9]]), np.array([3.0, 4.0])
    )
    assert vectors.weights == pytest.approx([0.6, 0.8, 1])


def test_isotonic_regression_pools_adjacent_violators():
    assert isotonic_regression([0.1, 0.6, 0.2, 0.9], [1, 1, 3, 1]) == pytest.approx(
        [0.1, 0.3, 0.3, 0.9]
    )


def make_labels(spark, rows):
    return make_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    "settings",
    [ToxicitySettings(), ToxicitySettings(max_examples=400, max_postings=300)],
)
def test_held_out_texts_are_classified_with_evidence(spark, settings):
    rng = Random(1)

    def make_text(doc_id):
        insults = rng.choices(INSULTS, k=2 * (doc_id % 8 == 0))
        return " ".join([random_text(doc_id, 60), *insults, random_text(-doc_id, 40)])

    rows = [(doc_id, make_text(doc_id)) for doc_id in range(800)]
    rows += [(800, LONG_TEXT + " “GRONKS”!"), (801, None), (808, rows[0][1])]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(600)]
    labels += [(None, 1), (601, None), (9_999, 1), (0, 1)]
    scores = score_toxicity(
        make_documents(spark, rows), make_labels(spark, labels), settings
    ).collect()
    assert len(scores) == len(rows)
    for row in scores:
        if row.doc_id % 8:
            assert row.score < 0.05
        else:
            assert row.score > 0.8 and len(row.evidence) == 3
            assert all(
                neighbour.doc_id < 600 and neighbour.toxic for neighbour in row.evidence
            )
    assert len({row.score for row in scores if row.doc_id in (0, 808)}) == 1


@pytest.mark.parametrize(
    ("known", "score"), [([], 0), ([(1, 1), (4, 0), (5, None)], 1 / 4)]
)
def test_edge_case_rows_fall_back_to_toxic_base_rate(spark, known, score):
    scores = score_toxicity(
        make_edge_case_documents(spark), make_labels(spark, known)
    ).collect()
    assert [(row.score, row.evidence) for row in scores] == [(score, [])] * len(
        EDGE_CASE_ROWS
    )
