"""Test the GRU against finite differences and a reference loop, and scores against unigram counts."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rollbook.llm import ragged
from rollbook.llm.gru import CLASS_SIZE, END_UNIT, NUM_UNITS, Network
from rollbook.llm.language_model import score_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    random_text,
)


@pytest.fixture(scope="module")
def network() -> Network:
    return Network(5, np.random.default_rng(1).normal(0, 0.7, len(Network(5).flat)))


def reference_log_likelihood(network: Network, units) -> float:
    """Compute the log-likelihood of concatenated documents directly from the GRU equations."""
    total, prev_unit = 0.0, END_UNIT
    for unit in units:
        if prev_unit == END_UNIT:
            state = np.zeros(network.hidden)
        input_proj = (
            network.input @ np.append(network.embedding[prev_unit], 1)
        ).reshape(3, -1)
        hidden_proj = (network.recurrent @ state).reshape(3, -1)
        reset, update = 1 / (1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2])))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, index_in_class = divmod(unit, CLASS_SIZE)
        for weights, target in (
            (network.to_class, class_id),
            (network.to_unit[class_id], index_in_class),
        ):
            exp_logits = np.exp(weights @ np.append(state, 1))
            total += math.log(exp_logits[target] / exp_logits.sum())
        prev_unit = unit
    return total


def test_hidden_state_persists_across_windows_until_document_end(network):
    rng = np.random.default_rng(2)
    docs = [
        np.append(rng.integers(1, NUM_UNITS, size), END_UNIT)
        for size in (3, 0, 6_000, 900, 3)
    ]
    scores = network.log_likelihoods(
        np.concatenate(docs), ragged.lengths_to_offsets([*map(len, docs)])
    )
    assert scores == pytest.approx(
        [reference_log_likelihood(network, doc) for doc in docs]
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(3)
    targets = rng.integers(1, NUM_UNITS, (7, 3))
    targets[3, 1] = END_UNIT
    inputs = np.vstack([[END_UNIT] * 3, targets[:-1]])
    gradient, _ = network.gradient(inputs, targets, np.zeros((network.hidden, 3)))

    def loss(params):
        return (
            -sum(
                reference_log_likelihood(Network(5, params), sequence)
                for sequence in targets.T
            )
            / targets.size
        )

    for param_name in ("embedding", "input", "recurrent", "to_class", "to_unit"):
        step = Network(5, np.zeros_like(network.flat))
        getattr(step, param_name)[:] = rng.normal(
            0, 1e-6, getattr(step, param_name).shape
        )
        central_difference = (
            loss(network.flat + step.flat) - loss(network.flat - step.flat)
        ) / 2
        assert gradient @ step.flat == pytest.approx(
            central_difference, rel=1e-4
        ), param_name


def reference_unigram_scores(rows, is_held_out):
    tokenized_docs = [
        [*(text or "").encode().lower().split(), None] for _, text in rows
    ]
    training_docs = (
        tokens
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if not is_held_out(doc_id)
    )
    counts = Counter(token for tokens in training_docs for token in tokens)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    return Counter(
        (
            *(
                doc_id,
                is_held_out(doc_id),
                len(tokens),
                sum(token in counts for token in tokens),
            ),
            counts.total(),
            round(
                math.fsum(
                    math.log10((counts[token] + 0.5) / smoothed_total)
                    for token in tokens
                ),
                3,
            ),
        )
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
    )


def extract_unigram_scores(scores) -> Counter:
    return Counter((*row[:5], round(row.base_score, 3)) for row in scores)


def test_model_learns_word_order_unlike_unigram_baseline(spark):
    rng = Random(1)

    def make_sentences():
        topics = rng.choices(range(20), k=15)
        return " ".join(
            f"The w{topic} {random_text(rng.randrange(99), 1)} likes v{topic} ."
            for topic in topics
        )

    rows = [(doc_id, make_sentences()) for doc_id in range(1_000)]
    rows.append((-1, " ".join(sorted(rows[0][1].split(), key=lambda _: rng.random()))))
    rows.append((-2, "words never seen"))
    docs_df = make_documents(spark, rows)
    scores = score_documents(
        docs_df, col("doc_id") < 50, rounds=2, common_words=60
    ).collect()
    assert extract_unigram_scores(scores) == reference_unigram_scores(
        rows, lambda doc_id: doc_id < 50
    )
    by_id = {row.doc_id: row for row in scores}
    assert all(
        by_id[doc_id].score > 0.7 * by_id[doc_id].base_score for doc_id in range(50)
    )
    assert by_id[-1].score < by_id[-1].base_score == pytest.approx(by_id[0].base_score)


def test_edge_case_rows(spark):
    scores = score_documents(
        make_edge_case_documents(spark), col("doc_id") > 4, rounds=1
    ).collect()
    assert extract_unigram_scores(scores) == reference_unigram_scores(
        EDGE_CASE_ROWS, lambda doc_id: (doc_id or 0) > 4
    )
    assert all(-math.inf < row.score < 0 for row in scores)


@pytest.mark.parametrize("rows", [[], [(1, "a b"), (2, None)]])
def test_empty_training_set(spark, rows):
    scores = score_documents(make_documents(spark, rows), lit(True), rounds=1).collect()
    assert extract_unigram_scores(scores) == reference_unigram_scores(
        rows, lambda _: True
    )
    assert all(-math.inf < row.score < 0 for row in scores)
