"""Test the theoretical properties of set sketches, and near-duplicate detection against brute force."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from rollbook.llm import near_dedup, ragged
from rollbook.llm.near_dedup import find_near_duplicates
from rollbook.llm.set_sketch import JointEstimate, sketch_sets
from tests.llm.corpus import make_documents, make_edge_case_documents, random_text
from tests.support import CLUSTER_LIKE_CONFIG, row_multiset, collect_rows, settings


def make_sketches(sets):
    return sketch_sets(
        np.concatenate(sets),
        ragged.lengths_to_offsets([len(elements) for elements in sets]),
    )


def random_sets(count, size):
    return np.random.default_rng(size).integers(0, 2**64, (count, size), np.uint64)


def test_union_sketch_equals_elementwise_max_of_sketches():
    (elements,) = random_sets(1, 5_000)
    *subset_sketches, union_sketch = make_sketches(
        [elements[:0], elements[:1], elements[1:40], elements[30:], elements]
    )
    assert (
        not subset_sketches[0].any()
        and (np.max(subset_sketches, axis=0) == union_sketch).all()
    )


@pytest.mark.parametrize(
    ("left", "right", "union"), [(70, 70, 80), (30, 40, 40), (450, 675, 900)]
)
def test_joint_estimate_is_accurate_and_prunes_only_dissimilar_pairs(
    left, right, union
):
    sets = random_sets(300, union)
    jaccard = (left + right - union) / union
    left_sketches = make_sketches(list(sets[:, :left]))
    right_sketches = make_sketches(list(sets[:, -right:]))
    estimate = JointEstimate(
        left_sketches, right_sketches, np.full(300, left), np.full(300, right)
    )
    assert (left_sketches == right_sketches).mean() == pytest.approx(jaccard, abs=0.01)
    assert np.abs(estimate.most_likely() - jaccard).mean() < 0.04
    assert set(estimate.may_reach(0.75, risk=1e-9)) == {jaccard >= 0.75}


def brute_force_near_duplicates(rows):
    shingles = {}
    for doc_id, text in rows:
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group), len(group))
        for doc_id, group in groups.items()
    ]


def make_near_duplicate_corpus():
    """Build rows with clusters near the similarity threshold, a long chain, a shared passage and short texts."""
    rng, texts = Random(1), []
    for seed, cluster_size in ((1, 120), (2, 12), (3, 3)):
        for _ in range(cluster_size):
            words = random_text(seed, 100).split()
            for i in rng.sample(range(100), rng.randint(1, 4)):
                words[i] = rng.choice(["one", "two"])
            texts.append(" ".join(words))
    chain_words = random_text(4, 400).split()
    texts += [" ".join(chain_words[i : i + 74]) for i in range(0, 320, 10)]
    texts += [
        f"{random_text(100 + n, rng.randint(5, 60))} {random_text(5, 60)}"
        for n in range(80)
    ]
    texts += ["a b", "A\tB ", "b a", "a b c d e", "É", "é", ""]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


def test_groups_match_brute_force(spark):
    rows = make_near_duplicate_corpus()
    result_df = find_near_duplicates(make_documents(spark, rows)).drop("doc_key")
    assert sorted(collect_rows(result_df)) == sorted(brute_force_near_duplicates(rows))


def test_small_blocks_find_all_groups_without_leader_edges(spark, monkeypatch):
    empty_edges_df = spark.range(0).selectExpr("id AS node", "id AS leader")
    monkeypatch.setattr(near_dedup, "_links_to_leaders", lambda *_: empty_edges_df)
    monkeypatch.setattr(near_dedup, "_BLOCK_SHINGLES", 4_000)
    rows = make_near_duplicate_corpus()
    with settings(spark, CLUSTER_LIKE_CONFIG):
        result = collect_rows(
            find_near_duplicates(make_documents(spark, rows)).drop("doc_key")
        )
    assert sorted(result) == sorted(brute_force_near_duplicates(rows))


def test_edge_case_rows(spark):
    assert row_multiset(
        find_near_duplicates(make_edge_case_documents(spark)).drop("doc_key")
    ) == Counter(
        [
            *[(doc_id, 0, doc_id, True, 1) for doc_id in (1, 2, 3)],
            *[(4, 26, 4, True, 3), (4, 26, 4, True, 3), (None, 26, 4, False, 3)],
            *[(4, 26, 4, True, 1), (None, 26, None, True, 1)],
            *[(5, 149_996, 5, True, 2), (6, 149_996, 5, False, 2)],
        ]
    )
