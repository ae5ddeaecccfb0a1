"""Test connected components against a depth-first search, with and without contraction passes."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from rollbook.operators import components
from rollbook.operators.tasks import TASK_ROWS
from rollbook.plans.school.duplicates import student_identity_clusters
from tests.support import assert_matches_sql, make_dataframe, collect_rows


def reference_component_labels(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        if a != b and None not in (a, b):
            neighbours[a].add(b)
            neighbours[b].add(a)
    labels = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in labels:
                labels[node] = start
                frontier += neighbours[node]
    return sorted(labels.items())


@pytest.mark.parametrize("task_rows", [TASK_ROWS, 40])
def test_components_match_reference_for_chains_stars_and_edge_cases(spark, task_rows):
    rng = Random(1)
    chain = list(pairwise(rng.sample(range(1_000, 5_000), 300)))
    star = [(9_000, leaf) for leaf in range(8_900, 9_100)]
    random_edges = [
        (rng.randrange(-90, 90), rng.randrange(-90, 90)) for _ in range(110)
    ]
    edges = (
        chain
        + star
        + random_edges
        + [(7_000, 7_000), (7_001, None), (2**62, -(2**62))]
        + chain[:9]
    )
    result_df = components.connected_components(
        make_dataframe(spark, edges, "a long, b long"), task_rows
    )
    assert sorted(collect_rows(result_df)) == reference_component_labels(edges)


def test_long_chain_needs_few_contraction_passes(spark, monkeypatch):
    seeds = []
    original_lowest_neighbours = components._lowest_neighbours
    monkeypatch.setattr(
        components,
        "_lowest_neighbours",
        lambda edges, seed: seeds.append(seed)
        or original_lowest_neighbours(edges, seed),
    )
    chain_df = spark.range(20_000).selectExpr("id", "id + 1 AS next")
    result_df = components.connected_components(chain_df, task_rows=4_000)
    assert collect_rows(result_df.groupBy("component").count()) == [(0, 20_001)]
    assert 1 < len(seeds) <= 6


def test_identity_clusters_match_sql_when_graph_exceeds_single_task_limit(
    spark, sample
):
    clusters_df = student_identity_clusters(spark, sample, task_rows=20)
    assert assert_matches_sql(student_identity_clusters, clusters_df, sample)
