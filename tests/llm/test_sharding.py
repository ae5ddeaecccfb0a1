"""Test that shards are complete, balanced and numbered without gaps."""

from collections import Counter, defaultdict
from random import Random

import pytest

from rollbook.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.support import row_multiset, executed_plan, collect_rows, settings


def shard_sizes(sharded_df) -> Counter:
    """Check row sizes and slot contiguity, then return the size of each shard in bytes."""
    slots_by_shard = defaultdict(list)
    sizes = Counter()
    for text, size, shard, slot in collect_rows(
        sharded_df.select("text", "size", "shard", "slot")
    ):
        assert size == len((text or "").encode()) + 1
        slots_by_shard[shard].append(slot)
        sizes[shard] += size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sizes


def make_corpus(hot_share: float) -> list[tuple]:
    rng = Random(1)
    keys = (
        60 if rng.random() < hot_share else rng.randrange(9_000) for _ in range(20_000)
    )
    return [(doc_id, f"{key}" + "é" * (key % 100)) for doc_id, key in enumerate(keys)]


@pytest.mark.parametrize(("hot_share", "tolerance"), [(0, 0.01), (1 / 3, 0.01), (1, 0)])
def test_shard_sizes_are_within_tolerance_regardless_of_partitioning(
    spark, hot_share, tolerance
):
    docs_df = make_documents(spark, make_corpus(hot_share))
    sharded_df = assign_shards(docs_df, 7, tolerance)
    sizes = shard_sizes(sharded_df)
    mean_size = sizes.total() / 7
    assert all(
        abs(sizes[shard] - mean_size) <= max(tolerance * mean_size, 203)
        for shard in range(7)
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "30"}):
        assert row_multiset(
            assign_shards(docs_df.repartition(5), 7, tolerance)
        ) == row_multiset(sharded_df)


def test_small_duplicate_groups_are_colocated_with_single_shuffle(spark):
    sharded_df = assign_shards(make_documents(spark, make_corpus(0)), 4)
    assignments = set(collect_rows(sharded_df.select("text", "shard")))
    assert len(assignments) == len(dict(assignments))
    assert (
        executed_plan(sharded_df).split("== Initial Plan ==")[0].count("Exchange") == 1
    )


def test_write_shards_preserves_edge_case_rows(spark, output):
    sharded_df = write_shards(make_edge_case_documents(spark), output)
    shard_sizes(sharded_df)
    assert row_multiset(sharded_df.select("doc_id", "text", "part")) == Counter(
        (*row, "extra") for row in EDGE_CASE_ROWS
    )


def test_empty_input_and_single_shard(spark):
    assert assign_shards(make_documents(spark, [])).isEmpty()
    assert shard_sizes(
        assign_shards(make_documents(spark, [(1, "a"), (2, None)]), 1)
    ) == {0: 3}
