"""Near-duplicate detection with SetSketch: LSH banding, likelihood filtering, exact verification.

Documents with identical shingle sets collapse into one node. Nodes that match on a band of
registers share a bucket. Every similar pair in a bucket ends up in the same connected component,
without expanding any bucket into all of its pairs:

1. Compare each member with its bucket's leader. This takes linear time and resolves almost all
   buckets, regardless of size, because near duplicates resemble their most representative member.
2. In buckets that still span multiple components, count the shingles each member shares with other
   components. Prune members with too few for a match, such as those that only quote one passage.
3. Compare the remaining candidates exactly, in bounded-size tiles that emit only component labels.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftleft,
    struct,
    substring,
    when,
    xxhash64,
)

from rollbook.llm import ragged
from rollbook.llm.documents import (
    document_key,
    select_keyed_texts,
    map_batches,
    map_texts,
    build_doc_id_prefilter,
    slice_texts,
    sanitise_text,
    drop_duplicate_documents,
)
from rollbook.llm.set_sketch import (
    NUM_REGISTERS,
    JointEstimate,
    count_shared_bands,
    sketch_sets,
)
from rollbook.llm.shingles import (
    overlap_matrix,
    pairwise_overlaps,
    set_digests,
    shingle_sets,
    meets_jaccard_threshold,
)
from rollbook.operators.components import connected_components, label_small_graph
from rollbook.operators.joins import skew_join
from rollbook.sources.workspace import materialize

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
# With 32 bands of 4, a pair with similarity 0.75 shares no bucket about 1 time in 200,000.
BAND_REGISTERS = 4

# Skip exact verification only if a pair's sketches make reaching the threshold this unlikely.
_FALSE_NEGATIVE_RATE = 1e-9
# Target shingles per block (two blocks per tile), and the minimum size counted for each set.
_BLOCK_SHINGLES, _LEAST_SHINGLES = 2**17, 256
# Bit width of a node id, sufficient for up to four million partitions.
_NODE_BITS = 55
_COMPARISON_COLUMNS = ("size", "registers", "shingles")


def find_near_duplicates(
    docs: DataFrame,
    threshold_pct: int = SIMILARITY_PERCENT,
    shingle_size: int = SHINGLE_WORDS,
    band_size: int = BAND_REGISTERS,
) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least ``threshold_pct`` percent.

    Shingles are ``shingle_size`` consecutive words, split on ASCII whitespace with A-Z lowercased.
    Use a smaller ``band_size`` for lower thresholds. For each input row, returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id in its group), the ``kept`` flag,
    ``group_size`` (in rows) and ``doc_key``.

    Null texts and texts with no words never match. A row with a null id is kept only if its group
    has no non-null id. Duplicate rows get the same result. Other columns are ignored, and empty
    input produces empty output.
    """
    if not (
        0 < threshold_pct <= 100 and shingle_size > 0 and 0 < band_size <= NUM_REGISTERS
    ):
        raise ValueError("the similarity, shingle width or band size is out of range")
    sketches = materialize(_sketch_documents(docs, shingle_size, band_size))
    nodes = materialize(
        sketches.filter(col("size") > 0)
        .groupBy("digest", "registers")
        .agg(F.min("doc_key"), F.max("pull"), count("*"))
        .toDF("digest", "registers", "doc_key", "pull", "copies")
        .withColumn("node", monotonically_increasing_id())
    )
    members = materialize(_bucket_members(nodes, band_size))
    member_sets = materialize(_load_shingle_sets(docs, nodes, members, shingle_size))

    components = connected_components(_links_to_leaders(member_sets, threshold_pct))
    large_bucket_nodes = member_sets.filter("in_crowd").select(
        "node", "size", "shingles"
    )
    unresolved = materialize(
        large_bucket_nodes.join(_nodes_in_mixed_buckets(members, components), "node")
    )
    candidates = materialize(
        _filter_cross_component_shingles(unresolved, threshold_pct)
    )
    if not candidates.isEmpty():
        components = connected_components(
            components.union(_find_links_within_tiles(candidates, threshold_pct))
        )

    labelled = _with_component_labels(nodes.drop("registers"), components)
    groups = labelled.groupBy("component").agg(
        F.min("doc_key").alias("keeper"), F.sum("copies").alias("group_size")
    )
    digest_groups = skew_join(
        labelled.select("digest", "component"), groups, ["component"]
    )
    canonical_key = coalesce("keeper", "doc_key")
    return skew_join(sketches, digest_groups, ["digest"], "left").select(
        "doc_key.doc_id",
        col("size").alias("n_shingles"),
        canonical_key["doc_id"].alias("component_id"),
        (col("doc_key") == canonical_key).alias("kept"),
        coalesce("group_size", lit(1)).alias("group_size"),
        "doc_key",
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` group, preserving all columns.

    Identical rows are deduplicated too.
    """
    needs_dedup = (col("group_size") > 1) | (col("n_shingles") == 0)
    keep_flags = (
        find_near_duplicates(docs, **options)
        .filter(needs_dedup)
        .select("doc_key", "kept")
    )
    return drop_duplicate_documents(docs, materialize(keep_flags))


def _sketch_documents(docs: DataFrame, shingle_size: int, band_size: int) -> DataFrame:
    """Compute the ``size``, ``digest``, ``registers`` and ``pull`` of each row's shingle set.

    ``pull`` is the leader selection score: the number of bands shared with other sets in the same
    batch. In a large group of near duplicates, the most representative one scores highest. The
    score only affects performance.
    """

    def sketch_batch(texts: pa.Array) -> Iterator[list]:
        sizes, digests, sketches = [], [], []
        for shingles, offsets in (
            shingle_sets(chunk, shingle_size) for chunk in slice_texts(texts)
        ):
            sizes += np.diff(offsets).tolist()
            digests += set_digests(shingles, offsets)
            sketches.append(sketch_sets(shingles, offsets))
        registers = np.concatenate(sketches)
        packed_registers = ragged.binary_array(
            registers.ravel(), np.arange(len(texts) + 1) * NUM_REGISTERS
        )
        yield [
            sizes,
            digests,
            packed_registers,
            count_shared_bands(registers, band_size),
        ]

    output_schema = "size long, digest binary, registers binary, pull int"
    return map_batches(
        docs.select(document_key(), sanitise_text()),
        ["text"],
        sketch_batch,
        output_schema,
    )


def _bucket_members(nodes: DataFrame, band_size: int) -> DataFrame:
    """Return one row per ``node`` in each multi-member ``bucket``, with the bucket's ``leader``.

    ``in_crowd`` flags buckets with more than two members, which have pairs that exclude the leader.
    """
    band_starts = range(1, 2 * (NUM_REGISTERS - band_size) + 2, 2 * band_size)
    band_hashes = [
        xxhash64(lit(pos), substring("registers", pos, 2 * band_size))
        for pos in band_starts
    ]
    banded = nodes.withColumn("bucket", explode(array(*band_hashes)))
    # Pack (pull, node) into one sortable long to avoid a sort-based aggregation.
    leader_priority = shiftleft(col("pull").cast("long"), _NODE_BITS) + col("node")
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(
            (F.max(leader_priority) % 2**_NODE_BITS).alias("leader"),
            count("*").alias("members"),
        )
        .filter(col("members") > 1)
        .select("bucket", "leader", (col("members") > 2).alias("in_crowd"))
    )
    memberships = banded.select("bucket", "node", "doc_key.doc_id")
    return skew_join(memberships.hint("merge"), shared_buckets, ["bucket"])


def _load_shingle_sets(
    docs: DataFrame, nodes: DataFrame, members: DataFrame, shingle_size: int
) -> DataFrame:
    """Recompute each member's ``shingles`` and ``size``, and add ``leaders`` and ``registers``."""

    def compute_shingles(texts: pa.Array) -> list:
        shingles, offsets = shingle_sets(texts, shingle_size)
        return [np.diff(offsets), ragged.list_array(shingles.view(np.int64), offsets)]

    texts = select_keyed_texts(docs.filter(build_doc_id_prefilter(members)))
    node_leaders = members.groupBy("node").agg(
        collect_set("leader").alias("leaders"), F.max("in_crowd").alias("in_crowd")
    )
    is_first_row = row_number().over(W.partitionBy("doc_key").orderBy("doc_key")) == 1
    return (
        map_texts(texts, compute_shingles, "size long, shingles array<long>")
        .withColumn("first_row", is_first_row)
        .filter("first_row")
        .join(nodes.join(node_leaders, "node"), "doc_key")
        .select("node", "leaders", "in_crowd", *_COMPARISON_COLUMNS)
    )


def _links_to_leaders(member_sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return member-to-leader edges, prefiltered by sketch estimate and then verified exactly."""

    def verify_pairs(*columns: pa.Array) -> Iterator[list]:
        sizes = [column.to_numpy() for column in columns[0::3]]
        sketches = (
            ragged.flat_bytes(column)[0].view("<u2") for column in columns[1::3]
        )
        estimate = JointEstimate(
            *(sketch.reshape(-1, NUM_REGISTERS) for sketch in sketches), *sizes
        )
        is_candidate = estimate.may_reach(threshold_pct / 100, _FALSE_NEGATIVE_RATE)
        overlaps = np.zeros(len(is_candidate), np.int64)
        overlaps[is_candidate] = pairwise_overlaps(
            *(column.filter(is_candidate) for column in columns[2::3])
        )
        yield [meets_jaccard_threshold(overlaps, *sizes, threshold_pct)]

    members = member_sets.select(
        "node", explode("leaders").alias("leader"), *_COMPARISON_COLUMNS
    )
    members = members.filter(col("node") != col("leader"))
    leaders = member_sets.filter(array_contains("leaders", col("node"))).select(
        "node", *_COMPARISON_COLUMNS
    )
    leaders = leaders.toDF(
        "leader", *(f"leader_{name}" for name in _COMPARISON_COLUMNS)
    )
    input_columns = [*_COMPARISON_COLUMNS, *leaders.columns[1:]]
    pairs = map_batches(
        skew_join(members, leaders, ["leader"]),
        input_columns,
        verify_pairs,
        "linked boolean",
    )
    return pairs.filter("linked").drop("linked")


def _with_component_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(components, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _has_multiple_components() -> Column:
    return F.min("component") < F.max("component")


def _nodes_in_mixed_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the nodes in buckets that span multiple components and may be missing an edge.

    ``mixed_under`` lists the leaders of those buckets.
    """
    labelled = _with_component_labels(members.filter("in_crowd"), components)
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg(_has_multiple_components().alias("mixed"))
        .filter("mixed")
    )
    return (
        skew_join(labelled, mixed_buckets, ["bucket"], "semi")
        .groupBy("node")
        .agg(
            F.min("component").alias("component"),
            collect_set("leader").alias("mixed_under"),
        )
    )


def _filter_cross_component_shingles(nodes: DataFrame, threshold_pct: int) -> DataFrame:
    """Keep only cross-component ``shingles``, and drop nodes with too few to meet the threshold."""
    node_shingles = nodes.select(
        "node", "component", explode("shingles").alias("shingle")
    )
    shared_shingles = (
        node_shingles.groupBy("shingle")
        .agg(_has_multiple_components().alias("mixed"))
        .filter("mixed")
    )
    return (
        skew_join(
            node_shingles.drop("component"),
            shared_shingles.hint("merge"),
            ["shingle"],
            "semi",
        )
        .groupBy("node")
        .agg(collect_list("shingle").alias("shingles"))
        .join(nodes.drop("shingles"), "node")
        .filter(100 * F.size("shingles").cast("long") >= threshold_pct * col("size"))
    )


def _find_links_within_tiles(candidates: DataFrame, threshold_pct: int) -> DataFrame:
    """Return edges connecting all similar nodes that share a leader but not a component.

    Buckets with the same leader overlap heavily, so they are searched as a single group.
    """

    def label_tile(tile: pa.Table) -> pa.Table:
        node, component, size = (
            tile[name].to_numpy() for name in ("node", "component", "size")
        )
        overlaps = overlap_matrix(tile["shingles"].combine_chunks())
        is_similar = meets_jaccard_threshold(
            overlaps, size[:, None], size, threshold_pct
        )
        a, b = np.nonzero(is_similar & (component[:, None] < component))
        return label_small_graph(pa.table({"a": node[a], "b": node[b]}))

    groups = candidates.withColumn("leader", explode("mixed_under")).drop("mixed_under")
    tiles = _replicate_to_tiles(_assign_blocks(groups, threshold_pct)).groupBy(
        "leader", "low", "high"
    )
    return tiles.applyInArrow(label_tile, "node long, component long")


def _assign_blocks(groups: DataFrame, threshold_pct: int) -> DataFrame:
    """Assign each node to a ``block`` within its ``leader`` group.

    ``meets`` is the number of blocks to compare it with. The group's largest component gets the
    last blocks, which need not be compared with each other. Nodes are dropped if they have too few
    cross-component shingles to match even the group's smallest set.
    """
    weight = F.sum(greatest("size", lit(_LEAST_SHINGLES))).alias("weight")
    block_plans = (
        groups.groupBy("leader", "component")
        .agg(weight, F.min("size").alias("smallest"))
        .groupBy("leader")
        .agg(
            F.min("smallest").alias("smallest"),
            max_by("component", struct("weight", "component")).alias("largest"),
            ceil((F.sum("weight") - F.max("weight")) / _BLOCK_SHINGLES).alias(
                "first_blocks"
            ),
            ceil(F.max("weight") / _BLOCK_SHINGLES).alias("last_blocks"),
        )
        .filter(col("first_blocks") > 0)
    )
    n_first = col("first_blocks")
    n_last = col("last_blocks")
    node_hash = xxhash64("node")
    in_largest = col("component") == col("largest")
    n_shared = F.size("shingles").cast("long")
    block = when(in_largest, n_first + pmod(node_hash, n_last)).otherwise(
        pmod(node_hash, n_first)
    )
    n_blocks_to_compare = when(in_largest, n_first).otherwise(n_first + n_last)
    return (
        skew_join(groups, block_plans, ["leader"])
        .filter(
            meets_jaccard_threshold(
                n_shared, col("size"), col("smallest"), threshold_pct
            )
        )
        .select(
            *groups.columns, block.alias("block"), n_blocks_to_compare.alias("meets")
        )
    )


def _replicate_to_tiles(block_assignments: DataFrame) -> DataFrame:
    """Replicate each row once for every other block it must be compared with."""
    return (
        block_assignments.withColumn(
            "other", explode(sequence(lit(0), col("meets") - 1))
        )
        .filter(col("other") != col("block"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )
