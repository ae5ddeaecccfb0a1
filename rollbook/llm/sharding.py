"""Size-balanced sharding using histogram sort (Kalé and Krishnan, 1993).

Documents are sorted by text hash and then id hash, which interleaves sources and keeps duplicate
texts adjacent. Each pass over a narrow key table counts the exact bytes below a set of probes, and
the next pass refines the probes wherever a splitter is still too far from its target. The full
documents are shuffled only once, after all splitters are known.

A shard can be far too large for one task, so additional splitters divide it into partitions. The
histogram also gives each partition's row offset, so a shard's rows can be numbered without moving
them to a single partition.
"""

import math
from bisect import bisect_right
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    floor,
    get,
    left,
    lit,
    lpad,
    octet_length,
    row_number,
    split,
    substring,
    when,
    xxhash64,
)

from rollbook.llm.documents import unique_column_name
from rollbook.session import SHUFFLE_PARTITIONS
from rollbook.sources.tables import publish
from rollbook.sources.workspace import materialize

DEFAULT_NUM_SHARDS = 16
TOLERANCE = 0.01
PARTITION_BYTES = 2**30

# Keys are hexadecimal. Each pass extends the prefix by two digits (256 probes per unresolved
# range), or by one digit if the total number of probes would exceed this threshold.
_PROBE_THRESHOLD = 2**16
_MAX_KEY_SENTINEL = "G"


class Splitter(NamedTuple):
    """A boundary key with the exact number of bytes and rows that sort below it."""

    key: str
    bytes_below: int
    rows_below: int


class _KeyRange(NamedTuple):
    """The key range between two adjacent probes, starting at ``lower.key``."""

    lower: Splitter
    upper: Splitter
    last_key: str


def assign_shards(
    docs: DataFrame, num_shards: int = DEFAULT_NUM_SHARDS, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (a contiguous, zero-based index within the shard).

    The size is the text's UTF-8 byte length plus 1. Every shard is within ``tolerance`` of the mean
    size, or within one document of it, whichever is larger. Duplicate texts go to the same shard
    unless the tolerance forces a boundary between them.

    A null text has size 1, and a null id is treated like any other id. Duplicate rows get adjacent
    slots in one shard and count as one document for the bound above. Small inputs can leave shards
    empty. Input columns are preserved, except that those with an output name are overwritten.
    """
    if num_shards < 1 or tolerance < 0:
        raise ValueError("there must be a shard, and the tolerance cannot be negative")
    key_col = unique_column_name(docs, "sort_key")
    partition_col = unique_column_name(docs, "part")
    text = coalesce(col("text").cast("string"), lit(""))
    hex_hashes = [
        lpad(F.hex(xxhash64(value)), 16, "0") for value in (text, col("doc_id"))
    ]
    keyed = docs.withColumns(
        {key_col: concat(*hex_hashes), "size": octet_length(text).cast("long") + 1}
    )

    sizes = materialize(keyed.select(col(key_col).alias("key"), "size"))
    splitters = find_splitters(sizes, num_shards, tolerance)
    partitions_per_shard = (len(splitters) + 1) // num_shards
    row_offsets = [0, *(splitter.rows_below for splitter in splitters)]
    first_slots = [
        offset - row_offsets[i - i % partitions_per_shard]
        for i, offset in enumerate(row_offsets)
    ]

    row_index = row_number().over(W.partitionBy(partition_col).orderBy(key_col)) - 1
    return (
        keyed.withColumn(partition_col, _search_splitters(col(key_col), splitters))
        .repartitionById(num_shards * partitions_per_shard, partition_col)
        .withColumn(
            "shard", floor(col(partition_col) / partitions_per_shard).cast("int")
        )
        .withColumn(
            "slot",
            get(_array_literal(first_slots, "long"), col(partition_col)) + row_index,
        )
        .drop(key_col, partition_col)
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int = DEFAULT_NUM_SHARDS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Write the output of ``assign_shards`` partitioned by shard, and read it back."""
    return publish(
        assign_shards(docs, num_shards, tolerance), path, partition_by=["shard"]
    )


def find_splitters(
    sizes: DataFrame, num_shards: int, tolerance: float
) -> list[Splitter]:
    """Return sorted splitters for (``key``, ``size``) rows, with equal partition counts per shard.

    The total partition count is at least the shuffle partition count, and high enough to keep
    partitions near PARTITION_BYTES. Shard boundaries must meet the tolerance. The other splitters
    only balance the load and may be off by half a partition. The data collected to the driver
    scales only with the partition count.
    """
    ranges = _histogram(sizes, {"": Splitter("", 0, 0)})
    if not ranges:
        return [Splitter(_MAX_KEY_SENTINEL, 0, 0)] * (num_shards - 1)
    total_bytes = ranges[-1].upper.bytes_below
    num_tasks = sizes.sparkSession.conf.get(SHUFFLE_PARTITIONS)
    partitions_per_shard = math.ceil(
        max(int(num_tasks), total_bytes / PARTITION_BYTES) / num_shards
    )
    num_partitions = num_shards * partitions_per_shard
    targets = [total_bytes * i / num_partitions for i in range(1, num_partitions)]
    shard_targets = targets[partitions_per_shard - 1 :: partitions_per_shard]
    shard_bounds = [
        ranges[0].lower,
        *_refine_splitters(
            sizes, ranges, shard_targets, slack=tolerance * total_bytes / num_shards / 2
        ),
        ranges[-1].upper,
    ]
    approx_splitters = _refine_splitters(
        sizes, ranges, targets, slack=total_bytes / num_partitions / 2
    )
    splitters = []
    for i, splitter in enumerate(approx_splitters, 1):
        shard, offset = divmod(i, partitions_per_shard)
        splitters.append(
            min(max(splitter, shard_bounds[shard]), shard_bounds[shard + bool(offset)])
        )
    return splitters


def _refine_splitters(
    sizes: DataFrame, ranges: list[_KeyRange], targets: list[float], slack: float
) -> list[Splitter]:
    """Return a splitter within ``slack`` bytes of each target, or else the nearest possible."""
    resolved: dict[float, Splitter] = {}
    while True:
        starts = [key_range.lower.bytes_below for key_range in ranges]
        unresolved = set()
        for target in set(targets) - set(resolved):
            bucket = ranges[bisect_right(starts, target) - 1]
            lower_gap = target - bucket.lower.bytes_below
            upper_gap = bucket.upper.bytes_below - target
            if (
                min(lower_gap, upper_gap) <= slack
                or bucket.lower.key == bucket.last_key
            ):
                resolved[target] = (
                    bucket.lower if lower_gap <= upper_gap else bucket.upper
                )
            else:
                unresolved.add(bucket)
        if not unresolved:
            return [resolved[target] for target in targets]
        # Skip each range's common key prefix so that a run of duplicates takes only one pass.
        prefixes = {
            commonprefix([r.lower.key, r.last_key]): r.lower for r in unresolved
        }
        ranges = _histogram(sizes, prefixes)


def _histogram(sizes: DataFrame, prefixes: dict[str, Splitter]) -> list[_KeyRange]:
    """Bucket the keys under each prefix by their next digits.

    ``prefixes`` maps each prefix to the byte and row counts that sort below it.
    """
    num_digits = 2 if 256 * len(prefixes) <= _PROBE_THRESHOLD else 1
    candidates = (
        substring("key", 1, length) for length in {len(prefix) for prefix in prefixes}
    )
    prefix = coalesce(
        *(when(candidate.isin(*prefixes), candidate) for candidate in candidates)
    )
    buckets = (
        sizes.withColumn("prefix", prefix)
        .filter(col("prefix").isNotNull())
        .groupBy(left("key", F.length("prefix") + num_digits), "prefix")
        .agg(F.min("key"), F.max("key"), F.sum("size"), count("*"))
    )
    lower_bounds, ranges = dict(prefixes), []
    for _, prefix, first_key, last_key, num_bytes, num_rows in sorted(
        buckets.collect()
    ):
        lower = lower_bounds[prefix]._replace(key=first_key)
        upper = Splitter(
            last_key + _MAX_KEY_SENTINEL,
            lower.bytes_below + num_bytes,
            lower.rows_below + num_rows,
        )
        ranges.append(_KeyRange(lower, upper, last_key))
        lower_bounds[prefix] = upper
    return ranges


def _array_literal(values: list, element_type: str) -> Column:
    """Build an array column that is a single literal in the query plan, regardless of length."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def _search_splitters(key: Column, splitters: list[Splitter]) -> Column:
    """Count the splitters less than or equal to ``key`` using binary search."""
    keys = _array_literal(
        [*(splitter.key for splitter in splitters), _MAX_KEY_SENTINEL], "string"
    )
    steps = _array_literal(
        [2**n for n in range(len(splitters).bit_length(), -1, -1)], "int"
    )
    return aggregate(
        steps,
        lit(0),
        lambda pos, step: when(get(keys, pos + step - 1) <= key, pos + step).otherwise(
            pos
        ),
    )
