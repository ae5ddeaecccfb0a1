"""Mergeable, bounded-size sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

from rollbook.functions import ColumnOrName

# 2 ** 14 registers give a standard error of 0.8%; low cardinalities are nearly exact.
REGISTER_BITS = 14


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate distinct values into a HyperLogLog sketch of at most a few kilobytes."""
    return hll_sketch_agg(value, REGISTER_BITS)
