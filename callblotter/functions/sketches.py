"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, xxhash64

# 2^14 registers give a standard error of 0.8% in at most 16 kB.
_REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column into a HyperLogLog sketch, hashing first so that nulls and empty strings are counted."""
    return hll_sketch_agg(xxhash64(column), _REGISTER_BITS)
