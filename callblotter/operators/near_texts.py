"""Fuzzy matching of strings at edit distance 1, without pairwise comparison."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    left,
    posexplode,
    shiftright,
    substr,
    xxhash64,
)

_HASH_BASE = 0x9E3779B97F4A7C15


def find_one_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges connecting all strings that differ by one code point insertion, deletion or substitution.

    `texts` has one column of distinct strings. Two strings are one edit apart if and only if they match the
    same pattern `prefix?suffix`, where the wildcard matches zero or one character. Each string gets an edge to
    the smallest string matching each of its patterns, which yields the same connected components as all pairs.

    Materialising every pattern would be quadratic in string length, so patterns are first matched by hash.
    Only those that share a hash are materialised and compared exactly.
    """
    texts = texts.toDF("text").withColumn("text_hash", xxhash64("text"))
    candidates = (
        texts.select(
            "text_hash",
            posexplode(_pattern_hashes(col("text"))).alias("pattern", "pattern_hash"),
        )
        .withColumn("fitting", count("*").over(Window.partitionBy("pattern_hash")))
        .filter(col("fitting") > 1)
    )
    prefix_length = shiftright("pattern", 1)
    wildcard_length = col("pattern") % 2
    patterns = texts.join(candidates, "text_hash").select(
        "text",
        left("text", prefix_length).alias("head"),
        substr("text", prefix_length + wildcard_length + 1).alias("tail"),
    )
    return patterns.select(
        "text", F.min("text").over(Window.partitionBy("head", "tail")).alias("least")
    )


def _pattern_hashes(text: Column) -> Column:
    """Compute polynomial hashes of a string's wildcard patterns in linear time.

    Entry 2i inserts the wildcard before character i, and entry 2i + 1 replaces character i with it.
    """

    @arrow_udf("array<bigint>")
    def pattern_hashes(texts: pa.Array) -> pa.Array:
        sizes = pc.utf8_length(texts).to_numpy() + 1
        end_offsets = np.cumsum(sizes)
        start, last, length = (
            np.repeat(values, sizes)
            for values in (end_offsets - sizes, end_offsets - 1, sizes - 1)
        )
        code_points = np.frombuffer(
            "\0".join([*texts.to_pylist(), ""]).encode("utf-32-le"), "<u4"
        ) + np.uint64(1)
        base = np.uint64(_HASH_BASE)
        terms = (
            code_points
            * np.cumprod(np.full(sizes.max(), base))[
                np.arange(len(code_points)) - start
            ]
        )
        prefix_sums = np.cumsum(terms) - terms
        prefix_hash = prefix_sums - prefix_sums[start]
        full_hash = prefix_sums[last] - prefix_sums[start]
        hash_pairs = np.column_stack(
            [
                prefix_hash + (full_hash - prefix_hash) * base + np.uint64(1),
                full_hash - terms,
            ]
        )
        hashes = np.delete(
            hash_pairs.view(np.int64) + length[:, None], 2 * end_offsets - 1
        )
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(2 * sizes - 1)).astype(np.int32), hashes
        )

    return pattern_hashes(text)
