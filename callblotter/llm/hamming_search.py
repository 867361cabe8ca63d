"""Exact nearest-neighbour search over binary codes by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Codes are split into `m` 16-bit segments, each with a hash table. Step `s` of a search probes all values
that differ from segment `s mod m` of the query in `s div m` bits. Any code not found in steps 0 to `s` differs
in more than `s` bits, so the search terminates once its k-th verified distance is at most `s`.

Codes are hash-partitioned into shards of bounded size and queries into blocks; a task searches one shard for one
block. Shards are processed in waves of increasing size, each bounded by the k-th distances found so far, so the
search radius shrinks as more of the corpus is scanned and later shards return very few rows.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    conv,
    explode,
    isnan,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract_all,
    row_number,
    rpad,
    sequence,
    transform,
    unhex,
    when,
    xxhash64,
)

from callblotter.llm.arrays import counts_to_offsets, concat_ranges, slice_by_cost
from callblotter.operators.joins import join_group_summary
from callblotter.plans.workspace import checkpoint

NEIGHBOURS = 10
CODES_PER_SHARD = 500_000
QUERIES_PER_BLOCK = 100_000

_SEGMENT_VALUES = 2**16
_PROBES_AT_ONCE = 1_000_000
_WAVE_GROWTH = 8
_MAX_TASKS = 100_000


def binarise_by_sign(vector: Column | str) -> Column:
    """Encode a vector as a binary code with one bit per component: 1 if positive, else 0 (including null and NaN)."""
    digits = transform(
        vector, lambda value: when((value > 0) & ~isnan(value), "1").otherwise("0")
    )
    octets = regexp_extract_all(array_join(digits, ""), lit(".{1,8}"), 0)
    hex_pairs = transform(
        octets, lambda bits: lpad(conv(rpad(bits, 8, "0"), 2, 16), 2, "0")
    )
    return unhex(array_join(hex_pairs, ""))


def find_nearest_codes(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = NEIGHBOURS,
    codes_per_shard: int = CODES_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the `k` nearest corpus rows per `query_id`, with 1-based `rank`, `neighbour_id` and Hamming `distance`.

    Both tables have an integer `id` and a binary `code`. Ties go to the smaller ID, and a query that is in the
    corpus matches itself. Only codes of equal length are compared. Rows with a null ID or a null or empty code
    are dropped, and the rest are deduplicated. If there are fewer than `k` codes, all of them
    are returned. Other columns are ignored. The result is empty if either table is empty.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    valid_queries = checkpoint(_filter_valid_codes(queries))
    corpus_codes = checkpoint(
        _top_k_per_code(_filter_valid_codes(corpus), k, "id").drop("rank")
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_shards = max(parallelism, math.ceil(corpus_codes.count() / codes_per_shard))
    n_blocks = max(1, math.ceil(valid_queries.count() / queries_per_block))

    sharded = corpus_codes.withColumn(
        "shard", pmod(xxhash64("id", "code"), lit(n_shards))
    )
    query_codes = (
        valid_queries.select("code")
        .distinct()
        .withColumn("block", pmod(xxhash64("code"), lit(n_blocks)))
    )
    top_k, wave = None, range(parallelism)
    while wave:
        if top_k is None:
            candidates = _search_wave(
                query_codes.withColumn("distance", 8 * length("code")),
                sharded,
                wave,
                n_blocks,
                k,
            )
        else:
            kth_distances = top_k.filter(col("rank") == k).select("code", "distance")
            radius = coalesce("distance", 8 * length("code"))
            bounded_queries = query_codes.join(
                kth_distances, "code", "left"
            ).withColumn("distance", radius)
            candidates = _search_wave(
                bounded_queries, sharded, wave, n_blocks, k
            ).unionByName(top_k.drop("rank"))
        top_k = checkpoint(_top_k_per_code(candidates, k, "distance", "id"))
        wave = range(wave.stop, min(n_shards, wave.stop * _WAVE_GROWTH))
    neighbours = join_group_summary(
        valid_queries.toDF("query_id", "code"), top_k, ["code"]
    )
    return neighbours.select(
        "query_id", "rank", col("id").alias("neighbour_id"), "distance"
    )


class MultiIndex:
    """Per-segment hash tables over binary codes, given as rows of 16-bit segments."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        self._rows = [np.argsort(segment, kind="stable") for segment in codes.T]
        self._starts = [
            counts_to_offsets(np.bincount(segment, minlength=_SEGMENT_VALUES))
            for segment in codes.T
        ]
        self.verified = 0

    def search(self, queries: np.ndarray, k: int, radii: np.ndarray) -> np.ndarray:
        """Return (query, distance, row) columns for each query's top `k` within its radius, breaking ties by row."""
        radii, top_k = radii.copy(), np.empty((3, 0), np.int64)
        popcounts, step = np.bitwise_count(np.arange(_SEGMENT_VALUES)), 0
        while len(active := np.flatnonzero(radii >= step)):
            masks = np.flatnonzero(popcounts == step // queries.shape[1])
            chunks = slice_by_cost(np.full(len(active), len(masks)), _PROBES_AT_ONCE)
            candidates = [
                self._probe(queries, active[chunk], masks, step, k, radii)
                for chunk in chunks
            ]
            top_k, ranks = _select_top_k(np.hstack([top_k, *candidates]), k)
            query_idx, distance, _ = top_k[:, ranks == min(k, len(self._codes)) - 1]
            radii[query_idx], step = distance, step + 1
        return top_k

    def _probe(
        self,
        queries: np.ndarray,
        active: np.ndarray,
        masks: np.ndarray,
        step: int,
        k: int,
        radii: np.ndarray,
    ) -> np.ndarray:
        """Probe this step's hash table and return the nearest candidates not found in an earlier step."""
        n_segments = queries.shape[1]
        starts = self._starts[step % n_segments]
        rows = self._rows[step % n_segments]
        buckets = (queries[active, step % n_segments, None] ^ masks).ravel()
        bucket_sizes = starts[buckets + 1] - starts[buckets]
        non_empty = np.flatnonzero(bucket_sizes)
        candidates = [np.empty((3, 0), np.int64)]
        for chunk in slice_by_cost(
            bucket_sizes[non_empty] * n_segments, _PROBES_AT_ONCE
        ):
            probes = non_empty[chunk]
            query_idx = np.repeat(active[probes // len(masks)], bucket_sizes[probes])
            row_idx = rows[concat_ranges(starts[buckets[probes]], bucket_sizes[probes])]
            bit_diffs = np.bitwise_count(
                queries[query_idx] ^ self._codes[row_idx]
            ).astype(np.int32)
            distance = bit_diffs.sum(axis=1)
            first_step = (bit_diffs * n_segments + np.arange(n_segments)).min(axis=1)
            is_new = (first_step == step) & (distance <= radii[query_idx])
            candidates.append(
                _select_top_k(
                    np.stack([query_idx[is_new], distance[is_new], row_idx[is_new]]), k
                )[0]
            )
            self.verified += len(row_idx)
        return np.hstack(candidates)


def _select_top_k(candidates: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the (query, distance, row) columns and return the first `k` per query, with their 0-based ranks."""
    candidates = candidates[:, np.lexsort(candidates[::-1])]
    ranks = np.arange(candidates.shape[1]) - np.searchsorted(
        candidates[0], candidates[0]
    )
    return candidates[:, ranks < k], ranks[ranks < k]


def _filter_valid_codes(df: DataFrame) -> DataFrame:
    return (
        df.select(col("id").cast("long").alias("id"), "code")
        .dropna()
        .filter(length("code") > 0)
        .distinct()
    )


def _top_k_per_code(df: DataFrame, k: int, *order: str) -> DataFrame:
    """Return the first `k` rows per `code`, with their `rank`. Spark also applies the limit before the shuffle."""
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy("code").orderBy(*order))
    )
    return ranked.filter(col("rank") <= k)


def _split_into_segments(codes: pa.ChunkedArray, width: int) -> np.ndarray:
    octets = np.frombuffer(b"".join(codes.to_numpy()), np.uint8).reshape(-1, width)
    return np.pad(octets, [(0, 0), (0, width % 2)]).view(np.uint16)


def _search_wave(
    queries: DataFrame, codes: DataFrame, shards: range, n_blocks: int, k: int
) -> DataFrame:
    """Return `id` and `distance` of the top `k` matches per query `code` and shard, within the query's `distance`."""

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        query_idx = distance = row_idx = np.empty(0, np.int64)
        shard = shard.sort_by("id")
        if len(block) and len(shard):
            width = block["width"][0].as_py()
            index = MultiIndex(_split_into_segments(shard["code"], width))
            query_idx, distance, row_idx = index.search(
                _split_into_segments(block["code"], width),
                k,
                block["distance"].to_numpy(),
            )
        columns = [
            block["code"].take(query_idx),
            shard["id"].take(row_idx),
            distance.astype(np.int32),
        ]
        return pa.table(columns, ["code", "id", "distance"])

    def replicate_and_group(df: DataFrame, id_col: str, ids: range) -> GroupedData:
        """Replicate rows per ID and group them. An explicit partition count stops AQE coalescing small partitions."""
        replica_id = explode(sequence(lit(ids.start).cast("long"), lit(ids.stop - 1)))
        keys = ["width", "shard", "block"]
        replicated = df.withColumns({"width": length("code"), id_col: replica_id})
        return replicated.repartition(
            min(2 * len(shards) * n_blocks, _MAX_TASKS), *keys
        ).groupBy(*keys)

    wave_codes = codes.filter(col("shard").between(shards.start, shards.stop - 1))
    cogrouped = replicate_and_group(queries, "shard", shards).cogroup(
        replicate_and_group(wave_codes, "block", range(n_blocks))
    )
    return cogrouped.applyInArrow(search_shard, "code binary, id long, distance int")
