import random

import numpy as np
import pytest

from callblotter.llm import jobs
from callblotter.llm.hamming_search import (
    MultiIndex,
    find_nearest_codes,
    binarise_by_sign,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import with_clashing_columns
from tests.samples import make_df, read_stored_rows


def codes(spark, rows):
    return with_clashing_columns(make_df(spark, rows, "id bigint, code binary"))


def brute_force_knn(queries, corpus, k):
    for query_id, query in {row for row in queries if row[0] is not None and row[1]}:
        candidates = {
            row
            for row in corpus
            if row[0] is not None and len(row[1] or b"") == len(query)
        }
        ranked = sorted(
            ((int.from_bytes(query) ^ int.from_bytes(code)).bit_count(), neighbour_id)
            for neighbour_id, code in candidates
        )
        yield from (
            (query_id, rank, neighbour_id, distance)
            for rank, (distance, neighbour_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    "width, codes_per_shard, queries_per_block",
    [(8, 10**6, 100), (3, 20, 15), (16, 300, 100)],
)
def test_neighbours_match_brute_force_knn(
    spark, width, codes_per_shard, queries_per_block
):
    rng = random.Random(width)
    corpus = [
        (code_id, rng.randbytes(width) if code_id % 3 else bytes(width))
        for code_id in range(2400)
    ]
    queries = [*corpus[:20], (-1, rng.randbytes(width))]
    result_df = find_nearest_codes(
        codes(spark, queries),
        codes(spark, corpus),
        7,
        codes_per_shard,
        queries_per_block,
    )
    assert_same_rows(result_df, list(brute_force_knn(queries, corpus, 7)))


def test_search_verifies_few_candidates_for_clustered_codes():
    rng = np.random.default_rng(0)
    centres = rng.integers(0, 2**16, (2000, 4), np.uint16)
    members = np.repeat(centres, 25, axis=0) ^ (
        1 << rng.integers(0, 16, (50_000, 4))
    ).astype(np.uint16)
    index = MultiIndex(members)
    query_indices, distances, row_indices = index.search(
        centres[:100], 10, np.full(100, 64)
    )
    assert (row_indices == 25 * query_indices + np.tile(np.arange(10), 100)).all() and (
        distances == 4
    ).all()
    assert index.verified < 100 * len(members) / 500


def test_handles_edge_case_rows(spark):
    rows = [
        (1, b"\0"),
        (1, b"\0"),
        (2, b"\xff"),
        (None, b"\0"),
        (3, None),
        (4, b""),
        (5, b"ab"),
    ]
    rows += [(6, bytes(256)), (7, b"\1" * 256)]
    assert_same_rows(
        find_nearest_codes(codes(spark, rows), codes(spark, rows)),
        list(brute_force_knn(rows, rows, 10)),
    )


def test_handles_empty_input(spark):
    non_empty_df = codes(spark, [(1, b"a")])
    empty_df = codes(spark, [])
    assert (
        find_nearest_codes(non_empty_df, empty_df).count()
        == find_nearest_codes(empty_df, non_empty_df).count()
        == 0
    )


def test_binarise_by_sign_sets_bits_for_positive_values(spark):
    vectors = [
        ([1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.1, -3.0, 5.0],),
        ([],),
        (None,),
    ]
    assert collect_rows(
        make_df(spark, vectors, "v array<float>").select(binarise_by_sign("v"))
    ) == [(b"\x86\x80",), (b"",), (None,)]


def test_sample_embedding_search_matches_brute_force_knn(spark, sample_data):
    embedding_rows = read_stored_rows(sample_data, "embeddings")
    corpus = [
        (row["vec_id"], np.packbits(np.array(row["embedding"]) > 0).tobytes())
        for row in embedding_rows
    ]
    queries = [row for row in corpus if row[0] % 100 == 0]
    assert_same_rows(
        jobs.search_embeddings(spark, sample_data),
        list(brute_force_knn(queries, corpus, 10)),
    )
