import itertools
import os
import struct
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from callblotter.llm import jobs
from callblotter.llm.cutting_stock import (
    find_best_patterns,
    plan_bins,
    solve_lp_relaxation,
)
from callblotter.llm.packing import assemble_sequences, pack_documents
from callblotter.llm.tokens import Encoder, load_tokenizer_definition
from tests.comparison import collect_records
from tests.llm.corpus import make_documents_df, generate_text, with_clashing_columns
from tests.samples import read_stored_rows

EDGE_CASE_TEXTS = [
    "",
    " ",
    "It's  a\ttest's\n",
    "ΟΔΟΣ ΟΔΟΣ.",
    "e ́ é é",
    "a<|endoftext|>b <|ENDOFTEXT|>",
    "😀 \x1c 1 12",
]
EDGE_CASE_TEXTS += ["a ¦ b¦ ¦¦ c Ħ"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(load_tokenizer_definition())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def sequence_lengths(chunks):
    """Return the unpadded length of each sequence, asserting that its chunks are contiguous."""
    length_by_sequence = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == length_by_sequence[chunk["sequence_id"]]
        length_by_sequence[chunk["sequence_id"]] += chunk["length"]
    assert sorted(length_by_sequence) == list(range(len(length_by_sequence)))
    return list(length_by_sequence.values())


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_including_cached_words(name):
    definition = load_tokenizer_definition(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
    encoder = Encoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    for texts in (
        [""],
        EDGE_CASE_TEXTS,
        [generate_text(1, 300), *EDGE_CASE_TEXTS[::-1]],
        [generate_text(2, 30_000)],
    ):
        offsets, token_ids = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            doc_token_ids.tolist()
            for doc_token_ids in np.split(token_ids, offsets[1:-1])
        ] == expected


@pytest.fixture(scope="module")
def encoder():
    return Encoder(load_tokenizer_definition())


@settings(deadline=None, database=None, max_examples=500)
@given(
    text=st.text(
        st.characters(codec="utf-8") | st.sampled_from(" \t\n\v\f\r\x85\xa0's.Σ\u0301¦")
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, text):
    assert encoder.encode(pa.array([text]))[1].tolist() == ids_of(text)[:-1]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=24)
)
def test_bin_plan_meets_demand_exactly(counts):
    demand = np.array([0, *counts])
    sizes = np.arange(len(counts) + 1)
    plan = plan_bins(demand)
    assert all(
        0 < pattern @ sizes <= len(counts) and n_bins > 0 for pattern, n_bins in plan
    )
    assert (sum(pattern * n_bins for pattern, n_bins in plan) == demand).all()


def test_column_generation_reaches_known_optimum_of_textbook_problem():
    demand = np.zeros(101, np.int64)
    demand[[45, 36, 31, 14]] = 97, 610, 395, 211
    assert solve_lp_relaxation(demand, tolerance=1e-9)[1].sum() == pytest.approx(452.25)
    assert sum(n_bins for _, n_bins in plan_bins(demand)) <= 454


def test_knapsack_finds_optimal_pattern():
    sizes = np.array([3, 5, 7, 11])
    prices = np.array([0.11, 0.26, -0.1, 0.55])
    feasible_patterns = [
        counts
        for counts in itertools.product(range(8), repeat=4)
        if sizes @ counts <= 23
    ]
    assert find_best_patterns(sizes, prices, 23)[0] @ prices == pytest.approx(
        max(prices @ pattern for pattern in feasible_patterns)
    )


@pytest.mark.parametrize("length", [64, 1001])
def test_edge_case_rows_round_trip_through_packing(spark, ids_of, length):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (None, "no id"),
        (21, "twice"),
        (21, "twice"),
        (21, "same id"),
    ]
    rows += [
        (22, generate_text(0, 30_000)),
        (23, "a " * (length - 1)),
        *((30 + n, "tied length") for n in range(300)),
    ]
    packed_df = pack_documents(
        with_clashing_columns(make_documents_df(spark, rows)), sequence_length=length
    )
    chunks = collect_records(packed_df)
    sequences = {
        row["sequence_id"]: row
        for row in collect_records(assemble_sequences(packed_df, length))
    }
    assert max(sequence_lengths(chunks)) == length
    for row in sequences.values():
        assert len(row["ids"]) == (
            row["n_tokens"] if row["n_tokens"].bit_count() == 1 else length
        )

    unpacked_tokens = [
        (
            str(chunk["doc_id"]),
            chunk["start"] + position,
            sequences[chunk["sequence_id"]]["ids"][chunk["offset"] + position],
        )
        for chunk in chunks
        for position in range(chunk["length"])
    ]
    assert sorted(unpacked_tokens) == sorted(
        (str(doc_id), *token)
        for doc_id, text in rows
        for token in enumerate(ids_of(text))
    )


def test_packing_is_independent_of_partitioning(spark):
    rows = [(doc_id, generate_text(doc_id, doc_id % 37)) for doc_id in range(200)]
    single_partition_df, multi_partition_df = (
        pack_documents(
            make_documents_df(spark, rows, n_partitions), sequence_length=128
        )
        for n_partitions in (1, 5)
    )
    assert sorted(single_partition_df.collect()) == sorted(multi_partition_df.collect())


def test_packs_entire_sample_corpus_with_low_padding(spark, sample_data, ids_of):
    tokens_by_doc = {
        row["doc_id"]: ids_of(row["text"])
        for row in read_stored_rows(sample_data, "documents")
    }
    chunks = collect_records(jobs.pack_training_sequences(spark, sample_data))
    expected_starts = [
        (doc_id, start)
        for doc_id, token_ids in tokens_by_doc.items()
        for start in range(0, len(token_ids), 4096)
    ]
    assert sorted((chunk["doc_id"], chunk["start"]) for chunk in chunks) == sorted(
        expected_starts
    )
    for chunk in chunks:
        token_ids = tokens_by_doc[chunk["doc_id"]][chunk["start"] :][:4096]
        checksum = zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        assert (chunk["length"], chunk["ids_crc32"]) == (len(token_ids), checksum)
        assert chunk["doc_tokens"] == len(tokens_by_doc[chunk["doc_id"]])
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= 4096 and sum(lengths) > 0.985 * 4096 * len(lengths)


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(make_documents_df(spark, [])).count() == 0
