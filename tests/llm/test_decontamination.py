import random

import pytest
import regex
import xxhash

from callblotter.llm import jobs
from callblotter.llm.decontamination import drop_contaminated, find_benchmark_passages
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)
from tests.samples import make_df, read_stored_rows

BENCHMARK_ITEMS = [
    (item_id, generate_text(item_id, size))
    for item_id, size in enumerate([3, 5, 8, 20, 20, 45, 60, 90])
]


def make_benchmark_df(spark, rows=BENCHMARK_ITEMS):
    return make_df(spark, rows, "item_id bigint, text string")


def tokenize(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def make_shingles(tokens):
    return {
        " ".join(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    }


def simhash(shingles):
    weighted_hashes = [
        (xxhash.xxh64_intdigest(shingle, seed=42), len(shingle)) for shingle in shingles
    ]
    return sum(
        (
            sum(
                weight if digest >> bit & 1 else -weight
                for digest, weight in weighted_hashes
            )
            > 0
        )
        << bit
        for bit in range(64)
    )


def brute_force_window_matches(rows, items, similarity=0.8, radius=17):
    best_matches = {}
    for doc_id, doc_tokens in ((doc_id, tokenize(text)) for doc_id, text in rows):
        for item_id, item_tokens in (
            (item_id, tokenize(text)) for item_id, text in items if tokenize(text)
        ):
            item_shingles = make_shingles(item_tokens)
            for start in range(max(len(doc_tokens) - len(item_tokens) + 1, 1)):
                window_shingles = make_shingles(
                    doc_tokens[start : start + len(item_tokens)]
                )
                jaccard = sum(map(len, window_shingles & item_shingles)) / sum(
                    map(len, window_shingles | item_shingles)
                )
                if (
                    jaccard >= similarity
                    and (
                        distance := (
                            simhash(window_shingles) ^ simhash(item_shingles)
                        ).bit_count()
                    )
                    <= radius
                ):
                    candidate = (-jaccard, start, len(item_tokens), distance)
                    best_matches[doc_id, item_id] = min(
                        best_matches.get((doc_id, item_id), candidate), candidate
                    )
    return [
        (*pair, *window, -neg_jaccard)
        for pair, (neg_jaccard, *window) in best_matches.items()
    ]


@pytest.mark.parametrize(
    ("similarity", "radius", "limit"), [(0.8, 17, 2**25), (0.55, 11, 20_000)]
)
def test_matches_brute_force_window_search(
    spark, only_built_ins, no_broadcasts, similarity, radius, limit
):
    rng = random.Random(1)
    rows = [
        (
            n,
            f"{generate_text(100 + n, rng.randrange(120))} {apply_random_edits(BENCHMARK_ITEMS[n % 8][1], n, n % 3)} {generate_text(500 + n, n % 11)}",
        )
        for n in range(120)
    ]
    expected = brute_force_window_matches(rows, BENCHMARK_ITEMS, similarity, radius)
    assert sum(match[-1] < 1 for match in expected) > 10
    with only_built_ins():
        result_df = find_benchmark_passages(
            make_documents_df(spark, rows),
            make_benchmark_df(spark),
            5,
            similarity,
            radius,
            limit,
        )
        assert_same_rows(result_df, expected)


def test_handles_edge_case_rows(spark):
    item_text = generate_text(3, 20)
    items = [
        (1, item_text),
        (1, item_text),
        (2, item_text),
        (None, "a short one"),
        (3, None),
        (4, " ?! "),
    ]
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, item_text.rpartition(" ")[0]),
            (4, "!! ".join(item_text.upper().split())),
        ],
        *[(5, f"so {item_text} and {item_text}")] * 2,
        *[(None, "Only a SHORT one."), (6, f"{generate_text(9, 200_000)} {item_text}")],
    ]
    result_df = find_benchmark_passages(
        *map(
            with_clashing_columns,
            (make_documents_df(spark, rows), make_benchmark_df(spark, items)),
        )
    )
    start_by_doc = {4: 0, 5: 1, 6: 200_000}
    exact_matches = [
        (doc_id, item_id, start, 20, 0, 1.0)
        for doc_id, start in start_by_doc.items()
        for item_id in (1, 2)
    ]
    partial_matches = brute_force_window_matches(rows[2:3], items)
    assert len(partial_matches) == 2
    assert_same_rows(
        result_df, [*exact_matches, *partial_matches, (None, None, 1, 3, 0, 1.0)]
    )


def test_matches_slightly_truncated_benchmark_item(spark):
    item_tokens = BENCHMARK_ITEMS[6][1].split()
    rows = [
        (
            n_removed,
            " ".join(
                item_tokens[n_removed // 2 : len(item_tokens) - (n_removed + 1) // 2]
            ),
        )
        for n_removed in range(len(item_tokens))
    ]
    expected = brute_force_window_matches(rows, BENCHMARK_ITEMS)
    assert {1, 2, 5} <= {match[0] for match in expected} <= set(range(20))
    assert_same_rows(
        find_benchmark_passages(
            make_documents_df(spark, rows), make_benchmark_df(spark)
        ),
        expected,
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    rows = [
        (1, f"so {BENCHMARK_ITEMS[5][1]}"),
        (1, "clean"),
        (None, BENCHMARK_ITEMS[6][1]),
        (None, "clean"),
        (2, None),
        (2, None),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    assert_same_rows(
        drop_contaminated(docs_df, make_benchmark_df(spark)),
        collect_rows(docs_df.filter("text IS NULL OR text = 'clean'")),
    )


def test_empty_input_returns_no_matches(spark):
    assert (
        find_benchmark_passages(
            make_documents_df(spark, []), make_benchmark_df(spark)
        ).count()
        == 0
    )
    assert (
        find_benchmark_passages(
            make_documents_df(spark, BENCHMARK_ITEMS), make_benchmark_df(spark, [])
        ).count()
        == 0
    )


def test_sample_corpus_report_matches_substring_search(spark, sample_data):
    def read_normalised_texts(table, id_col):
        return {
            row[id_col]: f" {' '.join(tokenize(row['text']))} "
            for row in read_stored_rows(sample_data, table)
        }

    texts = read_normalised_texts("documents", "doc_id")
    items = read_normalised_texts("benchmark", "item_id")
    expected = [
        (doc_id, item_id)
        for doc_id, text in texts.items()
        for item_id, item_text in items.items()
        if item_text in text
    ]
    assert expected
    assert_same_rows(
        jobs.report_contamination(spark, sample_data).select("doc_id", "item_id"),
        expected,
    )
