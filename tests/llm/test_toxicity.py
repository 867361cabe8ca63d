import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from callblotter.llm import jobs
from callblotter.llm.arrays import hash_strings
from callblotter.llm.block_max import BlockMaxIndex, Vectors
from callblotter.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.comparison import assert_same_rows, collect_records, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)
from tests.samples import make_df, read_stored_rows

# Synthetic toxic words, short enough to be unaffected by stemming.
TOXIC_WORDS = ["zork", "qux", "grk", "vex", "jub", "kzz"]
NEUTRAL_WORDS = [f"f{i}" for i in range(40)]


def make_document_text(doc_id):
    rng = random.Random(doc_id)
    return " ".join(
        rng.choices(NEUTRAL_WORDS, k=60)
        + rng.choices(TOXIC_WORDS, k=0 if doc_id % 5 else 4)
    )


ROWS = [(doc_id, make_document_text(doc_id)) for doc_id in range(600)]
LABELS = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]


def labels(spark, rows):
    return make_df(spark, rows, "doc_id bigint, toxic int")


def to_sparse_vectors(matrix):
    return Vectors((matrix > 0).sum(axis=1), matrix.nonzero()[1], matrix[matrix > 0])


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1), (1, None), (2, 7), (0, 0), (5, 1), (9999, 1)]
    return fit_toxicity_model(
        *map(
            with_clashing_columns,
            (make_documents_df(spark, ROWS), labels(spark, LABELS + edge_case_labels)),
        )
    )


@pytest.mark.parametrize("k", [1, 10, 200])
def test_index_search_matches_brute_force_knn(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 3, (1500, 40)) * (rng.random((1500, 40)) < 0.05)
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    row_indices, cosines = BlockMaxIndex(to_sparse_vectors(matrix[200:]), 40).search(
        to_sparse_vectors(matrix[:200]), k
    )
    similarity_matrix = (matrix[:200] @ matrix[200:].T).round(12)
    top_k_indices = np.argsort(-similarity_matrix, axis=1, kind="stable")[:, :k]
    assert cosines == pytest.approx(
        np.take_along_axis(similarity_matrix, top_k_indices, 1)
    )
    assert (row_indices == np.where(cosines > 0, top_k_indices, -1)).all()


def test_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    angles = np.linspace(0.1, 1.4, 5000)
    index = BlockMaxIndex(
        to_sparse_vectors(np.column_stack([np.cos(angles), np.sin(angles)])), 2
    )
    scored_blocks, original_score = [], index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda queries, blocks: scored_blocks.extend(blocks)
        or original_score(queries, blocks),
    )
    assert index.search(to_sparse_vectors(np.array([[0.0, 1.0]])), 3)[0].tolist() == [
        [4999, 4998, 4997]
    ]
    assert len(scored_blocks) == 1


def test_evidence_lists_nearest_examples_by_corpus_wide_tf_idf(model):
    vocabulary = [
        word
        for word in TOXIC_WORDS + NEUTRAL_WORDS
        if hash_strings(pa.array([word]))[0] in model.terms
    ]
    assert vocabulary[:6] == TOXIC_WORDS and len(vocabulary) < 10
    term_counts = {doc_id: Counter(text.split()) for doc_id, text in ROWS}
    idf = {
        word: 1
        + math.log(
            601 / (1 + sum(word in doc_terms for doc_terms in term_counts.values()))
        )
        for word in vocabulary
    }

    def vectorise(doc_id):
        weights = [
            (1 + math.log(n)) * idf[word] if (n := term_counts[doc_id][word]) else 0
            for word in vocabulary
        ]
        weights.append(
            1
            + math.log(
                sum(
                    n
                    for word, n in term_counts[doc_id].items()
                    if word not in vocabulary
                )
            )
        )
        return np.array(weights) / np.linalg.norm(weights)

    cosines = {
        example_id: vectorise(500) @ vectorise(example_id)
        for example_id in range(0, 400, 5)
    }
    evidence = model.judge(pa.array([make_document_text(500)]))[0].as_py()["evidence"]
    assert [neighbour["cosine"] for neighbour in evidence] == pytest.approx(
        sorted(cosines.values(), reverse=True)[:15]
    )
    assert all(
        neighbour["cosine"] == pytest.approx(cosines[neighbour["example"]])
        and neighbour["toxic"]
        for neighbour in evidence
    )


def test_scores_are_calibrated_with_noisy_labels(spark):
    rows = [(doc_id, make_document_text(doc_id)) for doc_id in range(5000)]
    noisy_labels = [
        (n, int(random.Random(-n - 0.5).random() < (0.1 if n % 5 else 0.7)))
        for n in range(4000)
    ]
    fitted_model = fit_toxicity_model(
        make_documents_df(spark, rows), labels(spark, noisy_labels)
    )
    scores = (
        fitted_model.judge(pa.array([text for _, text in rows[4000:]]))
        .field("score")
        .to_numpy()
    )
    assert (scores[::5].mean(), scores[1::5].mean()) == pytest.approx(
        (0.7, 0.1), abs=0.06
    )


def test_toxic_near_duplicates_do_not_bias_neutral_words(spark):
    near_duplicates = [
        (1000 + seed, apply_random_edits(f"{generate_text(0, 300)} zork vex", seed, 3))
        for seed in range(200)
    ]
    fitted_model = fit_toxicity_model(
        make_documents_df(spark, ROWS + near_duplicates),
        labels(spark, LABELS + [(n, 1) for n, _ in near_duplicates]),
    )
    assert fitted_model.judge(pa.array([generate_text(0, 300), "zork vex"])).field(
        "predicted"
    ).to_pylist() == [0, 1]


def test_distinguishes_single_from_repeated_toxic_word(spark):
    def make_text(seed, n_toxic_words):
        return " ".join(
            random.Random(seed).choices(NEUTRAL_WORDS, k=60) + ["zork"] * n_toxic_words
        )

    rows = [
        (doc_id, make_text(doc_id, {0: 5, 1: 1, 2: 1}.get(doc_id % 10, 0)))
        for doc_id in range(500)
    ]
    fitted_model = fit_toxicity_model(
        make_documents_df(spark, rows),
        labels(spark, [(n, int(n % 10 == 0)) for n, _ in rows]),
    )
    predictions = fitted_model.judge(
        pa.array([make_text(1000, n_toxic_words) for n_toxic_words in (0, 1, 4, 6)])
    )
    assert predictions.field("predicted").to_pylist() == [0, 0, 1, 1]


def test_model_respects_size_limits(spark):
    limits = {"max_examples": 300, "max_terms": 3, "max_postings": 20}
    fitted_model = fit_toxicity_model(
        make_documents_df(spark, ROWS), labels(spark, LABELS), **limits
    )
    assert len(fitted_model.terms) == 3 and 7 <= len(fitted_model.ids) <= 20


def test_handles_edge_case_rows(spark, model):
    long_text = f"{'f1 ' * 2_000_000}vex"
    cases = [
        (1, None, 0),
        (2, "", 0),
        (None, "ZORK, qux!", 1),
        *[(3, "f1 f2", 0)] * 2,
        (4, long_text, 1),
    ]
    result_df = score_toxicity(
        with_clashing_columns(make_documents_df(spark, [case[:2] for case in cases])),
        model,
    )
    summary_df = result_df.select(
        "doc_id", "predicted", F.round("score").cast("int"), size("evidence")
    )
    assert_same_rows(
        summary_df, [(doc_id, toxic, toxic, 15 * toxic) for doc_id, _, toxic in cases]
    )


@pytest.mark.parametrize("rows", [[], ROWS[:10]])
def test_handles_empty_input(spark, rows):
    docs_df = make_documents_df(spark, rows)
    untrained_result_df = score_toxicity(
        docs_df, fit_toxicity_model(docs_df, labels(spark, []))
    )
    assert collect_rows(untrained_result_df.select("predicted")) == [(0,)] * len(rows)


def test_classifies_held_out_sample_documents(spark, sample_data):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(sample_data, "labels")
    }
    held_out = collect_records(
        jobs.predict_toxicity(spark, sample_data).filter("held_out")
    )
    labelled_rows = [row for row in held_out if row["doc_id"] in true_labels]
    confusion_matrix = Counter(
        (true_labels[row["doc_id"]], row["predicted"]) for row in labelled_rows
    )
    assert (
        confusion_matrix[1, 1] >= confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.03 * confusion_matrix[0, 0]
    )
