import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from callblotter.llm import jobs
from callblotter.llm.frames import read_corpus_table
from callblotter.llm.language_id import (
    fit_language_model,
    identify_languages,
    keep_identified,
    iter_feature_matrices,
)
from tests.comparison import assert_same_rows, collect_records, collect_rows
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    generate_text,
    with_clashing_columns,
)
from tests.samples import make_df, read_stored_rows

EXAMPLES = [
    (generate_text(seed, 3 + 4 * seed, language), language)
    for seed in range(30)
    for language in SYLLABLES
]


def make_labelled_df(spark, rows):
    return make_df(spark, rows, "text string, lang string")


def kernel(left_texts, right_texts):
    a, b = (
        np.concatenate(list(iter_feature_matrices(pa.array(texts)))).astype(float)
        for texts in (left_texts, right_texts)
    )
    return a @ b.T / np.sqrt(np.outer(a.sum(axis=1), b.sum(axis=1)))


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "en"), ("123", "xx"), ("no label", None)]
    return fit_language_model(
        with_clashing_columns(make_labelled_df(spark, EXAMPLES * 2 + invalid_rows)),
        landmarks=30,
    )


def test_kernel_is_cosine_similarity_of_character_ngrams():
    def extract_ngrams(text):
        return {
            f" {text}    "[start : start + size]
            for size in range(1, 5)
            for start in range(len(text) + 2)
        }

    a, b = generate_text(1, 60), generate_text(2, 90)
    expected = len(extract_ngrams(a) & extract_ngrams(b)) / np.sqrt(
        len(extract_ngrams(a)) * len(extract_ngrams(b))
    )
    assert kernel([a, a.upper()], [b, a]) == pytest.approx(
        np.array([[expected, 1], [expected, 1]]), abs=0.01
    )


def test_matches_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    texts, languages = zip(*EXAMPLES[:30])
    fitted_model = fit_language_model(make_labelled_df(spark, EXAMPLES[:30]), ridge=0.1)
    one_hot_labels = np.array(
        [
            [label == language for language in fitted_model.languages]
            for label in languages
        ],
        float,
    )
    unseen_texts = [generate_text(99, 25, language) for language in SYLLABLES]
    expected_scores = kernel(unseen_texts, texts) @ np.linalg.solve(
        kernel(texts, texts) + 0.1 * np.eye(30), one_hot_labels
    )
    assert fitted_model.predict(pa.array(unseen_texts)).field(
        "score"
    ).to_pylist() == pytest.approx(expected_scores.max(axis=1), abs=2e-3)


def test_batch_predictions_match_single_row_predictions(model):
    texts = [
        generate_text(seed, seed, language)
        for seed in range(25)
        for language in SYLLABLES
    ]
    assert model.predict(pa.array(texts)).to_pylist() == [
        model.predict(pa.array([text]))[0].as_py() for text in texts
    ]


def test_handles_edge_case_rows(spark, model):
    mixed_language_text = f"{generate_text(1, 12, 'en')} {'- ' * 50_000} {generate_text(2, 700_000, 'de')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3!"),
        (None, generate_text(5, 9, "es")),
        *[(4, generate_text(6, 9))] * 2,
        (5, mixed_language_text),
    ]
    result_df = identify_languages(
        with_clashing_columns(make_documents_df(spark, rows)), model
    )
    assert_same_rows(
        result_df.select(
            "doc_id", "lang_pred", col("score").between(0.3, 1), col("score") == 0
        ),
        [
            *((doc_id, "und", False, True) for doc_id in (1, 2, 3)),
            *(
                (doc_id, language, True, False)
                for doc_id, language in [(None, "es"), (4, "en"), (4, "en"), (5, "de")]
            ),
        ],
    )


def test_drops_unknown_languages_and_preserves_other_rows(spark, model):
    rows = [
        (1, generate_text(50, 40)),
        (2, "совсем другой язык и другие буквы"),
        (3, None),
        (4, "42"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    assert collect_rows(keep_identified(docs_df, model)) == collect_rows(
        docs_df.filter("doc_id = 1")
    )


def test_handles_empty_input(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).count() == 0
    untrained_result_df = identify_languages(
        make_documents_df(spark, [(1, "text")]),
        fit_language_model(make_labelled_df(spark, [])),
    )
    assert collect_rows(untrained_result_df) == [(1, "text", "und", 0.0)]


def test_identifies_held_out_documents_without_label_leakage(
    spark, sample_data, tmp_path
):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_stored_rows(sample_data, "documents")
    }
    predictions = collect_records(jobs.predict_languages(spark, sample_data))
    held_out = [row for row in predictions if row["held_out"]]
    assert (
        np.mean([row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out])
        > 0.97
    )

    is_held_out = col("doc_id").isin([row["doc_id"] for row in held_out])
    docs_df = read_corpus_table(spark, sample_data)
    mislabelled_df = docs_df.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        jobs.predict_languages(spark, str(tmp_path)),
        [tuple(row.values()) for row in predictions],
    )
