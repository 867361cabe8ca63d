import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from callblotter.llm.packing import END_OF_DOCUMENT_ID, assemble_sequences
from callblotter.llm.tokens import load_tokenizer_definition
from tests.comparison import assert_same_rows, collect_records
from tests.llm.corpus import SYLLABLES, generate_text, with_clashing_columns
from tests.samples import make_df

BENCHMARK_TEXT = generate_text(999, 30)


def write_input_tables(spark, input_dir, rows):
    """Write the documents and benchmark tables and return the documents DataFrame."""
    docs_df = make_df(
        spark, rows, "doc_id bigint, text string, lang string"
    ).withColumn("n_chars", lit(-1).cast("long"))
    with_clashing_columns(docs_df).write.parquet(f"{input_dir}/documents.parquet")
    make_df(spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def run_pipeline(spark, base_dir, rows):
    """Run the pipeline on the given rows and return the records written by each stage."""
    docs_df = write_input_tables(spark, base_dir, rows)
    corpus_pipeline.run(spark, str(base_dir), f"{base_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{base_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return [collect_records(df) for df in stage_dfs]


def test_applies_each_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_docs = [
        (seed, generate_text(seed, 20 + seed, language), language)
        for seed, language in enumerate([*SYLLABLES] * 20)
    ]
    clean_docs += [
        (None, generate_text(70, 50), None),
        (5, generate_text(71, 100_000), "en"),
    ]
    unknown_language_docs = [(100, None, "en"), (101, "", None), (102, "1 2 3", "de")]
    duplicate_docs = [
        clean_docs[0],
        (103, clean_docs[30][1].upper(), "en"),
        (104, f"{clean_docs[57][1]} more", "en"),
    ]
    contaminated_doc = (
        105,
        f"{generate_text(72, 40)} {BENCHMARK_TEXT} {generate_text(73, 40)}",
        "en",
    )
    # The email address is synthetic.
    pii_doc = (106, f"{generate_text(74, 40)} ann@example.org", "en")

    *stage_outputs, chunks = run_pipeline(
        spark,
        tmp_path,
        [
            *clean_docs,
            *unknown_language_docs,
            *duplicate_docs,
            contaminated_doc,
            pii_doc,
        ],
    )

    redacted_doc = (106, f"{generate_text(74, 40)} [EMAIL]", "en")
    expected = [
        [*clean_docs, *duplicate_docs, contaminated_doc, pii_doc],
        [*clean_docs, contaminated_doc, pii_doc],
        [*clean_docs, pii_doc],
        [*clean_docs, redacted_doc],
    ]
    for actual_rows, expected_rows in zip(stage_outputs, expected):
        assert sorted(
            ((row["doc_id"], row["text"], row["lang"]) for row in actual_rows), key=str
        ) == sorted(expected_rows, key=str)
    assert {row["n_chars"] for row in stage_outputs[-1]} == {-1, len(redacted_doc[1])}
    assert sum(chunk["start"] == 0 for chunk in chunks) == len(clean_docs) + 1


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [None, 3, 3, 4]),
        ("near_duplicates", [1, 1, 2, None, 3, 4]),
        ("decontamination", [1, 1, 2, None, 3, 3]),
        ("personal_data", [1, 1, 2, None, 3, 3, 4]),
        ("packing", [1, 1, 2, None, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, stage, kept):
    input_rows = [
        (1, None),
        (1, None),
        (2, ""),
        (None, generate_text(1, 30)),
        (3, generate_text(2, 30)),
        (3, generate_text(2, 30)),
        (4, BENCHMARK_TEXT),
    ]
    docs_df = write_input_tables(spark, tmp_path, [(*row, None) for row in input_rows])
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, str(tmp_path))
    assert_same_rows(result_df.select("doc_id"), [(doc_id,) for doc_id in kept])
    if stage != "packing":
        assert result_df.dtypes == docs_df.dtypes
        assert {
            (row["doc_id"], row["text"]) for row in collect_records(result_df)
        } <= set(input_rows)


def test_packed_sequences_preserve_document_tokens(spark, tmp_path):
    texts = [generate_text(1, 30), generate_text(2, 5000), ""]
    docs_df = write_input_tables(
        spark, tmp_path, [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    )
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_records(assemble_sequences(chunks_df))
    }
    unpacked_token_ids = [[] for _ in texts]
    for chunk in collect_records(chunks_df.orderBy("start")):
        unpacked_token_ids[chunk["doc_id"]] += sequences[chunk["sequence_id"]][
            chunk["offset"] :
        ][: chunk["length"]]
    tokenizer = Tokenizer.from_str(load_tokenizer_definition())
    assert unpacked_token_ids == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, END_OF_DOCUMENT_ID]
        for text in texts
    ]


@pytest.mark.parametrize("rows", [[], [(None, None, None)]])
def test_empty_or_all_null_input_produces_empty_outputs(spark, tmp_path, rows):
    assert run_pipeline(spark, tmp_path, rows) == [[]] * 5
