"""Jobs that run the corpus operators on the tables in a data directory, using production settings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    nullif,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
)

from callblotter.llm import identifiers, secret_scan
from callblotter.llm.decontamination import find_benchmark_passages
from callblotter.llm.frames import read_corpus_table
from callblotter.llm.hamming_search import find_nearest_codes, binarise_by_sign
from callblotter.llm.jaccard_join import find_near_duplicate_groups, find_similar_pairs
from callblotter.llm.language_id import fit_language_model, identify_languages
from callblotter.llm.license_scan import scan_licenses
from callblotter.llm.packing import pack_documents
from callblotter.llm.sanitisation import sanitise
from callblotter.llm.toxicity import fit_toxicity_model, score_toxicity
from callblotter.llm.url_filter import classify_urls


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document, with counts of those that look live or are copied examples.

    `source` is the document's repository, and the part before the first slash is the repository owner.
    """
    docs = read_corpus_table(spark, data_dir)
    scanned = secret_scan.scan_secrets(
        docs, "source", substring_index("source", "/", 1)
    )
    return scanned.select(
        "doc_id",
        *_span_summary(
            "findings",
            [detector.kind for detector in secret_scan.HIGH_CONFIDENCE_DETECTORS],
        ),
        _count_matching("findings.verdict", "live"),
        _count_matching("findings.verdict", "example"),
    )


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII and the terms that would reveal it, with a digest of the sanitised text."""
    return sanitise(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *_span_summary("spans", identifiers.KINDS),
        _count_matching("spans.kind", "term"),
        sha2("sanitised", 256).alias("sanitised_sha256"),
    )


def filter_pages(
    spark: SparkSession, data_dir: str, block_list: str | None = None
) -> DataFrame:
    """Each page judged by a block list: text files with one URL per line, by default the folder's `block_list.txt`."""
    blocked_urls = spark.read.text(block_list or f"{data_dir}/block_list.txt").toDF(
        "url"
    )
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), blocked_urls)


def list_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every near-duplicate pair of distinct texts with its Jaccard similarity."""
    return find_similar_pairs(read_corpus_table(spark, data_dir))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the smallest id among its exact and near duplicates, and the size of that group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token training sequences and return the position of each segment."""
    return pack_documents(read_corpus_table(spark, data_dir), with_ids=False)


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report documents that contain a benchmark item or a near duplicate of one, with the item and its position."""
    return find_benchmark_passages(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def predict_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and summarise the evidence. A fifth of the labels is held out for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_in_fold(0, 5)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        size("evidence").alias("n_neighbours"),
        get("evidence.cosine", 0).alias("nearest_cosine"),
    )


def report_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences whose text or notice appears in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth embedding, by Hamming distance between sign bits."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    codes = embeddings.select(
        col("vec_id").alias("id"), binarise_by_sign("embedding").alias("code")
    )
    return find_nearest_codes(codes.filter(col("id") % 100 == 0), codes)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents is held out for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership. A null `doc_id` yields null, excluding the row from both the training and holdout sets."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def _count_matching(array_col: str, target: str) -> Column:
    return (
        size(F.filter(array_col, lambda value: value == target))
        .cast("long")
        .alias(f"n_{target}")
    )


def _span_summary(spans_col: str, base_kinds: Sequence[str]) -> list[Column]:
    """Return columns for the span count per base kind, a digest of those spans, and all spans as `kind:start:end`.

    The base kinds depend only on the text, so their digest is comparable across corpora.
    """

    def serialise_spans(spans: Column) -> Column:
        def to_sortable_struct(span: Column) -> Column:
            kind_rank = nullif(
                array_position(lit(list(base_kinds)), span["kind"]), lit(0)
            )
            formatted = concat_ws(":", span["kind"], span["start"], span["end"]).alias(
                "written"
            )
            return struct(
                span["start"], coalesce(kind_rank, lit(len(base_kinds) + 1)), formatted
            )

        return array_join(
            sort_array(transform(spans, to_sortable_struct))["written"], ","
        )

    base_spans = F.filter(spans_col, lambda span: span["kind"].isin(*base_kinds))
    counts = [_count_matching(f"{spans_col}.kind", kind) for kind in base_kinds]
    return [
        *counts,
        sha2(serialise_spans(base_spans), 256).alias("base_sha256"),
        serialise_spans(col(spans_col)).alias("spans"),
    ]
