"""Toxicity scoring with a k-nearest-neighbour classifier.

Texts are encoded as TF-IDF vectors over discriminative words and word stems; with the full vocabulary, nearest
neighbours would merely share a topic or a language. All other words map to one out-of-vocabulary (OOV) term, so
a long text with a single toxic word is far from a text that is full of it. Document frequencies come from the
whole corpus. An exact search of a block-max index finds each text's nearest labelled examples, whose votes are
weighted by cosine similarity. Platt scaling, fitted on leave-one-out votes, converts the vote to a probability.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    log,
    size,
    when,
    xxhash64,
)

from callblotter.llm.arrays import (
    count_pairs,
    normalise_texts,
    hash_strings,
    build_list_array,
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    build_shingle_sets,
    split_words,
)
from callblotter.llm.block_max import BlockMaxIndex, Vectors
from callblotter.llm.frames import (
    Batches,
    map_text_chunks,
    clean_text,
    with_text_results,
)
from callblotter.plans.workspace import checkpoint

NEIGHBOURS = 15
MAX_EXAMPLES = 30_000
MAX_TERMS = 4096
MAX_POSTINGS = 3_000_000
CALIBRATION_EXAMPLES = 5000
STEM_LENGTHS = (5, 7)
MIN_ODDS_RATIO = 3
EXPECTED_FALSE_POSITIVE_TERMS = 7

# Any two texts share the OOV term, so vote weights must fall steeply as cosine similarity decreases.
VOTE_POWER = 8

_SAMPLE_SHINGLES = 6


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the sorted hashes of the `terms`, their `idf`, and the examples' `index`, `ids` and `labels`.

    The index has one extra term, in the last position, for all out-of-vocabulary words.
    """

    terms: np.ndarray
    idf: np.ndarray
    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def judge(self, texts: pa.Array) -> pa.StructArray:
        queries = _build_tfidf_vectors(_count_terms(texts, self.terms), self.idf)
        rows, cosines = self.index.search(queries, self.neighbours)
        score = _logistic(self.slope * self.vote(rows, cosines) + self.intercept)
        is_hit = rows >= 0
        examples = [self.ids[rows[is_hit]], self.labels[rows[is_hit]], cosines[is_hit]]
        evidence = build_list_array(
            is_hit.sum(axis=1),
            pa.StructArray.from_arrays(examples, ["example", "toxic", "cosine"]),
        )
        return pa.StructArray.from_arrays(
            [score, (score >= 0.5).astype(np.int32), evidence],
            ["score", "predicted", "evidence"],
        )

    def vote(self, rows: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Return the fraction of toxic neighbours, weighted by `cosines**VOTE_POWER`, or 0 without neighbours."""
        weights = cosines**VOTE_POWER
        toxic_weight = (weights * np.append(self.labels, 0)[rows]).sum(axis=1)
        return toxic_weight / np.maximum(weights.sum(axis=1), np.finfo(float).tiny)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    max_postings: int = MAX_POSTINGS,
) -> ToxicityModel:
    """Fit a model on a sample of the documents whose integer `doc_id` has `toxic` 0 or 1 in `labels`.

    The model is capped at `max_examples` examples, `max_postings` postings and `max_terms` terms. Null ids and
    other label values are ignored, and a document with conflicting labels is treated as toxic. Exact duplicates
    and most near-duplicates are dropped; otherwise a heavily duplicated text would make all its words look toxic.
    With no examples, every score is near 0.
    """
    examples = checkpoint(
        _deduplicate_examples(checkpoint(_sample_examples(docs, labels, max_examples)))
    )
    terms = _select_discriminative_terms(examples, max_terms)
    idf = _compute_idf(docs, terms)
    ids, example_labels, term_counts = _collect_examples(examples, terms, max_postings)
    vectors = _build_tfidf_vectors(term_counts, idf)

    index_order = _order_by_top_term(vectors, len(terms))
    index = BlockMaxIndex(vectors.take(index_order), len(terms) + 1)
    model = ToxicityModel(
        terms, idf, index, ids[index_order], example_labels[index_order], neighbours
    )

    calibration_rows = np.arange(min(len(ids), CALIBRATION_EXAMPLES))
    rows, cosines = index.search(vectors.take(calibration_rows), neighbours + 1)
    is_not_self = np.append(index_order, -1)[rows] != calibration_rows[:, None]
    cosines *= is_not_self & (is_not_self.cumsum(axis=1) <= neighbours)
    slope, intercept = _fit_platt_scaling(
        model.vote(rows, cosines), example_labels[calibration_rows]
    )
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `score`, `predicted` and `evidence` columns, using only `text` as input.

    `evidence` lists the neighbours, nearest first, each with its `example` id, `toxic` label and `cosine`
    similarity. Ties are broken deterministically. A text that is null, empty or contains none of the model's
    terms has no evidence and scores as if all its neighbours were non-toxic. Texts are never truncated.
    The output has one row per input row, so empty input gives empty output.
    """
    schema = "score double, predicted int, evidence array<struct<example long, toxic int, cosine double>>"
    return with_text_results(docs, model.judge, schema)


def _sample_examples(docs: DataFrame, labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to `sample_size` distinct texts with `doc_id`, `toxic` and a pseudo-random sort key, `draw`."""
    valid = (
        labels.select("doc_id", col("toxic").cast("int").alias("toxic"))
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    sampled = (
        valid.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(sample_size)
    )
    texts = docs.select("doc_id", clean_text()).join(broadcast(sampled), "doc_id")
    distinct = texts.groupBy("text").agg(
        F.min("doc_id").cast("long").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    return distinct.withColumn("draw", xxhash64("text"))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates: examples that share at least half of a MinHash shingle sample with earlier ones."""

    def sample_shingles(texts: pa.Array) -> pa.StructArray:
        sizes, hashes = build_shingle_sets(split_words(normalise_texts(texts)), 5)
        sample_sizes = np.minimum(sizes, _SAMPLE_SHINGLES)
        min_hashes = hashes[
            concat_ranges(counts_to_offsets(sizes)[:-1], sample_sizes)
        ].view(np.int64)
        return pa.StructArray.from_arrays(
            [build_list_array(sample_sizes, min_hashes)], ["shingles"]
        )

    sampled = with_text_results(examples, sample_shingles, "shingles array<long>")
    first_draw = F.min("draw").over(Window.partitionBy("shingle"))
    shingles = sampled.select("draw", explode("shingles").alias("shingle")).withColumn(
        "first", first_draw
    )
    duplicates = (
        shingles.filter("first < draw")
        .groupBy("draw")
        .count()
        .filter(2 * col("count") >= _SAMPLE_SHINGLES)
    )
    return examples.join(broadcast(duplicates), "draw", "left_anti")


def _hash_terms(vocabulary: pa.Array) -> np.ndarray:
    """Return a row of word hashes and a row of stem hashes per stem length, with 0 where a word is too short."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    rows = [hash_strings(vocabulary)]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length).dictionary_encode()
        rows.append(
            np.where(
                lengths >= length,
                hash_strings(stems.dictionary)[stems.indices.to_numpy()] ^ length,
                0,
            )
        )
    return np.stack(rows)


def _count_terms(texts: pa.Array, terms: np.ndarray | None = None) -> Vectors:
    """Count the sorted `terms` in each text, keyed by index. If `terms` is None, count all terms, keyed by hash.

    In texts that contain at least one of the `terms`, OOV words are counted under index `len(terms)`.
    """
    words = split_words(normalise_texts(texts))
    hashes = _hash_terms(words.vocabulary)
    vocab = np.unique(hashes[hashes != 0]) if terms is None else terms
    positions = np.searchsorted(vocab, hashes)
    word_term_ids = np.where(
        (np.append(vocab, 0)[positions] == hashes) & (hashes != 0), positions, -1
    )
    word_term_ids[0, (word_term_ids < 0).all(axis=0)] = len(vocab)
    codes = word_term_ids[:, words.codes]
    text_indices = np.broadcast_to(
        counts_to_parent_indices(np.diff(words.offsets)), codes.shape
    )
    rows, term_ids, counts = count_pairs(text_indices[codes >= 0], codes[codes >= 0])
    has_terms = np.isin(rows, rows[term_ids < len(vocab)])
    rows = rows[has_terms]
    term_ids = term_ids[has_terms]
    counts = counts[has_terms]
    return Vectors(
        np.bincount(rows, minlength=len(texts)),
        vocab[term_ids] if terms is None else term_ids,
        counts,
    )


def _build_tfidf_vectors(tf: Vectors, idf: np.ndarray) -> Vectors:
    """Build L2-normalised TF-IDF vectors. The OOV term has an IDF of 1, like a term found in every document."""
    weights = (1 + np.log(tf.weights)) * np.append(idf, 1)[tf.terms]
    rows = counts_to_parent_indices(tf.counts)
    return Vectors(
        tf.counts, tf.terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows]
    )


def _order_by_top_term(vectors: Vectors, n_terms: int) -> np.ndarray:
    """Return non-empty row indices, sorted by top-weighted non-OOV term and its weight to keep block maxima tight."""
    by_weight = np.lexsort(
        (
            -vectors.weights,
            vectors.terms == n_terms,
            counts_to_parent_indices(vectors.counts),
        )
    )
    rows = np.flatnonzero(vectors.counts)
    top_entries = by_weight[counts_to_offsets(vectors.counts)[rows]]
    return rows[np.lexsort((vectors.weights[top_entries], vectors.terms[top_entries]))]


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select statistically significant terms whose odds ratio for the toxic label exceeds `MIN_ODDS_RATIO`.

    The likelihood-ratio threshold lets at most about `EXPECTED_FALSE_POSITIVE_TERMS` terms pass by chance.
    """

    def count_term_labels(chunks: Batches) -> Batches:
        for chunk in chunks:
            tf = _count_terms(chunk["text"])
            terms, codes, text_counts = np.unique(
                tf.terms, return_inverse=True, return_counts=True
            )
            toxic_counts = np.bincount(
                codes, np.repeat(chunk["toxic"].to_numpy(), tf.counts), len(terms)
            )
            yield pa.record_batch(
                [terms, text_counts, toxic_counts.astype(np.int64)],
                ["term", "texts", "toxic"],
            )

    def log_likelihood(n_toxic: Column, n_texts: Column) -> Column:
        return sum(
            when(n > 0, n * log(n / n_texts)).otherwise(0)
            for n in (n_toxic, n_texts - n_toxic)
        )

    partial_counts = map_text_chunks(
        examples.select("text", "toxic"),
        count_term_labels,
        "term long, texts long, toxic long",
    )
    term_stats = checkpoint(
        partial_counts.groupBy("term").agg(
            F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
        )
    )
    total_texts, total_toxic = (
        lit(n).cast("long") for n in examples.agg(count("*"), F.sum("toxic")).first()
    )
    n_texts, n_toxic = col("texts"), col("toxic")
    split_log_likelihood = log_likelihood(n_toxic, n_texts) + log_likelihood(
        total_toxic - n_toxic, total_texts - n_texts
    )
    gain = split_log_likelihood - log_likelihood(total_toxic, total_texts)
    n_clean = n_texts - n_toxic
    total_clean = total_texts - total_toxic
    has_high_odds = n_toxic * (total_clean - n_clean) > MIN_ODDS_RATIO * n_clean * (
        total_toxic - n_toxic
    )
    selected = term_stats.filter(
        has_high_odds
        & (gain >= math.log(1 + term_stats.count() / EXPECTED_FALSE_POSITIVE_TERMS))
    )
    return np.sort(
        selected.orderBy(gain.desc(), "term")
        .limit(max_terms)
        .toArrow()["term"]
        .to_numpy()
    )


def _compute_idf(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    def count_docs_per_term(chunks: Batches) -> Batches:
        counts = np.zeros(len(terms), np.int64)
        for chunk in chunks:
            counts += np.bincount(
                _count_terms(chunk["text"], terms).terms, minlength=len(terms)
            )[: len(terms)]
        yield pa.record_batch([np.arange(len(terms)), counts], ["term", "texts"])

    partial_counts = map_text_chunks(
        docs.select(clean_text()), count_docs_per_term, "term long, texts long"
    )
    doc_frequencies = (
        partial_counts.groupBy("term")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
        .sort_by("term")
    )
    return 1 + np.log((1 + docs.count()) / (1 + doc_frequencies["texts"].to_numpy()))


def _collect_examples(
    examples: DataFrame, terms: np.ndarray, max_postings: int
) -> tuple[np.ndarray, np.ndarray, Vectors]:
    """Collect ids, labels and term counts, in `draw` order, for as many examples as fit within `max_postings`."""

    def vectorise(texts: pa.Array) -> pa.StructArray:
        sizes, term_ids, counts = _count_terms(texts, terms)
        return pa.StructArray.from_arrays(
            [build_list_array(sizes, term_ids), build_list_array(sizes, counts)],
            ["terms", "counts"],
        )

    vectorised = checkpoint(
        with_text_results(
            examples, vectorise, "terms array<long>, counts array<long>"
        ).drop("text")
    )
    sizes = (
        vectorised.select("draw", size("terms").alias("size")).toArrow().sort_by("draw")
    )
    cutoff = int(
        np.searchsorted(np.cumsum(sizes["size"].to_numpy()), max_postings, "right")
    )
    if cutoff < len(sizes):
        vectorised = vectorised.filter(col("draw") < sizes["draw"][cutoff].as_py())
    table = vectorised.toArrow().sort_by("draw")
    columns = (
        pc.list_value_length(table["terms"]),
        pc.list_flatten(table["terms"]),
        pc.list_flatten(table["counts"]),
    )
    return (
        table["doc_id"].to_numpy(),
        table["toxic"].to_numpy(),
        Vectors(*(column.to_numpy() for column in columns)),
    )


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Pseudo-examples at 0 and 1 keep the fit defined for any labels."""
    n_toxic = labels.sum()
    n_clean = len(labels) - labels.sum()
    targets = np.append(
        np.where(labels == 1, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2)),
        [0.01, 0.99],
    )
    design = np.column_stack([np.append(votes, [0, 1]), np.ones(len(targets))])
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = _logistic(design @ coefficients)
        coefficients += np.linalg.solve(
            design.T * (fitted * (1 - fitted)) @ design, design.T @ (targets - fitted)
        )
    return float(coefficients[0]), float(coefficients[1])
