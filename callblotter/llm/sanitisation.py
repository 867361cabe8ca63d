"""Mask personal data and the terms that could be used to re-identify it.

The protected entities are the direct identifiers in the corpus and any listed names. An entity `c` has information
content IC(c) = -log p(c), and a term `t` discloses PMI(c; t) = log p(c, t) / (p(c) p(t)) of it. A term that
discloses IC(c) / alpha or more is risky (Sánchez and Batet, 2016). Probabilities are fractions of all documents,
and a term co-occurs with an entity when one text contains both. In every document that mentions the entity, a risky
term is replaced by its generalisation, or redacted if the generalisation is also risky.

Only hashes of entities and terms are shuffled, and two lossless pruning rules limit the number of pairs. First, a
term is not paired with an entity if it is too frequent to be risky even when all of the entity's documents contain
it. Second, entities that occur in exactly the same texts, as in a long list of addresses, have the same risky terms,
so only one representative is kept.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    exp,
    explode,
    lit,
    log,
    when,
    xxhash64,
)

from callblotter.llm.arrays import (
    count_pairs,
    normalise_texts,
    hash_strings,
    build_list_array,
    counts_to_parent_indices,
    split_words,
)
from callblotter.llm.frames import (
    Batches,
    join_lookup_by_size,
    map_text_chunks,
    temp_column_name,
    short_digest,
    clean_text,
    with_text_results,
)
from callblotter.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    find_identifiers,
    normalise_identifier,
)
from callblotter.operators.joins import join_group_summary
from callblotter.plans.workspace import checkpoint

ALPHA = 1.1
MIN_SUPPORT = 3

_SPANS_TYPE = pa.list_(
    pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
)


def to_initials(terms: pa.Array) -> pa.Array:
    """Generalise each term to its first three characters plus an asterisk. Requires no taxonomy."""
    return pc.utf8_replace_slice(pc.utf8_slice_codeunits(terms, 0, 3), 3, 3, "*")


@dataclass(frozen=True)
class SanitisationPolicy:
    """Configures which entities are protected and how strictly.

    `names` are protected in addition to direct identifiers. An `alpha` of 1 masks only terms that never occur
    without their entity, and larger values mask more. An association is used unsmoothed once it occurs in
    `min_support` distinct texts. Below that it is smoothed with one pseudo-observation in which the term is
    independent of the entity. `generalise` maps an array of terms to broader ones.
    """

    names: Sequence[str] = ()
    alpha: float = ALPHA
    min_support: int = MIN_SUPPORT
    generalise: Callable[[pa.Array], pa.Array] = to_initials


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Add the sensitive `spans` and the `sanitised` text, overwriting any existing columns with these names.

    A span has a `start`, an `end` and a `kind`: a kind from `identifiers`, `name`, or `term` for a risky term. In the
    sanitised text it is replaced by its kind in brackets, like `[EMAIL]`, or by a generalisation. Overlapping spans
    are masked as one. Documents that mention no entity are unchanged.

    A null text has no spans and stays null; an empty text stays empty. Texts are never truncated. Only `text` is
    read, so identical texts get identical results. Duplicate rows are kept and count towards probabilities,
    but not towards support. A term exactly at the threshold is risky. Empty input returns no rows.
    """
    texts = docs.select(clean_text())
    digest_col = temp_column_name()
    risky_terms_col = temp_column_name()
    risky_terms_lookup = checkpoint(
        _find_risky_terms(texts, policy).toDF(digest_col, risky_terms_col)
    )
    with_risky_terms = join_lookup_by_size(
        docs.withColumn(digest_col, short_digest(clean_text())),
        risky_terms_lookup,
        [digest_col],
    )

    def mask_chunk(chunk: pa.Array, risky_terms: pa.Array) -> pa.StructArray:
        spans = [[]] * len(chunk)
        masked_texts = [None] * len(chunk)
        for row, text, remaining_text, mentions in _iter_texts_with_mentions(
            chunk, policy
        ):
            edits = {span: f"[{span.kind.upper()}]" for span in mentions}
            if risky_terms[row].is_valid:
                edits |= _build_term_replacements(
                    remaining_text, risky_terms[row].values.to_numpy(), policy
                )
            spans[row], masked_texts[row] = sorted(edits), _apply_edits(text, edits)
        return pa.StructArray.from_arrays(
            [pa.array(spans, _SPANS_TYPE), pa.array(masked_texts, pa.string())],
            ["spans", "sanitised"],
        )

    schema = "spans array<struct<start int, end int, kind string>>, sanitised string"
    masked_docs = with_text_results(
        with_risky_terms, mask_chunk, schema, col(risky_terms_col)
    )
    return masked_docs.withColumn("sanitised", coalesce("sanitised", "text")).drop(
        digest_col, risky_terms_col
    )


def _find_risky_terms(texts: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return the `digest` and hashed risky `terms` of each text containing terms that disclose its entities."""
    distinct_texts = checkpoint(
        _extract_entities_and_terms(texts, policy)
        .groupBy("digest", "entities", "terms")
        .agg(count("*").alias("copies"))
    )
    information_content = log(lit(float(texts.count())) / col("with_entity"))

    def is_risky(probability: Column) -> Column:
        """Return whether a term is risky, where `probability` is p(entity | term)."""
        return (information_content > 0) & (
            (information_content + log(probability)) * policy.alpha
            >= information_content
        )

    terms = distinct_texts.select("digest", "copies", explode("terms").alias("term"))
    with_frequencies = join_group_summary(
        terms, _compute_document_frequencies(texts, policy), ["term"]
    )
    cooccurrences = join_group_summary(
        with_frequencies, _deduplicate_mentions(distinct_texts), ["digest"]
    )
    candidates = checkpoint(
        cooccurrences.filter(is_risky(col("with_entity") / col("with_term")))
    )
    pair_counts = candidates.groupBy("entity", "with_entity", "term", "with_term").agg(
        F.sum("copies").alias("with_both"), count("*").alias("support")
    )

    observed = col("with_both") / col("with_term")
    support = col("support")
    smoothed = (support * observed + exp(-information_content)) / (support + 1)
    estimate = when(support >= policy.min_support, observed).otherwise(smoothed)
    risky_pairs = pair_counts.filter(is_risky(estimate)).select("entity", "term")
    risky_occurrences = join_group_summary(
        candidates, risky_pairs, ["entity", "term"], "left_semi"
    )
    return risky_occurrences.groupBy("digest").agg(collect_set("term").alias("terms"))


def _deduplicate_mentions(distinct_texts: DataFrame) -> DataFrame:
    """Return (`digest`, `entity`) pairs with the entity's document frequency as `with_entity`.

    Entities that occur in exactly the same texts are deduplicated to one representative.
    """
    mentions = distinct_texts.select(
        "digest", "copies", explode("entities").alias("entity")
    )
    entities = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"), bit_xor(xxhash64("digest")).alias("texts")
    )
    representatives = (
        entities.groupBy("texts", "with_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("texts")
    )
    return join_group_summary(mentions.drop("copies"), representatives, ["entity"])


def _compute_document_frequencies(
    texts: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    def count_terms(chunks: Batches) -> Batches:
        for chunk in chunks:
            _, codes, hashes = _build_term_sets(normalise_texts(chunk["text"]), policy)
            yield pa.record_batch(
                [hashes, np.bincount(codes, minlength=len(hashes))], ["term", "count"]
            )

    return (
        map_text_chunks(texts, count_terms, "term long, count long")
        .groupBy("term")
        .agg(F.sum("count").alias("with_term"))
    )


def _extract_entities_and_terms(
    texts: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """For each row that mentions an entity, return the `digest` and distinct `entities` and `terms` of its full text."""

    def extract(chunks: Batches) -> Batches:
        for chunk in chunks:
            identifiers_by_row = {
                row: sorted({normalise_identifier(text, span) for span in mentions})
                for row, text, _, mentions in _iter_texts_with_mentions(
                    chunk["text"], policy
                )
            }
            if identifiers_by_row:
                rows = chunk.take(list(identifiers_by_row))
                identifiers = pa.array(list(identifiers_by_row.values()))
                entities = pa.ListArray.from_arrays(
                    identifiers.offsets, hash_strings(identifiers.values)
                )
                row_indices, codes, hashes = _build_term_sets(
                    normalise_texts(rows["text"]), policy
                )
                terms = build_list_array(
                    np.bincount(row_indices, minlength=len(rows)), hashes[codes]
                )
                yield pa.record_batch(
                    [rows["digest"], entities, terms], ["digest", "entities", "terms"]
                )

    with_digest = texts.withColumn("digest", short_digest("text"))
    return map_text_chunks(
        with_digest, extract, "digest binary, entities array<long>, terms array<long>"
    )


def _build_term_sets(
    normalised_texts: pa.Array, policy: SanitisationPolicy
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dictionary-encode each text's distinct words and generalisations as (row indices, codes, sorted hashes)."""
    words = split_words(normalised_texts)
    all_hashes = np.concatenate(
        [
            hash_strings(words.vocabulary),
            hash_strings(policy.generalise(words.vocabulary)),
        ]
    )
    hashes, codes = np.unique(all_hashes, return_inverse=True)
    row_indices = np.tile(counts_to_parent_indices(np.diff(words.offsets)), 2)
    return (
        *count_pairs(row_indices, codes.reshape(2, -1)[:, words.codes].ravel())[:2],
        hashes,
    )


def _iter_texts_with_mentions(
    texts: pa.Array, policy: SanitisationPolicy
) -> Iterator[tuple[int, str, str, list[Span]]]:
    """Yield (row index, text, normalised text with mentions blanked, mentions) for each text with an entity."""
    names = [
        name.split()
        for name in normalise_texts(pa.array(policy.names, pa.string())).to_pylist()
        if name.strip()
    ]
    name_pattern = re.compile(
        f"(?<![^ ])(?:{'|'.join(map(' +'.join, sorted(names, reverse=True)))})(?![^ ])"
    )
    row_indices = (
        np.arange(len(texts))
        if names
        else np.flatnonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    )
    candidates = texts.take(row_indices)
    for row, text, normalised_text in zip(
        row_indices.tolist(),
        candidates.to_pylist(),
        normalise_texts(candidates).to_pylist(),
    ):
        mentions = find_identifiers(text)
        if names:
            mentions += [
                Span(*match.span(), "name")
                for match in name_pattern.finditer(normalised_text)
            ]
        if mentions:
            code_points = np.frombuffer(
                normalised_text.encode("utf-32-le"), np.uint32
            ).copy()
            for span in mentions:
                code_points[span.start : span.end] = ord(" ")
            yield row, text, code_points.tobytes().decode("utf-32-le"), mentions


def _build_term_replacements(
    normalised_text: str, risky_hashes: np.ndarray, policy: SanitisationPolicy
) -> dict[Span, str]:
    """Map the span of each occurrence of a risky term to its replacement."""
    words = split_words(pa.array([normalised_text])).vocabulary
    words = words.filter(np.isin(hash_strings(words), risky_hashes))
    generalised = policy.generalise(words)
    safe_terms = pc.if_else(
        np.isin(hash_strings(generalised), risky_hashes), "[TERM]", generalised
    )
    replacements = dict(zip(words.to_pylist(), safe_terms.to_pylist()))
    matches = (
        match
        for match in re.finditer("[^ ]+", normalised_text)
        if match[0] in replacements
    )
    return {Span(*match.span(), "term"): replacements[match[0]] for match in matches}


def _apply_edits(text: str, edits: dict[Span, str]) -> str:
    parts, cursor = [], 0
    for span in sorted(edits):
        if span.start >= cursor:
            parts += [text[cursor : span.start], edits[span]]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
