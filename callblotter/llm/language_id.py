"""Language identification by kernel ridge regression on a string kernel.

The kernel is the blended-spectrum presence kernel: the number of character n-grams, of any length up to
`MAX_GRAM`, that two texts share, normalised so that self-similarity is 1. N-grams are hashed into
`FEATURES` buckets. Under the Nystrom approximation, a language's score is a weighted sum of the kernel values
between a text and a few landmark texts. The weights are fitted by one-vs-rest ridge regression.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    row_number,
    struct,
    xxhash64,
)

from callblotter.llm.frames import (
    Batches,
    map_text_chunks,
    clean_text,
    with_text_results,
)
from callblotter.plans.workspace import checkpoint

UNDETERMINED = "und"
MAX_GRAM = 4
FEATURE_BITS = 16
FEATURES = 2**FEATURE_BITS
MAX_EXAMPLES = 12_000
LANDMARKS = 256
RIDGE = 0.01
MIN_SCORE = 0.25

_TEXTS_PER_PRODUCT = 32


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. `weights` (features x languages) is the landmark features times their dual coefficients."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        outputs = np.concatenate(
            [
                _project_normalised_features(presence, self.weights)
                for presence in iter_feature_matrices(texts)
            ]
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        label_indices = np.where(
            has_letter, outputs.argmax(axis=1), len(self.languages)
        )
        score = np.where(has_letter, outputs.max(axis=1).clip(0, 1), 0.0)
        return pa.StructArray.from_arrays(
            [pa.array([*self.languages, UNDETERMINED]).take(label_indices), score],
            ["lang_pred", "score"],
        )


def fit_language_model(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    landmarks: int = LANDMARKS,
    ridge: float = RIDGE,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` of at most `max_examples` rows, split evenly across languages.

    Rows with no language or no letters are ignored, and duplicates count once. Examples are sampled by a hash
    of their text. With no examples, the model predicts `UNDETERMINED` for every text.
    """
    valid_rows = labelled.select(
        clean_text(), col("lang").cast("string").alias("lang")
    ).filter("lang IS NOT NULL")
    counts = dict(valid_rows.groupBy("lang").count().limit(landmarks + 1).collect())
    if len(counts) > min(landmarks, max_examples):
        raise ValueError(
            "Each language needs a landmark and an example; raise `landmarks` or `max_examples`."
        )
    examples = checkpoint(
        _sample_per_language(valid_rows, counts, max_examples // max(len(counts), 1))
    )
    landmark_rows = examples.orderBy("rank", "lang").limit(landmarks).toArrow()
    if not len(landmark_rows):
        return LanguageModel((UNDETERMINED,), np.zeros((FEATURES, 1), np.float32))

    languages = tuple(sorted(set(landmark_rows["lang"].to_pylist())))
    presence = np.concatenate(
        list(iter_feature_matrices(landmark_rows["text"].combine_chunks()))
    )
    moments = _compute_normal_equations(
        examples, languages, np.packbits(presence, axis=1)
    )
    feature_indices, features = _build_landmark_features(presence)
    landmark_kernel = (features.T @ features).astype(float) + 1e-6 * np.eye(
        len(presence)
    )
    dual_coefs = np.linalg.lstsq(
        moments[:, : len(presence)] + ridge * landmark_kernel,
        moments[:, len(presence) :],
    )[0]

    # Quantise the weights so that float32 sums are exact and scores do not depend on batching.
    weights = np.zeros((FEATURES, len(languages)), np.float32)
    weights[feature_indices] = np.round(features @ dual_coefs * 2**12) / 2**12
    return LanguageModel(languages, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` from 0 to 1, replacing any columns with those names. Only `text` is read.

    The score is the regression output, so it is low for text unlike any known language. A text that is null
    or has no letters gets `und` with score 0. Texts are never truncated. Ties go to the language that
    sorts first. There is one output row per input row, so empty input produces empty output.
    """
    return with_text_results(docs, model.predict, "lang_pred string, score double")


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows, unchanged, whose text scores at least `min_score` for one of the model's languages.

    A model with no trained languages cannot classify text, so in that case every row containing a letter is kept.
    """
    if model.languages == (UNDETERMINED,):
        return docs.filter(clean_text().rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select("text", struct("*").alias("row")), model
    )
    return predictions.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
    ).select("row.*")


def iter_feature_matrices(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a boolean feature presence matrix per small batch of texts, after lowercasing and padding with spaces."""
    for start in range(0, len(texts), _TEXTS_PER_PRODUCT):
        batch = pc.utf8_lower(texts[start : start + _TEXTS_PER_PRODUCT])
        letters = pc.replace_substring_regex(batch, r"[^\p{L}\p{M} ]+ ?", " ")
        padded = [f" {text}{' ' * MAX_GRAM}" for text in letters.to_pylist()]
        code_points = np.frombuffer(
            ("".join(padded) + " " * MAX_GRAM).encode("utf-32-le"), np.uint32
        )
        lengths = list(map(len, padded))
        row_offsets = np.repeat(
            np.arange(len(padded), dtype=np.int64) * FEATURES, lengths
        )
        # N-grams that would cross into the next text go to an extra row that is discarded.
        row_offsets[np.cumsum(lengths)[:, None] - np.arange(1, MAX_GRAM)] = (
            len(padded) * FEATURES
        )
        presence = np.zeros((len(padded) + 1) * FEATURES, bool)
        ngram_hashes = np.zeros(len(row_offsets), np.uint32)
        for step in range(MAX_GRAM):
            ngram_hashes += code_points[step : step + len(row_offsets)]
            ngram_hashes *= np.uint32(0x9E3779B1)
            presence[row_offsets + (ngram_hashes >> (32 - FEATURE_BITS))] = True
        yield presence.reshape(-1, FEATURES)[:-1]


def _project_normalised_features(
    presence: np.ndarray,
    matrix: np.ndarray,
    feature_indices: np.ndarray | slice = slice(None),
) -> np.ndarray:
    """Multiply the L2-normalised feature vectors by `matrix`, which has one row per feature in `feature_indices`."""
    norms = np.sqrt([np.count_nonzero(row) for row in presence])
    return presence[:, feature_indices].astype(np.float32) @ matrix / norms[:, None]


def _build_landmark_features(presence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of features in any landmark, and a matrix over them with one unit-norm column per landmark."""
    feature_indices = np.flatnonzero(presence.any(axis=0))
    return feature_indices, presence[:, feature_indices].T / np.sqrt(
        presence.sum(axis=1), dtype=np.float32
    )


def _sample_per_language(
    labelled: DataFrame, counts: dict[str, int], max_per_language: int
) -> DataFrame:
    """Return each language's first distinct texts in hash order, with their `rank`. Prefiltering keeps the shuffle small."""
    fractions = {
        language: min(1.0, 1.5 * max_per_language / count)
        for language, count in counts.items()
    }
    fraction = map_from_arrays(
        lit(list(fractions)).cast("array<string>"), lit(list(fractions.values()))
    )[col("lang")]
    uniform_hash = xxhash64("text") / 2.0**64 + 0.5
    sampled = labelled.filter(
        (uniform_hash <= fraction) & col("text").rlike(r"\p{L}")
    ).distinct()
    rank = row_number().over(Window.partitionBy("lang").orderBy(uniform_hash))
    return sampled.withColumn("rank", rank).filter(col("rank") <= max_per_language)


def _compute_normal_equations(
    examples: DataFrame, languages: tuple[str, ...], packed_landmarks: np.ndarray
) -> np.ndarray:
    """Return [K'K | K'Y], where K is the example-by-landmark kernel matrix and Y holds the one-hot labels."""
    shape = len(packed_landmarks), len(packed_landmarks) + len(languages)

    def accumulate_moments(chunks: Batches) -> Batches:
        feature_indices, features = _build_landmark_features(
            np.unpackbits(packed_landmarks, axis=1).view(bool)
        )
        total = np.zeros(shape)
        for chunk in chunks:
            kernel = np.concatenate(
                [
                    _project_normalised_features(presence, features, feature_indices)
                    for presence in iter_feature_matrices(chunk["text"])
                ]
            )
            label_indices = pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()
            total += kernel.T @ np.hstack(
                [kernel, np.eye(len(languages))[label_indices]]
            )
        yield pa.record_batch([np.arange(total.size), total.ravel()], ["cell", "value"])

    repartitioned = examples.repartition(
        min(examples.sparkSession.sparkContext.defaultParallelism, 32)
    )
    partial_sums = map_text_chunks(
        repartitioned, accumulate_moments, "cell long, value double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value"))
    return sums.toArrow().sort_by("cell")["value"].to_numpy().reshape(shape)
