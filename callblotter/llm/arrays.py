"""Executor-side helpers for chunking Arrow batches and vectorised text processing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 * 1024 * 1024


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts. Text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices of `costs` totalling at most `budget`. An element over budget gets its own slice."""
    prefix_sums, start = counts_to_offsets(costs), 0
    while start < len(costs):
        end = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + budget, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_by_text_size(texts: pa.Array) -> Iterator[slice]:
    """Yield slices with at most `CHUNK_BYTES` of text. An oversized text is not split and gets its own slice.

    Unused Arrow memory is released after each slice; the pool would otherwise retain it for the worker's lifetime.
    """
    for chunk in slice_by_cost(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
        yield chunk
        pa.default_memory_pool().release_unused()


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their `text` column to bound per-task memory usage."""
    for batch in batches:
        for chunk in slice_by_text_size(batch["text"]):
            yield batch[chunk]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to the parent list index of each flattened element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def build_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers with good avalanche behaviour."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a signed 64-bit hash of each string."""
    digests = map(
        xxhash.xxh3_64_intdigest,
        strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
    )
    return np.fromiter(digests, np.uint64, len(strings)).view(np.int64)


def normalise_texts(texts: pa.Array) -> pa.Array:
    """Lowercase and replace all but letters, marks and digits with spaces, preserving code point positions."""
    return pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\p{L}\p{M}\p{N} ]", " "))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    words = tokens.filter(is_word).dictionary_encode()
    offsets = counts_to_offsets(is_word)[
        counts_to_offsets(pc.list_value_length(token_lists).to_numpy())
    ]
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), offsets)


def count_pairs(
    rows: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (rows, codes, counts) for the sorted distinct (row, code) pairs. Rows and codes must be below 2**31."""
    pairs, counts = np.unique(rows.astype(np.int64) << 32 | codes, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def build_shingle_sets(
    words: TokenizedTexts, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's count of distinct `width`-word shingles, and their unsigned hashes, sorted per text.

    A text with fewer than `width` words yields one shingle of all its words. A text without words yields none.
    """
    lengths = np.diff(words.offsets)
    starts = counts_to_offsets(lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = hash_strings(words.vocabulary).view(
        np.uint64
    )[words.codes]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]

    counts = np.minimum(lengths, np.maximum(lengths - width + 1, 1))
    hashes = mix64(rolling_hashes[concat_ranges(starts[:-1], counts)])
    offsets = counts_to_offsets(counts)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return np.diff(counts_to_offsets(is_first)[offsets]), hashes[is_first]
