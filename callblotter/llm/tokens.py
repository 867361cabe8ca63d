"""Encode full texts as token ids, using a tokenizer file from the `tokenizers` library."""

import json
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from callblotter.llm.arrays import (
    build_list_array,
    counts_to_offsets,
    concat_ranges,
    split_words,
)

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_CACHE_BYTES = 32 * 1024 * 1024

# Uncached words are joined and encoded as one text. This rare separator marks where each word's ids end.
_SEPARATOR = "¦"
_WORDS_PER_CALL = 128
_WHITESPACE_NORMALISER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}


def load_tokenizer_definition(path: str | None = None) -> str:
    """Read a tokenizer file, defaulting to `DEFAULT_TOKENIZER` in the directory set by `TOKENIZER_DIR`."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER
    ).read_text(encoding="utf-8")


class Encoder:
    """Encodes text without special tokens, truncation or padding.

    If the tokenizer drops whitespace, a word's ids do not depend on its context, so each distinct word is encoded
    once and cached. The cache stops growing at `MAX_CACHE_BYTES`; frequent words tend to fill it first.
    """

    def __init__(self, definition: str):
        # Spark gives a task one core, and the library's own threads would compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._ids(_SEPARATOR)
        self._by_word = bool(self._separator) and self._drops_white_space(
            json.loads(definition)
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the flattened token ids."""
        if not self._by_word:
            ids = self._encode_each(texts.to_pylist())
            return ids.offsets.to_numpy(), ids.values.to_numpy()
        words = split_words(texts)
        ids = self._encode_words(words.vocabulary.cast(pa.string()))
        offsets = ids.offsets.to_numpy()
        counts = np.diff(offsets)[words.codes]
        return (
            counts_to_offsets(counts)[words.offsets],
            ids.values.to_numpy()[concat_ranges(offsets[words.codes], counts)],
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        cache_to_input = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(cache_to_input >= 0)
        cache_misses = np.setdiff1d(
            np.arange(len(words)), cache_to_input[cache_hits], assume_unique=True
        )
        new_ids = self._encode_joined(
            words.take(cache_misses).to_numpy(zero_copy_only=False)
        )
        ids = pa.concat_arrays([self._word_ids.take(cache_hits), new_ids])
        if self._words.nbytes + self._word_ids.nbytes < MAX_CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, words.take(cache_misses)])
            self._word_ids = pa.concat_arrays([self._word_ids, new_ids])
        return ids.take(
            np.argsort(np.concatenate([cache_to_input[cache_hits], cache_misses]))
        )

    def _encode_joined(self, words: np.ndarray) -> pa.ListArray:
        """Encode words in batches, giving the same result as `_encode_each` in far fewer tokenizer calls.

        A batch falls back to per-word encoding if any word's ids contain the separator's last id.
        """
        separator_ids = self._separator
        ids = []
        end_offsets = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            batch_ids = np.array(
                self._ids(f" {_SEPARATOR} ".join([*batch, ""])), np.uint32
            )
            batch_ends = np.flatnonzero(batch_ids == separator_ids[-1]) + 1
            if len(batch_ends) != len(batch):
                per_word_ids = self._encode_each(
                    [f"{word} {_SEPARATOR}" for word in batch]
                )
                batch_ids = per_word_ids.values.to_numpy()
                batch_ends = per_word_ids.offsets.to_numpy()[1:]
            ids.append(batch_ids)
            end_offsets.append(batch_ends + (end_offsets[-1][-1] if end_offsets else 0))
        if not ids:
            return self._encode_each([])
        offsets = np.concatenate([[0], *end_offsets])
        word_ids = np.delete(
            np.concatenate(ids),
            offsets[1:, None] - np.arange(1, len(separator_ids) + 1),
        )
        return build_list_array(np.diff(offsets) - len(separator_ids), word_ids)

    def _encode_each(self, texts: Sequence[str]) -> pa.ListArray:
        return pa.array(map(self._ids, texts), pa.list_(pa.uint32()))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _drops_white_space(self, definition: dict) -> bool:
        """Return whether all whitespace is normalised to spaces that delimit words without affecting their ids."""
        normalizer = definition.get("normalizer") or {}
        sample_words = ["It's", "42", "...", "to", "be", "(é)"]
        joined_ids, per_word_ids = (
            self._encode_each(texts).values
            for texts in ([" ".join(sample_words)], sample_words)
        )
        return (
            _WHITESPACE_NORMALISER in normalizer.get("normalizers", [normalizer])
            and joined_ids == per_word_ids
        )
