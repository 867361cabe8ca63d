"""Parity sketches of hashed sets.

Each element flips one bit of a sketch. Elements that two sets share cancel out, so the Hamming distance
between two sketches is at most the size of the symmetric difference. If that is at most `d`, then at most `d`
blocks of the sketches differ, and any `d + 1` blocks include at least one match.

Blocking uses a sketch with one bit per 64-bit hash, since narrow blocks would often collide by chance.
This sketch is sparse, so each block is stored as the XOR of the positions of its set bits. XOR-folding it to
`SKETCH_BITS` bits gives a dense parity sketch, which is used for pairwise comparison.
"""

from dataclasses import dataclass

import numpy as np

from callblotter.llm.arrays import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    mix64,
)

SKETCH_BITS = 1024
SKETCH_WORDS = SKETCH_BITS // 64
BANDS = 32


def build_dense_sketches(sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each set's dense sketch as a row of `SKETCH_WORDS` integers."""
    bits = (hashes % SKETCH_BITS).astype(np.int64)
    sketches = np.zeros(len(sizes) * SKETCH_WORDS, np.int64)
    np.bitwise_xor.at(
        sketches,
        counts_to_parent_indices(sizes) * SKETCH_WORDS + bits // 64,
        1 << bits % 64,
    )
    return sketches.reshape(-1, SKETCH_WORDS)


def count_spare_blocks(band: int) -> int:
    """Return the number of extra blocks a set emits. That many of its most frequent blocks can be pruned later."""
    return 6 + 2**band // 16


@dataclass(frozen=True)
class PigeonholeBlocker:
    """Generates blocking keys for sets with a Jaccard similarity of at least `percent`.

    Band `b` covers set sizes from 2**b to 2**(b + 1) - 1. A pair is matched in the band of its smaller set.
    """

    percent: int

    def signatures(
        self, sizes: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the set index and signature of each emitted block. A signature modulo `BANDS` is its band.

        Two similar sets share more than `count_spare_blocks(band)` signatures within one band.
        """
        offsets = counts_to_offsets(sizes)
        set_indices = [np.empty(0, np.int64)]
        signatures = [np.empty(0, np.int64)]
        for band in range(int(sizes.max(initial=0)).bit_length()):
            members = np.flatnonzero(
                (sizes >= 2**band)
                & (sizes <= self._largest_partner(2 ** (band + 1) - 1))
            )
            member_indices, band_signatures = self._offer(
                band,
                sizes[members],
                hashes[concat_ranges(offsets[members], sizes[members])],
            )
            set_indices.append(members[member_indices])
            signatures.append(band_signatures.view(np.int64) & -BANDS | band)
        return np.concatenate(set_indices), np.concatenate(signatures)

    def _offer(
        self, band: int, sizes: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return set indices and signatures for each set's most populated blocks.

        All sets rank identical blocks in the same order, so prefix filtering is sufficient.
        """
        band_max_size = 2 ** (band + 1) - 1
        n_blocks = (
            3
            * self._max_difference(band_max_size + self._largest_partner(band_max_size))
            // 2
            + count_spare_blocks(band)
            + 9
        )
        element_blocks = counts_to_parent_indices(sizes) * n_blocks + (
            (hashes >> 32) * np.uint64(n_blocks) >> 32
        ).astype(np.int64)
        block_sizes = np.bincount(element_blocks, minlength=len(sizes) * n_blocks)

        max_candidate_sizes = np.where(
            sizes <= band_max_size, self._largest_partner(sizes), band_max_size
        )
        prefix_lengths = (
            self._max_difference(sizes + max_candidate_sizes)
            + 1
            + count_spare_blocks(band)
        )
        sort_keys = 255 - np.minimum(block_sizes, 255).astype(np.uint8).reshape(
            -1, n_blocks
        )
        block_indices = np.argsort(sort_keys, axis=1, kind="stable")[
            np.arange(n_blocks) < prefix_lengths[:, None]
        ]

        set_indices = counts_to_parent_indices(prefix_lengths)
        cumulative_xor = np.concatenate(
            [np.zeros(1, np.uint64), np.bitwise_xor.accumulate(hashes)]
        )[counts_to_offsets(block_sizes)]
        flat_indices = set_indices * n_blocks + block_indices
        return set_indices, mix64(
            (cumulative_xor[flat_indices] ^ cumulative_xor[flat_indices + 1])
            + block_indices.astype(np.uint64)
        )

    def _largest_partner(self, size):
        return size * 100 // self.percent

    def _max_difference(self, sum_of_sizes):
        return sum_of_sizes * (100 - self.percent) // (100 + self.percent)
