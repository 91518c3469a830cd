"""Batched computation of shingle sets and their MinHash signatures.

Each shingle is represented by its 64-bit hash. Sets are only compared pairwise, so the collision risk is negligible.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from branchwork.llm.arrays import (
    GOLDEN_RATIO_64,
    valid_window_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    window_hashes,
)


@dataclass(frozen=True)
class Shingles:
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, symbols: np.ndarray, offsets: np.ndarray, width: int) -> "Shingles":
        """Hash every window of ``width`` symbols. A shorter sequence yields one shingle, and an empty one yields none."""
        lengths = np.diff(offsets)
        hashes = window_hashes(symbols, width)
        is_valid = valid_window_mask(offsets, width)
        is_short = (lengths > 0) & (lengths < width)
        if is_short.any():
            starts = offsets[:-1][is_short]
            short_lengths = lengths[is_short]
            padded = np.full(len(starts) * width, GOLDEN_RATIO_64)
            padded[concat_ranges(np.arange(len(starts)) * width, short_lengths)] = (
                symbols[concat_ranges(starts, short_lengths)]
            )
            hashes[starts], is_valid[starts] = (
                window_hashes(padded, width)[::width],
                True,
            )
        return cls(
            hashes[is_valid],
            lengths_to_offsets(np.maximum(lengths - width + 1, lengths > 0)),
        )

    def as_sets(self) -> "Shingles":
        """Return each sequence's shingles deduplicated and sorted in ascending order."""
        hashes = self.hashes.copy()
        for start, end in pairwise(self.offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[self.offsets] = True
        return Shingles(
            hashes[is_first[:-1]],
            lengths_to_offsets(segment_sums(is_first[:-1], self.offsets)),
        )

    def signatures(self, coordinates: int, dtype: type = np.uint64) -> np.ndarray:
        """Return one MinHash signature per sequence, using ``coordinates`` permutations. Empty sequences get zeros."""
        is_nonempty = self.offsets[:-1] < self.offsets[1:]
        starts = self.offsets[:-1][is_nonempty]
        values = self.hashes.astype(dtype)
        min_hashes = np.empty((coordinates, len(starts)), dtype)
        permuted = np.empty_like(values)
        for multiplier, row in zip(
            minhash_seeds(coordinates).astype(dtype), min_hashes
        ):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(is_nonempty), coordinates), dtype)
        signatures[is_nonempty] = min_hashes.T
        return signatures


def minhash_seeds(coordinates: int) -> np.ndarray:
    """Return deterministic odd multipliers, each of which defines a permutation of the hash space."""
    return mix64(np.arange(1, coordinates + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1
