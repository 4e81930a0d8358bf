"""Shingling, MinHash signatures, and filtering and verification of candidate pairs."""

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tamiz.llm.batches import sizes_to_offsets, concat_ranges, split_words
from tamiz.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

# An odd 64-bit multiplier derived from the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Signature agreement may fall this many standard deviations below the expected value for a pair at the threshold.
_AGREEMENT_MARGIN = 6

_PARITY_BITS_PER_SHINGLE = 2


class ShingleSets(NamedTuple):
    """Sorted, distinct 64-bit shingle hashes per text. Text ``i`` maps to ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def each(self) -> list[np.ndarray]:
        """Return one array view of shingle hashes per text."""
        return [self.hashes[start:end] for start, end in pairwise(self.bounds.tolist())]


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Hash each n-gram of ``shingle_words`` words after ASCII lowercasing. A shorter text forms a single shingle."""
    words = split_words(pc.ascii_lower(texts))
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)

    starts = sizes_to_offsets(n_words + shingle_words)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = words.hashes()[words.index]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_words):
        rolling_hashes = (
            rolling_hashes * _HASH_MULTIPLIER
            + padded[offset : offset + len(rolling_hashes)]
        )

    raw_shingles = ShingleSets(
        rolling_hashes[concat_ranges(starts[:-1], n_shingles)],
        sizes_to_offsets(n_shingles),
    )
    for hashes in raw_shingles.each():
        hashes.sort()
    is_first_occurrence = np.ones(len(raw_shingles.hashes), bool)
    is_first_occurrence[1:] = raw_shingles.hashes[1:] != raw_shingles.hashes[:-1]
    is_first_occurrence[raw_shingles.bounds[:-1][n_shingles > 0]] = True
    return ShingleSets(
        raw_shingles.hashes[is_first_occurrence],
        sizes_to_offsets(is_first_occurrence)[raw_shingles.bounds],
    )


class MinHash:
    """A family of multiply-add-shift hash functions, with LSH banding tuned to a Jaccard threshold.

    The number of bands is chosen so that a pair at the threshold shares no bucket with probability at most ``miss``.
    """

    def __init__(self, threshold: float, band_rows: int, miss: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("The similarity threshold must be above 0 and at most 1")
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        self.bands = (
            1
            if threshold == 1
            else math.ceil(math.log(miss) / math.log1p(-(threshold**band_rows)))
        )
        n_hashes = self.bands * band_rows
        self.least_agreement = n_hashes * threshold - _AGREEMENT_MARGIN * math.sqrt(
            n_hashes * threshold * (1 - threshold)
        )
        self._functions = np.random.default_rng(0).integers(
            1 << 64, size=(n_hashes, 2), dtype=np.uint64
        )

    def signatures(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Return one signature row per set, with the 32-bit minimum of each hash function. Empty sets get zeros."""
        non_empty = np.diff(shingle_sets.bounds) > 0
        keys = shingle_sets.hashes >> np.uint64(32)
        starts = shingle_sets.bounds[:-1][non_empty]
        min_hashes = np.zeros((len(self._functions), len(non_empty)), np.uint64)
        values = np.empty_like(keys)
        for row, (multiplier, offset) in zip(min_hashes, self._functions):
            np.multiply(keys, multiplier, out=values)
            values += offset
            row[non_empty] = np.minimum.reduceat(values, starts)
        return min_hashes.T >> np.uint64(32)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Compute LSH bucket keys by hashing each signature band together with its band index."""
        keys = np.arange(self.bands, dtype=np.uint64)
        for min_hashes in np.split(
            signatures, len(self._functions) // self.bands, axis=1
        ):
            keys = keys * _HASH_MULTIPLIER + min_hashes
        return np.ascontiguousarray(keys).view(np.int64)

    def parity(self, hashes: np.ndarray) -> bytes:
        """Build a parity bitmap in which each shingle toggles one bit, sized for the largest possible similar set."""
        width = _parity_width(math.ceil(len(hashes) / self.threshold))
        toggle_counts = np.bincount(
            (hashes >> np.uint64(32)).astype(np.int64) % width, minlength=width
        )
        return np.packbits(toggle_counts & 1).tobytes()

    def reaches(
        self, total_size: np.ndarray | int, sym_diff_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check the Jaccard threshold in integer arithmetic, given two sets' total size and symmetric difference."""
        intersection = total_size - sym_diff_size
        union = total_size + sym_diff_size
        return (
            self.threshold.denominator * intersection
            >= self.threshold.numerator * union
        )

    def similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        return self.reaches(
            len(left) + len(right), len(np.setxor1d(left, right, assume_unique=True))
        )


class CandidateFilter:
    """Prunes candidate pairs in a group of documents without needing their full shingle sets.

    Set sizes and parity bitmaps give lower bounds on the symmetric difference, so they produce no false negatives.
    They matter in large duplicate groups, where most pairs are too close to the threshold to classify by signature.
    """

    def __init__(
        self,
        family: MinHash,
        sizes: Sequence[int],
        signatures: Sequence[bytes],
        parities: Sequence[bytes],
    ) -> None:
        self._family = family
        self._sizes = np.array(sizes, np.int64)
        self._signatures = np.frombuffer(b"".join(signatures), np.uint8).reshape(
            len(sizes), -1
        )
        self._parities = [np.frombuffer(parity, np.uint64) for parity in parities]
        self._folded: dict[int, np.ndarray] = {}

    def passing(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the document indices in ``candidates`` that may be similar to the document at ``query_idx``."""
        query_size = self._sizes[query_idx]
        sizes = self._sizes
        candidates = candidates[
            self._family.reaches(
                query_size + sizes[candidates], abs(query_size - sizes[candidates])
            )
        ]
        if not len(candidates):
            return candidates
        parities = self._folded_to(_parity_width(int(query_size)) // 64)
        hamming_distance = np.bitwise_count(
            parities[candidates] ^ parities[query_idx]
        ).sum(axis=1, dtype=np.int64)
        candidates = candidates[
            self._family.reaches(query_size + sizes[candidates], hamming_distance)
        ]
        agreement = (self._signatures[candidates] == self._signatures[query_idx]).sum(
            axis=1
        )
        return candidates[agreement >= self._family.least_agreement]

    def _folded_to(self, n_words: int) -> np.ndarray:
        if n_words not in self._folded:
            self._folded[n_words] = np.zeros((len(self._parities), n_words), np.uint64)
            for row, parity in zip(self._folded[n_words], self._parities):
                if len(parity) >= n_words:
                    np.bitwise_xor.reduce(parity.reshape(-1, n_words), out=row)
        return self._folded[n_words]


def _parity_width(n_shingles: int) -> int:
    return max(256, 1 << (_PARITY_BITS_PER_SHINGLE * n_shingles).bit_length())
