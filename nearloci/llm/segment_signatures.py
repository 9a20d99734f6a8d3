"""Partition the shingle universe into segments so that two similar sets nearly match in at least one segment.

Sets of sizes ``a`` and ``b`` with a Jaccard index of at least ``t`` differ in at most ``(a + b)(1 - t)/(1 + t)``
shingles. Probing with a set's subset in a segment finds the sets that are identical there, and also probing with
its one-deletion neighbours finds those that differ by one shingle. Each is one *step*. By the pigeonhole principle,
any choice of one more step than that bound finds every match (Deng, Li, Wen and Feng, "An efficient partition based
method for exact set similarity joins", 2015).
"""

import math
from bisect import bisect_left
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import xxhash

from nearloci.kernels.arrays import run_starts
from nearloci.llm.documents import word_blocks

SKETCH_WORDS = 16
MIN_BAND_RATIO = Fraction(5, 4)
# Extra segments beyond those the bound requires, so that a subset shared by chance can be skipped.
SPARE_SEGMENTS = 1

# Fibonacci hashing: multiplying by 2**64 divided by the golden ratio spreads any input over the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit shingle hashes; text shorter than a shingle gives one, or none if blank."""
    blocks = (
        np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
        for words in word_blocks(text.lower())
    )
    word_hashes = np.concatenate([np.zeros(0, np.uint64), *blocks])
    width = min(shingle_words, len(word_hashes))
    hashes = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        hashes = _mix_hashes(hashes) ^ word_hashes[offset : offset + len(hashes)]
    hashes = np.sort(hashes)
    return hashes[run_starts(hashes)]


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap of ``SKETCH_WORDS`` longs in which each shingle flips one bit.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
    """
    flips = np.bincount(
        (shingles % np.uint64(64 * SKETCH_WORDS)).view(np.int64),
        minlength=64 * SKETCH_WORDS,
    )
    return np.packbits(flips % 2 == 1).view(np.int64)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    mixed = values * _HASH_MULTIPLIER
    return mixed ^ mixed >> np.uint64(32)


class BandAssignment(NamedTuple):
    """Indexing and probing parameters for a set of a given size in one size band.

    Attributes:
        band: the maximum set size in the band.
        n_segments: the number of segments the band partitions the universe into.
        is_home: whether the set's own size is in the band. Only such sets are indexed; larger ones just probe.
        max_difference: the maximum symmetric difference between the set and a match found in this band.
        n_steps: the number of probe steps needed to find all matches of equal or smaller size.
    """

    band: int
    n_segments: int
    is_home: bool
    max_difference: int
    n_steps: int

    def subsets(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's segment index and the signature of each segment's subset.

        Signatures are additive, so subtracting a shingle gives the signature of the subset without it.
        """
        segments = (
            (shingles >> np.uint64(32)) * np.uint64(self.n_segments) >> np.uint64(32)
        ).view(np.int64)
        signatures = _mix_hashes(
            np.arange(self.n_segments, dtype=np.uint64) | np.uint64(self.band << 32)
        )
        np.add.at(signatures, segments, shingles)
        return segments, signatures


class SizeBands:
    """Ranges of set sizes that share a partitioning, wide enough that a set's smaller matches span at most two."""

    def __init__(self, threshold: Fraction):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must lie above 0 and be at most 1.")
        self._top, self._bottom = threshold.as_integer_ratio()
        self._bands = [0]
        while self._bands[-1] < 1 << 31:
            self._bands.append(
                math.floor((self._bands[-1] + 1) * max(1 / threshold, MIN_BAND_RATIO))
            )

    def _max_difference(self, size: int, other_size: int) -> int:
        return (
            (size + other_size)
            * (self._bottom - self._top)
            // (self._bottom + self._top)
        )

    def _reach(self, size: int) -> int:
        """Return the maximum symmetric difference from a larger matching set."""
        return self._max_difference(size, size * self._bottom // self._top)

    def filings(self, size: int) -> list[BandAssignment]:
        """Return the assignments for the set's own band and, if it can contain matches, the band below.

        The result is empty if only an identical set can meet the threshold.
        """
        home_index, min_index = (
            bisect_left(self._bands, n)
            for n in (size, -(-size * self._top // self._bottom))
        )
        assignments = (
            BandAssignment(
                band,
                self._reach(band) + 1 + SPARE_SEGMENTS,
                size <= band,
                self._reach(size) if size <= band else self._max_difference(size, band),
                self._max_difference(size, min(size, band)) + 1,
            )
            for band in reversed(self._bands[min_index : home_index + 1])
        )
        return [assignment for assignment in assignments if assignment.max_difference]
