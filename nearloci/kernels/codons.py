"""Codon translation and six-frame ORF detection."""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearloci.kernels.arrays import BASES, encode, concat_ranges, to_string_array

# The standard genetic code, with codons in TCAG order (TTT, TTC, TTA, TTG, TCT, ...).
STANDARD_CODE = "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"
START_CODONS = ("ATG", "GTG", "TTG")

# Codons are encoded as 0-63 in ACGT order. Any codon containing a non-ACGT base maps to this sentinel.
AMBIGUOUS = 64

# Pad both ends with unknown bases so every frame starts and ends with an ambiguous codon.
_PADDING = 3


def encode_codon(codon: str) -> int:
    return (
        16 * BASES.index(codon[0]) + 4 * BASES.index(codon[1]) + BASES.index(codon[2])
    )


def _build_translation_table() -> np.ndarray:
    table = np.full(AMBIGUOUS + 1, ord("X"), np.uint8)
    for codon, residue in zip(product("TCAG", repeat=3), STANDARD_CODE):
        table[encode_codon("".join(codon))] = ord(residue)
    return table


AMINO_ACID = _build_translation_table()
IS_STOP = AMINO_ACID == ord("*")
ENDS_SEGMENT = IS_STOP | (AMINO_ACID == ord("X"))
IS_START = np.isin(
    np.arange(AMBIGUOUS + 1), [encode_codon(codon) for codon in START_CODONS]
)
COMPLEMENT = np.array([3, 2, 1, 0, 4], np.uint8)


def codons_at_each_base(bases: np.ndarray) -> np.ndarray:
    """Return the encoded codon starting at each base."""
    first = bases[:-2]
    second = bases[1:-1]
    third = bases[2:]
    return np.where(
        (first | second | third) > 3,
        np.uint8(AMBIGUOUS),
        16 * first + 4 * second + third,
    )


def translate_genes(genes: pa.Array, has_start: bool = True) -> pa.Array:
    """Translate each gene's complete codons. If ``has_start`` is set, a leading start codon translates to ``M``."""
    bases, starts, lengths = encode(genes, BASES)
    n_codons = lengths // 3
    codon_idx = concat_ranges(np.zeros_like(n_codons), n_codons)
    codons = codons_at_each_base(bases)[np.repeat(starts, n_codons) + 3 * codon_idx]
    residues = np.where(
        has_start & (codon_idx == 0) & IS_START[codons],
        np.uint8(ord("M")),
        AMINO_ACID[codons],
    )
    return pc.if_else(genes.is_valid(), to_string_array(residues, n_codons), None)


class Frame(NamedTuple):
    """A reading frame, with ``bases`` and ``codons`` ordered 5' to 3' on its own strand."""

    strand: int
    shift: int
    bases: np.ndarray
    codons: np.ndarray

    def segments(self) -> tuple[np.ndarray, np.ndarray]:
        """Split at stop and ambiguous codons and return each segment's first and terminating codon indices."""
        ends = np.flatnonzero(ENDS_SEGMENT.take(self.codons))
        return np.concatenate([[0], ends[:-1] + 1]), ends

    def leftmost_base(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return the 0-based forward-strand offset of the leftmost base in codons ``first`` through ``last``."""
        if self.strand == 1:
            return self.shift + 3 * first - _PADDING
        return len(self.bases) - self.shift - 3 * (last + 1) - _PADDING

    def upstream(self, first: np.ndarray, width: int) -> np.ndarray:
        """Return the ``width`` bases upstream of each codon.

        Positions beyond the nearest unknown base or scaffold boundary are masked as unknown.
        """
        windows = self.bases.take(
            (self.shift + 3 * first)[:, None] - np.arange(1, width + 1), mode="clip"
        )
        windows[np.maximum.accumulate(windows, axis=1) == len(BASES)] = len(BASES)
        return windows[:, ::-1]


def six_frames(bases: np.ndarray) -> Iterator[Frame]:
    forward = np.pad(bases, _PADDING, constant_values=len(BASES))
    for strand, strand_bases in ((1, forward), (-1, COMPLEMENT.take(forward[::-1]))):
        codons = codons_at_each_base(strand_bases)
        for shift in range(3):
            yield Frame(strand, shift, strand_bases, codons[shift::3].copy())


def open_reading_frames(frame: Frame, min_bases: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last codon indices of each ORF, from a segment's first ATG through its stop codon."""
    segment_starts, ends = frame.segments()
    atg_positions = np.append(
        np.flatnonzero(frame.codons == encode_codon("ATG")), len(frame.codons)
    )
    orf_starts = atg_positions[np.searchsorted(atg_positions, segment_starts)]
    is_valid = (
        IS_STOP[frame.codons[ends]]
        & (orf_starts < ends)
        & (3 * (ends - orf_starts + 1) >= min_bases)
    )
    return orf_starts[is_valid], ends[is_valid]
