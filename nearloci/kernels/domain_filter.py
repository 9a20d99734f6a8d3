"""Lossless prefilter that rules out most proteins with a fast upper bound on the gapped scores of many profiles at once.

The Viterbi recurrence runs in int8, with every score rounded up and one state for insertions and deletions. Profiles
are packed into parallel lanes, so one lookup scores a residue for all lanes. The matrix is filled by anti-diagonals,
whose cells are independent (Wozniak, "Using video-oriented instructions to speed up sequence comparison", 1997).
"""

from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import numpy as np
import pyarrow as pa

from nearloci.kernels.arrays import RESIDUES, encode, run_starts

# These sizes keep an anti-diagonal and the profile scores in the CPU cache.
POSITIONS_PER_BATCH = 12_000
CELLS_PER_DIAGONAL = 40_000
# Cost of looking up one row of lanes, measured in cells.
LOOKUP_CELLS = 5

# In millibits: the minimum match or transition score, the maximum penalty a match absorbs from its outgoing
# transition, and the headroom for the protein position cost plus a domain's gain.
MIN_SCORE = -7000
MAX_PENALTY = 100
HEADROOM = 12_000

# The standard residues, one code for any other letter, and the separator between proteins.
_ALPHABET_SIZE = len(RESIDUES) + 2


def _allocate_aligned(n_arrays: int, size: int, fill_value: int) -> np.ndarray:
    """Allocate ``n_arrays`` rows of ``size`` bytes, each aligned to a cache line."""
    stride = size + -size % 64
    buffer = np.full(n_arrays * stride + 64, fill_value, np.int8)
    return buffer[-buffer.ctypes.data % 64 :][: n_arrays * stride].reshape(
        n_arrays, stride
    )[:, :size]


def _assign_lanes(
    sizes: np.ndarray, n_lanes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign items to the shortest lane, largest first. Return the lane lengths and each item's lane and start row."""
    lane_lengths, (lanes, start_rows) = np.zeros(n_lanes, int), np.zeros(
        (2, len(sizes)), int
    )
    for idx in np.argsort(-sizes):
        lanes[idx], start_rows[idx] = lane_lengths.argmin(), lane_lengths.min()
        lane_lengths[lanes[idx]] += sizes[idx]
    return lane_lengths, lanes, start_rows


class _ProfileLanes:
    """Profiles packed by row and lane, quantized to ``unit`` millibits. Each is reversed, with a padding row before its start.

    A profile's paths start at its ``floor``, which is ``base`` minus the cost of choosing a segment of the profile.
    """

    def __init__(
        self, matches: Sequence[np.ndarray], transitions: Sequence[np.ndarray]
    ):
        sizes = np.array([len(match) for match in matches])
        layouts = (_assign_lanes(sizes + 1, 1 << power) for power in range(6))
        lane_lengths, lanes, start_rows = min(
            layouts,
            key=lambda layout: layout[0].max() * (len(layout[0]) + LOOKUP_CELLS),
        )
        costs = 1000 * np.log2(sizes * (sizes + 1)) - MAX_PENALTY - 1
        max_score = max(int(match.max()) for match in matches)
        self.unit = (costs.max() + HEADROOM + max_score - MIN_SCORE) / 252

        def quantize_up(millibits: np.ndarray | int) -> np.ndarray:
            return np.ceil(np.maximum(millibits, MIN_SCORE) / self.unit).astype(int)

        min_quantized = quantize_up(MIN_SCORE)
        shape = (lane_lengths.max(), len(lane_lengths))
        self.lowest = int(-128 - min_quantized)
        self.ceiling = int(127 - quantize_up(max_score))
        self.base = self.lowest + int(costs.max() // self.unit)
        self.owner, self.floor = np.full(shape, -1), np.full(
            shape, self.lowest, np.int8
        )
        self.opening, self.extension = np.full((2, *shape), min_quantized, np.int8)
        self.emission = np.full(
            (shape[0], _ALPHABET_SIZE, shape[1]), min_quantized, np.int8
        )
        for profile_idx, (match, transition, lane, start_row) in enumerate(
            zip(matches, transitions, lanes, start_rows)
        ):
            mm, mi, md, im, ii, dm, dd = transition[::-1].T
            gap_open = np.maximum(mi + im, md + dm[1:].max(initial=MIN_SCORE))
            penalty = np.maximum(mm, gap_open).clip(min=-MAX_PENALTY)
            rows = slice(start_row, start_row + len(match))
            self.owner[rows, lane] = profile_idx
            self.floor[start_row : rows.stop + 1, lane] = (
                self.base - costs[profile_idx] // self.unit
            )
            self.emission[rows, :-1, lane] = quantize_up(match[::-1] + penalty[:, None])
            self.opening[rows, lane] = quantize_up(gap_open - penalty)
            self.extension[rows, lane] = quantize_up(
                np.maximum.reduce([ii, dd, gap_open - penalty])
            )
            self.opening[start_row, lane] = self.extension[start_row, lane] = (
                min_quantized
            )

    def peaks(
        self, streams: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the anti-diagonal index, cells and scores of the matches above each anti-diagonal's threshold.

        Each column of ``streams`` holds concatenated proteins. On anti-diagonal ``d``, row ``r`` scores position
        ``d + r``; cells are ordered by row, stream and lane. A path that exceeds ``ceiling`` is reported and reset.
        """
        (n_rows, n_lanes), n_streams = self.floor.shape, streams.shape[1]
        # Store the scores twice so each anti-diagonal can offset the table instead of every index into it.
        doubled_emission = np.concatenate([self.emission, self.emission]).reshape(
            -1, n_lanes
        )
        tables = [
            doubled_emission[-diagonal % n_rows * _ALPHABET_SIZE :]
            for diagonal in range(n_rows)
        ]
        lookup_indices = (
            streams + (np.arange(len(streams)) % n_rows * _ALPHABET_SIZE)[:, None]
        ).ravel()
        n_cells = self.floor.size * n_streams
        width = n_streams * n_lanes
        floor, gap_open_delta, gap_extend, matched, gap = _allocate_aligned(
            5, n_cells, 0
        )
        constants = self.floor, self.opening - self.extension, self.extension
        floor[:], gap_open_delta[:], gap_extend[:] = (
            np.tile(values, n_streams).ravel() for values in constants
        )
        states = _allocate_aligned(3, n_cells + width, self.lowest)
        (inserted, deleted), *double_buffer = (
            (state[:-width], state[width:]) for state in states
        )
        lookup_out = matched.reshape(-1, n_lanes)
        steps = zip(
            range(len(streams) - n_rows),
            thresholds.tolist(),
            cycle(tables),
            cycle(double_buffer),
        )
        for diagonal, threshold, table, (outgoing, incoming) in steps:
            table.take(
                lookup_indices[diagonal * n_streams : (diagonal + n_rows) * n_streams],
                0,
                lookup_out,
                "wrap",
            )
            np.add(matched, incoming, out=matched)
            if matched[matched.argmax()] > threshold:
                (cells,) = (matched > threshold).nonzero()
                scores = matched[cells]
                matched[cells[scores > self.ceiling]] = self.lowest
                yield diagonal, cells, scores
            np.maximum(matched, floor, out=matched)
            np.maximum(inserted, deleted, out=gap)
            np.maximum(matched, gap, out=outgoing)
            np.add(matched, gap_open_delta, out=matched)
            np.maximum(matched, gap, out=inserted)
            np.add(inserted, gap_extend, out=inserted)


def _pack_streams(
    codes: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    n_streams: int,
    padding: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Pack proteins into padded parallel streams, shortest first. Also return each position's protein index, or -1."""
    order = np.argsort(lengths)
    block_sizes = (
        np.maximum.reduceat(lengths[order], np.arange(0, len(order), n_streams)) + 1
    )
    block_starts = padding + np.cumsum(block_sizes) - block_sizes
    shape = (block_sizes.sum() + 2 * padding, n_streams)
    streams = np.full(shape, _ALPHABET_SIZE - 1, np.uint8)
    protein_indices = np.full(shape, -1, np.int32)
    for rank, (protein, start, length) in enumerate(
        zip(order, starts[order], lengths[order])
    ):
        start_row = block_starts[rank // n_streams]
        target = slice(start_row, start_row + length), rank % n_streams
        streams[target], protein_indices[target] = (
            codes[start : start + length],
            protein,
        )
    return streams, protein_indices


def _gain_bounds(
    codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, lanes: _ProfileLanes
) -> np.ndarray:
    """Return an upper bound in millibits on the total score of net-positive domains, per profile and protein.

    Each domain ends in a distinct cell, so summing the gains over all cells bounds any number of domains.
    """
    n_streams = min(max(CELLS_PER_DIAGONAL // lanes.floor.size, 1), len(lengths))
    n_rows, n_lanes = lanes.floor.shape
    streams, protein_indices = _pack_streams(
        codes, starts, lengths, n_streams, n_rows + 1
    )
    thresholds = np.minimum(
        lanes.base + 1000 * np.log2((lengths + 3) / 3) // lanes.unit, lanes.ceiling
    )
    thresholds = np.append(thresholds, lanes.ceiling).astype(np.int16)
    suffix_min_thresholds = np.minimum.accumulate(
        thresholds[protein_indices.ravel()[::-1]]
    )[::-1][::n_streams]

    # The last row and column absorb padding cells, whose profile or protein index is -1.
    gains = np.zeros((lanes.owner.max() + 2, len(thresholds)))
    peaks = lanes.peaks(streams, suffix_min_thresholds)
    while batch := list(islice(peaks, 32)):
        diagonals, cells, scores = zip(*batch)
        row, stream, lane = np.unravel_index(
            np.concatenate(cells), (n_rows, n_streams, n_lanes)
        )
        protein = protein_indices[
            np.repeat(diagonals, [*map(len, cells)]) + row, stream
        ]
        score = np.concatenate(scores)
        gain = np.where(
            score > lanes.ceiling, np.inf, (score - thresholds[protein]).clip(min=0)
        )
        np.add.at(gains, (lanes.owner[row, lane], protein), gain)
    return gains[:-1, :-1] * lanes.unit


def find_candidate_hits(
    residues: pa.Array,
    matches: Sequence[np.ndarray],
    transitions: Sequence[np.ndarray],
    min_bits: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield candidate protein indices per profile: a superset of those whose total domain score reaches its ``min_bits``."""
    encoded = encode(residues, RESIDUES)
    sizes = np.array([len(match) + len(RESIDUES) for match in matches], int)
    batch_starts = run_starts((np.cumsum(sizes) - sizes) // POSITIONS_PER_BATCH)
    for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
        bounds = _gain_bounds(
            *encoded, _ProfileLanes(matches[batch], transitions[batch])
        )
        yield from map(np.flatnonzero, bounds >= 1000 * min_bits[batch, None])
