"""Score and select genes on scaffold tiles using per-genome gene feature counts."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from nearloci.kernels.arrays import BASES, encode, concat_ranges, slice_batch
from nearloci.kernels.codons import (
    AMBIGUOUS,
    IS_START,
    IS_STOP,
    START_CODONS,
    Frame,
    encode_codon,
    codons_at_each_base,
    open_reading_frames,
    six_frames,
)
from nearloci.kernels.orfs import (
    SLAB_BASES,
    UPSTREAM_BASES,
    build_orf_table,
    map_to_scaffolds,
)

# Motifs of the ribosome-binding site (RBS) AGGAGG, and the allowed spacer lengths between a motif and the start codon.
RBS_MOTIFS = ("AGGA", "GGAG", "GAGG")
RBS_SPACERS = range(5, 11)
_RBS_CODES = np.array([[BASES.index(base) for base in motif] for motif in RBS_MOTIFS])

# A genome's counts are stored in one flat array so Spark can sum them across its tiles.
_N_LETTERS = len(BASES) + 1
_N_CODONS = AMBIGUOUS + 1
_COUNT_SIZES = {
    "bases": _N_LETTERS,
    "codons": _N_CODONS,
    "starts": _N_CODONS,
    "upstream": UPSTREAM_BASES * _N_LETTERS,
    "binding": 2 * len(RBS_MOTIFS),
}
N_COUNTS = sum(_COUNT_SIZES.values())

# Priors that smooth a genome's observed counts, and their weights as pseudocounts.
START_CODON_PRIORS = (0.8, 0.13, 0.07)
PRIOR_CODONS = 300
PRIOR_STARTS = 50
PRIOR_UPSTREAMS = 500
PRIOR_BINDING = 10

MAX_OVERLAP = 30
MIN_TRAINING_BASES = 300
GENE_PENALTY = 8.0


class GeneModel(NamedTuple):
    """Log-odds scores in bits against a random background with the genome's GC content, one row per tile."""

    codons: np.ndarray
    starts: np.ndarray
    upstream: np.ndarray
    binding: np.ndarray

    @classmethod
    def from_counts(cls, counts: pa.Array) -> "GeneModel":
        matrix = counts.flatten().to_numpy().reshape(-1, N_COUNTS)
        bases, codons, starts, upstream, binding = np.split(
            matrix, np.cumsum(list(_COUNT_SIZES.values()))[:-1], axis=1
        )
        base_freqs = _normalize_counts(bases[:, :4] + bases[:, 3::-1] + 1)
        codon_background = np.pad(
            np.einsum("ti,tj,tk->tijk", *[base_freqs] * 3).reshape(-1, 64),
            ((0, 0), (0, 1)),
            "edge",
        )
        is_sense = ~IS_STOP & (np.arange(_N_CODONS) < AMBIGUOUS)
        codon_freqs = _normalize_counts(
            (codons + PRIOR_CODONS * codon_background) * is_sense
        )
        start_priors = np.zeros(_N_CODONS)
        start_priors[[encode_codon(codon) for codon in START_CODONS]] = (
            START_CODON_PRIORS
        )
        start_freqs = _normalize_counts(starts + PRIOR_STARTS * start_priors)
        upstream_counts = (
            upstream.reshape(-1, UPSTREAM_BASES, _N_LETTERS)[:, :, :4]
            + PRIOR_UPSTREAMS * base_freqs[:, None]
        )
        no_motif_prob = (1 - base_freqs[:, _RBS_CODES].prod(axis=2)) ** len(RBS_SPACERS)
        rbs_background = np.stack([no_motif_prob, 1 - no_motif_prob], axis=2)
        return cls(
            np.log2(np.where(is_sense, codon_freqs / codon_background, 1)),
            np.log2(np.where(IS_START, start_freqs / (64 * codon_background), 1)),
            np.pad(
                np.log2(_normalize_counts(upstream_counts) / base_freqs[:, None]),
                ((0, 0), (0, 0), (0, 1)),
            ),
            np.log2(
                _normalize_counts(
                    binding.reshape(rbs_background.shape)
                    + PRIOR_BINDING * rbs_background
                )
                / rbs_background
            ),
        )


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / counts.sum(axis=-1, keepdims=True)


def _match_rbs_motifs(upstream: np.ndarray) -> np.ndarray:
    """Return 0/1 flags per upstream sequence for whether each of ``RBS_MOTIFS`` occurs at an allowed spacer length."""
    motif_length = _RBS_CODES.shape[1]
    positions = (
        UPSTREAM_BASES
        - motif_length
        - np.array(RBS_SPACERS)[:, None]
        + np.arange(motif_length)
    )
    radix_weights = _N_LETTERS ** np.arange(motif_length)
    return (
        (
            (upstream[:, positions] @ radix_weights)[:, :, None]
            == _RBS_CODES @ radix_weights
        )
        .any(axis=1)
        .astype(int)
    )


class ModelledTileBatch:
    """A batch of tiles, each with a gene model built from its genome's ``counts``."""

    def __init__(self, tiles: pa.RecordBatch):
        self.tiles = tiles.drop_columns("counts")
        self.model = GeneModel.from_counts(tiles["counts"])
        self.bases, self.starts, self.lengths = encode(tiles["bases"], BASES)
        self.owner = np.repeat(
            np.arange(tiles.num_rows, dtype=np.int32), self.lengths + 1
        )

    def own_bases(self) -> np.ndarray:
        """Return the indices of the bases outside the tiles' margins."""
        first_pos, own_from, own_to = (
            self.tiles[name].to_numpy() for name in ("first_pos", "own_from", "own_to")
        )
        last_pos = np.minimum(own_to, first_pos + self.lengths - 1)
        return concat_ranges(
            self.starts + own_from - first_pos, last_pos - own_from + 1
        )

    def _tile_of(self, frame: Frame, codon: np.ndarray) -> np.ndarray:
        return self.owner.take(frame.leftmost_base(codon, codon), mode="clip")

    def _is_off_the_end(
        self, frame: Frame, codon: np.ndarray, tile: np.ndarray
    ) -> np.ndarray:
        offset = frame.leftmost_base(codon, codon) - self.starts[tile]
        return (offset < 0) | (offset + 3 > self.lengths[tile])

    def coding_bits(
        self, frame: Frame, first: np.ndarray, last: np.ndarray
    ) -> np.ndarray:
        bits = self.model.codons[
            self._tile_of(frame, np.arange(len(frame.codons))), frame.codons
        ]
        # Integer millibits sum exactly, so a gene's score doesn't depend on the rest of the batch.
        prefix_sums = np.cumsum(np.rint(1000 * bits))
        return (prefix_sums[last] - prefix_sums[first]) / 1000

    def candidates(self, frame: Frame, min_bases: int) -> dict[str, np.ndarray]:
        """Return all positive-scoring genes that run from a start codon or tile edge to a stop codon or the other edge."""
        begins, ends = frame.segments()
        is_candidate_start = IS_START.take(frame.codons)
        is_candidate_start[begins] |= self._is_off_the_end(
            frame, begins - 1, self._tile_of(frame, begins)
        )
        first = np.flatnonzero(is_candidate_start)
        tile = self._tile_of(frame, first)
        end = ends[np.searchsorted(ends, first)]
        has_start = IS_START[frame.codons[first]]
        has_stop = IS_STOP[frame.codons[end]]
        last = end - ~has_stop
        positions = np.arange(UPSTREAM_BASES)
        upstream = frame.upstream(first, UPSTREAM_BASES)
        upstream_bits = self.model.upstream[tile[:, None], positions, upstream].sum(
            axis=1
        )
        binding_bits = self.model.binding[
            tile[:, None], np.arange(len(RBS_MOTIFS)), _match_rbs_motifs(upstream)
        ]
        start_bits = (
            self.model.starts[tile, frame.codons[first]]
            + upstream_bits
            + binding_bits.sum(axis=1)
        )
        score = (
            self.coding_bits(frame, first, last)
            + np.round(start_bits, 3) * has_start
            - GENE_PENALTY
        )
        is_valid = (
            (has_stop | self._is_off_the_end(frame, end, tile))
            & (3 * (last - first + 1) >= min_bases)
            & (score > 0)
        )
        columns = {
            "first": first,
            "last": last,
            "has_start": has_start,
            "has_stop": has_stop,
            "score": score,
        }
        return {name: values[is_valid] for name, values in columns.items()}

    def genes(self, min_bases: int, sequences: Sequence[str]) -> pa.Table:
        """Select the highest-scoring set of candidates that overlap by at most ``MAX_OVERLAP`` bases."""
        frames = [
            (frame, self.candidates(frame, min_bases))
            for frame in six_frames(self.bases)
        ]
        left = np.concatenate(
            [
                frame.leftmost_base(candidates["first"], candidates["last"])
                for frame, candidates in frames
            ]
        )
        length = np.concatenate(
            [
                3 * (candidates["last"] - candidates["first"] + 1)
                for _, candidates in frames
            ]
        )
        scores = np.concatenate([candidates["score"] for _, candidates in frames])
        selected = select_disjoint_intervals(
            left, left + np.maximum(length - MAX_OVERLAP, 1), np.rint(1000 * scores)
        )
        tables = []
        for (frame, candidates), mask in zip(
            frames, np.split(selected, np.cumsum([len(c["first"]) for _, c in frames]))
        ):
            table = build_orf_table(
                frame, candidates["first"][mask], candidates["last"][mask], sequences
            )
            for name in ("has_start", "has_stop", "score"):
                table = table.append_column(name, pa.array(candidates[name][mask]))
            tables.append(table)
        return map_to_scaffolds(pa.concat_tables(tables), self.tiles, self.starts)


def select_disjoint_intervals(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return a mask of the disjoint half-open intervals with the highest total score (weighted interval scheduling).

    Intervals must be non-empty and scores non-negative integers. Ties go to the solution that ends first.

    The intervals split into independent groups that are processed in lockstep. Each step handles a group's next
    intervals whose predecessors are solved, so the number of steps is the number of genes that fit into one group.
    """
    order = np.lexsort((scores, starts, ends))
    indices = np.arange(len(order))
    scores = scores[order].astype(np.int64)
    n_compatible = np.searchsorted(ends[order], starts[order], "right")
    group_starts = np.flatnonzero(
        np.minimum.accumulate(n_compatible[::-1])[::-1] == indices
    )
    group_sizes = np.diff(group_starts, append=len(order))
    group_start_of = np.repeat(group_starts, group_sizes)
    n_required = np.maximum.accumulate(n_compatible)

    # Offset each group by the sum of all preceding scores so one running maximum works across all groups.
    score_offsets = (np.cumsum(scores) - scores)[group_start_of]
    best = score_offsets.copy()
    cursors = group_starts
    group_ends = group_starts + group_sizes

    def get_prefix_best(end: np.ndarray, idx: np.ndarray) -> np.ndarray:
        return np.where(end > group_start_of[idx], best[end - 1], score_offsets[idx])

    while len(cursors):
        next_cursors = np.minimum(
            np.searchsorted(n_required, cursors, "right"), group_ends
        )
        frontier = concat_ranges(cursors, next_cursors - cursors)
        score_if_selected = (
            get_prefix_best(n_compatible[frontier], frontier) + scores[frontier]
        )
        best[frontier] = np.maximum.accumulate(
            np.maximum(score_if_selected, get_prefix_best(frontier, frontier))
        )
        cursors = next_cursors[next_cursors < group_ends]
        group_ends = group_ends[next_cursors < group_ends]

    backpointers = np.maximum.accumulate(
        np.r_[-1, np.where(best > get_prefix_best(indices, indices), indices, -1)]
    )
    selected = np.zeros(len(order), bool)
    current = backpointers[group_starts + group_sizes]
    while (is_in_group := current >= group_starts).any():
        current = current[is_in_group]
        group_starts = group_starts[is_in_group]
        selected[order[current]] = True
        current = backpointers[n_compatible[current]]
    return selected


def _iter_tile_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ModelledTileBatch]:
    return (
        ModelledTileBatch(tiles)
        for batch in batches
        for tiles in slice_batch(batch, "bases", SLAB_BASES)
    )


def call_genes(
    batches: Iterator[pa.RecordBatch], min_bases: int
) -> Iterator[pa.RecordBatch]:
    for batch in _iter_tile_batches(batches):
        yield from batch.genes(min_bases, ["residues"]).to_batches()


def count_gene_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield updated ``counts`` per ``genome`` from the long, complete genes called with the current counts."""
    for batch in _iter_tile_batches(batches):
        genomes = batch.tiles["genome"].dictionary_encode()
        batch.tiles = batch.tiles.append_column("genome_no", genomes.indices)
        genes = batch.genes(MIN_TRAINING_BASES, ["bases", "upstream"])
        genes = genes.filter(genes["has_start"])
        genome_idx = genes["genome_no"].to_numpy()
        bases, starts, lengths = encode(genes["bases"].combine_chunks(), BASES)
        codons = codons_at_each_base(bases)
        n_inner = lengths // 3 - 1
        inner_positions = np.repeat(starts, n_inner) + 3 * concat_ranges(
            np.ones_like(n_inner), n_inner
        )
        upstream = encode(genes["upstream"].combine_chunks(), BASES)[0].reshape(
            -1, UPSTREAM_BASES + 1
        )[:, :-1]
        owned_positions = batch.own_bases()
        observed = {
            "bases": (
                genomes.indices.to_numpy()[batch.owner[owned_positions]],
                batch.bases[owned_positions],
            ),
            "codons": (np.repeat(genome_idx, n_inner), codons[inner_positions]),
            "starts": (genome_idx, codons[starts]),
            "upstream": (
                genome_idx[:, None],
                upstream + _N_LETTERS * np.arange(UPSTREAM_BASES),
            ),
            "binding": (
                genome_idx[:, None],
                _match_rbs_motifs(upstream) + 2 * np.arange(len(RBS_MOTIFS)),
            ),
        }
        n_genomes = len(genomes.dictionary)
        counts = [
            np.bincount(
                (observed[name][0] * size + observed[name][1]).ravel(),
                minlength=n_genomes * size,
            ).reshape(-1, size)
            for name, size in _COUNT_SIZES.items()
        ]
        yield pa.record_batch(
            {
                "genome": genomes.dictionary,
                "counts": list(np.hstack(counts).astype(np.float64)),
            }
        )


def compute_orf_features(
    batches: Iterator[pa.RecordBatch], min_bases: int
) -> Iterator[pa.RecordBatch]:
    """Yield six-frame ORFs with ``coding_bits`` and ``shadowed``, the fraction overlapped by higher-scoring ORFs."""
    for batch in _iter_tile_batches(batches):
        tables = []
        for frame in six_frames(batch.bases):
            first, last = open_reading_frames(frame, min_bases)
            bits = pa.array(batch.coding_bits(frame, first, last))
            tables.append(
                build_orf_table(frame, first, last, ()).append_column(
                    "coding_bits", bits
                )
            )
        orfs = pa.concat_tables(tables)
        offsets, lengths, bits = (
            orfs[name].to_numpy() for name in ("at", "length", "coding_bits")
        )
        positions = concat_ranges(offsets, lengths)
        orf_idx = np.repeat(np.arange(len(offsets)), lengths)
        max_bits = np.full(len(batch.bases), -np.inf)
        np.maximum.at(max_bits, positions, bits[orf_idx])
        shadowed = (
            np.bincount(orf_idx, max_bits[positions] > bits[orf_idx], len(offsets))
            / lengths
        )
        yield from map_to_scaffolds(
            orfs.append_column("shadowed", [shadowed]), batch.tiles, batch.starts
        ).to_batches()
