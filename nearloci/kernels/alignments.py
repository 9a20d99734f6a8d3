"""Gapped local alignments of profiles to a batch of proteins."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearloci.kernels.arrays import concat_ranges, run_starts
from nearloci.kernels.domain_filter import find_candidate_hits
from nearloci.kernels.placements import CELLS_AT_ONCE, ProteinSlab, score_matrices

# Prior odds, in bits, against a match being due to composition bias alone.
BIAS_PRIOR_BITS = 8.0

# Score bounds are rounded up to units of this many millibits so they fit in 16 bits.
BOUND_UNIT = 8
# Maximum amount, in bits, by which rounding can increase a reported score.
ROUNDING_BITS = 0.05
# Number of dynamic programming cells held in memory at a time for traceback.
MAX_TRACEBACK_CELLS = 1 << 23

_NEG_INF = -(1 << 61)


def _domain_cost(n_residues: np.ndarray, n_positions: int) -> np.ndarray:
    """Return the per-domain penalty, in millibits, for choosing a profile segment and a position in the protein."""
    return np.rint(
        1000 * np.log2(n_positions * (n_positions + 1) * (n_residues + 3) / 3)
    ).astype(np.int64)


def _prefilter_proteins(
    batch: ProteinSlab, match: np.ndarray, transitions: np.ndarray, cutoff: float
) -> np.ndarray:
    """Return the indices of proteins whose best-domain upper bound allows a hit, with no false negatives.

    Additional domains count only if the best domain's score exceeds its cost, so the best domain must either do
    that or reach the cutoff on its own.
    """
    cost = _domain_cost(batch.lengths, len(match))
    threshold = np.floor((cost + 1000 * min(cutoff - ROUNDING_BITS, 0)) / BOUND_UNIT)
    cap = int(cost.max() / BOUND_UNIT) + 1
    # Bound the insertion length: after this many inserted residues, any score below the cap has dropped to zero.
    budget = cap * BOUND_UNIT + transitions[:, 1] + transitions[:, 3]
    max_inserts = np.clip(
        budget / np.maximum(-transitions[:, 4], 1e-9) + 1,
        1,
        max(batch.lengths.max(), 1),
    ).astype(int)

    def quantize(millibits: np.ndarray) -> np.ndarray:
        return np.clip(np.ceil(millibits / BOUND_UNIT), -cap, cap).astype(
            np.min_scalar_type(-4 * cap)
        )

    chunks = np.split(
        batch.codes, batch.starts[run_starts(batch.starts // CELLS_AT_ONCE)[1:]]
    )
    bounds = [
        _score_bounds(codes, quantize(match), quantize(transitions), max_inserts, cap)
        for codes in chunks
    ]
    return np.flatnonzero(
        (np.maximum.reduceat(np.concatenate(bounds), batch.starts) >= threshold)
        & (batch.lengths > 0)
    )


def _score_bounds(
    codes: np.ndarray,
    match: np.ndarray,
    transitions: np.ndarray,
    max_inserts: np.ndarray,
    cap: int,
) -> np.ndarray:
    """Compute per-residue score bounds with a small-integer Viterbi pass that saturates at ``cap`` (no traceback)."""
    codes = codes.astype(np.intp)
    incoming, deleted, best, initial = np.zeros((4, len(codes)), match.dtype)
    caps = initial + cap
    for emission, (mm, mi, md, im, ii, dm, dd), max_insert in zip(
        match, transitions.tolist(), max_inserts.tolist()
    ):
        matched = np.minimum(incoming + emission.take(codes, mode="wrap"), caps)
        np.maximum(best, matched, out=best)
        inserted = matched[:-1] + max(mi + im, -cap)
        for step in (1 << power for power in range((max_insert - 1).bit_length())):
            np.maximum(
                inserted[step:],
                inserted[:-step] + max(step * ii, -cap),
                out=inserted[step:],
            )
        outgoing = np.maximum(matched + mm, deleted + dm)
        np.maximum(outgoing[1:], inserted, out=outgoing[1:])
        np.maximum(outgoing[:-1], initial[1:], out=incoming[1:])
        deleted = np.maximum(matched + md, deleted + dd)
    return best


def _viterbi_step(
    matched: np.ndarray,
    deleted: np.ndarray,
    initial: np.ndarray,
    transition: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best scores entering the next position's match and delete states, vectorized over all residues."""
    mm, mi, md, im, ii, dm, dd = transition
    gap_extend = np.arange(len(matched)) * ii
    outgoing = np.maximum(matched + mm, deleted + dm)
    np.maximum(
        outgoing[1:],
        (np.maximum.accumulate(matched - gap_extend) + gap_extend)[:-1] + (mi + im),
        out=outgoing[1:],
    )
    return np.append(initial[0], np.maximum(initial[1:], outgoing[:-1])), np.maximum(
        matched + md, deleted + dd
    )


def _sequence_score_offsets(lengths: np.ndarray, max_score: int) -> np.ndarray:
    """Return score offsets that put each sequence above the previous one's maximum, so paths can't span sequences."""
    return np.repeat(np.arange(len(lengths)) * (int(max_score) + 1), lengths)


def _best_alignments_by_end(
    codes: np.ndarray,
    lengths: np.ndarray,
    match: np.ndarray,
    transitions: np.ndarray,
    prefix_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and start offset of the best local alignment ending in a match at each residue.

    A path's initial score is the ``prefix_scores`` value at its first residue. Each cell is packed as
    ``score * radix + start_offset``, so taking the maximum also propagates the start offset.
    """
    radix = int(lengths.max())
    baselines = _sequence_score_offsets(
        lengths, prefix_scores.max() + np.abs(match).max(axis=1).sum()
    )
    incoming = initial = (baselines + prefix_scores) * radix + concat_ranges(
        np.zeros_like(lengths), lengths
    )
    best = deleted = np.full(len(codes), _NEG_INF)
    for emission, transition in zip(match * radix, transitions * radix):
        matched = incoming + emission.take(codes)
        best = np.maximum(best, matched)
        incoming, deleted = _viterbi_step(matched, deleted, initial, transition)
    score, start_offset = np.divmod(best, radix)
    return score - baselines, start_offset


def _running_max(
    scores: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cumulative maximum score within each sequence and the latest offset at which it occurs."""
    radix = int(lengths.max())
    baselines = _sequence_score_offsets(lengths, np.ptp(scores))
    best, offset = np.divmod(
        np.maximum.accumulate(
            (baselines + scores) * radix + concat_ranges(0 * lengths, lengths)
        ),
        radix,
    )
    return best - baselines, offset


def best_local_alignments(
    codes: np.ndarray, lengths: np.ndarray, match: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Viterbi score and path of the best local alignment for each sequence in ``codes``.

    Sequences must be non-empty. A path maps each profile position to its matched residue's offset, or -1 if unmatched.
    """
    starts = np.cumsum(lengths) - lengths
    splits = run_starts(starts * len(match) // MAX_TRACEBACK_CELLS)[1:]
    chunks = zip(np.split(codes, starts[splits]), np.split(lengths, splits))
    scores, paths = zip(
        *(_viterbi_with_traceback(*chunk, match, transitions) for chunk in chunks)
    )
    return np.concatenate(scores), np.concatenate(paths)


def _viterbi_with_traceback(
    codes: np.ndarray, lengths: np.ndarray, match: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Viterbi and trace back each sequence's best path.

    Each cell encodes the index of its path's last match, and each match stores a backpointer to the previous one.
    """
    max_len = int(lengths.max())
    starts = np.cumsum(lengths) - lengths
    offsets = concat_ranges(0 * lengths, lengths)
    radix = len(match) * max_len + 1
    baselines = _sequence_score_offsets(lengths, np.abs(match).max(axis=1).sum())
    incoming = initial = baselines * radix
    best = deleted = np.full(len(codes), _NEG_INF)
    backpointers = np.empty((len(match), len(codes)), np.min_scalar_type(-radix))
    for position, (emission, transition) in enumerate(zip(match, transitions * radix)):
        score, backpointers[position] = np.divmod(incoming, radix)
        matched = (
            (score + emission.take(codes)) * radix + position * max_len + offsets + 1
        )
        best = np.maximum(best, matched)
        incoming, deleted = _viterbi_step(
            matched,
            deleted,
            initial,
            np.maximum(transition, _NEG_INF // len(codes) // radix * radix),
        )

    scores, cells = np.divmod(np.maximum.reduceat(best, starts), radix)
    paths = np.full((len(lengths), len(match)), -1)
    rows = np.arange(len(lengths))
    while len(rows):
        positions, residue_offsets = np.divmod(cells - 1, max_len)
        paths[rows, positions] = residue_offsets
        cells = backpointers[positions, starts[rows] + residue_offsets].astype(np.int64)
        rows, cells = rows[cells > 0], cells[cells > 0]
    return scores - baselines[starts], paths


def best_ungapped_scores(
    codes: np.ndarray, lengths: np.ndarray, match: np.ndarray
) -> np.ndarray:
    """Return the best ungapped local alignment score against the profile for each non-empty sequence."""
    starts = np.cumsum(lengths) - lengths
    incoming = np.zeros(len(codes), np.int64)
    best = np.full(len(codes), _NEG_INF)
    for emission in match:
        matched = incoming + emission.take(codes)
        np.maximum(best, matched, out=best)
        incoming[1:], incoming[starts] = matched[:-1].clip(min=0), 0
    return np.maximum.reduceat(best, starts)


def _find_disjoint_domains(
    batch: ProteinSlab, match: np.ndarray, transitions: np.ndarray, cutoff: float | None
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the highest-scoring set of non-overlapping domains in each protein, from last to first.

    Each iteration initializes alignments with the previous iteration's best total over the preceding residues,
    which allows one more domain. A protein is excluded from further iterations once its scores converge.
    """
    proteins = (
        np.flatnonzero(batch.lengths)
        if cutoff is None
        else _prefilter_proteins(batch, match, transitions, cutoff)
    )
    if not len(proteins):
        return
    lengths = batch.lengths[proteins]
    codes = batch.codes[concat_ranges(batch.starts[proteins], lengths)]
    starts = np.cumsum(lengths) - lengths
    cost = np.repeat(_domain_cost(lengths, len(match)), lengths)

    prefix_scores, total, ali_start, ali_end = np.zeros((4, len(codes)), np.int64)
    rows, best_single = np.arange(len(proteins)), None
    while len(rows):
        sizes = lengths[rows]
        idx = concat_ranges(starts[rows], lengths[rows])
        score, ali_start[idx] = _best_alignments_by_end(
            codes[idx], sizes, match, transitions, prefix_scores[idx]
        )
        total[idx], ali_end[idx] = _running_max(score - cost[idx], sizes)
        best_single = (
            total[starts + lengths - 1] if best_single is None else best_single
        )
        new_prefix_scores = np.roll(total[idx].clip(min=0), 1)
        new_prefix_scores[np.cumsum(sizes) - sizes] = 0
        rows = rows[
            np.logical_or.reduceat(
                new_prefix_scores > prefix_scores[idx], np.cumsum(sizes) - sizes
            )
        ]
        prefix_scores[idx] = new_prefix_scores

    composition = np.append(
        0,
        np.cumsum(
            (np.logaddexp2.reduce(match / 1000, axis=0) - np.log2(len(match)))[codes]
        ),
    )
    rows = np.arange(len(proteins))
    limit = starts + lengths - 1
    while len(rows):
        last = starts[rows] + ali_end[limit]
        first = starts[rows] + ali_start[last]
        yield {
            "protein_row": proteins[rows],
            "ali_from": first - starts[rows] + 1,
            "ali_to": last - starts[rows] + 1,
            "millibits": total[limit] - prefix_scores[first],
            "best_millibits": best_single[rows],
            "bias": np.logaddexp2(
                0, composition[last + 1] - composition[first] - BIAS_PRIOR_BITS
            ).round(3),
        }
        rows = rows[prefix_scores[first] > 0]
        limit = first[prefix_scores[first] > 0] - 1


def transition_matrices(profiles: pa.Table) -> list[np.ndarray]:
    """Return one matrix per profile, holding the seven transition scores out of each position."""
    return [
        scores.values.flatten().to_numpy().reshape(-1, 7).astype(np.int64)
        for scores in profiles["transitions"]
    ]


def find_domains(
    residues: pa.Array, profiles: pa.Table, prefilter: bool
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the domains of each profile in each protein.

    A protein's score is the sum of its domains' ``millibits``. ``best_millibits`` is the score of its best single
    domain, which may span several reported domains, and ``bias`` is a domain's composition bias in bits. With
    ``prefilter``, proteins that can't reach the profile's ``min_score`` may be skipped.
    """
    matches = score_matrices(profiles)
    transitions = transition_matrices(profiles)
    cutoffs = profiles["min_score"].to_numpy()
    lengths = pc.binary_length(residues).fill_null(0).to_numpy()
    if prefilter:
        candidates = find_candidate_hits(
            residues, matches, transitions, cutoffs - ROUNDING_BITS
        )
    else:
        candidates = [np.arange(len(residues))] * len(matches)
    for i, (match, transition_matrix, proteins) in enumerate(
        zip(matches, transitions, candidates)
    ):
        for rows in np.split(
            proteins, run_starts(np.cumsum(lengths[proteins]) // CELLS_AT_ONCE)
        )[1:]:
            batch = ProteinSlab(residues.take(rows))
            for domains in _find_disjoint_domains(
                batch,
                match.astype(np.int64),
                transition_matrix,
                cutoffs[i] if prefilter else None,
            ):
                protein_rows = rows[domains["protein_row"]]
                yield {
                    **domains,
                    "protein_row": protein_rows,
                    "profile_row": np.full(len(protein_rows), i),
                }
