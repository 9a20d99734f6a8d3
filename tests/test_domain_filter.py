"""Tests for the gapped-score bound used as a prefilter for full alignment. Profiles and proteins are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from nearloci.kernels.arrays import RESIDUES
from nearloci.kernels.domain_filter import find_candidate_hits


def random_proteins(rng, lengths):
    return ["".join(rng.choice([*RESIDUES, "X"], length)) for length in lengths]


def test_prefilter_rejects_most_unrelated_proteins():
    rng = np.random.default_rng(2)
    motifs = rng.integers(0, len(RESIDUES), (20, 50))
    match_scores = [
        np.where(np.arange(21) == motif[:, None], 3585, -1248) for motif in motifs
    ]
    transitions = [
        np.tile([-44, -5644, -6644, -862, -1152, -737, -1322], (50, 1))
    ] * len(motifs)
    consensus_proteins = [
        "".join(RESIDUES[residue_idx] for residue_idx in motif) for motif in motifs
    ]
    proteins = pa.array(consensus_proteins + random_proteins(rng, [250] * 200))
    candidates = list(
        find_candidate_hits(
            proteins, match_scores, transitions, np.full(len(motifs), 25.0)
        )
    )
    assert all(profile_idx in rows for profile_idx, rows in enumerate(candidates))
    assert len(motifs) <= sum(map(len, candidates)) < 0.02 * len(motifs) * len(proteins)
