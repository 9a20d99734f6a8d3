"""Ungapped, gapped and iterative profile search. Hand-built proteins are synthetic."""

import math
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from nearloci.kernels.alignments import best_local_alignments
from nearloci.kernels.arrays import RESIDUES
from nearloci.operators.gapped import (
    build_gapped_library,
    gapped_search,
    find_malformed_transitions,
)
from nearloci.operators.library import ProfileLibrary
from nearloci.operators.profile_fitting import iterative_search
from nearloci.schemas import CUTOFFS, GENOME_HITS, PROTEINS
from nearloci.sources.files import DeliveredFiles
from nearloci.sources.profiles import read_profiles
from tests.support import (
    TRANSITIONS,
    to_multiset,
    make_delivered_files,
    make_df,
    profile_column,
    profile_text,
    random_text,
)

MOTIF = "WCHYFKDENQRWMCPHYGTIWCFKDYENHQHHWYCFPDKENMQRWCYTGH"


def proteins(spark, sequences):
    return make_df(spark, [("g", *item) for item in sequences.items()], PROTEINS)


def profiles(spark, **consensus):
    return read_profiles(
        make_delivered_files(
            spark,
            {name: profile_text(name, motif) for name, motif in consensus.items()},
        )
    )


def family_columns(rng, kind):
    """Build profile columns for a family whose members share few contiguous residues with the consensus."""
    if kind == "three residues":
        return [
            profile_column(dict.fromkeys(rng.sample(RESIDUES, 3), 0.28))
            for _ in range(60)
        ]
    conserved = (
        range(0, 120, 8) if kind == "every eighth" else rng.sample(range(120), 15)
    )
    return [
        profile_column({rng.choice(RESIDUES): 0.9 if pos in conserved else 0.08})
        for pos in range(120)
    ]


def test_prefilter_retains_all_remote_homologs(spark, small_folder):
    remote_homologs = spark.read.parquet(f"{small_folder}/remote_proteins.parquet")
    files = spark.read.parquet(f"{small_folder}/remote_profile_files.parquet")
    library = build_gapped_library(read_profiles(DeliveredFiles(files)))
    assert (
        to_multiset(gapped_search(remote_homologs, library))
        == to_multiset(gapped_search(remote_homologs, library, prefilter=False))
        != to_multiset([])
    )


def test_transitions_are_matched_by_position_and_malformed_profiles_are_skipped(spark):
    def make_profile_text(name, costs):
        prefix, *segments = profile_text(name, "MKFW").split(TRANSITIONS)
        return prefix + "".join(
            f"{cost} 4 4 1 1 1 *{segment}"
            for cost, segment in zip(costs.split(), segments)
        )

    # One line of the second profile is deliberately malformed with a decimal comma.
    texts = {
        "p.hmm": make_profile_text("P", "0.9 0.1 0.2 0.3 0.4"),
        "q.hmm": make_profile_text("Q", "0.9 0.1 0,2 0.3 0.4"),
    }
    library = build_gapped_library(read_profiles(make_delivered_files(spark, texts)))
    (valid_profile,) = library.profiles.collect()
    assert [
        round(-scores[0] * math.log(2) / 1000, 2)
        for scores in valid_profile.transitions
    ] == [0.1, 0.2, 0.3, 0.4]
    assert to_multiset(find_malformed_transitions(library)) == to_multiset([("Q", 2)])


def naive_viterbi(codes, match_scores, transitions):
    """Compute the best local alignment score using the textbook Viterbi recurrence."""
    size, neg_inf = len(match_scores), -math.inf
    matched, inserted, deleted, best_score = (
        [neg_inf] * size,
        [neg_inf] * size,
        [neg_inf] * size,
        neg_inf,
    )
    for code in codes:
        states = zip(matched, inserted, deleted, transitions)
        to_next_match = [max(m + t[0], i + t[3], d + t[5]) for m, i, d, t in states]
        inserted = [
            max(matched[k] + transitions[k][1], inserted[k] + transitions[k][4])
            for k in range(size)
        ]
        matched = [
            match_scores[k][code] + max(0, to_next_match[k - 1] if k else 0)
            for k in range(size)
        ]
        for k in range(1, size):
            deleted[k] = max(
                matched[k - 1] + transitions[k - 1][2],
                deleted[k - 1] + transitions[k - 1][6],
            )
        best_score = max(best_score, *matched)
    return best_score


@pytest.mark.parametrize("size", [1, 2, 9, 25])
def test_batched_viterbi_matches_reference_implementation(size):
    rng = np.random.default_rng(size)
    match_scores = rng.integers(-4000, 3000, (size, 21))
    transitions = rng.integers(-1500, 0, (size, 7))
    sequences = [rng.integers(0, 21, length) for length in (1, 40, 2, 60, 1, 15)]
    lengths = np.array([len(codes) for codes in sequences])
    alignments = best_local_alignments(
        np.concatenate(sequences), lengths, match_scores, transitions
    )
    for codes, score, path in zip(sequences, *alignments):
        assert (
            score
            == naive_viterbi(codes, match_scores, transitions)
            == path_score(path, codes, match_scores, transitions)
        )


def path_score(path, codes, match_scores, transitions):
    cells = [(position, offset) for position, offset in enumerate(path) if offset >= 0]
    score = sum(match_scores[position][codes[offset]] for position, offset in cells)
    for (position, offset), (next_position, next_offset) in pairwise(cells):
        mm, mi, md, im, ii, _, _ = transitions[position]
        if next_position > position + 1:
            assert next_offset == offset + 1
            score += (
                md
                + transitions[position + 1 : next_position - 1, 6].sum()
                + transitions[next_position - 1][5]
            )
        else:
            score += (
                mm
                if next_offset == offset + 1
                else mi + (next_offset - offset - 2) * ii + im
            )
    return score


def test_gapped_search_handles_indels_and_counts_domains(spark):
    flank = "GSAL" * 10
    proteins_df = proteins(
        spark,
        {
            "plain": flank + MOTIF + "*",
            "insertion": flank + MOTIF[:25] + "GGSG" + MOTIF[25:],
            "deletion": (flank + MOTIF[:22] + MOTIF[27:]).lower(),
            "half": flank + MOTIF[:25],
            "two domains": MOTIF + flank + MOTIF,
            "unrelated": flank * 3,
            "empty": "",
            "null": None,
        },
    )
    library = build_gapped_library(profiles(spark, P=MOTIF))
    hits_df = gapped_search(proteins_df.union(proteins_df), library)
    assert hits_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in GENOME_HITS
    ]
    hits = sorted(hits_df.collect(), key=lambda hit: hit.full_score)
    assert [(hit.target_name, hit.dom) for hit in hits] == [
        ("half", 1),
        ("deletion", 1),
        ("insertion", 1),
        ("plain", 1),
        ("two domains", 2),
    ]
    assert [hit.full_evalue for hit in hits] == sorted(
        (hit.full_evalue for hit in hits), reverse=True
    )
    assert to_multiset(
        gapped_search(proteins_df, library, prefilter=False)
    ) == to_multiset(hits)


def test_iterative_search_finds_distant_members_via_intermediates(spark):
    rng = random.Random(4)
    seed_motif, divergent_motif, noise = (
        random_text(rng, alphabet, 40) for alphabet in ("ACDEFGH", "IKLMNPQ", "RSTVWY")
    )
    family = {
        f"near{i}": seed_motif[:26] + divergent_motif[26:] + "A" * i for i in range(20)
    }
    distant = seed_motif[:12] + noise[12:26] + divergent_motif[26:]
    proteins_df = proteins(
        spark, {**family, "distant": distant, "unrelated": noise, "null": None}
    )
    library = ProfileLibrary.ungapped(
        profiles(spark, P=seed_motif), make_df(spark, [("P", 40.0)], CUTOFFS)
    )
    iteration_by_protein = dict(
        iterative_search(proteins_df, library).select("protein", "iteration").collect()
    )
    assert iteration_by_protein == {**dict.fromkeys(family, 1), "distant": 2}


def test_neither_members_nor_sequences_are_broadcast_between_iterations(
    spark, stored_plans
):
    proteins_df = proteins(spark, {f"p{i}": MOTIF + "A" * i for i in range(20)})
    library = ProfileLibrary.ungapped(
        profiles(spark, P=MOTIF), make_df(spark, [("P", 40.0)], CUTOFFS)
    )
    assert iterative_search(proteins_df, library).count() == 20
    joins = [
        line
        for plan in stored_plans
        for line in plan.splitlines()
        if "Join [digest" in line
    ]
    assert joins and not [line for line in joins if "Broadcast" in line]
