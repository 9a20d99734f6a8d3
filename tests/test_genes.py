"""Test ORF finding against a naive implementation, and the self-trained caller against external gene calls."""

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nearloci.kernels.gene_model import MAX_OVERLAP, select_disjoint_intervals
from nearloci.operators import tiles
from nearloci.operators.genes import compare_gene_calls, predict_genes, translate_orfs
from nearloci.operators.regions import extract_regions
from nearloci.operators.self_training import self_trained_genes
from nearloci.queries.genes import self_trained_gene_calls
from nearloci.queries.standard import Analysis
from nearloci.sources import fasta
from nearloci.sources.files import DeliveredFiles
from nearloci.workspace import materialize
from tests.support import (
    to_multiset,
    make_df,
    back_translate_gene,
    naive_orfs,
    reverse_complement,
    random_text,
)


def scaffolds(spark, sequences):
    return make_df(
        spark,
        [("g", *item) for item in sequences.items()],
        "genome string, scaffold string, bases string",
    )


def collect_orfs(spark, sequences, min_bases):
    orfs_df = predict_genes(scaffolds(spark, sequences), min_bases)
    return to_multiset(
        orfs_df.select("protein", "start_pos", "end_pos", "strand", "residues")
    )


def test_orfs_on_both_strands_stop_at_unknown_bases(spark):
    sequences = {
        "s1": "CCATGAAATTTTAGGGTTACCCGGGCATAA",
        "s2": "ccatganattttagggttacccgggcataa",
        "s3": "AT",
        "s4": "",
    }
    assert collect_orfs(spark, sequences, 12) == to_multiset(
        [
            ("s1_1", 3, 14, 1, "MKF*"),
            ("s1_2", 17, 28, -1, "MPG*"),
            ("s2_1", 17, 28, -1, "MPG*"),
        ]
    )


def test_tiling_preserves_orfs_including_genes_longer_than_a_tile(spark, tiny_limits):
    rng = random.Random(5)
    long_gene = back_translate_gene(rng, "AKLE" * 200)
    middle = long_gene + "N" * 700 + reverse_complement(long_gene)
    mixed = random_text(rng, "ACGT", 4000) + middle + random_text(rng, "ACGT", 901)
    sequences = {
        "mixed": mixed,
        "mirrored": reverse_complement(mixed),
        "closed": "ATG" * 900 + "TAA",
        "open": "ATG" * 900,
    }
    assert tiles.split_into_tiles(scaffolds(spark, sequences)).pieces.count() > 10
    assert collect_orfs(spark, sequences, 30) == to_multiset(
        (f"{name}_{orf_id}", *orf)
        for name, bases in sequences.items()
        for orf_id, orf in enumerate(naive_orfs(bases, 30), 1)
    )


@pytest.mark.parametrize("limits", [None, "tiny_limits"])
def test_regions_are_clipped_consistently_on_short_long_dense_and_edge_case_scaffolds(
    spark, request, limits
):
    if limits:
        request.getfixturevalue(limits)
    rng = random.Random(8)
    sizes = {"short": 40, "crowded": 300, "long": 2000, "idle": 50, "empty": 0}
    sequences = {
        name: random_text(rng, "ACGTacgtN", size) for name, size in sizes.items()
    } | {"odd": "ACéGT" * 9}
    spans = [
        (3, 9),
        (3, 9),
        (-5, 2),
        (9, 3),
        (None, 4),
        (4, None),
        (38, 10**18),
        (5000, 5001),
    ]
    rows = [
        ("g", name, *span)
        for name in (*sequences, "unknown")
        if name != "idle"
        for span in spans
    ]
    rows += [
        ("g", name, start, start + 120)
        for name in ("crowded", "long")
        for start in range(1, 300, 9)
    ]

    def expected(name, start, end):
        bases = sequences.get(name)
        region_bases = (
            bases
            and start
            and end
            and bases[max(start, 1) - 1 : end].encode().upper().decode()
        )
        return None if bases is None else len(bases), region_bases or None

    regions_df = make_df(
        spark,
        rows,
        "genome string, scaffold string, region_start long, region_end long",
    )
    assert to_multiset(
        extract_regions(regions_df, scaffolds(spark, sequences))
    ) == to_multiset((*row, *expected(*row[1:])) for row in rows)


@pytest.fixture(scope="module")
def sample_calls(spark, sample_folder):
    analysis = Analysis(spark, sample_folder)
    return analysis, materialize(self_trained_genes(analysis.scaffolds))


def test_self_trained_calls_agree_with_external_caller(sample_calls):
    analysis, calls_df = sample_calls
    totals = (
        compare_gene_calls(calls_df, analysis.outside_calls, analysis.scaffolds)
        .toPandas()
        .sum(numeric_only=True)
    )
    assert totals.n_same_stop / totals.n_outside >= 0.9
    assert totals.n_own_only / totals.n_own <= 0.1
    assert totals.n_exact / totals.n_same_stop >= 0.75


def test_ribosome_binding_motifs_identify_correct_start_sites(spark, sample_folder):
    def read_isolate_files(kind):
        return fasta.filter_latest_fasta(
            DeliveredFiles(
                spark.read.parquet(f"{sample_folder}/isolate_{kind}_files.parquet")
            )
        )

    dna = fasta.scaffolds(fasta.dna_records(read_isolate_files("genome")))
    comparison_df = compare_gene_calls(
        self_trained_genes(dna),
        fasta.parse_gene_calls(
            fasta.parse_fasta_records(read_isolate_files("protein"))
        ),
        dna,
    )
    totals = comparison_df.toPandas().sum(numeric_only=True)
    assert totals.n_same_stop / totals.n_outside >= 0.95
    assert totals.n_exact / totals.n_same_stop >= 0.85


def test_combined_genome_and_isolate_calls_agree_with_external_calls(
    spark, sample_folder
):
    analysis = Analysis(spark, sample_folder)
    predicted_df = self_trained_gene_calls(spark, sample_folder)
    tables = map(analysis.read_with_supplement, ("genome_files", "protein_files"))
    dna, proteins = (
        fasta.filter_latest_fasta(DeliveredFiles(table)) for table in tables
    )
    dna = fasta.scaffolds(fasta.dna_records(dna))
    external_df = translate_orfs(
        fasta.parse_gene_calls(fasta.parse_fasta_records(proteins)), dna
    ).where("gene_bases IS NOT NULL")
    totals = (
        compare_gene_calls(predicted_df, external_df, dna)
        .toPandas()
        .sum(numeric_only=True)
    )
    assert totals.n_same_stop >= max(0.95 * totals.n_outside, 0.9 * totals.n_own)
    assert totals.n_exact >= 0.75 * totals.n_same_stop
    joined_df = predicted_df.join(
        dna.selectExpr("genome", "scaffold", "length(bases) AS n_bases"),
        ["genome", "scaffold"],
    )
    gaps_df = joined_df.selectExpr(
        "max(IF(partial_left, start_pos - 1, 0))",
        "max(IF(partial_right, n_bases - end_pos, 0))",
    )
    assert 0 < max(gaps_df.first()) < 3


def test_self_trained_calls_translate_correctly_and_respect_max_overlap(sample_calls):
    analysis, calls_df = sample_calls
    assert (
        translate_orfs(calls_df, analysis.scaffolds)
        .where("NOT translation <=> residues")
        .isEmpty()
    )
    for left, right in pairwise(
        calls_df.orderBy("genome", "scaffold", "protein_id").collect()
    ):
        assert right.protein_id == 1 or left.end_pos - right.start_pos < MAX_OVERLAP


def test_self_trained_calls_include_partial_genes_and_gtg_starts(spark):
    gene = back_translate_gene(random.Random(2), "AKEDGRSLNTVIFYQP" * 30)
    sequences = {
        "whole": f"TAATAAGTG{gene[3:]}TT",
        "no start": gene[100:] + "CC",
        "no stop": reverse_complement("TAATAA" + gene[:-100]),
        "empty": "",
        "unknown": "N" * 300,
    }
    calls_df = self_trained_genes(scaffolds(spark, sequences))
    assert to_multiset(
        calls_df.selectExpr(
            "protein", "has_start", "has_stop", "startswith(residues, 'M')"
        )
    ) == to_multiset(
        [
            ("whole_1", True, True, True),
            ("no start_1", False, True, False),
            ("no stop_1", True, False, True),
        ]
    )


def test_tiling_preserves_self_trained_calls(sample_calls, monkeypatch):
    analysis, calls_df = sample_calls
    monkeypatch.setattr(tiles, "MAX_WHOLE_BASES", 20_000)
    monkeypatch.setattr(tiles, "MARGIN_BASES", 5_000)
    monkeypatch.setattr(tiles, "MARGINS_PER_TILE", 2)
    assert to_multiset(self_trained_genes(analysis.scaffolds)) == to_multiset(calls_df)


@given(
    st.lists(
        st.tuples(st.integers(0, 30), st.integers(1, 8), st.integers(0, 5)), max_size=10
    )
)
def test_select_disjoint_intervals_maximizes_total_score(candidates):
    intervals = [(start, start + length, score) for start, length, score in candidates]

    def score_subset(subset):
        is_disjoint = all(
            left[1] <= right[0] for left, right in pairwise(sorted(subset))
        )
        return sum(score for *_, score in subset) if is_disjoint else -1

    interval_array = np.array(intervals, int).reshape(-1, 3)
    subsets = (
        subset
        for size in range(len(intervals) + 1)
        for subset in combinations(intervals, size)
    )
    assert score_subset(
        interval_array[select_disjoint_intervals(*interval_array.T)].tolist()
    ) == max(map(score_subset, subsets))
