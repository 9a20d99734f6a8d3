"""Analyses of a few genes must not shuffle all ORFs, even when automatic broadcast joins are disabled."""

import pytest

from nearloci.learning.same_operon import add_pair_features
from nearloci.operators import annotate, joins
from nearloci.operators.clusters import basepair_clusters
from nearloci.operators.gene_pairs import gene_adjacency
from nearloci.operators.neighborhoods import unmatched_genes_in_clusters
from nearloci.operators.ranking import annotate_best_hits
from nearloci.schemas import ORFS, PROFILE_METADATA, SCORE_COLUMNS
from nearloci.session import temporary_conf
from nearloci.workspace import materialize
from tests.support import to_multiset, make_df
from tests.traffic import track_shuffle_metrics

N_ORFS = 100_000
PAIR_START_IDS = range(7, N_ORFS, 2000)


@pytest.fixture
def orfs(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    columns = (
        "'s_' || id AS protein",
        "100 * id + 1 AS start_pos",
        "100 * id + 90 AS end_pos",
        "1 AS strand",
    )
    with temporary_conf(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield spark.range(N_ORFS).selectExpr("'g' AS genome", *columns)


def make_site_pairs(spark, distance):
    rows = [
        ("g", "s", start_id + offset)
        for start_id in PAIR_START_IDS
        for offset in (0, distance)
    ]
    return make_df(spark, rows, "genome string, scaffold string, protein_id bigint")


def test_unmatched_genes_shuffles_only_orfs_near_clusters(spark, orfs):
    spans = [
        ("g", "s", start_id, start_id, start_id + 2) for start_id in PAIR_START_IDS
    ]
    clusters_df = make_df(
        spark,
        spans,
        "genome string, scaffold string, cluster_id long, first_id long, last_id long",
    )
    with track_shuffle_metrics(spark) as metrics:
        actual = to_multiset(
            unmatched_genes_in_clusters(
                clusters_df, make_site_pairs(spark, 2), orfs
            ).select("cluster_id", "protein")
        )
    assert actual == to_multiset(
        (start_id, f"s_{start_id + 1}") for start_id in PAIR_START_IDS
    )
    assert 0 < metrics["shuffled_rows"] < N_ORFS / 10


def test_gene_adjacency_shuffles_only_matched_orfs(spark, orfs, monkeypatch):
    monkeypatch.setattr(annotate, "MAX_SHUFFLED_ORF_BYTES", 1000)
    columns = (
        "genome",
        "'s_' || protein_id AS protein",
        "'P' AS query_name",
        *(f"1D AS {name}" for name in SCORE_COLUMNS),
    )
    hits_df = make_site_pairs(spark, 1).selectExpr(*columns)
    metadata_df = make_df(spark, [("P", "p")], PROFILE_METADATA)
    with track_shuffle_metrics(spark) as metrics:
        actual = to_multiset(
            gene_adjacency(annotate_best_hits(hits_df, orfs, metadata_df, "orf"), orfs)
        )
    assert actual == to_multiset([("p", "p", "tandem", len(PAIR_START_IDS), 1, 10.0)])
    assert 0 < metrics["shuffled_rows"] < N_ORFS / 10


def test_basepair_clusters_shuffles_only_matched_orfs(spark, orfs):
    sites_df = make_site_pairs(spark, 3).selectExpr(
        "genome", "scaffold", "int(protein_id) AS protein_id"
    )
    with track_shuffle_metrics(spark) as metrics:
        actual = to_multiset(
            basepair_clusters(sites_df, orfs).select("first_id", "last_id", "n_orfs")
        )
    assert actual == to_multiset(
        (start_id, start_id + 3, 2) for start_id in PAIR_START_IDS
    )
    assert 0 < metrics["shuffled_rows"] < N_ORFS / 10


def test_add_pair_features_shuffles_only_orfs_of_labelled_pairs(spark, orfs):
    rows = [("g", f"s_{start_id}", f"s_{start_id + 2}") for start_id in PAIR_START_IDS]
    with track_shuffle_metrics(spark) as metrics:
        actual = to_multiset(
            add_pair_features(
                make_df(
                    spark, rows, "genome string, protein_a string, protein_b string"
                ),
                orfs,
            )
        )
    assert actual == to_multiset((*row, True, False, 1, 110) for row in rows)
    assert 0 < metrics["shuffled_rows"] < N_ORFS / 10


def test_add_pair_features_looks_up_both_genes_in_one_shuffle(spark, orfs):
    n_pairs = N_ORFS // 10
    columns = "'s_' || (10 * id) AS protein_a", "'s_' || (10 * id + 2) AS protein_b"
    pairs_df = materialize(spark.range(n_pairs).selectExpr("'g' AS genome", *columns))
    orfs = materialize(orfs)
    with track_shuffle_metrics(spark) as metrics:
        actual = to_multiset(
            add_pair_features(pairs_df, orfs).select(
                "same_strand", "is_divergent", "n_between", "gap"
            )
        )
    assert actual == {(True, False, 1, 110): n_pairs}
    # Shuffled rows per pair: two positions, two ORFs, at most two filter words, and one copy of the pair per gene.
    assert metrics["shuffled_rows"] < 8.5 * n_pairs


def test_add_pair_features_requires_exact_name_match_with_deduplicated_orfs(spark):
    calls = [
        ("s_1", 1, 90, -1),
        ("s_01", 5, 90, 1),
        ("s_002", 101, 190, 1),
        ("s_2", 111, 190, 1),
        ("t_2", 1, 90, 1),
    ]
    name_pairs = [
        ("s_1", "s_002"),
        ("s_002", "s_1"),
        ("s_002", "s_1"),
        ("s_01", "s_002"),
        ("s_1", "s_2"),
        ("s_1", "t_2"),
    ]
    rows = [
        ("g", "own", *pair)
        for pair in [*name_pairs, ("s_1", "s_+2"), ("s_1", "s"), ("s_1", None)]
    ]
    pairs_df = make_df(
        spark,
        rows,
        "genome string, scaffold string, protein_a string, protein_b string",
    )
    features_df = add_pair_features(
        pairs_df, make_df(spark, [("g", *call) for call in 2 * calls], ORFS)
    )
    assert to_multiset(features_df) == to_multiset(
        (*row, False, True, 0, 10) for row in rows[:3]
    )
