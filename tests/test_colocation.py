"""Hand-computed examples and property-based tests for the colocation analysis."""

from itertools import groupby

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from nearloci.operators.annotate import annotate_hits
from nearloci.operators.clusters import assign_clusters
from nearloci.operators.layout import gene_map_layout
from nearloci.operators.proximity import colocated_hits, neighbor_distances
from nearloci.operators.ranking import best_hits
from nearloci.plans.operons import OperonSettings, find_operons, read_gene_map
from nearloci.queries.colocation import gene_map_drawings
from nearloci.schemas import GENOMIC_ORDER, ORFS, SUMMARY_COLUMNS
from tests.support import to_multiset, file_text, make_df

METADATA = [
    ("H_A", "geneA", "#1b9e77"),
    ("H_B", "geneB", "#d95f02"),
    ("H_C", "geneC", None),
]
GENES = [
    ("g1", "NZ_c1.1_2", 1001, 1900, -1),
    ("g1", "NZ_c1.1_3", 2001, 2600, -1),
    ("g1", "NZ_c1.1_23", 22001, 22900, 1),
    ("g1", "NZ_c1.1_44", 43001, 43600, 1),
    ("g1", "NZ_c1.1_45", 44001, 44300, 1),
    ("g1", "NZ_c2.1_7", 6001, 6900, 1),
    ("g2", "k9_9", 8001, 8600, 1),
    ("g2", "k9_10", 8597, 9199, 1),
]
# Hits retained after annotation, in genomic order. Tests refer to them by 1-based index.
MATCHED_HITS = [
    ("g1", "NZ_c1.1_2", "H_A", 300.0),
    ("g1", "NZ_c1.1_3", "H_B", 150.0),
    ("g1", "NZ_c1.1_23", "H_C", 90.0),
    ("g1", "NZ_c1.1_44", "H_B", 150.0),
    ("g1", "NZ_c2.1_7", "H_A", 310.0),
    ("g1", "NZ_c2.1_7", "H_B", 40.0),
    ("g2", "k9_9", "H_B", 120.0),
    ("g2", "k9_10", "H_C", 80.0),
]
UNMATCHED_HITS = [
    ("g1", "NZ_c1.1_45", "H_X", 500.0),
    ("g2", "ghost_1", "H_A", 999.0),
    ("g2", "c1_x", "H_A", 1.0),
]


def inputs(spark, hits=MATCHED_HITS + UNMATCHED_HITS, genes=GENES):
    hits_df = make_df(
        spark,
        hits,
        "genome string, target_name string, query_name string, full_score double",
    )
    return (
        hits_df.selectExpr(
            "*",
            "1e-50 AS full_evalue",
            "1e-50 AS dom_evalue",
            "full_score AS dom_score",
        ),
        make_df(spark, genes, ORFS),
        make_df(spark, METADATA, "hmm_name string, gene string, color string"),
    )


@pytest.fixture
def annotated(spark):
    return annotate_hits(*inputs(spark))


def matched_hit_numbers(df):
    hits = df.select("genome", "protein", "query_name", "full_score").collect()
    return sorted(MATCHED_HITS.index(hit) + 1 for hit in hits)


def test_distances_are_ordinal_differences_within_scaffold(annotated):
    rows = neighbor_distances(annotated).orderBy(GENOMIC_ORDER).collect()
    assert [row.upstream_dist for row in rows] == [None, 1, 20, 21, None, 0, None, 1]
    assert [row.downstream_dist for row in rows] == [1, 20, 21, None, 0, None, 1, None]


@pytest.mark.parametrize(
    ("threshold", "kept"),
    [
        (20, [1, 2, 3, 5, 6, 7, 8]),
        (1, [1, 2, 5, 6, 7, 8]),
        (0, [5, 6]),
        (-1, [1, 2, 3, 4, 5, 6, 7, 8]),
    ],
)
def test_threshold_is_inclusive_upper_bound(annotated, threshold, kept):
    assert matched_hit_numbers(colocated_hits(annotated, threshold)) == kept


def test_rejects_threshold_below_minus_one(annotated):
    with pytest.raises(ValueError, match="threshold"):
        colocated_hits(annotated, -2)
    with pytest.raises(ValueError, match="threshold"):
        OperonSettings("x", threshold=-2)


@pytest.mark.parametrize(
    ("scope", "kept"),
    [
        ("genome", [2, 3, 5, 7, 8]),
        ("scaffold", [1, 2, 3, 5, 6, 7, 8]),
        ("orf", [1, 2, 3, 4, 5, 7, 8]),
    ],
)
def test_best_hits(annotated, scope, kept):
    assert matched_hit_numbers(best_hits(annotated, scope)) == kept


@pytest.mark.parametrize(
    ("threshold", "numbers"), [(20, [1, 1, 1, 2, 1, 1, 1, 1]), (-1, [1] * 8)]
)
def test_assigns_cluster_ids(annotated, threshold, numbers):
    assert [
        row.cluster_id
        for row in assign_clusters(annotated, threshold)
        .orderBy(GENOMIC_ORDER)
        .collect()
    ] == numbers


def test_first_anchor_sets_genome_orientation(annotated):
    layout = gene_map_layout(colocated_hits(annotated), "geneA")
    assert to_multiset(
        layout.select("protein", "panel_no", "n_panels", "x_start", "x_end", "x_strand")
    ) == to_multiset(
        [
            ("NZ_c1.1_2", 1, 2, 21001, 21900, 1),
            ("NZ_c1.1_3", 1, 2, 20301, 20900, 1),
            ("NZ_c1.1_23", 1, 2, 1, 900, -1),
            ("NZ_c2.1_7", 2, 2, 1, 900, -1),
            ("NZ_c2.1_7", 2, 2, 1, 900, -1),
            ("k9_9", 1, 1, 1, 600, 1),
            ("k9_10", 1, 1, 597, 1199, 1),
        ]
    )


def test_layout_is_not_inverted_without_anchor(annotated):
    assert set(
        to_multiset(gene_map_layout(colocated_hits(annotated)).select("invert"))
    ) == {(False,)}


def test_job_writes_summary_maps_and_quarantine(spark, tmp_path):
    operon_settings = OperonSettings("a/b", "geneA")
    find_operons(*inputs(spark), str(tmp_path), operon_settings)
    header, *lines = (
        line.split("\t")
        for line in file_text(tmp_path / "a%2Fb_filtered_summary.tsv").splitlines()
    )
    assert header[4:6] + header[9:12] == [
        "start",
        "end",
        "full_E-value",
        "full_score",
        "dom_E-value",
    ]
    assert [line[3] for line in lines] == [
        hit[1] for hit in MATCHED_HITS if hit[1] != "NZ_c1.1_44"
    ]
    assert lines[2][-3:] == ["", "20", "21"]
    assert read_gene_map(spark, str(tmp_path), operon_settings, "g2").count() == 2
    assert to_multiset(
        spark.read.parquet(f"{tmp_path}/quarantine/a%2Fb_protein_names").select(
            "protein"
        )
    ) == to_multiset([("c1_x",)])


def test_no_hits_returns_empty_summary(spark, tmp_path):
    summary = find_operons(
        *inputs(spark, hits=[]), str(tmp_path), OperonSettings("x", "geneA")
    )
    assert (summary.columns, summary.count()) == (SUMMARY_COLUMNS, 0)
    assert file_text(tmp_path / "x_filtered_summary.tsv").count("\n") == 1


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.sampled_from("ab"), st.integers(0, 60)), min_size=2, max_size=40
    ),
    st.integers(0, 9),
)
def test_keeps_hit_iff_same_genome_has_neighbor_within_threshold(
    spark, tiny_limits, sites, threshold
):
    hits = [(genome, f"c_{ordinal}", "H_A", 1.0) for genome, ordinal in sites]
    genes = {(genome, protein, 1, 3, 1) for genome, protein, _, _ in hits}
    expected = [
        (genome, ordinal)
        for genome, ordinal in sites
        if sum(
            other_genome == genome and abs(other_ordinal - ordinal) <= threshold
            for other_genome, other_ordinal in sites
        )
        > 1
    ]
    summary = colocated_hits(annotate_hits(*inputs(spark, hits, genes)), threshold)
    assert to_multiset(summary.select("genome", "protein_id")) == to_multiset(expected)
