"""Test connected components, similarity clustering and closed itemsets against brute-force results."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from nearloci.kernels.arrays import RESIDUES
from nearloci.operators import components
from nearloci.operators.components import (
    connected_components,
    near_duplicate_set_components,
    similar_set_components,
    with_component,
)
from nearloci.operators.families import (
    nearest_genomes,
    num_orderings_for_recall,
    protein_families,
)
from nearloci.operators.itemsets import frequent_gene_sets
from nearloci.queries.patterns import approx_nearest_genomes
from nearloci.schemas import PROTEINS, RAW_HITS
from tests.support import to_multiset, make_df, random_text, run_statement
from tests.traffic import track_shuffle_metrics


def groups(node_labels):
    members = defaultdict(set)
    for node, label in node_labels:
        members[label].add(node)
    return {frozenset(group) for group in members.values()}


def naive_components(edges):
    node_groups = set()
    for edge in map(frozenset, edges):
        overlapping = {group for group in node_groups if group & edge}
        node_groups = node_groups - overlapping | {edge.union(*overlapping)}
    return node_groups


def test_connected_components_handles_long_path_and_hub(spark, tiny_limits):
    path = [(n, n + 1) for n in range(150)]
    hub = [(500, n) for n in range(501, 600)]
    edges = [*path, *hub, (700, 700), (800, 801), (801, 800)]
    assert groups(
        connected_components(make_df(spark, edges, "a bigint, b bigint")).collect()
    ) == naive_components(edges)


@pytest.mark.parametrize("threshold", [Fraction(1, 4), Fraction(1, 2), Fraction(4, 5)])
@pytest.mark.parametrize(
    "method", [similar_set_components, near_duplicate_set_components]
)
def test_similarity_clustering_matches_brute_force(spark, method, threshold):
    rng, sets = random.Random(8), [set()]
    for _ in range(300):
        inherited = {
            token for token in rng.choice(sets) if rng.random() < threshold**0.6
        }
        sets.append(
            inherited
            | {int(3000 * rng.random() ** 3) for _ in range(rng.choice([1, 2, 12]))}
        )
    indexed_sets = list(enumerate(sets))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(indexed_sets, 2)
        if a & b and len(a & b) >= threshold * len(a | b)
    ]
    sets_df = make_df(
        spark,
        [(i, sorted(tokens)) for i, tokens in indexed_sets],
        "id bigint, tokens array<bigint>",
    )
    expected = naive_components(edges + [(i, i) for i, _ in indexed_sets])
    assert 5 < len(expected) < 280
    labelled_df = with_component(sets_df.select("id"), "id", method(sets_df, threshold))
    assert groups(labelled_df.collect()) == expected


def test_large_family_just_below_threshold_matches_brute_force(spark):
    rng = random.Random(9)
    indexed_sets = list(enumerate(set(rng.sample(range(90), 20)) for _ in range(500)))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(indexed_sets, 2)
        if 5 * len(a & b) >= 2 * len(a | b)
    ]
    sets_df = make_df(
        spark,
        [(i, sorted(tokens)) for i, tokens in indexed_sets],
        "id bigint, tokens array<bigint>",
    )
    labelled_df = with_component(
        sets_df.select("id"), "id", similar_set_components(sets_df, Fraction(2, 5))
    )
    assert edges and groups(labelled_df.collect()) == naive_components(
        edges + [(i, i) for i, _ in indexed_sets]
    )


@pytest.mark.parametrize("max_rare_holders", [1, 4])
def test_finds_all_edges_via_rare_common_and_mixed_tokens(
    spark, monkeypatch, max_rare_holders
):
    monkeypatch.setattr(components, "MAX_RARE_HOLDERS", max_rare_holders)
    monkeypatch.setattr(components, "BUCKET_TOKENS", 300)
    rng, sets = random.Random(11), [set()]
    for _ in range(250):
        inherited = {token for token in rng.choice(sets) if rng.random() < 0.66}
        sets.append(
            inherited
            | {rng.randrange(-(2**63), 2**63) for _ in range(rng.choice([1, 2, 12]))}
        )
    indexed_sets = list(enumerate(sets))
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(indexed_sets, 2)
        if a & b and 2 * len(a & b) >= len(a | b)
    ]
    sets_df = make_df(
        spark,
        [(i, sorted(tokens)) for i, tokens in indexed_sets],
        "id bigint, tokens array<bigint>",
    )
    labelled_df = with_component(
        sets_df.select("id"), "id", similar_set_components(sets_df, Fraction(1, 2))
    )
    assert edges and groups(labelled_df.collect()) == naive_components(
        edges + [(i, i) for i, _ in indexed_sets]
    )


def test_small_families_shuffle_few_bytes_per_residue(spark):
    # Synthetic proteins: six variants of each ancestor.
    rng = random.Random(12)
    ancestors = [random_text(rng, RESIDUES, 400) for _ in range(100)]
    rows = [
        (
            f"g{family}",
            f"p{member}",
            "".join(
                rng.choice(RESIDUES) if rng.random() < 0.02 else residue
                for residue in ancestor
            ),
        )
        for family, ancestor in enumerate(ancestors)
        for member in range(6)
    ]
    with track_shuffle_metrics(spark) as metrics:
        actual = to_multiset(
            protein_families(
                make_df(spark, rows, PROTEINS), make_df(spark, [], RAW_HITS)
            )
        )
    assert actual == to_multiset(
        (genome, protein, genome, "p0", 6) for genome, protein, _ in rows
    )
    assert 0 < metrics["shuffled_bytes"] < 15 * 400 * len(rows)


def test_protein_with_multiple_sequences_uses_union_of_kmers(spark):
    rng = random.Random(10)
    pool = ["".join(rng.choices(RESIDUES, k=20)) for _ in range(400)]
    sequences = {
        "all": [*pool, *pool[:50], pool[0][:12], None],
        "all_again": [sequence.lower() for sequence in pool],
        "quarter": pool[:100],
        "under_a_quarter": pool[100:199],
        "one": pool[300:301],
        "one_and_no_word": [pool[300], "MK", None],
        "two": pool[300:302],
        "wordless": ["MK", None],
        "wordless_too": ["MK"],
    }
    proteins_df = make_df(
        spark,
        [("g", name, seq) for name, seqs in sequences.items() for seq in seqs],
        PROTEINS,
    )
    families = [["all", "all_again", "quarter"], ["one", "one_and_no_word", "two"]]
    families += [["under_a_quarter"], ["wordless"], ["wordless_too"]]
    expected = [
        ("g", name, "g", family[0], len(family))
        for family in families
        for name in family
    ]
    assert to_multiset(
        protein_families(proteins_df, make_df(spark, [], RAW_HITS))
    ) == to_multiset(expected)


def test_num_orderings_increases_with_collection_size():
    counts = [
        num_orderings_for_recall(n_sets, 512, 0.99)
        for n_sets in (100, 1000, 10**5, 10**7)
    ]
    assert counts[0] == 1 and counts == sorted(set(counts))


def test_sixty_conserved_genes_form_one_closed_itemset(spark):
    core = [f"g{i:02}" for i in range(60)]
    sets_df = make_df(
        spark,
        [(core, 6), (core[:40] + ["x"], 4), ([], 10)],
        "gene_set array<string>, n_clusters bigint",
    )
    assert to_multiset(frequent_gene_sets(sets_df).drop("gene_set")) == to_multiset(
        [(60, 6, 0.3), (40, 10, 0.5)]
    )


@pytest.mark.parametrize("collection", ["awkward_folder", "large_folder"])
def test_approx_nearest_genomes_are_within_tolerance_of_exact(
    spark, request, collection
):
    folder = request.getfixturevalue(collection)
    genes = defaultdict(set)
    for genome, gene in to_multiset(
        run_statement(folder, "cluster_members").select(["genome", "gene_name"])
    ):
        genes[genome].add(gene)

    def jaccard(a, b):
        n_shared = len(genes[a] & genes[b])
        return n_shared / (len(genes[a]) + len(genes[b]) - n_shared)

    rows = approx_nearest_genomes(spark, folder).collect()
    assert all(
        a != b and value == pytest.approx(jaccard(a, b)) and value > 0
        for a, b, value in rows
    )
    actual = {row.genome: row.similarity for row in rows}
    max_similarity = {a: max(jaccard(a, b) for b in genes if b != a) for a in genes}
    within_tolerance = [
        actual.get(genome, 0) >= value - 0.1
        for genome, value in max_similarity.items()
        if value >= 0.5
    ]
    assert len(actual) == len(rows)
    assert sum(within_tolerance) >= 0.98 * len(within_tolerance) > 0


def test_nearest_genomes_maintains_recall_with_many_distinct_gene_sets(spark):
    rng = np.random.default_rng(1)
    presence = np.repeat(rng.random((3_000, 120)) < 0.25, 2, axis=0) ^ (
        rng.random((6_000, 120)) < 0.04
    )
    rows = [
        (str(i), [f"g{gene}" for gene in np.flatnonzero(genes)])
        for i, genes in enumerate(presence)
    ]
    actual = nearest_genomes(
        make_df(spark, rows, "genome string, gene_set array<string>")
    ).toPandas()
    actual = dict(zip(actual.genome.astype(int), actual.similarity))
    n_shared = presence[::20].astype(np.float32) @ presence.T
    jaccard = n_shared / (
        presence[::20].sum(axis=1)[:, None] + presence.sum(axis=1) - n_shared
    )
    max_similarity = np.sort(jaccard, axis=1)[:, -2]
    assert (
        np.mean(
            [
                actual.get(20 * i, 0) >= value - 1e-6
                for i, value in enumerate(max_similarity)
                if value >= 0.7
            ]
        )
        >= 0.95
    )
