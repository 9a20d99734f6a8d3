import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nearloci.llm import jaccard_join
from nearloci.llm.jaccard_join import JaccardJoin
from nearloci.llm.segment_signatures import SizeBands, parity_sketch, shingle_set
from nearloci.workspace import materialize
from tests.llm.corpus import documents, make_edge_case_rows, make_prose
from tests.support import to_multiset

THRESHOLDS = st.sampled_from(
    [Fraction(1, 3), Fraction(7, 10), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)


def naive_shingles(text, shingle_words):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + shingle_words]) for start in starts)


def naive_similar_pairs(sets, threshold):
    pairs = combinations(range(len(sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


def naive_groups(rows, shingle_words, threshold):
    sets = [naive_shingles(row[1], shingle_words) for row in rows]
    labels = list(range(len(rows)))
    for a, b in naive_similar_pairs(sets, threshold):
        if labels[a] != labels[b]:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for row, shingles, label in zip(rows, sets, labels):
        ids = (
            other[0]
            for other, other_label in zip(rows, labels)
            if other_label == label and other[0] is not None
        )
        yield row[0], len(shingles), min(ids, default=None)


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = [f"new{rng.randrange(50)}"][
            : rng.randint(0, 1)
        ]
    return " ".join(words)


def make_near_duplicates(seed, n_clusters, cluster_size):
    """Generate near-duplicate documents of varying length, with similarities above and below typical thresholds."""
    rng = random.Random(seed)
    sizes = [rng.choice([1, 3, 8, 12, 20, 45, 120]) for _ in range(n_clusters)]
    originals = [(make_prose(rng, size), size) for size in sizes]
    texts = [
        apply_random_edits(rng, text, rng.randint(0, 2 + size // 6))
        for text, size in originals
        for _ in range(cluster_size)
    ]
    return list(zip(rng.sample(range(len(texts)), len(texts)), texts))


@given(
    size=st.integers(1, 400),
    n_lost=st.integers(0, 30),
    n_added=st.integers(0, 60),
    threshold=THRESHOLDS,
)
def test_similar_sets_share_size_band_and_satisfy_difference_bounds(
    size, n_lost, n_added, threshold
):
    universe = shingle_set(" ".join(map(str, range(size + n_added))).encode(), 1)
    small, large = sorted([universe[:size], universe[min(n_lost, size) :]], key=len)
    difference = len(np.setxor1d(small, large))
    assert (
        np.bitwise_count(
            (parity_sketch(small) ^ parity_sketch(large)).view(np.uint64)
        ).sum()
        <= difference
    )
    if difference and len(universe) - difference >= threshold * len(universe):
        bands = SizeBands(threshold)
        home = bands.filings(len(small))[0]
        (probe,) = (
            assignment
            for assignment in bands.filings(len(large))
            if assignment.band == home.band
        )
        assert home.is_home and len(bands.filings(len(large))) <= 2
        assert difference <= min(
            home.max_difference, probe.max_difference, probe.n_steps - 1
        )
        assert (
            np.count_nonzero(home.subsets(small)[1] != probe.subsets(large)[1])
            <= difference
            < home.n_segments
        )


@pytest.mark.parametrize(
    ("shingle_words", "threshold"), [(1, Fraction(9, 10)), (2, Fraction(3, 5))]
)
def test_links_and_groups_match_brute_force(
    spark, monkeypatch, shingle_words, threshold
):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 5)
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_PROBE", 0)
    monkeypatch.setattr(jaccard_join, "MAX_PIVOT_ROUNDS", shingle_words)
    rows = make_near_duplicates(shingle_words, 30, 14)
    join = JaccardJoin.build(documents(spark, rows), shingle_words, threshold)
    assert to_multiset(join.groups().drop("text_hash")) == to_multiset(
        naive_groups(rows, shingle_words, threshold)
    )

    ids = {
        naive_shingles(text, shingle_words): doc_id
        for doc_id, text in sorted(rows, reverse=True)
    }
    sets = list(ids)
    pairs = [(sets[a], sets[b]) for a, b in naive_similar_pairs(sets, threshold)]
    assert to_multiset(join.links()) == to_multiset(
        (*sorted([ids[a], ids[b]]), len(a & b), len(a & b) / len(a | b))
        for a, b in pairs
    )
    expected = (
        (doc_id, ids[naive_shingles(text, shingle_words)] if text else doc_id)
        for doc_id, text in rows
    )
    assert to_multiset(join.membership().select("doc_id", "set_id")) == to_multiset(
        expected
    )
    assert not join.entries.where("is_probe AND is_deletion").isEmpty()


def test_link_counts_match_brute_force_with_duplicates_and_edge_cases(spark):
    rows = make_near_duplicates(5, 10, 8)
    rows += [
        *rows[:9],
        *((None, text) for _, text in rows[20:24]),
        (0, rows[40][1]),
        (1, None),
        (1, None),
        (2, " "),
    ]
    sets = [naive_shingles(text, 2) for _, text in rows]
    degrees = Counter(
        node for edge in naive_similar_pairs(sets, Fraction(3, 5)) for node in edge
    )
    counts = (
        JaccardJoin.build(documents(spark, rows), 2, Fraction(3, 5))
        .link_counts()
        .drop("text_hash")
    )
    assert to_multiset(counts) == to_multiset(
        (row[0], len(sets[i]), degrees[i]) for i, row in enumerate(rows)
    )


def test_threshold_is_inclusive_and_ascii_case_and_whitespace_are_normalized(spark):
    rows = [
        (1, "a b c d e f g h i"),
        (2, "A\tb\n c d e f g h i j"),
        (3, "k l m n o p q r"),
        (4, "k l m n o p q r s"),
    ]
    rows += [(5, "É"), (6, "é"), (7, ""), (8, None), (9, " ")]
    groups = JaccardJoin.build(documents(spark, rows), 1, Fraction(9, 10)).groups()
    assert dict(groups.select("doc_id", "component_id").collect()) == {
        n: n for n in range(1, 10)
    } | {2: 1}


def test_large_cluster_is_grouped_without_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_verified = JaccardJoin._verified

    def count_and_verify(join, pairs):
        pairs = materialize(pairs)
        pair_counts.append(pairs.count())
        return original_verified(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    rng = random.Random(3)
    words = make_prose(rng, 300).split()
    rows = [
        (n, " ".join([*words[: n % 300], f"new{n}", *words[n % 300 + 1 :]]))
        for n in range(900)
    ]
    groups = JaccardJoin.build(documents(spark, rows + rows[:1] * 500)).groups()
    assert to_multiset(groups.select("component_id")) == {(0,): 1400} and sum(
        pair_counts
    ) < 3 * len(rows)


def test_pivot_rounds_stop_early_for_cluster_below_threshold(spark, monkeypatch):
    rounds = []
    original_nearest_pivots = JaccardJoin._nearest_pivots
    monkeypatch.setattr(
        JaccardJoin,
        "_nearest_pivots",
        lambda *args: rounds.append(1) or original_nearest_pivots(*args),
    )
    rng = random.Random(6)
    edit_positions = [set(rng.sample(range(100), 10)) for _ in range(300)]
    texts = (
        " ".join(f"new{n}.{i}" if i in edits else f"w{i}" for i in range(100))
        for n, edits in enumerate(edit_positions)
    )
    rows = list(enumerate(texts))
    groups = JaccardJoin.build(documents(spark, rows), 1, Fraction(9, 10)).groups()
    assert (
        to_multiset(groups.drop("text_hash"))
        == to_multiset((n, 100, n) for n, _ in rows)
        and len(rounds) == 1
    )


def test_redundant_posting_lists_are_pruned_for_near_duplicates(spark):
    text = " ".join(f"w{i}" for i in range(2000))
    entries = JaccardJoin.build(
        documents(spark, [(1, text), (2, f"{text} more")]), 1, Fraction(9, 10)
    ).entries
    active_entries, *_ = jaccard_join._find_active_entries(
        entries.selectExpr("*", "id AS component"), 0
    )
    assert entries.count() > 500 and 0 < active_entries.count() < 20


def test_probes_avoid_long_posting_lists_from_shared_passage(spark):
    rng = random.Random(4)
    passage = make_prose(rng, 150)
    texts = [f"{passage} {make_prose(rng, 50)}" for _ in range(200)]
    rows = list(enumerate([*texts, *(f"{text} more" for text in texts)]))
    entries = JaccardJoin.build(documents(spark, rows), 3, Fraction(9, 10)).entries
    list_sizes = (
        entries.where("NOT is_probe").groupBy("signature", "is_deletion").count()
    )
    probed = list_sizes.join(entries.where("is_probe"), ["signature", "is_deletion"])
    assert (
        list_sizes.selectExpr("max(count)").first()[0] > 30
        and probed.selectExpr("avg(count)").first()[0] < 4
    )


def test_edge_case_rows_match_brute_force_without_broadcast(odd_docs, tiny_limits):
    assert to_multiset(
        JaccardJoin.build(odd_docs).groups().drop("text_hash")
    ) == to_multiset(naive_groups(make_edge_case_rows(), 5, 0.8))


def test_empty_input_returns_empty_output(no_docs):
    join = JaccardJoin.build(no_docs)
    assert (
        join.groups().isEmpty()
        and join.links().isEmpty()
        and join.link_counts().isEmpty()
    )
