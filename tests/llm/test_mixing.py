import random
from collections import Counter
from fractions import Fraction

import pytest

from nearloci.llm import mixing, queries
from nearloci.llm.mixing import MixSettings, document_sizes, plan_mix
from tests.llm.corpus import documents, make_edge_case_rows, read_rows, words
from tests.support import to_multiset, make_df

WEIGHT_SCHEMA = "source string, weight double"


def naive_water_filling(rows):
    """Return each source's size and target under the standard weights, using exact arithmetic."""
    sizes = Counter()
    for _, text, _, source, *_ in rows:
        sizes[source] += len(words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights, targets = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        level = Fraction(
            sizes.total() - sum(targets.values()), sum(uncapped_weights.values())
        )
        over_cap = [
            source
            for source in uncapped_weights
            if level * uncapped_weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return sizes, targets | {
                source: level * weight for source, weight in uncapped_weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in over_cap}
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in over_cap
        }


def check_usage(usage, rows, tolerance=1):
    sizes, targets = naive_water_filling(rows)
    assert to_multiset((row.doc_id, row.size) for row in usage) == to_multiset(
        (row[0], len(words(row[1]))) for row in rows
    )
    sampled_tokens = Counter()
    for row in usage:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_tokens[row.source] += row.taken
    assert all(
        abs(sampled_tokens[source] - target) <= tolerance
        for source, target in targets.items()
    )


def test_blocks_and_shard_quotas_follow_sainte_lague_apportionment(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCKS_PER_TARGET", 1)
    monkeypatch.setattr(mixing, "BIDS_AT_ONCE", 4)
    weights = {"a": 53.0, "b": 24.0, "c": 19.0, "d": 4.0}
    docs = documents(spark, [(n, "w " * 7, "en", "abcde"[n % 5]) for n in range(100)])
    settings = MixSettings(share=0.7, block_tokens=10, blocks_per_shard=8)
    mix = plan_mix(
        document_sizes(docs), make_df(spark, weights.items(), WEIGHT_SCHEMA), settings
    )

    block_sources = []
    for _ in range(49):
        block_sources.append(
            max(
                weights,
                key=lambda source: weights[source]
                / (2 * block_sources.count(source) + 1),
            )
        )
    assert to_multiset(mix.blocks.select("seat", "origin.source")) == to_multiset(
        enumerate(block_sources)
    )
    quotas = Counter((seat // 8, source) for seat, source in enumerate(block_sources))
    assert to_multiset(mix.quotas()) == to_multiset(
        (*key, n_blocks, 10 * n_blocks) for key, n_blocks in quotas.items()
    )
    assert to_multiset(mix.pieces().groupBy("seat").sum("n_tokens")) == to_multiset(
        (seat, 10) for seat in range(49)
    )


def test_quotient_ties_are_broken_by_source_code_point_order_nulls_first(spark):
    sources = [None, "B", "a"]
    docs = documents(
        spark, [(n, "w " * 8, "en", source) for n, source in enumerate(sources)]
    )
    weights = make_df(spark, [(source, 1.0) for source in sources], WEIGHT_SCHEMA)
    mix = plan_mix(
        document_sizes(docs), weights, MixSettings(share=5 / 24, block_tokens=1)
    )
    assert to_multiset(mix.blocks.select("seat", "origin.source")) == to_multiset(
        enumerate([*sources, *sources[:2]])
    )


def test_skewed_sources_reach_targets_with_correct_per_document_usage(spark):
    source_expr = "IF(id < 6, string(id % 3), 'huge') AS source"
    size_expr = "IF(id < 6, bigint(50 * pow(3, id % 3)), 10000) AS size"
    sizes = spark.range(20_006).selectExpr(
        "id AS doc_id", "id AS text_hash", source_expr, size_expr
    )
    mix = plan_mix(
        sizes,
        make_df(
            spark, [("0", 1.0), ("1", 1.0), ("2", 5.5e-6), ("huge", 1.0)], WEIGHT_SCHEMA
        ),
    )
    sources = {row.origin: row for row in mix.sources.collect()}
    assert sorted(round(row.target) for row in sources.values())[:3] == [300, 900, 1100]
    assert all(abs(row.allotted - row.target) < 1 for row in sources.values())
    assert mix.blocks.count() < 2e8 / 2048 + 100

    expected, offsets = {}, Counter()
    for row in sorted(mix.layout.collect(), key=lambda row: row.offset):
        remaining = (
            sources[row.origin].allotted - epoch * sources[row.origin].source_size
            for epoch in range(3)
        )
        expected[row.doc_id] = sum(
            min(max(tokens - offsets[row.origin], 0), row.size) for tokens in remaining
        )
        offsets[row.origin] += row.size
    assert dict(mix.usage().select("doc_id", "taken").collect()) == expected


def test_sampling_depends_on_seed_but_not_row_order_or_partitioning(spark):
    rng = random.Random(1)
    rows = [(n, "w " * rng.randint(1, 9), "en", "ab"[n % 2]) for n in range(200)]
    weights = make_df(spark, [("a", 1.0), ("b", 1.0)], WEIGHT_SCHEMA)

    def collect_usage(docs, seed):
        return to_multiset(
            plan_mix(
                document_sizes(docs), weights, MixSettings(share=0.5, seed=seed)
            ).usage()
        )

    baseline = collect_usage(documents(spark, rows), 0)
    assert (
        baseline
        == collect_usage(documents(spark, rows[::-1]).repartition(3), 0)
        != collect_usage(documents(spark, rows), 1)
    )


def test_edge_case_rows_reach_capped_targets(odd_docs):
    sizes = document_sizes(odd_docs)
    mix = plan_mix(sizes, queries.source_weights(sizes))
    usage = mix.usage().collect()
    mixed = mix.apply(odd_docs)
    check_usage(usage, make_edge_case_rows())
    assert mixed.columns == [*odd_docs.columns, "epoch", "shard", "taken"]
    mixed_rows = mixed.collect()
    assert all(len(words(row.text)) == row.taken for row in mixed_rows)
    assert sum(row.taken for row in mixed_rows) == sum(row.taken for row in usage)


def test_input_without_words_produces_empty_mix(spark, no_docs):
    for docs, expected in (
        (no_docs, []),
        (documents(spark, [(1, None)]), [(0, 0.0, 0)]),
    ):
        mix = plan_mix(document_sizes(docs), queries.source_weights(docs))
        assert to_multiset(
            mix.usage().select("size", "target", "taken")
        ) == to_multiset(expected)


def test_query_meets_targets_within_tolerance(spark, sample_folder):
    check_usage(
        queries.source_mix(spark, sample_folder).collect(),
        read_rows(sample_folder, "documents"),
        15,
    )
