import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from nearloci.llm import documents as document_tables
from nearloci.llm import queries, simhash
from nearloci.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    near_duplicate_groups,
    find_near_duplicate_pairs,
)
from tests.llm.corpus import documents, make_edge_case_rows, make_prose, read_rows
from tests.support import to_multiset, make_df


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def naive_simhash_groups(rows):
    """Yield each row's ID, fingerprint and the minimum ID in its connected component, comparing all pairs."""
    fingerprints = [fingerprint(row[1]) for row in rows]
    groups = {value: {value} for value in fingerprints}
    for a, b in combinations(groups, 2):
        if (a ^ b).bit_count() <= 2:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    for row, value in zip(rows, fingerprints):
        ids = (
            other[0]
            for other, other_value in zip(rows, fingerprints)
            if other_value in groups[value] and other[0] is not None
        )
        yield row[0], value, min(ids, default=None)


def collect_groups(docs):
    rows = near_duplicate_groups(docs).collect()
    return to_multiset(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    )


def test_short_text_fingerprint_is_spark_xxhash64_of_single_shingle(spark):
    docs = documents(spark, [(1, " Ab\t É\n")])
    assert (
        compute_fingerprints(docs).first().fingerprint
        == docs.select(F.xxhash64(F.lit("ab É"))).first()[0]
    )


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"),
    [(0, 128), (1, 1), (2, 128), (2, 3), (3, 6), (4, 128)],
)
def test_finds_exactly_the_pairs_within_hamming_distance(
    spark, monkeypatch, max_distance, max_bucket
):
    monkeypatch.setattr(simhash, "MAX_BUCKET", max_bucket)
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    values = {
        c ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for c in centres
        for _ in range(30)
    }
    fingerprints_df = make_df(
        spark, [(value - (value >> 63 << 64),) for value in values], "fingerprint long"
    )
    pairs = {
        frozenset((a % 2**64, b % 2**64))
        for a, b in find_near_duplicate_pairs(fingerprints_df, max_distance).collect()
    }
    assert pairs == {
        frozenset((a, b))
        for a, b in combinations(values, 2)
        if (a ^ b).bit_count() <= max_distance
    }


def test_large_cluster_and_edit_chain_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_BUCKET", 8)
    monkeypatch.setattr(document_tables, "WORD_BLOCK_BYTES", 700)
    rng = random.Random(3)
    cluster_words = make_prose(rng, 500).split()
    chain_words = make_prose(rng, 900).split()
    texts = []
    for i in range(150):
        position = rng.randrange(500)
        chain_words[rng.randrange(900)] = f"w{i}"
        texts += [
            " ".join([*cluster_words[:position], f"w{i}", *cluster_words[position:]]),
            " ".join(chain_words),
        ]
    rows = list(enumerate(texts))
    expected = list(naive_simhash_groups(rows))
    assert len({component for *_, component in expected}) < len(
        {value for _, value, _ in expected}
    )
    assert collect_groups(documents(spark, rows)) == to_multiset(expected)


def test_shingles_span_word_block_boundaries(monkeypatch):
    monkeypatch.setattr(document_tables, "WORD_BLOCK_BYTES", 1)
    for text in ("", "   ", "a", " a  b ", "a b c", "aaaa    bb c d e f g h"):
        assert simhash._compute_fingerprint(text.encode(), 3) % 2**64 == fingerprint(
            text
        )


def test_edge_case_rows_match_brute_force(odd_docs):
    assert collect_groups(odd_docs) == to_multiset(
        naive_simhash_groups(make_edge_case_rows())
    )


def test_keeps_one_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected = {
        row[:2]
        for row, (_, _, component) in zip(
            make_edge_case_rows(), naive_simhash_groups(make_edge_case_rows())
        )
        if row[0] == component
    }
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(no_docs):
    assert not collect_groups(no_docs)


def test_query_matches_brute_force(spark, sample_folder):
    expected = naive_simhash_groups(read_rows(sample_folder, "documents"))
    assert to_multiset(queries.simhash_groups(spark, sample_folder)) == to_multiset(
        (a, f"{b:016x}", c) for a, b, c in expected
    )
