import hashlib
import math
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from nearloci.llm import documents as document_helpers
from nearloci.llm import queries
from nearloci.llm.importance_resampling import (
    HashedNgrams,
    draw,
    fit_importance,
    importance_weights,
    resample,
)
from tests.llm.corpus import documents, make_edge_case_rows, make_prose, read_rows
from tests.support import to_multiset, make_df

COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def naive_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def naive_buckets(text, max_words=2, n_buckets=10_000):
    words = naive_words(text)
    ngrams = (
        words[i : i + n]
        for n in range(1, max_words + 1)
        for i in range(len(words) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]


def naive_gumbel_noise(doc_id, seed=7):
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))


def naive_resample(rows, targets):
    """Return the expected result rows for a 25% sample, building each n-gram explicitly."""
    features = [naive_buckets(row[1]) for row in rows]
    raw_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket for text in targets for bucket in naive_buckets(text)
    )
    n_raw = raw_counts.total() + 10_000
    n_target = target_counts.total() + 10_000
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1) * n_raw / ((raw_counts[b] + 1) * n_target)
            )
        )
        for b in raw_counts
    }
    weights = [
        sum(log_ratios[bucket] for bucket in buckets) // max(len(buckets), 1)
        for buckets in features
    ]
    scored = [
        (row[0], len(buckets), w, w + naive_gumbel_noise(row[0]))
        for row, buckets, w in zip(rows, features, weights)
    ]
    eligible = [
        result for result, row in zip(scored, rows) if len(naive_words(row[1])) >= 20
    ]
    eligible.sort(key=lambda result: (-result[3], result[0] is None, result[0] or 0))
    sampled = eligible[: len(eligible) // 4]
    unsampled = Counter(scored) - Counter(sampled)
    return [
        *((*row, rank) for rank, row in enumerate(sampled, 1)),
        *((*row, None) for row in unsampled.elements()),
    ]


@given(
    text=st.text("aZ09 \n_-`{\x00\x7f\x85é😀", max_size=60),
    max_words=st.integers(1, 4),
    block=st.integers(1, 9),
)
def test_incremental_checksums_match_naive_hashing_for_any_block_size(
    text, max_words, block
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(document_helpers, "WORD_BLOCK_BYTES", block)
        result = [
            bucket
            for _, buckets in HashedNgrams(max_words, 997).buckets(text.encode())
            for bucket in buckets
        ]
    assert Counter(result) == Counter(naive_buckets(text, max_words, 997))


def test_query_matches_brute_force(spark, sample_folder):
    targets = [text for _, text in read_rows(sample_folder, "benchmark")]
    result = queries.importance_sample(spark, sample_folder)
    assert result.dtypes == [(name, "bigint") for name in COLUMNS]
    assert to_multiset(result) == to_multiset(
        naive_resample(read_rows(sample_folder, "documents"), targets)
    )


@pytest.mark.parametrize(
    "targets", [[], [None, "", make_prose(random.Random(1), 300, "de")]]
)
def test_edge_case_rows_match_brute_force(spark, odd_docs, targets):
    model = fit_importance(
        odd_docs, make_df(spark, [(text,) for text in targets], "text string")
    )
    result = draw(importance_weights(odd_docs, model), Fraction(1, 4), seed=7)
    assert to_multiset(result.select(COLUMNS)) == to_multiset(
        naive_resample(make_edge_case_rows(), targets)
    )


def test_draw_breaks_ties_by_lowest_id_and_excludes_short_texts(spark):
    rows = [
        (doc_id, 0, 20, 39, -naive_gumbel_noise(doc_id)) for doc_id in (9, None, 4, 6)
    ] + [(1, 0, 19, 37, 10**6)]
    weights = make_df(
        spark,
        rows,
        "doc_id long, text_hash long, n_words long, n_features long, weight long",
    )
    ranks = dict(
        draw(weights, Fraction(9, 10), seed=7).select("doc_id", "rank").collect()
    )
    assert ranks == {4: 1, 6: 2, 9: 3, None: None, 1: None}


def test_sample_is_biased_toward_target_distribution(spark):
    rng = random.Random(2)
    docs = documents(
        spark,
        [
            (n, make_prose(rng, 80, lang), lang)
            for n, lang in enumerate(["en", "de", "fr"] * 100)
        ],
    )
    sample = resample(
        docs, documents(spark, [(0, make_prose(rng, 30_000, "de"))]), Fraction(1, 10)
    )
    language_counts = Counter(row.lang for row in sample.collect())
    assert language_counts.total() == 30 and language_counts["de"] >= 18


def test_full_sample_returns_each_row_once_and_preserves_columns(odd_docs, no_docs):
    sample = resample(odd_docs, no_docs, Fraction(1), min_words=0).toArrow()
    assert sorted(sample["rank"].to_pylist()) == list(
        range(1, len(make_edge_case_rows()) + 1)
    )
    assert to_multiset(sample.drop_columns("rank")) == to_multiset(
        odd_docs.drop("rank")
    )


def test_empty_input_returns_empty_output(no_docs):
    sample = resample(no_docs, no_docs, Fraction(1, 2))
    assert sample.columns == [*no_docs.columns, "rank"] and sample.isEmpty()
