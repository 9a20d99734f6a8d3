import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearloci.llm import quality_rules, queries
from nearloci.llm.quality_rules import BASE_COLUMNS, apply_quality_rules, jensen_shannon
from tests.llm.corpus import (
    LANGUAGES,
    documents,
    make_multilingual_rows,
    make_edge_case_rows,
    get_executed_plan,
    make_prose,
    read_rows,
    words,
)
from tests.support import to_multiset, make_df


def naive_base_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5, 0.0], [0.5, 0.5, 0.0]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = make_df(spark, pairs, "p array<double>, q array<double>").select(
        jensen_shannon(F.col("p"), F.col("q"))
    )
    assert [row[0] for row in distances.collect()] == pytest.approx(
        [0, 1, math.sqrt(1.5 - 0.75 * math.log2(3))]
    )


def test_rejects_divergent_texts_but_keeps_short_ones(spark, stored_plans):
    rng = random.Random(1)
    rows = [
        (100 + n, make_prose(rng, 300, lang), lang)
        for n, lang in enumerate([*LANGUAGES] * 12)
    ]
    # Synthetic low-quality texts: all caps, symbol noise, keywords without function words, and a wrong language tag.
    keywords = " ".join(word for word in make_prose(rng, 900).split() if len(word) > 4)
    rows += [
        (1, make_prose(rng, 300).upper()),
        (2, make_prose(rng, 300).replace(" ", "### ")),
        (3, keywords),
    ]
    rows += [
        (4, make_prose(rng, 900, "fr"), "en"),
        (5, " ".join(keywords.split()[:60])),
    ]
    rows += [
        (6, make_prose(rng, 300, "de"), None),
        (7, make_prose(rng, 300, "fr"), "xx"),
    ]
    result = apply_quality_rules(documents(spark, rows))
    by_id = {row.doc_id: row for row in result.collect()}
    assert not any(row.base_failed for row in by_id.values())
    assert {doc_id for doc_id, row in by_id.items() if not row.kept} == {1, 2, 3, 4}
    assert by_id[3].char_distance < 0.15 < 0.3 < by_id[3].word_distance
    assert by_id[5].word_distance is None and by_id[5].char_distance is not None
    assert (by_id[6].reference, by_id[7].reference) == ("de", "fr")
    assert not any(
        node_name in plan
        for plan in (*stored_plans, get_executed_plan(result))
        for node_name in ("Python", "InArrow")
    )


def naive_js_distance(left, right):
    return math.sqrt(
        sum(
            x * math.log2(2 * x / (p + q)) / 2
            for p, q in zip(left, right)
            for x in (p, q)
            if x
        )
    )


def test_references_distances_and_kept_flags_match_naive_computation(spark):
    rng = random.Random(4)
    # Simulate decreasing quality by uppercasing a growing fraction of each text.
    texts = [make_prose(rng, 200) for _ in range(30)] + [
        make_prose(rng, n).upper() + make_prose(rng, 150) for n in range(5, 60, 5)
    ]
    doc_frequency = Counter(
        word for text in texts for word in set(words(text)) if word.isalpha()
    )
    common_words = sorted(
        sorted(doc_frequency, key=lambda word: (-doc_frequency[word], word))[:16]
    )
    char_classes = (
        str.islower,
        str.isupper,
        ".".__eq__,
        str.isdigit,
        "#".__eq__,
        "!".__eq__,
        str.isspace,
    )
    char_counts = np.array(
        [[sum(map(predicate, text)) for predicate in char_classes] for text in texts]
    )
    word_counts = np.array(
        [[*map(words(text).count, common_words), len(words(text))] for text in texts]
    )
    word_counts[:, -1] -= word_counts[:, :-1].sum(axis=1)

    def evaluate_rules(reference_fn):
        distances, keep_mask = [], True
        for counts, threshold in ((char_counts, 0.18), (word_counts, 0.25)):
            frequencies = counts / counts.sum(axis=1, keepdims=True)
            reference = reference_fn(frequencies)
            distances.append(
                np.array(
                    [
                        naive_js_distance(row, reference / reference.sum())
                        for row in frequencies
                    ]
                )
            )
            keep_mask &= distances[-1] ** 2 <= threshold**2 + 3 * (
                len(reference) - 1
            ) / (8 * math.log(2) * counts.sum(axis=1))
        return *distances, keep_mask

    *_, inlier_mask = evaluate_rules(
        lambda frequencies: np.median(np.rint(2000 * frequencies), axis=0)
    )
    expected = np.column_stack(
        evaluate_rules(lambda frequencies: frequencies[inlier_mask].mean(axis=0))
    )
    result = apply_quality_rules(documents(spark, enumerate(texts))).orderBy("doc_id")
    assert np.array(
        result.select("char_distance", "word_distance", "kept").collect()
    ) == pytest.approx(expected, 1e-5)
    assert 30 < expected[:, 2].sum() < len(texts)


def test_each_language_uses_its_own_reference_distribution(spark):
    rows = make_multilingual_rows(140)
    result = apply_quality_rules(documents(spark, rows))
    assert to_multiset(result.select("doc_id", "reference", "kept")) == to_multiset(
        (doc_id, tag, True) for doc_id, _, tag in rows
    )


def test_edge_case_rows_match_brute_force(odd_docs):
    result = apply_quality_rules(odd_docs).toArrow()
    assert to_multiset(result.select(["doc_id", *BASE_COLUMNS])) == to_multiset(
        (row[0], *naive_base_counts(row[1])) for row in make_edge_case_rows()
    )
    assert set(to_multiset(result.select(["base_failed", "kept"]))) == {
        (True, False),
        (False, True),
    }


def test_repetitive_untagged_texts_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (n, "".join(rng.choices("aab|😀  \n\r", k=rng.randint(0, 400))), None)
        for n in range(150)
    ]
    result = apply_quality_rules(documents(spark, rows)).select("doc_id", *BASE_COLUMNS)
    assert to_multiset(result) == to_multiset(
        (row[0], *naive_base_counts(row[1])) for row in rows
    )


def test_hash_collisions_are_not_counted_as_repeated_trigrams(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "START_BITS", 62)
    rng = random.Random(5)
    rows = list(
        enumerate(
            [
                "ab c d a bc d",
                "a b c x a b c",
                *(make_prose(rng, 10 * n) for n in range(30)),
            ]
        )
    )
    result = apply_quality_rules(documents(spark, rows)).select("doc_id", *BASE_COLUMNS)
    assert to_multiset(result) == to_multiset(
        (doc_id, *naive_base_counts(text)) for doc_id, text in rows
    )


def test_only_base_rules_apply_without_reference_distribution(spark, no_docs):
    assert apply_quality_rules(no_docs).isEmpty()
    row = apply_quality_rules(
        documents(spark, [(1, make_prose(random.Random(3), 100))])
    ).first()
    assert row.kept and row.reference is row.char_distance is row.word_distance is None


def test_kept_flags_agree_with_quality_labels(spark, sample_folder):
    labels = {doc_id: label for doc_id, label, _ in read_rows(sample_folder, "labels")}
    evaluated_rows = (
        queries.quality_rules(spark, sample_folder).where("NOT base_failed").collect()
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.kept) for row in evaluated_rows
    )
    assert (
        confusion_matrix[1, True] >= 50 * confusion_matrix[1, False]
        and confusion_matrix[0, False] >= 5 * confusion_matrix[0, True]
    )
