import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nearloci.llm import documents as document_helpers
from nearloci.llm import ngrams, quality_classifier, queries
from nearloci.llm.quality_classifier import (
    SubwordModel,
    score_quality,
    train_quality_model,
)
from tests.llm.corpus import documents, ngram_hash, make_prose, read_rows, write_tables
from tests.support import to_multiset, make_df

LABEL_SCHEMA = "doc_id long, label int"


def add_noise(text):
    """Simulate low-quality text by inserting symbols before every space."""
    return text.replace(" ", "$$$ ")


def test_predicts_held_out_labels(spark, sample_folder):
    labels = {doc_id: label for doc_id, label, _ in read_rows(sample_folder, "labels")}
    scores = queries.quality_scores(spark, sample_folder).collect()
    assert len(scores) == len(read_rows(sample_folder, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    held_out_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if labels[row.doc_id] == label
                ]
            )
            >= 0.9
        )


def test_scores_ignore_held_out_labels_languages_and_sources(
    spark, small_folder, tmp_path
):
    docs = pq.read_table(
        f"{small_folder}/documents.parquet", columns=["doc_id", "text"]
    )
    labels = [
        {
            "doc_id": doc_id,
            "quality": label if zlib.crc32(str(doc_id).encode()) % 5 else 1 - label,
        }
        for doc_id, label, _ in read_rows(small_folder, "labels")
    ]
    modified_folder = write_tables(
        tmp_path, documents=docs[::-1], labels=pa.Table.from_pylist(labels)
    )
    assert to_multiset(queries.quality_scores(spark, modified_folder)) == to_multiset(
        queries.quality_scores(spark, small_folder)
    )


def test_shard_averaged_model_learns_and_scores_full_text(spark, monkeypatch):
    monkeypatch.setattr(quality_classifier, "SHARD_DOCUMENTS", 60)
    monkeypatch.setattr(ngrams, "PIECE_CHARS", 500)
    rng = random.Random(1)
    docs = documents(
        spark,
        [
            (n, make_prose(rng, 40) if n % 2 else add_noise(make_prose(rng, 40)))
            for n in range(300)
        ],
    )
    model = train_quality_model(
        docs,
        make_df(spark, [(n, n % 2) for n in range(300)], LABEL_SCHEMA),
        max_documents=240,
    )
    clean_prefix = make_prose(rng, 300)
    unseen_docs = documents(
        spark, [(1, clean_prefix), (2, clean_prefix + add_noise(make_prose(rng, 3000)))]
    )
    clean, noisy = score_quality(unseen_docs, model).orderBy("doc_id").collect()
    assert clean.score > 0.8 and noisy.score < 0.2


def naive_bucket_frequencies(text):
    word_hashes = [zlib.crc32(word) for word in text.encode().split()]
    hashes = [
        value * 0x9E3779B1 % 2**32
        for value in (*word_hashes, *(b - a for a, b in pairwise(word_hashes)))
    ]
    hashes += [
        ngram_hash(f" {text} "[i : i + n])
        for n in (1, 3, 5)
        for i in range(len(text) + 3 - n)
    ]
    return {
        bucket: n / len(hashes)
        for bucket, n in Counter(value >> 15 for value in hashes).items()
    }


def test_training_and_scoring_match_naive_sgd_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(ngrams, "PIECE_CHARS", 7)
    monkeypatch.setattr(document_helpers, "WORD_BLOCK_BYTES", 9)
    rng = random.Random(2)
    initial_model = SubwordModel.untrained(0)
    texts = [
        make_prose(rng, 6) if n % 2 else add_noise(make_prose(rng, 6)) for n in range(8)
    ]
    vectors, output, bias = (
        values.astype(float)
        for values in (initial_model.vectors, initial_model.output, initial_model.bias)
    )

    def forward(frequencies):
        hidden = sum(
            frequency * vectors[bucket] for bucket, frequency in frequencies.items()
        )
        return (
            hidden,
            np.exp(output @ hidden + bias) / np.exp(output @ hidden + bias).sum(),
        )

    for step, doc_id in enumerate(np.random.default_rng(0).permutation(8)):
        frequencies, learning_rate = naive_bucket_frequencies(texts[doc_id]), 0.5 * (
            1 - step / 8
        )
        hidden, error = forward(frequencies)
        error[doc_id % 2] -= 1
        for bucket, frequency in frequencies.items():
            vectors[bucket] -= (
                learning_rate
                * frequency
                / sum(x * x for x in frequencies.values())
                * (error @ output)
            )
        output, bias = (
            output - output.mean(axis=0) - learning_rate / 10 * np.outer(error, hidden),
            bias - learning_rate / 10 * error,
        )
        output /= min(np.linalg.norm(output), 1)

    docs = documents(spark, enumerate(texts))
    labels = make_df(spark, [(n, n % 2) for n in range(8)], LABEL_SCHEMA)
    scores = (
        score_quality(docs, train_quality_model(docs, labels, epochs=1, min_steps=1))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in scores] == pytest.approx(
        [forward(naive_bucket_frequencies(text))[1][1] for text in texts], 1e-4
    )


def test_score_is_one_half_without_training_examples(spark, no_docs):
    model = train_quality_model(no_docs, make_df(spark, [(1, 1)], LABEL_SCHEMA))
    assert score_quality(no_docs, model).isEmpty()
    assert score_quality(
        documents(spark, [(1, "any text")]), model
    ).first().score == pytest.approx(0.5)
