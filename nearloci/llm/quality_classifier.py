"""A fastText-style text classifier based on supervised subword embeddings.

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A document is represented by the
mean of its embeddings and classified by a softmax layer (Joulin et al., "Bag of tricks for efficient text
classification", 2017). Each task runs stochastic gradient descent on its own shard of the examples, and the
models are averaged after each epoch (McDonald, Hall and Mann, "Distributed training strategies for the structured
perceptron", 2010).
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.llm.documents import (
    KEY_SCHEMA,
    decode_texts,
    select_key_and_bytes,
    replace_text,
    slice_text_batches,
    word_blocks,
)
from nearloci.llm.ngrams import HASH_MULTIPLIER, code_points, ngram_hashes
from nearloci.workspace import materialize

BUCKET_BITS = 17
CHARACTER_ORDERS = (1, 3, 5)
DIMENSIONS = 8
N_CLASSES = 2
OUTPUT_LEARNING_RATE_FACTOR = 0.1
SHARD_DOCUMENTS = 2000


@dataclass(frozen=True)
class SubwordModel:
    """Model parameters in one fixed-size array (4 MB), which makes models easy to broadcast, store and average."""

    parameters: np.ndarray

    @classmethod
    def untrained(cls, seed: int) -> "SubwordModel":
        """Initialize a model that predicts the same probability for every class."""
        model = cls(
            np.zeros(
                N_CLASSES + DIMENSIONS * (N_CLASSES + (1 << BUCKET_BITS)), np.float32
            )
        )
        model.output[:] = np.random.default_rng(seed).normal(
            0, DIMENSIONS**-0.5, model.output.shape
        )
        return model

    @property
    def bias(self) -> np.ndarray:
        return self.parameters[:N_CLASSES]

    @property
    def output(self) -> np.ndarray:
        return self.parameters[N_CLASSES:].reshape(-1, DIMENSIONS)[:N_CLASSES]

    @property
    def vectors(self) -> np.ndarray:
        return self.parameters[N_CLASSES:].reshape(-1, DIMENSIONS)[N_CLASSES:]

    def learn(
        self, buckets: np.ndarray, weights: np.ndarray, label: int, lr: float
    ) -> None:
        """Take one gradient step on the cross-entropy loss of one document."""
        embeddings = self.vectors.take(buckets, axis=0)
        doc_embedding = weights @ embeddings
        error = _softmax(self.output @ doc_embedding + self.bias)
        error[label] -= 1
        # Scale the update so that the document embedding changes by the same amount for short and long documents.
        self.vectors[buckets] = embeddings - np.outer(
            weights / (weights @ weights), lr * error @ self.output
        )
        self.bias[:] -= lr * OUTPUT_LEARNING_RATE_FACTOR * error
        output = (
            self.output
            - self.output.mean(axis=0)
            - lr * OUTPUT_LEARNING_RATE_FACTOR * np.outer(error, doc_embedding)
        )
        # Embedding gradients flow only through the output layer, so keep its norm at least 1 to stop them vanishing.
        self.output[:] = output / min(np.linalg.norm(output), 1)


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 12_000,
    epochs: int = 3,
    learning_rate: float = 0.5,
    seed: int = 0,
    min_steps: int = 2000,
) -> SubwordModel:
    """Train a binary classifier using only the full text of labelled documents.

    Args:
        docs: the documents. Null text is treated as empty, and long texts are not truncated. If an id has several
            texts, the lexicographically smallest is used.
        labels: ``doc_id`` and ``label``. Null ids, labels other than 0 and 1, and ids with conflicting labels are
            ignored; duplicate rows count once. With no training examples, the model scores every text 0.5.
        max_documents: the maximum size of the training sample, which is selected by a seeded hash of the id.
        epochs: the number of training epochs. The per-shard models are averaged after each one.
        learning_rate: the initial learning rate, which decays linearly to zero.
        seed: the seed for sampling, model initialization and example order. Results are independent of partitioning.
        min_steps: the minimum number of gradient steps per shard and epoch. Smaller shards get multiple passes.
    """
    sample = materialize(
        labels.where(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min("label").cast("int").alias("label"),
            F.max("label").alias("other_label"),
        )
        .where("label = other_label")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id")
        .limit(max_documents)
    )
    n_shards = math.ceil(sample.count() / SHARD_DOCUMENTS)
    model = SubwordModel.untrained(seed)
    if not n_shards:
        return model

    texts = (
        select_key_and_bytes(docs)
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text"))
    )
    examples = materialize(texts.toDF("doc_id", "label", "text"))
    shards = examples.withColumn(
        "shard", F.pmod(F.hash("doc_id"), F.lit(n_shards))
    ).repartitionById(n_shards, "shard")
    lr_schedule = np.linspace(learning_rate, 0, epochs + 1)
    for epoch in range(epochs):
        model = _train_averaged_epoch(
            model,
            shards,
            (lr_schedule[epoch], lr_schedule[epoch + 1]),
            seed + epoch,
            min_steps,
        )
    return model


def _train_averaged_epoch(
    model: SubwordModel,
    shards: DataFrame,
    lr_range: tuple[float, float],
    seed: int,
    min_steps: int,
) -> SubwordModel:
    broadcast_params = shards.sparkSession.sparkContext.broadcast(model.parameters)

    def train_shard(shard: pa.Table) -> pa.Table:
        local_model = SubwordModel(broadcast_params.value.copy())
        _run_sgd(local_model, shard.sort_by("doc_id"), lr_range, seed, min_steps)
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "parameters": [local_model.parameters.tobytes()],
            }
        )

    models = (
        shards.groupBy("shard")
        .applyInArrow(train_shard, "shard int, parameters binary")
        .toArrow()
        .sort_by("shard")
    )
    broadcast_params.unpersist()
    param_sum = sum(
        np.frombuffer(parameters.as_buffer(), np.float32)
        for parameters in models["parameters"]
    )
    return SubwordModel(param_sum / models.num_rows)


def _run_sgd(
    model: SubwordModel,
    shard: pa.Table,
    lr_range: tuple[float, float],
    seed: int,
    min_steps: int,
) -> None:
    """Run one SGD pass over the shard in random order, repeating as needed to reach ``min_steps``."""
    features = [_bag_of_features(text) for text in decode_texts(shard["text"])]
    labels = shard["label"].to_pylist()
    rng = np.random.default_rng(seed)
    n_steps = max(len(features), min_steps)
    order = np.concatenate(
        [rng.permutation(len(features)) for _ in range(0, n_steps, len(features))]
    )[:n_steps]
    for example_idx, lr in zip(
        order, np.linspace(*lr_range, len(order), endpoint=False).tolist()
    ):
        model.learn(*features[example_idx], labels[example_idx], lr)


def score_quality(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Return each row's key and ``score``, the probability of label 1 given its full text. Requires no shuffle.

    Null text is scored as empty, and long texts are processed in chunks without losing features. Identical texts,
    including duplicate rows, get identical scores. Empty input produces an empty result.
    """
    # The output layer is linear, so it can be applied to the embeddings before they are averaged.
    logits = docs.sparkSession.sparkContext.broadcast(
        model.output @ model.vectors.T + model.bias[:, None]
    )

    def score_text(text: str) -> float:
        logit_sum, n_features = np.zeros(N_CLASSES), 0
        for buckets in _feature_buckets(text):
            logit_sum += logits.value.take(buckets, axis=1).sum(axis=1)
            n_features += len(buckets)
        return _softmax(logit_sum / n_features)[1]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield replace_text(
                batch,
                score=pa.array(
                    map(score_text, decode_texts(batch["text"])), pa.float64()
                ),
            )

    return select_key_and_bytes(docs).mapInArrow(
        score_batches, f"{KEY_SCHEMA}, score double"
    )


def _feature_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of a text's features in chunks. Case and punctuation are kept as quality signals."""
    prev_hash = np.zeros(0, np.uint32)
    for block in word_blocks(text.encode()):
        word_hashes = np.concatenate(
            [prev_hash, np.fromiter(map(zlib.crc32, block), np.uint32)]
        )
        # Hash each bigram as the difference of its word hashes, so all repeated-word bigrams share one feature.
        yield np.concatenate(
            [word_hashes[len(prev_hash) :], word_hashes[1:] - word_hashes[:-1]]
        ) * HASH_MULTIPLIER >> (32 - BUCKET_BITS)
        prev_hash = word_hashes[-1:]
    for hashes in ngram_hashes(code_points(text), CHARACTER_ORDERS):
        yield hashes >> (32 - BUCKET_BITS)


def _bag_of_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct feature buckets and their relative frequencies."""
    counts = np.zeros(1 << BUCKET_BITS, np.uint32)
    for buckets in _feature_buckets(text):
        np.add.at(counts, buckets, np.uint32(1))
    buckets = np.flatnonzero(counts > 0)
    return buckets.astype(np.int32), (counts[buckets] / counts[buckets].sum()).astype(
        np.float32
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max())
    return weights / weights.sum()
