"""Sample documents that resemble a target dataset, using importance resampling on hashed word n-grams.

The corpus and the target are each modelled as a bag of hashed n-grams. A document's weight is the mean log-likelihood
ratio of the two models over its n-grams. Adding Gumbel noise and taking the top k gives a sample without replacement
(Xie et al., "Data selection for language models via importance resampling", 2023). Weights are fixed-point integers in
thousandths of a nat, so results do not depend on summation order.

Texts are never decoded. One table lookup per byte lowercases them and replaces separators with spaces. The checksum of
each n-gram seeds that of the (n+1)-gram, so n-grams are never built as strings.
"""

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import repeat
from operator import mod
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearloci.llm.documents import (
    KEY,
    KEY_SCHEMA,
    arrow_schema,
    join_key,
    key_columns,
    select_key_and_bytes,
    replace_text,
    seeded_digest,
    unused_column_name,
    slice_text_batches,
    text_or_empty,
    word_blocks,
)
from nearloci.operators.ordered import add_row_numbers, sort_with_salt
from nearloci.session import run_concurrently
from nearloci.workspace import materialize

# Capped because all bucket counts are collected to the driver and their log ratios are broadcast.
MAX_BUCKETS = 1 << 22
UNITS_PER_NAT = 1000

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_COUNTS_SCHEMA = "bucket int, n long"


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps each n-gram of 1 to ``max_words`` words to its CRC-32 modulo ``n_buckets``.

    A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
    """

    max_words: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"Features need at least one word, and 1 to {MAX_BUCKETS} buckets."
            )

    def buckets(self, text: bytes) -> Iterator[tuple[int, list[int]]]:
        """Yield ``(n, buckets)`` pairs covering all n-grams of a text, in lists of bounded size."""
        carryover = []
        for block in word_blocks(text.translate(_NORMALIZATION_TABLE)):
            words = carryover + block
            checksums = list(map(crc32, words))
            for n in range(1, self.max_words + 1):
                if n > 1:
                    checksums = list(
                        map(crc32, words[n - 1 :], map(crc32, repeat(b" "), checksums))
                    )
                n_emitted = max(len(carryover) - n + 1, 0)
                yield n, list(map(mod, checksums[n_emitted:], repeat(self.n_buckets)))
            carryover = words[max(len(words) - self.max_words + 1, 0) :]

    def count(self, texts: DataFrame) -> Counter:
        """Count the n-grams of the ``text`` column by bucket. Each task emits one partial count per bucket."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = Counter()
            for batch in slice_text_batches(batches):
                for text in batch["text"].to_pylist():
                    for _, buckets in self.buckets(text):
                        counts.update(buckets)
            yield pa.record_batch([list(counts), list(counts.values())], schema)

        schema = arrow_schema(_COUNTS_SCHEMA)
        partial_counts = texts.select(
            text_or_empty().cast("binary").alias("text")
        ).mapInArrow(count_partition, _COUNTS_SCHEMA)
        totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        return Counter(dict(zip(totals["bucket"].to_pylist(), totals["n"].to_pylist())))


@dataclass(frozen=True)
class ImportanceModel:
    """A feature hasher (``features``) and the target-to-corpus log-likelihood ratio of each bucket (``gains``)."""

    features: HashedNgrams
    gains: list[int]


def fit_importance(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> ImportanceModel:
    """Fit per-bucket log-likelihood ratios on all texts of ``docs`` and ``target``, with add-one smoothing.

    Null and empty texts have no features, very long texts are not truncated, and duplicate rows count each time. Input
    without features, such as an empty DataFrame, gives a uniform distribution. Only the ``text`` column is read.
    """
    corpus_counts, target_counts = run_concurrently(
        docs.sparkSession, lambda: features.count(docs), lambda: features.count(target)
    )
    corpus_total, target_total = (
        float(counts.total() + features.n_buckets)
        for counts in (corpus_counts, target_counts)
    )
    ratios = (
        (target_counts[bucket] + 1)
        * corpus_total
        / ((corpus_counts[bucket] + 1) * target_total)
        for bucket in range(features.n_buckets)
    )
    return ImportanceModel(
        features, [math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios]
    )


def importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Return the key, ``n_words``, ``n_features`` and ``weight`` (mean log ratio, rounded down) of every row.

    Null texts and texts without words have weight 0. Very long texts are processed in full, in blocks. Duplicate rows
    are kept, other columns are ignored, and empty input produces no rows.
    """
    features = model.features
    broadcast_gains = docs.sparkSession.sparkContext.broadcast(model.gains)

    def score_text(text: bytes) -> tuple[int, int, int]:
        ngram_counts, log_ratio_sum = Counter(), 0
        for n, buckets in features.buckets(text):
            ngram_counts[n] += len(buckets)
            log_ratio_sum += sum(map(broadcast_gains.value.__getitem__, buckets))
        return (
            ngram_counts[1],
            ngram_counts.total(),
            log_ratio_sum // max(ngram_counts.total(), 1),
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            n_words, n_features, weights = map(
                pa.array, zip(*map(score_text, batch["text"].to_pylist()))
            )
            yield replace_text(
                batch, n_words=n_words, n_features=n_features, weight=weights
            )

    return select_key_and_bytes(docs).mapInArrow(
        score_partition, f"{KEY_SCHEMA}, n_words long, n_features long, weight long"
    )


def gumbel_noise(seed: int) -> Column:
    """Return standard Gumbel noise in the same units as the weights, deterministic for a given seed and ``doc_id``."""
    uniform = (
        F.conv(F.substring(seeded_digest(seed, "doc_id"), 1, 8), 16, 10).cast("double")
        + 0.5
    ) / 2.0**32
    return F.floor(-UNITS_PER_NAT * F.log(-F.log(uniform)))


def draw(
    weights: DataFrame, fraction: Fraction, seed: int = 0, min_words: int = 20
) -> DataFrame:
    """Add a Gumbel-perturbed ``score`` to the output of :func:`importance_weights`, and a ``rank`` for sampled rows.

    Samples the top-scoring ``fraction`` (rounded down) of the rows with at least ``min_words`` words. Ranks start at 1
    and are null for unsampled rows. Ties are broken by ascending id, nulls last, and duplicate rows get consecutive
    ranks. Ranking uses a distributed sort of the narrow rows, so each task ranks only its own partition.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("The share must lie between 0 and 1.")
    scored = materialize(
        weights.withColumn("score", F.col("weight") + gumbel_noise(seed))
    )
    is_eligible = F.col("n_words") >= min_words
    eligible = scored.where(is_eligible)
    sample_size = math.floor(fraction * eligible.count())
    ranked = add_row_numbers(
        sort_with_salt(
            eligible, [F.desc("score"), F.asc_nulls_last("doc_id"), "text_hash"]
        ),
        "rank",
    )
    with_sample_rank = ranked.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )
    return with_sample_rank.unionByName(
        scored.where(~is_eligible), allowMissingColumns=True
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    fraction: Fraction,
    seed: int = 0,
    min_words: int = 20,
    features: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Sample rows of ``docs`` that resemble ``target`` using :func:`draw`, keeping all columns and adding ``rank``.

    An existing ``rank`` column is overwritten. A duplicate row is returned as many times as it was sampled. Null or
    empty texts are eligible only if ``min_words`` is 0. Very long texts are not truncated, and empty input produces
    no rows.
    """
    ranked = draw(
        importance_weights(docs, fit_importance(docs, target, features)),
        fraction,
        seed,
        min_words,
    )
    key_col = unused_column_name(docs, "key")
    rank_col = unused_column_name(docs, "rank")
    sampled = ranked.where("rank IS NOT NULL").select(
        F.struct(*KEY).alias(key_col), F.col("rank").alias(rank_col)
    )
    keyed_docs = docs.withColumn(
        key_col, join_key(key_columns(), KEY_SCHEMA)
    ).dropDuplicates([key_col])
    return (
        keyed_docs.join(sampled, key_col)
        .withColumn("rank", F.col(rank_col))
        .drop(key_col, rank_col)
    )
