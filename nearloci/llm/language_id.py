"""Language identification by Bayesian fusion of a document's text, declared language and host.

    P(language | evidence)  ~  P(text | language) * P(declared | language) * P(language | host)

The first factor is a character n-gram model. The last uses hierarchical smoothing: a host is smoothed towards its
domain, the domain towards its top-level domain (TLD), and the TLD towards the corpus and its country's language.
Each level aggregates the level below with one vote per member, so a very large host can't dominate the others.
The model also includes an *undetermined* language with a uniform n-gram distribution.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nearloci.llm.documents import (
    KEY,
    with_columns_once,
    decode_texts,
    select_key_and_bytes,
    bind_once,
    replace_text,
    unused_column_name,
    slice_text_batches,
    join_document_results,
)
from nearloci.llm.ngrams import code_points, ngram_hashes
from nearloci.llm.web import extract_registered_domain, primary_language, extract_tld
from nearloci.workspace import materialize

UNDETERMINED = "und"
BUCKET_BITS = 16
ORDERS = (2, 4)
# Number of languages whose counts a task keeps in memory, at 512 KB each. More languages require more passes.
LANGUAGES_AT_ONCE = 64
# Fraction of any text that may be out-of-language content, such as names, quotations or code.
FOREIGN_FRACTION = 0.02
# Weight given to the country's language in a country-code TLD's prior, before any page is observed.
COUNTRY_PRIOR_WEIGHT = 0.7

# TLDs of countries with one main language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de", "li"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe", "uy", "ve"),
    "fr": ("fr", "mc"),
    "it": ("it", "sm"),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}


@dataclass(frozen=True)
class TextModel:
    """An n-gram model: sorted ``languages`` (undetermined last) and materialized counts (``language``, ``bucket``, ``n``)."""

    languages: tuple[str, ...]
    counts: DataFrame

    def shards(self) -> Iterator[tuple[list[str], np.ndarray]]:
        """Yield the languages in bounded-size shards, each with a count matrix of one row per language."""
        for start in range(0, len(self.languages), LANGUAGES_AT_ONCE):
            shard_languages = list(self.languages[start : start + LANGUAGES_AT_ONCE])
            row_index = F.array_position(F.lit(shard_languages), F.col("language")) - 1
            cells = (
                self.counts.where(F.col("language").isin(shard_languages))
                .select(row_index.alias("row"), "bucket", "n")
                .toArrow()
            )
            counts = np.zeros((len(shard_languages), 1 << BUCKET_BITS), np.float32)
            counts[cells["row"].to_numpy(), cells["bucket"].to_numpy()] = cells[
                "n"
            ].to_numpy()
            yield shard_languages, counts


def train_text_model(docs: DataFrame, label: str = "lang") -> TextModel:
    """Count the n-grams in the full text of every row with a language tag in the ``label`` column.

    The model covers every language in that column, or none if no row is tagged. Duplicate rows are each counted.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush_counts(language: str) -> pa.RecordBatch:
            buckets = np.flatnonzero(counts := count_cache.pop(language))
            return pa.record_batch(
                [pa.repeat(language, len(buckets)), buckets, counts[buckets]],
                column_names,
            )

        # Flush the least recently used language when the cache exceeds its capacity.
        count_cache = {}
        column_names = ["language", "bucket", "n"]
        for chunk in slice_text_batches(batches):
            for text, language in zip(
                decode_texts(chunk["text"]), chunk["language"].to_pylist()
            ):
                count_cache[language] = (
                    count_cache.pop(language)
                    if language in count_cache
                    else np.zeros(1 << BUCKET_BITS, np.int64)
                )
                for buckets in _ngram_buckets(text):
                    np.add.at(count_cache[language], buckets, 1)
                if len(count_cache) > LANGUAGES_AT_ONCE:
                    yield flush_counts(next(iter(count_cache)))
        yield from map(flush_counts, list(count_cache))

    labelled = select_key_and_bytes(
        docs, primary_language(F.col(label)).alias("language")
    ).where("language IS NOT NULL")
    partial_counts = labelled.select("text", "language").mapInArrow(
        count_ngrams, "language string, bucket long, n long"
    )
    counts = materialize(
        partial_counts.groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    )
    languages = sorted(
        language for (language,) in counts.select("language").distinct().collect()
    )
    return TextModel((*languages, UNDETERMINED), counts)


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    declared: Column | None = None,
    host: Column | None = None,
    wanted: Collection[str] | None = None,
    min_confidence: float = 0.65,
    declared_reliability: float = 0.9,
    parent_votes: float = 4.0,
    carry: Sequence[str] = (),
    trained_as: Column | None = None,
) -> DataFrame:
    """Predict the most likely language of each row from its full text and metadata.

    Args:
        docs: the documents. Texts are scanned in full, once per ``LANGUAGES_AT_ONCE`` languages, and never shuffled.
        model: see :func:`train_text_model`.
        declared: the row's declared language tag. Null provides no evidence, and a language missing from the model
            counts as evidence for the undetermined language.
        host: the row's host name or another source identifier. Rows without one are grouped as a single host.
            A row's own vote is excluded from its host's prior; all other rows count, including duplicates.
        wanted: the languages to accept; defaults to all languages in the model.
        min_confidence: the minimum posterior probability to accept.
        declared_reliability: the probability that a declared language is correct.
        parent_votes: the smoothing weight of the parent level in each prior, in votes.
        carry: columns of ``docs`` to pass through to the result.
        trained_as: the row's training label, if it was in the training data. The row's own n-grams are subtracted
            from that language's counts to prevent label leakage.

    Returns:
        One row per input row: the key, ``language`` (ties are broken alphabetically), its ``confidence`` and
        ``prior``, ``text_language`` (predicted from the text alone), and ``kept``. Texts that are null or contain no
        letters have a null ``text_language``. Those rows and rows with an undetermined language are never kept.
        Empty input produces an empty result.
    """
    languages = model.languages
    null_string = F.lit(None).cast("string")
    declared, host, trained_as = (
        null_string if column is None else column
        for column in (declared, host, trained_as)
    )
    tags = primary_language(declared).alias("declared"), primary_language(
        trained_as
    ).alias("trained_as")
    passthrough_cols = (F.col(name).alias(f"carried_{name}") for name in carry)
    evidence = _compute_text_likelihoods(
        select_key_and_bytes(docs, *tags, host.alias("name"), *passthrough_cols), model
    )

    levels = [
        (
            "host",
            F.struct(
                extract_tld(F.col("name")).alias("suffix"),
                extract_registered_domain(F.col("name")).alias("domain"),
                "name",
            ),
        ),
        ("domain", F.struct("host.suffix", "host.domain")),
        ("suffix", F.struct("domain.suffix")),
    ]
    with_votes = with_columns_once(
        evidence,
        vote=F.transform(
            "likelihoods", lambda likelihood: likelihood * F.signum("n_ngrams")
        ),
    )
    scored = _with_priors(with_votes, levels, languages, parent_votes)

    language_array = F.lit(list(languages))
    declared_language = F.col("declared")
    declared_language = F.when(
        declared_language.isin(*languages), declared_language
    ).when(declared_language.isNotNull(), UNDETERMINED)
    odds = (
        declared_reliability / (1 - declared_reliability) * max(len(languages) - 1, 1)
    )
    joint = F.transform(
        language_array,
        lambda name, i: F.col("likelihoods")[i]
        * F.col("priors")[i]
        * F.when(name == declared_language, odds).otherwise(1),
    )
    scored = with_columns_once(
        with_columns_once(scored, posteriors=_normalize_weights(joint)),
        best=_argmax(F.col("posteriors")),
    )

    language = language_array[F.col("best")]
    confidence = F.col("posteriors")[F.col("best")]
    is_allowed = language.isin(
        [name for name in languages[:-1] if wanted is None or name in wanted]
    )
    return scored.select(
        *KEY,
        *(F.col(f"carried_{name}").alias(name) for name in carry),
        language.alias("language"),
        confidence.alias("confidence"),
        F.col("priors")[F.col("best")].alias("prior"),
        F.when(
            F.col("n_ngrams") > 0, language_array[_argmax(F.col("likelihoods"))]
        ).alias("text_language"),
        ((F.col("n_ngrams") > 0) & is_allowed & (confidence >= min_confidence)).alias(
            "kept"
        ),
    )


def apply_language_labels(
    docs: DataFrame, predictions: DataFrame, label: str = "lang"
) -> DataFrame:
    """Filter ``docs`` to the kept rows and write the predicted language to the ``label`` column.

    ``predictions`` must include that column. A tag that already matches the prediction keeps its original spelling.
    Duplicate rows are kept or dropped together. Texts are shuffled only if there are too many changes to broadcast.
    """
    is_changed = ~F.col("kept") | ~primary_language(F.col(label)).eqNullSafe(
        F.col("language")
    )
    aggregates = F.expr("min(kept) AS kept"), F.expr(
        "max(struct(confidence, language)).language AS language"
    )
    changes = materialize(predictions.where(is_changed).groupBy(*KEY).agg(*aggregates))
    keep_col = unused_column_name(docs, "stays")

    def derive_columns(change: Column) -> dict[str, Column]:
        return {
            label: F.coalesce(change["language"], F.col(label)),
            keep_col: F.coalesce(change["kept"], F.lit(True)),
        }

    return (
        join_document_results(docs, changes, derive_columns, is_narrow=True)
        .where(F.col(keep_col))
        .drop(keep_col)
    )


def _ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Return a text's n-gram hash buckets after lower-casing it and collapsing each run of non-letters to a space."""

    def normalize_code_points() -> Iterator[np.ndarray]:
        prev_is_letter = True
        for codes in code_points(text.lower()):
            is_letter = np.strings.isalpha(codes.view("U1"))
            yield np.where(is_letter, codes, ord(" "))[
                is_letter | np.append(prev_is_letter, is_letter[:-1])
            ]
            prev_is_letter = is_letter[-1]

    return (
        hashes >> (32 - BUCKET_BITS)
        for hashes in ngram_hashes(normalize_code_points(), ORDERS)
    )


def _log_ratios(
    counts: np.ndarray, n_total: np.ndarray, n_distinct: np.ndarray
) -> np.ndarray:
    """Compute each bucket's log-likelihood ratio against a uniform distribution, given the language's totals.

    Uses Witten-Bell smoothing: the higher a language's fraction of distinct n-grams, the larger the uniform weight.
    """
    uniform_weight = np.maximum(
        (n_distinct + 1) / (n_total + n_distinct + 1), FOREIGN_FRACTION
    )
    scale = (1 - uniform_weight) / np.maximum(n_total, 1) * (1 << BUCKET_BITS)
    return np.log(np.float32(uniform_weight) + np.float32(scale) * counts)


def _compute_text_likelihoods(texts: DataFrame, model: TextModel) -> DataFrame:
    """Replace the text with ``n_ngrams`` and its per-language ``likelihoods``, normalized to sum to 1."""
    join_key = F.struct(*KEY, "trained_as").alias("key")
    evidence = None
    for shard in model.shards():
        scored = _score_texts(texts, *shard).select("*", join_key)
        if evidence is not None:
            shard_scores = scored.selectExpr("key", "totals AS more").dropDuplicates(
                ["key"]
            )
            joined = evidence.join(shard_scores, "key").withColumn(
                "totals", F.concat("totals", "more")
            )
            scored = materialize(joined.drop("more"))
        evidence = scored
    # Divide by sum(ORDERS) because overlapping n-grams count each letter that many times.
    weights = bind_once(
        F.array_max("totals"),
        lambda max_score: F.transform(
            "totals", lambda x: F.exp((x - max_score) / sum(ORDERS))
        ),
    )
    return with_columns_once(evidence, likelihoods=_normalize_weights(weights)).drop(
        "key", "totals"
    )


def _score_texts(
    texts: DataFrame, languages: list[str], counts: np.ndarray
) -> DataFrame:
    """Return a materialized table with each text's ``n_ngrams`` and per-language log-ratio sums (``totals``)."""
    n_total = counts.sum(axis=1, dtype=np.float64)
    n_distinct = np.count_nonzero(counts, axis=1)
    model_broadcast = texts.sparkSession.sparkContext.broadcast(
        (counts, _log_ratios(counts, n_total[:, None], n_distinct[:, None]))
    )
    language_to_index = {language: index for index, language in enumerate(languages)}

    def score_text(
        text: str, label_index: int | None, count_buffer: np.ndarray
    ) -> tuple[int, np.ndarray]:
        (counts, log_ratios), totals, n_ngrams, distinct_buckets = (
            model_broadcast.value,
            np.zeros(len(languages)),
            0,
            [],
        )
        for buckets in _ngram_buckets(text):
            buckets, frequencies = np.unique(buckets, return_counts=True)
            totals += (log_ratios.take(buckets, axis=1) * frequencies).sum(axis=1)
            n_ngrams += int(frequencies.sum())
            distinct_buckets.append(buckets[count_buffer[buckets] == 0])
            count_buffer[buckets] += frequencies
        buckets = np.concatenate(distinct_buckets)
        frequencies, count_buffer[buckets] = count_buffer[buckets], 0
        if label_index is not None:
            remaining_counts = (
                counts[label_index, buckets] - frequencies.astype(np.float32)
            ).clip(min=0)
            leave_one_out_ratios = _log_ratios(
                remaining_counts,
                max(n_total[label_index] - n_ngrams, 0),
                n_distinct[label_index] - np.count_nonzero(remaining_counts == 0),
            )
            totals[label_index] = (leave_one_out_ratios * frequencies).sum()
        return n_ngrams, totals

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_buffer = np.zeros(1 << BUCKET_BITS, np.int64)
        for chunk in slice_text_batches(batches):
            rows = zip(
                decode_texts(chunk["text"]),
                map(language_to_index.get, chunk["trained_as"].to_pylist()),
            )
            n_ngrams, totals = zip(*(score_text(*row, count_buffer) for row in rows))
            yield replace_text(
                chunk, n_ngrams=pa.array(n_ngrams), totals=pa.array(totals)
            )

    score_schema = StructType.fromDDL("n_ngrams long, totals array<double>")
    scored = materialize(
        texts.mapInArrow(
            score_batches, StructType([*texts.drop("text").schema, *score_schema])
        )
    )
    model_broadcast.unpersist()
    return scored


def _with_priors(
    members: DataFrame,
    levels: list[tuple[str, Column]],
    languages: Sequence[str],
    parent_votes: float,
) -> DataFrame:
    """Add ``priors`` to rows with a ``vote``: their group's leave-one-out votes, smoothed by the group's priors."""
    vote_totals = F.expr(
        f"array({', '.join(f'sum(vote[{i}])' for i in range(len(languages)))}) AS votes"
    )
    if not levels:
        return members.withColumn(
            "priors",
            _suffix_priors(members.agg(vote_totals).first()["votes"], languages),
        )

    (level, group_key), *parent_levels = levels
    members = members.withColumn(level, group_key)
    groups = with_columns_once(
        materialize(members.groupBy(level).agg(vote_totals)),
        vote=_normalize_weights(F.col("votes")),
    )
    groups = _with_priors(groups, parent_levels, languages, parent_votes)
    joined = members.join(
        groups.select(level, F.struct("votes", "priors").alias("group")), level
    )
    other_votes = F.zip_with(
        "group.votes",
        "vote",
        lambda total, own_vote: F.greatest(total - own_vote, F.lit(0.0)),
    )
    smoothed = F.zip_with(
        other_votes, "group.priors", lambda votes, prior: votes + parent_votes * prior
    )
    return joined.withColumn("priors", _normalize_weights(smoothed)).drop("group")


def _suffix_priors(votes: Sequence[float | None], languages: Sequence[str]) -> Column:
    """Compute the root priors: add-one smoothed votes of all TLDs, weighted towards a country TLD's language."""
    weights = [(count or 0) + 1 for count in votes]
    global_priors = [weight / math.fsum(weights) for weight in weights]
    priors = F.lit(global_priors)
    for language in sorted(COUNTRY_SUFFIXES.keys() & set(languages)):
        country_priors = [
            (1 - COUNTRY_PRIOR_WEIGHT) * p + COUNTRY_PRIOR_WEIGHT * (name == language)
            for name, p in zip(languages, global_priors)
        ]
        priors = F.when(
            F.col("suffix.suffix").isin(*COUNTRY_SUFFIXES[language]),
            F.lit(country_priors),
        ).otherwise(priors)
    return priors


def _normalize_weights(weights: Column) -> Column:
    """Normalize weights to sum to 1. An all-zero array is returned unchanged."""

    def normalize(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return bind_once(
            total,
            lambda total: F.transform(
                values, lambda value: F.zeroifnull(F.try_divide(value, total))
            ),
        )

    return bind_once(weights, normalize)


def _argmax(values: Column) -> Column:
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")
