"""Quality rules that compare a document's distributions with those of its language, in pure Spark SQL.

Prose in a given language has a stable distribution of character classes and common words. Keyword lists, all-caps
text and symbol noise are outliers by Jensen-Shannon distance. Reference distributions are fitted on the corpus itself.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearloci.llm.documents import (
    KEY,
    WORD_PATTERN,
    with_columns_once,
    key_columns,
    bind_once,
    text_or_empty,
    split_words,
)
from nearloci.llm.web import primary_language
from nearloci.workspace import materialize

# Lowercase or caseless letters, uppercase letters, sentence punctuation, digits and markup symbols. Two implicit
# classes, "other" and whitespace, bring the total to seven.
CHARACTER_CLASSES = (
    r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}",
    r"\p{Lu}\p{Lt}",
    r""".,;:?'"()\-""",
    r"\p{N}",
    r"#*$%\&|<>",
)
SYMBOL_CLASS = 4

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
UNTAGGED = ""
START_BITS = 32

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]

# Rounding bounds the median's memory usage, and decimals make the mean independent of row order.
_MEDIAN_EXPR = "median(rint(share * 2000)) / 2000"
_MEAN_EXPR = "double(avg(CAST(share AS decimal(20, 9))))"


@dataclass(frozen=True)
class DivergenceRules:
    """Distance thresholds and settings for fitting the reference distributions.

    Attributes:
        max_char_distance: the character-class distance threshold for a long text, from 0 to 1.
        max_word_distance: the equivalent threshold for common words.
        min_chars: shorter texts skip the character distance check.
        min_words: shorter texts skip the word distance check.
        common_words: the number of words per language that get their own bin; all others share one.
        min_reference_documents: a language with fewer valid documents has no reference.
        max_word_letters: longer words never get their own bin, regardless of frequency.
    """

    max_char_distance: float = 0.18
    max_word_distance: float = 0.25
    min_chars: int = 200
    min_words: int = 80
    common_words: int = 16
    min_reference_documents: int = 5
    max_word_letters: int = 24


@dataclass(frozen=True)
class LanguageReference:
    """A language's distributions over character classes and over its common ``words`` plus a final "other" bin."""

    language: str
    words: Sequence[str]
    char_shares: Sequence[float] = ()
    word_shares: Sequence[float] = ()


def apply_quality_rules(
    docs: DataFrame, language: str = "lang", rules: DivergenceRules = DivergenceRules()
) -> DataFrame:
    """Compute quality metrics and flag the texts that pass the base rules and are close to their language reference.

    A text fails the base rules if it has fewer than 50 words (including null or empty text) or if over half of its
    words are in repeated three-word windows. Distance thresholds are widened for the sampling noise of short texts.
    A text whose language tag is null or has no reference is compared with the nearest reference; if there are no
    references, the distances are null and only the base rules apply. Texts are deduplicated when fitting distributions.

    Every language with enough valid documents gets a reference of 40 values. Ties for the nearest reference are broken
    by name. Long texts are not truncated, duplicate rows are preserved, and empty input gives empty output.

    Returns:
        One row per input row: the key, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines that contain
        a word and duplicate an earlier line), ``n_repeat_words``, ``base_failed``, ``kept``, the ``reference`` used,
        and ``char_distance`` and ``word_distance`` from it, each null if the text is too short to evaluate.
    """
    language_tag = F.coalesce(primary_language(F.col(language)), F.lit(UNTAGGED)).alias(
        "language"
    )
    texts = docs.select(*key_columns(), text_or_empty(), language_tag)
    vocabularies = _common_words(texts, rules)
    metrics = materialize(
        _compute_text_metrics(
            texts, sorted({word for vocab in vocabularies for word in vocab.words})
        )
    )
    metrics = metrics.withColumn(
        "base_failed",
        F.expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        ),
    )
    # Outliers would skew the means, so filter documents against median-based references first.
    median_refs = _fit_references(
        metrics.where("NOT base_failed"), vocabularies, _MEDIAN_EXPR, rules
    )
    references = _fit_references(
        _evaluate_rules(metrics, median_refs, rules).where("kept"),
        vocabularies,
        _MEAN_EXPR,
        rules,
    )
    return _evaluate_rules(metrics, references, rules).select(
        *KEY,
        *BASE_COLUMNS,
        "kept",
        "nearest.reference",
        "nearest.char_distance",
        "nearest.word_distance",
    )


def jensen_shannon(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance between two probability arrays: 0 if equal, 1 if disjoint."""

    def half_kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q)) / 2).otherwise(0)

    divergence = _total(
        F.zip_with(left, right, lambda p, q: half_kl_term(p, q) + half_kl_term(q, p))
    )
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _common_words(texts: DataFrame, rules: DivergenceRules) -> list[LanguageReference]:
    """Return the top alphabetic words by document frequency for each language with enough documents.

    Untagged rows are treated as a language only if no other language qualifies.
    """
    doc_counts = texts.where(F.col("language") != UNTAGGED).groupBy("language").count()
    languages = [
        language
        for language, _ in doc_counts.where(
            F.col("count") >= rules.min_reference_documents
        ).collect()
    ]
    top_words = (
        texts.where(F.col("language").isin(languages or [UNTAGGED]))
        .select(
            "language",
            F.explode(F.array_distinct(split_words(F.col("text")))).alias("word"),
        )
        .where(
            F.col("word").rlike(
                rf"\A[a-z\p{{L}}\p{{M}}]{{1,{rules.max_word_letters}}}+\z"
            )
        )
        .groupBy("language", "word")
        .count()
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("language").orderBy(F.desc("count"), "word")
            ),
        )
        .where(F.col("rank") <= rules.common_words)
        .groupBy("language")
        .agg(F.sort_array(F.collect_list("word")))
    )
    return [LanguageReference(*row) for row in sorted(top_words.collect())]


def _compute_text_metrics(texts: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Compute the base counts, ``char_counts`` by class, and a ``word_counts`` map of the vocabulary words."""
    df = with_columns_once(texts, words=split_words(F.col("text")))
    df = with_columns_once(
        df,
        chars=F.array_join("words", ""),
        lines=F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        common=F.sort_array(F.filter("words", lambda word: word.isin(vocabulary))),
        windows=_hash_word_windows(F.col("words")),
    )
    # Sort in a separate projection, without lambdas, so the sort uses codegen and operates on primitives.
    df = df.withColumn("windows", F.sort_array("windows"))
    return with_columns_once(
        df, char_counts=_class_counts(F.col("chars"), CHARACTER_CLASSES)
    ).select(
        *KEY,
        "language",
        F.size("words").cast("long").alias("n_words"),
        _total(F.col("char_counts")).cast("long").alias("word_chars"),
        F.col("char_counts")[SYMBOL_CLASS].cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        _count_repeated_words(F.col("words"), F.col("windows"))
        .cast("long")
        .alias("n_repeat_words"),
        F.array_append(
            "char_counts", F.octet_length("text") - F.octet_length("chars")
        ).alias("char_counts"),
        _value_counts(F.col("common")).alias("word_counts"),
    )


def _class_counts(chars: Column, classes: Sequence[str]) -> Column:
    """Count characters by their first matching class, followed by the count of unmatched characters."""
    if not classes:
        return F.array(F.length(chars))
    return bind_once(
        F.regexp_replace(chars, f"[{classes[0]}]+", ""),
        lambda rest: F.concat(
            F.array(F.length(chars) - F.length(rest)), _class_counts(rest, classes[1:])
        ),
    )


def _hash_word_windows(words: Column) -> Column:
    """Encode each three-word window as a long: a hash in the high 32 bits and the start offset in the low 32."""
    return F.transform(
        F.slice(words, 3, F.size(words)),
        lambda last, i: F.shiftleft(
            F.xxhash64(F.concat(words[i], words[i + 1], last)), START_BITS
        ).bitwiseOR(i),
    )


def _count_repeated_words(words: Column, windows: Column) -> Column:
    """Count the words covered by repeated windows, given the sorted output of :func:`_hash_word_windows`.

    Hashes are only a prefilter. The few windows that share a hash are verified by comparing their words.
    """

    def index_if_hash_match(window: Column, i: Column) -> Column:
        return F.when(
            F.shiftright(window.bitwiseXOR(F.get(windows, i + 1)), START_BITS) == 0, i
        ).otherwise(-1)

    def decode_window(window: Column) -> Column:
        start = window.bitwiseAND((1 << START_BITS) - 1).cast("int")
        return F.struct(
            F.array_join(F.slice(words, start + 1, 3), " ").alias("text"),
            start.alias("start"),
        )

    def get_candidates(indices: Column) -> Column:
        pair_sides = (
            F.transform(indices, lambda i: windows[i + offset]) for offset in (0, 1)
        )
        return F.sort_array(F.transform(F.array_union(*pair_sides), decode_window))

    def find_duplicate_starts(candidates: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["text"].isin(
                F.get(candidates, i - 1)["text"], F.get(candidates, i + 1)["text"]
            )

        return F.sort_array(F.filter(candidates, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return _total(
            F.transform(
                starts, lambda start, i: F.least(F.lit(3), start - F.get(starts, i - 1))
            )
        )

    match_indices = F.array_remove(F.transform(windows, index_if_hash_match), -1)
    return bind_once(
        bind_once(bind_once(match_indices, get_candidates), find_duplicate_starts),
        count_covered_words,
    )


def _value_counts(sorted_values: Column) -> Column:
    """Map each value in a sorted array to its number of occurrences."""

    def get_run_lengths(ends: Column) -> Column:
        return F.transform(
            ends, lambda end, i: end - F.coalesce(F.get(ends, i - 1), F.lit(0))
        )

    ends = F.transform(
        sorted_values,
        lambda value, i: F.when(~value.eqNullSafe(F.get(sorted_values, i + 1)), i + 1),
    )
    return F.map_from_arrays(
        F.array_distinct(sorted_values),
        bind_once(F.array_compact(ends), get_run_lengths),
    )


def _fit_references(
    valid_docs: DataFrame,
    vocabularies: Sequence[LanguageReference],
    agg_expr: str,
    rules: DivergenceRules,
) -> list[LanguageReference]:
    """Fit references by applying ``agg_expr`` to the relative frequencies of distinct texts, per language and bin."""
    n_classes = len(CHARACTER_CLASSES) + 2
    words = F.get(_filter_by_row_language(_table(vocabularies)), 0)["words"]
    shares = F.concat(_normalize_counts(F.col("char_counts")), _word_frequencies(words))
    bin_stats = (
        valid_docs.dropDuplicates(["language", "text_hash"])
        .select("language", F.posexplode(shares).alias("bin", "share"))
        .groupBy("language", "bin")
        .agg(F.expr(agg_expr), F.count("*").alias("n"))
        .where(F.col("n") >= rules.min_reference_documents)
    )
    shares_by_language: dict[str, list[float]] = {}
    for language, _, share, _ in sorted(bin_stats.collect()):
        shares_by_language.setdefault(language, []).append(share)

    def normalize(bins: list[float]) -> list[float]:
        return [share / (math.fsum(bins) or 1) for share in bins]

    return [
        LanguageReference(
            vocab.language,
            vocab.words,
            normalize(bins[:n_classes]),
            normalize(bins[n_classes:]),
        )
        for vocab in vocabularies
        if (bins := shares_by_language.get(vocab.language))
    ]


def _evaluate_rules(
    metrics: DataFrame, references: Sequence[LanguageReference], rules: DivergenceRules
) -> DataFrame:
    """Add ``nearest`` (distances to the row's language reference, or else the nearest one) and the ``kept`` flag."""
    n_chars = _total(F.col("char_counts"))
    n_words = F.col("n_words")

    def normalize_distance(
        distance: Column, threshold: float, shares: Column, n_samples: Column
    ) -> Column:
        """Divide the distance by its threshold, widened by three times the divergence expected from sampling."""
        return distance / F.sqrt(
            threshold**2
            + 3 * F.try_divide(F.size(shares) - 1, 8 * math.log(2) * n_samples)
        )

    def compare_to_reference(reference: Column) -> Column:
        char_dist = jensen_shannon(
            _normalize_counts(F.col("char_counts")), reference["char_shares"]
        )
        word_dist = jensen_shannon(
            _word_frequencies(reference["words"]), reference["word_shares"]
        )
        return bind_once(
            F.array(
                F.when(n_chars >= rules.min_chars, char_dist),
                F.when(n_words >= rules.min_words, word_dist),
            ),
            lambda distances: F.struct(
                F.greatest(
                    normalize_distance(
                        distances[0],
                        rules.max_char_distance,
                        reference["char_shares"],
                        n_chars,
                    ),
                    normalize_distance(
                        distances[1],
                        rules.max_word_distance,
                        reference["word_shares"],
                        n_words,
                    ),
                ).alias("excess"),
                reference["language"].alias("reference"),
                distances[0].alias("char_distance"),
                distances[1].alias("word_distance"),
            ),
        )

    all_refs = _table(references)
    candidates = F.when(
        F.size(_filter_by_row_language(all_refs)) > 0, _filter_by_row_language(all_refs)
    ).otherwise(all_refs)
    scored = with_columns_once(
        metrics, nearest=F.array_min(F.transform(candidates, compare_to_reference))
    )
    return scored.withColumn(
        "kept", F.expr("NOT base_failed AND coalesce(nearest.excess <= 1, true)")
    )


def _table(references: Sequence[LanguageReference]) -> Column:
    """Convert the references to a constant array of structs."""
    fields = "language: string, words: array<string>, char_shares: array<double>, word_shares: array<double>"
    return F.from_json(
        F.lit(json.dumps([asdict(reference) for reference in references])),
        f"array<struct<{fields}>>",
    )


def _filter_by_row_language(references: Column) -> Column:
    return F.filter(
        references, lambda reference: reference["language"] == F.col("language")
    )


def _word_frequencies(words: Column) -> Column:
    counts = F.transform(
        words,
        lambda word: F.coalesce(F.col("word_counts")[word].cast("double"), F.lit(0.0)),
    )
    return bind_once(
        counts,
        lambda counts: _normalize_counts(
            F.array_append(counts, F.col("n_words") - _total(counts))
        ),
    )


def _normalize_counts(counts: Column) -> Column:
    return bind_once(
        F.greatest(_total(counts), F.lit(1.0)),
        lambda total: F.transform(counts, lambda count: count / total),
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)
