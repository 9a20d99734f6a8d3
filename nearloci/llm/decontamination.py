"""Detect and remove training documents that overlap a benchmark, using a positional index of the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.llm.documents import KEY, with_columns_once, exclude_by_key
from nearloci.llm.positional_index import PositionalIndex, extract_terms
from nearloci.llm.spans import covered_length, merge_spans, spans_or_empty
from nearloci.workspace import materialize


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``item_id``, ``terms`` and ``phrase_id`` for each sliding window of words in the benchmark items.

    An item shorter than ``window_words`` produces a single window, and an item without words produces none.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    items = with_columns_once(
        benchmark.select("item_id", "text"), words=extract_terms(F.col("text"))
    ).where(F.size("words") > 0)
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    windows = F.explode(
        F.transform(starts, lambda start: F.slice("words", start, window_words))
    ).alias("terms")
    return items.select("item_id", windows).withColumn(
        "phrase_id", F.unhex(F.md5(F.array_join("terms", " ")))
    )


def find_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Measure how much of each indexed document is covered by matches of benchmark windows.

    Args:
        index: the corpus index. Very long texts are indexed in full, and an empty corpus produces no rows.
        benchmark: ``item_id`` and ``text``. Duplicate items count once. An item with a null id still matches but is
            omitted from ``item_ids``. An empty benchmark flags no documents.
        window_words: the window size in words.
        min_percent: a document with a match is contaminated if at least this percentage of its words is matched.
        slop: the number of extra words allowed within a match, to catch lightly edited quotations.

    Returns:
        One row per indexed row, including duplicates: the key, ``n_words`` (0 for a null text), ``n_hit``, the merged
        ``hit_spans`` as word positions, the sorted ``item_ids`` with matching windows, and ``contaminated``.
    """
    windows = materialize(benchmark_windows(benchmark, window_words).distinct())
    matches = index.search(windows.select("phrase_id", "terms").distinct(), slop)
    key = F.struct(*KEY).alias("key")
    spans = merge_spans(matches.select(*KEY, "start", "end").distinct()).select(
        key, "spans"
    )
    matched_items = (
        matches.select(key, "phrase_id")
        .distinct()
        .join(windows, "phrase_id")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    results = (
        index.documents.select(key, "n_words")
        .join(spans, "key", "left")
        .join(matched_items, "key", "left")
    )
    results = results.select(
        "key.*",
        F.col("n_words").cast("long"),
        covered_length(spans_or_empty(F.col("spans"))).alias("n_hit"),
        spans_or_empty(F.col("spans")).alias("hit_spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )
    return results.withColumn(
        "contaminated", F.expr(f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words")
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 13, min_percent: int = 5
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by :func:`find_contamination` and return the rest unchanged."""
    results = find_contamination(
        PositionalIndex.build(docs), benchmark, window_words, min_percent
    )
    return exclude_by_key(docs, results.where("contaminated"))
