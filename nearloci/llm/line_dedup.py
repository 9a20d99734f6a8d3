"""Deduplicate repeated line sequences, such as menus, footers and copied paragraphs, in pure Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearloci.llm.documents import (
    WHITESPACE,
    KEY,
    with_columns_once,
    corpus_order,
    key_columns,
    join_document_results,
)
from nearloci.llm.spans import (
    parts_outside_spans,
    covered_length,
    merge_spans,
    spans_or_empty,
)
from nearloci.operators.joins import join_aggregate
from nearloci.workspace import materialize


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove the lines of every window that occurred earlier in the corpus, in the same document or another.

    Lines are split on line feeds and trimmed for comparison. Each sliding window covers ``window_lines``
    consecutive non-blank lines; blank lines inside a removed window are also removed. Occurrences are ordered by
    ``doc_id`` (nulls last), then text hash, then line number. Duplicates are detected on the original input, so a
    first occurrence loses any lines that overlap a later one.

    Duplicate rows are treated as one document and get the same result. Texts that are null, empty or shorter than a
    window are unchanged. A text with all its lines removed becomes empty, and long texts are scanned in full. No
    rows are dropped, and empty input produces an empty result.

    Returns:
        ``docs`` with the updated ``text``, ``n_lines_removed`` and ``removed_lines``, the merged removed spans as
        zero-based ``start`` and exclusive ``end`` line numbers.
    """

    def derive_columns(result: Column) -> dict[str, Column]:
        spans = spans_or_empty(result["spans"])
        deduplicated_text = F.array_join(
            F.flatten(
                parts_outside_spans(F.split("text", "\n"), spans, F.size, F.slice)
            ),
            "\n",
        )
        text = F.when(result.isNull(), F.col("text")).otherwise(deduplicated_text)
        return {
            "text": text,
            "n_lines_removed": covered_length(spans),
            "removed_lines": spans,
        }

    return join_document_results(
        docs,
        materialize(merge_spans(find_duplicate_windows(docs, window_lines))),
        derive_columns,
    )


def find_edited_copies(
    docs: DataFrame, min_overlap: float = 0.4, length_tolerance: float = 0.1
) -> DataFrame:
    """Return the keys of documents that duplicate an earlier document apart from some edited lines.

    Line deduplication would reduce such a copy to its edited lines, making it indistinguishable from new text.
    A document qualifies if more than a ``min_overlap`` fraction of its bytes are in lines that first occurred in a
    single earlier document, with a relative length difference of at most ``length_tolerance``. Null texts, empty
    texts and exact duplicates of that document are excluded.
    """
    trimmed_lines = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(WHITESPACE))
    )
    document = F.struct(*corpus_order(), "length").alias("document")
    lines = materialize(
        docs.select(
            *key_columns(),
            F.octet_length("text").alias("length"),
            F.array_distinct(trimmed_lines).alias("lines"),
        )
        .select(document, F.explode("lines").alias("line"))
        .where("line != ''")
        .selectExpr(
            "document", "xxhash64(line) AS hash", "octet_length(line) AS n_bytes"
        )
    )
    line_origins = lines.groupBy("hash", "n_bytes").agg(
        F.min("document").alias("origin"), F.max("document").alias("last")
    )
    copied_lines = (
        join_aggregate(
            lines,
            line_origins.where("origin != last").drop("last"),
            ["hash", "n_bytes"],
        )
        .where("document.text_hash != origin.text_hash")
        .where(
            f"abs(document.length - origin.length) <= {length_tolerance} * document.length"
        )
    )
    copied_bytes = F.expr(
        "aggregate(collect_set(struct(hash, n_bytes)).n_bytes, 0L, (total, n) -> total + n) AS n_copied"
    )
    overlaps = copied_lines.groupBy("document", "origin").agg(copied_bytes)
    return (
        overlaps.where(f"n_copied > {min_overlap} * document.length")
        .select("document.*")
        .select(*KEY)
    )


def find_duplicate_windows(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Return the key, ``start`` and exclusive ``end`` line of each window that duplicates an earlier one.

    Only hashes are shuffled. A partial aggregation finds the first occurrence of each hash, and adaptive query
    execution can split the subsequent join when a very common window causes skew.
    """
    windows = materialize(_hash_line_windows(docs, window_lines))
    position = F.struct(*corpus_order(), "start")
    hash_stats = windows.groupBy("hash_a", "hash_b").agg(
        F.min(position).alias("first_place"), F.count("*").alias("n")
    )
    joined = join_aggregate(
        windows, hash_stats.where("n > 1").drop("n"), ["hash_a", "hash_b"]
    )
    return (
        joined.where(position != F.col("first_place"))
        .select(*KEY, "start", "end")
        .distinct()
    )


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per window with a 128-bit hash, since 64-bit hashes would collide in a large corpus."""
    if window_lines < 1:
        raise ValueError("A window needs at least one line.")
    numbered_lines = F.transform(
        F.split("text", "\n"),
        lambda line, index: F.struct(
            index.alias("number"), F.btrim(line, F.lit(WHITESPACE)).alias("content")
        ),
    )
    hashed_lines = F.transform(
        F.filter(numbered_lines, lambda line: line.content != ""),
        lambda line: F.struct(
            line.number.alias("number"),
            F.xxhash64(line.content).alias("hash_a"),
            F.xxhash64(F.lit(1), line.content).alias("hash_b"),
        ),
    )
    lines = F.col("lines")

    def hash_window(start_line: Column, index: Column) -> Column:
        lines_in_window = [lines[index + offset] for offset in range(window_lines)]
        hashes = (
            F.xxhash64(*(line[name] for line in lines_in_window)).alias(name)
            for name in ("hash_a", "hash_b")
        )
        return F.struct(
            start_line.number.alias("start"),
            (lines_in_window[-1].number + 1).alias("end"),
            *hashes,
        )

    start_lines = F.slice(
        lines, 1, F.greatest(F.size(lines) - window_lines + 1, F.lit(0))
    )
    return with_columns_once(
        docs.select(*key_columns(), "text"), lines=hashed_lines
    ).select(*KEY, F.inline(F.transform(start_lines, hash_window)))
