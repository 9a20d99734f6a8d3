"""Exact substring deduplication: find and remove every repeated passage in a corpus using suffix arrays.

Identical text windows are adjacent in the corpus suffix array and share a prefix of at least the window length
(Lee et al., "Deduplicating training data makes language models better", 2022). The full array is too large for one
task, so it is built in shards that co-locate identical windows:

1. Split texts into pieces around anchors (:mod:`.window_pieces`), which are shuffled as narrow rows. A piece with a
   unique anchor cannot contain a duplicate.
2. Deduplicate identical pieces and index one representative, flagged as repeated. A passage with a million copies
   therefore costs no more to index than one with two.
3. In each task, index the pieces for its anchors together, column by column (:mod:`.collection_bwt`), and read all
   duplicates from that index. Skewed anchor groups are split again around longer anchors, up to the full window
   length.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearloci.kernels.arrays import run_starts
from nearloci.llm.documents import (
    KEY,
    KEY_SCHEMA,
    arrow_schema,
    select_key_and_bytes,
    slice_text_batches,
    join_texts,
    text_or_empty,
    join_document_results,
)
from nearloci.llm.spans import parts_outside_spans, merge_spans, spans_or_empty
from nearloci.llm.window_pieces import Window, split_into_pieces, find_duplicate_windows
from nearloci.operators.joins import join_aggregate
from nearloci.session import eager_shuffle_cleanup, task_count
from nearloci.storage import TaskFolder
from nearloci.workspace import SharedPath, materialize, new_scratch_path

# Anchor length as a fraction of the window size, for the initial split and each further split of skewed groups.
ANCHOR_FRACTIONS = (0.5, 0.85, 1.0)
MAX_GROUP_PIECES = 2048
SHARD_PIECES = 1 << 15
PART_BYTES = 1 << 20

_PIECE_KEY = ["anchor", "digest"]
_PIECE_KEY_SCHEMA = "anchor long, digest long"
_POSITION_SCHEMA = "start int, size int, reach int, anchor_at int"
_PIECES_SCHEMA = f"{KEY_SCHEMA}, window_no int, is_repeated boolean, {_POSITION_SCHEMA}, {_PIECE_KEY_SCHEMA}"
_EXAMPLES_SCHEMA = f"{_PIECE_KEY_SCHEMA}, window_no int, is_repeated boolean, is_crowded boolean, anchor_at int, text binary"


def remove_repeated_passages(
    docs: DataFrame, window: int = 400, passage_words: int | None = None
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs elsewhere, in any row.

    Duplicates are detected on the original input, and all occurrences are removed, including the first, so no
    tie-breaking is needed. Duplicate rows are treated like any other copies. Null text is treated as empty, text
    shorter than the window is unchanged, and very long text is searched in full. Empty input gives empty output.

    A passage of many short words may be shorter than the window. Set ``passage_words`` to also report repeated
    sequences of that many words in the same pass, ignoring whitespace differences.

    Returns:
        ``docs`` with ``removed_spans`` (maximal removed spans as zero-based ``start`` and exclusive ``end`` byte
        offsets), ``kept_bytes`` (the remaining UTF-8 bytes) and, if requested, ``repeated_words`` (spans in word
        offsets). A span boundary may split a multibyte character. Existing columns with these names are replaced.
    """
    word_windows = (
        {}
        if passage_words is None
        else {"repeated_words": Window(passage_words, "words")}
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        spans = spans_or_empty(result["removed_spans"])
        parts = parts_outside_spans(
            text_or_empty().cast("binary"), spans, F.length, F.substring
        )
        # Concatenate as unvalidated strings, because Spark cannot concatenate a binary array in linear time.
        kept_bytes = F.array_join(parts.cast("array<string>"), "").cast("binary")
        return {
            "removed_spans": spans,
            "kept_bytes": kept_bytes,
            **{name: spans_or_empty(result[name]) for name in word_windows},
        }

    return join_document_results(
        docs,
        repeated_spans(docs, removed_spans=Window(window), **word_windows),
        build_output_columns,
    )


def repeated_spans(docs: DataFrame, **windows: Window) -> DataFrame:
    """Return the key of each document with a repeated window, plus a column of sorted, maximal spans per window name."""
    passages = select_key_and_bytes(
        docs,
        F.lit(None).cast("int").alias("window_no"),
        F.lit(False).alias("is_repeated"),
    )
    with eager_shuffle_cleanup(docs.sparkSession):
        spans = _find_repeated_windows(
            passages,
            partial(join_texts, docs),
            list(windows.values()),
            ANCHOR_FRACTIONS,
        )
        span_cols = (
            F.expr(f"max(IF(window_no = {i}, spans, NULL))").alias(name)
            for i, name in enumerate(windows)
        )
        return materialize(spans.groupBy(*KEY).agg(*span_cols))


def _find_repeated_windows(
    passages: DataFrame,
    attach_texts: Callable[[DataFrame], DataFrame],
    windows: list[Window],
    fractions: Sequence[float],
) -> DataFrame:
    """Return the key, ``window_no`` and ``spans`` of passages that contain repeated windows.

    A passage with a ``window_no`` is already encoded for that window. Otherwise it is raw text, searched with all windows.
    """
    slacks = [window.slack(fractions[0]) for window in windows]
    is_repeated = F.expr("count(*) > 1 OR max(is_repeated) AS is_repeated")
    pieces = materialize(_split_into_pieces(passages, windows, slacks))
    repeated_anchors = (
        pieces.groupBy("anchor").agg(is_repeated).where("is_repeated").select("anchor")
    )
    pieces = materialize(
        join_aggregate(
            pieces, repeated_anchors.hint("shuffle_hash"), ["anchor"], "left_semi"
        )
    )

    example = F.min(F.struct(*KEY, "window_no", "start", "size", "anchor_at")).alias(
        "example"
    )
    deduped = materialize(pieces.groupBy(*_PIECE_KEY).agg(is_repeated, example)).select(
        *_PIECE_KEY, "is_repeated", "example.*"
    )
    skewed_anchors = (
        deduped.groupBy("anchor")
        .count()
        .where((F.col("count") > MAX_GROUP_PIECES) & F.lit(len(fractions) > 1))
    )
    is_skewed = F.isnotnull("count").alias("is_crowded")
    deduped = join_aggregate(deduped, skewed_anchors, ["anchor"], "left").select(
        *deduped.columns, is_skewed
    )
    doc_pieces = deduped.groupBy(*KEY).agg(
        F.collect_list(F.struct(*deduped.drop(*KEY).columns)).alias("pieces")
    )
    examples = materialize(
        _extract_pieces(
            attach_texts(doc_pieces),
            windows,
            slacks,
            is_encoded=len(fractions) < len(ANCHOR_FRACTIONS),
        )
    )

    runs = _find_repeated_runs(examples.where("NOT is_crowded"), windows, slacks)
    skewed = (
        examples.where("is_crowded")
        .select(*_PIECE_KEY, "text", "window_no", "is_repeated")
        .toDF(*passages.columns)
    )
    if not skewed.isEmpty():
        skewed_spans = _find_repeated_windows(
            skewed,
            lambda df: df.join(skewed.select(*KEY, "text"), KEY),
            windows,
            fractions[1:],
        )
        runs = runs.union(skewed_spans.select(*KEY, F.inline("spans")))
    spans = pieces.join(materialize(runs), _PIECE_KEY).selectExpr(
        *KEY,
        "window_no",
        "start + first AS start",
        "start + last + reach - size AS end",
    )
    return merge_spans(spans, ["window_no"])


def _split_into_pieces(
    passages: DataFrame, windows: list[Window], slacks: list[int]
) -> DataFrame:
    """Return one row per piece. Very long texts are processed in overlapping parts to bound task memory."""

    def iter_part_batches(
        batch: pa.RecordBatch, window_no: int
    ) -> Iterator[list[tuple[int, int, bytes]]]:
        window, parts = windows[window_no], []
        overlap_bytes = (window.size - 1) * window.unit_bytes
        for row, (row_window_no, text) in enumerate(
            zip(batch["window_no"].to_pylist(), batch["text"].to_pylist())
        ):
            text = (
                window.encode(text)
                if row_window_no is None
                else text * (row_window_no == window_no)
            )
            for start in range(0, len(text) - overlap_bytes, PART_BYTES):
                if start:
                    yield parts
                    parts = []
                parts.append(
                    (
                        row,
                        start // window.unit_bytes,
                        text[start : start + PART_BYTES + overlap_bytes],
                    )
                )
        if parts:
            yield parts

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            for window_no, parts in (
                (i, parts)
                for i in range(len(windows))
                for parts in iter_part_batches(batch, i)
            ):
                rows, offsets, texts = zip(*parts)
                pieces = split_into_pieces(
                    list(texts), windows[window_no], slacks[window_no], seed=window_no
                )
                source_rows = batch.drop_columns("text").take(
                    np.take(rows, pieces.text_no)
                )
                is_repeated = source_rows["is_repeated"].to_numpy(
                    zero_copy_only=False
                ) | (pieces.reach > pieces.size)
                shifted_pieces = pieces._replace(
                    start=pieces.start + np.array(offsets, np.int32)[pieces.text_no]
                )
                window_nos = np.full(len(source_rows), window_no, np.int32)
                yield pa.record_batch(
                    [
                        *source_rows.select(KEY).columns,
                        window_nos,
                        is_repeated,
                        *shifted_pieces[1:],
                    ],
                    schema,
                )

    schema = arrow_schema(_PIECES_SCHEMA)
    return passages.mapInArrow(split_partition, _PIECES_SCHEMA)


def _extract_pieces(
    wanted: DataFrame, windows: list[Window], slacks: list[int], is_encoded: bool
) -> DataFrame:
    """Extract the requested ``pieces`` from each ``text``, omitting the anchor unless the piece will be split again."""

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            texts, pieces = batch["text"].to_pylist(), pa.RecordBatch.from_struct_array(
                batch["pieces"].flatten()
            )
            pieces = pieces.append_column("row", batch["pieces"].value_parent_indices())
            for window_no, (window, slack) in enumerate(zip(windows, slacks)):
                window_pieces = pieces.filter(
                    pieces["window_no"].to_numpy() == window_no
                )
                # Adjacent pieces overlap, so sorting by position improves compression when they are stored.
                window_pieces = window_pieces.sort_by(
                    [("row", "ascending"), ("start", "ascending")]
                )
                rows, start, size, anchor_at = (
                    window_pieces[name].to_numpy()
                    for name in ("row", "start", "size", "anchor_at")
                )
                n_omitted = np.where(
                    window_pieces["is_crowded"].to_numpy(zero_copy_only=False),
                    0,
                    window.size - slack,
                )
                bounds = (
                    np.array(
                        [
                            start,
                            start + anchor_at,
                            start + anchor_at + n_omitted,
                            start + size,
                        ]
                    )
                    * window.unit_bytes
                )
                encoded = {
                    row: texts[row] if is_encoded else window.encode(texts[row])
                    for row in set(rows.tolist())
                }
                source_texts = map(encoded.get, rows.tolist())
                piece_texts = [
                    text[a:b] + text[c:d]
                    for text, a, b, c, d in zip(source_texts, *bounds.tolist())
                ]
                yield pa.record_batch(
                    [*window_pieces.select(schema.names[:-1]).columns, piece_texts],
                    schema,
                )

    schema = arrow_schema(_EXAMPLES_SCHEMA)
    return wanted.select("text", "pieces").mapInArrow(
        extract_partition, _EXAMPLES_SCHEMA
    )


def _find_repeated_runs(
    examples: DataFrame, windows: list[Window], slacks: list[int]
) -> DataFrame:
    """Return the runs of repeated windows in each distinct piece, from ``first`` to ``last`` (exclusive)."""
    spark = examples.sparkSession
    scratch_uri = SharedPath(spark, new_scratch_path(spark, "rounds")).uri()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            window_no = shard["window_no"][0].as_py()
            rows, *bounds = find_duplicate_windows(
                shard, windows[window_no], slacks[window_no], TaskFolder(scratch_uri)
            )
            key_arrays = (shard[name].to_numpy()[rows] for name in _PIECE_KEY)
            yield pa.record_batch(
                [*key_arrays, *np.array(bounds, np.int32)],
                [*_PIECE_KEY, "first", "last"],
            )

    partitioned = examples.repartition(
        task_count(spark), "anchor"
    ).sortWithinPartitions("window_no", "anchor")
    return partitioned.mapInArrow(
        search_partition, f"{_PIECE_KEY_SCHEMA}, first int, last int"
    )


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a partition's pieces as one table per window, split at anchor boundaries if over ``SHARD_PIECES``."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        start = 0
        window_nos = table["window_no"].to_numpy()
        group_starts = run_starts(table["anchor"].to_numpy())
        while len(
            splits := group_starts[
                (group_starts >= start + SHARD_PIECES)
                | (window_nos[group_starts] > window_nos[start])
            ]
        ):
            yield table.slice(start, splits[0] - start)
            start = splits[0]
        buffered = table.slice(start).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)
