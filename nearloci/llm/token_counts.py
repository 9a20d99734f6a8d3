"""Exact token counting, using overlap resynchronisation for documents too long for a single tokenizer call.

Long documents are split into overlapping chunks that are encoded by separate tasks. A chunk's encoding may be
incorrect near its edges, so adjacent chunks are spliced at a point in their overlap where

- both have a boundary that no token can cross (see :mod:`.encoders`) at the same character offset,
- both produce the same tokens up to the same next boundary, and
- no special token truncated by a chunk edge can reach.

The first chunk starts correctly, and the tokenizer carries no state across a boundary, so by induction each chunk is
correct from its splice point onwards. If an overlap has no splice point, e.g. because a single word spans it, the
document is rechunked with larger overlaps until it aligns or fits in one chunk.

Offsets are only needed in the overlaps. If only counts are requested and the tokenizer encodes words independently,
the interior of a chunk is counted like a short text, encoding each distinct word once.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nearloci.llm.documents import (
    KEY,
    KEY_SCHEMA,
    arrow_schema,
    decode_texts,
    select_key_and_bytes,
    replace_text,
    slice_text_batches,
)
from nearloci.llm.encoders import EncodedText, BroadcastTokenizer
from nearloci.session import task_count
from nearloci.workspace import materialize

OVERLAP_GROWTH_FACTOR = 8
TEXT_BYTES_PER_BATCH = 16 << 20

_COUNTS_SCHEMA = f"{KEY_SCHEMA}, n_bytes long, n_tokens long, n_chunks long, overlap long, token_ids array<int>"
_CHUNK_SCHEMA = f"{KEY_SCHEMA}, n_bytes long, start long, is_last boolean"


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap: int = 256,
    with_ids: bool = False,
) -> DataFrame:
    """Count the tokens in each document, matching a single tokenizer call on the full text.

    No BOS/EOS tokens, truncation or padding are applied. Special tokens within the text follow the tokenizer
    library's default behaviour. Null text is treated as empty.

    Args:
        docs: the input documents.
        tokenizer_path: local path to a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file.
        chunk_chars: chunk stride in characters. Texts of at most this many bytes are not shuffled.
        overlap: initial overlap between adjacent chunks, in characters.
        with_ids: whether to also return the token IDs.

    Returns:
        One row per input row, including duplicates: the key, ``n_bytes``, ``n_tokens``, the ``n_chunks`` and
        ``overlap`` at which the text aligned, and ``token_ids`` (null unless requested).
    """
    if chunk_chars < 1 or overlap < 1:
        raise ValueError("Chunks and overlaps need at least one character.")
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    texts = select_key_and_bytes(docs)
    counts = _count_unchunked(
        texts.where(F.length("text") <= chunk_chars), tokenizer, with_ids
    )
    pending = texts.where(F.length("text") > chunk_chars)
    while True:
        chunks = _split_into_chunks(pending, max(chunk_chars, 2 * overlap), overlap)
        spliced = materialize(
            _splice_chunks(_encode_chunks(chunks, tokenizer, overlap, with_ids))
        )
        aligned = spliced.where("is_aligned").withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "n_copies"))
        )
        counts = counts.union(
            aligned.select(
                *KEY, "n_bytes", "n_tokens", "n_chunks", F.lit(overlap), "token_ids"
            )
        )
        unaligned_keys = spliced.where("NOT is_aligned").select(
            F.struct(*KEY).alias("key")
        )
        if unaligned_keys.isEmpty():
            return counts
        pending = materialize(
            pending.join(unaligned_keys, F.struct(*KEY) == F.col("key"), "left_semi")
        )
        overlap *= OVERLAP_GROWTH_FACTOR


def _count_unchunked(
    texts: DataFrame, tokenizer: BroadcastTokenizer, with_ids: bool
) -> DataFrame:
    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, TEXT_BYTES_PER_BATCH):
            encoder = tokenizer.encoder()
            if with_ids:
                ids = pa.array(
                    [encoder.encode(text).ids for text in decode_texts(batch["text"])]
                )
                n_tokens = ids.value_lengths().to_numpy()
            else:
                ids = pa.nulls(len(batch), pa.list_(pa.int32()))
                n_tokens = encoder.count(batch["text"])
            yield replace_text(
                batch,
                n_bytes=pc.binary_length(batch["text"]).cast(pa.int64()),
                n_tokens=n_tokens.astype(np.int64),
                n_chunks=np.ones(len(batch), np.int64),
                overlap=np.zeros(len(batch), np.int64),
                token_ids=ids,
            )

    return texts.mapInArrow(count_partition_tokens, _COUNTS_SCHEMA)


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split long texts into chunks and repartition them. Chunks of duplicate rows are collapsed into ``n_copies``."""
    schema_ddl = f"{_CHUNK_SCHEMA}, text binary"
    schema = arrow_schema(schema_ddl)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            rows = []
            for row in batch.to_pylist():
                text = row["text"].decode(errors="replace")
                starts = range(0, max(len(text) - overlap, 1), stride)
                for start in starts:
                    chunk = {
                        "start": start,
                        "text": text[start : start + stride + overlap].encode(),
                    }
                    rows.append(
                        row
                        | chunk
                        | {"n_bytes": len(row["text"]), "is_last": start == starts[-1]}
                    )
            yield pa.RecordBatch.from_pylist(rows, schema)

    distinct_chunks = (
        texts.mapInArrow(split_partition, schema_ddl)
        .groupBy(*schema.names)
        .agg(F.count("*").alias("n_copies"))
    )
    return distinct_chunks.repartition(task_count(texts.sparkSession), *KEY, "start")


def _encode_chunks(
    chunks: DataFrame, tokenizer: BroadcastTokenizer, overlap: int, with_ids: bool
) -> DataFrame:
    """Compute each chunk's ``n_tokens`` and map the splice points in its ``head`` and ``tail`` overlaps to token offsets."""
    schema_ddl = f"{_CHUNK_SCHEMA}, n_copies long, n_tokens long, ids array<int>, head map<long, long>, tail map<long, long>"
    schema = arrow_schema(schema_ddl)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, TEXT_BYTES_PER_BATCH):
            encoder = tokenizer.encoder()
            rows = batch.drop_columns("text").to_pylist()
            margin = encoder.longest_special + 1
            count_by_word = encoder.encodes_words_alone and not with_ids
            parts = [
                (
                    _split_edges_and_interior(text, overlap)
                    if count_by_word
                    else (text, "")
                )
                for text in decode_texts(batch["text"])
            ]
            interior_counts = encoder.count(
                pa.array([interior for _, interior in parts], pa.binary())
            ).tolist()
            for row, (edges, interior), n_interior in zip(rows, parts, interior_counts):
                encoded = encoder.encode(edges)
                row["n_tokens"], row["ids"] = len(encoded.ids) + n_interior, (
                    encoded.ids if with_ids else None
                )
                row["head"] = _find_splice_points(
                    encoded, row["start"], margin, overlap - margin
                )
                tail = _find_splice_points(
                    encoded,
                    row["start"] + len(interior),
                    len(edges) - overlap + margin,
                    len(edges) - margin,
                )
                row["tail"] = {
                    splice_hash: token_offset + n_interior
                    for splice_hash, token_offset in tail.items()
                }
            yield pa.RecordBatch.from_pylist(rows, schema)

    return chunks.mapInArrow(encode_partition, schema_ddl)


def _split_edges_and_interior(text: str, margin: int) -> tuple[str, str]:
    """Split text into its concatenated edges and its interior, the whole words more than ``margin`` from both ends."""
    start = text.find(" ", margin)
    end = text.rfind(" ", 0, max(len(text) - margin, 0))
    return (
        (text[:start] + text[end:], text[start:end]) if 0 <= start < end else (text, "")
    )


def _find_splice_points(
    encoded: EncodedText, base_offset: int, low: int, high: int
) -> dict[int, int]:
    """Return the token offset of each boundary in a range, keyed by a hash of the span and tokens up to the next one."""
    in_range = (low <= encoded.chars_before) & (encoded.chars_before <= high)
    boundaries = zip(
        encoded.tokens_before[in_range].tolist(),
        (base_offset + encoded.chars_before[in_range]).tolist(),
    )
    return {
        xxhash.xxh3_64_intdigest(
            np.append(
                encoded.ids[token_start:token_end], [char_start, char_end]
            ).tobytes()
        )
        >> 1: token_start
        for (token_start, char_start), (token_end, char_end) in pairwise(boundaries)
    }


def _splice_chunks(chunks: DataFrame) -> DataFrame:
    """Merge each document's chunks, taking from each the tokens between its leading and trailing splice points."""
    doc_window = Window.partitionBy(*KEY).orderBy("start")
    segments = (
        chunks.withColumn("next_head", F.lead("head").over(doc_window))
        .withColumn(
            "place",
            F.expr("get(array_intersect(map_keys(tail), map_keys(next_head)), 0)"),
        )
        .withColumn(
            "first", F.lag(F.expr("next_head[place]"), default=0).over(doc_window)
        )
        .withColumn("n_taken", F.expr("IF(is_last, n_tokens, tail[place]) - first"))
        .withColumn("taken", F.expr("slice(ids, int(first) + 1, int(n_taken))"))
    )
    return segments.groupBy(*KEY, "n_bytes", "n_copies").agg(
        F.sum("n_taken").alias("n_tokens"),
        F.count("*").alias("n_chunks"),
        F.expr(
            "flatten(sort_array(collect_list(struct(start, taken))).taken) AS token_ids"
        ),
        F.every(F.col("n_taken").isNotNull()).alias("is_aligned"),
    )
