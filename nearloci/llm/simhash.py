"""Group near-duplicate documents by their SimHash fingerprints (Charikar, 2002).

Fingerprints within Hamming distance ``d`` are found through deletion variants. If the 64 bits are split into
``d // 2 + 1`` segments, two such fingerprints differ by at most one bit in some segment, and so match there
once that bit is made a wildcard. Each fingerprint is indexed under all one-wildcard variants of its segments; an
equi-join on the variants generates the candidates, and a bit count verifies them. The segments are longer than
exact matching would allow, which keeps the buckets small even with billions of fingerprints.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearloci.llm.documents import (
    KEY,
    KEY_SCHEMA,
    corpus_order,
    select_key_and_bytes,
    select_distinct_by_key,
    replace_text,
    slice_text_batches,
    word_blocks,
)
from nearloci.operators.components import connected_components, with_component
from nearloci.operators.joins import join_aggregate
from nearloci.session import task_count
from nearloci.workspace import materialize

HASH_SEED = 42
MAX_BUCKET = 128

_ALL_BITS = (1 << 64) - 1
_BUCKET_KEY = ["variant", "signature"]


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the key and the ``fingerprint``, a signed 64-bit integer, for each row.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64 hashes
    of more than half of the shingles, duplicates included. A text shorter than a shingle is treated as one shingle;
    null or blank text has fingerprint zero. Long texts are processed in blocks, without truncation.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            fingerprints = [
                _compute_fingerprint(text, shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield replace_text(batch, fingerprint=pa.array(fingerprints, pa.int64()))

    return select_key_and_bytes(docs).mapInArrow(
        fingerprint_batches, f"{KEY_SCHEMA}, fingerprint long"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _shingles(text, shingle_words):
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED)))
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint32)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles in blocks of bounded size."""
    words, n_words = [], 0
    for block in word_blocks(text.lower()):
        words, n_words = words[
            max(len(words) - shingle_words + 1, 0) :
        ] + block, n_words + len(block)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if 0 < n_words < shingle_words:
        yield iter([b" ".join(words)])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Only distinct fingerprints are searched, so exact duplicates cost one row each and are never paired. Texts without
    words share a fingerprint, and therefore a group. Empty input gives empty output.

    Returns:
        One row per input row, including duplicates: the key, ``fingerprint``, ``component_id`` (the group's minimum
        ``doc_id``, null only if all its ids are null), ``group_size`` and ``is_first``, true for the group's earliest
        document.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    sort_key = F.struct(*corpus_order())
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n")
        )
    )
    components = connected_components(
        find_near_duplicate_pairs(nodes.select("fingerprint"), max_distance)
    )
    members = with_component(nodes, "fingerprint", components)
    groups = members.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("n").alias("group_size")
    )
    fingerprint_groups = join_aggregate(
        members.select("fingerprint", "component"), groups, ["component"]
    )
    return fingerprints.join(fingerprint_groups, "fingerprint").select(
        *KEY,
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "group_size",
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, the earliest, per group from :func:`near_duplicate_groups`, even with duplicate rows."""
    return select_distinct_by_key(
        docs, near_duplicate_groups(docs, shingle_words, max_distance).where("is_first")
    )


def find_near_duplicate_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find all pairs ``a`` < ``b`` of distinct ``fingerprint`` values within ``max_distance`` bits; pairs may repeat.

    A large near-duplicate cluster skews the buckets of its shared segments. Oversized buckets are not joined. Their
    members are reindexed under longer, overlapping segments that each omit ``max_distance - 1`` bytes. This still
    finds every pair, and at distance 2 it limits each bucket to 512 fingerprints.
    """
    if not 0 <= max_distance <= 7:
        raise ValueError("The distance must be 0 to 7 bits.")
    n_segments = max_distance // 2 + 1
    boundaries = [64 * i // n_segments for i in range(n_segments + 1)]
    segments = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    variants = _explode_variants(fingerprints, segments)
    bucket_sizes = variants.groupBy(*_BUCKET_KEY).count().where("count > 1")
    candidates = materialize(
        join_aggregate(variants, bucket_sizes.hint("shuffle_hash"), _BUCKET_KEY)
    )
    pairs = _verified(
        candidates.where(F.col("count") <= MAX_BUCKET), segments, max_distance
    )

    skewed = candidates.where(F.col("count") > MAX_BUCKET).select("fingerprint")
    if skewed.isEmpty():
        return pairs
    omitted_bytes = combinations(
        [0xFF << shift for shift in range(0, 64, 8)], max(max_distance - 1, 0)
    )
    long_segments = [_ALL_BITS - sum(byte_masks) for byte_masks in omitted_bytes]
    return pairs.union(
        _verified(
            _explode_variants(skewed.distinct(), long_segments),
            long_segments,
            max_distance,
        )
    )


def _explode_variants(fingerprints: DataFrame, segments: Sequence[int]) -> DataFrame:
    masks = _long_array_literal(
        [segment - wildcard for segment in segments for wildcard in _bits(segment)]
    )
    return (
        fingerprints.repartition(task_count(fingerprints.sparkSession), "fingerprint")
        .selectExpr("fingerprint", f"posexplode({masks}) AS (variant, mask)")
        .selectExpr("fingerprint", "variant", "fingerprint & mask AS signature")
    )


def _verified(
    variants: DataFrame, segments: Sequence[int], max_distance: int
) -> DataFrame:
    """Self-join the variants on the bucket key and keep the pairs within ``max_distance`` bits.

    A pair with an identical segment matches on all of that segment's variants, but is emitted only for the first.
    """
    must_differ = _long_array_literal(
        [wildcard for segment in segments for wildcard in (0, *_bits(segment)[1:])]
    )
    # Hint a sort-merge join: the planner estimates exploded rows at their input size and might broadcast them.
    return (
        variants.selectExpr(*_BUCKET_KEY, "fingerprint AS a")
        .join(
            variants.selectExpr(*_BUCKET_KEY, "fingerprint AS b").hint("merge"),
            _BUCKET_KEY,
        )
        .where(
            f"a < b AND bit_count(a ^ b) <= {max_distance} AND ({must_differ}[variant] & ~(a ^ b)) = 0"
        )
        .select("a", "b")
    )


def _bits(mask: int) -> list[int]:
    return [1 << position for position in range(64) if mask >> position & 1]


def _long_array_literal(unsigned: Sequence[int]) -> str:
    signed = np.array(unsigned, np.uint64).view(np.int64)
    return f"array({'L, '.join(map(str, signed))}L)"
