"""Invert token sets into posting lists. Postings are packed and compressed for the Spark shuffle."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearloci.kernels.arrays import concat_ranges, run_starts, slice_batch

TOKENS_PER_SLICE = 1_000_000

PACKED_POSTINGS_SCHEMA = "bucket bigint, n bigint, postings binary"
POSTING_LISTS_SCHEMA = "token bigint, count bigint, holders array<bigint>"

# Fibonacci hashing: multiplying by 2**64 divided by the golden ratio spreads any input over the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _encode_postings(ids: np.ndarray, tokens: np.ndarray) -> bytes:
    """Compress delta-encoded IDs and their tokens, grouping bytes by significance so unused ones compress away."""
    values = np.stack([np.diff(ids, prepend=0), tokens], axis=1, dtype="<i8")
    return pa.compress(values.view(np.uint8).T.tobytes(), "zstd", asbytes=True)


def _decode_postings(pack: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(pa.decompress(pack, 16 * n, "zstd"), np.uint8).reshape(
        16, n
    )
    id_deltas, tokens = byte_planes.T.copy().view("<i8").T
    return np.cumsum(id_deltas), tokens


def pack_postings(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack rows of ``id`` and ``tokens`` into ``PACKED_POSTINGS_SCHEMA`` batches, bucketed by token hash."""
    for batch in (
        chunk
        for source in batches
        for chunk in slice_batch(
            source, "tokens", TOKENS_PER_SLICE, pc.list_value_length
        )
    ):
        tokens = batch["tokens"].flatten().to_numpy()
        ids = np.repeat(
            batch["id"].to_numpy(),
            batch["tokens"].value_lengths().fill_null(0).to_numpy(),
        )
        buckets = (
            (tokens.view(np.uint64) * _HASH_MULTIPLIER >> 32) % n_buckets
        ).astype(np.min_scalar_type(n_buckets))
        order = np.argsort(buckets, kind="stable")
        packed_rows = [
            {
                "bucket": int(buckets[indices[0]]),
                "n": len(indices),
                "postings": _encode_postings(ids[indices], tokens[indices]),
            }
            for indices in np.split(order, run_starts(buckets[order]))[1:]
        ]
        if packed_rows:
            yield pa.RecordBatch.from_pylist(packed_rows)


def build_posting_lists(packed_postings: pa.Table, max_ids_per_row: int) -> pa.Table:
    """Build ``POSTING_LISTS_SCHEMA`` rows for a bucket's tokens that occur in multiple sets, with the ``count`` of sets.

    Lists longer than ``max_ids_per_row`` are split across rows. Only split lists need their ``token``; it is null otherwise.
    """
    decoded = map(
        _decode_postings,
        packed_postings["postings"].to_pylist(),
        packed_postings["n"].to_pylist(),
    )
    ids, tokens = map(np.concatenate, zip(*decoded))
    order = np.argsort(tokens)
    starts = run_starts(tokens[order])
    counts = np.diff(starts, append=len(order))
    starts = starts[counts > 1]
    counts = counts[counts > 1]
    # Sort by minimum ID so the posting lists of one family are adjacent and compress much better.
    list_order = np.argsort(
        np.minimum.reduceat(
            ids[order[concat_ranges(starts, counts)]], np.cumsum(counts) - counts
        )
    )
    order = order[concat_ranges(starts[list_order], counts[list_order])]
    counts = counts[list_order]
    row_offsets = np.flatnonzero(
        concat_ranges(0 * counts, counts) % max_ids_per_row == 0
    )
    counts = np.repeat(counts, counts)[row_offsets]
    posting_lists = pa.ListArray.from_arrays(
        np.append(row_offsets, len(order)).astype(np.int32), ids[order]
    )
    row_tokens = pa.array(tokens[order[row_offsets]], mask=counts <= max_ids_per_row)
    return pa.table({"token": row_tokens, "count": counts, "holders": posting_lists})
