"""Conversions between Arrow string columns and flat NumPy arrays."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASES = "ACGT"
RESIDUES = "ACDEFGHIKLMNPQRSTVWY"


def encode(texts: pa.Array, alphabet: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode ASCII strings as a flat array of alphabet indices. Return the codes, start offsets and lengths.

    Encoding is case-insensitive. Characters outside ``alphabet`` map to ``len(alphabet)``. The same code is appended
    to each string as a separator, so no k-mer or codon spans two strings.
    """
    lookup = bytearray([len(alphabet)]) * 256
    for code, char in enumerate(alphabet):
        lookup[ord(char)] = lookup[ord(char.lower())] = code
    raw = texts.cast(pa.large_binary()).fill_null(b"")
    lengths = pc.binary_length(raw).to_numpy()
    codes = np.frombuffer(
        b"?".join([*raw.to_pylist(), b""]).translate(lookup), np.uint8
    )
    return codes, np.cumsum(lengths + 1) - lengths - 1, lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_string_array(chars: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split a flat array of ASCII codes into Arrow strings of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(lengths), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(chars))
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def slice_batch(
    batch: pa.RecordBatch,
    column: str,
    size: int,
    length_fn: Callable[[pa.Array], pa.Array] = pc.binary_length,
) -> Iterator[pa.RecordBatch]:
    """Yield slices holding about ``size`` bytes (or ``length_fn`` units) of ``column`` each, to bound memory use."""
    lengths = length_fn(batch[column]).fill_null(0).to_numpy().astype(np.int64)
    starts = run_starts((np.cumsum(lengths) - lengths) // size)
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)
