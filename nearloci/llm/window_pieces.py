"""Split texts into pieces so that equal windows share a shard, and find the duplicate windows within a shard.

A window's *anchor* is the fixed-length substring whose leading bytes have the minimum hash (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003), and its *slack* is the remainder. Consecutive windows that share an anchor form a *piece*.
Equal windows have equal anchors at the same offset.
"""

from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from nearloci.kernels.arrays import concat_ranges, run_starts
from nearloci.llm.collection_bwt import build_index
from nearloci.llm.documents import word_blocks
from nearloci.storage import TaskFolder

SYMBOL_BYTES = 8
MAX_WINDOW = 1 << 15
WINDOWS_AT_ONCE = 1 << 14

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Window:
    """A sliding window of ``size`` UTF-8 bytes or words. Words are split on ASCII whitespace and hashed to 32 bits."""

    size: int
    unit: Literal["bytes", "words"] = "bytes"

    def __post_init__(self) -> None:
        if not 1 <= self.size <= MAX_WINDOW or self.unit not in ("bytes", "words"):
            raise ValueError(f"A window must have 1 to {MAX_WINDOW} bytes or words.")

    @property
    def unit_bytes(self) -> int:
        return 1 if self.unit == "bytes" else 4

    def encode(self, text: bytes) -> bytes:
        """Encode the text at a fixed width of ``unit_bytes`` per unit."""
        if self.unit == "bytes":
            return text
        hashes = (
            np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
            for words in word_blocks(text)
        )
        return b"".join(block.astype(np.uint32).tobytes() for block in hashes)

    def slack(self, anchor_share: float) -> int:
        """Return the number of units outside an anchor covering ``anchor_share``, rounded down to whole symbols."""
        units_per_symbol = SYMBOL_BYTES // self.unit_bytes
        return (
            int(self.size * (1 - anchor_share)) // units_per_symbol * units_per_symbol
        )


class Pieces(NamedTuple):
    """Pieces as parallel arrays, with their text index and with offsets and lengths in window units.

    Consecutive identical pieces are collapsed into one entry whose ``reach`` spans the whole run.
    """

    text_no: np.ndarray
    start: np.ndarray
    size: np.ndarray
    reach: np.ndarray
    anchor_at: np.ndarray
    anchor: np.ndarray
    digest: np.ndarray


def split_into_pieces(
    texts: list[bytes], window: Window, slack: int, seed: int
) -> Pieces:
    """Split encoded texts, each at least one window long, into pieces. Hash anchors and contents with ``seed``."""
    width = window.unit_bytes
    buffer = b"".join([*texts, bytes(SYMBOL_BYTES)])
    text_ends = np.cumsum([len(text) // width for text in texts])
    text_starts = np.append(0, text_ends[:-1])
    changes, anchors = _find_anchor_changes(buffer, window, slack)

    starts = np.union1d(changes, text_starts)
    text_no = text_ends.searchsorted(starts, "right")
    sizes = (
        np.minimum(
            np.append(starts[1:], text_ends[-1]) + window.size - 1, text_ends[text_no]
        )
        - starts
    )
    starts, text_no, sizes = (
        values[sizes >= window.size] for values in (starts, text_no, sizes)
    )
    anchors = anchors[changes.searchsorted(starts, "right") - 1]

    def hash_spans(offsets: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        bounds = zip((offsets * width).tolist(), ((offsets + lengths) * width).tolist())
        return np.array(
            [xxhash.xxh3_64_intdigest(buffer[a:b], seed) for a, b in bounds], np.uint64
        ).view(np.int64)

    content_hashes = hash_spans(starts, sizes)
    keep_idx = np.union1d(run_starts(content_hashes), run_starts(text_no))
    reach = np.maximum.reduceat(starts + sizes, keep_idx) - starts[keep_idx]
    span_fields = (
        (starts - text_starts[text_no])[keep_idx],
        sizes[keep_idx],
        reach,
        (anchors - starts)[keep_idx],
    )
    hash_fields = (
        hash_spans(anchors[keep_idx], window.size - slack),
        content_hashes[keep_idx],
    )
    return Pieces(text_no[keep_idx], *np.array(span_fields, np.int32), *hash_fields)


def _read_symbols(buffer: bytes, step: int = 1) -> np.ndarray:
    """View the buffer as little-endian integers of ``SYMBOL_BYTES`` bytes, with a stride of ``step`` bytes."""
    return np.ndarray(
        (len(buffer) - SYMBOL_BYTES) // step + 1, "<u8", buffer, strides=step
    )


def _find_anchor_changes(
    buffer: bytes, window: Window, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor changes, and the new anchor offsets. Ties use the leftmost anchor."""
    prefixes = _read_symbols(buffer, window.unit_bytes)
    offsets = np.arange(WINDOWS_AT_ONCE + slack, dtype=np.uint32)
    anchor_mask = np.uint64(
        (1 << 8 * min((window.size - slack) * window.unit_bytes, SYMBOL_BYTES)) - 1
    )
    n_windows = len(prefixes) - window.size
    blocks = []
    for start in range(0, n_windows, WINDOWS_AT_ONCE):
        hashes = (
            prefixes[start : min(start + WINDOWS_AT_ONCE, n_windows) + slack]
            & anchor_mask
        ) * _HASH_MULTIPLIER
        rolling_min = (hashes >> np.uint64(48)).astype(np.uint32) << 16 | offsets[
            : len(hashes)
        ]
        covered = 1
        while covered <= slack:
            step = min(covered, slack + 1 - covered)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered = covered + step
        changes = run_starts(rolling_min)
        blocks.append(start + np.array([changes, rolling_min[changes] & 0xFFFF]))
    changes, anchors = np.concatenate(blocks, axis=1)
    return changes[run_starts(anchors)], anchors[run_starts(anchors)]


def find_duplicate_windows(
    pieces: pa.Table, window: Window, slack: int, folder: TaskFolder
) -> list[np.ndarray]:
    """Return the row, start and end of each run of windows that occur more than once among the pieces.

    Each piece has an ``anchor``, an ``anchor_at`` offset and its ``text`` without the anchor. ``is_repeated`` marks
    known duplicates. Equal windows are aligned on their anchor, so the index encodes the anchor as one symbol and each
    ``SYMBOL_BYTES`` block outward from it as another. A window is then a suffix's leading symbols plus *boundary bytes*
    on both sides. Two windows are equal if their common prefix covers those symbols and their boundary bytes match.
    """
    width = window.unit_bytes
    padding = bytes(SYMBOL_BYTES)
    symbols_at = _read_symbols(
        b"".join([padding, *pieces["text"].to_pylist(), padding])
    )
    n_bytes = pc.binary_length(pieces["text"]).to_numpy()
    n_left = pieces["anchor_at"].to_numpy() * width
    is_repeated = pieces["is_repeated"].to_numpy()
    anchor_offsets = SYMBOL_BYTES + np.cumsum(n_bytes) - n_bytes + n_left
    n_before = n_left // SYMBOL_BYTES

    lengths = n_before + 1 + (n_bytes - n_left) // SYMBOL_BYTES
    steps = concat_ranges(-n_before, lengths)
    values = symbols_at[
        np.repeat(anchor_offsets, lengths) + SYMBOL_BYTES * (steps - (steps > 0))
    ]
    symbols = np.unique(values, return_inverse=True)[1]
    symbols[steps == 0] = (
        len(symbols) + np.unique(pieces["anchor"].to_numpy(), return_inverse=True)[1]
    )
    index = build_index(symbols, lengths, folder)

    piece_ids, offsets = index.suffix_array()
    rows = np.flatnonzero(offsets <= n_before[piece_ids])
    piece_ids = piece_ids[rows]
    n_whole = slack * width // SYMBOL_BYTES
    aligned_starts = n_left[piece_ids] % SYMBOL_BYTES + SYMBOL_BYTES * offsets[rows]
    max_starts = (n_bytes - slack * width)[piece_ids]
    suffix_pos = (anchor_offsets - n_left)[piece_ids] + aligned_starts
    unaligned_groups, aligned_groups = (
        np.cumsum(index.common_prefixes < n)[rows] for n in (n_whole, n_whole + 1)
    )

    is_duplicate = np.zeros((len(pieces), slack + 3), bool)
    for n_leading in range(0, SYMBOL_BYTES, width):
        idx = np.flatnonzero(
            (aligned_starts >= n_leading) & (aligned_starts - n_leading <= max_starts)
        )
        if n_leading:
            before = symbols_at[suffix_pos[idx] - SYMBOL_BYTES] >> np.uint64(
                8 * (SYMBOL_BYTES - n_leading)
            )
            after = symbols_at[
                suffix_pos[idx] + SYMBOL_BYTES * (n_whole - 1)
            ] << np.uint64(8 * n_leading)
            idx = idx[
                _flag_duplicates(
                    unaligned_groups[idx], before | after, is_repeated[piece_ids[idx]]
                )
            ]
        else:
            idx = idx[
                _flag_duplicates(
                    aligned_groups[idx],
                    np.zeros(len(idx), np.uint8),
                    is_repeated[piece_ids[idx]],
                )
            ]
        is_duplicate[piece_ids[idx], (aligned_starts[idx] - n_leading) // width + 1] = (
            True
        )

    run_rows, run_bounds = np.nonzero(np.diff(is_duplicate, axis=1))
    return [run_rows[::2], run_bounds[::2], run_bounds[1::2] + window.size - 1]


def _flag_duplicates(
    groups: np.ndarray, boundary_bytes: np.ndarray, is_repeated: np.ndarray
) -> np.ndarray:
    """Flag windows, given in index order, that are known duplicates or match another's group and boundary bytes."""
    group_starts = run_starts(groups)
    sizes = np.diff(group_starts, append=len(groups))
    idx = np.flatnonzero(
        np.repeat(
            (sizes > 1) & ~np.logical_and.reduceat(is_repeated, group_starts), sizes
        )
    )
    idx = idx[np.lexsort((boundary_bytes[idx], groups[idx]))]
    is_same = (groups[idx[1:]] == groups[idx[:-1]]) & (
        boundary_bytes[idx[1:]] == boundary_bytes[idx[:-1]]
    )
    is_duplicate = is_repeated.copy()
    is_duplicate[idx[1:][is_same]] = is_duplicate[idx[:-1][is_same]] = True
    return is_duplicate
