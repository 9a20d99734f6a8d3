"""Column-wise construction of a string collection's Burrows-Wheeler transform and longest common prefix (LCP) array.

Each round reads one more symbol from each string, right to left, and inserts the suffix that starts there. Between
rounds the partial index is spilled to a single file, which is written and read once, sequentially (Bauer, Cox and
Rosone, "Lightweight algorithms for constructing and inverting the BWT of string collections", 2013; Cox, Garofalo,
Rosone and Sciortino, "Lightweight LCP construction for very large collections of strings", 2016). A round sorts only
its new symbols and merges them in. Its cost is still proportional to the size of the whole index, so the algorithm is
best suited to many short strings.
"""

import uuid
from dataclasses import dataclass

import numpy as np

from nearloci.storage import TaskFolder

PREFIX_TYPE = np.dtype(np.uint16)

_ROW_BITS = 32
_ROW_MASK = (1 << _ROW_BITS) - 1


@dataclass(frozen=True)
class CollectionIndex:
    """BWT and LCP index with one row per suffix, including empty suffixes, in sorted order.

    Attributes:
        transform: the symbol preceding each suffix; undefined for suffixes that span a whole string.
        common_prefixes: the LCP length of each suffix and the suffix in the previous row.
        by_symbol: the rows of all proper suffixes, sorted by BWT symbol and then by row.
        lengths: the length of each string.
        end_rows: the row of each string's empty suffix.
    """

    transform: np.ndarray
    common_prefixes: np.ndarray
    by_symbol: np.ndarray
    lengths: np.ndarray
    end_rows: np.ndarray

    def suffix_array(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the string id and offset of each row's suffix by following the LF mapping from each string's end."""
        lf_mapping = np.zeros(len(self.transform), np.int32)
        lf_mapping[self.by_symbol] = len(self.lengths) + np.arange(len(self.by_symbol))
        string_ids, offsets = np.empty((2, len(self.transform)), np.int32)
        active_ids = np.arange(len(self.lengths))
        rows = self.end_rows
        remaining = self.lengths
        while len(active_ids):
            string_ids[rows], offsets[rows] = active_ids, remaining
            is_active = remaining > 0
            active_ids = active_ids[is_active]
            rows = lf_mapping[rows[is_active]]
            remaining = remaining[is_active] - 1
        return string_ids, offsets


class _RoundFile:
    """Spill file that holds the partial index between rounds."""

    def __init__(self, folder: TaskFolder, *arrays: np.ndarray):
        self._files = folder.files
        self._path = f"{folder.path}/{uuid.uuid4().hex}"
        self._layout = [(array.nbytes, array.dtype) for array in arrays]
        with self._files.open_output_stream(self._path, compression=None) as stream:
            stream.writelines(array.view(np.uint8).data for array in arrays)

    def consume(self) -> list[np.ndarray]:
        with self._files.open_input_stream(self._path, compression=None) as stream:
            arrays = [
                np.frombuffer(stream.read_buffer(n_bytes), dtype)
                for n_bytes, dtype in self._layout
            ]
        self._files.delete_file(self._path)
        return arrays


def build_index(
    symbols: np.ndarray, lengths: np.ndarray, folder: TaskFolder
) -> CollectionIndex:
    """Index one or more strings, spilling to ``folder``. ``symbols`` holds them concatenated, as 31-bit integers.

    A string becomes active when the rounds reach its last column, so all strings finish in the final round. This avoids
    reserving a symbol as an end marker.
    """
    starts = np.cumsum(lengths) - lengths
    preceding = np.append(0, symbols).astype(np.int32)
    longest_first = np.argsort(-lengths, kind="stable")

    # ``lcp`` is padded with a trailing zero so that every row has a successor. ``occurrences`` holds packed
    # (symbol, row) pairs in sorted order. An entry's position counts all smaller symbols plus the equal symbols in
    # earlier rows, which is the rank of its extended suffix.
    spill_file = _RoundFile(
        folder, np.zeros(0, np.int32), np.zeros(1, PREFIX_TYPE), np.zeros(0, np.int64)
    )
    ranks = string_ids = np.zeros(0, np.intp)
    for column in range(lengths.max(), -1, -1):
        bwt, lcp, occurrences = spill_file.consume()
        lcp_previous, lcp_next = _extend_common_prefixes(occurrences, lcp, ranks)

        # Empty suffixes sort first, in the order in which their strings became active.
        n_active = np.count_nonzero(lengths >= column)
        empty_rows = np.arange(len(ranks), n_active)
        extended_rows = n_active + ranks
        rows = np.concatenate([empty_rows, extended_rows])
        string_ids = np.concatenate([longest_first[empty_rows], string_ids])
        new_symbols = preceding[starts[string_ids] + column]

        is_old = _complement_mask(rows, len(bwt) + n_active + 1)
        bwt = _merge_by_mask(bwt, is_old[:-1], new_symbols)
        lcp = _merge_by_mask(lcp, is_old, 0)
        lcp[extended_rows], lcp[extended_rows + 1] = lcp_previous, lcp_next
        n_old_between = np.diff(rows, prepend=-1, append=len(is_old)) - 1
        row_shifts = np.repeat(np.arange(n_active + 1, dtype=np.int32), n_old_between)
        occurrences = occurrences + row_shifts.take(occurrences & _ROW_MASK)
        if column:
            entries = new_symbols.astype(np.int64) << _ROW_BITS | rows
            order = entries.argsort()
            ranks = occurrences.searchsorted(entries[order]) + np.arange(n_active)
            string_ids = string_ids[order]
            occurrences = _merge_by_mask(
                occurrences, _complement_mask(ranks, len(bwt)), entries[order]
            )
            spill_file = _RoundFile(folder, bwt, lcp, occurrences)

    return CollectionIndex(
        bwt, lcp[:-1], occurrences & _ROW_MASK, lengths, np.argsort(longest_first)
    )


def _complement_mask(indices: np.ndarray, size: int) -> np.ndarray:
    mask = np.ones(size, bool)
    mask[indices] = False
    return mask


def _merge_by_mask(
    old: np.ndarray, is_old: np.ndarray, new: np.ndarray | int
) -> np.ndarray:
    merged = np.empty(len(is_old), old.dtype)
    merged[is_old], merged[~is_old] = old, new
    return merged


def _extend_common_prefixes(
    occurrences: np.ndarray, lcp: np.ndarray, ranks: np.ndarray
) -> list[np.ndarray]:
    """Return the LCP lengths of the extended suffixes at ``ranks`` with their predecessors and with their successors.

    A suffix is extended by prepending its BWT symbol, so its neighbours come from the nearest rows with the same
    symbol. The LCP is one plus the minimum LCP of the rows in between, found by a range minimum query over windows of
    doubling width.
    """
    positions = np.concatenate([ranks, ranks + 1])
    previous = occurrences.take(positions - 1, mode="clip")
    current = occurrences.take(positions, mode="clip")
    pairs = np.flatnonzero(
        (previous < current) & (previous >> _ROW_BITS == current >> _ROW_BITS)
    )
    starts = (previous[pairs] & _ROW_MASK) + 1
    ends = (current[pairs] & _ROW_MASK) + 1

    extended_lcp = np.zeros(len(positions), PREFIX_TYPE)
    window_minima = lcp
    width = 1
    while len(pairs):
        min_lcp = np.minimum(window_minima[starts], window_minima[ends - width])
        extended_lcp[pairs] = min_lcp + 1
        unresolved = np.flatnonzero((min_lcp > 0) & (ends - starts > 2 * width))
        pairs = pairs[unresolved]
        starts = starts[unresolved]
        ends = ends[unresolved]
        window_minima = np.minimum(window_minima[:-width], window_minima[width:])
        width = 2 * width
    return np.split(extended_lcp, 2)
