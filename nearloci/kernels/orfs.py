"""Find open reading frames (ORFs) in batches of scaffold tiles."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from nearloci.kernels.arrays import (
    BASES,
    encode,
    concat_ranges,
    slice_batch,
    to_string_array,
)
from nearloci.kernels.codons import AMINO_ACID, Frame, open_reading_frames, six_frames

SLAB_BASES = 500_000
UPSTREAM_BASES = 20

_LETTERS = np.frombuffer(f"{BASES}N".encode(), np.uint8)


def _extract_residues(frame: Frame, first: np.ndarray, last: np.ndarray) -> pa.Array:
    return to_string_array(
        AMINO_ACID.take(frame.codons.take(concat_ranges(first, last - first + 1))),
        last - first + 1,
    )


def _extract_bases(frame: Frame, first: np.ndarray, last: np.ndarray) -> pa.Array:
    lengths = 3 * (last - first + 1)
    return to_string_array(
        _LETTERS.take(
            frame.bases.take(concat_ranges(frame.shift + 3 * first, lengths))
        ),
        lengths,
    )


def _extract_upstream(frame: Frame, first: np.ndarray, last: np.ndarray) -> pa.Array:
    return to_string_array(
        _LETTERS.take(frame.upstream(first, UPSTREAM_BASES)).ravel(),
        np.full(len(last), UPSTREAM_BASES),
    )


SEQUENCE_COLUMNS = {
    "residues": _extract_residues,
    "bases": _extract_bases,
    "upstream": _extract_upstream,
}


def build_orf_table(
    frame: Frame, first: np.ndarray, last: np.ndarray, sequences: Sequence[str]
) -> pa.Table:
    """Build a table with each codon range's batch offset, length, strand and requested ``SEQUENCE_COLUMNS``."""
    return pa.table(
        {
            "at": frame.leftmost_base(first, last),
            "length": 3 * (last - first + 1),
            "strand": np.full(len(first), frame.strand, np.int32),
            **{name: SEQUENCE_COLUMNS[name](frame, first, last) for name in sequences},
        }
    )


def map_to_scaffolds(
    orfs: pa.Table, tiles: pa.RecordBatch, tile_starts: np.ndarray
) -> pa.Table:
    """Keep the ORFs that start in their tile's owned range, adding scaffold coordinates and rank within the tile."""
    orfs = orfs.sort_by(
        [("at", "ascending"), ("length", "ascending"), ("strand", "ascending")]
    )
    offsets = orfs["at"].to_numpy()
    tile = np.searchsorted(tile_starts, offsets, "right") - 1
    start_pos = offsets - tile_starts[tile] + tiles["first_pos"].to_numpy()[tile]
    is_owned = (start_pos >= tiles["own_from"].to_numpy()[tile]) & (
        start_pos <= tiles["own_to"].to_numpy()[tile]
    )
    orfs, tile, start_pos = orfs.filter(is_owned), tile[is_owned], start_pos[is_owned]
    passthrough = tiles.drop_columns(["bases", "first_pos", "own_from", "own_to"]).take(
        tile
    )
    return pa.table(
        {
            **dict(zip(passthrough.column_names, passthrough.columns)),
            "rank": np.arange(len(tile)) - np.searchsorted(tile, tile) + 1,
            "start_pos": start_pos,
            "end_pos": start_pos + orfs["length"].to_numpy() - 1,
            **{name: orfs[name] for name in orfs.column_names[2:]},
        }
    )


def find_orfs(
    batches: Iterator[pa.RecordBatch], min_bases: int, sequences: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tiles in slice_batch(batch, "bases", SLAB_BASES):
            bases, tile_starts, _ = encode(tiles["bases"], BASES)
            tables = [
                build_orf_table(
                    frame, *open_reading_frames(frame, min_bases), sequences
                )
                for frame in six_frames(bases)
            ]
            yield from map_to_scaffolds(
                pa.concat_tables(tables), tiles, tile_starts
            ).to_batches()
