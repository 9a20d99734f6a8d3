import pytest

from nearloci.kernels import orfs
from nearloci.operators import (
    components,
    itemsets,
    joins,
    library,
    ordered,
    proximity,
    regions,
    rescue,
    tiles,
)
from nearloci.sources import named_files


def shrink_limits(monkeypatch: pytest.MonkeyPatch) -> None:
    """Lower every size limit so that small inputs exercise the code paths for very large groups."""
    monkeypatch.setattr(ordered, "BLOCK_WIDTH", 7)
    monkeypatch.setattr(proximity, "MAX_BLOCK_ROWS", 4)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    monkeypatch.setattr(joins, "BLOCK_ROWS", 2)
    monkeypatch.setattr(tiles, "MAX_WHOLE_BASES", 600)
    monkeypatch.setattr(tiles, "MARGIN_BASES", 150)
    monkeypatch.setattr(tiles, "MARGINS_PER_TILE", 2)
    monkeypatch.setattr(regions, "CHUNK_BASES", 50)
    monkeypatch.setattr(regions, "MAX_UNCHUNKED_BASES", 600)
    monkeypatch.setattr(regions, "MAX_GATHERED_BYTES", 2000)
    monkeypatch.setattr(regions, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(library, "MAX_BROADCAST_POSITIONS", 40)
    monkeypatch.setattr(library, "SLAB_RESIDUES", 700)
    monkeypatch.setattr(orfs, "SLAB_BASES", 2000)
    monkeypatch.setattr(components, "MAX_EDGES_IN_ONE_TASK", 10)
    monkeypatch.setattr(itemsets, "MAX_SETS_IN_ONE_TASK", 12)
    monkeypatch.setattr(named_files, "RANGE_BYTES", 300)
    monkeypatch.setattr(rescue, "TILE_BASES", 70)
