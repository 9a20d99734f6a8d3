"""In-memory set and graph algorithms for inputs that Spark has already reduced to a bounded size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from nearloci.kernels.arrays import RESIDUES, encode, run_starts


def distinct_kmers(residues: pa.Array, length: int) -> pa.Array:
    """Return each sequence's distinct k-mers of ``length`` standard residues, as sorted base-20 integers."""
    codes, starts, lengths = encode(residues, RESIDUES)
    n_windows = max(len(codes) - length + 1, 0)
    kmers = np.repeat(np.arange(len(starts)), lengths + 1)[:n_windows]
    is_standard = np.ones(n_windows, bool)
    for offset in range(length):
        shifted_codes = codes[offset : offset + n_windows]
        kmers = kmers * len(RESIDUES) + shifted_codes
        is_standard &= shifted_codes < len(RESIDUES)
    # Each k-mer is prefixed with its sequence index, so one sort groups by sequence and makes duplicates adjacent.
    kmers = np.sort(kmers[is_standard])
    sequence_idx, kmers = np.divmod(kmers[run_starts(kmers)], len(RESIDUES) ** length)
    return pa.ListArray.from_arrays(
        np.searchsorted(sequence_idx, np.arange(len(starts) + 1)).astype(np.int32),
        kmers,
    )


def label_components(edges: pa.Table) -> pa.Table:
    """Label each ``node`` of the edges ``a`` to ``b`` with its connected ``component``, by hooking and pointer jumping."""
    encoded = (
        pa.chunked_array([*edges["a"].chunks, *edges["b"].chunks])
        .combine_chunks()
        .dictionary_encode()
    )
    a, b = encoded.indices.to_numpy().reshape(2, -1)
    root = np.arange(len(encoded.dictionary))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.table(
        {"node": encoded.dictionary, "component": encoded.dictionary.take(root)}
    )


def membership(sets: pa.ChunkedArray) -> tuple[list[str], np.ndarray]:
    """Return the sorted distinct names in a column of sets and a boolean set-by-name membership matrix."""
    lists = sets.combine_chunks()
    encoded = lists.flatten().dictionary_encode()
    names = encoded.dictionary.to_pylist()
    matrix = np.zeros((len(lists), len(names)), bool)
    matrix[lists.value_parent_indices().to_numpy(), encoded.indices.to_numpy()] = True
    return sorted(names), matrix[:, sorted(range(len(names)), key=names.__getitem__)]


def closed_supersets(
    sets: pa.Table, after: str, min_support: int
) -> Iterator[tuple[list[str], int]]:
    """Yield the frequent closed itemsets that extend the intersection of ``sets`` with names sorting after ``after``."""
    names, matrix = membership(sets["gene_set"])
    weights = sets["n_clusters"].to_numpy()
    stack = [(np.arange(sets.num_rows), names.index(after))]
    while stack:
        rows, last_item = stack.pop()
        submatrix = matrix[rows]
        support = weights[rows] @ submatrix
        shared = submatrix.all(axis=0)
        for item in (
            last_item
            + 1
            + np.flatnonzero(((support >= min_support) & ~shared)[last_item + 1 :])
        ):
            closure = submatrix[submatrix[:, item]].all(axis=0)
            if (closure[:item] == shared[:item]).all():
                yield [names[member] for member in np.flatnonzero(closure)], int(
                    support[item]
                )
                stack.append((rows[submatrix[:, item]], item))


def nearest_sets(sets: pa.Table) -> pa.Table:
    """Find the nearest ``neighbor`` of each ``genome`` in the table by Jaccard similarity of ``gene_set``."""
    sets = sets.sort_by("genome")
    matrix = membership(sets["gene_set"])[1].astype(np.float64)
    n_shared = matrix @ matrix.T
    similarity = n_shared / (
        np.add.outer(n_shared.diagonal(), n_shared.diagonal()) - n_shared
    )
    np.fill_diagonal(similarity, 0)
    nearest = sets["genome"].take(similarity.argmax(axis=1))
    return pa.table(
        {
            "genome": sets["genome"],
            "neighbor": nearest,
            "similarity": similarity.max(axis=1),
        }
    )
