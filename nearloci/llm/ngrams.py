"""Hashed character n-gram features for text models."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

PIECE_CHARS = 1 << 15
# Fibonacci hashing constant (2**32 / golden ratio): multiplying by it mixes the input into the high bits.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def code_points(text: str) -> Iterator[np.ndarray]:
    """Yield code points in bounded chunks, padding the text with spaces to mark the first and last word boundaries."""
    padded = f" {text} "
    for start in range(0, len(padded), PIECE_CHARS):
        yield np.frombuffer(
            padded[start : start + PIECE_CHARS].encode("utf-32-le"), np.uint32
        )


def ngram_hashes(
    chunks: Iterable[np.ndarray], orders: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield 32-bit hashes of the n-grams ending in each chunk, for each n in ``orders``. Use the hashes' high bits."""
    overlap = np.zeros(0, np.uint32)
    for chunk in chunks:
        codes = np.concatenate([overlap, chunk])
        hashes_by_order = [codes * HASH_MULTIPLIER]
        for offset in range(1, max(orders)):
            prefix_hashes = hashes_by_order[-1][:-1]
            hashes_by_order.append(
                (prefix_hashes ^ (prefix_hashes >> 15) ^ codes[offset:])
                * HASH_MULTIPLIER
            )
        yield np.concatenate(
            [
                hashes_by_order[order - 1][max(len(overlap) - order + 1, 0) :]
                for order in orders
            ]
        )
        overlap = codes[max(len(codes) - max(orders) + 1, 0) :]
