"""Task-local helpers for cosine similarity, random-hyperplane LSH and sliding-window neighbour search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SKETCH_BITS = 256
CODE_BITS = 64
SKETCH_TOLERANCE = 6
FALSE_NEGATIVE_RATE = 1e-4


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length, non-zero vectors to a float64 matrix with L2-normalized rows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def random_hashes(
    units: np.ndarray, passes: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each unit vector with random hyperplanes, returning a packed bit sketch and one hash code per pass.

    Codes are 64-bit integers that sort in lexicographic bit order, with the first hyperplane most significant.
    """
    normals = np.random.default_rng(seed).standard_normal(
        (SKETCH_BITS + passes * CODE_BITS, units.shape[1])
    )
    sketches, codes = np.split(
        np.packbits(units @ normals.T > 0, axis=1), [SKETCH_BITS // 8], axis=1
    )
    unsigned = np.ascontiguousarray(codes).view(">u8").astype(np.uint64)
    return sketches, (unsigned ^ np.uint64(1 << 63)).view(np.int64)


def sketch_radius(cosine: float) -> float:
    """Return a high-probability upper bound on the Hamming distance between sketches at this cosine similarity."""
    mismatch_prob = np.arccos(cosine) / np.pi
    return (
        SKETCH_BITS * mismatch_prob
        + SKETCH_TOLERANCE * np.sqrt(SKETCH_BITS * mismatch_prob * (1 - mismatch_prob))
        + 1
    )


def prefix_bits(cosine: float, passes: int) -> int:
    """Return the longest hash prefix length that meets ``FALSE_NEGATIVE_RATE`` over all passes at this similarity."""
    match_prob = 1 - np.arccos(cosine) / np.pi
    return max(
        bits
        for bits in range(CODE_BITS + 1)
        if (1 - match_prob**bits) ** passes <= FALSE_NEGATIVE_RATE
    )


def find_close_neighbours(
    sketches: np.ndarray, groups: np.ndarray, window: int, radius: float
) -> Iterator[np.ndarray]:
    """For each row offset up to ``window``, yield the same-group index pairs within Hamming distance ``radius``."""
    for offset in range(1, min(window + 1, len(groups))):
        distances = np.bitwise_count(sketches[offset:] ^ sketches[:-offset]).sum(axis=1)
        left_indices = np.flatnonzero(
            (distances <= radius) & (groups[offset:] == groups[:-offset])
        )
        yield np.stack([left_indices, left_indices + offset])


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map each zero-based node id to the smallest id in its connected component, given edges (src, dst)."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
