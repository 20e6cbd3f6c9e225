"""The exact nearest entry of a small codebook, by slicing and intersecting bitmasks.

For each dimension the entries' coordinates are sorted, and each place in that order carries a mask
of the entries before it. The entries within a radius of a vector in one dimension are then the
difference of two masks, and those within it in all dimensions are the intersection of these. The
radius is the distance to an entry near the vector's first coordinate, so the nearest entry is
always among the few that remain.
"""

from __future__ import annotations

import numpy as np

MOST_ENTRIES = 64  # bits of a mask


def nearest_entries(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of each vector's nearest entry; equal distances go to the lower index."""
    if not 0 < len(entries) <= MOST_ENTRIES:
        raise ValueError(f"a codebook holds 1 to {MOST_ENTRIES} entries")
    order = np.argsort(entries, axis=0, kind="stable")
    places = np.minimum(np.searchsorted(entries[order[:, 0], 0], vectors[:, 0]), len(entries) - 1)
    best = order[places, 0]
    error = _distance(vectors, entries[best])
    radius = np.ceil(np.sqrt(error.astype(np.float64))).astype(np.int64) + 1
    near = np.full(len(vectors), np.uint64(2**64 - 1))
    for d in range(entries.shape[1]):
        before = np.zeros(len(entries) + 1, np.uint64)
        before[1:] = np.bitwise_or.accumulate(np.uint64(1) << order[:, d].astype(np.uint64))
        coordinates = entries[order[:, d], d]
        until = before[np.searchsorted(coordinates, vectors[:, d] + radius, "right")]
        near &= until & ~before[np.searchsorted(coordinates, vectors[:, d] - radius, "left")]
    for entry in range(len(entries)):
        rows = np.nonzero(near >> np.uint64(entry) & np.uint64(1))[0]
        distance = _distance(vectors[rows], entries[entry])
        closer = (distance < error[rows]) | ((distance == error[rows]) & (entry < best[rows]))
        best[rows[closer]], error[rows[closer]] = entry, distance[closer]
    return best, error


def _distance(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((vectors - entries) ** 2).sum(axis=1)
