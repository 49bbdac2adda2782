"""Brute-force references for the spatial operators (small inputs only)."""

from __future__ import annotations

import numpy as np

R = 6_371_000.0


def haversine_matrix(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    p = np.radians(lat)[:, None]
    q = np.radians(lat)[None, :]
    dlat = q - p
    dlon = np.radians(lon)[None, :] - np.radians(lon)[:, None]
    h = np.sin(dlat / 2) ** 2 + np.cos(p) * np.cos(q) * np.sin(dlon / 2) ** 2
    return 2 * R * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def greedy_complete_linkage(dist: np.ndarray, threshold: float) -> list[frozenset[int]]:
    """Repeatedly merge the two clusters with the smallest farthest pair while under threshold."""
    n = len(dist)
    d = dist.astype(float).copy()
    np.fill_diagonal(d, np.inf)
    members = {i: {i} for i in range(n)}
    alive = np.ones(n, dtype=bool)
    while True:
        masked = np.where(alive[:, None] & alive[None, :], d, np.inf)
        k = int(np.argmin(masked))
        i, j = divmod(k, n)
        if not masked[i, j] < threshold:
            break
        merged = np.maximum(d[i], d[j])
        d[i, :] = merged
        d[:, i] = merged
        d[i, i] = np.inf
        alive[j] = False
        members[i] |= members.pop(j)
    return [frozenset(m) for m in members.values()]
