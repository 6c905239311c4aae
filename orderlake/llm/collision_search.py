"""Approximate nearest neighbours by collision counting.

Vectors are projected on random directions, and each direction keeps its values sorted. Around a query's
own value a window opens on every direction; a vector inside it collides with the query. When the windows
widen, which rehashes everything without moving it, near vectors collide on most directions first. Those
over a collision threshold are verified by their true distance. The search ends when the windows' radius
reaches the distance of the k-th nearest vector found.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.vector_blocks import Index, search_in_blocks, usable_vectors

#: Window width per unit of radius. A vector at that radius falls into it with probability 0.83.
WIDTH = 2.719


def build_index(vectors: np.ndarray, ids: np.ndarray, k: int, directions: int, threshold: int, growth: float) -> Index:
    """Sorted projections of a block; ``ids`` ascend."""
    axes = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], directions))
    projected = vectors @ axes
    order = np.argsort(projected, axis=0, kind="stable").T.astype(np.int32)
    values = np.take_along_axis(projected.T, order, axis=1)
    first_radius = float(projected.std()) / 8 or 1.0

    def nearest(query: np.ndarray, query_id: int) -> tuple[np.ndarray, np.ndarray]:
        center = query @ axes
        low = high = np.array([np.searchsorted(v, c) for v, c in zip(values, center)])
        collisions = np.zeros(len(ids), np.int32)
        distances = np.full(len(ids), np.inf)
        verified = ids == query_id
        radius = first_radius
        while True:
            half = radius * WIDTH / 2
            wider_low = np.array([np.searchsorted(v, c - half) for v, c in zip(values, center)])
            wider_high = np.array([np.searchsorted(v, c + half, "right") for v, c in zip(values, center)])
            opened = [o[a:b] for o, a, b in zip(order, wider_low, low)]
            opened += [o[a:b] for o, a, b in zip(order, high, wider_high)]
            collisions += np.bincount(np.concatenate(opened), minlength=len(ids)).astype(np.int32)
            low, high = wider_low, wider_high
            fresh = np.flatnonzero((collisions >= threshold) & ~verified)
            distances[fresh] = np.sqrt(((vectors[fresh] - query) ** 2).sum(axis=1))
            verified[fresh] = True
            if verified.all() or (distances <= radius).sum() >= k:
                candidates = np.flatnonzero(verified & (ids != query_id))
                best = candidates[np.lexsort((ids[candidates], distances[candidates]))[:k]]
                return ids[best], distances[best]
            radius *= growth

    return nearest


def nearest_neighbours(
    vectors: DataFrame, every: int = 100, k: int = 10, directions: int = 60, threshold: int = 42, growth: float = 1.3
) -> DataFrame:
    """The ``k`` nearest vectors of each whose ``vec_id`` is divisible by ``every``.

    Returns ``query_id, rank, vec_id, score`` (Euclidean distance). Vectors that are null, zero or hold a
    null or non-finite component take no part. A vector within the radius passes the threshold with a
    probability of 0.99, so some near ones can be missed; the distances themselves are exact.
    """
    rows = usable_vectors(vectors, keep_zero=False)
    queries = rows.filter(F.col("vec_id") % every == 0)
    build = lambda block, ids: build_index(block, ids, k, directions, threshold, growth)
    return search_in_blocks(rows, queries, build, k, "double", highest_first=False)
