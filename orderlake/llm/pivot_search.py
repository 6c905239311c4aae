"""Exact search for the highest inner products with a pivot-distance index.

Adding one component makes all vectors equally long, and then the highest inner product belongs to the
nearest vector. Vectors are keyed by their nearest pivot and the distance to it. By the triangle
inequality only those can be within a radius of the query whose distance to a pivot differs from the
query's by no more, an annulus that two binary searches find. The annuli widen until they hold enough
vectors; the distance of the k-th best is then a radius beyond which nothing can matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.staging import staged
from orderlake.llm.vector_blocks import Index, search_blocks, usable_vectors


def _pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each next one is the farthest from those chosen."""
    chosen = [0]
    distances = np.full(len(vectors), np.inf)
    while len(chosen) < min(count, len(vectors)):
        distances = np.minimum(distances, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(distances.argmax()))
    return vectors[chosen]


def build_index(vectors: np.ndarray, ids: np.ndarray, k: int, pivots: int) -> Index:
    """Annuli of a block of integer vectors; ``ids`` ascend."""
    squares = (vectors.astype(np.float64) ** 2).sum(axis=1)
    longest = squares.max(initial=0.0)
    lifted = np.column_stack([vectors.astype(np.float64), np.sqrt(longest - squares)])
    centres = _pivots(lifted, pivots)
    to_centres = np.stack([np.sqrt(((lifted - c) ** 2).sum(axis=1)) for c in centres], axis=1)
    owner = to_centres.argmin(axis=1)
    distance = to_centres[np.arange(len(ids)), owner]
    order = np.lexsort((distance, owner))
    rings = [order[owner[order] == p] for p in range(len(centres))]
    radii = [distance[r] for r in rings]
    exact_in_double = longest < 2**52

    def highest(query: np.ndarray, query_id: int) -> tuple[np.ndarray, np.ndarray]:
        length = float((query.astype(np.float64) ** 2).sum())
        at = np.sqrt(((centres - np.append(query.astype(np.float64), 0.0)) ** 2).sum(axis=1))
        slack = 1e-6 * (1 + np.sqrt(length + longest))

        def within(radius: float) -> np.ndarray:
            found = [r[np.searchsorted(d, a - radius) : np.searchsorted(d, a + radius, "right")] for r, d, a in zip(rings, radii, at)]
            inside = np.concatenate(found)
            return inside[ids[inside] != query_id]

        def score(rows: np.ndarray) -> np.ndarray:
            if exact_in_double and length < 2**52:
                return (vectors[rows].astype(np.float64) @ query.astype(np.float64)).astype(np.int64)
            return vectors[rows] @ query

        radius = np.sqrt(length + longest) / 16 + slack
        others = len(ids) - int((ids == query_id).sum())
        while len(seen := within(radius)) < min(k, others):
            radius *= 2
        if len(seen) < others:
            worst = np.sort(score(seen))[-k]
            seen = within(np.sqrt(max(length + longest - 2.0 * worst, 0.0)) + slack)
        scores = score(seen)
        best = np.lexsort((ids[seen], -scores))[:k]
        return ids[seen[best]], scores[best]

    return highest


def _by_size(frame: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Rows with equally many components, and their vectors as a matrix."""
    for _, rows in frame.groupby(frame["vector"].map(len)):
        yield rows, np.stack(rows["vector"].to_numpy()).astype(np.int64)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """From each point to each centre; missing components are zero."""
    width = max(points.shape[1], centres.shape[1])
    points, centres = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (points, centres))
    return np.stack([np.sqrt(((points - c) ** 2).sum(axis=1)) for c in centres], axis=1)


@dataclass(frozen=True)
class Annuli:
    """A table cut by nearest pivot and distance to it. ``pivot, low, high`` describe each annulus."""

    centres: np.ndarray
    longest: float
    pivot: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def reached(self, queries: np.ndarray, least: np.ndarray) -> np.ndarray:
        """For each query and annulus, whether a vector there can have a product of ``least`` or more."""
        whole = queries.astype(np.float64)
        squares = (whole**2).sum(axis=1)
        radius = np.sqrt(np.maximum(squares + self.longest - 2.0 * least, 0.0)) + 1e-6 * (1 + np.sqrt(squares + self.longest))
        at = _distances(np.pad(whole, ((0, 0), (1, 0))), self.centres)[:, self.pivot]
        return (at - radius[:, None] <= self.high) & (at + radius[:, None] >= self.low)


def _lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors made equally long by a component put before the others."""
    whole = vectors.astype(np.float64)
    return np.column_stack([np.sqrt(np.maximum(longest - (whole**2).sum(axis=1), 0.0)), whole])


def cut_by_pivot(rows: DataFrame, sample: pd.DataFrame, pivots: int, rows_per_block: int) -> tuple[DataFrame, Annuli, np.ndarray]:
    """``rows`` with a ``block``, the annuli, and the first block of each (and of none, at the end).

    An annulus with many rows, as copies of one vector make it, is several blocks. There are at most 64 annuli
    for a pivot, so their description stays small.
    """
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    count, longest = rows.agg(F.count(F.lit(1)), F.max(square)).first()
    lifted = [_lift(matrix, longest) for _, matrix in _by_size(sample)]
    width = max(m.shape[1] for m in lifted)
    centres = _pivots(np.concatenate([np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in lifted]), pivots)

    def key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some, matrix in _by_size(batch):
                distances = _distances(_lift(matrix, longest), centres)
                yield some.assign(pivot=distances.argmin(axis=1).astype(np.int32), distance=distances.min(axis=1))

    keyed = staged(rows.mapInPandas(key, "vec_id long, vector array<long>, pivot int, distance double"), "vectors-by-pivot")
    cuts = min(64, -(-count // (len(centres) * rows_per_block)))
    shares = [i / cuts for i in range(1, cuts)] or [1.0]
    borders = {r.pivot: r.at for r in keyed.groupBy("pivot").agg(F.percentile_approx("distance", shares).alias("at")).collect()}
    listed = F.array(*[F.array(*[F.lit(float(b)) for b in borders.get(p, [0.0])]) for p in range(len(centres))])
    ring = F.size(F.filter(F.get(listed, F.col("pivot")), lambda border: border < F.col("distance")))
    ringed = keyed.withColumn("ring", ring)
    found = ringed.groupBy("pivot", "ring").agg(F.min("distance").alias("low"), F.max("distance").alias("high"), F.count(F.lit(1)).alias("n"))
    rings = sorted(found.collect())
    first = np.cumsum([0, *[-(-r.n // rows_per_block) for r in rings]])
    annuli = Annuli(centres, longest, *(np.array([r[i] for r in rings]) for i in (0, 2, 3)))
    places = {(r.pivot, r.ring): i for i, r in enumerate(rings)}
    starts = F.array(*[F.lit(int(first[places.get((p, i), 0)])) for p in range(len(centres)) for i in range(cuts + 1)])
    parts = F.array(*[F.lit(-(-rings[places.get((p, i), 0)].n // rows_per_block)) for p in range(len(centres)) for i in range(cuts + 1)])
    at = F.col("pivot") * (cuts + 1) + F.col("ring")
    block = F.get(starts, at) + F.pmod(F.xxhash64("vec_id"), F.get(parts, at))
    return ringed.select("vec_id", "vector", block.cast("int").alias("block")), annuli, first


def highest_products(
    vectors: DataFrame, every: int = 50, k: int = 5, pivots: int = 16, scale: int = 256, rows_per_block: int = 20_000, sampled: int = 2_000
) -> DataFrame:
    """The ``k`` highest inner products for each vector whose ``vec_id`` is divisible by ``every``.

    Components are first made integers, ``floor(scale * x)``, so scores are exact. Returns ``query_id,
    rank, vec_id, score``. Vectors that are null or hold a null or non-finite component take no part.

    The table is cut by nearest pivot and distance. ``sampled`` vectors give the pivots, and for each query a
    product that the ``k`` best reach at least. A query is only sent to annuli where that can be exceeded.
    """
    rows = usable_vectors(vectors, keep_zero=True)
    rows = staged(rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("long"))), "whole-vectors")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sampled).toPandas()
    if sample.empty:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    blocks, annuli, first = cut_by_pivot(rows, sample, pivots, rows_per_block)
    known = {matrix.shape[1]: (some["vec_id"].to_numpy(), matrix) for some, matrix in _by_size(sample)}

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some, matrix in _by_size(batch):
                least = np.full(len(some), -np.inf)
                ids, others = known.get(matrix.shape[1], (np.empty(0), matrix[:0]))
                if len(ids) > k:
                    products = (matrix @ others.T).astype(np.float64)
                    products[some["vec_id"].to_numpy()[:, None] == ids] = -np.inf
                    least = np.partition(products, -k, axis=1)[:, -k]
                seen = [np.concatenate([np.arange(first[i], first[i + 1]) for i in np.flatnonzero(r)]) for r in annuli.reached(matrix, least)]
                yield some.assign(block=seen)

    sent = rows.filter(F.col("vec_id") % every == 0).mapInPandas(send, "vec_id long, vector array<long>, block array<int>")
    queries = staged(sent, "queries-by-annulus").withColumn("block", F.explode("block"))
    return search_blocks(blocks, queries, lambda block, ids: build_index(block, ids, k, pivots), k, "long", highest_first=True)
