"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.staging import staged

# Links that one task joins in memory, in well under 100 MB.
FEW_LINKS = 500_000


def _join_few(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``node, place``: the smallest node that the links of all ``batches`` reach from each node."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = find(root.setdefault(a, a)), find(root.setdefault(b, b))
            root[max(a, b)] = min(a, b)
    yield pd.DataFrame({"node": list(root), "place": [find(node) for node in root]}, dtype="int64")


def connected_components(links: DataFrame, few: int = FEW_LINKS) -> DataFrame:
    """``node, component`` for every end of a link (``a, b``): the smallest node it can reach.

    Each round draws a new random order of the nodes, moves every node to the first among itself and its
    neighbours, and keeps the links between the places where they meet. A chain loses half its nodes per
    round and denser graphs more, so the number of rounds grows with the logarithm of the graph's size, and
    the tables shrink from round to round. Once ``few`` links are left, one task joins them, which spares the
    many rounds that would have next to nothing to do.
    """
    remaining = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    moves = []
    while remaining.count() > few:
        drawn = lambda node: F.struct(F.xxhash64(node, F.lit(len(moves))).alias("order"), F.col(node).alias("node"))
        first = F.least(F.min(drawn("b")), drawn("a")).getField("node").alias("place")
        moves.append(staged(remaining.groupBy("a").agg(first).withColumnRenamed("a", "node"), "moved-nodes"))
        a, b = (moves[-1].select(F.col("node").alias(end), F.col("place").alias(f"place_{end}")) for end in "ab")
        met = remaining.join(a, "a").join(b, "b").select(F.col("place_a").alias("a"), F.col("place_b").alias("b"))
        remaining = staged(met.filter("a <> b").distinct(), "links")
    places = staged(remaining.coalesce(1).mapInPandas(_join_few, "node long, place long"), "places")
    while moves:
        later = places.select(F.col("node").alias("place"), F.col("place").alias("_later"))
        places = staged(moves.pop().join(later, "place", "left").select("node", F.coalesce("_later", "place").alias("place")), "places")
    smallest = places.groupBy("place").agg(F.min("node").alias("component"))
    return places.join(smallest, "place").select("node", "component")
