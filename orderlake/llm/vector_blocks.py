"""Searching vectors in blocks: a stated set of queries meets every block of the table once.

Blocks and groups of queries have a bounded number of rows, so the work of one task does not grow with
the table. Each task returns the best of its block, and the best of all blocks remain.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.staging import one_row_per_key

#: Given the block's vectors, their ids, one query and its id: ids and scores of the nearest, best first.
Index = Callable[[np.ndarray, int], tuple[np.ndarray, np.ndarray]]


def usable_vectors(vectors: DataFrame, keep_zero: bool) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles), without vectors that are null or have a null or non-finite
    component, and without zero vectors unless wanted. Of rows that share a ``vec_id`` the smallest vector counts."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = one_row_per_key(rows.filter(F.coalesce(finite, F.lit(False))), "vec_id", F.col("vector"))
    return rows if keep_zero else rows.filter(F.exists("vector", lambda x: x != 0))


def search_in_blocks(
    rows: DataFrame,
    queries: DataFrame,
    build: Callable[[np.ndarray, np.ndarray], Index],
    k: int,
    score_type: str,
    highest_first: bool,
    rows_per_block: int = 50_000,
    queries_per_group: int = 10_000,
    min_blocks: int = 32,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best rows for each query, ties to the smaller id.

    Both tables have ``vec_id`` and ``vector``. ``build`` makes an index of one block's vectors (as a
    matrix) and ids. A query is only compared with vectors that have as many components.
    """
    blocks = max(min_blocks, -(-rows.count() // rows_per_block))
    dealt = rows.withColumn("block", _hashed(blocks))
    return search_blocks(dealt, queries.withColumn("block", _every(blocks)), build, k, score_type, highest_first, queries_per_group)


def _hashed(n: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")


def _every(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def search_blocks(
    rows: DataFrame,
    queries: DataFrame,
    build: Callable[[np.ndarray, np.ndarray], Index],
    k: int,
    score_type: str,
    highest_first: bool,
    queries_per_group: int = 10_000,
) -> DataFrame:
    """As ``search_in_blocks``, with a ``block`` given for each row, and for each query every block it must see."""
    groups = max(1, -(-queries.select("vec_id").distinct().count() // queries_per_group))
    size = F.size("vector").alias("size")
    left = rows.select("vec_id", "vector", size, "block", _every(groups).alias("group"))
    right = queries.select("vec_id", "vector", size, "block", _hashed(groups).alias("group"))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            block = block.sort_values("vec_id")
            index = build(np.stack(block["vector"].to_numpy()), block["vec_id"].to_numpy())
            for query_id, vector in zip(asked["vec_id"], asked["vector"]):
                ids, scores = index(np.asarray(vector), query_id)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["size", "block", "group"]
    best = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, f"query_id long, vec_id long, score {score_type}")
    order = F.desc("score") if highest_first else F.asc("score")
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
