"""How filters on a corpus overlap, and what each of them takes away in every order of application.

Removal is a game: the worth of a coalition of filters is the number of documents that at least one of
them fails. It only depends on how many documents fail each set of filters, so the corpus is reduced to
those counts first. The Hart-Mas-Colell potential is then built up recursively over all coalitions. A
filter's Shapley value is the potential of all filters minus that of all others, and the differences
between coalitions are the steps of any order.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.staging import one_row_per_document

WHITE_SPACE = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The last filter fails copies of another document's text. The others look at one text.
COPIES = "E"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions by filter letter: too short, too repetitive, too many capitals, odd symbols."""
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_counts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, documents, good, toxic``: how many documents fail exactly the filters in ``failed``.

    ``failed`` has a bit per filter, A being the lowest. Equal texts fail the same of the first four, so
    they are counted per text and language at once, and only the one with the smallest id is told apart.
    """
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_filters(F.col("text")).values())]
    texts = one_row_per_document(documents.select("doc_id", "text", "lang")).select(
        "doc_id", text.alias("text"), F.coalesce("lang", F.lit("")).alias("part")
    )
    judged = texts.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), sum(bits, F.lit(0)).alias("failed"))
    flag = lambda name: F.max(F.when(F.col(name) == 1, 1).otherwise(0)).alias(name)
    marks = labels.groupBy("doc_id").agg(flag("quality"), flag("toxic"))
    marked = judged.join(marks, "doc_id", "left").na.fill(0, ["quality", "toxic"])
    first = F.min(F.struct("doc_id", "quality", "toxic")).alias("first")
    copies = marked.groupBy("digest", "part", "failed").agg(
        F.count("*").alias("n"), F.sum("quality").alias("good"), F.sum("toxic").alias("toxic"), first
    )
    originals = copies.groupBy("digest").agg(F.min("first.doc_id").alias("original"))
    own = F.when(F.col("first.doc_id") == F.col("original"), 1).otherwise(0)
    row = lambda failed, *counts: F.struct(failed.alias("failed"), *(c.cast("long").alias(n) for c, n in zip(counts, ("documents", "good", "toxic"))))
    good, toxic = own * F.col("first.quality"), own * F.col("first.toxic")
    rows = F.array(
        row(F.col("failed"), own, good, toxic),
        row(F.col("failed") + (1 << len(bits)), F.col("n") - own, F.col("good") - good, F.col("toxic") - toxic),
    )
    split = copies.join(originals, "digest").select("part", F.explode(rows).alias("r")).select("part", "r.*")
    return split.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in ("documents", "good", "toxic")))


def worths(counts: np.ndarray) -> list[int]:
    """For every coalition (a set of bits) how many fail any of its filters; ``counts`` is by exact failures."""
    failed = np.arange(len(counts))
    return [int(counts[(failed & coalition) > 0].sum()) for coalition in range(len(counts))]


def shapley_sums(worth: list[int], filters: int) -> list[int]:
    """Each filter's removals summed over all orders: its Shapley value times their number.

    The potential of ``n`` filters is kept times ``n!``, which makes it a whole number.
    """
    potential = [0] * len(worth)
    for coalition in range(1, len(worth)):
        members = [i for i in range(filters) if coalition >> i & 1]
        potential[coalition] = factorial(len(members) - 1) * worth[coalition] + sum(potential[coalition ^ 1 << i] for i in members)
    everyone = len(worth) - 1
    return [potential[everyone] - filters * potential[everyone ^ 1 << i] for i in range(filters)]


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """A row per ``part`` (language), ``filter_order`` and ``step``: what the step's filter removes there.

    ``kept`` and ``removed`` count documents after and in this step; ``redundant`` those that fail the
    filter but were gone, ``unique_fails`` those that fail no other, ``good_lost`` and ``toxic_lost`` those
    of the removed that ``labels`` (``doc_id, quality, toxic``) names so. ``shapley`` is the filter's removals
    over all orders. Null texts are empty, null languages the empty string; rows that share a ``doc_id`` are one.
    """
    letters = [*text_filters(F.lit("")), COPIES]

    def steps(part: pd.DataFrame) -> pd.DataFrame:
        exact = np.zeros((3, 1 << len(letters)), np.int64)
        exact[:, part["failed"]] = part[["documents", "good", "toxic"]].to_numpy().T
        total, everyone = int(exact[0].sum()), (1 << len(letters)) - 1
        fail, good, toxic = map(worths, exact)
        shapley = shapley_sums(fail, len(letters))
        rows = []
        for order in permutations(range(len(letters))):
            before = 0
            for step, i in enumerate(order, 1):
                after = before | 1 << i
                removed = fail[after] - fail[before]
                unique = fail[everyone] - fail[everyone ^ 1 << i]
                lost = good[after] - good[before], toxic[after] - toxic[before]
                name = "".join(letters[j] for j in order)
                rows.append((part["part"].iloc[0], name, step, total - fail[after], removed, fail[1 << i] - removed, unique, *lost, shapley[i]))
                before = after
        return pd.DataFrame(rows, columns=["part", "filter_order", "step", *COUNTS])

    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS)
    return failure_counts(documents, labels).groupBy("part").applyInPandas(steps, schema)
