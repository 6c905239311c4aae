"""Choosing training text that resembles a target, by importance resampling.

Two generative models over hashed word n-grams, one of the target text and one of all text, give each
document a weight: how much likelier the target model makes it. Gumbel noise on the log weights turns
taking the top k into sampling without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.batches import in_slices
from orderlake.llm.shingles import WordHashes, word_runs
from orderlake.llm.staging import staged

BUCKETS = 10_000


def ngram_buckets(hashes: WordHashes, text: str) -> np.ndarray:
    """Hash buckets of a whole text's words and word pairs."""
    words = hashes.of(text)
    return (np.concatenate([word_runs(words, 1), word_runs(words, 2)]) % np.uint64(BUCKETS)).astype(np.int64)


def ngram_totals(documents: DataFrame, target_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """N-gram counts per bucket over the documents in ``target_ids``, and over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, target, everything = WordHashes(), np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in in_slices(batches):
            wanted = np.isin(batch["doc_id"].to_numpy(zero_copy_only=False), target_ids)
            for text, is_target in zip(batch["text"], wanted):
                found = np.bincount(ngram_buckets(hashes, text.as_py()), minlength=BUCKETS)
                everything += found
                if is_target:
                    target += found
        at = np.flatnonzero(everything)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, target[at], everything[at])], ["bucket", "t", "e"])

    counts = documents.mapInArrow(count, "bucket long, t long, e long").groupBy("bucket").agg(F.sum("t"), F.sum("e"))
    target, everything = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, t, e in counts.collect():  # at most BUCKETS rows
        target[bucket], everything[bucket] = t, e
    return target, everything


def log_weights(documents: DataFrame, log_ratio: np.ndarray, chunk: int) -> DataFrame:
    """``doc_id, n_grams, log_weight``: the log ratio of a document's average ``chunk`` n-grams.

    Taking an average chunk keeps long documents comparable with short ones. Documents without words
    have no log weight.
    """

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in in_slices(batches):
            sizes, weights = [], []
            for text in batch["text"]:
                found = ngram_buckets(hashes, text.as_py() or "")
                sizes.append(len(found))
                weights.append(float(log_ratio[found].mean() * chunk) if len(found) else None)
            arrays = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(weights, pa.float64())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_grams", "log_weight"])

    return documents.mapInArrow(weigh, "doc_id long, n_grams long, log_weight double")


def kth_largest(rows: DataFrame, column: str, k: int, bins: int = 1_000, small: int = 10_000) -> float:
    """The ``k``-th largest value of a column, found by counting in ever narrower ranges.

    Each pass sends one count per range, so neither ``k`` nor the table has to fit anywhere.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while True:
        inside = rows.filter(F.col(column).between(low, high))
        width = (high - low) / bins
        if width == 0 or low + width == low:
            return low
        number = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        counts = inside.groupBy(number.alias("bin")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        for row in sorted(counts.collect(), key=lambda r: -r["bin"]):
            if k <= row["n"]:
                break
            k -= row["n"]
        low, high = row["low"], row["high"]
        if row["n"] <= small:
            chosen = rows.filter(F.col(column).between(low, high)).select(column).collect()
            return sorted((r[0] for r in chosen), reverse=True)[k - 1]


def resample(
    documents: DataFrame, target_ids: DataFrame, share: float = 0.5, max_target: int = 20_000, chunk: int = 100, seed: int = 0
) -> DataFrame:
    """Weigh every document and choose a ``share`` of those that have words.

    ``target_ids`` names (in ``doc_id``) documents of the kind wanted. The target model is fitted to at
    most ``max_target`` of them, chosen by hash; the model of all text covers every document. Returns
    ``doc_id, n_grams, log_weight, sample_key, selected``; the noise comes from ``doc_id`` and ``seed``,
    so a rerun selects the same documents. Without target documents all weights are alike.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    chosen = target_ids.select(F.col("doc_id").cast("long")).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_target)
    ids = np.array([row[0] for row in chosen.collect()], np.int64)
    target, everything = ngram_totals(documents.filter(F.col("text").isNotNull()), ids)
    if not target.sum():
        target = everything
    ratio = np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((everything + 1) / (everything.sum() + BUCKETS))
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = log_weights(documents, ratio, chunk).withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform)))
    weighed = staged(weighed, "importance-weights")
    eligible = weighed.filter(F.col("sample_key").isNotNull())
    k = round(share * eligible.count())
    threshold = kth_largest(eligible, "sample_key", k) if k else float("inf")
    return weighed.withColumn("selected", F.coalesce(F.col("sample_key") >= threshold, F.lit(False)))
