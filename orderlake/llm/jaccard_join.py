"""Exact similarity join of documents on word n-grams, by groups of similar documents.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. The join finds the
groups that all links form, but compares few documents:

1. Equal sets are one set from here on.
2. Each set is cut into parts by the shingles' hashes, with more parts than two linked sets can have
   differing shingles. So linked sets agree on some parts, and a set that shares too few with any others
   is done.
3. The others form groups, by the part they share with the most sets. Within a group, linked sets are joined
   and one stands for all. Those of a crowd that fills many groups meet again, until few are left. A crowd of
   near copies thus costs as much as its size, not its square.
4. Parts that only joined sets share have nothing more to tell. What is left is grouped again, and groups with
   enough parts in common are paired.
5. The token-group matrix holds each group's union of shingles. It bounds what the members of two groups can
   have in common, so members are read only where the unions reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from orderlake.llm.batches import in_slices
from orderlake.llm.bit_filter import BitFilter
from orderlake.llm.components import connected_components
from orderlake.llm.shingles import MULTIPLIER, WordHashes, word_runs
from orderlake.llm.staging import one_row_per_document, staged


def shingle_set(hashes: WordHashes, text: str, length: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``length``-word shingles; of all its words if it has fewer."""
    words = hashes.of(text)
    return np.unique(word_runs(words, min(length, len(words)))) if len(words) else words


def size_classes(percent: int, largest: int) -> np.ndarray:
    """First sizes of classes such that linked sets lie in the same class or in neighbouring ones."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(edges[-1] * 100 // percent + 1)
    return np.array(edges)


def part_keys(shingles: np.ndarray, percent: int) -> list[tuple[np.ndarray, int, int]]:
    """Keys of the set's parts, with the size class they are for and how many a linked set must share.

    Sets whose smaller one has up to ``x`` shingles differ in at most ``x * (100 - percent) / percent``
    of them, and each spoils one part at most. There are an eighth more parts than that, so several agree.
    A set is cut for its own size class and for the one below, where its partner may be. Empty parts have
    no key. If a set has so many that nothing else need agree, it gets one key that stands for them.
    """
    edges = size_classes(percent, len(shingles))
    own = len(edges) - 2
    found = []
    for size_class in {own, max(own - 1, 0)}:
        differing = (edges[size_class + 1] - 1) * (100 - percent) // percent
        if not differing:
            continue  # only equal sets link at this size
        parts = differing + 3 + differing // 8
        mixed = shingles * MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
        part = mixed % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        filled, starts = np.unique(part[order], return_index=True)
        sums = np.add.reduceat((mixed * MULTIPLIER)[order], starts)
        keys = (sums ^ ((filled + np.uint64(size_class << 32)) * MULTIPLIER)) * MULTIPLIER
        needed = len(filled) - differing
        if needed < 1:
            keys, needed = np.append(keys, np.uint64(size_class)), 1
        found.append((keys.view(np.int64), size_class, int(needed)))
    return found


def _linked(query: np.ndarray, shingles: np.ndarray, owners: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Members of a group that link with ``query``; ``shingles`` (sorted) and their ``owners`` are its matrix."""
    first = np.searchsorted(shingles, query)
    counts = np.searchsorted(shingles, query, "right") - first
    if 100 * np.count_nonzero(counts) < percent * len(query):
        return np.zeros(0, np.int64)  # even with the whole group there is too little in common
    ends = np.cumsum(counts)
    at = np.arange(ends[-1]) + np.repeat(first - (ends - counts), counts)
    common = np.bincount(owners[at], minlength=len(sizes))
    return np.flatnonzero(100 * common >= percent * (len(query) + sizes - common))


def forest(left: list[np.ndarray], right: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what the links between ``left`` and ``right`` connect, as pairs of positions
    (those of ``right`` come after those of ``left``)."""
    root = list(range(len(left) + len(right)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    sizes = np.array([len(s) for s in right], np.int64)
    shingles, owners = np.concatenate(right), np.repeat(np.arange(len(right)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    links = []
    for i, query in enumerate(left):
        for j in _linked(query, shingles, owners, sizes, percent):
            a, b = find(i), find(len(left) + int(j))
            if a != b:
                root[a] = b
                links.append((i, len(left) + int(j)))
    return links


def stars(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """``(smallest id, other id)`` for all sets that links within the group connect; ``ids`` ascend."""
    nearest = {}
    for a, b in forest(sets, sets, percent):
        nearest.setdefault(a, []).append(b % len(ids))
        nearest.setdefault(b % len(ids), []).append(a)
    found, seen = [], set()
    for start in sorted(nearest):
        reached = [start] if start not in seen else []
        seen.add(start)
        for at in reached:
            fresh = [n for n in nearest[at] if n not in seen]
            seen.update(fresh)
            reached += fresh
        found += [(ids[start], ids[i]) for i in reached[1:]]
    return found


def linkable(parts: DataFrame) -> DataFrame:
    """``parts`` (``key, doc_id, class, needed``) of documents that have as many as a link needs."""
    enough = parts.groupBy("doc_id", "class").agg(F.count("*").alias("shares"), F.first("needed").alias("least"))
    return staged(parts.join(enough.filter("shares >= least").select("doc_id", "class"), ["doc_id", "class"]), "linkable-parts")


def shared_parts(documents: DataFrame, length: int, percent: int) -> DataFrame:
    """``key, n, doc_id, class, needed``: parts that ``n`` documents share, of documents that may link."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in in_slices(batches):
            rows = [
                (keys, doc_id, size_class, needed)
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"])
                for keys, size_class, needed in part_keys(shingle_set(hashes, text.as_py(), length), percent)
            ]
            if rows:
                found, *labels = zip(*rows)
                columns = [np.repeat(np.array(c), [len(k) for k in found]) for c in labels]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), *map(pa.array, columns)], ["key", "doc_id", "class", "needed"])

    parts = staged(documents.mapInArrow(keys, "key long, doc_id long, class long, needed long"), "parts")
    repeated = staged(parts.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1"), "repeated-parts")
    likely = BitFilter(repeated, F.col("key"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(likely.test(batch["key"].to_numpy().view(np.uint64))))

    return linkable(parts.mapInArrow(choose, parts.schema).join(repeated, "key"))


def similarity_links(sets: DataFrame, documents: DataFrame, length: int, percent: int, group_size: int) -> DataFrame:
    """Links ``a, b`` between documents with different sets, enough to connect all that are linked.

    ``sets`` names one document per distinct set; ``documents`` has their texts.
    """
    parts = shared_parts(documents.join(sets.select("doc_id"), "doc_id", "left_semi"), length, percent)

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in in_slices(batches):
            found = [shingle_set(hashes, t.as_py(), length).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary())], ["doc_id", "shingles"])

    def homes(parts: DataFrame) -> DataFrame:
        return staged(parts.groupBy("doc_id").agg(F.max(F.struct("n", "key")).getField("key").alias("home")), "homes")

    def deal(homes: DataFrame, draw: int = 0) -> DataFrame:
        """``doc_id, home, group, crowd``: groups of about ``group_size``, at random within a home of ``crowd``."""
        crowds = homes.groupBy("home").agg(F.count("*").alias("crowd"))
        split = F.pmod(F.xxhash64("doc_id", F.lit(draw)), F.ceil(F.col("crowd") / group_size))
        return staged(homes.join(crowds, "home").select("doc_id", "home", F.xxhash64("home", split).alias("group"), "crowd"), "groups")

    members = homes(parts)
    candidates = documents.join(members.select("doc_id"), "doc_id", "left_semi")
    contents = staged(candidates.mapInArrow(shingle, "doc_id long, shingles binary"), "shingles")

    def join_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id")
        found = stars(group["doc_id"].to_numpy(), [np.frombuffer(s, np.uint64) for s in group["shingles"]], percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    links, left, before = None, members, None
    while before is None or 0 < left.count() <= before / 2:  # else most don't link, and meeting again won't help
        before = left.count()
        groups = deal(left, before)
        joined = contents.join(groups, "doc_id").select("doc_id", "group", "shingles").groupBy("group")
        found = staged(joined.applyInPandas(join_group, "a long, b long"), "links-in-groups")
        links = links.union(found) if links else found
        left = staged(groups.filter(F.col("crowd") > group_size).join(found, F.col("doc_id") == F.col("b"), "left_anti").select("doc_id", "home"), "homes")

    known = staged(connected_components(links), "joined-documents")
    parts = parts.join(known, parts["doc_id"] == known["node"], "left").withColumn("component", F.coalesce("component", "doc_id"))
    parts = staged(parts.drop("node"), "joined-parts")
    open_keys = parts.groupBy("key").agg(F.min("component").alias("one"), F.max("component").alias("other")).filter("one < other")
    parts = linkable(parts.join(staged(open_keys.select("key"), "open-parts"), "key"))

    members = deal(homes(parts)).select("doc_id", "group")
    rows = staged(parts.join(members, "doc_id").groupBy("key", "class", "group").agg(F.min("needed").alias("needed")), "part-groups")
    other = rows.select("key", "class", F.col("group").alias("h"), F.col("needed").alias("needed_h"))
    meeting = rows.withColumnRenamed("group", "g").join(other, ["key", "class"]).filter("g <= h").groupBy("g", "h", "class")
    common = meeting.agg(F.count("*").alias("common"), F.min(F.greatest("needed", "needed_h")).alias("least"))
    pairs = staged(common.filter("common >= least").select("g", "h").distinct(), "group-pairs")
    grouped = staged(contents.join(members, "doc_id"), "group-members")

    def unite(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        union = np.unique(np.concatenate(sets)).tobytes()
        return pd.DataFrame({"group": group["group"].iloc[:1], "tokens": [union], "smallest": [min(map(len, sets))]})

    @F.pandas_udf(LongType())
    def in_common(left: pd.Series, right: pd.Series) -> pd.Series:
        sets = ((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)) for a, b in zip(left, right))
        return pd.Series([len(np.intersect1d(a, b, assume_unique=True)) for a, b in sets], dtype="int64")

    matrix = staged(grouped.groupBy("group").applyInPandas(unite, "group long, tokens binary, smallest long"), "token-groups")
    side = lambda name: matrix.select(F.col("group").alias(name), F.struct("tokens", "smallest").alias(f"of_{name}"))
    bounded = pairs.filter("g < h").join(side("g"), "g").join(side("h"), "h")
    overlap = 100 * in_common("of_g.tokens", "of_h.tokens")
    opened = bounded.filter(overlap >= percent * F.greatest("of_g.smallest", "of_h.smallest")).select("g", "h")
    opened = staged(opened.union(pairs.filter("g = h")), "opened-groups")

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values(["side", "doc_id"])
        sets = [np.frombuffer(s, np.uint64) for s in pair["shingles"]]
        ids, border = pair["doc_id"].to_numpy(), int((pair["side"] == 0).sum())
        if border == len(ids):  # a group with itself
            found = stars(ids, sets, percent)
        else:
            found = [(ids[a], ids[b]) for a, b in forest(sets[:border], sets[border:], percent)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    left = opened.join(grouped, opened["g"] == grouped["group"]).select("g", "h", F.lit(0).alias("side"), "doc_id", "shingles")
    other = opened.filter("g < h")
    right = other.join(grouped, other["h"] == grouped["group"]).select("g", "h", F.lit(1).alias("side"), "doc_id", "shingles")
    return links.union(left.union(right).groupBy("g", "h").applyInPandas(compare, "a long, b long"))


def similar_documents(documents: DataFrame, length: int = 4, percent: int = 85, group_size: int = 512) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Documents link when ``100 * common >= percent * all`` of their distinct ``length``-word shingles
    (A-Z lower-cased; a shorter text is one shingle). ``component_id`` is the smallest ``doc_id`` that
    links reach. A null text, or one without words, has no shingles and links with nothing. Rows that share
    a ``doc_id`` are one document.
    """
    documents = one_row_per_document(documents.select("doc_id", "text")).select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in in_slices(batches):
            found = [shingle_set(hashes, t.as_py(), length) for t in batch["text"]]
            digests = [int((s * MULTIPLIER ^ (s >> np.uint64(31))).sum(dtype=np.uint64)) for s in found]
            arrays = [batch["doc_id"], pa.array([len(s) for s in found], pa.int64()), pa.array(np.array(digests, np.uint64).view(np.int64))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_shingles", "digest"])

    described = staged(documents.mapInArrow(describe, "doc_id long, n_shingles long, digest long"), "shingle-sets")
    filled = described.filter(F.col("n_shingles") > 0)
    firsts = filled.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    firsts = staged(firsts, "distinct-sets")
    links = similarity_links(firsts.select(F.col("first").alias("doc_id")), documents, length, percent, group_size)
    components = connected_components(staged(links, "similar-documents"))
    copied = firsts.filter(F.col("copies") > 1).select("digest", "n_shingles", "first")
    known = staged(described.join(staged(copied, "copied-sets"), ["digest", "n_shingles"], "left"), "documents-with-copies")
    known = known.withColumn("first", F.coalesce("first", "doc_id"))
    return known.join(components, known["first"] == components["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")
    )
