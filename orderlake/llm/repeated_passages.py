"""Removing passages that occur more than once anywhere in a corpus, to the byte.

Whether a byte string of a given length starts at two places shows in a suffix order: its suffix then has
a neighbour with a common prefix of that length. The order and the common prefixes are built column by
column for many strings at once: each round puts one more symbol before every string, sorts by it, and
updates the prefixes (the symbols in that order are the collection's Burrows-Wheeler transform).

A round for every symbol of the longest document would not end on a cluster, so documents are first cut
into short aligned strings. In any window of the given length, the run of bytes with the smallest hash is
its anchor. Equal windows have equal anchors at the same distance, so it is enough to order the text
around anchors that occur more than once. Spark's shuffle brings those with equal anchors together.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlake.llm.batches import in_slices
from orderlake.llm.bit_filter import BitFilter
from orderlake.llm.staging import one_row_per_document, staged, unused_name

#: Window starts handled at a time, so that a very long text needs no more memory than this.
STEP = 1 << 17
POSITION = np.uint64((1 << 21) - 1)
#: Stands for the outside of a string. It is no byte of UTF-8 text.
OUTSIDE = 255
#: What stands between white space, and in it the part from the first to the last letter or digit, if any.
WORD = re.compile(r"[^\w\s]*(\w(?:\S*\w)?|[^\w\s])\S*")


def anchor_span(length: int) -> int:
    """How many anchor positions a window of ``length`` bytes has: a power of two, at most two thirds."""
    return 1 << ((length * 2 // 3).bit_length() - 1)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values for bytes, and powers of an odd base and of its inverse, modulo 2^64."""
    values = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64)
    base = 0x5851F42D4C957F2D
    up, down = (np.full(STEP + 4096, b, np.uint64) for b in (base, pow(base, -1, 1 << 64)))
    up[0] = down[0] = 1
    return values, np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def run_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """64-bit hashes of all runs of ``length`` bytes."""
    values, up, down = _powers()
    sums = np.zeros(len(text) + 1, np.uint64)
    np.cumsum(values[text] * up[: len(text)], out=sums[1:])
    hashes = (sums[length:] - sums[:-length]) * down[: len(text) - length + 1]
    hashes ^= hashes >> np.uint64(32)
    return hashes * np.uint64(0x9E3779B97F4A7C15)


def find_anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's anchors, and ``(position, first, last)``: each with the windows it belongs to."""
    span = anchor_span(length)
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros((0, 3), np.int64)]
    for start in range(0, len(text) - length + 1, STEP):
        part = np.frombuffer(text, np.uint8, min(STEP + length - 1, len(text) - start), start)
        found = run_hashes(part, length - span + 1)
        smallest = (found & ~POSITION) | np.arange(len(found), dtype=np.uint64)
        shift = 1
        while shift < span:
            smallest = np.minimum(smallest[:-shift], smallest[shift:])
            shift *= 2
        position = (smallest & POSITION).astype(np.int64)
        first = np.flatnonzero(np.diff(position, prepend=-1))
        last = np.append(first[1:], len(position)) - 1
        hashes.append(found[position[first]])
        places.append(np.stack([position[first], first, last], axis=1) + start)
    return np.concatenate(hashes), np.concatenate(places)


def repeated_starts(strings: np.ndarray, length: int, starts: int) -> np.ndarray:
    """For aligned strings (rows, padded with ``OUTSIDE``): at which of the first ``starts`` columns
    a string of ``length`` begins that another row has at the same column."""
    rows, columns = strings.shape
    order, common = np.arange(rows), np.zeros(rows + 1, np.int32)  # common[i]: of rows i-1 and i in the order
    found = np.zeros((starts, rows), bool)
    for column in range(columns - 1, -1, -1):
        symbols = strings[order, column]
        moved = np.argsort(symbols, kind="stable")
        order, symbols = order[moved], symbols[moved]
        same = np.flatnonzero((symbols[1:] == symbols[:-1]) & (symbols[1:] != OUTSIDE))
        # Two neighbours share one symbol more than the least that separated them before.
        ranges = np.stack([moved[same] + 1, moved[same + 1] + 1], axis=1).ravel()
        updated = np.zeros(rows + 1, np.int32)
        if len(ranges):
            updated[same + 1] = np.minimum.reduceat(common, ranges)[::2] + 1
        common = updated
        if column < starts:
            long = common >= length
            found[column, order] = long[:-1] | long[1:]
    return found.T


def _intervals(doc_ids: np.ndarray, firsts: np.ndarray, found: np.ndarray, length: int) -> pd.DataFrame:
    """Covered bytes as ``doc_id, start, end``: rows of ``found`` flag the windows from ``firsts`` on."""
    edges = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (row, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    return pd.DataFrame({"doc_id": doc_ids[row], "start": firsts[row] + begin, "end": firsts[row] + end - 1 + length})


def filter_bits(keys: int) -> int:
    """Bits of a filter that few others than its ``keys`` pass, up to 32 MB."""
    return min(28, max(16, (32 * keys).bit_length()))


def same_surroundings(texts: list[bytes], owners: np.ndarray, hashes: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which anchors have the same text around them as another in their document, and which as one before them."""
    position, first, last = places.T
    known, again = np.zeros((2, len(hashes)), bool)
    order = np.lexsort((hashes, owners))
    a, b = order[:-1], order[1:]
    alike = np.all([c[a] == c[b] for c in (owners, hashes, position - first, last - first)], axis=0)
    for i, j in zip(a[alike].tolist(), b[alike].tolist()):
        text, size = texts[owners[i]], last[i] - first[i] + length
        if text[first[i] : first[i] + size] == text[first[j] : first[j] + size]:
            known[i] = known[j] = again[j] = True
    return known, again


def strings_around(documents: DataFrame, length: int, anchors: BitFilter) -> DataFrame:
    """``anchor, doc_id, position, first, last, string``: the text that the windows of an anchor cover, for
    all ``anchors`` and the few others that pass the filter.

    Text that goes on repeating itself, such as a drawn line, has an anchor in every period. Of those with the same
    text around them only the first is returned. Rows without ``anchor`` and ``string`` name the text that is
    known to repeat by that: from ``first`` to ``length`` bytes after ``last``.

    The anchors are looked for anew. That takes less than to keep all of them and to bring the texts to them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = [t.as_py().encode() for t in batch["text"]]
            hashes, places = zip(*(find_anchors(t, length) for t in texts))
            owners = np.repeat(np.arange(len(texts)), [len(h) for h in hashes])
            hashes, places, ids = np.concatenate(hashes), np.concatenate(places), batch["doc_id"].to_numpy()
            chosen = np.flatnonzero(anchors.test(hashes))
            known, again = same_surroundings(texts, owners[chosen], hashes[chosen], places[chosen], length)
            if known.any():
                owner, (_, first, last) = owners[chosen[known]], places[chosen[known]].T
                start = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (first > np.append(0, last[:-1]) + length))
                end = np.append(start[1:], len(first)) - 1
                numbers = [pa.array(c) for c in (ids[owner[start]], first[start], first[start], last[end])]
                empty = [pa.nulls(len(start), kind) for kind in (pa.int64(), pa.binary())]
                yield pa.RecordBatch.from_arrays([empty[0], *numbers, empty[1]], names)
            chosen = chosen[~again]
            for at in range(0, len(chosen), 20_000):
                rows = chosen[at : at + 20_000]
                strings = [texts[o][first : last + length] for o, (_, first, last) in zip(owners[rows].tolist(), places[rows].tolist())]
                numbers = [pa.array(c) for c in (hashes[rows].view(np.int64), ids[owners[rows]], *places[rows].T)]
                yield pa.RecordBatch.from_arrays([*numbers, pa.array(strings, pa.binary())], names)

    names = ["anchor", "doc_id", "position", "first", "last", "string"]
    return documents.mapInArrow(cut, "anchor long, doc_id long, position long, first long, last long, string binary")


def repeated_intervals(documents: DataFrame, length: int, strings_per_group: int = 5_000, crowd: int = 5_000) -> DataFrame:
    """``doc_id, start, end``: bytes covered by strings of ``length`` bytes that start elsewhere too.

    ``documents`` has ``doc_id`` and ``text``, not null. Intervals of a document may overlap. An anchor
    with more than ``crowd`` occurrences would be too much for one task; see ``crowded_intervals``.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            hashes = np.concatenate([find_anchors(t.as_py().encode(), length)[0] for t in batch["text"]])
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], ["anchor"])

    anchors = documents.mapInArrow(locate, "anchor long")
    counts = staged(anchors.groupBy("anchor").agg(F.count("*").alias("n")).filter(F.col("n") > 1), "repeated-anchors")
    repeated, total, most = counts.agg(F.count("*"), F.sum("n"), F.max("n")).first()
    groups = max(1, (total or 0) // strings_per_group)
    span = anchor_span(length)

    def order(group: pd.DataFrame) -> pd.DataFrame:
        known = group[group["string"].isna()]
        known = pd.DataFrame({"doc_id": known["doc_id"], "start": known["first"], "end": known["last"] + length})
        group = group[group["string"].notna()]
        strings = np.full((len(group), span - 1 + length), OUTSIDE, np.uint8)
        before = (group["position"] - group["first"]).to_numpy()
        for row, data, offset in zip(strings, group["string"], span - 1 - before):
            row[offset : offset + len(data)] = np.frombuffer(data, np.uint8)
        found = repeated_starts(strings, length, span)
        return pd.concat([known, _intervals(group["doc_id"].to_numpy(), group["position"].to_numpy() - (span - 1), found, length)])

    # There are at most ``total / crowd`` such anchors.
    crowded = F.broadcast(counts.filter(F.col("n") > crowd).select("anchor"))
    strings = strings_around(documents, length, BitFilter(counts, F.col("anchor"), filter_bits(repeated)))
    keyed = strings.join(crowded, "anchor", "left_anti").select(
        F.pmod(F.xxhash64(F.coalesce("anchor", "doc_id")), F.lit(groups)).alias("group"), "doc_id", "position", "first", "last", "string"
    )
    intervals = keyed.groupBy("group").applyInPandas(order, "doc_id long, start long, end long")
    if (most or 0) <= crowd:
        return intervals

    strings = strings_around(documents, length, BitFilter(crowded, F.col("anchor"), filter_bits(total // crowd)))
    strings = staged(strings.join(crowded, "anchor", "left_semi").drop("anchor"), "crowded-strings")
    return intervals.union(crowded_intervals(strings, length))


def crowded_intervals(strings: DataFrame, length: int) -> DataFrame:
    """``doc_id, start, end`` as of ``repeated_intervals``, for anchors of any number of occurrences.

    ``strings`` has ``doc_id, position, first, last, string``. The windows of an occurrence are taken together: where
    all the text they cover occurs again around another, all of them are repeats. Where not even the text they
    have in common does, none is. Only where that occurs in different texts, each of these is cut into four ranges, by
    the windows' distance from the anchor, and judged again. So an occurrence costs a few rows and not one per window. Texts are compared by 128-bit digests.
    """
    width = step = anchor_span(length)
    columns = ["doc_id", "position", "first", "last", "low", "start", "end", "shared", "whole"]
    schema = ", ".join(f"{c} {'binary' if c in ('shared', 'whole') else 'long'}" for c in columns)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = lambda low, high, data: hashlib.blake2b(b"%d %d " % (low, high) + data, digest_size=16).digest()
        for batch in in_slices(batches):
            rows = []
            for doc_id, at, first, last, data, place in zip(*(batch[c].to_pylist() for c in ("doc_id", "position", "first", "last", "string", "low"))):
                for low in range(place, place + width, step):
                    high = low + step - 1
                    start, end = max(first, at - high), min(last, at - low) + length
                    if end - start >= length:
                        shared = digest(low, high, data[at - low - first : at - high + length - first])
                        whole = digest(at - start, at - end, data[start - first : end - first])
                        rows.append((doc_id, at, first, last, low, start, end, shared, whole))
            for at in range(0, len(rows), 20_000):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows[at : at + 20_000])], columns)

    undecided, intervals = strings.withColumn("low", F.lit(0).cast("long")), None
    while True:
        judged = staged(undecided.mapInArrow(judge, schema), "crowded-ranges")
        place = F.struct("doc_id", "position", "first", "low")
        texts = staged(judged.groupBy("shared", "whole").agg(F.count("*").alias("n"), F.min(place).alias("place")), "distinct-ranges")
        found = judged.join(texts.filter("n > 1").select("whole"), "whole").select("doc_id", "start", "end")
        intervals = intervals.union(found) if intervals else found
        # One range stands for all with the same text: others may still repeat a part of it.
        several = texts.groupBy("shared").count().filter("count > 1").select("shared")
        places = staged(texts.join(several, "shared").select("place.*"), "undecided-ranges")
        if step == 1 or places.isEmpty():
            return intervals
        undecided = strings.join(places, ["doc_id", "position", "first"])
        width, step = step, max(1, step // 4)


def joined_intervals(intervals: DataFrame) -> DataFrame:
    """``doc_id, repeats``: the intervals (``doc_id, start, end``) of each document by start, those that overlap or touch as one."""
    ordered = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    marked = intervals.withColumn("apart", F.coalesce((F.col("start") > reached).cast("long"), F.lit(0)))
    runs = marked.withColumn("run", F.sum("apart").over(ordered)).groupBy("doc_id", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return runs.groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("repeats"))


def find_repeats(documents: DataFrame, length: int) -> DataFrame:
    """``doc_id, repeats`` for documents that have any: the intervals of UTF-8 bytes to remove, by start.

    ``documents`` has each ``doc_id`` once. Of documents with the same text only the first is searched,
    since the others are repeats from end to end.
    """
    size = F.octet_length("text").cast("long").alias("end")
    texts = documents.select(F.col("doc_id").cast("long"), "text").filter(F.octet_length("text") >= length)
    digests = staged(texts.select("doc_id", F.md5(F.col("text").cast("binary")).alias("digest"), size), "text-digests")
    first = staged(digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "distinct-texts")
    copied = staged(digests.join(first.filter(F.col("copies") > 1), "digest"), "copies")
    # A copy that passes is searched in vain, which changes nothing.
    distinct = texts.filter(BitFilter(first, F.col("first")).passes(F.col("doc_id")))
    covered = repeated_intervals(distinct, length).union(copied.select("doc_id", F.lit(0).cast("long"), "end"))
    return staged(joined_intervals(covered), "repeats")


def with_repeats(documents: DataFrame, found: DataFrame, name: str = "repeats") -> DataFrame:
    """``documents`` and, in a column ``name``, what ``found`` (``doc_id, repeats``) has for them, or null.

    Only documents that may have repeats are shuffled.
    """
    key = unused_name(documents, "_repeated")
    found = found.select(F.xxhash64("doc_id").alias("hash"), F.col("doc_id").alias(key), F.col("repeats").alias(name))
    likely = BitFilter(found, F.col("hash")).passes(F.xxhash64(F.col("doc_id").cast("long")))
    joined = documents.filter(likely).join(found.drop("hash"), F.col("doc_id") == F.col(key), "left").drop(key)
    return joined.union(documents.filter(~likely).withColumn(name, F.lit(None).cast(found.schema[name].dataType)))


def cut_out(text: str | None, repeats) -> tuple[bytes, int]:
    """What is left of a text's bytes without its repeats, and the number of separate runs removed."""
    data = (text or "").encode()
    kept, at, runs = [], 0, 0
    for interval in repeats if repeats is not None else ():
        if interval["start"] > at or not runs:
            kept.append(data[at : interval["start"]])
            runs += 1
        at = max(at, interval["end"])
    return b"".join([*kept, data[at:]]), runs


def report_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` per document; a null text counts as empty.

    Rows that share a ``doc_id`` are one document.
    """
    documents = one_row_per_document(documents.select("doc_id", "text"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def describe(texts: pd.Series, repeats: pd.Series) -> pd.DataFrame:
        rows = []
        for text, intervals in zip(texts, repeats):
            kept, runs = cut_out(text, intervals)
            size = len((text or "").encode())
            rows.append((size, size - len(kept), runs, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = with_repeats(documents, find_repeats(documents, length))
    return found.select("doc_id", describe("text", "repeats").alias("r")).select("doc_id", "r.*")


def _without_repeats(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``documents`` with what ``found`` (``doc_id, repeats``) lists cut out of ``text``; a character that
    loses some of its bytes goes as a whole."""

    @F.pandas_udf(StringType())
    def clean(texts: pd.Series, repeats: pd.Series) -> pd.Series:
        found = [t if r is None else cut_out(t, r)[0].decode("utf-8", "ignore") for t, r in zip(texts, repeats)]
        return pd.Series(found, dtype=object)

    repeats = unused_name(documents, "_repeats")
    return with_repeats(documents, found, repeats).withColumn("text", clean("text", repeats)).select(*documents.columns)


def remove_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """``documents`` without the repeated passages in ``text``; all other columns stay.

    Texts without repeats stay as they are. Rows that share a ``doc_id`` become one.
    """
    documents = one_row_per_document(documents)
    return _without_repeats(documents, find_repeats(documents, length))


def word_windows(text: str, repeats, words: int) -> Iterator[tuple[bytes, int, int]]:
    """``(digest, start, end)`` in bytes of all runs of ``words`` words that lie within ``repeats``.

    Words are parted by white space. Punctuation before the first and after the last word of a run is
    not part of it.
    """
    data = text.encode()
    characters = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80)
    places = np.array([m.span(1) for m in WORD.finditer(text)], np.int64).reshape(-1, 2)
    if len(places) < words:
        return
    starts, ends = characters[places[: len(places) - words + 1, 0]], characters[places[words - 1 :, 1]]
    spans = np.array([(r["start"], r["end"]) for r in repeats])
    span = np.searchsorted(spans[:, 0], starts, "right") - 1
    for i in np.flatnonzero((span >= 0) & (ends <= spans[span, 1])):
        start, end = int(starts[i]), int(ends[i])
        yield hashlib.blake2b(data[start:end], digest_size=16).digest(), start, end


def remove_long_repeats(documents: DataFrame, more_than: int = 50) -> DataFrame:
    """``documents`` without the passages of over ``more_than`` words that occur more than once.

    So many words take at least one byte each and one between them. Repeats of that many bytes are found
    first; of the text they cover, runs of words that occur twice are removed. Several short repeats in
    a row are therefore not taken for a long one. Rows that share a ``doc_id`` become one.
    """
    words = more_than + 1
    documents = one_row_per_document(documents)
    found = with_repeats(documents.select("doc_id", "text"), find_repeats(documents, 2 * words - 1)).filter("repeats IS NOT NULL")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            for doc_id, text, repeats in zip(batch["doc_id"], batch["text"], batch["repeats"]):
                rows = list(word_windows(text.as_py(), repeats.as_py(), words))
                if rows:
                    digests, starts, ends = zip(*rows)
                    columns = [pa.array(digests, pa.binary()), pa.array([doc_id.as_py()] * len(rows), pa.int64())]
                    columns += [pa.array(starts, pa.int64()), pa.array(ends, pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["digest", "doc_id", "start", "end"])

    runs = staged(found.mapInArrow(windows, "digest binary, doc_id long, start long, end long"), "word-runs")
    repeated = staged(runs.groupBy("digest").count().filter(F.col("count") > 1).select("digest"), "repeated-word-runs")
    return _without_repeats(documents, staged(joined_intervals(runs.join(repeated, "digest")), "long-repeats"))
