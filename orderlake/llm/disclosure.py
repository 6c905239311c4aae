"""Sanitising personal data by how much the words around it give away.

Identifiers (e-mail and IP addresses, card and phone numbers) are found by their form. Each stands for
several protected entities: itself, the mail domain, network, issuer or area it belongs to, and its kind.
Most identifiers are rare, but these wider entities recur, so the corpus tells which nearby terms reveal
them: a term discloses an entity to the degree that seeing the term removes the uncertainty about the
entity, that is their pointwise mutual information divided by the information the entity itself carries.
Terms over one threshold are generalised, over a higher one removed, wherever in the corpus they stand.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlake.llm.batches import in_slices
from orderlake.llm.bit_filter import BitFilter
from orderlake.llm.staging import one_row_per_document, staged, unused_name

IDENTIFIERS = ("email", "ip", "card", "phone")
KINDS = (*IDENTIFIERS, "generalised", "removed")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TERM = re.compile(r"[^\W\d_]{3,}")
#: Characters on either side of an identifier that are searched for its neighbouring terms.
REACH_CHARS = 400

SPANS = "array<struct<start:int,kind:int,end:int>>"
NEARBY = "array<struct<entity:string,term:string>>"
#: Terms are first looked up by this many bits of a checksum, so that any number of them fits in memory.
CHECKSUM_BITS = 22


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_identifiers(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all identifiers in order; kinds overlap freely, one kind does not."""
    found = []
    last = 0
    if "@" in text:
        for match in DOMAIN.finditer(text):
            start = match.start()
            while start > last and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < match.start():
                last = match.end()
                found.append((start, 0, last))
    for match in IP.finditer(text):
        if all(len(part := p.lstrip("0")) < 4 and int(part or 0) <= 255 for p in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 12:
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((match.start(), 2, match.end()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 9 <= sum(c in "0123456789" for c in match[0]) <= 15:
                found.append((match.start(), 3, match.end()))
    return sorted(found)


def protected_entities(kind: int, identifier: str) -> list[str]:
    """What an identifier stands for, from itself to its kind; numbers are the same however they are spaced."""
    name, value = KINDS[kind], identifier.lower()
    if name == "email":
        wider = value[value.index("@") :]
    elif name == "ip":
        wider = ".".join(value.split(".")[:2]) + "."
    else:
        value = re.sub("[^0-9]", "", value)
        wider = value[:6] if name == "card" else value[:-7]
    return [f"{name}:{value}", f"{name} of:{wider}", name]


def distinct_terms(text: str) -> set[str]:
    """The terms of a text in lower case."""
    return set(map(str.lower, set(TERM.findall(text))))


def nearby_terms(text: str, spans: list[tuple[int, int, int]], reach: int) -> set[tuple[str, str]]:
    """``(entity, term)`` for up to ``reach`` terms on either side of each identifier.

    Terms that overlap an identifier are part of it and left out.
    """
    near = set()
    for start, kind, end in spans:
        before = list(TERM.finditer(text, max(0, start - REACH_CHARS), start))[-reach:]
        after = list(TERM.finditer(text, end, min(len(text), end + REACH_CHARS)))[:reach]
        terms = {m[0].lower() for m in before + after if not any(s < m.end() and m.start() < e for s, _, e in spans)}
        near.update((entity, term) for entity in protected_entities(kind, text[start:end]) for term in terms)
    return near


def identifier_mentions(documents: DataFrame, reach: int) -> DataFrame:
    """Per document its identifiers' ``spans``, the ``entities`` they stand for and the terms ``near`` them.

    Null texts count as empty.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span_type = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        near_type = pa.list_(pa.struct([("entity", pa.string()), ("term", pa.string())]))
        for batch in in_slices(batches):
            spans, entities, near = [], [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                found = find_identifiers(text)
                spans.append([dict(zip(("start", "kind", "end"), s)) for s in found])
                entities.append(sorted({e for start, kind, end in found for e in protected_entities(kind, text[start:end])}))
                near.append([dict(zip(("entity", "term"), t)) for t in sorted(nearby_terms(text, found, reach))])
            arrays = [batch["doc_id"], pa.array(spans, span_type), pa.array(entities, pa.list_(pa.string())), pa.array(near, near_type)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "spans", "entities", "near"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, f"doc_id long, spans {SPANS}, entities array<string>, near {NEARBY}"
    )


def filter_of(terms: DataFrame) -> BitFilter:
    """A filter of ``terms`` (``term``) by their checksums."""
    return BitFilter(terms, F.crc32(F.col("term").cast("binary")), CHECKSUM_BITS)


def likely_terms(chosen: BitFilter, terms: set[str]) -> set[str]:
    """Those of ``terms`` that pass the filter."""
    listed = list(terms)
    checksums = np.fromiter((zlib.crc32(t.encode()) for t in listed), np.uint64, len(listed))
    return {listed[i] for i in np.flatnonzero(chosen.test(checksums))}


def term_frequencies(documents: DataFrame, terms: DataFrame, flush_at: int = 200_000) -> DataFrame:
    """``term, documents``: in how many documents of the whole corpus each of ``terms`` occurs.

    Some other terms are counted too, but few: most don't pass the filter, and are never shuffled.
    """
    chosen = filter_of(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["term", "n"]
            )
            seen.clear()
            return batch

        for batch in in_slices(batches):
            for text in batch["text"]:
                seen.update(likely_terms(chosen, distinct_terms(text.as_py() or "")))
                if len(seen) >= flush_at:
                    yield counted()
        yield counted()

    return documents.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("documents"))


def disclosing_terms(
    mentions: DataFrame, documents: DataFrame, generalise_at: float, remove_at: float, min_documents: int
) -> DataFrame:
    """``term, kind`` for the terms that reveal a protected entity; the one revealed most decides the kind.

    Probabilities are shares of documents. A pair must meet in at least ``min_documents`` of them,
    since a single meeting says nothing about how strongly two things belong together.
    """
    total = documents.count()
    near = mentions.select(F.explode("near").alias("n")).select("n.entity", "n.term")
    together = staged(
        near.groupBy("entity", "term").agg(F.count("*").alias("together")).filter(F.col("together") >= min_documents),
        "co-occurrence",
    )
    entities = mentions.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count("*").alias("mentioned"))
    entities = entities.filter(F.col("mentioned") >= min_documents)
    terms = term_frequencies(documents, together)
    information = F.log(F.lit(total) / F.col("mentioned"))
    mutual = F.log(F.col("together") * F.lit(total) / (F.col("mentioned") * F.col("documents")))
    disclosure = F.when(information > 0, mutual / information)
    return (
        together.join(staged(entities, "entities"), "entity")
        .join(staged(terms, "terms"), "term")
        .filter(disclosure >= generalise_at)
        .groupBy("term")
        .agg(F.max(F.when(disclosure >= remove_at, 5).otherwise(4)).alias("kind"))
    )


def term_occurrences(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id, kind, start, end`` wherever one of ``terms`` (``term, kind``) stands outside an identifier."""
    chosen = filter_of(terms)

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            rows = []
            for doc_id, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = value.as_py() or ""
                likely = likely_terms(chosen, distinct_terms(text))
                if likely:
                    inside = np.zeros(len(text), bool)
                    for start, _, end in find_identifiers(text):
                        inside[start:end] = True
                    for match in TERM.finditer(text):
                        if (term := match[0].lower()) in likely and not inside[match.start() : match.end()].any():
                            rows.append((doc_id, term, match.start(), match.end()))
            if rows:
                kinds = (pa.int64(), pa.string(), pa.int32(), pa.int32())
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "term", "start", "end"])

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    found = texts.mapInArrow(locate, "doc_id long, term string, start int, end int")
    return found.join(terms, "term").select("doc_id", "kind", "start", "end")


def find_disclosures(
    documents: DataFrame, reach: int = 8, generalise_at: float = 0.9, remove_at: float = 0.98, min_documents: int = 3
) -> DataFrame:
    """``doc_id, base, spans`` per document: its identifiers, and those with the terms that reveal any.

    Both are sorted arrays of ``(start, kind, end)`` in code points, ``kind`` being an index of
    ``KINDS``. ``reach`` bounds where co-occurrence is observed, not where terms are found: a revealing
    term counts in every document, also in one without identifiers. Copies of a document count as
    documents of their own, but rows that share a ``doc_id`` are one document.
    """
    documents = one_row_per_document(documents)
    mentions = staged(identifier_mentions(documents, reach), "identifier-mentions")
    revealing = staged(disclosing_terms(mentions, documents, generalise_at, remove_at, min_documents), "disclosing-terms")
    span = F.struct("start", F.col("kind").cast("int").alias("kind"), "end")
    terms = term_occurrences(documents, revealing).groupBy("doc_id").agg(F.collect_list(span).alias("terms"))
    spans = F.array_sort(F.concat("spans", F.coalesce("terms", F.array().cast(SPANS))))
    return mentions.join(staged(terms, "disclosing-spans"), "doc_id", "left").select(
        "doc_id", F.col("spans").alias("base"), spans.alias("spans")
    )


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def report_disclosures(documents: DataFrame) -> DataFrame:
    """Per document the number of identifiers of each kind, a digest of where they are, and all spans."""
    found = find_disclosures(documents)
    kinds = F.col("base.kind")
    counts = [
        (F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(IDENTIFIERS)
    ]
    return found.select(
        "doc_id", *counts, F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans")
    )


@F.pandas_udf(StringType())
def _replace(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def clean(text: str | None, found) -> str | None:
        if text is None or found is None or not len(found):
            return text
        parts, at = [], 0
        for span in found:
            if span["end"] > at:  # of overlapping spans the first names what stands in its place
                parts.append(text[at : max(at, span["start"])])
                if span["start"] >= at and span["kind"] != 5:
                    parts.append(f"[{KINDS[span['kind']]}]" if span["kind"] < 4 else "[term]")
                at = span["end"]
        return "".join([*parts, text[at:]])

    return pd.Series([clean(t, s) for t, s in zip(texts, spans)], dtype=object)


def sanitise(documents: DataFrame) -> DataFrame:
    """``documents`` with identifiers and disclosing terms generalised or removed from ``text``.

    All other columns stay as they are; a document with neither stays unchanged. Rows that share a
    ``doc_id`` become one.
    """
    documents = one_row_per_document(documents)
    spans = find_disclosures(documents.select("doc_id", "text")).filter(F.size("spans") > 0)
    key, found = unused_name(documents, "_changed"), unused_name(documents, "_spans")
    changes = staged(spans.select(F.col("doc_id").alias(key), F.col("spans").alias(found)), "changes")
    joined = documents.join(changes, F.col("doc_id") == F.col(key), "left")
    return joined.withColumn("text", _replace("text", found)).select(*documents.columns)
