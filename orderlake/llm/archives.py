"""Web archives (WARC) of pages, and one index of all their captures.

Pages are written as standard WARC records. A payload that several pages share is stored once, as the
response of the page with the smallest id; the others are revisits that refer to it.

Reading an archive gives a run: its captures, sorted by URL key and time. The index merges all runs. The
range of keys is dealt out among tasks, so a URL with very many captures spreads over several of them, and
each task merges its share of the runs with a loser tree. The result is every URL's capture history, in order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType

from orderlake.llm.staging import staged
from orderlake.session import fresh_path

VERSION, LINE, BLANK_LINE = "WARC/1.1", "\r\n", "\r\n\r\n"
RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
TEXT, NUMBER = pa.string(), pa.int64()
CAPTURE = pa.schema(
    [("archive", TEXT), ("url_key", TEXT), ("captured_at", TEXT), ("page_id", NUMBER), ("offset", NUMBER), ("length", NUMBER)]
    + [("payload_bytes", NUMBER), ("payload_digest", TEXT), ("record_type", TEXT), ("refers_to", NUMBER)]
)


@F.pandas_udf(StringType())
def _base32(digests: pd.Series) -> pd.Series:
    return digests.map(lambda hexadecimal: base64.b32encode(bytes.fromhex(hexadecimal)).decode())


def _page(page_id: Column) -> Column:
    return F.format_string("<urn:page:%d>", page_id)


def mark_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``pages`` with ``payload, size, digest`` and ``original``: the page whose payload theirs repeats, if any."""
    payload = F.coalesce("html", F.lit(""))
    size = F.octet_length(payload).cast("long")
    sized = pages.select("page_id", "url", payload.alias("payload"), size.alias("size"), F.sha1(payload).alias("digest"))
    digests = staged(sized.filter(F.col("size") >= min_bytes).select("page_id", "digest"), "payload-digests")
    shared = digests.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).filter("n > 1")
    revisits = digests.join(staged(shared, "shared-payloads"), "digest").filter("page_id > original")
    return sized.join(revisits.select("page_id", "digest", "original").distinct(), ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, path: str, captured_at: Column, min_bytes: int = 0, archive_bytes: int = 16 << 20) -> None:
    """Write a record for every page (``page_id, url, html``) to archives of about ``archive_bytes`` in ``path``.

    A null page text is empty. Payloads of fewer than ``min_bytes`` are never revisits. Line ends in a URL
    are percent-encoded. An archive is compressed as a whole, and offsets count its plain bytes. Rows without
    a ``page_id`` are left out, since no record could be named after them.
    """
    rows = mark_revisits(pages.filter(F.col("page_id").isNotNull()), min_bytes)
    is_revisit = F.col("original").isNotNull()
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), "size", F.lit(BLANK_LINE))
    block = F.when(is_revisit, http).otherwise(F.concat(http, "payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _page(F.col("page_id")),
        "WARC-Date": F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32("digest")),
        "WARC-Refers-To": F.when(is_revisit, _page(F.col("original"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length("block").cast("string"),
    }
    header = F.concat_ws(LINE, F.lit(VERSION), *(F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()))
    records = rows.withColumn("block", block).select(F.concat(header, F.lit(BLANK_LINE), "block").alias("record"))
    mean = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    writer = records.write.option("compression", "gzip").option("lineSep", BLANK_LINE).option("maxRecordsPerFile", max(1, int(archive_bytes / (mean + 600))))
    writer.text(path)


def url_key(url: str) -> str:
    """The form a URL is sorted by: its host read from the right, then the rest, all in lower case."""
    rest = url.lower().partition("://")[2] or url.lower()
    ends = [i for i in map(rest.find, "/?#") if i >= 0]
    host, path = (rest[: min(ends)], rest[min(ends) :]) if ends else (rest, "/")
    return ",".join(reversed(host.removeprefix("www.").split("."))) + ")" + path


def read_records(data: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """``(offset, length, fields, block)`` of an archive's records."""
    offset = 0
    while offset < len(data):
        start = data.index(BLANK_LINE.encode(), offset)
        version, *lines = data[offset:start].decode().split(LINE)
        fields = dict(line.split(": ", 1) for line in lines)
        start += len(BLANK_LINE)
        end = start + int(fields["Content-Length"])
        if version != VERSION or data[end : end + len(BLANK_LINE)] != BLANK_LINE.encode():
            raise ValueError(f"no WARC record of the stated length at byte {offset}")
        yield offset, end - offset, fields, data[start:end]
        offset = end + len(BLANK_LINE)


def capture(archive: str, offset: int, length: int, fields: dict[str, str], block: bytes) -> tuple:
    """A record's row in the index; a payload that does not have the stated digest is an error."""
    http, _, payload = block.partition(BLANK_LINE.encode())
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == RESPONSE and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']} in {archive} is damaged")
    size = int(http.rpartition(b"Content-Length: ")[2])
    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
    key, page = url_key(fields["WARC-Target-URI"]), number("WARC-Record-ID")
    return archive, key, fields["WARC-Date"], page, offset, length, size, digest, fields["WARC-Type"], number("WARC-Refers-To")


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """The captures in all archives under ``path``, those of an archive in order of URL key, time and page."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch["path"].to_pylist(), batch["content"]):
                data = gzip.decompress(content.as_py())
                run = sorted((capture(archive, *record) for record in read_records(data)), key=lambda row: row[1:4])
                if run:
                    arrays = [pa.array(c, f.type) for c, f in zip(zip(*run), CAPTURE)]
                    yield pa.RecordBatch.from_arrays(arrays, schema=CAPTURE)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, from_arrow_schema(CAPTURE))


def merge_runs(runs: Sequence[Sequence]) -> Iterator[tuple[int, int]]:
    """``(run, position)`` of all items of sorted, non-empty runs in order; ties go to the earlier run.

    In the loser tree every inner node holds the run that lost there, so replacing the winner takes one
    comparison per level.
    """
    count = len(runs)
    at = [0] * count
    tree = [-1] * max(count, 1)  # tree[0] is the winner

    def wins(a: int, b: int) -> bool:
        if at[a] == len(runs[a]) or at[b] == len(runs[b]):
            return at[b] == len(runs[b]) and (at[a] < len(runs[a]) or a < b)
        x, y = runs[a][at[a]], runs[b][at[b]]
        return x < y or (x == y and a < b)

    def play(run: int) -> None:
        node = (count + run) // 2
        while node:
            if tree[node] < 0:  # while the tree is built, the first to arrive waits for the other
                tree[node] = run
                return
            if wins(tree[node], run):
                tree[node], run = run, tree[node]
            node //= 2
        tree[0] = run

    for run in range(count):
        play(run)
    for _ in range(sum(map(len, runs))):
        run = tree[0]
        yield run, at[run]
        at[run] += 1
        play(run)


def capture_index(spark: SparkSession, path: str, captures_per_task: int = 100_000) -> DataFrame:
    """All captures in the archives under ``path``, ordered by URL key, time and page over all partitions."""
    captures = staged(read_runs(spark, path), "capture-runs")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, CAPTURE)
        if not table.num_rows:
            return
        keys = list(zip(*(table[name].to_pylist() for name in ("url_key", "captured_at", "page_id"))))
        runs: dict[str, list[int]] = {}
        for row, archive in enumerate(table["archive"].to_pylist()):
            runs.setdefault(archive, []).append(row)
        rows = [sorted(run, key=keys.__getitem__) for run in runs.values()]  # one pass: a run arrives in order
        order = [rows[run][i] for run, i in merge_runs([[keys[row] for row in run] for run in rows])]
        yield from table.take(np.array(order)).combine_chunks().to_batches()

    tasks = max(1, -(-captures.count() // captures_per_task))
    return captures.repartitionByRange(tasks, "url_key", "captured_at", "page_id").mapInArrow(merge, from_arrow_schema(CAPTURE))


def archive_pages(pages: DataFrame, captured_at: Column | None = None, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives in the shared folder, read these back, and return their index."""
    spark = pages.sparkSession
    path = fresh_path(spark, "archives")
    write_archives(pages, path, F.current_timestamp() if captured_at is None else captured_at, min_bytes)
    return capture_index(spark, path)
