"""The filter audit, conversation repair and web archives, against brute force and round trips."""

from __future__ import annotations

import base64
import gzip
import hashlib
import heapq
import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from orderlake.llm import archives, filter_audit, turn_repair

WHITE = re.compile("[\x20\x09-\x0d]+")


def plain_audit(documents, labels) -> dict:
    """Every order applied to every document, one after the other."""
    texts = {i: text or "" for i, text, _ in documents}
    fails = {}
    for i, text in texts.items():
        words = [w for w in WHITE.split(text) if w]
        fails[i] = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            "D": any(c in text for c in "#$%&*|"),
            "E": any(other == text and j < i for j, other in texts.items()),
        }
    result = {}
    for part in {lang or "" for *_, lang in documents}:
        ids = [i for i, _, lang in documents if (lang or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = ids
            for step, f in enumerate(order, 1):
                gone = [i for i in left if fails[i][f]]
                left = [i for i in left if not fails[i][f]]
                shapley[f] += len(gone)
                redundant = sum(fails[i][f] for i in ids) - len(gone)
                unique = sum(fails[i][f] and sum(fails[i].values()) == 1 for i in ids)
                good, toxic = (sum((labels.get(i) or (0, 0))[k] == 1 for i in gone) for k in range(2))
                result[part, order, step] = (len(left), len(gone), redundant, unique, good, toxic)
        result |= {k: (*v, shapley[k[1][k[2] - 1]]) for k, v in result.items() if k[0] == part}
    return result


def test_filters_in_every_order(spark):
    draw = random.Random(1)
    words = lambda n: " ".join("".join(draw.choices("abcdé", k=6)) for _ in range(n))
    texts = [words(120), words(120).upper(), words(50) + " #", words(5) * 40, words(150), None, "", " \n", "x" * 3000, words(110) + "|"]
    texts = [draw.choice(texts) for _ in range(60)]
    documents = [(i, t, draw.choice(["en", "de", None, ""])) for i, t in enumerate(texts)]
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 70, 2)}
    rows = spark.createDataFrame([(*d, 5) for d in [*documents, documents[3]]], "doc_id long, text string, lang string, n int")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(rows, marks)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == plain_audit(documents, labels)
    assert filter_audit.audit_filters(rows.limit(0), marks).count() == 0


# ---------------------------------------------------------------- conversations


def plain_repair(turns) -> tuple[int, str, tuple]:
    """The cheapest edits and what they leave, by trying all of them breadth first in order of cost and initials."""
    queue, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, last, left = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, audit, left
        if (at, last) in seen:
            continue
        seen.add((at, last))
        new = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 5, audit + "I", at, new[0], (*left, (new, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last, left))
            if fault not in (turn_repair.BLANK, turn_repair.DUPLICATE):
                extra = 5 * (fault == turn_repair.TRUNCATED)
                heapq.heappush(queue, (cost + 1 + extra, audit + "R", at + 1, new[0], (*left, (new, text))))
                if role[:1] == new[0] or (role[:1] == "s" and not last):
                    heapq.heappush(queue, (cost + extra, audit + "K", at + 1, role[0], (*left, (role, text))))


def test_cheapest_edits_and_bounded_search():
    draw = random.Random(2)
    for case in range(3000):
        roles = draw.choice([["user", "assistant"], ["user", "assistant", "system"], ["user", "assistant", "system", " ", ""]])
        turns = [(draw.choice(roles), f"t{i}", draw.choice([0, 0, 0, 1, 2, 3])) for i in range(draw.randrange(1, 12))]
        edits = list(turn_repair._all_edits((0, i, *turn) for i, turn in enumerate(turns)))
        found = edits[-1].cost, "".join(e.kind for e in edits), tuple(e.turn for e in edits if e.turn)
        assert found == plain_repair(turns), turns
    search, pending = turn_repair.TurnRepair(), 0
    for i in range(5000):
        pending += 1 - len(list(search.add(draw.choice(roles[:3]), "t", draw.choice([0, 0, 1, 3]))))
        assert pending < 200  # edits are given out long before the end


def test_conversations_are_audited_and_repaired(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 1, "assistant", "Yes."), (1, 4, "user", "So"), (1, 5, "assistant", "Ok!\n")]
    rows += [(2, None, None, None), (3, 7, "system", "Be kind."), (3, None, "user", "Why?"), (4, 2, "user", " \t"), (4, 3, "assistant", None)]
    turns = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, fault int")
    found = {r.conv_id: tuple(r)[1:] for r in turn_repair.audit_conversations(turns).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found[1] == (2, 0, 1, 1, 1, 6, "KDDDK", sha("user:Hi.", "assistant:Ok!\n"))
    assert found[2] == (0, 1, 0, 0, 0, 2, "D", sha())
    assert found[3] == (0, 0, 0, 0, 1, 1, "KR", sha("user:Why?", "assistant:Be kind."))
    assert found[4] == (0, 2, 0, 0, 0, 4, "DD", sha())
    edits = turn_repair.repair_conversations(turns).filter("conv_id in (2, 3)").orderBy("conv_id", "position").collect()
    assert [tuple(e)[2:] for e in edits] == [("D", None, None), ("K", "user", "Why?"), ("R", "assistant", "Be kind.")]
    assert turn_repair.audit_conversations(turns.limit(0)).count() == 0


# ---------------------------------------------------------------- web archives


@pytest.mark.parametrize("min_bytes", [0, 4])
def test_archives_give_back_what_was_written(spark, scratch_dir, min_bytes):
    texts = [None, "", "é", "<p>a</p>", "WARC/1.1\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n", "x\r\n\r\n", "\r\n", "y" * 100_000]
    urls = ["http://www.a.org/b?c", "http://a.org/b", "http://z.b.org#x", None, "", "no scheme", "http://a.org/\r\nWARC-Type: x"]
    draw = random.Random(3)
    pages = [(i, draw.choice(urls), draw.choice(texts)) for i in draw.sample(range(1000), 90)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").repartition(5)
    path = f"{scratch_dir}/archives"
    archives.write_archives(table, path, F.timestamp_seconds("page_id"), min_bytes, archive_bytes=1 << 18)
    index = archives.capture_index(spark, path, captures_per_task=20).collect()
    expected = {}
    for i, _, text in pages:
        payload = (text or "").encode()
        same = min(j for j, _, other in pages if (other or "") == (text or ""))
        refers = same if same != i and len(payload) >= min_bytes else None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[i] = (len(payload), digest, "response" if refers is None else "revisit", refers)
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in index} == expected
    keys = [(r.url_key, r.captured_at, r.page_id) for r in index]
    assert keys == sorted(keys) and len({r.archive for r in index}) > 3
    for r in index[:5]:  # offsets lead to the records
        with gzip.open(r.archive.removeprefix("file:")) as file:
            record = file.read()[r.offset : r.offset + r.length]
        assert record.startswith(b"WARC/1.1\r\n") and f"<urn:page:{r.page_id}>".encode() in record


def test_no_pages_and_repeated_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.org/", "x"), (1, "http://a.org/", "x"), (None, None, None)], "page_id long, url string, html string")
    assert [(r.page_id, r.record_type) for r in archives.archive_pages(pages).collect()] == [(1, "response")] * 2
    assert archives.archive_pages(pages.limit(0)).count() == 0


def test_runs_are_merged_in_order():
    draw = random.Random(4)
    for count in range(1, 12):
        runs = [sorted(draw.choices(range(20), k=draw.randrange(1, 9))) for _ in range(count)]
        merged = list(archives.merge_runs(runs))
        assert [(runs[r][i], r, i) for r, i in merged] == sorted((v, r, i) for r, run in enumerate(runs) for i, v in enumerate(run))
    assert list(archives.merge_runs([])) == []
