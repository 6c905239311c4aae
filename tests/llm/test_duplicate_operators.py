"""The similarity join, repeated passages and the pipeline that uses them, against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from orderlake.llm import components, disclosure, jaccard_join, repeated_passages
from orderlake.llm.staging import staged

DOCUMENTS = "doc_id long, text string, source string, count int"
ODD_TEXTS = [None, "", " \n ", "one", "ONE", "one two three", "one\ttwo\x0bthree", "é É", "é é"]


def near_copies(seed: int, families: int, copies: int, length: int) -> list[str]:
    """Texts in families whose members differ in a few words, and share a passage with other families."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3000)]
    passage = draw.choices(vocabulary, k=25)
    texts = []
    for _ in range(families):
        base = draw.choices(vocabulary, k=draw.randrange(5, length)) + passage
        for _ in range(copies):
            changed = list(base)
            for _ in range(draw.randrange(4)):
                changed[draw.randrange(len(changed))] = draw.choice(vocabulary)
            texts.append(" ".join(changed))
    return texts


def smallest_reachable(nodes, links) -> dict[int, int]:
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def plain_join(texts: dict[int, str | None], length: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j : j + length]) for j in range(len(words) - length + 1)} or ({tuple(words)} if words else set())
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    reach = smallest_reachable(sets, links)
    return {i: (len(s), reach[i]) for i, s in sets.items()}


@pytest.mark.parametrize(("length", "percent", "group_size"), [(4, 85, 256), (5, 80, 4), (1, 60, 16)])
def test_components_are_those_of_all_links(spark, length, percent, group_size):
    texts = dict(enumerate([*near_copies(length, 12, 12, 160), *near_copies(9, 25, 3, 12), *ODD_TEXTS]))
    documents = spark.createDataFrame([(i, t, "s", 1) for i, t in texts.items()], DOCUMENTS)
    found = jaccard_join.similar_documents(documents, length, percent, group_size).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_join(texts, length, percent)


def test_join_of_no_documents(spark):
    assert jaccard_join.similar_documents(spark.createDataFrame([], DOCUMENTS)).count() == 0


@pytest.mark.parametrize("few", [0, 300, components.FEW_LINKS])
def test_long_chains_are_one_component_after_few_rounds(spark, monkeypatch, few):
    rounds = []
    monkeypatch.setattr(components, "staged", lambda rows, name: rounds.append(name) or staged(rows, name))
    order = random.Random(2).sample(range(1000), 1000)
    links = [*zip(order, order[1:])][:800] + [(2000, 2000), (2001, 2002), (2002, 2001), (2001, 2002)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"), few).collect()
    nodes = {n for link in links for n in link}
    assert {r.node: r.component for r in found} == smallest_reachable(nodes, links) and len(found) == len(nodes)
    assert rounds.count("moved-nodes") <= 20


# ---------------------------------------------------------------- repeated passages


def plain_removal(texts: dict[int, str | None], length: int) -> dict[int, tuple[int, int, int, str]]:
    data = {i: (t or "").encode() for i, t in texts.items()}
    counts = Counter(b[s : s + length] for b in data.values() for s in range(len(b) - length + 1))
    result = {}
    for i, b in data.items():
        gone = np.zeros(len(b) + 2, bool)
        for s in range(len(b) - length + 1):
            if counts[b[s : s + length]] > 1:
                gone[s + 1 : s + length + 1] = True
        kept = bytes(x for x, g in zip(b, gone[1:-1]) if not g)
        runs = int((np.diff(gone.astype(int)) == 1).sum())
        result[i] = (len(b), len(b) - len(kept), runs, hashlib.sha256(kept).hexdigest())
    return result


def passages(seed: int) -> dict[int, str | None]:
    draw = random.Random(seed)
    stock = ["".join(draw.choices("abcdeé ", k=draw.randrange(5, 90))) for _ in range(12)]
    texts = ["".join(draw.choice(stock) if draw.random() < 0.6 else "".join(draw.choices("xyzäö ", k=30)) for _ in range(8)) for _ in range(60)]
    return dict(enumerate([*texts, *texts[:3], "a" * 300, "abc" * 60, *ODD_TEXTS]))


def test_a_passage_in_every_text_costs_few_rows(spark, monkeypatch):
    draw, length, written = random.Random(5), 64, []
    letters = lambda n: "".join(draw.choices("abcdefghijklmnop", k=n))
    passage = letters(200)
    texts = {i: letters(100 + i % 7) + passage + letters(90) for i in range(120)}

    def staged(rows, name, plain=repeated_passages.staged):
        found = plain(rows, name)
        written.append((name, found.count()))
        return found

    monkeypatch.setattr(repeated_passages, "staged", staged)
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = repeated_passages.repeated_intervals(documents, length, crowd=20).collect()
    windows = [(i, at, t[at : at + length]) for i, t in texts.items() for at in range(len(t) - length + 1)]
    counts = Counter(w for _, _, w in windows)
    expected = {(i, b) for i, at, w in windows if counts[w] > 1 for b in range(at, at + length)}
    assert {(r.doc_id, b) for r in found for b in range(r.start, r.end)} == expected
    assert sum(n for name, n in written if name != "anchors") < len([w for _, _, w in windows if counts[w] > 1])


def test_lines_drawn_in_many_texts_cost_few_rows(spark, monkeypatch):
    draw, length, written = random.Random(9), 40, []
    letters = lambda n: "".join(draw.choices("abcdefghijklmnop", k=n))
    texts = {i: letters(60) + "-=" * (150 + i % 3) + letters(60) for i in range(40)} | {40: letters(50) + "-=" * 20 + letters(50)}

    def staged(rows, name, plain=repeated_passages.staged):
        found = plain(rows, name)
        written.append((name, found.count()))
        return found

    monkeypatch.setattr(repeated_passages, "staged", staged)
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = repeated_passages.repeated_intervals(documents, length, crowd=20).collect()
    counts = Counter(t[at : at + length] for t in texts.values() for at in range(len(t) - length + 1))
    expected = {(i, b) for i, t in texts.items() for at in range(len(t) - length + 1) if counts[t[at : at + length]] > 1 for b in range(at, at + length)}
    assert {(r.doc_id, b) for r in found for b in range(r.start, r.end)} == expected
    assert max(n for _, n in written) < 10 * len(texts)  # each has about 140 anchors in its line


def test_text_that_occurs_once_is_not_stored(spark, monkeypatch):
    draw, written = random.Random(6), []
    text = lambda count: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(count))
    passage = text(60)
    rows = [(i, text(400) + (" " + passage if i < 2 else ""), "s", 1) for i in range(40)]

    def staged(rows, name, plain=repeated_passages.staged):
        found = plain(rows, name)
        written.append(found.count())
        return found

    monkeypatch.setattr(repeated_passages, "staged", staged)
    found = repeated_passages.remove_long_repeats(spark.createDataFrame(rows, DOCUMENTS)).orderBy("doc_id").collect()
    assert [r.text for r in found] == [t.replace(passage, "") for _, t, *_ in rows]
    assert sum(written) < 5 * len(rows)


@pytest.mark.parametrize(("length", "crowd"), [(20, 50_000), (33, 50_000), (20, 4)])
def test_removed_bytes_are_those_that_repeat(spark, monkeypatch, length, crowd):
    texts = passages(length)
    plain = repeated_passages.repeated_intervals
    monkeypatch.setattr(repeated_passages, "repeated_intervals", lambda d, n: plain(d, n, strings_per_group=50, crowd=crowd))
    documents = spark.createDataFrame([(i, t, "s", 1) for i, t in texts.items()], DOCUMENTS)
    found = {r.doc_id: tuple(r)[1:] for r in repeated_passages.report_repeats(documents, length).collect()}
    assert found == plain_removal(texts, length)


def test_anchors_of_long_texts_do_not_depend_on_steps(monkeypatch):
    text = "".join(random.Random(1).choices("abcd", k=5000)).encode()

    def owners() -> dict[int, int]:
        hashes, places = repeated_passages.find_anchors(text, 40)
        return {s: (p, h) for h, (p, first, last) in zip(hashes, places.tolist()) for s in range(first, last + 1)}

    whole = owners()
    monkeypatch.setattr(repeated_passages, "STEP", 700)
    assert owners() == whole and sorted(whole) == list(range(len(text) - 39))


def test_removal_keeps_other_columns_and_whole_characters(spark):
    shared = "é" * 30 + "the same words in two places"
    rows = [(1, "first " + shared, "a", 1), (2, "second " + shared, "b", 2), (3, "alone", "c", 3), (4, None, None, None)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, DOCUMENTS), length=40).orderBy("doc_id").collect()
    assert [r.text for r in found] == ["first", "second", "alone", None]
    assert [tuple(r)[2:] for r in found] == [tuple(r)[2:] for r in rows]
    assert repeated_passages.report_repeats(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_long_repeats_are_counted_in_words(spark):
    draw = random.Random(7)
    text = lambda count, size: " ".join("".join(draw.choices("abcdeé", k=size)) for _ in range(count))
    tiny, long, short, left, right = text(51, 1), text(51, 5), text(50, 9), text(30, 8), text(30, 8)
    texts = [f"{text(9, 7)} ({tiny}). {text(9, 7)}", f"{text(9, 7)} {tiny}, {text(9, 7)} {long}", f"{long} {text(9, 7)}"]
    texts += [f"{text(9, 7)} {short} {text(9, 7)}", f"{text(9, 7)} {short} {text(9, 7)}"]
    texts += [f"{text(9, 7)} {left} {right}", f"{left} {text(9, 7)}", f"{text(9, 7)} {right}"]  # two short ones in a row
    rows = [(i, t, "s", 1) for i, t in enumerate([*texts, None, ""])]
    found = repeated_passages.remove_long_repeats(spark.createDataFrame(rows, DOCUMENTS)).orderBy("doc_id").collect()
    assert [r.text for r in found] == [t and t.replace(tiny, "").replace(long, "") for _, t, *_ in rows]


def test_repeated_rows_are_one_document(spark):
    text = " ".join(f"word{i}" for i in range(80)) + " someone@example.org"  # a made-up address
    rows = [(1, text, "s", 1), (1, text, "s", 1), (2, "short", "s", 1), (None, text, "s", 1)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    assert [tuple(r) for r in repeated_passages.remove_repeats(documents, 40).orderBy("doc_id").collect()] == [rows[0], rows[2]]
    assert [r.text for r in repeated_passages.remove_long_repeats(documents).orderBy("doc_id").collect()] == [text, "short"]
    assert [r.n_removed for r in repeated_passages.report_repeats(documents, 40).collect()] == [0, 0]
    assert sorted(r.component_id for r in jaccard_join.similar_documents(documents).collect()) == [1, 2]
    assert [r.n_email for r in disclosure.report_disclosures(documents).orderBy("doc_id").collect()] == [1, 0]


def test_columns_may_have_any_name(spark):
    passage = "the same words in two places, more than once"
    rows = [(1, "a " + passage + " x@y.org", 5, 6), (2, "b " + passage, 7, 8)]  # a made-up address
    documents = spark.createDataFrame(rows, "doc_id long, text string, _repeats int, _spans int")
    assert [tuple(r)[2:] for r in repeated_passages.remove_repeats(documents, 40).orderBy("doc_id").collect()] == [(5, 6), (7, 8)]
    assert [tuple(r)[2:] for r in disclosure.sanitise(documents).orderBy("doc_id").collect()] == [(5, 6), (7, 8)]


# ---------------------------------------------------------------- pipeline


def test_pipeline_keeps_repeated_rows_once_and_runs_on_none(spark):
    draw = random.Random(5)
    text = lambda: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(80))
    rows = [(i, text() + " a@b.org", "en", "s", 1) for i in range(4)]  # a made-up address
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for given, expected in (([*rows, *rows[:2], rows[0]], [0, 1, 2, 3]), ([], [])):
        docs = spark.createDataFrame(given, schema)
        for name, stage in corpus_pipeline.STAGES:
            docs = staged(stage(spark, docs, "unused"), name.replace(" ", "-"))
        assert sorted(r.doc_id for r in docs.collect()) == expected


def test_pipeline_keeps_texts_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 %%", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "unused").collect()] == [1]


def test_pipeline_cuts_passages_of_over_fifty_words(spark):
    draw = random.Random(8)
    text = lambda: " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(55))
    passage = text()  # 329 bytes
    docs = spark.createDataFrame([(i, f"{text()} {passage} {text()}", "en", 1) for i in range(2)], "doc_id long, text string, lang string, n_chars long")
    found = corpus_pipeline.drop_repeated_passages(spark, docs, "unused").collect()
    assert len(found) == 2 and all(passage not in r.text and r.n_chars == len(r.text) for r in found)


def test_pipeline_drops_copies_passages_and_personal_data(spark):
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(500)]
    text = lambda: " ".join(draw.choices(vocabulary, k=80))
    base, passage = text(), text()
    rows = [(1, base, "en", "s", 1), (2, base + " more", "en", "s", 1), (3, None, "en", "s", 1), (4, "1234 %%", None, "s", 1)]
    rows += [(5, f"{text()} {passage}", "en", "s", 1), (6, f"{text()} {passage}", "en", "s", 1)]
    rows += [(7, f"{text()} someone@example.org {text()}", "en", "s", 1)]  # a made-up address
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = [docs]
    for name, stage in corpus_pipeline.STAGES:
        kept.append(stage(spark, kept[-1], "unused").cache())
    languages, copies, repeats, private, packed = [{r.doc_id: r for r in k.collect()} for k in kept[1:]]
    assert set(languages) == {1, 2, 5, 6, 7} and set(copies) == {1, 5, 6, 7} and set(packed) == {1, 5, 6, 7}
    assert copies[5].text.endswith(passage) and passage not in repeats[5].text + repeats[6].text
    assert "[email]" in private[7].text and private[1].text == copies[1].text
    assert all(k.columns == docs.columns for k in kept[:-1]) and repeats[5].n_chars == len(repeats[5].text)
