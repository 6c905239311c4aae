"""Language identification, disclosure control, packing, SentencePiece coding and importance resampling."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlake.llm import disclosure, importance, language_id, packing, piece_codec

DOCUMENTS = "doc_id long, text string, lang string"
ODD_TEXTS = [None, "", " ", "\n\t", "12 %% !!", "a", "Ünïcode ﬁ 漢字 😀 İ", "x" * 3000, "a  b   c ", "it's It'll THE, the."]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(seed: int, vocabulary: str, count: int) -> str:
    return " ".join(random.Random(seed).choices(vocabulary.split(), k=count))


# ---------------------------------------------------------------- languages

NORTH, SOUTH = "skog fjell vinter snø bjørk elg hytte", "playa verano calor arena palmera fiesta noche"


def test_languages_are_told_apart_on_documents_not_learned_from(spark):
    rows = [(i, words(i, (NORTH, SOUTH)[i % 2], 30), ("no", "es")[i % 2]) for i in range(200)]
    rows += [(1000 + i, t, None) for i, t in enumerate(ODD_TEXTS)]
    found = language_id.identify_languages(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert len(found) == len(rows)
    for row in found:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1
        if row.doc_id < 1000:
            assert row.lang_pred == ("no", "es")[row.doc_id % 2]
    unknown = {r.doc_id - 1000 for r in found if r.lang_pred == language_id.UNDETERMINED}
    assert unknown == {i for i, t in enumerate(ODD_TEXTS) if not any(c.isalpha() for c in t or "")}


def test_without_labels_every_language_is_undetermined(spark):
    for rows in ([], [(1, "some text", None)]):
        found = language_id.identify_languages(spark.createDataFrame(rows, DOCUMENTS)).collect()
        assert [r.lang_pred for r in found] == ["und"] * len(rows)


def test_long_texts_count_the_same_in_steps(monkeypatch):
    text = words(3, NORTH + SOUTH, 400)
    whole = language_id.ngram_counts(text)
    monkeypatch.setattr(language_id, "STEP", 100)
    assert (language_id.ngram_counts(text) == whole).all() and whole.sum() == 3 * len(text) - 3


# ---------------------------------------------------------------- personal data

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_identifiers(text: str) -> list[tuple[int, int, int]]:
    def luhn(digits: str) -> bool:
        values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(v - 9 if v > 9 else v for v in values) % 10 == 0

    found = []
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            valid = (
                True,
                kind == 1 and all(int(p) <= 255 for p in match[0].split(".")),
                12 <= len(digits) <= 19 and luhn(digits),
                9 <= len(digits) <= 15,
            )[kind]
            if valid:
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def test_identifiers_match_their_patterns():
    # Made-up identifiers and fragments of them, strung together at random.
    parts = ["a.b@mail.example.com", "@x.y", "c@d", "_e@f.g@h.i", "10.0.0.1", "1.2.3.4.5", "300.1.1.1", "0001.2.3.255", " ", "-"]
    parts += ["4111 1111 1111 1111", "4111111111111112", "+49 (30) 123-456", "+1", "+", "7", ".", "é", "\n", "٣"]
    for seed in range(1500):
        text = "".join(random.Random(seed).choices(parts, k=12))
        assert disclosure.find_identifiers(text) == plain_identifiers(text), text


def test_terms_that_reveal_an_identifier_are_found_and_replaced(spark):
    mail = "kari@example.org"  # made up
    rows = [(i, f"write to {mail} the beekeeper of the valley", "en") for i in range(5)]
    rows += [(10 + i, f"the valley and the river {i} to write of", "en") for i in range(40)]
    rows += [(100 + i, t, None) for i, t in enumerate(ODD_TEXTS)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    report = {r.doc_id: r for r in disclosure.report_disclosures(documents).collect()}
    assert len(report) == len(rows)
    assert (report[0].n_email, report[0].n_phone, report[0].spans) == (1, 0, "email:9:25,removed:30:39")
    assert all(r.spans == "" for i, r in report.items() if i >= 10)
    clean = {r.doc_id: r for r in disclosure.sanitise(documents).collect()}
    assert clean[0].text == "write to [email] the  of the valley" and clean[0].lang == "en"
    assert all(clean[i].text == text for i, text, _ in rows if i >= 10)
    assert disclosure.report_disclosures(documents.limit(0)).count() == 0


def test_terms_are_judged_by_what_identifiers_share(spark):
    # Made-up addresses and numbers, each in one document only.
    rows = [(i, f"ask the harbourmaster at clerk{i}@port.example.org about the boat", "en") for i in range(5)]
    rows += [(10 + i, f"the switchboard is +1 (201) 555-01{i}{i} for the boat", "en") for i in range(5)]
    rows += [(20 + i, f"ask about the boat at the river, it is for number {i}", "en") for i in range(60)]
    report = {r.doc_id: r.spans for r in disclosure.report_disclosures(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert report[3] == "removed:8:21,email:25:48" and report[12].startswith("removed:4:15,phone:19:")
    assert all(report[20 + i] == "" for i in range(60))


def test_revealing_terms_are_found_in_whole_texts(spark):
    mail, filler = "kari@example.org", "of the valley " * 50  # made up
    rows = [(i, f"write to {mail} the beekeeper {filler}", "en") for i in range(30)]
    rows += [(30, f"write to {mail} the beekeeper {filler}Beekeeper", "en"), (31, "the beekeeper of the valley", "en")]
    rows += [(100 + i, "write to the river of the valley", "en") for i in range(400)]
    clean = {r.doc_id: r.text for r in disclosure.sanitise(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert all("beekeeper" not in text.lower() for text in clean.values())
    assert clean[30].startswith("write to [email] the ") and clean[100] == "write to the river of the valley"


# ---------------------------------------------------------------- packing


def test_best_fit_decreasing_uses_the_tightest_window():
    rng = np.random.default_rng(5)
    for window in (7, 64, 100):
        lengths = rng.integers(1, window + 1, 300)
        bins, offsets = packing.best_fit_decreasing(lengths, window)
        free: list[int] = []
        for i in np.argsort(-lengths, kind="stable"):
            fitting = [f for f in free if f >= lengths[i]]
            if fitting:
                free[free.index(min(fitting))] -= lengths[i]
            else:
                free.append(window - lengths[i])
        assert bins.max() + 1 == len(free)
        for b in range(len(free)):
            at = np.flatnonzero(bins == b)
            at = at[np.argsort(offsets[at])]
            assert (offsets[at] == np.cumsum(lengths[at]) - lengths[at]).all() and lengths[at].sum() <= window


def test_every_id_is_packed_once(spark):
    with open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    texts = [*ODD_TEXTS, "<|endoftext|>, and <|ENDOFTEXT|> Don't", *(words(i, NORTH.title() + " e.g., (" + SOUTH, 40 * i) for i in range(20))]
    documents = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCUMENTS)
    rows = packing.pack_documents(documents, tokenizer_json, end_id=2, window=64, pieces_per_group=10, with_ids=True).collect()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    sequences: dict[int, list] = {}
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [x for p in pieces for x in p.ids]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in pieces] == list(range(0, len(ids), 64)) and {p.doc_tokens for p in pieces} == {len(ids)}
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) for p in pieces)
        for p in pieces:
            sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for pieces in sequences.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack_documents(documents.limit(0), tokenizer_json, end_id=2).count() == 0


# ---------------------------------------------------------------- SentencePiece


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_byte_pair_ids_are_those_of_the_library(model):
    codec, library = piece_codec.PieceCodec(model), SentencePieceProcessor(model_proto=model)
    drawn = ["".join(random.Random(i).choices("abe rintos  THE<>0x\n.é漢", k=i % 70)) for i in range(1500)]
    for text in [t for t in ODD_TEXTS if t is not None] + drawn + ["internationalization" * 30, " " * 50]:
        ids = codec.encode(text).tolist()
        assert ids == library.encode(text), text
        assert codec.decode(ids) == text


def test_short_chunks_have_the_pieces_of_a_stream(model):
    codec, asked = piece_codec.PieceCodec(model), piece_codec.PieceCodec(model, max_entries=50)
    for seed in range(400):
        chunk = "▁" * (seed % 3) + "".join(random.Random(seed).choices("aeinrstTHE0x.é漢", k=1 + seed % 40))
        assert codec._short_pieces(chunk) == list(codec.pieces(chunk)) == asked._short_pieces(chunk), chunk


def test_unigram_path_has_the_best_score(model):
    codec = piece_codec.PieceCodec(model, byte_pair=False)
    for seed in range(60):
        text = "".join(random.Random(seed).choices("theinrasto", k=40))
        best = [0.0] + [-np.inf] * len(text)
        for end in range(1, len(text) + 1):
            for start in range(max(0, end - codec.longest), end):
                if text[start:end] in codec.scores:
                    best[end] = max(best[end], best[start] + codec.scores[text[start:end]])
        pieces = list(codec.pieces(text))
        assert "".join(pieces) == text and sum(codec.scores[p] for p in pieces) == pytest.approx(best[-1])


def test_pieces_come_before_the_text_ends(model):
    codec = piece_codec.PieceCodec(model)
    read = 0

    def endless():
        nonlocal read
        while True:
            read += 1
            yield "thequickbrownfox"[read % 16]

    pieces = codec.pieces(endless())
    for _ in range(2000):
        next(pieces)
    assert read < 2000 * codec.longest


def test_documents_survive_a_round_trip(spark, model):
    documents = spark.createDataFrame([(i, t, None) for i, t in enumerate(ODD_TEXTS)], DOCUMENTS)
    encoded = piece_codec.encode_documents(documents, model)
    assert [r.round_trip for r in encoded.orderBy("doc_id").collect()] == [None] + [True] * (len(ODD_TEXTS) - 1)
    assert {r.doc_id: r.text for r in piece_codec.decode_documents(encoded, model).collect()} == dict(enumerate(ODD_TEXTS))


# ---------------------------------------------------------------- importance resampling


def test_text_like_the_target_is_preferred(spark):
    rows = [(i, words(i, (NORTH, SOUTH)[i % 2], 40), None) for i in range(200)] + [(1000 + i, t, None) for i, t in enumerate(ODD_TEXTS)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    target = documents.filter("doc_id < 60 and doc_id % 2 = 0").select("doc_id")
    found = importance.resample(documents, target, share=0.4)
    rows_found = found.collect()
    eligible = [r for r in rows_found if r.log_weight is not None]
    chosen = [r for r in rows_found if r.selected]
    assert len(rows_found) == len(rows) and len(chosen) == round(0.4 * len(eligible))
    assert sum(r.doc_id % 2 == 0 for r in chosen if r.doc_id < 1000) >= 0.95 * len([r for r in chosen if r.doc_id < 1000])
    assert sorted(rows_found) == sorted(importance.resample(documents, target, share=0.4).collect())
    assert importance.resample(documents.limit(0), target).count() == 0


def test_kth_largest_with_ties(spark):
    values = [float(v) for v in np.random.default_rng(0).integers(0, 40, 500)]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for k in (1, 7, 250, 500):
        assert importance.kth_largest(rows, "v", k, bins=5, small=3) == sorted(values, reverse=True)[k - 1]
