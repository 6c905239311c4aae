"""SentencePiece encoding and decoding, with memory bounded by the longest piece.

Text is read once. For every boundary the encoder keeps the best path of pieces that ends there, and
only boundaries within one piece length of the end can still be extended. Whenever the paths to all of
those pass through one common boundary, the ids before it are final: they are given out and forgotten.

In a unigram model the best path is the one with the highest sum of scores. A byte-pair model has no
such sum: its pieces are those that merging in order of score leaves. There, a piece may follow another
only if merging both texts together gives exactly these two, and one path per boundary survives.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderlake.llm.batches import in_slices

SPACE = "▁"
#: Spaces and what follows up to the next ones. No piece has a space after another character, so all
#: paths meet where such a chunk ends, and chunks can be encoded, and remembered, one by one.
CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*")


class PieceCodec:
    """Encoder and decoder for a SentencePiece model that leaves text as it is (identity
    normalisation, a space put before the text) and falls back to bytes for unknown characters."""

    def __init__(self, model: bytes, byte_pair: bool = True, max_entries: int = 1_300_000):
        processor = SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        plain = [not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)) for i in range(size)]
        pieces = processor.id_to_piece(list(range(size)))
        self.ids = {p: i for i, p in enumerate(pieces) if plain[i]}
        self.scores = {p: processor.get_score(i) for p, i in self.ids.items()}
        self.byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes_of = {i: p.replace(SPACE, " ").encode() for p, i in self.ids.items()}
        self.bytes_of |= {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.encoded = {p: i.to_bytes(4, "little") for p, i in self.ids.items()}
        #: All endings of pieces, and whether they are pieces themselves.
        self.endings = {p[i:]: p[i:] in self.ids for p in self.ids for i in range(len(p))}
        self.unknown_score = min(self.scores.values()) - 10
        self.longest = max(map(len, self.ids))
        self.byte_pair = byte_pair
        self.max_entries = max_entries
        self.known: dict[str, bytes] = {}
        self.parts: dict[str, list[str]] = {}
        #: For each piece, which others may follow it, as far as that was asked.
        self.followers: dict[str, dict[str, bool]] = {"": {}}
        self.asked = 0

    def merged(self, text: str) -> list[str]:
        """What repeated merging of the best-scored neighbours leaves of a short text.

        A piece of the model is left as one; for it, the two parts of its last merge are given.
        """
        parts = list(text)
        while len(parts) > 2 or text not in self.scores:
            pairs = [(self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not pairs:
                break
            at = -max(pairs)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, piece: str, before: str) -> bool:
        """Whether ``piece`` can come right after ``before``, which is empty at the start.

        The merges beside the border are undone, latest first. If at some time merging across the
        border had a better score than the merge just undone, it would have happened instead.
        """
        if not self.byte_pair or not before:
            return True
        if before[-1] == SPACE and piece[0] == SPACE:  # runs of spaces share one score
            return before + piece not in self.scores and self.merged(before + piece) == [before, piece]
        undone, on_left = -math.inf, False
        while True:
            across = self.scores.get(before + piece)
            if across is not None and (across > undone or across == undone and not on_left):  # of equals the leftmost is first
                return False
            left = self.scores[before] if len(before) > 1 else math.inf
            right = self.scores[piece] if len(piece) > 1 else math.inf
            if left == right == math.inf:
                return True
            undone, on_left = min(left, right), left < right
            if on_left:
                before = self._parts(before)[1]
            else:
                piece = self._parts(piece)[0]

    def _parts(self, piece: str) -> list[str]:
        if piece not in self.parts:
            self.parts[piece] = self.merged(piece)
        return self.parts[piece]

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Pieces of a stream of characters, each as soon as no later character can change it."""
        ids, endings, scores = self.ids, self.endings, self.scores
        tail = ""  # the last characters, at most one piece length
        best: dict[int, tuple[float, str]] = {0: (0.0, "")}  # per boundary: score and last piece of its path
        done = end = 0
        for character in characters:
            tail = (tail + character)[-self.longest :]
            end += 1
            found = None
            for length in range(1, min(len(tail), end - done) + 1):
                piece = tail[-length:]
                if piece not in endings and length > 1:
                    break
                if piece in ids or length == 1:
                    state = best.get(end - length)
                    if state is None:
                        continue
                    fits = self._followers(state[1]).get(piece)
                    if fits is None:
                        fits = self._ask(piece, state[1])
                    if fits:
                        score = state[0] + scores.get(piece, self.unknown_score)
                        if found is None or score > found[0]:
                            found = (score, piece)
                        if self.byte_pair:
                            break
            best[end] = found
            if len(best) > 2 * self.longest:
                common = self._meeting(best, range(max(done, end - self.longest + 1), end + 1))
                yield from self._path(best, common, done)
                best = {at: state for at, state in best.items() if at >= common}
                done = common
        yield from self._path(best, end, done)

    def _short_pieces(self, chunk: str) -> list[str]:
        """The ``pieces`` of a chunk short enough to keep all its boundaries, in a byte-pair model.

        Only one path per boundary survives there, so its last piece says all, and scores aren't needed.
        """
        endings = self.endings
        last: list[str | None] = [""]
        followers: list[dict[str, bool] | None] = [self._followers("")]
        for end in range(1, len(chunk) + 1):
            start, found = end - 1, None
            piece, whole = chunk[start], True
            while whole is not None:
                if whole and (known := followers[start]) is not None:
                    fits = known.get(piece)
                    if fits is None:
                        fits = self._ask(piece, last[start])
                    if fits:
                        found = piece
                        break
                start -= 1
                if start < 0:
                    break
                piece = chunk[start:end]
                whole = endings.get(piece)
            last.append(found)
            followers.append(None if found is None else self._followers(found))
        pieces, end = [], len(chunk)
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        return pieces[::-1]

    def _followers(self, piece: str) -> dict[str, bool]:
        found = self.followers.get(piece)
        return self.followers.setdefault(piece, {}) if found is None else found

    def _ask(self, piece: str, before: str) -> bool:
        """``may_follow``, remembered."""
        if self.asked >= self.max_entries:
            self.followers.clear()
            self.asked = 0
        self.asked += 1
        fits = self._followers(before)[piece] = self.may_follow(piece, before)
        return fits

    def _remember(self, known: dict, key, value):
        if len(known) >= self.max_entries:
            known.clear()
        known[key] = value
        return value

    @staticmethod
    def _meeting(best: dict[int, tuple[float, str]], live: Iterable[int]) -> int:
        """The last boundary that the paths to all ``live`` boundaries share."""
        heads = set(live)
        while len(heads) > 1:
            last = max(heads)
            heads.remove(last)
            heads.add(last - len(best[last][1]))
        return heads.pop()

    @staticmethod
    def _path(best: dict[int, tuple[float, str]], end: int, start: int) -> list[str]:
        pieces = []
        while end > start:
            pieces.append(best[end][1])
            end -= len(pieces[-1])
        return pieces[::-1]

    def _chunk(self, chunk: str) -> bytes:
        """Ids of a chunk as little-endian 32-bit bytes."""
        short = len(chunk) <= 64
        pieces = self._short_pieces(chunk) if short and self.byte_pair else self.pieces(chunk)
        encoded = b"".join([self.encoded.get(p) or self._bytes(p) for p in pieces])
        return self._remember(self.known, chunk, encoded) if short else encoded

    def _bytes(self, character: str) -> bytes:
        """Ids of the bytes of a character that no piece has."""
        return np.array([self.byte_ids[b] for b in character.encode()], "<i4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text; an empty one has none."""
        if not text:
            return np.zeros(0, "<i4")
        chunks = CHUNK.findall(SPACE + text.replace(" ", SPACE))
        known = self.known
        return np.frombuffer(b"".join([known.get(c) or self._chunk(c) for c in chunks]), "<i4")

    def decode(self, ids: Iterable[int]) -> str:
        """The text of a list of ids: the one encoded, but that its ``▁`` become spaces."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def piece_codec(model: bytes, byte_pair: bool) -> PieceCodec:
    """The process's codec, kept from one task to the next for what it remembers."""
    return PieceCodec(model, byte_pair)


def encode_documents(documents: DataFrame, model: bytes, byte_pair: bool = True) -> DataFrame:
    """``doc_id, ids, n_ids, round_trip`` for whole texts; the last says whether decoding gives back
    the text. A null text has null ids and no round trip."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model, byte_pair)
        for batch in in_slices(batches):
            encoded, sizes, exact = [], [], []
            for value in batch["text"]:
                text = value.as_py()
                ids = None if text is None else codec.encode(text)
                encoded.append(ids)
                sizes.append(None if ids is None else len(ids))
                exact.append(None if ids is None else codec.decode(ids.tolist()) == text)
            arrays = [batch["doc_id"], pa.array(encoded, pa.list_(pa.int32())), pa.array(sizes, pa.int64()), pa.array(exact)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "ids", "n_ids", "round_trip"])

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(encode, "doc_id long, ids array<int>, n_ids long, round_trip boolean")


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``; null ids give a null text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model, True)
        for batch in in_slices(batches):
            texts = [None if ids is None else codec.decode(ids) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long"), "ids").mapInArrow(decode, "doc_id long, text string")
