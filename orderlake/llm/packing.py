"""Packing tokenised documents into training sequences of one length.

Documents longer than a sequence are first cut into full windows. What remains is packed best-fit
decreasing: pieces go, longest first, into the open window whose free space fits them most tightly.
A segment tree over free capacities finds that window in logarithmic time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm.batches import in_slices
from orderlake.llm.staging import staged

PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


class ChunkEncoder(dict):
    """Token ids (as little-endian unsigned 32-bit bytes) of text chunks between spaces.

    It fits tokenizers that ignore case and whose tokens never span white space, nor letters and other
    characters: a text's ids are then those of its chunks, joined. Chunks seen before are looked up. Once
    ``max_entries`` are known (about 200 bytes each) no more are added, as the first are the most frequent.
    """

    def __init__(self, tokenizer_json: str, max_entries: int):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.max_entries = max_entries

    def __missing__(self, chunk: str) -> bytes:
        if chunk.isascii() and chunk.isalpha() and not chunk.islower():  # the tokenizer lower-cases
            ids = self[chunk.lower()]
        elif chunk[-1:] in (".", ",") and chunk[:-1].isalpha():  # letters and other characters never share a token
            ids = self[chunk[:-1]] + self[chunk[-1]]
        else:
            ids = self._tokenise(chunk)
        if len(chunk) <= 64 and len(self) < self.max_entries:
            self[chunk] = ids
        return ids

    def _tokenise(self, chunk: str) -> bytes:
        return np.asarray(self.tokenizer.encode(chunk, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def chunk_encoder(tokenizer_json: str, max_entries: int) -> ChunkEncoder:
    """The process's encoder, kept from one task to the next for what it remembers."""
    return ChunkEncoder(tokenizer_json, max_entries)


def token_pieces(
    documents: DataFrame,
    tokenizer_json: str,
    end_id: int,
    window: int = 4096,
    with_ids: bool = False,
    batch_ids: int = 1 << 20,
    known_chunks: int = 1_000_000,
) -> DataFrame:
    """Tokenise whole texts and cut them into pieces of at most ``window`` ids.

    Every document gets ``end_id`` appended, so a null or empty text yields one piece of one id.
    Returns ``doc_id, start, length, ids_crc32, doc_tokens``, and the ids themselves if asked for. A task
    holds the ids of one document, and of others up to ``batch_ids`` in all, and remembers the ids of
    ``known_chunks`` words.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def batch_of(rows: list[tuple], pieces: list[bytes]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[] for _ in names]
        arrays = [pa.array(c, pa.int64()) for c in columns]
        if with_ids:
            ends = np.cumsum([0, *(len(p) // 4 for p in pieces)], dtype=np.int32)
            arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(pieces), "<i4"))))
        return pa.RecordBatch.from_arrays(arrays, names + ["ids"] * with_ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chunk_encoder(tokenizer_json, known_chunks)
        end = np.array([end_id], dtype="<u4").tobytes()
        rows, pieces, held = [], [], 0
        for batch in in_slices(batches):
            texts = [t or "" for t in batch["text"].to_pylist()]
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts):
                ids = encoder.encode(text) + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start : 4 * (start + window)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
                    if with_ids:
                        pieces.append(piece)
                held += total
                if held >= batch_ids:
                    yield batch_of(rows, pieces)
                    rows, pieces, held = [], [], 0
        yield batch_of(rows, pieces)

    schema = PIECE_SCHEMA + ", ids array<int>" * with_ids
    return documents.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(cut, schema)


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset of each piece.

    The tree's leaves are the free capacities 0 to ``window``; a node counts the open windows below
    it. The tightest fit is the first non-empty leaf at or right of the piece's length.
    """
    size = 1 << window.bit_length()
    tree = [0] * (2 * size)
    open_windows: list[list[int]] = [[] for _ in range(window + 1)]
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used = 0

    def add(capacity: int, change: int) -> None:
        node = size + capacity
        while node:
            tree[node] += change
            node >>= 1

    def tightest(length: int) -> int | None:
        node = size + length
        while not tree[node]:
            while node & 1:  # a right child, so go up until there is a sibling to the right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < size:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        return node - size

    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        capacity = tightest(length)
        if capacity is None:
            number, capacity, used = used, window, used + 1
        else:
            number = open_windows[capacity].pop()
            add(capacity, -1)
        bins[i], offsets[i] = number, window - capacity
        if capacity > length:
            open_windows[capacity - length].append(number)
            add(capacity - length, 1)
    return bins, offsets


def pack(pieces: DataFrame, groups: int, window: int = 4096) -> DataFrame:
    """``piece, sequence_id, offset`` for pieces (``piece``, a unique number, and ``length``).

    A full window is a sequence of its own. Pieces are spread by hash over ``groups``, each packed by
    one task, so that no task need grow with the corpus; a group leaves a handful of part-filled
    sequences. Ties in length go by number, so a rerun packs the same way.
    """

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece", kind="stable")
        bins, offsets = best_fit_decreasing(group["length"].to_numpy(), window)
        return pd.DataFrame({"piece": group["piece"], "sequence_id": group["group"] * (1 << 32) + bins, "offset": offsets})

    keyed = pieces.select("piece", "length", F.pmod(F.xxhash64("piece"), F.lit(groups)).alias("group"))
    return keyed.groupBy("group").applyInPandas(fill, "piece long, sequence_id long, offset long")


def pack_documents(
    documents: DataFrame,
    tokenizer_json: str,
    end_id: int,
    window: int = 4096,
    pieces_per_group: int = 2_500,
    with_ids: bool = False,
    known_chunks: int = 1_000_000,
) -> DataFrame:
    """Tokenise, cut and pack ``documents`` (``doc_id, text``): one row per piece.

    Only lengths are packed. The pieces themselves, with their ids if asked for, are written once and
    meet their places afterwards. Repeated rows are packed as often as they occur.
    """
    pieces = token_pieces(documents, tokenizer_json, end_id, window, with_ids, known_chunks=known_chunks)
    pieces = staged(pieces.withColumn("piece", F.monotonically_increasing_id()), "token-pieces")
    groups = max(1, round(pieces.count() / pieces_per_group))
    return pieces.join(pack(pieces, groups, window), "piece").drop("piece")
