"""Hashes of words and of runs of words, computed for a whole text at once."""

from __future__ import annotations

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, remembering those seen."""

    def __init__(self, max_entries: int = 300_000):
        super().__init__()
        self.max_entries = max_entries

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 64:
            if len(self) >= self.max_entries:
                self.clear()
            self[word] = value
        return value

    def of(self, text: str) -> np.ndarray:
        """Hashes of the text's words: A-Z lower-cased, split at ASCII white space."""
        words = text.encode("utf-8", "surrogatepass").lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def word_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash for every run of ``length`` words; none if there are fewer words."""
    count = max(0, len(words) - length + 1)
    runs = np.zeros(count, np.uint64)
    for i in range(length):
        runs = (runs ^ words[i : i + count]) * MULTIPLIER
        runs ^= runs >> np.uint64(32)
    return runs
