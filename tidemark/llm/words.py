"""Words and word windows of UTF-8 texts as 64-bit hashes.

Texts are handled as bytes: ``bytes.split()`` cuts at space and \\x09-\\x0D and
``bytes.lower()`` lower-cases A-Z only, whatever the language.
"""

from __future__ import annotations

import numpy as np
import xxhash

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that near values end far apart."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class WordHashes(dict):
    """Hash of each word, computed once; emptied between texts when it holds ``limit`` words."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int, multiplier: np.uint64 = MULTIPLIER) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, in text order."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.full(count, size, np.uint64)
    for j in range(size):
        total = total * multiplier + hashes[j : j + count]
    return mix(total)


def shingle_set(hashes: WordHashes, text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct shingles of the lower-cased text; a text of fewer words is one shingle."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(hashes.of(words), min(size, len(words))))
