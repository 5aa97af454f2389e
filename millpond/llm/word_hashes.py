"""64-bit hashes of words, remembered by each Python worker."""

from __future__ import annotations

import numpy as np
import xxhash

# About 25 MB; beyond it the memory starts anew.  Frequent words are back at once.
REMEMBERED_WORDS = 200_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def hash_words(words: list[bytes]) -> np.ndarray:
    """The hash of every word."""
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
