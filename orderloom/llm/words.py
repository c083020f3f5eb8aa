"""Words and word shingles of whole texts as 64-bit hashes.

A word is a run of characters other than ASCII white space, with A-Z
lower-cased.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

MEMO_WORDS = 200_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Memo(dict):
    """Results of ``function`` by argument; emptied when it holds too many."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[key] = value = self.function(key)
        return value


def split_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text in UTF-8; none for a missing text."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word, the same on every machine."""
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``size`` words.

    A text with fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    words = hash_words(split_words(text))
    if not len(words):
        return words
    width = min(size, len(words))
    rolled = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        rolled = rolled * _STEP + words[i : len(words) - width + 1 + i]
    return np.unique(mix(rolled))
