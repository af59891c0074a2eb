"""Words, word hashes and shingles of whole texts, computed inside tasks.

A word is a run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return. A-Z count as a-z. Null and empty texts have no
words.
"""

from __future__ import annotations

import numpy as np
import xxhash

from tidemark.functions.shipping import ship_by_value

ship_by_value(__name__)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, so that every bit depends on all."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | bytes | None) -> np.ndarray:
    """A 64-bit hash for each word, in text order."""
    if not text:
        return np.empty(0, np.uint64)
    raw = text.encode("utf-8", "replace") if isinstance(text, str) else text
    words = raw.lower().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter sequence is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = words[:n].copy()
    for k in range(1, size):
        total = mix(total) + words[k:n + k]
    return mix(total)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of a text in ascending order."""
    return np.unique(shingles(word_hashes(text), size))


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted sets share."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    return int((b[np.minimum(at, len(b) - 1)] == a).sum())
