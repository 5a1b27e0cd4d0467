"""Words and word shingles as 64-bit numbers, the same on every machine."""

from __future__ import annotations

import re

import numpy as np
import xxhash

WORD = re.compile(r"\w+")
_ASCII_GAPS = str.maketrans({c: " " for c in map(chr, range(128)) if not WORD.match(c)})
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordHashes:
    """The hash of each word, worked out anew each time.

    A corpus has so many words that finding one among those met before takes
    longer than hashing it again, and keeping them takes much memory.
    """

    __getitem__ = staticmethod(xxhash.xxh3_64_intdigest)


def _words(text: str) -> list[str]:
    """The matches of WORD; in ASCII text, blanking all else and splitting finds them sooner."""
    return text.translate(_ASCII_GAPS).split() if text.isascii() else WORD.findall(text)


def word_hashes(text: str | None, known: WordHashes) -> np.ndarray:
    """Hashes of a text's words in order; case and punctuation don't matter."""
    words = _words((text or "").lower())
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of size words; none for a shorter text."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    found = words[:count].copy()
    for k in range(1, size):
        found = (found ^ (found >> np.uint64(29))) * _FACTOR + words[k : k + count]
    found ^= found >> np.uint64(32)
    found *= _FACTOR
    return found ^ (found >> np.uint64(29))
