"""Words of a text, and 64-bit hashes of them computed a whole text at a time.

A word is a run of ASCII letters and digits and of characters beyond ASCII;
``A-Z`` count as ``a-z``. UTF-8 stores every character beyond ASCII in bytes
from 128 up, so the rule can be applied to bytes.
"""

from __future__ import annotations

import numpy as np

# Each byte's image in a text reduced to its words: a space for what separates words.
TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256)
)
# The same for tokens, which only white space separates.
TO_TOKENS = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 32 or 9 <= b <= 13 else b for b in range(256))
# And for words that keep their case.
TO_SPACES = bytes(32 if b == 32 or 9 <= b <= 13 else b for b in range(256))

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text`` in order; none for null."""
    return (text or "").encode().translate(TO_WORDS).split()


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of a common integer hash)."""
    hashes = (hashes ^ (hashes >> np.uint64(30))) * _MIX
    return hashes ^ (hashes >> np.uint64(31))


def hashed_runs(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and 64-bit hashes of all runs of bytes of ``data`` that are ``inside`` a word.

    A run's hash is a polynomial in its bytes, so one pass over the bytes gives
    all of them. Each byte counts one more than it is, so zeros count too.
    """
    edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.empty(0, np.uint64)
    lengths = ends - starts
    letters = data[inside].astype(np.uint64) + np.uint64(1)
    firsts = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(int(lengths.max()), _FACTOR))
    place = np.arange(len(letters)) - np.repeat(firsts, lengths)
    return starts, ends, mixed(np.add.reduceat(letters * powers[place], firsts))


def word_hashes(text: str | None, table: bytes = TO_WORDS) -> np.ndarray:
    """One 64-bit hash for each word of ``text`` as ``table`` cuts it, in order."""
    data = np.frombuffer((text or "").encode().translate(table), np.uint8)
    return hashed_runs(data, data != 32)[2]


def hashed_sequences(words: np.ndarray, width: int, seed: np.ndarray | int = 0) -> np.ndarray:
    """One hash for every ``width`` consecutive hashes of ``words``, in order; ``seed`` may differ by place."""
    n = max(len(words) - width + 1, 0)
    total = np.zeros(n, np.uint64) + (seed[:n] if isinstance(seed, np.ndarray) else np.uint64(seed))
    for k in range(width):
        total = total * _FACTOR + words[k : n + k]
    return mixed(total)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of every ``width`` consecutive words.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    return np.unique(hashed_sequences(words, min(width, len(words))))
