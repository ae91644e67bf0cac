"""Hashed word shingles of a text."""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

# A-Z to a-z, every other byte as it is.
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words as sorted 64-bit hashes.

    Words are separated by ASCII white space and compared with A-Z in lower
    case.  A text with fewer words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    hashed = np.pad(hashed, (0, max(0, size - len(words))))
    count = len(hashed) - size + 1
    rolled = np.zeros(count, np.uint64)
    for i in range(size):
        rolled = mix(rolled + hashed[i:i + count] + np.uint64(i + 1))
    return np.unique(rolled)
