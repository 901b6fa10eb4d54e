"""The perfect binary Golay code as a fuzzy hash of 23-bit words.

Every 23-bit word lies within three bits of exactly one of the 4,096 codewords.
Hashing a word to all codewords within *four* bits gives one or six indices,
and two words that differ in at most two bits always share one: some word
between them is within one bit of both, and its codeword within four of both.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
NEARBY = 6


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainders of the words, read as polynomials, by the generator."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= (rest >> bit & 1) * (GENERATOR << (bit - 11))
    return rest


@cache
def _errors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainder of each word's two halves, and for each remainder the error
    patterns of at most four bits that lead to a codeword (repeated to fill six)."""
    high, low = _remainder(np.arange(1 << 12) << 11), _remainder(np.arange(1 << 11))
    found: list[list[int]] = [[] for _ in range(1 << 11)]
    for n in range(5):
        patterns = np.array([sum(1 << b for b in bits) for bits in combinations(range(23), n)], dtype=np.int64)
        for pattern, rest in zip(patterns.tolist(), _remainder(patterns).tolist(), strict=True):
            found[rest].append(pattern)
    return high, low, np.array([(x * NEARBY)[:NEARBY] for x in found])


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """(n, 6) indices of the codewords within four bits of each 23-bit word.

    A word with a single such codeword has its index six times.
    """
    high, low, errors = _errors()
    words = words.astype(np.int64)
    return (words[:, None] ^ errors[high[words >> 11] ^ low[words & 0x7FF]]) >> 11
