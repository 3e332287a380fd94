"""Keys by which nearby 64-bit fingerprints meet, from the perfect binary Golay code.

The code has 4,096 words of 23 bits, and every 23-bit value lies within three
bits of exactly one.  Two values that differ in one bit always have a code
word in common if one of them lists every code word within four bits of it.
One bit apart means one value of even and one of odd parity, so only odd
values need to list all.

A fingerprint is cut into three segments.  If two fingerprints differ in at
most three bits, then either one segment is equal and another differs in at
most one bit, or each segment differs in one.  The keys cover both cases.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, permutations, product

import numpy as np

GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and bits of each segment


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the 4,096 possible upper parts, and per remainder the error patterns of up to four bits."""
    def remainder(value: int) -> int:
        for bit in range(22, 10, -1):
            if value >> bit & 1:
                value ^= GENERATOR << (bit - 11)
        return value

    unit = [remainder(1 << bit) for bit in range(23)]
    upper = np.zeros(1 << 12, np.int64)
    for bit in range(12):
        upper[1 << bit : 2 << bit] = upper[: 1 << bit] ^ unit[bit + 11]
    near: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            syndrome, pattern = 0, 0
            for bit in bits:
                syndrome, pattern = syndrome ^ unit[bit], pattern | 1 << bit
            near[syndrome].append(pattern)
    patterns = np.full((1 << 11, 6), -1, np.int64)
    for syndrome, found in enumerate(near):
        patterns[syndrome, : len(found)] = found
    return upper, patterns


def code_words(values: np.ndarray) -> np.ndarray:
    """Per value the indexes of nearby code words, six columns filled with -1.

    The first is the value's own code word.  Odd values also list the others
    within four bits.
    """
    upper, patterns = _tables()
    errors = patterns[upper[values >> 11] ^ (values & 0x7FF)]
    words = np.where(errors >= 0, (values[:, None] ^ errors) >> 11, -1)
    odd = np.bitwise_count(values) % 2 == 1
    words[~odd, 1:] = -1
    return words


def keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of fingerprints and their keys; any two within three bits share a key."""
    parts = [(fingerprints >> np.uint64(at) & np.uint64((1 << size) - 1)).astype(np.int64) for at, size in SEGMENTS]
    near = [code_words(part) for part in parts]
    rows, found = [], []

    def add(valid: np.ndarray, key: np.ndarray, kind: int) -> None:
        at = np.flatnonzero(valid)
        rows.append(at)
        found.append(key[at] << 3 | kind)

    for kind, (equal, close) in enumerate(permutations(range(3), 2)):
        for k in range(6):
            word = near[close][:, k]
            add(word >= 0, parts[equal] << 12 | word & 0xFFF, kind)
    for a, b, c in product(range(6), repeat=3):
        words = near[0][:, a], near[1][:, b], near[2][:, c]
        add(np.minimum.reduce(words) >= 0, (words[0] << 24) | (words[1] & 0xFFF) << 12 | words[2] & 0xFFF, 6)
    return np.concatenate(rows), np.concatenate(found)
