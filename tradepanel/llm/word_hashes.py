"""Hashes of words and word runs for whole Arrow columns of text at a time."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
PIECE = 1 << 21  # bytes or words hashed in one step, which bounds the memory
WHITE = np.isin(np.arange(256), [32, *range(9, 14)])


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE modulo 2^64 and their inverses."""
    up = np.full(count, BASE, np.uint64)
    down = np.full(count, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of values[start:end] for spans in ascending order."""
    result = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + PIECE, "right")))
        part = values[at : ends[last - 1]]
        up, down = _powers(max(PIECE, 1 << (len(part)).bit_length()))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * up[: len(part)])])
        a, b = starts[first:last] - at, ends[first:last] - at
        result[first:last] = (sums[b] - sums[a]) * down[a]
        first = last
    return mixed(result)


_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column, and where each text starts; a null is an empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; ``between`` tells for each byte value whether it parts words."""
    apart = between[data]
    before, after = np.ones(len(data), bool), np.ones(len(data), bool)
    before[1:], after[:-1] = apart[:-1], apart[1:]
    before[offsets[offsets < len(data)]] = True
    after[offsets[offsets > 0] - 1] = True
    return np.flatnonzero(~apart & before), np.flatnonzero(~apart & after) + 1


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word between white space, and where each text's words start (one more entry than texts)."""
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets, WHITE)
    return hashed_spans(data, starts, ends), np.searchsorted(starts, offsets)


def hashed_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of data[start:end] for spans in ascending order."""
    result, first = np.empty(len(starts), np.uint64), 0
    while first < len(starts):  # the bytes grow eightfold, so they are taken in pieces
        at = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, at + PIECE, "right")))
        part = _BYTES[data[at : ends[last - 1]]]
        result[first:last] = _spans(part, starts[first:last] - at, ends[first:last] - at)
        first = last
    return result


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` neighbouring words, by its first word."""
    starts = np.arange(max(0, len(hashes) - length + 1))
    return _spans(hashes, starts, starts + length)
