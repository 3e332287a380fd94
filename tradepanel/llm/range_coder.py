"""Adaptive range coding of token ids, many independent blocks at a time.

Three predictors guess the next id of a block: the id that followed the last
two ids before (order 2), the one that followed the last id (order 1), and
the one that led so far (order 0).  How often each was right lately sets its
share of the coding interval; the rest is spread over all ids by how often
each occurs in the whole segment.  A block starts with empty predictors, so
it decodes without any other.  NumPy advances all blocks together, one id per step.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024  # ids in a block
SLOTS = 1024  # remembered contexts per block and order, a power of two
SHARE_BITS, PRIOR_BITS = 13, 18  # a width of 31 bits or more must hold both
U64 = np.uint64
WORD = U64(32)  # bits written at a time
TOP, LOW = U64(1 << 32), U64(1 << 31)


class Prior:
    """Shares of all ids in what the guesses leave, from their counts; every id has one."""

    def __init__(self, counts: np.ndarray):
        room = (1 << PRIOR_BITS) - len(counts)
        if room < 0:
            raise ValueError(f"at most {1 << PRIOR_BITS} different ids can be coded")
        shares = 1 + (counts * (room / max(counts.sum(), 1))).astype(np.int64)
        shares[shares.argmax()] += (1 << PRIOR_BITS) - shares.sum()
        self.starts = np.concatenate([[0], np.cumsum(shares)]).astype(np.uint64)
        self.at = np.repeat(np.arange(len(counts), dtype=np.uint32), shares)  # the id at every point


class Predictors:
    """The three guesses of every block and the shares they have earned."""

    def __init__(self, blocks: int):
        self.blocks = np.arange(blocks)
        self.row = self.blocks * SLOTS
        self.after_two = np.full(blocks * SLOTS, -1, np.int32)
        self.after_one = np.full(blocks * SLOTS, -1, np.int32)
        self.leader, self.lead = np.full(blocks, -1, np.int32), np.zeros(blocks, np.int32)
        self.last, self.before = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64)
        self.rates = np.full((3, blocks), 1 << 11, np.int32)  # of 2^13: how often a guess was right
        self.guesses = np.empty((4, blocks), np.int32)  # the last row is the id itself, for ids not guessed
        self.ends = np.zeros((5, blocks), np.int32)
        self.ends[4] = 1 << SHARE_BITS

    def guess(self) -> None:
        """Set ``guesses`` (order 2, 1, 0) and, cumulatively, where their shares end."""
        mixed = self.last * 40503
        self.one = self.row + (mixed >> 3 & SLOTS - 1)
        self.two = self.row + (mixed + self.before * 30011 >> 3 & SLOTS - 1)
        two, one, zero = self.guesses[0], self.guesses[1], self.guesses[2]
        np.take(self.after_two, self.two, out=two)
        np.take(self.after_one, self.one, out=one)
        zero[:] = self.leader
        self.known = self.guesses[:3] >= 0
        rates = self.rates * self.known
        rates[1] *= one != two  # a guess made already earns nothing
        rates[2] *= (zero != one) & (zero != two)
        for k in range(3):  # a later guess shares what the earlier ones leave
            rest = (1 << SHARE_BITS) - 64 - self.ends[k]
            np.add(self.ends[k], rest * rates[k] >> SHARE_BITS, out=self.ends[k + 1])

    def interval(self, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of the share of each block's guess, or of what the guesses leave."""
        start = self.ends[kind, self.blocks]
        return start.astype(U64), (self.ends[kind + 1, self.blocks] - start).astype(U64)

    def learn(self, ids: np.ndarray) -> None:
        right = self.guesses[:3] == ids
        self.rates += ((right * np.int32((1 << SHARE_BITS) - 1) - self.rates) >> 4) * self.known
        self.after_two[self.two] = ids
        self.after_one[self.one] = ids
        self.lead += 2 * right[2].astype(np.int32) - 1
        lost = np.flatnonzero(self.lead < 0)
        self.leader[lost], self.lead[lost] = ids[lost], 1
        self.before, self.last = self.last, ids.astype(np.int64)


def _settle(low: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Blocks whose next 32 bits are known, after cutting intervals that are too narrow to go on.

    An id takes fewer than 32 bits, so one word per step is enough.
    """
    same = (low ^ (low + width)) < TOP
    tight = np.flatnonzero((width < LOW) & ~same)
    if len(tight):
        width[tight] = (~low[tight] + U64(1)) & (LOW - U64(1))
        same[tight] = True
    return np.flatnonzero(same)


def encode(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode rows of ids, one block a row; returns the 32-bit words of all blocks and the words per block.

    ``counts`` tells how often each id of the vocabulary occurs; ``decode``
    needs the same.
    """
    blocks, steps = ids.shape
    starts = Prior(counts).starts
    columns = np.ascontiguousarray(ids.T).astype(np.int32)
    model, prior = Predictors(blocks), U64(PRIOR_BITS)
    low, width = np.zeros(blocks, U64), np.full(blocks, (1 << 64) - 1, U64)
    out, sizes = np.zeros((blocks, steps + 2), "<u4"), np.zeros(blocks, np.int64)
    with np.errstate(over="ignore"):
        for now in columns:
            model.guess()
            model.guesses[3] = now
            hit = model.guesses == now
            hit[:3] &= model.ends[1:4] > model.ends[:3]
            kind = hit.argmax(0)
            start, share = model.interval(kind)
            start, free = start << prior, np.flatnonzero(kind == 3)
            first = starts[now[free]]
            start[free] += share[free] * first
            size = share << prior
            size[free] = share[free] * (starts[now[free] + 1] - first)
            unit = width >> U64(SHARE_BITS + PRIOR_BITS)
            low += unit * start
            width = unit * size
            ready = _settle(low, width)
            out[ready, sizes[ready]] = low[ready] >> WORD
            sizes[ready] += 1
            low[ready] <<= WORD
            width[ready] <<= WORD
            model.learn(now)
        for _ in range(2):
            out[model.blocks, sizes] = low >> WORD
            sizes += 1
            low <<= WORD
    return out[np.arange(out.shape[1]) < sizes[:, None]], sizes


def decode(words: np.ndarray, sizes: np.ndarray, steps: int, counts: np.ndarray) -> np.ndarray:
    """The rows of ids that ``encode`` was given."""
    blocks = len(sizes)
    shares = Prior(counts)
    starts, at = shares.starts, shares.at
    model, prior = Predictors(blocks), U64(PRIOR_BITS)
    columns = np.zeros((steps, blocks), np.uint32)
    words = np.concatenate([words, np.zeros(2, "<u4")]).astype(U64)
    next_word = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
    low, width = np.zeros(blocks, U64), np.full(blocks, (1 << 64) - 1, U64)
    code = words[next_word] << WORD | words[next_word + 1]
    next_word += 2
    with np.errstate(over="ignore"):
        for column in columns:
            model.guess()
            unit = width >> U64(SHARE_BITS + PRIOR_BITS)
            point = (code - low) // unit
            kind = (model.ends[1:4] <= (point >> prior).astype(np.int32)).sum(0)
            start, share = model.interval(kind)
            start, free = start << prior, np.flatnonzero(kind == 3)
            inside = (point[free] - start[free]) // share[free]
            found = at[np.minimum(inside, U64(len(at) - 1)).astype(np.int64)]
            model.guesses[3, free] = found
            now = model.guesses[kind, model.blocks]
            first = starts[found]
            size = share << prior
            size[free] = share[free] * (starts[found + 1] - first)
            start[free] += share[free] * first
            low += unit * start
            width = unit * size
            ready = _settle(low, width)
            code[ready] = code[ready] << WORD | words[np.minimum(next_word[ready], len(words) - 1)]
            next_word[ready] += 1
            low[ready] <<= WORD
            width[ready] <<= WORD
            column[:] = now
            model.learn(now)
    return np.ascontiguousarray(columns.T)
