"""Greedy Lempel-Ziv factors of a sequence: longest stretches copied from an earlier place."""

from __future__ import annotations

import numpy as np


def _suffix_order(classes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of all stretches, and count what neighbours in that order have in common.

    ``classes`` numbers the letters from 1, ``left`` tells how many letters a
    stretch still has at each place.  Ranks are refined for lengths 1, 2, 4 and
    so on, until a step parts no more of them: then suffixes of equal rank are
    equal to their ends.
    """
    count, places = len(classes), np.arange(len(classes))
    levels, rank, n_ranks = [], classes, int(classes.max())
    while True:
        width = 1 << len(levels)
        levels.append(rank)
        following = np.where(left > width, rank[np.minimum(places + width, count - 1)], 0)
        pair = rank * (count + 1) + following
        order = np.argsort(pair, kind="stable")
        new = np.r_[True, np.diff(pair[order]) != 0]
        rank = np.empty(count, np.int64)
        rank[order] = np.cumsum(new)
        if int(new.sum()) == n_ranks:
            break
        n_ranks = int(new.sum())
    a, b = order[:-1], order[1:]
    common = np.zeros(count - 1, np.int64)
    for level in reversed(range(len(levels))):
        inside = (left[a] > common) & (left[b] > common)
        ahead = np.where(inside, common, 0)
        common += np.where(inside & (levels[level][a + ahead] == levels[level][b + ahead]), 1 << level, 0)
    return order, np.where(rank[a] == rank[b], left[a], common)


def greedy_factors(letters: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parse stretches of letters, in order, into the longest copies of earlier text.

    ``begins`` marks the first letter of each stretch; no copy runs over the
    end of one.  Returns where each factor starts, its length, and where its
    source starts, which may overlap the factor.  Letters outside all factors
    are those that do not occur earlier.
    """
    by_letter = np.argsort(letters, kind="stable")
    same = letters[by_letter][1:] == letters[by_letter][:-1]
    repeated = np.zeros(len(letters), bool)
    repeated[by_letter[1:][same]] = repeated[by_letter[:-1][same]] = True
    at = np.flatnonzero(repeated)  # all others end a copy
    if not len(at):
        return at, at, at
    number = np.empty(len(letters), np.int64)
    number[by_letter] = np.cumsum(np.r_[True, ~same])
    classes = np.unique(number[at], return_inverse=True)[1] + 1
    first = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | begins[at[1:]]])
    sizes = np.diff(np.r_[first, len(at)])
    left = np.repeat(first + sizes, sizes) - np.arange(len(at))
    order, common = _suffix_order(classes, left)

    # From the last place to the first: what is still linked then starts earlier, nearest suffixes first.
    end = len(at)
    linked = np.r_[end, order, end]
    before, after, shared = (np.zeros(end + 1, np.int64) for _ in range(3))
    before[order], after[order], shared[order[1:]] = linked[:-2], linked[2:], common
    before, after, shared = before.tolist(), after.tolist(), shared.tolist()
    length, source = [0] * end, [0] * end
    for i in range(end - 1, -1, -1):
        a, b = before[i], after[i]
        with_a, with_b = shared[i], shared[b] if b != end else 0
        if with_a >= with_b:
            length[i], source[i], shared[b] = with_a, a, with_b
        else:
            length[i], source[i], shared[b] = with_b, b, with_a
        after[a], before[b] = b, a

    starts, i = [], 0
    while i < end:
        if length[i]:
            starts.append(i)
        i += length[i] or 1
    starts = np.array(starts, np.int64)
    return at[starts], np.array(length)[starts], at[np.array(source)[starts]]
