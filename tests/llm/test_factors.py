"""Greedy factors against a search of every earlier place."""

import numpy as np
import pytest

from tradepanel.llm.factors import greedy_factors


def plain_factors(stretches):
    text = [(s, i) for s, letters in enumerate(stretches) for i in range(len(letters))]

    def common(a, b):
        (s, i), (t, j) = text[a], text[b]
        n = 0
        while i + n < len(stretches[s]) and j + n < len(stretches[t]) and stretches[s][i + n] == stretches[t][j + n]:
            n += 1
        return n

    found, at = [], 0
    while at < len(text):
        longest = max((common(at, earlier) for earlier in range(at)), default=0)
        if longest:
            found.append((at, longest))
        at += longest or 1
    return found, common


@pytest.mark.parametrize("letters", [1, 2, 4, 30])
def test_factors_are_the_longest_earlier_copies(letters):
    draw = np.random.default_rng(letters)
    for _ in range(60):
        stretches = [draw.integers(0, letters, draw.integers(1, 25)).tolist() for _ in range(draw.integers(1, 7))]
        stretches += stretches[:1]
        begins = np.concatenate([np.arange(len(s)) == 0 for s in stretches])
        starts, lengths, sources = greedy_factors(np.concatenate(stretches).astype(np.uint64), begins)
        expected, common = plain_factors(stretches)
        assert list(zip(starts.tolist(), lengths.tolist())) == expected
        assert all(s < at and common(at, s) == n for at, n, s in zip(starts.tolist(), lengths.tolist(), sources.tolist()))


def test_no_letters_and_no_copies():
    for letters in ([], [5, 3, 9]):
        starts, lengths, sources = greedy_factors(np.array(letters, np.uint64), np.ones(len(letters), bool))
        assert len(starts) == len(lengths) == len(sources) == 0
