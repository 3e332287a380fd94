"""Boosted decision trees over counted feature combinations, as column expressions.

Features take few values, so Spark counts each combination once, and the
trees are fitted to these counts.  The fit sees every row of the corpus and
its cost does not depend on how many there are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

TREES, DEPTH, RATE = 12, 3, 0.5


@dataclass(frozen=True)
class Cell:
    """Rows that share all features: how many there are, or what they weigh, and how much of that is positive."""

    features: tuple[int, ...]
    rows: float
    positive: float


def _leaf(cells: list[tuple[Cell, float]]) -> float:
    slope = sum(cell.positive - cell.rows * p for cell, p in cells)
    return RATE * slope / (sum(cell.rows * p * (1 - p) for cell, p in cells) + 1)


def _gain(cells: list[tuple[Cell, float]]) -> float:
    slope = sum(cell.positive - cell.rows * p for cell, p in cells)
    return slope**2 / (sum(cell.rows * p * (1 - p) for cell, p in cells) + 1)


def _grow(cells: list[tuple[Cell, float]], depth: int):
    """A leaf value, or (feature, most, tree up to that value, tree above it)."""
    best = None
    for feature in range(len(cells[0][0].features)) if depth else ():
        for most in sorted({cell.features[feature] for cell, _ in cells})[:-1]:
            low = [x for x in cells if x[0].features[feature] <= most]
            high = [x for x in cells if x[0].features[feature] > most]
            gain = _gain(low) + _gain(high)
            if best is None or gain > best[0]:
                best = gain, feature, most, low, high
    if best is None or best[0] <= _gain(cells) + 1e-6:
        return _leaf(cells)
    _, feature, most, low, high = best
    return feature, most, _grow(low, depth - 1), _grow(high, depth - 1)


def _value(tree, features: tuple[int, ...]) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return tree


def fit(cells: list[Cell]) -> list:
    """Trees whose values add up to the logit of a row being positive."""
    trees: list = []
    logits = [0.0] * len(cells)
    for _ in range(TREES if cells else 0):
        chances = [1 / (1 + math.exp(-max(-30, min(30, x)))) for x in logits]
        tree = _grow(list(zip(cells, chances)), DEPTH)
        logits = [x + _value(tree, cell.features) for x, cell in zip(logits, cells)]
        trees.append(tree)
    return trees


def logit(trees: list, features: tuple[int, ...]) -> float:
    return sum(_value(tree, features) for tree in trees)


def expression(trees: list, features: list[Column]) -> Column:
    """The same sum as a column."""

    def branch(tree) -> Column:
        if not isinstance(tree, tuple):
            return F.lit(float(tree))
        return F.when(features[tree[0]] <= tree[1], branch(tree[2])).otherwise(branch(tree[3]))

    total = F.lit(0.0)
    for tree in trees:
        total = total + branch(tree)
    return total
