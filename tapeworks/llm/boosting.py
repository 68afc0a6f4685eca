"""Boosted decision trees over a table of feature combinations.

The trees see counted combinations instead of rows, so that a corpus of any size
is learnt from as many rows as its features have combinations. The fitted model
is a column expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Combination:
    """Feature values with the number of rows that have them and how many of those are positive."""

    values: Mapping[str, int]
    rows: float
    positive: float


@dataclass(frozen=True)
class Node:
    """A leaf's ``score``, or a test ``feature == value`` with its two branches."""

    score: float
    feature: str = ""
    value: int = 0
    yes: Node | None = None
    no: Node | None = None

    def of(self, values: Mapping[str, int]) -> float:
        if self.yes is None:
            return self.score
        return (self.yes if values[self.feature] == self.value else self.no).of(values)

    def column(self, feature: Callable[[str], Column]) -> Column:
        if self.yes is None:
            return F.lit(self.score)
        return F.when(feature(self.feature) == self.value, self.yes.column(feature)).otherwise(self.no.column(feature))


def _tree(rows: Sequence[tuple[Combination, float, float]], depth: int, rate: float) -> Node:
    """``rows`` hold each combination with the sums of the loss's first and second derivative."""
    slope, bend = sum(r[1] for r in rows), sum(r[2] for r in rows)
    leaf = Node(rate * slope / (bend + 1.0))
    best, choice = slope**2 / (bend + 1.0) + 1e-6, None
    sums: dict[tuple[str, int], list[float]] = {}
    for combination, g, h in rows:
        for test in combination.values.items():
            both = sums.setdefault(test, [0.0, 0.0])
            both[0] += g
            both[1] += h
    for test, (g, h) in sorted(sums.items()):
        gain = g**2 / (h + 1.0) + (slope - g) ** 2 / (bend - h + 1.0)
        if gain > best:
            best, choice = gain, test
    if depth == 0 or choice is None:
        return leaf
    name, value = choice
    sides = [[r for r in rows if (r[0].values[name] == value) is side] for side in (True, False)]
    if not all(sides):
        return leaf
    yes, no = (_tree(side, depth - 1, rate) for side in sides)
    return Node(leaf.score, name, value, yes, no)


def fit_trees(table: Sequence[Combination], rounds: int = 12, depth: int = 2, rate: float = 0.5) -> list[Node]:
    """Trees whose summed scores are the log odds of a positive row."""
    trees: list[Node] = []
    scores = [0.0] * len(table)
    for _ in range(rounds):
        chance = [1 / (1 + math.exp(-s)) for s in scores]
        rows = [(c, c.positive - c.rows * p, c.rows * p * (1 - p)) for c, p in zip(table, chance, strict=True)]
        tree = _tree(rows, depth, rate)
        trees.append(tree)
        scores = [s + tree.of(c.values) for s, c in zip(scores, table, strict=True)]
    return trees


def score_of(trees: Sequence[Node], values: Mapping[str, int]) -> float:
    total = 0.0
    # Added one by one as in score_column: sum() rounds otherwise, and a threshold must equal its own score.
    for tree in trees:
        total += tree.of(values)
    return total


def score_column(trees: Sequence[Node], feature: Callable[[str], Column]) -> Column:
    """The summed score as a column; ``feature`` gives a feature's column by name."""
    total = F.lit(0.0)
    for tree in trees:
        total = total + tree.column(feature)
    return total


def calibrated_threshold(trees: Sequence[Node], held_out: Sequence[Combination], precision: float) -> float:
    """The lowest score from which held-out rows reach ``precision``; infinite if none does."""
    best, rows, positive = math.inf, 0.0, 0.0
    by_score: dict[float, list[float]] = {}
    for c in held_out:
        both = by_score.setdefault(score_of(trees, c.values), [0.0, 0.0])
        both[0] += c.rows
        both[1] += c.positive
    for score in sorted(by_score, reverse=True):
        rows, positive = rows + by_score[score][0], positive + by_score[score][1]
        if positive >= precision * rows:
            best = score
    return best
