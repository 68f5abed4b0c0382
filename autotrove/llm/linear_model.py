"""Logistic regression on hashed text features, fitted on a bounded sample of labelled rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

ENTRIES = 1 << 19  # of sparse rows at a time, which bounds the arrays made beside them


@dataclass
class SparseRows:
    """Rows of hashed features: row i has columns[starts[i]:starts[i + 1]] with the same slice of values."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1, dtype=np.int32), np.diff(self.starts))

    def between(self, first: int, end: int) -> SparseRows:
        """The rows from ``first`` up to ``end``; they share the memory of these."""
        a, b = self.starts[first], self.starts[end]
        return SparseRows(self.starts[first:end + 1] - a, self.columns[a:b], self.values[a:b])

    def parts(self) -> Iterator[tuple[slice, SparseRows]]:
        """(which rows, those rows) of about ENTRIES entries at a time, or of one longer row."""
        first, n = 0, len(self.starts) - 1
        while first < n:
            end = max(first + 1, int(np.searchsorted(self.starts, self.starts[first] + ENTRIES, "right")) - 1)
            yield slice(first, end), self.between(first, end)
            first = end

    def dot(self, weights: np.ndarray) -> np.ndarray:
        out = np.zeros(len(self.starts) - 1)
        for at, part in self.parts():
            out[at] = np.bincount(part.rows, part.values * weights[part.columns], len(part.starts) - 1)
        return out

    def only(self, columns: np.ndarray) -> SparseRows:
        """The rows with these columns (ascending), renumbered from 0."""
        at = np.searchsorted(columns, self.columns)
        kept = columns[np.minimum(at, len(columns) - 1)] == self.columns if len(columns) else np.zeros(len(at), bool)
        starts = np.concatenate([[0], np.cumsum(kept)])[self.starts]
        return SparseRows(starts, at[kept].astype(np.int32), self.values[kept])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * np.asarray(x, np.float64)))


def association(with_1: np.ndarray, with_0: np.ndarray, n1: int, n0: int) -> tuple[np.ndarray, np.ndarray]:
    """(likelihood-ratio statistic of each column's presence with the label, whether it goes with label 1)

    ``with_1`` and ``with_0`` count the rows of each label that have the column, ``n1`` and ``n0`` all rows.
    """
    share = (with_1 + with_0) / max(1, n1 + n0)
    statistic = np.zeros(len(share))
    with np.errstate(divide="ignore", invalid="ignore"):
        for seen, n in ((with_1, n1), (with_0, n0)):
            statistic += np.where(seen > 0, seen * np.log(seen / (n * share)), 0)
            statistic += np.where(n - seen > 0, (n - seen) * np.log((n - seen) / (n * (1 - share))), 0)
    return 2 * np.nan_to_num(statistic, posinf=0, neginf=0), with_1 * n0 > with_0 * n1


def fit(rows: SparseRows, labels: np.ndarray, width: int, ridge: float, steps: int = 200,
        equal: SparseRows | None = None, equal_weight: float = 0.0) -> tuple[np.ndarray, float]:
    """(weights, bias) of least log loss plus ``ridge`` times the squared weights.

    Each row of ``equal`` is the difference of two texts that ought to score
    the same; their squared score differences are added with ``equal_weight``.
    """
    y, n = labels.astype(float), max(1, len(labels))
    parameters = np.zeros(width + 1)
    rate = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    parameters[-1] = np.log(rate / (1 - rate))
    mean, square = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, steps + 1):
        w = parameters[:-1]
        slope = np.zeros(width + 1)
        for at, part in rows.parts():
            error = sigmoid(part.dot(w) + parameters[-1]) - y[at]
            slope[:-1] += np.bincount(part.columns, part.values * error[part.rows], width)
            slope[-1] += error.sum()
        slope /= n
        slope[:-1] += 2 * ridge * w
        if equal is not None and len(equal.starts) > 1:
            gap = equal.dot(w)
            slope[:-1] += equal_weight * 2 / len(gap) * np.bincount(equal.columns, equal.values * gap[equal.rows], width)
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        size = 0.3 * min(1.0, 4 * (1 - step / (steps + 1)))
        parameters -= size * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return parameters[:-1], float(parameters[-1])


def calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """(slope, shift) that turn raw scores into probabilities, fitted on rows that the weights did not see."""
    if len(scores) < 20 or labels.min() == labels.max():
        return 1.0, 0.0
    # Targets short of 0 and 1, so that a perfect separation keeps finite probabilities.
    n1, n0 = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.column_stack([scores, np.ones(len(scores))])
    p = np.array([1.0, 0.0])
    for _ in range(50):
        q = sigmoid(x @ p)
        slope = x.T @ (q - target) + 1e-3 * (p - [1.0, 0.0])
        curve = (x * (q * (1 - q))[:, None]).T @ x + 1e-3 * np.eye(2)
        p = p - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return (float(p[0]), float(p[1])) if p[0] > 0 else (1.0, 0.0)
