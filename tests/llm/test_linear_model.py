"""The logistic regression on sparse rows."""

import tracemalloc

import numpy as np

from autotrove.llm import linear_model
from autotrove.llm.linear_model import SparseRows, fit


def rows_of(sizes, width, seed=0):
    rng = np.random.default_rng(seed)
    starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return SparseRows(starts, rng.integers(0, width, starts[-1]).astype(np.int32), rng.random(starts[-1], np.float32))


def test_fit_needs_little_memory_beside_the_rows():
    rows = rows_of(np.full(2000, 2000), 1000)
    tracemalloc.start()
    fit(rows, np.arange(2000) % 2, 1000, 1e-3, steps=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < len(rows.values) * 8


def test_fit_and_scores_are_those_of_all_rows_at_once(monkeypatch):
    rows, labels = rows_of([0, 3, 40, 0, 1, 7, 12, 0] * 20, 30), np.arange(160) % 3 % 2
    weights, bias = fit(rows, labels, 30, 1e-3, steps=50)
    scores = rows.dot(weights)
    monkeypatch.setattr(linear_model, "ENTRIES", 10)
    assert len(list(rows.parts())) > 20
    again, bias_again = fit(rows, labels, 30, 1e-3, steps=50)
    assert np.allclose(weights, again) and np.isclose(bias, bias_again)
    assert np.allclose(scores, rows.dot(again))
