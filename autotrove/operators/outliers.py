"""Robust peer quartiles by repeated interquartile-fence trimming.

The trimming loop needs a data-dependent number of rounds per group, which SQL
expressions cannot express, so each group is handled by a small numpy helper
through ``mapInPandas``.  The helper never sees listing rows: Spark first
reduces each group to its distinct prices with their counts (map-side
combined), so a group's input is bounded by its number of distinct prices even
when the group holds a large share of all listings.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autotrove.operators.benchmarks import keys_present, price_counts

# The per-group helper travels to the Python workers by value, so executors
# need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRIM_SCHEMA = (
    "brand string, model string, registration_year int, kept_count bigint, removed_count bigint, "
    "rounds int, trimmed_p25 decimal(18,2), trimmed_median decimal(18,2), trimmed_p75 decimal(18,2)"
)


def weighted_quantile(values: np.ndarray, weights: np.ndarray, p: float) -> float:
    """Linear interpolation at position ``p * (n - 1)`` of the values repeated by weight.

    ``values`` must be ascending and ``weights`` positive integers.
    """
    n = int(weights.sum())
    pos = p * (n - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    cum = np.cumsum(weights)
    v_lo = values[np.searchsorted(cum, lo, side="right")]
    v_hi = values[np.searchsorted(cum, hi, side="right")]
    return float(v_lo + (v_hi - v_lo) * (pos - lo))


def trim_prices(values: np.ndarray, weights: np.ndarray, fence: float = 1.5):
    """Drop values outside [q1 - fence*iqr, q3 + fence*iqr] until a round drops nothing.

    Returns (kept mask, number of rounds including the final one).
    """
    kept = np.ones(len(values), dtype=bool)
    rounds = 0
    while True:
        rounds += 1
        v, w = values[kept], weights[kept]
        q1, q3 = weighted_quantile(v, w, 0.25), weighted_quantile(v, w, 0.75)
        iqr = q3 - q1
        inside = (values >= q1 - fence * iqr) & (values <= q3 + fence * iqr)
        dropped = kept & ~inside
        if not dropped.any():
            return kept, rounds
        kept &= inside


def _round_cents(x: float) -> float:
    return float(np.floor(x + 0.5)) / 100.0


KEY_COLUMNS = ("brand", "model", "registration_year")


def _summaries(pdf: pd.DataFrame) -> list[dict]:
    """Trim every complete group of a batch sorted by group key and price."""
    keys = pdf[list(KEY_COLUMNS)]
    starts = np.flatnonzero((keys != keys.shift()).any(axis=1).to_numpy())
    ends = np.append(starts[1:], len(pdf))
    values_all = pdf["price_cents"].to_numpy(dtype=np.float64)
    weights_all = pdf["weight"].to_numpy(dtype=np.int64)
    out = []
    for a, b in zip(starts, ends):
        values, weights = values_all[a:b], weights_all[a:b]
        kept, rounds = trim_prices(values, weights)
        v, w = values[kept], weights[kept]
        row = {k: keys.iat[a, i] for i, k in enumerate(KEY_COLUMNS)}
        row.update(
            kept_count=int(w.sum()),
            removed_count=int(weights[~kept].sum()),
            rounds=rounds,
            trimmed_p25=_round_cents(weighted_quantile(v, w, 0.25)),
            trimmed_median=_round_cents(weighted_quantile(v, w, 0.5)),
            trimmed_p75=_round_cents(weighted_quantile(v, w, 0.75)),
        )
        out.append(row)
    return out


def _trim_partition(batches):
    """Batches of one partition, sorted by group and price; a group may span batches."""
    pending = None
    for pdf in batches:
        if pending is not None:
            pdf = pd.concat([pending, pdf], ignore_index=True)
        if pdf.empty:
            continue
        keys = pdf[list(KEY_COLUMNS)]
        last_start = int(np.flatnonzero((keys != keys.shift()).any(axis=1).to_numpy())[-1])
        pending = pdf.iloc[last_start:].reset_index(drop=True)
        done = pdf.iloc[:last_start].reset_index(drop=True)
        if not done.empty:
            yield pd.DataFrame(_summaries(done))
    if pending is not None and not pending.empty:
        yield pd.DataFrame(_summaries(pending))


def price_outlier_trimming(clean: DataFrame) -> DataFrame:
    """Robust quartiles per (brand, model, registration_year) after iterative fence trimming.

    Groups are hash-partitioned and sorted by price within each partition, so
    each Python worker walks its groups in order over Arrow batches.
    """
    keys = list(KEY_COLUMNS)
    counts = price_counts(clean.where(keys_present(keys)), keys)
    clustered = counts.repartition(*keys).sortWithinPartitions(*keys, "price_cents")
    out_schema = TRIM_SCHEMA.replace("decimal(18,2)", "double")
    trimmed = clustered.mapInPandas(_trim_partition, out_schema)
    return trimmed.select(
        *keys, "kept_count", "removed_count", "rounds",
        *[F.col(c).cast("decimal(18,2)").alias(c) for c in ("trimmed_p25", "trimmed_median", "trimmed_p75")],
    )
