"""A bit table of fixed size that tells which keys may occur in another table.

It is used before a join of long rows: what it rejects has no partner for
certain, so only likely partners are shuffled.  Its size is a parameter and
never grows with the data; a table with very many keys only lets more rows
through to the join, which decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from autotrove.llm.words import mix

BITS = 24


def _slots(keys: np.ndarray) -> np.ndarray:
    return (mix(keys.astype(np.uint64)) >> np.uint64(64 - BITS)).astype(np.int64)


def build_filter(keys: DataFrame, tasks: int = 8) -> np.ndarray:
    """The packed bit table (2 MB) of a DataFrame whose single column holds 64-bit integers."""
    name = keys.columns[0]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << BITS, bool)
        for batch in batches:
            bits[_slots(batch.column(name).drop_null().to_numpy(zero_copy_only=False))] = True
        yield pa.record_batch({"bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    table = np.zeros((1 << BITS) // 8, np.uint8)
    for row in keys.coalesce(tasks).mapInArrow(fill, "bits binary").toLocalIterator():
        table |= np.frombuffer(row.bits, np.uint8)
    return table


def may_contain(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each key, False if it is certainly not in the filtered table."""
    slot = _slots(keys)
    return (table[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1
