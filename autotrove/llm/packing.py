"""Training batches with little padding: optimal length buckets, then batches of a token budget.

Sequences of a batch are padded to one length.  The lengths of all documents
are counted on a grid of bounded size, dynamic programming finds the bucket
boundaries with the least total padding, and each bucket is cut into batches
that hold at most a budget of padded tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autotrove.llm.tables import numbered_within

BUCKETS = 16
TOKENS_PER_BATCH = 65_536

# Lengths up to 2**GRID_BITS are counted exactly, larger ones in 2**GRID_BITS steps for each doubling.
GRID_BITS = 8


def grid_cell(length: Column) -> Column:
    """The grid cell of a length: monotone, and no more than 2**GRID_BITS cells for each doubling."""
    bits = F.greatest(F.lit(0), F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double"))) - GRID_BITS).cast("int")
    step = F.pow(F.lit(2.0), bits)
    return (bits * F.lit(1 << (GRID_BITS + 1)) + F.floor(length / step)).cast("long")


def bucket_limits(longest: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """The upper length limits of at most ``buckets`` buckets with the least padding.

    ``longest`` holds the greatest length of each cell in ascending order and
    ``counts`` its documents.  A bucket pads to the greatest length in it.
    """
    n = len(longest)
    if not n:
        return []
    before = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    cost = np.concatenate([[0.0], np.full(n, np.inf)])  # padded tokens of the first i cells
    last = []
    for _ in range(min(buckets, n)):
        new, choice = cost.copy(), np.full(n + 1, -1)
        for end in range(1, n + 1):
            total = cost[:end] + (before[end] - before[:end]) * longest[end - 1]
            start = int(np.argmin(total))
            if total[start] < new[end]:
                new[end], choice[end] = total[start], start
        last.append(choice)
        cost = new
    limits, end = [], n
    for choice in reversed(last):
        if end and choice[end] >= 0:
            limits.append(int(longest[end - 1]))
            end = int(choice[end])
    return limits[::-1]


def pack(docs: DataFrame, length: Column, id_col: str = "doc_id", buckets: int = BUCKETS,
         tokens_per_batch: int = TOKENS_PER_BATCH) -> DataFrame:
    """(id, n_tokens, padded_to, batch, slot) for every row of ``docs``.

    ``length`` counts the tokens of a row; null counts as 0.  All rows of a
    batch are padded to ``padded_to``, and rows times that length stay within
    ``tokens_per_batch``; a longer document is a batch of its own.  Batches are
    numbered within their bucket, and mix documents of all ids by a hash.
    Repeated rows are packed as often as they occur, and so are null ids.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col(id_col).alias("id"), F.coalesce(length, F.lit(0)).cast("long").alias("n_tokens"))
    cells = sized.groupBy(grid_cell(F.col("n_tokens")).alias("cell")).agg(
        F.max("n_tokens").alias("longest"), F.count("*").alias("n")).orderBy("cell").collect()
    limits = bucket_limits(np.array([c.longest for c in cells]), np.array([c.n for c in cells]), buckets)
    fits = F.coalesce(*[F.when(F.col("n_tokens") <= x, F.lit(x)) for x in limits] or [F.lit(None)]).cast("long")
    placed = numbered_within(spark, sized.withColumn("padded_to", fits), "padded_to", [F.xxhash64("id"), "id"], "nth")
    rows = F.greatest(F.lit(1), F.floor(F.lit(tokens_per_batch) / F.greatest("padded_to", F.lit(1)))).cast("long")
    return placed.select("id", "n_tokens", "padded_to", F.floor(F.col("nth") / rows).alias("batch"),
                         (F.col("nth") % rows).alias("slot"))


def byte_tokens(text: str) -> Column:
    """Length of a text for a byte-level model: its UTF-8 bytes and an end mark."""
    return F.coalesce(F.octet_length(text), F.lit(0)) + F.lit(1)


def packed_documents(spark, data_dir: str) -> DataFrame:
    """The padded training batch of every document, for a byte-level model."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), byte_tokens("text")).withColumnRenamed("id", "doc_id")
