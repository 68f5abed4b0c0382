"""Gap-free sequence numbers over a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the order is established by a distributed range sort instead:

1. ``orderBy`` range-partitions the rows (bounds from a sample) and sorts each
   partition, so partition *i* holds the *i*-th slice of the order;
2. ``monotonically_increasing_id`` evaluated right after the sort encodes the
   partition index in its upper bits and the row's position in its lower bits;
3. the sorted rows are written once to a staging folder, which cuts the
   lineage (the sort is neither repeated nor resampled when the rows are read
   twice, and a lost executor recomputes from the stored files);
4. per-partition row counts, one small row per sort partition, give each
   partition's offset; the offsets are joined back (broadcast, since their
   count is the known number of partitions) and added to the position.

The largest unit of work is one sort partition, whatever the key skew, as long
as the order has no large runs of equal keys; callers add a tiebreaker column
for that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Bits of monotonically_increasing_id that hold the row position within a partition.
POSITION_BITS = 33

# Largest offset table (one row per sort partition) that is broadcast.
BROADCAST_OFFSETS_LIMIT = 200_000


def with_sequence_numbers(spark: SparkSession, df: DataFrame, order: Sequence[Column | str],
                          staging_path: str) -> DataFrame:
    """Return ``df`` plus ``_seq``: 0..N-1 following ``order`` (the rows come back unsorted)."""
    ordered = df.orderBy(*order).withColumn("_pos", F.monotonically_increasing_id())
    ordered.write.mode("errorifexists").parquet(staging_path)
    staged = spark.read.parquet(staging_path).withColumn("_part", F.shiftright("_pos", POSITION_BITS))
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if counts.count() <= BROADCAST_OFFSETS_LIMIT:
        offsets = F.broadcast(offsets)
    local = F.col("_pos").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    numbered = staged.join(offsets, "_part", "inner")
    return numbered.withColumn("_seq", (F.col("_offset") + local).cast("bigint")).drop("_part", "_pos", "_offset")
