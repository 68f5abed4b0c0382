"""Differences between two deliveries of the same table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delivery_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows that two deliveries hold different numbers of, or more than once, with those numbers.

    Returns the columns of ``before`` and ``copies_before``, ``copies_after`` and
    ``change``: ``added`` or ``removed`` if the later delivery has more or fewer
    copies of the row, ``repeated`` if both have the same number above one.
    Nulls equal each other.  Copies are counted before the shuffle, so a row
    repeated any number of times costs one row a task.
    """
    columns = before.columns
    sides = before.select(*columns, F.lit(1).alias("_before"), F.lit(0).alias("_after")).unionByName(
        after.select(*columns, F.lit(0).alias("_before"), F.lit(1).alias("_after")))
    counted = sides.groupBy(*columns).agg(F.sum("_before").alias("copies_before"), F.sum("_after").alias("copies_after"))
    change = (F.when(F.col("copies_after") > F.col("copies_before"), "added")
              .when(F.col("copies_after") < F.col("copies_before"), "removed")
              .when(F.col("copies_after") > 1, "repeated"))
    return counted.withColumn("change", change).where("change IS NOT NULL")
