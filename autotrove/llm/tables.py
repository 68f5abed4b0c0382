"""Helpers that several corpus operators share: stored intermediate tables, free column names, numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autotrove.operators.sequence import with_sequence_numbers
from autotrove.session import scratch_path


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def numbered_within(spark: SparkSession, df: DataFrame, group: str, order: Sequence[Column | str],
                    name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``, in the given order.

    The rows are sorted over all tasks, so that a group holding most rows is
    still spread.  ``group`` must have few values: one row for each is joined back.
    """
    seq = with_sequence_numbers(spark, df, [group, *order], scratch_path(spark, "numbering"))
    first = seq.groupBy(F.col(group).alias("_group")).agg(F.min("_seq").alias("_first"))
    return (seq.join(F.broadcast(first), F.col(group).eqNullSafe(F.col("_group")))
            .select(*df.columns, (F.col("_seq") - F.col("_first")).alias(name)))
