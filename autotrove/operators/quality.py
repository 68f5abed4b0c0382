"""Key checks that stand in for the unique indexes of the stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """A stored table has a key value more than once."""


def unique_key_check(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """One row: table_name, total_rows, distinct_keys, duplicate_keys.

    Grouping treats NULL parts as equal values.  The per-key counts are
    combined map-side, so even a key repeated across a third of the rows
    costs one small row per task in the shuffle.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("duplicate_keys"),
    )


def require_unique(report: DataFrame) -> DataFrame:
    """The report, computed once; raises :class:`DuplicateKeyError` when any checked table has a repeated key."""
    rows = report.collect()  # one row per checked table
    bad = [r for r in rows if r["duplicate_keys"] > 0]
    if bad:
        names = ", ".join(f"{r['table_name']} ({r['duplicate_keys']} repeated keys)" for r in bad)
        raise DuplicateKeyError(f"unique key violated: {names}")
    return report.sparkSession.createDataFrame(rows, report.schema)


def key_check_sql(relation: str, keys: Sequence[str], table_name: str) -> str:
    """The same check as standalone SQL over ``relation`` (NULL key parts compare equal in GROUP BY)."""
    cols = ", ".join(keys)
    return (f"SELECT '{table_name}' AS table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows, "
            f"count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS duplicate_keys "
            f"FROM (SELECT count(*) AS n FROM {relation} GROUP BY {cols}) k")
