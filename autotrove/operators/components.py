"""Connected components of a link table, by joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autotrove.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected links (a, b); component is its least node.

    Each round points every node at the least node that it or its neighbours
    know (large-star, then small-star), so the distance to the least node
    shrinks by a factor and a few rounds do.  A node with very many links costs
    partial minima before the shuffle and a join that Spark splits.  Each
    round is written to the shared checkpoint folder, which cuts the lineage.
    """
    spark = links.sparkSession

    def store(edges: DataFrame) -> DataFrame:
        path = scratch_path(spark, "components")
        edges.write.parquet(path)
        return spark.read.schema(edges.schema).parquet(path)

    def least(edges: DataFrame) -> DataFrame:
        """(u, v, m): each edge with the least node among u and its neighbours."""
        m = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        return edges.join(m, "u")

    # A round reads the links several times, so they are computed once before.
    edges = store(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = least(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
        edges = store(small.where("u <> v").distinct())
        # When a round leaves the same links, every node points straight at its component.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
