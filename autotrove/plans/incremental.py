"""Merging a new crawl delivery into the stored tables without a full rebuild.

Only peer groups that receive new listings can change their quartiles, and
only listings in those groups can change their flag.  The merge therefore:

1. cleans the delivery and numbers it after the current largest id (ids keep
   growing; a full refresh renumbers in crawl order);
2. finds the touched peer groups (a small distinct set of keys);
3. recomputes quartiles for the touched groups from the stored prices of
   those groups plus the new prices (a semi-join reads only those groups);
4. re-flags only the stored and new listings of touched groups;
5. commits the clean table, the benchmarks and the opportunity list as one
   new version, so readers switch atomically.

Untouched benchmark and opportunity rows are carried over unchanged.  Each
version lists the deliveries merged into it, so repeating a merge, as after a
lost connection, changes nothing; and a merge whose base another run has
replaced in the meantime fails without effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autotrove.operators.benchmarks import peer_price_percentiles, procurement_opportunity_list
from autotrove.operators.cleaning import clean_listing_rows, number_listings
from autotrove.operators.quality import require_unique, unique_key_check
from autotrove.plans.refresh import (
    CLEAN_TABLE,
    DELIVERIES_SCHEMA,
    DELIVERIES_TABLE,
    OPPORTUNITIES_TABLE,
    PEERS_TABLE,
    TABLES,
    stored_table,
)
from autotrove.rules import DEFAULT_RULES, Rules
from autotrove.schemas import OPPORTUNITY_COLUMNS
from autotrove.sources.tables import (
    clustered_layout,
    commit_version,
    last_commit,
    new_version,
    remove_staging,
    staging_path,
    version_path,
)


def merge_delivery(spark: SparkSession, output_root: str, delivery_raw: DataFrame, delivery_id: str,
                   rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Merge raw ``delivery_raw`` rows into the tables under ``output_root``.

    ``delivery_id`` names the delivery, which is merged once however often this is called.
    Returns one row per table with the stored row count after the merge.
    """
    root = output_root.rstrip("/")
    base = last_commit(spark, root)
    merged = stored_table(spark, root, DELIVERIES_TABLE)
    if not merged.where(F.col("delivery_id") == delivery_id).isEmpty():
        return _table_counts(spark, {name: stored_table(spark, root, name).count() for name in TABLES})
    keys = list(rules.peer_keys)
    clean = stored_table(spark, root, CLEAN_TABLE)
    peers = stored_table(spark, root, PEERS_TABLE)
    opps = stored_table(spark, root, OPPORTUNITIES_TABLE)
    version = new_version()
    staging = staging_path(root, version)

    start = clean.agg(F.coalesce(F.max("listing_id"), F.lit(0))).first()[0]
    fresh = number_listings(spark, clean_listing_rows(delivery_raw, rules),
                            staging_path=f"{staging}/order", rules=rules)
    fresh_path = f"{staging}/fresh"
    fresh.withColumn("listing_id", F.col("listing_id") + F.lit(start)).write.parquet(fresh_path)
    fresh = spark.read.parquet(fresh_path)

    touched = fresh.where(F.col("brand").isNotNull() & F.col("model").isNotNull()).select(*keys).distinct()
    touched_path = f"{staging}/touched"
    touched.write.parquet(touched_path)
    touched = spark.read.parquet(touched_path)

    merged_clean = clean.unionByName(fresh)
    affected_rows = merged_clean.join(touched, keys, "left_semi")
    kept_peers = peers.join(touched, keys, "left_anti")
    merged_peers = kept_peers.unionByName(peer_price_percentiles(affected_rows, rules))
    merged_clean.write.parquet(version_path(root, version, CLEAN_TABLE))
    merged_peers.write.parquet(version_path(root, version, PEERS_TABLE))

    # The stored benchmarks are joined, so that laying out the list does not compute the quartiles again.
    peers = spark.read.parquet(version_path(root, version, PEERS_TABLE))
    changed_rows = affected_rows.unionByName(fresh.join(touched, keys, "left_anti"))
    changed_opps = procurement_opportunity_list(changed_rows, peers, rules, peer_rows=peers.count())
    kept_opps = opps.join(touched, keys, "left_anti")
    merged_opps = kept_opps.unionByName(changed_opps.select(*OPPORTUNITY_COLUMNS))
    laid_out = clustered_layout(merged_opps, ["underpriced_flag"], [*keys, "listing_id"])
    laid_out.write.partitionBy("underpriced_flag").parquet(version_path(root, version, OPPORTUNITIES_TABLE))

    stored = {name: spark.read.parquet(version_path(root, version, name))
              for name in TABLES}
    report = require_unique(
        unique_key_check(stored[CLEAN_TABLE], ["listing_id"], CLEAN_TABLE)
        .unionByName(unique_key_check(stored[PEERS_TABLE], keys, PEERS_TABLE))
        .unionByName(unique_key_check(stored[OPPORTUNITIES_TABLE], ["listing_id"], OPPORTUNITIES_TABLE))
    )
    counts = {r["table_name"]: r["total_rows"] for r in report.collect()}
    merged.union(spark.createDataFrame([(delivery_id,)], DELIVERIES_SCHEMA)).coalesce(1).write.parquet(
        version_path(root, version, DELIVERIES_TABLE))
    commit_version(spark, root, version, base)
    remove_staging(spark, root, version)
    return _table_counts(spark, counts)


def _table_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(name, counts[name]) for name in TABLES], "table_name string, row_count bigint")
