"""The listing refresh: raw scrape in, three stored tables out, published together.

Stages, each reading the previous stage's *stored* output so nothing is
recomputed and every join side has a known size:

1. clean the raw scrape and number it (distributed sort, no one-task window);
2. compute the peer benchmarks from the stored clean table;
3. join the stored clean table to the stored benchmarks (broadcast when the
   benchmark row count is under the limit, else a shuffle join), flag, and
   write the opportunity list split by flag and sorted by peer key and id;
4. check the unique keys of all three tables;
5. commit the version, which makes the three tables visible at once.

A failure at any stage leaves the previous commit current.  Rerunning on the
same input yields identical tables because every step is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autotrove.operators.benchmarks import peer_price_percentiles, procurement_opportunity_list
from autotrove.operators.cleaning import clean_listing_rows, number_listings
from autotrove.operators.quality import require_unique, unique_key_check
from autotrove.rules import DEFAULT_RULES, Rules
from autotrove.schemas import OPPORTUNITY_COLUMNS
from autotrove.sources.listings import read_raw_listings
from autotrove.sources.tables import (
    clustered_layout,
    commit_version,
    new_version,
    read_current,
    remove_staging,
    staging_path,
    version_path,
)

CLEAN_TABLE = "clean_used_car_listings"
PEERS_TABLE = "model_price_percentiles"
OPPORTUNITIES_TABLE = "procurement_opportunity_list"
# Ids of the deliveries merged since the last rebuild.
DELIVERIES_TABLE = "merged_deliveries"
DELIVERIES_SCHEMA = "delivery_id string"
TABLES = (CLEAN_TABLE, PEERS_TABLE, OPPORTUNITIES_TABLE)


def refresh_listing_tables(
    spark: SparkSession,
    raw_source: str,
    output_root: str,
    raw_format: str = "parquet",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the clean, benchmark and opportunity tables under ``output_root``.

    Returns one row per written table with its stored row count.
    """
    return refresh_from_raw(spark, read_raw_listings(spark, raw_source, raw_format), output_root, rules)


def refresh_from_raw(spark: SparkSession, raw: DataFrame, output_root: str,
                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """As :func:`refresh_listing_tables`, from raw listing rows already read."""
    version = new_version()
    root = output_root.rstrip("/")

    clean_path = version_path(root, version, CLEAN_TABLE)
    number_listings(
        spark, clean_listing_rows(raw, rules), staging_path=f"{staging_path(root, version)}/order",
        rules=rules,
    ).write.mode("errorifexists").parquet(clean_path)
    clean = spark.read.parquet(clean_path)

    peers_path = version_path(root, version, PEERS_TABLE)
    peer_price_percentiles(clean, rules).write.mode("errorifexists").parquet(peers_path)
    peers = spark.read.parquet(peers_path)
    peer_rows = peers.count()

    opps_path = version_path(root, version, OPPORTUNITIES_TABLE)
    opps = procurement_opportunity_list(clean, peers, rules, peer_rows=peer_rows)
    laid_out = clustered_layout(opps, ["underpriced_flag"], [*rules.peer_keys, "listing_id"])
    laid_out.write.mode("errorifexists").partitionBy("underpriced_flag").parquet(opps_path)
    stored_opps = spark.read.parquet(opps_path)

    checks = (
        unique_key_check(clean, ["listing_id"], CLEAN_TABLE)
        .unionByName(unique_key_check(peers, list(rules.peer_keys), PEERS_TABLE))
        .unionByName(unique_key_check(stored_opps, ["listing_id"], OPPORTUNITIES_TABLE))
    )
    report = require_unique(checks)
    counts = {r["table_name"]: r["total_rows"] for r in report.collect()}
    if counts[OPPORTUNITIES_TABLE] != counts[CLEAN_TABLE]:
        raise ValueError("opportunity list and clean table differ in row count")

    spark.createDataFrame([], DELIVERIES_SCHEMA).write.parquet(version_path(root, version, DELIVERIES_TABLE))
    commit_version(spark, root, version)
    remove_staging(spark, root, version)
    return spark.createDataFrame(
        [(name, counts[name]) for name in TABLES], "table_name string, row_count bigint"
    )


def stored_table(spark: SparkSession, output_root: str, table: str) -> DataFrame:
    """Read one table of the newest committed refresh, in its declared column order."""
    df = read_current(spark, output_root, table)
    if table == OPPORTUNITIES_TABLE:
        df = df.select(*[F.col(c) for c in OPPORTUNITY_COLUMNS])
    return df


# Row counts of the three tables, over the ``clean``, ``peers`` and ``opps``
# relations of ``benchmarks.with_opportunities``.
TABLE_COUNTS_SQL = f"""SELECT '{CLEAN_TABLE}' AS table_name, count(*) AS row_count FROM clean
UNION ALL SELECT '{PEERS_TABLE}', count(*) FROM peers
UNION ALL SELECT '{OPPORTUNITIES_TABLE}', count(*) FROM opps"""
