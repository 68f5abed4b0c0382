"""Streaming cleaning, running brand counts and underpriced-listing alerts.

The cleaning is a stateless projection and filter, so the same functions as
the batch jobs apply to the stream unchanged.  Sinks are exactly-once: the
file sink commits each micro-batch in its metadata log, and the brand table
is published as an atomic version per batch.  Restarting a query with the
same checkpoint folder resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from autotrove.operators.benchmarks import (
    discount_to_median,
    underpriced_condition,
)
from autotrove.operators.cleaning import UNNUMBERED_COLUMNS, clean_listing_rows
from autotrove.rules import DEFAULT_RULES, Rules
from autotrove.sources.tables import read_current, write_version
from autotrove.streaming.sources import read_raw_listing_stream

ALERT_COLUMNS = (
    "date_crawled", "name", "brand", "model", "registration_year", "kilometer", "damage_status",
    "price", "model_price_p25", "model_price_median", "discount_to_median_percent",
)
BRAND_COUNTS_TABLE = "brand_counts"

# Largest benchmark table broadcast to the stream's tasks.
BROADCAST_PEERS_LIMIT = 2_000_000


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_clean_listing_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                               rules: Rules = DEFAULT_RULES, available_now: bool = True,
                               interval: str = "1 minute", max_files_per_trigger: int | None = None
                               ) -> StreamingQuery:
    """Append cleaned rows (all clean columns except the id) to a Parquet folder."""
    raw = read_raw_listing_stream(spark, source, max_files_per_trigger)
    clean = clean_listing_rows(raw, rules).select(*UNNUMBERED_COLUMNS)
    writer = clean.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(sink)


def start_brand_count_stream(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                             rules: Rules = DEFAULT_RULES, available_now: bool = True,
                             interval: str = "1 minute", max_files_per_trigger: int | None = None
                             ) -> StreamingQuery:
    """Running listing count and mean price per clean brand.

    The aggregation state holds one row per brand; after each batch the whole
    (small) result is published as a new atomic version of the results table.
    """
    clean = clean_listing_rows(read_raw_listing_stream(spark, source, max_files_per_trigger), rules)
    totals = clean.groupBy("brand").agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.sum("price").alias("_price_sum"),
        F.count("price").alias("_priced"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        result = batch.select(
            "brand", "total_listings",
            F.try_divide(F.col("_price_sum").cast("double"), F.col("_priced")).alias("average_price"),
        )
        write_version(batch.sparkSession, table_root, {BRAND_COUNTS_TABLE: result})

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_underpriced_alert_stream(spark: SparkSession, source: str, peers: DataFrame, sink: str,
                                   checkpoint: str, peer_rows: int | None = None,
                                   rules: Rules = DEFAULT_RULES, available_now: bool = True,
                                   interval: str = "1 minute", max_files_per_trigger: int | None = None
                                   ) -> StreamingQuery:
    """Alert on arriving listings priced under their peer group's stored lower quartile.

    The benchmark table is static; it is broadcast when its known row count is
    under the limit, otherwise each micro-batch joins it with a shuffle.
    """
    clean = clean_listing_rows(read_raw_listing_stream(spark, source, max_files_per_trigger), rules)
    bench = peers.select(*rules.peer_keys, "model_price_p25", "model_price_median")
    if peer_rows is not None and peer_rows <= BROADCAST_PEERS_LIMIT:
        bench = F.broadcast(bench)
    joined = clean.join(bench, list(rules.peer_keys), "inner")
    alerts = joined.where(underpriced_condition(F.col("price"), F.col("model_price_p25"), rules)).select(
        *[c for c in ALERT_COLUMNS if c != "discount_to_median_percent"],
        discount_to_median(F.col("price"), F.col("model_price_median")).alias("discount_to_median_percent"),
    )
    writer = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start(sink)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_brand_counts(spark: SparkSession, table_root: str) -> DataFrame:
    return read_current(spark, table_root, BRAND_COUNTS_TABLE)
