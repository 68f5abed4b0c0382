"""Streaming de-duplication of the sighting feed and the per-ad state table.

Each micro-batch is processed with ``foreachBatch`` as ordinary DataFrame work:

1. reduce the batch to the earliest delivery of each sighting;
2. keep those that are new, and those received before the stored delivery of
   the same sighting, which they correct.  Deliveries of a sighting agree in
   ``ad_ref`` and ``seen_at``, so only stored rows of the batch's own span of
   ``seen_at`` are read (Parquet statistics skip the other files);
3. count the new sightings into the requested tables, and commit everything
   as one version named after the batch id.

Readers take the earliest stored delivery of each sighting, so the order in
which the feed delivers never changes the result.  A batch that is replayed
after a stop finds its version committed and is skipped, so a restart neither
loses nor repeats rows.  Ad states and listing periods merge from associative
parts, so any split of the feed into batches gives the same tables as the
batch jobs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from autotrove.operators.sightings import (
    ad_history,
    ad_sessions,
    first_deliveries,
    merge_sessions,
    normalized_status,
    parse_price,
    sightings_per_hour,
)
from autotrove.schemas import SIGHTING_SCHEMA
from autotrove.sources.tables import (
    batch_committed,
    batch_version,
    commit_batch,
    committed_versions,
    read_appended,
    version_path,
)
from autotrove.streaming.sources import read_sighting_stream

SIGHTINGS_TABLE = "sightings"
ADS_TABLE = "ads"
HOURS_TABLE = "hours"
SESSIONS_TABLE = "sessions"
HISTORY_TABLE = "history"

def _latest(value: Column) -> Column:
    return F.max(F.when(value.isNotNull(), F.struct("seen_at", "sighting_id", value.alias("v"))))


def _stored_between(spark: SparkSession, root: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Stored deliveries seen from ``start`` to ``end``."""
    bounds = [F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz") for t in (start, end)]
    return read_appended(spark, root, SIGHTINGS_TABLE, SIGHTING_SCHEMA).where(F.col("seen_at").between(*bounds))


def _news(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The batch's deliveries that add a sighting or, with ``corrects`` set, precede its stored delivery."""
    known = stored.groupBy("sighting_id").agg(F.min("received_at").alias("known_at"))
    first = first_deliveries(batch).join(known, "sighting_id", "left")
    news = first.where(F.col("known_at").isNull() | (F.col("received_at") < F.col("known_at")))
    return news.withColumn("corrects", F.col("known_at").isNotNull()).drop("known_at")


def _ad_parts(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("ad_ref").agg(
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        F.count(F.lit(1)).alias("sighting_count"),
        _latest(parse_price(F.col("price_text"))).alias("price_key"),
        _latest(normalized_status(F.col("status"))).alias("status_key"),
    )


def _merge_ads(current: DataFrame | None, parts: DataFrame) -> DataFrame:
    if current is None:
        return parts
    return current.unionByName(parts).groupBy("ad_ref").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("sighting_count").alias("sighting_count"),
        F.max("price_key").alias("price_key"),
        F.max("status_key").alias("status_key"),
    )


def _current(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(version_path(root, versions[-1], table))


def _current_ads(spark: SparkSession, root: str) -> DataFrame | None:
    return _current(spark, root, ADS_TABLE)


def _replace_touched(current: DataFrame | None, recomputed: DataFrame, touched: DataFrame,
                     keys: list[str]) -> DataFrame:
    """Keep the rows of untouched keys and take the recomputed rows for touched ones."""
    if current is None:
        return recomputed
    return current.join(touched, keys, "left_anti").unionByName(recomputed)


def _hour_of(seen_at: Column) -> Column:
    return F.window(seen_at, "1 hour").start


def start_sighting_stream(spark: SparkSession, source: str, root: str, checkpoint: str,
                          with_ads: bool = False, with_hours: bool = False, with_sessions: bool = False,
                          with_history: bool = False, gap_hours: int = 168, available_now: bool = True, interval: str = "1 minute",
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """De-duplicate the feed into ``root`` and keep the requested tables current.

    ``with_ads`` merges the per-ad state, recomputed from the stored deliveries
    for ads with a corrected sighting.  ``with_hours`` keeps sightings and
    distinct ads per hour of ``seen_at``, recomputed for the hours that the
    batch touches.  ``with_sessions`` keeps the listing periods of each ad,
    which new sightings extend, join or add to.  ``with_history`` keeps the
    dated price and status periods of each ad, made anew from the stored
    deliveries for the ads in the batch, so that late sightings correct
    earlier periods.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if batch_committed(session, root, batch_id):
            return
        span = batch.agg(F.min("seen_at"), F.max("seen_at")).first()
        if span[0] is None:
            return
        first_hour = span[0].replace(minute=0, second=0, microsecond=0)
        stored = _stored_between(session, root, first_hour, span[1] + dt.timedelta(hours=1))
        version = batch_version(batch_id)
        news_path = version_path(root, version, SIGHTINGS_TABLE)
        _news(batch, stored).write.mode("errorifexists").parquet(news_path)
        news = session.read.parquet(news_path)
        new = news.where("NOT corrects").drop("corrects")
        tables = {}
        if with_ads:
            corrected = news.where("corrects").select("ad_ref").distinct()
            history = read_appended(session, root, SIGHTINGS_TABLE, SIGHTING_SCHEMA).unionByName(news.drop("corrects"))
            tables[ADS_TABLE] = _replace_touched(
                _merge_ads(_current_ads(session, root), _ad_parts(new)),
                _ad_parts(first_deliveries(history.join(corrected, "ad_ref", "left_semi"))), corrected, ["ad_ref"])
        if with_hours:
            touched = new.select(_hour_of(F.col("seen_at")).alias("window_start")).distinct()
            in_touched = stored.unionByName(new).withColumn("window_start", _hour_of(F.col("seen_at"))).join(
                touched, "window_start", "left_semi").drop("window_start")
            tables[HOURS_TABLE] = _replace_touched(
                _current(session, root, HOURS_TABLE), sightings_per_hour(in_touched), touched, ["window_start"])
        if with_sessions:
            parts, current = ad_sessions(new, gap_hours), _current(session, root, SESSIONS_TABLE)
            tables[SESSIONS_TABLE] = parts if current is None else merge_sessions(current.unionByName(parts), gap_hours)
        if with_history:
            touched = news.select("ad_ref").distinct()
            delivered = read_appended(session, root, SIGHTINGS_TABLE, SIGHTING_SCHEMA).unionByName(news.drop("corrects"))
            tables[HISTORY_TABLE] = _replace_touched(
                _current(session, root, HISTORY_TABLE), ad_history(delivered.join(touched, "ad_ref", "left_semi")), touched, ["ad_ref"])
        for name, table in tables.items():
            table.write.mode("errorifexists").parquet(version_path(root, version, name))
        commit_batch(session, root, version)

    stream = read_sighting_stream(spark, source, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """One row per sighting: its earliest delivery so far."""
    return first_deliveries(read_appended(spark, root, SIGHTINGS_TABLE, SIGHTING_SCHEMA))


def read_ad_table(spark: SparkSession, root: str) -> DataFrame:
    """The current ad table in its published columns."""
    ads = _current_ads(spark, root)
    if ads is None:
        raise FileNotFoundError(f"no committed ad table under {root}")
    return ads.select(
        "ad_ref", "first_seen", "last_seen", "sighting_count",
        F.col("price_key.v").alias("latest_price"),
        F.col("status_key.v").alias("latest_status"),
        (F.col("status_key.v") == F.lit("removed")).alias("is_removed"),
    )


def read_hourly(spark: SparkSession, root: str) -> DataFrame:
    hours = _current(spark, root, HOURS_TABLE)
    if hours is None:
        raise FileNotFoundError(f"no committed hourly table under {root}")
    return hours.select("window_start", "sightings", "distinct_ads")


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    sessions = _current(spark, root, SESSIONS_TABLE)
    if sessions is None:
        raise FileNotFoundError(f"no committed session table under {root}")
    return sessions.select("ad_ref", "session_start", "session_end", "sightings")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    history = _current(spark, root, HISTORY_TABLE)
    if history is None:
        raise FileNotFoundError(f"no committed history table under {root}")
    return history.select("ad_ref", "period", "valid_from", "valid_to", "price", "status", "sightings")
