"""Streams split into several micro-batches and restarted from their checkpoint equal the batch jobs."""

import datetime as dt
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from autotrove.functions.stats import mean
from autotrove.operators import sightings
from autotrove.operators.cleaning import UNNUMBERED_COLUMNS, clean_listing_rows
from autotrove.sources.listings import read_raw_listings, read_sightings
from autotrove.streaming import listings as stream_listings
from autotrove.streaming import sightings as stream_sightings


def _split(source, folder, parts):
    """Write the table as ``parts`` files with increasing modification times."""
    table = pq.read_table(source)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path + ".tmp")
        paths.append(path)
    return paths


def _publish(paths, upto):
    for i, path in enumerate(paths[:upto]):
        if os.path.exists(path + ".tmp"):
            os.rename(path + ".tmp", path)
            os.utime(path, (1_000_000 + i, 1_000_000 + i))


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_clean_stream_restarts_without_loss_or_repeats(spark, odd_dir, out_dir):
    src = os.path.join(out_dir, "raw")
    paths = _split(os.path.join(odd_dir, "car_listings.parquet"), src, 4)
    sink, ckpt = os.path.join(out_dir, "sink"), os.path.join(out_dir, "ckpt")
    _publish(paths, 2)
    stream_listings.run_to_completion(stream_listings.start_clean_listing_stream(
        spark, src, sink, ckpt, max_files_per_trigger=1))
    _publish(paths, 4)
    stream_listings.run_to_completion(stream_listings.start_clean_listing_stream(
        spark, src, sink, ckpt, max_files_per_trigger=1))
    batch = clean_listing_rows(read_raw_listings(spark, os.path.join(odd_dir, "car_listings.parquet")))
    assert _rows(spark.read.parquet(sink), UNNUMBERED_COLUMNS) == _rows(batch, UNNUMBERED_COLUMNS)


def test_brand_counts_stream_equals_batch_grouping(spark, odd_dir, out_dir):
    src = os.path.join(out_dir, "raw")
    paths = _split(os.path.join(odd_dir, "car_listings.parquet"), src, 3)
    _publish(paths, 3)
    root, ckpt = os.path.join(out_dir, "table"), os.path.join(out_dir, "ckpt")
    stream_listings.run_to_completion(stream_listings.start_brand_count_stream(
        spark, src, root, ckpt, max_files_per_trigger=1))
    got = {r.brand: (r.total_listings, r.average_price)
           for r in stream_listings.read_brand_counts(spark, root).collect()}
    clean = clean_listing_rows(read_raw_listings(spark, os.path.join(odd_dir, "car_listings.parquet")))
    grouped = clean.groupBy("brand").agg(F.count(F.lit(1)).alias("n"), mean(F.col("price")).alias("p"))
    assert got == {r.brand: (r.n, r.p) for r in grouped.collect()}


@pytest.mark.parametrize("parts", [1, 5])
def test_sighting_stream_dedups_and_upserts_ads_like_the_batch_jobs(spark, odd_dir, out_dir, parts):
    source = os.path.join(odd_dir, "listing_sightings.parquet")
    src = os.path.join(out_dir, "feed")
    paths = _split(source, src, parts)
    root, ckpt = os.path.join(out_dir, "state"), os.path.join(out_dir, "ckpt")
    half = max(1, parts // 2)
    _publish(paths, half)
    wanted = dict(with_ads=True, with_hours=True, with_sessions=True, max_files_per_trigger=1)
    stream_listings.run_to_completion(stream_sightings.start_sighting_stream(spark, src, root, ckpt, **wanted))
    _publish(paths, parts)
    stream_listings.run_to_completion(stream_sightings.start_sighting_stream(spark, src, root, ckpt, **wanted))

    batch_feed = read_sightings(spark, source)
    cols = list(sightings.SIGHTING_COLUMNS)
    assert _rows(stream_sightings.read_deduplicated(spark, root), cols) == _rows(
        sightings.first_deliveries(batch_feed), cols)
    ad_cols = ["ad_ref", "first_seen", "last_seen", "sighting_count", "latest_price", "latest_status", "is_removed"]
    assert _rows(stream_sightings.read_ad_table(spark, root), ad_cols) == _rows(
        sightings.ad_state_upsert(batch_feed), ad_cols)
    hour_cols = ["window_start", "sightings", "distinct_ads"]
    assert _rows(stream_sightings.read_hourly(spark, root), hour_cols) == _rows(
        sightings.sightings_per_hour(batch_feed), hour_cols)
    session_cols = ["ad_ref", "session_start", "session_end", "sightings"]
    assert _rows(stream_sightings.read_sessions(spark, root), session_cols) == _rows(
        sightings.ad_sessions(batch_feed), session_cols)


def test_alert_stream_restarts_and_equals_the_flagged_batch_rows(spark, odd_dir, out_dir):
    from autotrove.operators import benchmarks

    raw_path = os.path.join(odd_dir, "car_listings.parquet")
    clean = clean_listing_rows(read_raw_listings(spark, raw_path))
    peers_path = os.path.join(out_dir, "peers")
    benchmarks.peer_price_percentiles(clean).write.parquet(peers_path)
    peers = spark.read.parquet(peers_path)
    src = os.path.join(out_dir, "raw")
    paths = _split(raw_path, src, 3)
    sink, ckpt = os.path.join(out_dir, "alerts"), os.path.join(out_dir, "ckpt")
    for upto in (1, 3):
        _publish(paths, upto)
        stream_listings.run_to_completion(stream_listings.start_underpriced_alert_stream(
            spark, src, peers, sink, ckpt, peer_rows=peers.count(), max_files_per_trigger=1))
    cols = list(stream_listings.ALERT_COLUMNS)
    keys = ["brand", "model", "registration_year"]
    joined = clean.join(peers, keys, "left")
    flagged = joined.where(
        benchmarks.underpriced_flag(F.col("price"), F.col("model_price_p25")) == "Underpriced Opportunity")
    batch = flagged.withColumn("discount_to_median_percent",
                               benchmarks.discount_to_median(F.col("price"), F.col("model_price_median")))
    assert _rows(spark.read.parquet(sink), cols) == _rows(batch, cols)


def test_earlier_delivery_replaces_a_later_one_of_an_earlier_batch(spark, out_dir):
    # Made-up feed: sighting 1 is delivered again by the second file, with an earlier receipt and another price.
    columns = ("sighting_id bigint, ad_ref string, seen_at timestamp_ntz, received_at timestamp_ntz, "
               "price_text string, status string, http_status int")
    day = dt.datetime(2016, 3, 5)
    late, early = day + dt.timedelta(hours=5), day + dt.timedelta(hours=1)
    feeds = [[(1, "ad-1", day, late, "900", "active", 200)],
             [(1, "ad-1", day, early, "auf Anfrage", "active", 200), (2, "ad-2", day, early, "50", None, 200)]]
    src, root, ckpt = (os.path.join(out_dir, name) for name in ("feed", "state", "ckpt"))
    for feed in feeds:
        spark.createDataFrame(feed, columns).coalesce(1).write.mode("append").parquet(src)
        stream_listings.run_to_completion(stream_sightings.start_sighting_stream(
            spark, src, root, ckpt, with_ads=True, with_hours=True, with_sessions=True))
    got = {r.sighting_id: r.received_at for r in stream_sightings.read_deduplicated(spark, root).collect()}
    assert got == {1: early, 2: early}
    ads = {r.ad_ref: (r.sighting_count, r.latest_price) for r in stream_sightings.read_ad_table(spark, root).collect()}
    assert ads == {"ad-1": (1, None), "ad-2": (1, 50)}
    assert [tuple(r) for r in stream_sightings.read_hourly(spark, root).collect()] == [(day, 2, 2)]
    assert sorted(tuple(r) for r in stream_sightings.read_sessions(spark, root).collect()) == [
        ("ad-1", day, day, 1), ("ad-2", day, day, 1)]
