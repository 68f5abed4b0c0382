"""Gap-free ids from the distributed sort, previous-row lookups and skewed inputs."""

import dataclasses

import pandas as pd
from pyspark.sql import functions as F

from autotrove.operators import cleaning
from autotrove.operators.sequence import with_sequence_numbers
from autotrove.rules import DEFAULT_RULES
from rawrows import raw_frame, raw_row


def test_sequence_numbers_match_a_sorted_enumeration(spark, tmp_path):
    rows = [(i % 7, (i * 37) % 101, i) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, t int, v int").repartition(5)
    numbered = with_sequence_numbers(spark, df, ["g", "t", "v"], str(tmp_path / "s")).toPandas()
    expected = pd.DataFrame(rows, columns=["g", "t", "v"]).sort_values(["g", "t", "v"]).reset_index(drop=True)
    got = numbered.sort_values("_seq").reset_index(drop=True)
    assert got["_seq"].tolist() == list(range(500))
    assert got[["g", "t", "v"]].values.tolist() == expected.values.tolist()


def test_ids_are_gap_free_when_one_row_is_repeated_a_thousand_times(spark, tmp_path):
    # Made-up listings: many verbatim copies of one listing plus distinct ones.
    hot = raw_row(dateCrawled=None, dateCreated="2016-03-01 00:00:00", lastSeen="2016-03-02 00:00:00",
                  brand="vw", model="golf", yearOfRegistration="2010", price="5000", powerPS="100",
                  name="same listing")
    others = [raw_row(dateCrawled=f"2016-03-02 10:{i // 60:02d}:{i % 60:02d}", dateCreated="2016-03-01 00:00:00",
                      lastSeen="2016-03-02 00:00:00", brand="vw", model="polo", yearOfRegistration="2011",
                      price=str(1000 + i), powerPS="60", name=f"other {i}") for i in range(600)]
    raw = raw_frame(spark, [hot] * 1000 + others).repartition(8)
    clean = cleaning.clean_listings(spark, raw, staging_path=str(tmp_path / "s"))
    ids = [r.listing_id for r in clean.select("listing_id").collect()]
    assert sorted(ids) == list(range(1, 1601))
    # NULL crawl time sorts first, so the copies take ids 1..1000.
    hot_ids = [r.listing_id for r in clean.where(F.col("name") == "same listing").collect()]
    assert sorted(hot_ids) == list(range(1, 1001))


def test_numbering_stages_no_segments_and_adds_them_by_the_given_rules(spark, tmp_path):
    # A made-up listing with a mileage of 90,000 km.
    row = raw_row(dateCreated="2016-03-01 00:00:00", lastSeen="2016-03-02 00:00:00", yearOfRegistration="2010",
                  price="5000", powerPS="100", kilometer="90000")
    rules = dataclasses.replace(DEFAULT_RULES, reference_year=2020, high_mileage_km=80_000)
    clean = cleaning.clean_listings(spark, raw_frame(spark, [row]), rules, staging_path=str(tmp_path / "s"))
    staged = set(spark.read.parquet(str(tmp_path / "s")).columns)
    assert staged.isdisjoint(set(cleaning.UNNUMBERED_COLUMNS) - set(cleaning.ID_ORDER))
    assert clean.columns == ["listing_id", *cleaning.UNNUMBERED_COLUMNS]
    assert clean.select("vehicle_age", "inventory_risk_segment").collect() == [(10, "High Mileage Risk")]


def test_sessions_of_a_busy_ad(spark):
    import datetime as dt

    from autotrove.operators import sightings as sighting_ops

    # Made-up sightings: one ad seen 300 times with two week-long gaps, plus a small ad.
    t0 = dt.datetime(2016, 3, 5)
    times = [t0 + dt.timedelta(hours=h) for h in range(100)]
    times += [t0 + dt.timedelta(days=12, hours=h) for h in range(100)]
    times += [t0 + dt.timedelta(days=30, hours=h) for h in range(100)]
    rows = [(i, "ad-hot", t, t, "100", "active", 200) for i, t in enumerate(times)]
    rows += [(1000, "ad-small", t0, t0, None, None, None), (1001, "ad-small", t0 + dt.timedelta(days=7), t0, None,
                                                            None, None)]
    df = spark.createDataFrame(rows, "sighting_id bigint, ad_ref string, seen_at timestamp_ntz, "
                                     "received_at timestamp_ntz, price_text string, status string, "
                                     "http_status int").repartition(6)
    want = sorted([
        ("ad-hot", times[0], times[99], 100), ("ad-hot", times[100], times[199], 100),
        ("ad-hot", times[200], times[299], 100),
        ("ad-small", t0, t0, 1), ("ad-small", t0 + dt.timedelta(days=7), t0 + dt.timedelta(days=7), 1),
    ])
    assert sorted(map(tuple, sighting_ops.ad_sessions(df).collect())) == want


def test_previous_sighting_across_hours(spark):
    import datetime as dt

    from autotrove.operators.sightings import with_previous_sighting

    # Made-up prices: several within one hour, two at one time, and one after a gap of days.
    times = [(0, 0), (0, 10), (0, 10), (1, 0), (70, 30)]
    rows = [(i, "ad-a", dt.datetime(2016, 3, 5) + dt.timedelta(hours=h, minutes=m), 100 + i)
            for i, (h, m) in enumerate(times)] + [(9, "ad-b", dt.datetime(2016, 3, 5), 7)]
    df = spark.createDataFrame(rows, "sighting_id bigint, ad_ref string, seen_at timestamp_ntz, price bigint")
    got = {r.sighting_id: r.previous_price for r in with_previous_sighting(df.repartition(4), "price").collect()}
    assert got == {0: None, 1: 100, 2: 101, 3: 102, 4: 103, 9: None}
