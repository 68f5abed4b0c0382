"""Iterative fence trimming against a brute-force loop, and the error bounds of the sketches."""

import numpy as np
from pyspark.sql import functions as F

from autotrove.operators import benchmarks, outliers, profiling, reports, sightings
from autotrove.plans import jobs


def _brute_force(prices):
    """Trim a plain list of prices, interpolating over the expanded list (no weights)."""
    kept = sorted(prices)
    rounds = 0
    while True:
        rounds += 1
        q1, q3 = np.percentile(kept, 25), np.percentile(kept, 75)
        iqr = q3 - q1
        nxt = [p for p in kept if q1 - 1.5 * iqr <= p <= q3 + 1.5 * iqr]
        if len(nxt) == len(kept):
            return kept, rounds
        kept = nxt


def test_trimming_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    groups = {
        ("vw", "golf", 2010): [5000] * 40 + list(rng.integers(3000, 7000, 60)) + [90000, 99000, 100],
        ("opel", "corsa", 2002): [1500],
        ("bmw", "3er", 2015): [20000, 20000, 20100, 45000],
        ("audi", "a4", 2008): list(rng.integers(100, 100000, 200)),
    }
    rows = [(b, m, y, float(p)) for (b, m, y), ps in groups.items() for p in ps]
    df = spark.createDataFrame(rows, "brand string, model string, registration_year int, price double")
    df = df.withColumn("price", F.col("price").cast("decimal(18,2)"))
    got = {(r.brand, r.model, r.registration_year): r for r in outliers.price_outlier_trimming(df).collect()}
    for key, prices in groups.items():
        cents = [p * 100 for p in prices]
        kept, rounds = _brute_force(cents)
        r = got[key]
        assert (r.kept_count, r.removed_count, r.rounds) == (len(kept), len(prices) - len(kept), rounds), key
        for q, col in ((25, "trimmed_p25"), (50, "trimmed_median"), (75, "trimmed_p75")):
            assert float(getattr(r, col)) == np.floor(np.percentile(kept, q) + 0.5) / 100, (key, col)


def test_approximate_quartiles_stay_within_rank_error(spark, sf001):
    clean = jobs.clean_rows(spark, sf001)
    approx = benchmarks.approx_peer_quartiles(clean).toPandas()
    prices = clean.select("brand", "model", "registration_year", "price").toPandas()
    prices["price"] = prices["price"].astype(float)
    grouped = prices.dropna(subset=["brand", "model"]).groupby(["brand", "model", "registration_year"])
    assert len(approx) == grouped.ngroups
    for row in approx.itertuples():
        ps = np.sort(grouped.get_group((row.brand, row.model, row.registration_year))["price"].to_numpy())
        n = len(ps)
        assert row.peer_group_size == n
        for p, v in ((0.25, row.approx_p25), (0.5, row.approx_median), (0.75, row.approx_p75)):
            ranks = np.flatnonzero(ps == float(v)) + 1
            assert len(ranks) and np.min(np.abs(ranks - p * n)) <= 0.01 * n + 1


def test_approximate_median_and_distinct_counts(spark, sf001):
    clean = jobs.clean_rows(spark, sf001)
    prices = np.sort(clean.select(F.col("price").cast("double")).toPandas().iloc[:, 0].to_numpy())
    m = float(reports.approx_median_price(clean).first()[0])
    ranks = np.flatnonzero(prices == m) + 1
    assert np.min(np.abs(ranks - len(prices) / 2)) <= 0.001 * len(prices) + 1

    raw = jobs.raw_listings_in(spark, sf001)
    exact = raw.agg(F.count_distinct("name")).first()[0]
    approx = profiling.approx_distinct_listing_names(raw).first()[0]
    assert abs(approx - exact) <= 0.02 * exact

    sights = jobs.sightings_in(spark, sf001)
    exact_days = {r[0]: r[1] for r in sights.groupBy(F.to_date("seen_at")).agg(F.count_distinct("ad_ref")).collect()}
    for r in sightings.approx_distinct_ads_per_day(sights).collect():
        assert abs(r.approx_distinct_ads - exact_days[r.seen_date]) <= 0.02 * exact_days[r.seen_date]


def test_price_text_parsing(spark):
    texts = ["VB 4500", "4500 €", " 4500 ", "VB4500€", "auf Anfrage", "", None, "45 00", "VB", "€"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(sightings.parse_price(F.col("t"))).collect()]
    assert got == [4500, 4500, 4500, 4500, None, None, None, None, None, None]


def test_first_delivery_is_kept(spark):
    import datetime as dt
    t0 = dt.datetime(2016, 3, 5, 10)
    rows = [(1, "ad-1", t0, t0 + dt.timedelta(hours=5), "100", "active", 200),
            (1, "ad-1", t0, t0 + dt.timedelta(hours=1), "100", "active", 200),
            (1, "ad-1", t0, t0 + dt.timedelta(hours=1), "100", "active", 200),
            (2, "ad-1", t0, t0, None, None, None)]
    df = spark.createDataFrame(rows, "sighting_id bigint, ad_ref string, seen_at timestamp_ntz, "
                                     "received_at timestamp_ntz, price_text string, status string, http_status int")
    got = {r.sighting_id: r.received_at for r in sightings.first_deliveries(df).collect()}
    assert got == {1: t0 + dt.timedelta(hours=1), 2: t0}
