"""A small hand-computed pipeline: cleaning, benchmarks, flags and reports."""

import datetime as dt
from decimal import Decimal

import pytest

from autotrove.operators import benchmarks, cleaning, reports
from rawrows import raw_frame, raw_row

# Made-up listings for the test: i, brand, model, year, price, km, power, gearbox, damage, days
LISTINGS = [
    (1, "volkswagen", "golf", 2010, 4000, 90000, 105, "manuell", "nein", 3),
    (2, "volkswagen", "golf", 2010, 6000, 150000, 105, "manuell", "ja", 31),
    (3, "volkswagen", "golf", 2010, 8000, 100000, 150, "automatik", "nein", 7),
    (4, "volkswagen", "golf", 2010, 10000, 40000, 150, "automatik", "nein", 30),
    (5, "opel", "corsa", 2002, 1000, 125000, 60, "manuell", "nein", 0),
    (6, "opel", "corsa", 2002, 2000, 150000, 60, None, None, 6),
    (7, "bmw", "3er", 2015, 20000, None, 250, "automatik", "nein", 40),
    (8, "audi", "", 2012, 3000, 50000, 75, "manuell", "ja", 11),
    (9, "fiat", "punto", 2005, 99, 80000, 60, "manuell", "nein", 5),
    (10, "fiat", "punto", 2005, 2500, 80000, 60, "manuell", "nein", -1),
]


def _raw(spark):
    rows = []
    base = dt.datetime(2016, 3, 1, 20, 0, 0)
    for i, brand, model, year, price, km, power, gear, damage, days in LISTINGS:
        last_seen = dt.datetime(2016, 3, 1, 6, 30) + dt.timedelta(days=days)
        rows.append(raw_row(
            dateCrawled=str(base + dt.timedelta(seconds=i)), dateCreated="2016-03-01 18:00:00",
            lastSeen=str(last_seen), name=f"listing_{i}", brand=brand, model=model,
            yearOfRegistration=str(year), price=str(price), kilometer=None if km is None else str(km),
            powerPS=str(power), gearbox=gear, notRepairedDamage=damage,
        ))
    return raw_frame(spark, rows)


@pytest.fixture(scope="module")
def clean(spark, tmp_path_factory):
    staging = str(tmp_path_factory.mktemp("order") / "staged")
    return cleaning.clean_listings(spark, _raw(spark), staging_path=staging).cache()


def test_rows_9_and_10_are_dropped_and_ids_follow_crawl_time(clean):
    ids = {r.name: r.listing_id for r in clean.collect()}
    assert ids == {f"listing_{i}": i for i in range(1, 9)}


def test_bands_segments_flags_and_discounts(clean):
    opps = {r.listing_id: r for r in benchmarks.procurement_opportunity_list(clean).collect()}
    expected = {
        1: ("50K-100K", "Standard", "Fast Moving", "Normal", (5500, 7000, 8500), "Underpriced Opportunity", 42.8571),
        2: ("150K+", "Standard", "Slow Moving", "High Risk", (5500, 7000, 8500), "Normal", 14.2857),
        3: ("100K-150K", "Performance", "Normal", "Normal", (5500, 7000, 8500), "Normal", -14.2857),
        4: ("Under 50K", "Performance", "Normal", "Normal", (5500, 7000, 8500), "Normal", -42.8571),
        5: ("100K-150K", "Low Power", "Fast Moving", "Normal", (1250, 1500, 1750), "Normal", 33.3333),
        6: ("150K+", "Low Power", "Fast Moving", "High Mileage Risk", (1250, 1500, 1750), "Normal", -33.3333),
        7: ("150K+", "High Performance", "Slow Moving", "Slow Moving Risk", (20000, 20000, 20000), "Normal", 0.0),
        8: ("50K-100K", "Standard", "Normal", "Normal", None, "Normal", None),
    }
    assert set(opps) == set(expected)
    for i, (mband, pband, speed, risk, quartiles, flag, discount) in expected.items():
        r = opps[i]
        assert (r.mileage_band, r.power_band, r.inventory_speed_segment, r.inventory_risk_segment) == (
            mband, pband, speed, risk), i
        got_q = None if r.model_price_p25 is None else (r.model_price_p25, r.model_price_median, r.model_price_p75)
        assert got_q == (None if quartiles is None else tuple(Decimal(q) for q in quartiles)), i
        assert r.underpriced_flag == flag, i
        if discount is None:
            assert r.discount_to_median_percent is None
        else:
            assert r.discount_to_median_percent == pytest.approx(discount, abs=1e-4), i
    assert opps[8].brand_model_key == "audi | "


def test_market_reports(clean):
    m = reports.market_overview(clean).first()
    assert m.total_listings == 8
    assert m.average_price == pytest.approx(6750)
    assert m.average_mileage == pytest.approx(100714.2857, abs=1e-4)
    assert m.average_vehicle_age == pytest.approx(7.125)
    assert m.average_listing_days == pytest.approx(16)
    assert reports.median_price(clean).first().median_price == 5000.0
    d = reports.damage_penalty(clean).first()
    assert (d.no_damage_avg_price, d.damaged_avg_price) == (8600.0, 4500.0)
    assert d.damage_penalty_percent == pytest.approx(47.6744, abs=1e-4)
    g = reports.gearbox_premium(clean).first()
    assert g.automatic_avg_price == pytest.approx(12666.6667, abs=1e-4)
    assert g.manual_avg_price == 3500.0
    assert g.gearbox_premium_percent == pytest.approx(261.9048, abs=1e-4)
    shares = {r.inventory_speed_segment: r.listing_share_percent for r in reports.inventory_speed_share(clean).collect()}
    assert shares == {"Fast Moving": 37.5, "Normal": 37.5, "Slow Moving": 25.0}
    assert reports.slowest_models(clean).count() == 0
    assert reports.fastest_models(clean).count() == 0
    opps = benchmarks.procurement_opportunity_list(clean)
    assert reports.missing_benchmark_count(opps).first()[0] == 1


def test_empty_input_gives_zero_counts_null_sums_and_no_median(spark, tmp_path):
    empty = cleaning.clean_listing_rows(raw_frame(spark, []))
    m = reports.market_overview(empty).first()
    assert m.total_listings == 0 and m.average_price is None
    assert reports.median_price(empty).count() == 0
    assert reports.opportunity_totals(benchmarks.flagged_price_counts(empty)).first().underpriced_count is None
    numbered = cleaning.clean_listings(spark, raw_frame(spark, []), staging_path=str(tmp_path / "s"))
    assert numbered.count() == 0


def test_flag_needs_strictly_lower_price_than_rounded_p25(spark, tmp_path):
    # Two listings of one peer group: p25 = 100.01 + 0.25 * 0.01 = 100.0125 -> 100.01.
    rows = [raw_row(dateCrawled=f"2016-03-01 10:00:0{i}", dateCreated="2016-03-01 00:00:00",
                    lastSeen="2016-03-02 00:00:00", brand="vw", model="polo", yearOfRegistration="2010",
                    price=p, kilometer="10000", powerPS="60", notRepairedDamage="nein", name=f"n{i}")
            for i, p in enumerate(["100.01", "100.02"])]
    clean = cleaning.clean_listings(spark, raw_frame(spark, rows), staging_path=str(tmp_path / "s"))
    peers = benchmarks.peer_price_percentiles(clean).first()
    assert (peers.model_price_p25, peers.model_price_median, peers.model_price_p75) == (
        Decimal("100.01"), Decimal("100.02"), Decimal("100.02"))
    flags = [r.underpriced_flag for r in benchmarks.procurement_opportunity_list(clean).collect()]
    assert flags == ["Normal", "Normal"]


def test_raw_profiles_on_no_rows(spark):
    from autotrove.operators import profiling

    empty = raw_frame(spark, [])
    row = profiling.raw_quality_profile(empty).first()
    assert row.total_rows == 0 and row.distinct_listing_names == 0
    assert row.invalid_price_count is None and row.missing_brand is None and row.negative_duration is None
    numeric = profiling.profile_numeric(empty).first()
    assert numeric.total_rows == 0 and numeric.min_price is None and numeric.avg_price is None


def test_results_do_not_depend_on_the_session_time_zone(spark, sf001):
    from autotrove.plans import jobs

    from collections import Counter

    def snapshot():
        daily = Counter(map(tuple, jobs.daily_listing_supply(spark, sf001).collect()))
        clean = Counter(map(tuple, jobs.clean_rows(spark, sf001).select(
            "date_crawled", "date_created", "last_seen", "listing_days").collect()))
        return daily, clean

    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = snapshot()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert snapshot() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
