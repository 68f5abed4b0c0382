"""Point-in-time medians, competition, falling price curves, silent ads and delivery differences against plain Python."""

import datetime as dt
import math
import os
import random
import shutil
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
import pytest

from autotrove.operators import competition, deliveries, price_timing
from autotrove.schemas import SIGHTING_SCHEMA
from autotrove.streaming import silent_ads
from autotrove.streaming.listings import run_to_completion

CLEAN = ("listing_id long, brand string, model string, registration_year int, vehicle_age int, price decimal(18,2), "
         "date_created timestamp_ntz, last_seen timestamp_ntz, latitude double, longitude double")


@pytest.fixture(scope="module")
def listings(spark):
    """Made-up clean listings: few models and prices, so that ties, copies and hot groups are common."""
    rng = random.Random(11)
    places = [(48.0, 9.0), (48.3, 9.2), (48.0, 9.67), (-0.0, 179.99), (0.0, -179.99), (89.9, 10.0), (89.9, -170.0), (91.0, 5.0), (None, None)]
    rows = []
    for i in range(1, 701):
        created = dt.datetime(2016, 3, 1) + dt.timedelta(days=rng.choice([0, 1, 1, 2, 5, 30, 31, 60]), hours=rng.choice([0, 0, 0, 7]))
        year = rng.choice([2005, 2006])
        rows.append((i, rng.choice(["vw", "vw", "vw", "VW", None]), rng.choice(["golf", "golf", "polo", None]), year, 2016 - year + i % 3,
                     Decimal(rng.choice([500, 500, 999, 1200, 4999])) + Decimal(rng.randint(0, 3)) / 100, created,
                     created + dt.timedelta(days=rng.choice([0, 0, 1, 3, 40])), *rng.choice(places)))
    return spark.createDataFrame(rows, CLEAN).repartition(6).cache()


def by_peers(rows):
    groups = defaultdict(list)
    for r in rows:
        if r.brand and r.model:
            groups[r.brand, r.model, r.registration_year].append(r)
    return groups


def test_median_of_peers_created_before(listings):
    rows = listings.collect()
    groups = by_peers(rows)
    found = {r.listing_id: r for r in price_timing.peer_median_at_creation(listings).collect()}
    assert len(found) == len(rows)
    for r in rows:
        got = found[r.listing_id]
        if not (r.brand and r.model):
            assert got[1:] == (None, None, None)
            continue
        earlier = [p.price for p in groups[r.brand, r.model, r.registration_year] if p.date_created < r.date_created]
        median = statistics.median(earlier).quantize(Decimal("0.01"), ROUND_HALF_UP) if earlier else None
        assert (got.earlier_peers, got.peer_median) == (len(earlier), median)
        assert got.discount_to_median_percent == (pytest.approx(float((median - r.price) * 100 / median)) if earlier else None)


def test_rolling_median_of_brand(listings):
    rows = [r for r in listings.collect() if r.brand]
    expected = {}
    for brand, day in {(r.brand, r.date_created.date()) for r in rows}:
        window = [r.price for r in rows if r.brand == brand and 0 <= (day - r.date_created.date()).days < 28]
        expected[brand, day] = len(window), pytest.approx(float(statistics.median(window)))
    assert {(r[0], r[1]): (r[2], r[3]) for r in price_timing.rolling_median_price(listings).collect()} == expected


def test_moving_median_with_removals():
    rng = random.Random(5)
    median, members = price_timing.MovingMedian(), []
    for _ in range(3000):
        if members and rng.random() < 0.45:
            value = members.pop(rng.randrange(len(members)))
            median.add(value, -1)
        else:
            value, n = rng.randint(0, 40), rng.randint(1, 3)
            members += [value] * n
            median.add(value, n)
        assert median.twice() == (int(2 * statistics.median(members)) if members else None)


def test_falling_fit_is_the_closest_falling_curve(listings):
    assert price_timing.falling_fit([30, 10, 50, 5], [3, 1, 5, 1]) == [10, 10, 10, 5]
    assert price_timing.falling_fit([10, 40, 6], [1, 2, 2]) == [pytest.approx(50 / 3)] * 2 + [3]
    rng = random.Random(2)
    for _ in range(200):
        counts = [rng.randint(1, 5) for _ in range(rng.randint(1, 8))]
        totals = [n * rng.randint(0, 9) for n in counts]
        n = len(counts)

        def mean(a, b):
            return sum(totals[a:b]) / sum(counts[a:b])

        # The closest falling curve is, at each place, the least over starts of the greatest mean up to or beyond it.
        expected = [min(max(mean(a, b) for b in range(i + 1, n + 1)) for a in range(i + 1)) for i in range(n)]
        assert price_timing.falling_fit(totals, counts) == pytest.approx(expected)
    curve = price_timing.monotone_depreciation(listings).collect()
    models = defaultdict(list)
    for r in sorted(curve, key=lambda r: r.vehicle_age):
        models[r.brand, r.model].append(r)
    prices = defaultdict(list)
    for r in listings.collect():
        prices[r.brand, r.model, r.vehicle_age].append(r.price)
    for rows in models.values():
        assert all(a.fitted_price >= b.fitted_price for a, b in zip(rows, rows[1:]))
        total = sum(r.total_listings for r in rows)
        assert sum(r.fitted_price * r.total_listings for r in rows) / total == pytest.approx(
            sum(r.average_price * r.total_listings for r in rows) / total)
        assert all(r.average_price == pytest.approx(float(statistics.mean(prices[r.brand, r.model, r.vehicle_age]))) for r in rows)


def test_competing_listings(listings):
    rows = listings.collect()
    groups = by_peers(rows)
    found = {r.listing_id: (r.competitors, r.cheaper_competitors) for r in competition.competing_listings(listings).collect()}
    for r in rows:
        if not (r.brand and r.model):
            assert found[r.listing_id] == (None, None)
            continue
        online = [p for p in groups[r.brand, r.model, r.registration_year] if p.listing_id != r.listing_id
                  and p.date_created.date() <= r.last_seen.date() and r.date_created.date() <= p.last_seen.date()]
        assert found[r.listing_id] == (len(online), sum(p.price < r.price for p in online))
    assert len(found) == len(rows)


def test_nearest_cheaper_cars(listings):
    def km(a, b):
        x, y, u, v = map(math.radians, (a.latitude, a.longitude, b.latitude, b.longitude))
        h = math.sin((u - x) / 2) ** 2 + math.cos(x) * math.cos(u) * math.sin((v - y) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(min(1, h)))

    expected = {}
    for group in by_peers(listings.collect()).values():
        placed = [r for r in group if r.latitude is not None and abs(r.latitude) <= 90]
        for r in placed:
            near = sorted((round(km(r, o), 6), o.price, o.listing_id) for o in placed if o.price < r.price and km(r, o) <= 50)
            expected.update({(r.listing_id, i): (o, price, pytest.approx(d, abs=1e-5)) for i, (d, price, o) in enumerate(near[:3], 1)})
    found = {(r[0], r[1]): tuple(r)[2:] for r in competition.nearest_cheaper_cars(listings).collect()}
    assert found == expected


def test_nearest_cheaper_search_in_a_crowded_group():
    """Made-up cars of one peer group, many of them at the same places, some beside the date line and a pole."""
    rng = np.random.default_rng(4)
    for low, height, width in ((50, 1, 2), (50, 0.05, 0.05), (89.8, 0.2, 360)):
        spots = np.stack([low + rng.random(300) * height, (359 + rng.random(300) * width) % 360 - 180], 1)
        lat, lon = spots[(rng.random(900) ** 2 * 300).astype(int)].T.copy()
        price = np.sort(rng.integers(1, 400, 900))
        row, other, distance = competition._nearest_cheaper(price, lat, lon, 50.0, 3)
        lat, lon = np.radians(lat), np.radians(lon)
        km = competition.great_circle_km(lat[:, None], lon[:, None], lat, lon)
        want = []
        for i in range(900):
            fits = np.flatnonzero((price < price[i]) & (km[i] <= 50))
            want += [(i, j, km[i, j]) for j in fits[np.lexsort((fits, km[i, fits]))][:3]]
        assert list(zip(row, other, distance)) == want


def test_nearest_cheaper_cars_are_found_without_joining_places(listings):
    plan = competition.nearest_cheaper_cars(listings)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Generate" not in plan


def test_silent_ads_from_files_in_any_order(spark, out_dir):
    """A made-up feed in seven files, stopped after some and restarted, with late and repeated deliveries."""
    rng = random.Random(8)
    start, rows = dt.datetime(2016, 3, 1), []
    for ad in range(40):
        seen = start + dt.timedelta(hours=rng.randint(0, 200))
        for _ in range(rng.randint(1, 6)):
            late = dt.timedelta(hours=rng.choice([0, 0, 0, 20, 96]))
            status = rng.choice(["active", None, " Removed", "reserved"])
            rows.append((len(rows), f"ad-{ad}", seen, seen + late, "1", status, 200))
            if rng.random() < 0.2:
                rows.append((*rows[-1][:3], rows[-1][3] + dt.timedelta(hours=1), *rows[-1][4:]))
            seen += dt.timedelta(hours=rng.choice([0, 1, 100, 167, 168, 169, 400]))
    rows.append((9999, "ad-last", start + dt.timedelta(hours=900), start + dt.timedelta(hours=900), None, None, 200))
    rows.sort(key=lambda r: r[3])
    expected, latest = set(), max(r[2] for r in rows)
    for ad in {r[1] for r in rows}:
        seen = sorted({(r[2], r[0], r[5]) for r in rows if r[1] == ad})
        for this, following in zip(seen, [*seen[1:], None]):
            due = this[0] + dt.timedelta(hours=168)
            if (following is None or following[0] >= due) and (this[2] or "").strip().lower() != "removed" \
                    and latest >= due + dt.timedelta(hours=96):
                expected.add((ad, this[0], due))
    feed = os.path.join(out_dir, "feed")
    os.mkdir(feed)

    def deliver(parts):
        for i in parts:
            part = rows[i * len(rows) // 7:(i + 1) * len(rows) // 7]
            spark.createDataFrame(part, SIGHTING_SCHEMA).coalesce(1).write.parquet(f"{out_dir}/part-{i}")
            name = next(n for n in os.listdir(f"{out_dir}/part-{i}") if n.endswith(".parquet"))
            shutil.copy(f"{out_dir}/part-{i}/{name}", f"{feed}/{i}.parquet")
        run_to_completion(silent_ads.start_silent_ad_alerts(spark, feed, f"{out_dir}/alerts", f"{out_dir}/checkpoint", max_files_per_trigger=1))

    deliver(range(3))
    deliver(range(3, 7))
    alerts = [tuple(r) for r in spark.read.parquet(f"{out_dir}/alerts").collect()]
    assert len(alerts) == len(set(alerts)) and set(alerts) == expected


def test_silence_of_many_ads_at_once():
    hour = 3_600_000_000
    seen = pd.DataFrame([("a", 1, 0, 5, False), ("a", 2, 168 * hour, 5, False), ("b", 3, 0, 5, False), ("b", 4, 168 * hour - 1, 5, True),
                         ("c", 5, hour, 9, False), ("c", 5, 0, 5, True)], columns=["ad_ref", "sighting_id", "at", "received", "removed"])
    silent, still_open = silent_ads.silence(seen, 336 * hour - 1)
    # The later delivery of sighting 5 says something else and does not count.
    assert list(silent["sighting_id"]) == [1] and list(still_open["sighting_id"]) == [2]


def test_silent_ads_are_handled_in_few_groups(spark, out_dir):
    rows = [(i, f"ad-{i}", dt.datetime(2016, 3, 1), dt.datetime(2016, 3, 1), None, None, 200) for i in range(500)]
    rows.append((999, "late", dt.datetime(2016, 4, 1), dt.datetime(2016, 4, 1), None, None, 200))
    spark.createDataFrame(rows, SIGHTING_SCHEMA).write.parquet(f"{out_dir}/feed")
    query = silent_ads.start_silent_ad_alerts(spark, f"{out_dir}/feed", f"{out_dir}/alerts", f"{out_dir}/checkpoint", shares=4)
    run_to_completion(query)
    assert spark.read.parquet(f"{out_dir}/alerts").count() == 500
    assert max(op["numRowsUpdated"] for p in query.recentProgress for op in p["stateOperators"]) <= 4


def test_delivery_differences_respect_copies(spark):
    before = [("a", 1), ("a", 1), ("b", None), ("c", 3), ("d", 4), ("d", 4), (None, None)]
    after = [("a", 1), ("b", None), ("b", None), ("c", 3), ("d", 4), ("d", 4), ("e", 5)]
    found = deliveries.delivery_differences(*(spark.createDataFrame(x, "name string, n int") for x in (before, after))).collect()
    old, new = Counter(before), Counter(after)
    expected = {(row, old[row], new[row], "added" if new[row] > old[row] else "removed" if new[row] < old[row] else "repeated")
                for row in {*old, *new} if old[row] != new[row] or old[row] > 1}
    assert {((r.name, r.n), r.copies_before, r.copies_after, r.change) for r in found} == expected


def test_csv_files_with_other_column_orders_are_refused(spark, out_dir):
    from autotrove.schemas import RAW_LISTING_COLUMNS
    from autotrove.sources.listings import read_raw_listings

    names = list(RAW_LISTING_COLUMNS)
    with open(f"{out_dir}/a.csv", "w") as file:
        file.write(",".join(names) + "\n" + ",".join(f"1{n}" for n in names) + "\n")
    assert read_raw_listings(spark, out_dir, "csv").first().price == "1price"
    with open(f"{out_dir}/b.csv", "w") as file:
        file.write(",".join(names[::-1]) + "\n" + ",".join(f"2{n}" for n in names[::-1]) + "\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_raw_listings(spark, out_dir, "csv").collect()
