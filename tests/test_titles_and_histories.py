"""Cars named by titles, word bundles, live offers, price periods and flag reports against plain Python, on made-up rows."""

import datetime as dt
import itertools
import os
import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from autotrove.operators import ad_links, benchmarks, reports, sightings, titles
from autotrove.schemas import SIGHTING_SCHEMA
from autotrove.streaming import sightings as stream
from autotrove.streaming.listings import run_to_completion


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def one_edit(a, b):
    if a == b:
        return True
    shorter, longer = sorted((a, b), key=len)
    cut = {longer[:i] + longer[i + 1:] for i in range(len(longer))}
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return shorter in cut


def says(title, name):
    parts, held = words_of(name), words_of(title)
    return bool(parts) and any(
        len(held) >= at + len(parts) and all(h == p or (len(p) >= 5 and one_edit(h, p)) for h, p in zip(held[at:], parts))
        for at in range(len(held)))


def test_missing_brands_and_models_are_read_from_titles(spark):
    known = [("volkswagen", "golf"), ("Volkswagen", "GOLF"), ("volkswagen", "passat"), ("opel", "astra"), ("mercedes_benz", "c_klasse"),
             ("mercedes_benz", "andere"), ("opel", "andere"), ("audi", "a4"), ("bmw", "___"), ("honda", "civic"), ("rover", "civic")]
    texts = ["Golf_1.6", "VW Passt Kombi", "pasat", "Passat-Golf", "golv", "Mercedes Benz C Klasse", "merceds_benz c_klase", "C 180 Klasse",
             "Andere_top", "Opel_andere", "a4", "a5", "A4_Opel", "Civic", "Honda_Civicc", "rover honda civic", "", None, "★", "passattt", "astra"]
    gaps = list(itertools.product([None, "Volkswagen", "opel", "tesla", "honda"], [None], texts)) + list(
        itertools.product([None], ["Golf", "andere", "CIVIC", "unheard"], texts))
    rows = [(i, b, m, t) for i, (b, m, t) in enumerate([(b, m, "x") for b, m in known] + gaps + gaps[:9], 1)]
    listings = spark.createDataFrame(rows, "listing_id long, brand string, model string, name string").repartition(5)
    cars = {(b.lower(), m.lower()) for b, m in known}
    want = {}
    for i, brand, model, title in rows[len(known):]:
        fit = [c for c in cars if (brand is None or c[0] == brand.lower()) and (c[1] == model.lower() if model else says(title, c[1]))]
        fit = [c for c in fit if says(title, c[0])] or fit
        car = fit[0] if len(fit) == 1 else (None, None)
        want[i] = (brand or car[0], model or car[1])
    got = titles.model_from_title(listings).collect()
    assert len(got) == len(want) and {r.listing_id: (r.brand, r.model) for r in got} == want
    assert sum(None not in car for car in want.values()) > 40
    assert titles.model_from_title(listings.limit(0)).count() == 0


def test_word_bundles(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(600):
        held = {w for w, p in {"Klima": .5, "klima": .2, "navi": .3, "Öl": .2, "neu": .2, "ahk": .02, "rar": .006}.items() if rng.random() < p}
        name = rng.choice(["_", " ", "__"]).join(rng.sample(sorted(held), len(held))) if held else rng.choice([None, "", "_"])
        rows.append((name, Decimal(rng.randint(100, 900)), rng.choice([None, Decimal(500), Decimal(400)])))
    listings = spark.createDataFrame(rows, "name string, price decimal(18,2), model_price_median decimal(18,2)")
    sets = [({w for w in re.split("[_ ]+", (n or "").lower()) if w}, float((p - m) * 100 / m) if m else None) for n, p, m in rows]
    share = {w: sum(w in s for s, _ in sets) / len(sets) for w in set().union(*(s for s, _ in sets))}
    want = {}
    for size in (2, 3):
        for bundle in itertools.combinations(sorted(share), size):
            inside = [e for s, e in sets if s.issuperset(bundle)]
            if len(inside) * 100 < len(sets):
                continue
            a, b = [e for e in inside if e is not None], [e for s, e in sets if not s.issuperset(bundle) and e is not None]
            expected = 1.0
            for w in bundle:
                expected *= share[w]
            want[" ".join(bundle)] = (len(inside), pytest.approx(len(inside) / len(sets) / expected),
                                      pytest.approx(sum(a) / len(a) - sum(b) / len(b)) if a and b else None)
    got = {r.words: tuple(r[1:]) for r in titles.equipment_bundles(listings).collect()}
    assert got == want and any(len(w.split()) == 3 for w in want)
    assert titles.equipment_bundles(listings.limit(0)).count() == 0


def test_word_bundles_send_only_frequent_pairs_to_every_task(spark):
    listings = spark.createDataFrame([("klima_navi_tüv", Decimal(300), Decimal(500))], "name string, price decimal(18,2), model_price_median decimal(18,2)")
    plan = titles.equipment_bundles(listings)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join Inner, .*pair.*rightHint=\(strategy=broadcast\)", plan)


def made_up_sightings():
    """Few ads with many sightings in the same hours, ties in time, unreadable prices and repeated deliveries."""
    rng = random.Random(3)
    start, rows = dt.datetime(2016, 3, 5), []
    for i in range(500):
        seen = start + dt.timedelta(minutes=rng.choice([0, 5, 20, 59, 60, 61, 300, 7000]) + 10 * rng.randint(0, 40))
        row = (i, rng.choice(["a", "a", "a", "b", "c"]), seen, seen + dt.timedelta(seconds=rng.randint(1, 9)),
               rng.choice(["500", "VB 500 €", "700", "?", None]), rng.choice(["active", " Active ", None, "removed"]), 200)
        rows += [row] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    return rows


def periods_of(rows):
    by_ad = defaultdict(list)
    for row in set(rows):
        by_ad[row[1]].append(row)
    want = []
    for ad, seen in by_ad.items():
        price = status = None
        periods = []
        for row in sorted(seen, key=lambda r: (r[2], r[0])):
            digits = re.fullmatch(r"(?:VB)? *(\d+) *€?", row[4] or "")
            price, status = int(digits[1]) if digits else price, row[5].strip().lower() if row[5] else status
            if not periods or periods[-1][1:3] != [price, status]:
                periods.append([row[2], price, status, 0])
            periods[-1][3] += 1
        ends = [p[0] for p in periods[1:]] + [None]
        want += [(ad, n, p[0], end, *p[1:]) for n, (p, end) in enumerate(zip(periods, ends), 1)]
    return want


def test_price_and_status_periods(spark, out_dir):
    rows = made_up_sightings()
    want = Counter(periods_of(rows))
    assert Counter(map(tuple, sightings.ad_history(spark.createDataFrame(rows, SIGHTING_SCHEMA)).collect())) == want
    source = os.path.join(out_dir, "feed")
    for part in range(3):  # deliveries arrive out of order, so later batches correct earlier periods
        spark.createDataFrame(rows[part::3], SIGHTING_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    run_to_completion(stream.start_sighting_stream(spark, source, f"{out_dir}/state", f"{out_dir}/checkpoint", with_history=True,
                                                   max_files_per_trigger=1))
    assert Counter(map(tuple, stream.read_history(spark, f"{out_dir}/state").collect())) == want


def test_live_offers_use_the_price_shown_now(spark):
    day = dt.datetime(2016, 4, 1)
    cars = [(i, "vw", "golf", 2005, 90000, damage, Decimal(price), day, name, 1234) for i, damage, price, name in [
        (1, "No Damage", 1000, "one"), (2, "No Damage", 3000, "one"), (3, "Damaged", 1000, "two"), (4, "No Damage", 2000, None)]]
    clean = spark.createDataFrame(cars, "listing_id long, brand string, model string, registration_year int, kilometer int, "
                                        "damage_status string, price decimal(18,2), date_crawled timestamp_ntz, name string, postal_code int")
    peers = spark.createDataFrame([("vw", "golf", 2005, Decimal(1500), Decimal(2000), Decimal(2500), 4)],
                                  "brand string, model string, registration_year int, model_price_p25 decimal(18,2), "
                                  "model_price_median decimal(18,2), model_price_p75 decimal(18,2), peer_group_size long")
    links = spark.createDataFrame([(ad, "2016-04-01 00:00:00", name, "01234") for ad, name in [
        ("cheap", "one"), ("cheap", "one "), ("dear", "one"), ("damaged", "two"), ("gone", "one"), ("silent", "one"), ("free", "one"), ("x", None)]],
        "ad_ref string, dateCrawled string, name string, postalCode string")
    late, early = day + dt.timedelta(hours=168), day
    seen = [("cheap", late, "1499", "active"), ("dear", late, "1500", None), ("damaged", late, "500", "active"), ("gone", late, "500", "removed"),
            ("silent", early, "500", "active"), ("free", late, "99", "active"), ("x", late, "500", "active"), ("unlinked", late, "500", "active")]
    feed = spark.createDataFrame([(i, ad, at, at, price, status, 200) for i, (ad, at, price, status) in enumerate(seen)], SIGHTING_SCHEMA)
    got = {r.ad_ref: (r.listing_id, r.listed_price, r.current_price, r.discount_to_median_percent, r.underpriced_flag)
           for r in ad_links.live_opportunities(clean, peers, links, feed).collect()}
    assert got == {"cheap": (1, 1000, 1499, pytest.approx(25.05), "Underpriced Opportunity"), "dear": (1, 1000, 1500, 25.0, "Normal"),
                   "damaged": (3, 1000, 500, 75.0, "Normal")}


def test_flag_reports_read_listings_once(spark):
    # Prices 100.00 to 100.03: the lower quartile 100.0075 rounds to 100.01, so one car is below it and one equals it.
    rows = [("vw", "golf", 2005, 50000, "No Damage", Decimal("100.00") + Decimal(i) / 100, 10 * i, "Slow Moving" if i == 3 else "Normal") for i in range(4)]
    rows += [("vw", None, 2005, 50000, "No Damage", Decimal(1), 0, "Normal"), (None, "golf", 2005, None, None, Decimal(3), 6, "Normal")]
    clean = spark.createDataFrame(rows, "brand string, model string, registration_year int, kilometer int, damage_status string, "
                                        "price decimal(18,2), listing_days int, inventory_speed_segment string")
    flagged = benchmarks.flagged_price_counts(clean)
    assert {r[0]: r[1:] for r in reports.flag_summary(flagged).collect()} == {
        "Underpriced Opportunity": (1, 100.0, 0.0), "Normal": (5, pytest.approx(304.06 / 5), 66 / 5)}
    assert tuple(reports.opportunity_totals(flagged).first()) == (6, 1, pytest.approx(404.06 / 6), 11.0)
    assert tuple(reports.underpriced_share(flagged).first()) == (1, pytest.approx(100 / 6))
    brand = reports.brand_scorecard(flagged).collect()
    assert [(r.brand, r.total_listings, r.median_price, r.underpriced_count, r.slow_moving_share_percent) for r in brand] == [
        ("vw", 5, 100.01, 1, 20.0)]
