"""Rejected listings, reposted cars and price drivers against plain Python versions."""

import itertools
import os
import re
from collections import Counter

import numpy as np
import pytest

from autotrove.operators import cleaning, price_drivers, reposts
from autotrove.plans import jobs
from autotrove.sources.listings import raw_listings_in
from rawrows import raw_frame, raw_row

GOOD = dict(dateCreated="2016-03-01 00:00:00", lastSeen="2016-03-02 00:00:00", price="500", yearOfRegistration="2010",
            powerPS="100")


def test_rejected_rows_name_every_broken_rule(spark):
    # Made-up listings, each breaking the rules named beside it.
    cases = [({}, None), ({"price": "99.99"}, "price"), ({"price": None, "powerPS": " 701 "}, "price,power_ps"),
             ({"yearOfRegistration": "2017", "dateCreated": "x"}, "registration_year,date_created"),
             ({"lastSeen": ""}, "last_seen"), ({"lastSeen": "2016-02-29 23:00:00"}, "listing_days")]
    raw = raw_frame(spark, [raw_row(**{**GOOD, **change, "name": str(i)}) for i, (change, _) in enumerate(cases)])
    got = {int(r.name): (r.reasons, r.powerPS) for r in cleaning.rejected_listings(raw).collect()}
    assert got == {i: (why, change.get("powerPS", "100")) for i, (change, why) in enumerate(cases) if why}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rejected_and_clean_listings_add_up(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    raw = raw_listings_in(spark, path)
    assert jobs.rejected_listings(spark, path).count() + jobs.clean_rows(spark, path).count() == raw.count()


def _cars(listings):
    """{listing_id: car_id} by comparing all pairs of (id, keys, title)."""
    car = {i: i for i, _, _ in listings}
    words = {i: set(re.findall(r"[^\W_]+", (title or "").lower())) for i, _, title in listings}
    for (a, keys_a, _), (b, keys_b, _) in itertools.combinations(listings, 2):
        shared = len(words[a] & words[b])
        if None not in keys_a and keys_a == keys_b and shared and 2 * shared >= len(words[a] | words[b]):
            old, new = sorted((car[a], car[b]), reverse=True)
            car = {i: new if c == old else c for i, c in car.items()}
    return car


def test_reposted_cars_equal_a_comparison_of_all_pairs(spark):
    # Made-up titles from few words, so that many share about half of them.
    rng = np.random.default_rng(3)
    words = ["VW", "golf", "Top", "tüv", "neu", "1.6", "klima", "★", "AHK"]
    listings = [(i, ("vw", "golf", 2005, 75 + int(rng.integers(2)), 150000, None if i % 17 == 0 else 10115),
                 None if i % 19 == 0 else "_".join(rng.choice(words, rng.integers(0, 8)))) for i in range(1, 161)]
    df = spark.createDataFrame(
        [(i, *keys, title) for i, keys, title in listings],
        "listing_id bigint, brand string, model string, registration_year int, power_ps int, kilometer int, "
        "postal_code int, name string")
    want = _cars(listings)
    sizes = Counter(want.values())
    got = {r.listing_id: (r.car_id, r.posting_count) for r in reposts.reposted_cars(df).collect()}
    assert got == {i: (c, sizes[c]) for i, c in want.items()}


def test_titles_are_compared_by_short_car_numbers(spark):
    rows = [(i, "vw", "golf", 2005, 75, 150000, 10115, "golf tüv") for i in (1, 2)]
    df = spark.createDataFrame(rows, "listing_id bigint, brand string, model string, registration_year int, power_ps int, "
                                     "kilometer int, postal_code int, name string")
    found = reposts.reposted_cars(df)
    # The words and keys of a listing move once, before; what is left to join are numbers.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Join .*(words|car#)", plan)
    assert {tuple(r) for r in found.collect()} == {(1, 1, 2), (2, 1, 2)}


def _priced(spark, rows):
    return spark.createDataFrame(
        rows, "brand string, model string, vehicle_age int, kilometer int, power_ps int, gearbox string, "
              "fuel_type string, damage_status string, price double")


def test_price_drivers_equal_a_fit_with_one_constant_for_each_model(spark):
    rng = np.random.default_rng(8)
    rows = [("b", f"m{rng.integers(5)}", int(rng.integers(1, 20)), int(rng.integers(1, 15)) * 10000,
             int(rng.integers(40, 200)), str(rng.choice(["Manual", "Automatic"])),
             str(rng.choice(["Petrol", "Diesel"])), str(rng.choice(["Damaged", "No Damage"])),
             float(rng.integers(100, 90000))) for _ in range(300)]
    x = np.array([[r[2], r[3] / 10000, r[4] / 10, r[5] == "Automatic", r[6] == "Diesel", r[7] == "Damaged",
                   *[r[1] == f"m{k}" for k in range(5)]] for r in rows], float)
    want = np.linalg.lstsq(x, np.log([r[-1] for r in rows]), rcond=None)[0][:6]
    left_out = [("b", None, 1, 1, 1, "Manual", "Petrol", "Damaged", 500.0),
                ("b", "m1", 1, None, 1, "Manual", "Petrol", "Damaged", 500.0)]
    got = price_drivers.price_drivers(_priced(spark, rows + left_out).repartition(6)).collect()
    assert [r.attribute for r in got] == list(price_drivers.ATTRIBUTES)
    assert np.allclose([r.coefficient for r in got], want)
    assert np.allclose([r.price_effect_percent for r in got], (np.exp(want) - 1) * 100)
    assert {r.listings_used for r in got} == {300}


def test_price_drivers_without_a_unique_fit_are_null(spark):
    for rows in ([], [("b", "m", 3, 10000, 50, "Manual", "Petrol", "Damaged", 500.0)] * 4):
        got = price_drivers.price_drivers(_priced(spark, rows)).collect()
        assert [(r.coefficient, r.price_effect_percent, r.listings_used) for r in got] == [(None, None, len(rows))] * 6
