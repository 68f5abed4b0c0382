"""What a listing competes with: comparable cars online at the same time, and cheaper ones nearby."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autotrove.functions.stats import cents, cents_to_price
from autotrove.operators.benchmarks import keys_present
from autotrove.rules import DEFAULT_RULES, Rules

EARTH_RADIUS_KM = 6371.0

# Cars that are searched as a whole, and cars in a cube above which smaller circles come first.
SMALL_POOL = 64
CROWDED = 8
# Pairs of cars that are compared at once.
PORTION = 1_000_000


def _competitors(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """(competitors, cheaper ones) of a listing of each row (first_day, last_day, price_cents, n).

    A listing competes with those that start by its last day, less those that
    end before its first.  Both are counted by price in one pass over the days.
    """
    first, last, price, n = (group[c].to_numpy() for c in ("first_day", "last_day", "price_cents", "n"))
    prices, place = np.unique(price, return_inverse=True)
    everyone, cheaper = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)
    for event, asked, sign in ((first, last, 1), (last + 1, first, -1)):
        by_event, by_asked = np.argsort(event, kind="stable"), np.argsort(asked, kind="stable")
        days, starts = np.unique(asked[by_asked], return_index=True)
        upto = np.searchsorted(event[by_event], days, "right")
        seen, done = np.zeros(len(prices), np.int64), 0
        for day, (a, b) in enumerate(zip(starts, np.append(starts[1:], len(n)))):
            new = by_event[done:upto[day]]
            done = upto[day]
            seen += np.bincount(place[new], n[new], len(prices)).astype(np.int64)
            total = np.concatenate([[0], np.cumsum(seen)])
            rows = by_asked[a:b]
            everyone[rows] += sign * total[-1]
            cheaper[rows] += sign * total[place[rows]]
    return everyone - 1, cheaper  # no listing competes with itself


def competing_listings(listings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How many peers were online on a day on which each numbered clean listing was, and how many of them were cheaper.

    Equal peers (same first and last day, same price) are counted once as a
    number, so a group holds one row for each combination of two days and a price.
    """
    keys = list(rules.peer_keys)
    span = {"first_day": F.unix_date(F.to_date("date_created")), "last_day": F.unix_date(F.to_date("last_seen")),
            "price_cents": cents(F.col("price"))}
    alike = [*keys, *span]
    placed = listings.select("listing_id", *keys, *[c.alias(name) for name, c in span.items()])

    def count(group: pa.Table) -> pa.Table:
        competitors, cheaper = _competitors(group)
        return group.select(alike).append_column("competitors", pa.array(competitors)).append_column(
            "cheaper_competitors", pa.array(cheaper))

    counted = placed.where(keys_present(keys)).groupBy(*alike).agg(F.count(F.lit(1)).alias("n"))
    types = {f.name: f.dataType.simpleString() for f in placed.schema.fields}
    found = counted.groupBy(*keys).applyInArrow(
        count, ", ".join(f"{c} {types[c]}" for c in alike) + ", competitors long, cheaper_competitors long")
    return placed.join(found, alike, "left").select("listing_id", "competitors", "cheaper_competitors")


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + count - 1`` of each pair, one after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


class _Places:
    """Points on the sphere, found by cubes with edges of ``km``.

    Points within ``km`` are at most one cube away in each direction, near the
    poles and the date line too.
    """

    def __init__(self, lat: np.ndarray, lon: np.ndarray, km: float):
        self.lat, self.lon, self.edge = lat, lon, max(km, 0.01)
        self.side = int(2 * EARTH_RADIUS_KM / self.edge) + 4
        keys = self.cubes(lat, lon)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def cubes(self, lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
        x, y, z = (((axis + 1) * (EARTH_RADIUS_KM / self.edge)).astype(np.int64) + 1 for axis in (
            np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)))
        return (x * self.side + y) * self.side + z

    def crowding(self) -> float:
        """How many points share a point's cube, on average."""
        sizes = np.unique(self.keys, return_counts=True)[1].astype(float)
        return (sizes ** 2).sum() / sizes.sum()

    def around(self, lat: np.ndarray, lon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first, count) of the runs in ``order`` that hold the neighbours of each asked point, nine for each."""
        rows = [(a * self.side + b) * self.side for a in (-1, 0, 1) for b in (-1, 0, 1)]
        middle = self.cubes(lat, lon)[:, None] + np.array(rows)
        first = np.searchsorted(self.keys, middle - 1)
        return first, np.searchsorted(self.keys, middle + 1, "right") - first


def _within(places: _Places, lat: np.ndarray, lon: np.ndarray, upto: np.ndarray, km: float, most: int):
    """(asked, found, distance) of the ``most`` nearest places within ``km`` among the first ``upto`` ones, for each asked point."""
    first, count = places.around(lat, lon)
    total = np.cumsum(count.sum(axis=1))
    found = []
    at = 0
    while at < len(lat):  # in portions, so that memory does not grow with the number of points
        end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PORTION, "right")))
        asked = np.repeat(np.arange(at, end), count[at:end].sum(axis=1))
        other = places.order[_ranges(first[at:end].ravel(), count[at:end].ravel())]
        cheaper = other < upto[asked]
        asked, other = asked[cheaper], other[cheaper]
        distance = great_circle_km(lat[asked], lon[asked], places.lat[other], places.lon[other])
        near = distance <= km
        asked, other, distance = asked[near], other[near], distance[near]
        order = np.lexsort((other, distance, asked))
        place = np.arange(len(order)) - np.searchsorted(asked, asked)
        found.append([x[order][place < most] for x in (asked, other, distance)])
        at = end
    return [np.concatenate(x) for x in zip(*found)]


def great_circle_km(lat_a: np.ndarray, lon_a: np.ndarray, lat_b: np.ndarray, lon_b: np.ndarray) -> np.ndarray:
    """Distance of points in radians on a sphere of the Earth's mean radius."""
    half = np.sin((lat_b - lat_a) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return np.arcsin(np.sqrt(np.minimum(half, 1.0))) * (2 * EARTH_RADIUS_KM)


def _nearest_cheaper(price: np.ndarray, lat: np.ndarray, lon: np.ndarray, km: float, most: int):
    """(row, other row, distance) of the ``most`` nearest cheaper rows within ``km``, for rows sorted by price and id.

    Only the cheapest ``most`` rows of a place can be among anybody's nearest.
    A row looks for its partners among at most four times as many rows as are
    cheaper than it, first close by and then in ever wider circles, so it meets
    few others however many the group holds.
    """
    spot = np.empty(len(price), complex)
    spot.real, spot.imag = lat, lon
    place = np.unique(spot, return_inverse=True)[1]
    by_place = np.argsort(place, kind="stable")
    rank = np.empty(len(price), np.int64)
    rank[by_place] = np.arange(len(price)) - np.searchsorted(place[by_place], place[by_place])
    pool = np.flatnonzero(rank < most)
    lat, lon = np.radians(lat), np.radians(lon)
    cheaper = np.searchsorted(price[pool], price)
    # Rows with equal place and price have the same partners.
    _, asking, asker = np.unique(place * (len(pool) + 1) + cheaper, return_index=True, return_inverse=True)
    found = []
    low, high = 0, SMALL_POOL
    while low < len(pool):
        open_rows = np.flatnonzero((cheaper[asking] > low) & (cheaper[asking] <= high))
        part, circle = pool[:high], km
        places = _Places(lat[part], lon[part], circle)
        while places.crowding() > CROWDED and circle > 0.02:
            circle /= 2
            places = _Places(lat[part], lon[part], circle)
        while len(open_rows):
            rows = asking[open_rows]
            asked, other, distance = _within(places, lat[rows], lon[rows], cheaper[rows], circle, most)
            done = (np.bincount(asked, minlength=len(rows)) >= most) | (circle >= km)
            kept = done[asked]
            found.append((open_rows[asked[kept]], pool[other[kept]], distance[kept]))
            open_rows, circle = open_rows[~done], min(2 * circle, km)
            if len(open_rows):
                places = _Places(lat[part], lon[part], circle)
        low, high = high, high * 4
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    who, other, distance = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(who, kind="stable")
    first = np.searchsorted(who[order], asker)
    count = np.searchsorted(who[order], asker, "right") - first
    chosen = order[_ranges(first, count)]
    return np.repeat(np.arange(len(price)), count), other[chosen], distance[chosen]


def nearest_cheaper_cars(listings: DataFrame, km: float = 50.0, most: int = 3, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For each numbered clean listing, the nearest cheaper peers within ``km``, up to ``most``.

    Each peer group is searched by itself, so the listings are shuffled once
    and no pairs of places or cars are.
    """
    keys = list(rules.peer_keys)
    # Adding 0 makes the two zeros of floating point one.
    located = listings.where(keys_present(keys) & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        *keys, "listing_id", cents(F.col("price")).alias("price_cents"), (F.col("latitude") + 0.0).alias("lat"), (F.col("longitude") + 0.0).alias("lon"))

    def find(group: pa.Table) -> pa.Table:
        group = group.select(["price_cents", "listing_id", "lat", "lon"])
        price, number, lat, lon = (c.to_numpy() for c in group.columns)
        order = np.lexsort((number, price))
        price, number = price[order], number[order]
        row, other, distance = _nearest_cheaper(price, lat[order], lon[order], km, most)
        position = np.arange(len(row)) - np.searchsorted(row, row) + 1
        return pa.table({"listing_id": number[row], "position": position.astype(np.int32), "cheaper_listing_id": number[other],
                         "cheaper_cents": price[other], "distance_km": distance})

    found = located.groupBy(*keys).applyInArrow(
        find, "listing_id long, position int, cheaper_listing_id long, cheaper_cents long, distance_km double")
    return found.select("listing_id", "position", "cheaper_listing_id",
                        cents_to_price(F.col("cheaper_cents")).alias("cheaper_price"), "distance_km")
