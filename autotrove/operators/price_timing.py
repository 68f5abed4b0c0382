"""Prices as the market showed them at a given time: medians before a date, rolling medians, falling age curves.

Listings are first reduced to one row per group, time and price with its number
of listings, combined before the shuffle.  Each group is then read once in the
order of time by a median that moves along, so its cost and memory follow the
number of different prices, however many listings a group has.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autotrove.functions.stats import cents, cents_to_price
from autotrove.operators.benchmarks import keys_present
from autotrove.rules import DEFAULT_RULES, Rules


class MovingMedian:
    """The median of a changing collection of whole numbers with counts."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.counts: list[int] = []
        self.total = 0
        self._at, self._below = 0, 0  # a place in the values, and how many members stand before it

    def add(self, value: int, count: int) -> None:
        """Add ``count`` members of ``value``; a negative count takes members away."""
        place = bisect_left(self.values, value)
        if place == len(self.values) or self.values[place] != value:
            self.values.insert(place, value)
            self.counts.insert(place, 0)
            if place <= self._at and len(self.values) > 1:
                self._at += 1
        self.counts[place] += count
        self.total += count
        if place < self._at:
            self._below += count

    def _member(self, number: int) -> int:
        while number < self._below:
            self._at -= 1
            self._below -= self.counts[self._at]
        while number >= self._below + self.counts[self._at]:
            self._below += self.counts[self._at]
            self._at += 1
        return self.values[self._at]

    def twice(self) -> int | None:
        """Twice the median, which is whole; None for an empty collection."""
        if self.total == 0:
            return None
        return self._member((self.total - 1) // 2) + self._member(self.total // 2)


def peer_median_at_creation(listings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each numbered clean listing against the median price of the peers created before it.

    Peers share brand, model and registration year.  Listings created at the
    same time do not count for each other, so later listings never change the
    result of earlier ones.
    """
    keys = list(rules.peer_keys)

    def before(group: pa.Table) -> pa.Table:
        rows = sorted(zip(*(group[c].to_pylist() for c in ("date_created", "price_cents", "n"))))
        median, out = MovingMedian(), []
        for created, same_time in groupby(rows, key=lambda row: row[0]):
            out.append((created, median.total, median.twice()))
            for _, price, n in same_time:
                median.add(price, n)
        own = {k: pa.array([group[k][0].as_py()] * len(out), group.schema.field(k).type) for k in keys}
        created, earlier, twice = zip(*out)
        return pa.table({**own, "date_created": pa.array(created, group.schema.field("date_created").type),
                         "earlier_peers": pa.array(earlier, pa.int64()), "twice": pa.array(twice, pa.int64())})

    present = listings.where(keys_present(keys))
    counted = present.groupBy(*keys, "date_created", cents(F.col("price")).alias("price_cents")).agg(F.count(F.lit(1)).alias("n"))
    types = {f.name: f.dataType.simpleString() for f in listings.schema.fields}
    medians = counted.groupBy(*keys).applyInArrow(
        before, ", ".join(f"{k} {types[k]}" for k in (*keys, "date_created")) + ", earlier_peers long, twice long")
    median = cents_to_price(F.col("twice") / 2)
    joined = listings.join(medians, [*keys, "date_created"], "left").select("listing_id", "price", "earlier_peers", median.alias("peer_median"))
    discount = F.try_divide((F.col("peer_median") - F.col("price")).cast("double") * 100, F.col("peer_median").cast("double"))
    return joined.select("listing_id", "earlier_peers", "peer_median", discount.alias("discount_to_median_percent"))


def rolling_median_price(clean: DataFrame, days: int = 28) -> DataFrame:
    """Per brand and day with a new listing, the exact median price of the listings created in the last ``days`` days."""
    def windows(group: pa.Table) -> pa.Table:
        rows = sorted(zip(*(group[c].to_pylist() for c in ("day", "price_cents", "n"))))
        median, out, first = MovingMedian(), [], 0
        for day, same_day in groupby(rows, key=lambda row: row[0]):
            for _, price, n in same_day:
                median.add(price, n)
            while rows[first][0] <= day - days:
                median.add(rows[first][1], -rows[first][2])
                first += 1
            out.append((day, median.total, median.twice() / 200))
        day, total, price = zip(*out)
        return pa.table({"brand": pa.array([group["brand"][0].as_py()] * len(out), group.schema.field("brand").type),
                         "day": pa.array(day, pa.int32()), "window_listings": pa.array(total, pa.int64()), "median_price": pa.array(price)})

    counted = clean.where("brand IS NOT NULL").groupBy(
        "brand", F.unix_date(F.to_date("date_created")).alias("day"), cents(F.col("price")).alias("price_cents")).agg(
        F.count(F.lit(1)).alias("n"))
    medians = counted.groupBy("brand").applyInArrow(windows, "brand string, day int, window_listings long, median_price double")
    return medians.select("brand", F.date_from_unix_date("day").alias("creation_date"), "window_listings", "median_price")


def falling_fit(totals: list[int], counts: list[int]) -> list[float]:
    """Values that never rise and lie closest to the means ``totals / counts``, by squares weighted with ``counts``.

    Neighbours that rise are pooled into their common mean until none do.
    """
    blocks: list[list[int]] = []  # total, count, number of places
    for total, count in zip(totals, counts):
        blocks.append([total, count, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] < blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return [total / count for total, count, places in blocks for _ in range(places)]


def monotone_depreciation(clean: DataFrame) -> DataFrame:
    """Per brand and model, the price at each age on a curve that never rises with age."""
    def curve(group: pa.Table) -> pa.Table:
        group = group.sort_by("vehicle_age")
        totals, counts = group["cents"].to_pylist(), group["total_listings"].to_pylist()
        return group.select(["brand", "model", "vehicle_age", "total_listings"]).append_column(
            "average_price", pa.array([t / n / 100 for t, n in zip(totals, counts)])).append_column(
            "fitted_price", pa.array([v / 100 for v in falling_fit(totals, counts)]))

    by_age = clean.where(keys_present(["brand", "model"])).groupBy("brand", "model", "vehicle_age").agg(
        F.count(F.lit(1)).alias("total_listings"), F.sum(cents(F.col("price"))).alias("cents"))
    return by_age.groupBy("brand", "model").applyInArrow(
        curve, "brand string, model string, vehicle_age int, total_listings long, average_price double, fitted_price double")
