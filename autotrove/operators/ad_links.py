"""Listings joined to the crawler's sightings of their ads.

The link table names a scraped listing by its crawl time, title and postal
code as scraped.  They are cleaned like the listings before they are compared;
NULL equals nothing, and repeated links count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autotrove.functions.casts import to_integer, to_timestamp_seconds
from autotrove.functions.labels import blank_to_null
from autotrove.functions.stats import mean, percent
from autotrove.operators.benchmarks import discount_to_median, join_benchmarks, underpriced_flag
from autotrove.operators.cleaning import LISTING_LINKS_SQL
from autotrove.operators.sightings import (
    AD_STATE_SQL,
    PRICE_DROP_ADS_SQL,
    PRICED_SIGHTINGS_SQL,
    ad_state_upsert,
    price_drop_ads,
    priced_sightings,
    with_previous_sighting,
)
from autotrove.rules import DEFAULT_RULES, Rules

LINK_KEYS = ["date_crawled", "name", "postal_code"]


def linked_listings(clean: DataFrame, listing_ads: DataFrame) -> DataFrame:
    """One row per ad and clean listing that it is linked to: ``ad_ref`` and the listing's columns."""
    links = listing_ads.select(
        "ad_ref",
        to_timestamp_seconds(F.col("dateCrawled")).alias("date_crawled"),
        blank_to_null(F.col("name")).alias("name"),
        to_integer(F.col("postalCode")).alias("postal_code"),
    ).distinct()
    return clean.join(links, LINK_KEYS)


def listing_price_history(clean: DataFrame, listing_ads: DataFrame, sightings: DataFrame) -> DataFrame:
    """Every priced sighting of each listing's ads, against the listing's own price.

    ``previous_price`` is that of the same ad's priced sighting before.
    Listings whose ads have no priced sighting are absent.
    """
    linked = linked_listings(clean, listing_ads).select("ad_ref", "listing_id", F.col("price").alias("listed_price"))
    seen = with_previous_sighting(priced_sightings(sightings), "price")
    listed = F.col("listed_price").cast("double")
    return linked.join(seen, "ad_ref").select(
        "listing_id", "sighting_id", "ad_ref", "seen_at", "listed_price", F.col("price").alias("seen_price"),
        F.col("previous_price"), ((F.col("price") - listed) * F.lit(100) / listed).alias("change_percent"))


def opportunity_outcomes(clean: DataFrame, opportunities: DataFrame, listing_ads: DataFrame,
                         sightings: DataFrame) -> DataFrame:
    """What happened to the ads of flagged and of normal listings: removals, days until then, price drops.

    A listing is tracked by its sighted ad with the smallest reference.
    """
    dropped = price_drop_ads(sightings).select("ad_ref", F.lit(True).alias("dropped"))
    ads = ad_state_upsert(sightings).join(dropped, "ad_ref", "left")
    outcome = F.struct("ad_ref", "is_removed", F.datediff("last_seen", "first_seen").alias("days"), "dropped")
    tracked = (linked_listings(clean, listing_ads).select("ad_ref", "listing_id").join(ads, "ad_ref")
               .groupBy("listing_id").agg(F.min(outcome).alias("ad")))
    removed = F.col("ad.is_removed")
    counts = opportunities.join(tracked, "listing_id", "left").groupBy("underpriced_flag").agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.count("ad").alias("tracked_listings"),
        F.count_if(removed).alias("removed_listings"),
        mean(F.when(removed, F.col("ad.days"))).alias("average_days_to_removal"),
        F.count_if(F.col("ad.dropped")).alias("price_drop_listings"),
    )
    return counts.select(
        "underpriced_flag", "total_listings", "tracked_listings", "removed_listings",
        percent(F.col("removed_listings"), F.col("tracked_listings")).alias("removed_percent"),
        "average_days_to_removal", "price_drop_listings",
        percent(F.col("price_drop_listings"), F.col("tracked_listings")).alias("price_drop_percent"))


def live_opportunities(clean: DataFrame, peers: DataFrame, listing_ads: DataFrame, sightings: DataFrame,
                       silent_hours: int = 168, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every ad still online with its listing's peer benchmark, flagged and discounted at the price that it shows now.

    An ad is online if it was not taken down and was seen less than
    ``silent_hours`` before the feed's latest sighting.  Of several linked
    listings the one with the smallest id counts.  Ads whose latest price is
    missing or outside the valid range are absent.
    """
    latest = sightings.agg(F.max("seen_at")).scalar()
    online = ~F.coalesce("is_removed", F.lit(False)) & (
        F.col("last_seen") > latest - F.expr(f"INTERVAL {int(silent_hours)} HOURS"))
    ads = ad_state_upsert(sightings).where(online & F.col("latest_price").between(*rules.price_range)).select(
        "ad_ref", "last_seen", F.col("latest_price").alias("current_price"))
    needed = ["listing_id", "brand", "model", "registration_year", "kilometer", "damage_status", "price"]
    listed = linked_listings(clean.select(*needed, *LINK_KEYS), listing_ads).groupBy("ad_ref").agg(
        F.min_by(F.struct(*needed), "listing_id").alias("car"))
    priced = join_benchmarks(ads.join(listed, "ad_ref").select("ad_ref", "last_seen", "current_price", "car.*"),
                             peers, rules.peer_keys)
    price = F.col("current_price")
    return priced.select(
        "ad_ref", "listing_id", "brand", "model", "registration_year", "kilometer", "last_seen",
        F.col("price").alias("listed_price"), "current_price", "model_price_p25", "model_price_median",
        discount_to_median(price, F.col("model_price_median")).alias("discount_to_median_percent"),
        underpriced_flag(price, F.col("model_price_p25"), rules).alias("underpriced_flag"))


def time_to_removal(clean: DataFrame, listing_ads: DataFrame, sightings: DataFrame) -> DataFrame:
    """Per brand, the share of ads still online after each number of days (the Kaplan-Meier estimate).

    An ad whose end was not seen counts as at risk up to its last sighting
    only.  An ad has the brand of its linked listing with the smallest id.
    The windows run over counts per brand and day, not over ads.
    """
    brands = linked_listings(clean, listing_ads).groupBy("ad_ref").agg(F.min_by("brand", "listing_id").alias("brand"))
    per_day = (ad_state_upsert(sightings).join(brands.where("brand IS NOT NULL"), "ad_ref")
               .groupBy("brand", F.datediff("last_seen", "first_seen").alias("days"))
               .agg(F.count(F.lit(1)).alias("ads"), F.count_if("is_removed").alias("removed")))
    longest_first = Window.partitionBy("brand").orderBy(F.desc("days"))
    ended = per_day.withColumn("at_risk", F.sum("ads").over(longest_first)).where("removed > 0")
    online = F.product(F.lit(1) - F.col("removed") / F.col("at_risk")).over(
        Window.partitionBy("brand").orderBy("days"))
    return ended.select("brand", "days", "at_risk", "removed", online.alias("share_online"))


# --- reference SQL ---------------------------------------------------------------
# Over the ``clean`` and ``opps`` relations of ``benchmarks.with_opportunities`` with ids (DuckDB dialect).

_LINKED_SQL = f"SELECT l.ad_ref, c.* FROM clean c JOIN ({LISTING_LINKS_SQL}) l USING (date_crawled, name, postal_code)"

LISTING_PRICE_HISTORY_SQL = f"""SELECT listing_id, sighting_id, ad_ref, seen_at, l.price AS listed_price,
  s.price AS seen_price, previous_price,
  (s.price - CAST(l.price AS DOUBLE)) * 100 / CAST(l.price AS DOUBLE) AS change_percent
FROM ({_LINKED_SQL}) l JOIN (
  SELECT *, lag(price) OVER (PARTITION BY ad_ref ORDER BY seen_at, sighting_id) AS previous_price
  FROM ({PRICED_SIGHTINGS_SQL}) p) s USING (ad_ref)"""

OPPORTUNITY_OUTCOMES_SQL = f"""SELECT underpriced_flag, count(*) AS total_listings, count(ad_ref) AS tracked_listings,
  count(*) FILTER (WHERE is_removed) AS removed_listings,
  count(*) FILTER (WHERE is_removed) * 100 / nullif(count(ad_ref), 0) AS removed_percent,
  avg(days) FILTER (WHERE is_removed) AS average_days_to_removal,
  count(*) FILTER (WHERE dropped) AS price_drop_listings,
  count(*) FILTER (WHERE dropped) * 100 / nullif(count(ad_ref), 0) AS price_drop_percent
FROM opps LEFT JOIN (
  SELECT listing_id, ad_ref, is_removed, ad_ref IN (SELECT ad_ref FROM ({PRICE_DROP_ADS_SQL}) d) AS dropped,
    date_diff('day', CAST(s.first_seen AS DATE), CAST(s.last_seen AS DATE)) AS days
  FROM ({_LINKED_SQL}) l JOIN ({AD_STATE_SQL}) s USING (ad_ref)
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY ad_ref) = 1) t USING (listing_id)
GROUP BY underpriced_flag"""

TIME_TO_REMOVAL_SQL = f""", ads AS (
  SELECT brand, is_removed, CAST(date_diff('day', CAST(s.first_seen AS DATE), CAST(s.last_seen AS DATE)) AS INTEGER) AS days
  FROM ({AD_STATE_SQL}) s JOIN (SELECT * FROM ({_LINKED_SQL}) l
    QUALIFY row_number() OVER (PARTITION BY ad_ref ORDER BY listing_id) = 1) b USING (ad_ref)
  WHERE brand IS NOT NULL),
ends AS (
  SELECT brand, days, count(*) AS removed,
    (SELECT count(*) FROM ads a WHERE a.brand = e.brand AND a.days >= e.days) AS at_risk
  FROM ads e WHERE is_removed GROUP BY brand, days)
SELECT brand, days, at_risk, removed,
  (SELECT product(1 - f.removed / f.at_risk) FROM ends f WHERE f.brand = e.brand AND f.days <= e.days) AS share_online
FROM ends e"""
