"""The crawler's sighting feed: de-duplication, hourly activity, per-ad state and history.

Every job starts from one row per ``sighting_id`` (repeated deliveries carry
the same content; the earliest delivery is kept).  Per-ad results are
aggregates that combine map-side (min, max, count, max of an ordered struct),
so an ad with a huge number of sightings never lands whole in one task.
Consecutive sightings are compared within each hour of an ad, so a busy ad is
spread over as many groups as it was seen in hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autotrove.functions.casts import strip_spaces
from autotrove.operators.cleaning import inventory_speed_segment
from autotrove.rules import DEFAULT_RULES, Rules

SIGHTING_COLUMNS = ("sighting_id", "ad_ref", "seen_at", "received_at", "price_text", "status", "http_status")

# Asking price text: optional 'VB' (negotiable) before and a euro sign after the digits.
PRICE_TEXT = r"^(VB)? *([0-9]+) *(€)?\z"


def parse_price(text: Column) -> Column:
    """Whole-euro price from the page text; NULL unless only digits remain."""
    s = strip_spaces(text)
    return F.when(s.rlike(PRICE_TEXT), F.regexp_extract(s, PRICE_TEXT, 2).try_cast("bigint"))


def normalized_status(status: Column) -> Column:
    return F.lower(strip_spaces(status))


def first_deliveries(sightings: DataFrame) -> DataFrame:
    """One row per sighting_id: its earliest delivery (exact copies collapse).

    ``min`` over a struct led by ``received_at`` combines map-side, so a
    sighting delivered many times costs one row per task in the shuffle.
    """
    rest = [c for c in SIGHTING_COLUMNS if c not in ("sighting_id", "received_at")]
    best = sightings.groupBy("sighting_id").agg(F.min(F.struct("received_at", *rest)).alias("d"))
    return best.select("sighting_id", "d.ad_ref", "d.seen_at", "d.received_at", "d.price_text",
                       "d.status", "d.http_status")


def sightings_per_hour(sightings: DataFrame) -> DataFrame:
    """Sightings and distinct ads per hour of seen_at, after de-duplication."""
    unique = first_deliveries(sightings)
    hourly = unique.groupBy(F.window("seen_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("sightings"), F.count_distinct("ad_ref").alias("distinct_ads"))
    return hourly.select(F.col("w.start").alias("window_start"), "sightings", "distinct_ads")


def _last_by_order(value: Column) -> Column:
    """Value of the latest sighting (by seen_at, then sighting_id) where it is not NULL."""
    return F.max(F.when(value.isNotNull(), F.struct("seen_at", "sighting_id", value.alias("v"))))["v"]


def _first_by_order(value: Column) -> Column:
    return F.min(F.when(value.isNotNull(), F.struct("seen_at", "sighting_id", value.alias("v"))))["v"]


def ad_state(unique_sightings: DataFrame) -> DataFrame:
    """Current state per ad from de-duplicated sightings (all parts merge associatively)."""
    price = parse_price(F.col("price_text"))
    status = normalized_status(F.col("status"))
    agg = unique_sightings.groupBy("ad_ref").agg(
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
        F.count(F.lit(1)).alias("sighting_count"),
        _last_by_order(price).alias("latest_price"),
        _last_by_order(status).alias("latest_status"),
    )
    return agg.withColumn("is_removed", F.col("latest_status") == F.lit("removed"))


def ad_state_upsert(sightings: DataFrame) -> DataFrame:
    """The current state of every ad from the de-duplicated feed."""
    return ad_state(first_deliveries(sightings))


def ad_durations(sightings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """First and last sighting per ad, calendar days between them and the speed segment."""
    spans = first_deliveries(sightings).groupBy("ad_ref").agg(
        F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"))
    days = F.datediff(F.col("last_seen"), F.col("first_seen"))
    return spans.select("ad_ref", "first_seen", "last_seen", days.alias("listing_days"),
                        inventory_speed_segment(days, rules).alias("inventory_speed_segment"))


def price_drop_ads(sightings: DataFrame) -> DataFrame:
    """Ads whose last asking price is below their first, with the drop in percent."""
    price = parse_price(F.col("price_text"))
    ends = first_deliveries(sightings).groupBy("ad_ref").agg(
        _first_by_order(price).alias("first_price"),
        _last_by_order(price).alias("last_price"),
        F.count(price).alias("_priced"),
    )
    dropped = ends.where((F.col("_priced") >= 2) & (F.col("last_price") < F.col("first_price")))
    drop = F.try_divide((F.col("first_price") - F.col("last_price")) * F.lit(100), F.col("first_price"))
    return dropped.select("ad_ref", "first_price", "last_price", drop.cast("double").alias("drop_percent"))


def priced_sightings(sightings: DataFrame) -> DataFrame:
    """The de-duplicated sightings whose price text parses, with that ``price``."""
    return (
        first_deliveries(sightings)
        .select("sighting_id", "ad_ref", "seen_at", parse_price(F.col("price_text")).alias("price"))
        .where(F.col("price").isNotNull())
    )


def _hour_number(seen_at: Column) -> Column:
    return F.unix_date(F.to_date(seen_at)) * F.lit(24) + F.hour(seen_at)


def with_previous_sighting(rows: DataFrame, column: str) -> DataFrame:
    """Add ``previous_<column>`` from the same ad's row before, by seen_at, then sighting_id; NULL for its first.

    The rows are ordered within each hour of an ad; the first of an hour takes
    the last value of the ad's hour before.  So the largest group to sort is
    one ad's hour, and one ad's hours, not its sightings, meet in one window.
    """
    order = ["seen_at", "sighting_id"]
    hourly = rows.withColumn("_hour", _hour_number(F.col("seen_at")))
    last = hourly.groupBy("ad_ref", "_hour").agg(F.max(F.struct(*order, column))[column].alias("_last"))
    before = last.select("ad_ref", "_hour", F.lag("_last").over(
        Window.partitionBy("ad_ref").orderBy("_hour")).alias("_before"))
    in_hour = F.lag(column).over(Window.partitionBy("ad_ref", "_hour").orderBy(*order))
    return hourly.join(before, ["ad_ref", "_hour"]).select(
        *rows.columns, F.coalesce(in_hour, F.col("_before")).alias(f"previous_{column}"))


def _filled(rows: DataFrame, column: str) -> DataFrame:
    """Give rows without a value in ``column`` the ad's last known one; NULL where there is none yet.

    Like :func:`with_previous_sighting`, this sorts within one ad's hour and over one row for each hour of an ad.
    """
    order = ["seen_at", "sighting_id"]
    hourly = rows.withColumn("_hour", _hour_number(F.col("seen_at")))
    known = F.when(F.col(column).isNotNull(), F.struct(*order, column))
    last = hourly.groupBy("ad_ref", "_hour").agg(F.max(known)[column].alias("_last"))
    hours_before = Window.partitionBy("ad_ref").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = last.select("ad_ref", "_hour", F.last("_last", ignorenulls=True).over(hours_before).alias("_before"))
    so_far = Window.partitionBy("ad_ref", "_hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    in_hour = F.last(column, ignorenulls=True).over(so_far)
    return hourly.join(before, ["ad_ref", "_hour"]).withColumn(column, F.coalesce(in_hour, F.col("_before"))).select(*rows.columns)


def ad_history(sightings: DataFrame) -> DataFrame:
    """Each ad's price and status as numbered, dated periods without gaps; the last one is open.

    A period is a run of sightings with equal price and status.  A sighting
    without a readable price or a status keeps the one before.  The start of
    each period is found first; a sighting then belongs to the latest start
    of its ad, counted by hours, so no task holds all sightings of an ad.
    """
    seen = first_deliveries(sightings).select("sighting_id", "ad_ref", "seen_at", parse_price(F.col("price_text")).alias("price"),
                                              normalized_status(F.col("status")).alias("status"))
    states = _filled(_filled(seen, "price"), "status").withColumn("state", F.struct("price", "status"))
    marked = with_previous_sighting(states, "state").withColumn(
        "starts", (~F.col("state").eqNullSafe(F.col("previous_state"))).cast("long")).withColumn("_hour", _hour_number(F.col("seen_at")))
    started = marked.groupBy("ad_ref", "_hour").agg(F.sum("starts").alias("_starts"))
    hours_before = Window.partitionBy("ad_ref").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = started.select("ad_ref", "_hour", F.coalesce(F.sum("_starts").over(hours_before), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy("ad_ref", "_hour").orderBy("seen_at", "sighting_id").rowsBetween(Window.unboundedPreceding, 0)
    periods = (marked.withColumn("_in_hour", F.sum("starts").over(so_far)).join(offsets, ["ad_ref", "_hour"])
               .groupBy("ad_ref", (F.col("_before") + F.col("_in_hour")).alias("period"))
               .agg(F.min("seen_at").alias("valid_from"), F.first("state").alias("state"), F.count(F.lit(1)).alias("sightings")))
    following = F.lead("valid_from").over(Window.partitionBy("ad_ref").orderBy("period"))
    return periods.select("ad_ref", "period", "valid_from", following.alias("valid_to"), "state.price", "state.status", "sightings")


def ad_price_changes(sightings: DataFrame) -> DataFrame:
    """Every change of price between consecutive priced sightings of an ad."""
    paired = with_previous_sighting(priced_sightings(sightings), "price")
    changed = paired.where(F.col("price") != F.col("previous_price"))
    change = F.try_divide((F.col("price") - F.col("previous_price")) * F.lit(100), F.col("previous_price"))
    return changed.select("sighting_id", "ad_ref", "seen_at", "previous_price", F.col("price").alias("new_price"),
                          change.cast("double").alias("change_percent"))


def merge_sessions(parts: DataFrame, gap_hours: int) -> DataFrame:
    """Join parts of listing periods that lie less than ``gap_hours`` apart into whole periods."""
    by_ad = Window.partitionBy("ad_ref").orderBy("session_start", "session_end")
    end = F.max("session_end").over(by_ad.rowsBetween(Window.unboundedPreceding, -1))
    starts = end.isNull() | (F.col("session_start") >= end + F.expr(f"INTERVAL {int(gap_hours)} HOURS"))
    numbered = parts.withColumn("_starts", starts.cast("int")).withColumn(
        "_period", F.sum("_starts").over(by_ad.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("ad_ref", "_period").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("sightings").alias("sightings"),
    ).drop("_period")


def ad_sessions(sightings: DataFrame, gap_hours: int = 168) -> DataFrame:
    """Listing periods per ad: a sighting at least ``gap_hours`` (1 or more) after the previous one starts a new period.

    Sightings of one hour always share a period, so they are summed up first,
    and the window over an ad holds at most one row for each hour.
    """
    hours = first_deliveries(sightings).groupBy("ad_ref", _hour_number(F.col("seen_at")).alias("_hour")).agg(
        F.min("seen_at").alias("session_start"),
        F.max("seen_at").alias("session_end"),
        F.count(F.lit(1)).alias("sightings"),
    )
    return merge_sessions(hours.drop("_hour"), gap_hours)


def approx_distinct_ads_per_day(sightings: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ distinct ad count per day of ``seen_at``; repeats do not matter."""
    return sightings.groupBy(F.to_date("seen_at").alias("seen_date")).agg(
        F.approx_count_distinct("ad_ref", rsd).alias("approx_distinct_ads"))


# --- reference SQL ---------------------------------------------------------------
# Standalone SQL (DuckDB dialect) over ``listing_sightings``.

_PRICE_SQL = (r"CASE WHEN regexp_matches(trim(price_text, ' '), '^(VB)? *([0-9]+) *(€)?$') "
              r"THEN TRY_CAST(regexp_extract(trim(price_text, ' '), '^(VB)? *([0-9]+) *(€)?$', 2) AS BIGINT) END")

UNIQUE_SIGHTINGS_SQL = """SELECT sighting_id, ad_ref, seen_at, received_at, price_text, status, http_status
FROM listing_sightings
QUALIFY row_number() OVER (PARTITION BY sighting_id ORDER BY received_at, ad_ref, seen_at, price_text,
  status, http_status) = 1"""

SIGHTING_DEDUP_SQL = UNIQUE_SIGHTINGS_SQL

SIGHTINGS_PER_HOUR_SQL = f"""SELECT date_trunc('hour', seen_at) AS window_start, count(*) AS sightings,
  count(DISTINCT ad_ref) AS distinct_ads
FROM ({UNIQUE_SIGHTINGS_SQL}) u GROUP BY date_trunc('hour', seen_at)"""

AD_STATE_SQL = f"""SELECT ad_ref, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS sighting_count,
  arg_max(price, (seen_at, sighting_id)) FILTER (WHERE price IS NOT NULL) AS latest_price,
  arg_max(st, (seen_at, sighting_id)) FILTER (WHERE st IS NOT NULL) AS latest_status,
  arg_max(st, (seen_at, sighting_id)) FILTER (WHERE st IS NOT NULL) = 'removed' AS is_removed
FROM (SELECT *, {_PRICE_SQL} AS price, lower(trim(status, ' ')) AS st FROM ({UNIQUE_SIGHTINGS_SQL}) u) p
GROUP BY ad_ref"""

AD_DURATIONS_SQL = f"""SELECT ad_ref, first_seen, last_seen, listing_days,
  CASE WHEN listing_days < 7 THEN 'Fast Moving' WHEN listing_days <= 30 THEN 'Normal'
       ELSE 'Slow Moving' END AS inventory_speed_segment
FROM (SELECT ad_ref, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
        CAST(date_diff('day', CAST(min(seen_at) AS DATE), CAST(max(seen_at) AS DATE)) AS INTEGER) AS listing_days
      FROM ({UNIQUE_SIGHTINGS_SQL}) u GROUP BY ad_ref) d"""

PRICE_DROP_ADS_SQL = f"""SELECT ad_ref, first_price, last_price,
  CAST((first_price - last_price) * 100 AS DOUBLE) / NULLIF(first_price, 0) AS drop_percent
FROM (SELECT ad_ref, arg_min(price, (seen_at, sighting_id)) AS first_price,
        arg_max(price, (seen_at, sighting_id)) AS last_price, count(*) AS n
      FROM (SELECT *, {_PRICE_SQL} AS price FROM ({UNIQUE_SIGHTINGS_SQL}) u) p
      WHERE price IS NOT NULL GROUP BY ad_ref) e
WHERE n >= 2 AND last_price < first_price"""

PRICED_SIGHTINGS_SQL = f"""SELECT sighting_id, ad_ref, seen_at, price
FROM (SELECT *, {_PRICE_SQL} AS price FROM ({UNIQUE_SIGHTINGS_SQL}) u) p WHERE price IS NOT NULL"""

AD_PRICE_CHANGES_SQL = f"""SELECT sighting_id, ad_ref, seen_at, previous_price, new_price,
  CAST((new_price - previous_price) * 100 AS DOUBLE) / NULLIF(previous_price, 0) AS change_percent
FROM (SELECT sighting_id, ad_ref, seen_at, price AS new_price,
        lag(price) OVER (PARTITION BY ad_ref ORDER BY seen_at, sighting_id) AS previous_price
      FROM (SELECT *, {_PRICE_SQL} AS price FROM ({UNIQUE_SIGHTINGS_SQL}) u) p
      WHERE price IS NOT NULL) c
WHERE previous_price IS NOT NULL AND new_price <> previous_price"""

AD_SESSIONS_SQL = f"""SELECT ad_ref, min(seen_at) AS session_start, max(seen_at) AS session_end,
  count(*) AS sightings
FROM (SELECT *, sum(CASE WHEN prev IS NULL OR seen_at - prev >= INTERVAL 7 DAY THEN 1 ELSE 0 END)
        OVER (PARTITION BY ad_ref ORDER BY seen_at, sighting_id) AS session_no
      FROM (SELECT *, lag(seen_at) OVER (PARTITION BY ad_ref ORDER BY seen_at, sighting_id) AS prev
            FROM ({UNIQUE_SIGHTINGS_SQL}) u) l) s
GROUP BY ad_ref, session_no"""
