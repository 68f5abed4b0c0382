"""Market, validation and dashboard reports over the clean table and the opportunity list.

Each report is one grouped aggregate (partial aggregation map-side, one small
shuffle on the group key) followed, where a report needs it, by a sort or
top-k over the already-aggregated rows.  Shares divide by a grand total
computed in the same plan over the aggregated rows, never by a driver value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autotrove.functions.stats import (
    cents,
    count_where,
    mean,
    percent,
    weighted_percentiles,
)
from autotrove.rules import DEFAULT_RULES, Rules

PRICE = "price"
DAYS = "listing_days"


def standard_measures() -> list[Column]:
    """Listing count, mean price and mean listing days."""
    return [
        F.count(F.lit(1)).alias("total_listings"),
        mean(F.col(PRICE)).alias("average_price"),
        mean(F.col(DAYS)).alias("average_listing_days"),
    ]


def grouped_measures(df: DataFrame, *keys: str) -> DataFrame:
    """Standard measures per group; a NULL key value is a group of its own."""
    return df.groupBy(*keys).agg(*standard_measures())


def with_share(grouped: DataFrame, count_col: str = "total_listings",
               share_col: str = "listing_share_percent") -> DataFrame:
    """Add each group's percentage of the grand total of ``count_col``."""
    total = F.sum(count_col).over(Window.partitionBy())
    return grouped.withColumn(share_col, percent(F.col(count_col), total))


# --- clean-table reports -------------------------------------------------------

def market_overview(clean: DataFrame) -> DataFrame:
    """One row: listing count and exact mean price, mileage (non-NULL only), vehicle age and listing days."""
    return clean.agg(
        F.count(F.lit(1)).alias("total_listings"),
        mean(F.col(PRICE)).alias("average_price"),
        mean(F.col("kilometer")).alias("average_mileage"),
        mean(F.col("vehicle_age")).alias("average_vehicle_age"),
        mean(F.col(DAYS)).alias("average_listing_days"),
    )


def median_price(clean: DataFrame) -> DataFrame:
    """Exact interpolated median over all listings; no row on empty input.

    Prices are first counted per distinct value, so the final single-group
    percentile holds one entry per distinct price, not one per listing.
    """
    counts = clean.groupBy(cents(F.col(PRICE)).alias("c")).agg(F.count(F.lit(1)).alias("w"))
    med = counts.agg(weighted_percentiles(F.col("c"), F.col("w"), [0.5])[0].alias("m"))
    return med.where(F.col("m").isNotNull()).select((F.col("m") / F.lit(100.0)).alias("median_price"))


def approx_median_price(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """A listed price whose rank is within N / accuracy of the middle; no row on empty input.

    ``percentile_approx`` keeps a bounded sketch per task and merges sketches,
    so memory stays constant however many listings there are.
    """
    med = clean.agg(F.percentile_approx(F.col(PRICE), 0.5, accuracy).alias("m"))
    return med.where(F.col("m").isNotNull()).select(F.col("m").cast("decimal(18,2)").alias("approx_median_price"))


def top_brands(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The ten brands with most listings (NULL brand skipped), ties by brand name, with mean price and days."""
    grouped = grouped_measures(clean.where(F.col("brand").isNotNull()), "brand")
    return grouped.orderBy(F.desc("total_listings"), F.asc("brand")).limit(rules.top_k)


def top_models(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The ten brand/model pairs with most listings (both present), ties by brand then model."""
    present = clean.where(F.col("brand").isNotNull() & F.col("model").isNotNull())
    grouped = grouped_measures(present, "brand", "model")
    return grouped.orderBy(F.desc("total_listings"), "brand", "model").limit(rules.top_k)


def price_by_vehicle_age(clean: DataFrame) -> DataFrame:
    """Depreciation curve: listing count and mean price per vehicle age, youngest first."""
    return (
        clean.groupBy("vehicle_age")
        .agg(F.count(F.lit(1)).alias("total_listings"), mean(F.col(PRICE)).alias("average_price"))
        .orderBy("vehicle_age")
    )


def price_by_mileage_band(clean: DataFrame) -> DataFrame:
    """Listing count and mean price per mileage band, in band order."""
    return (
        clean.groupBy("mileage_band")
        .agg(
            F.min("mileage_band_sort").alias("mileage_band_sort"),
            F.count(F.lit(1)).alias("total_listings"),
            mean(F.col(PRICE)).alias("average_price"),
        )
        .orderBy("mileage_band_sort")
    )


def _class_mean(column: str, value: str) -> Column:
    return mean(F.when(F.col(column) == value, F.col(PRICE)))


def damage_penalty(clean: DataFrame) -> DataFrame:
    """Always one row: mean prices of undamaged and damaged listings and the penalty."""
    means = clean.agg(
        _class_mean("damage_status", "No Damage").alias("no_damage_avg_price"),
        _class_mean("damage_status", "Damaged").alias("damaged_avg_price"),
    )
    nd, d = F.col("no_damage_avg_price"), F.col("damaged_avg_price")
    return means.withColumn("damage_penalty_percent", F.try_divide(nd - d, nd) * F.lit(100.0))


def gearbox_premium(clean: DataFrame) -> DataFrame:
    """Always one row: automatic and manual mean prices and the premium over manual."""
    means = clean.agg(
        _class_mean("gearbox", "Automatic").alias("automatic_avg_price"),
        _class_mean("gearbox", "Manual").alias("manual_avg_price"),
    )
    a, m = F.col("automatic_avg_price"), F.col("manual_avg_price")
    return means.withColumn("gearbox_premium_percent", F.try_divide(a - m, m) * F.lit(100.0))


def inventory_speed_share(clean: DataFrame) -> DataFrame:
    """Per speed segment: count, percentage of all listings, mean price and days; largest first."""
    grouped = grouped_measures(clean, "inventory_speed_segment")
    return with_share(grouped).select(
        "inventory_speed_segment", "total_listings", "listing_share_percent",
        "average_price", "average_listing_days",
    ).orderBy(F.desc("total_listings"), "inventory_speed_segment")


def _model_liquidity(clean: DataFrame, rules: Rules) -> DataFrame:
    present = clean.where(F.col("brand").isNotNull() & F.col("model").isNotNull())
    return (
        present.groupBy("brand", "model")
        .agg(
            F.count(F.lit(1)).alias("total_listings"),
            mean(F.col(DAYS)).alias("average_listing_days"),
            mean(F.col(PRICE)).alias("average_price"),
            mean(F.col("kilometer")).alias("average_mileage"),
        )
        .where(F.col("total_listings") >= rules.min_model_listings)
    )


def slowest_models(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Among pairs with enough listings, the ten with the highest mean listing days."""
    return _model_liquidity(clean, rules).orderBy(
        F.desc("average_listing_days"), "brand", "model").limit(rules.top_k)


def fastest_models(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Among pairs with enough listings, the ten with the lowest mean listing days."""
    return _model_liquidity(clean, rules).orderBy(
        F.asc("average_listing_days"), "brand", "model").limit(rules.top_k)


def clean_summary(clean: DataFrame) -> DataFrame:
    """Validation row: count and the ranges of price, year, power, age and listing days after cleaning."""
    return clean.agg(
        F.count(F.lit(1)).alias("clean_total_rows"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        mean(F.col(PRICE)).alias("avg_price"),
        F.min("registration_year").alias("min_registration_year"),
        F.max("registration_year").alias("max_registration_year"),
        F.min("power_ps").alias("min_power_ps"),
        F.max("power_ps").alias("max_power_ps"),
        F.min("vehicle_age").alias("min_vehicle_age"),
        F.max("vehicle_age").alias("max_vehicle_age"),
        F.min("listing_days").alias("min_listing_days"),
        F.max("listing_days").alias("max_listing_days"),
        mean(F.col(DAYS)).alias("avg_listing_days"),
    )


def brand_market_share(clean: DataFrame) -> DataFrame:
    """Listing count and percentage share per brand; NULL brand is its own group."""
    grouped = clean.groupBy("brand").agg(F.count(F.lit(1)).alias("total_listings"))
    return with_share(grouped)


def price_by_power_band(clean: DataFrame) -> DataFrame:
    """Standard measures per power band."""
    return grouped_measures(clean, "power_band")


def price_by_fuel_type(clean: DataFrame) -> DataFrame:
    """Standard measures per standardised fuel type (unmapped codes are their own groups)."""
    return grouped_measures(clean, "fuel_type")


def inventory_risk_summary(clean: DataFrame) -> DataFrame:
    """Standard measures per inventory risk segment."""
    return grouped_measures(clean, "inventory_risk_segment")


def abtest_summary(clean: DataFrame) -> DataFrame:
    """Standard measures per experiment group of the site (descriptive only)."""
    return grouped_measures(clean, "abtest")


def daily_listing_supply(clean: DataFrame) -> DataFrame:
    """New supply per calendar day of creation (zone-less, no time-zone shift)."""
    day = F.to_date(F.col("date_created")).alias("creation_date")
    return clean.groupBy(day).agg(*standard_measures())


def segment_cube(clean: DataFrame, dims: Sequence[str] = ("brand", "fuel_type", "gearbox")) -> DataFrame:
    """Standard measures for every subset of ``dims``, with all subtotals.

    ``grouping_level`` is the cube's grouping id: bit 2**(k-1-i) set when the
    i-th dimension is rolled up, so a kept NULL value stays distinguishable.
    """
    cube = clean.cube(*dims).agg(F.grouping_id().cast("int").alias("grouping_level"), *standard_measures())
    return cube.select("grouping_level", *dims, "total_listings", "average_price", "average_listing_days")


# --- opportunity-list reports -------------------------------------------------

def _is_underpriced(rules: Rules) -> Column:
    return F.col("underpriced_flag") == rules.underpriced_label


def _counted_mean(total: Column, listings: Column) -> Column:
    return F.try_divide(total.cast("double"), listings)


def _counted_measures() -> list[Column]:
    """Mean price and mean listing days of counted listings; whole cents keep the sum of prices exact."""
    listings = F.sum("listings")
    euros = F.sum(F.col("price_cents").cast("decimal(38,0)") * F.col("listings")).cast("double") / F.lit(100.0)
    return [_counted_mean(euros, listings).alias("average_price"),
            _counted_mean(F.sum("days"), listings).alias("average_listing_days")]


def _underpriced_listings(rules: Rules) -> Column:
    """Number of flagged listings among the counted ones; NULL over no rows."""
    return F.sum(F.when(_is_underpriced(rules), F.col("listings")).otherwise(F.lit(0)))


def flag_summary(flagged: DataFrame) -> DataFrame:
    """Standard measures for underpriced and normal listings, from ``benchmarks.flagged_price_counts``."""
    return flagged.groupBy("underpriced_flag").agg(F.sum("listings").alias("total_listings"), *_counted_measures())


def opportunity_totals(flagged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: listing count, underpriced count (NULL on no rows), mean price and days, from ``benchmarks.flagged_price_counts``."""
    return flagged.agg(F.coalesce(F.sum("listings"), F.lit(0)).alias("total_clean_rows"),
                       _underpriced_listings(rules).alias("underpriced_count"), *_counted_measures())


def missing_benchmark_count(opportunities: DataFrame) -> DataFrame:
    """Number of listings without a peer benchmark (those lacking brand or model)."""
    return opportunities.agg(
        F.count(F.when(F.col("model_price_median").isNull(), F.lit(1))).alias(
            "listings_without_percentile_benchmark")
    )


def underpriced_share(flagged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Underpriced count and its percentage of all listings (NULL on no rows), from ``benchmarks.flagged_price_counts``."""
    totals = flagged.agg(_underpriced_listings(rules).alias("underpriced_count"), F.sum("listings").alias("_n"))
    return totals.select("underpriced_count", percent(F.col("underpriced_count"), F.col("_n")).alias(
        "underpriced_share_percent"))


def pricing_matrix(opportunities: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mean price per (model key, registration year), one column per mileage band.

    The pivot values are the fixed band labels, so no extra pass discovers them
    and the pivot compiles to one conditional aggregate per band.
    """
    bands = [label for _, label, _ in rules.mileage_bands] + [rules.top_mileage_band[0]]
    names = ["avg_price_under_50k", "avg_price_50k_100k", "avg_price_100k_150k", "avg_price_150k_plus"]
    cells = [mean(F.when(F.col("mileage_band") == b, F.col(PRICE))).alias(n) for b, n in zip(bands, names)]
    return opportunities.groupBy("brand_model_key", "registration_year").agg(
        F.count(F.lit(1)).alias("total_listings"), *cells)


def brand_scorecard(flagged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Share, price level, exact median, liquidity and opportunities per brand.

    The counts of ``benchmarks.flagged_price_counts`` are first summed up per
    (brand, price in cents); every brand measure, the exact median included,
    is then computed from those rows.  Sums of whole cents divided
    by 100 equal the exact price sums, so the means are the exact means.
    """
    per_price = flagged.groupBy("brand", F.col("price_cents").alias("c")).agg(
        F.sum("listings").alias("n"),
        F.sum("days").alias("days"),
        _underpriced_listings(rules).alias("under"),
        F.sum("slow_listings").alias("slow"),
    )
    per_brand = per_price.groupBy("brand").agg(
        F.sum("n").alias("total_listings"),
        F.sum(F.col("c").cast("decimal(38,0)") * F.col("n")).alias("_cents"),
        F.sum("days").alias("_days"),
        F.sum("under").alias("underpriced_count"),
        F.sum("slow").alias("_slow"),
        weighted_percentiles(F.col("c"), F.col("n"), [0.5])[0].alias("_median_cents"),
    )
    shared = with_share(per_brand).where(F.col("brand").isNotNull())
    total = F.col("total_listings")
    return shared.select(
        "brand", "total_listings", "listing_share_percent",
        ((F.col("_cents").cast("double") / F.lit(100.0)) / total.cast("double")).alias("average_price"),
        (F.col("_median_cents") / F.lit(100.0)).alias("median_price"),
        (F.col("_days").cast("double") / total.cast("double")).alias("average_listing_days"),
        "underpriced_count",
        percent(F.col("underpriced_count"), total).alias("underpriced_share_percent"),
        percent(F.col("_slow"), total).alias("slow_moving_share_percent"),
    )


# --- reference SQL ---------------------------------------------------------------
# Standalone SQL (DuckDB dialect) over the ``clean`` relation of
# ``cleaning.with_clean`` or the ``opps`` relation of the opportunity list.

def _avg(col: str) -> str:
    return f"CAST(sum({col}) AS DOUBLE) / NULLIF(count({col}), 0)"


_MEASURES = (f"count(*) AS total_listings, {_avg('price')} AS average_price, "
             f"{_avg('listing_days')} AS average_listing_days")


def _grouped_sql(key: str, source: str = "clean") -> str:
    return f"SELECT {key}, {_MEASURES} FROM {source} GROUP BY {key}"


def _class_avg(col: str, value: str) -> str:
    return _avg(f"CASE WHEN {col} = '{value}' THEN price END")


CLEAN_REPORT_SQL = {
    "market_overview": f"""SELECT count(*) AS total_listings, {_avg('price')} AS average_price,
  {_avg('kilometer')} AS average_mileage, {_avg('vehicle_age')} AS average_vehicle_age,
  {_avg('listing_days')} AS average_listing_days FROM clean""",
    "median_price": """SELECT median_price FROM (
  SELECT quantile_cont(CAST(price * 100 AS BIGINT), 0.5) / 100.0 AS median_price FROM clean) m
WHERE median_price IS NOT NULL""",
    "top_brands": f"""SELECT brand, {_MEASURES} FROM clean WHERE brand IS NOT NULL GROUP BY brand
ORDER BY total_listings DESC, brand LIMIT 10""",
    "top_models": f"""SELECT brand, model, {_MEASURES} FROM clean
WHERE brand IS NOT NULL AND model IS NOT NULL GROUP BY brand, model
ORDER BY total_listings DESC, brand, model LIMIT 10""",
    "price_by_vehicle_age": f"""SELECT vehicle_age, count(*) AS total_listings, {_avg('price')} AS average_price
FROM clean GROUP BY vehicle_age ORDER BY vehicle_age""",
    "price_by_mileage_band": f"""SELECT mileage_band, min(mileage_band_sort) AS mileage_band_sort,
  count(*) AS total_listings, {_avg('price')} AS average_price
FROM clean GROUP BY mileage_band ORDER BY mileage_band_sort""",
    "damage_penalty": f"""SELECT nd AS no_damage_avg_price, d AS damaged_avg_price,
  (nd - d) / NULLIF(nd, 0) * 100.0 AS damage_penalty_percent
FROM (SELECT {_class_avg('damage_status', 'No Damage')} AS nd, {_class_avg('damage_status', 'Damaged')} AS d
      FROM clean) m""",
    "gearbox_premium": f"""SELECT a AS automatic_avg_price, m AS manual_avg_price,
  (a - m) / NULLIF(m, 0) * 100.0 AS gearbox_premium_percent
FROM (SELECT {_class_avg('gearbox', 'Automatic')} AS a, {_class_avg('gearbox', 'Manual')} AS m FROM clean) g""",
    "inventory_speed_share": f"""SELECT inventory_speed_segment, total_listings,
  total_listings * 100 / sum(total_listings) OVER () AS listing_share_percent, average_price,
  average_listing_days
FROM ({_grouped_sql('inventory_speed_segment')}) g ORDER BY total_listings DESC""",
    "slowest_models": f"""SELECT brand, model, count(*) AS total_listings,
  {_avg('listing_days')} AS average_listing_days, {_avg('price')} AS average_price,
  {_avg('kilometer')} AS average_mileage
FROM clean WHERE brand IS NOT NULL AND model IS NOT NULL GROUP BY brand, model
HAVING count(*) >= 100 ORDER BY average_listing_days DESC, brand, model LIMIT 10""",
    "fastest_models": f"""SELECT brand, model, count(*) AS total_listings,
  {_avg('listing_days')} AS average_listing_days, {_avg('price')} AS average_price,
  {_avg('kilometer')} AS average_mileage
FROM clean WHERE brand IS NOT NULL AND model IS NOT NULL GROUP BY brand, model
HAVING count(*) >= 100 ORDER BY average_listing_days ASC, brand, model LIMIT 10""",
    "clean_summary": f"""SELECT count(*) AS clean_total_rows, min(price) AS min_price, max(price) AS max_price,
  {_avg('price')} AS avg_price, min(registration_year) AS min_registration_year,
  max(registration_year) AS max_registration_year, min(power_ps) AS min_power_ps,
  max(power_ps) AS max_power_ps, min(vehicle_age) AS min_vehicle_age, max(vehicle_age) AS max_vehicle_age,
  min(listing_days) AS min_listing_days, max(listing_days) AS max_listing_days,
  {_avg('listing_days')} AS avg_listing_days FROM clean""",
    "brand_market_share": """SELECT brand, total_listings,
  total_listings * 100 / sum(total_listings) OVER () AS listing_share_percent
FROM (SELECT brand, count(*) AS total_listings FROM clean GROUP BY brand) g""",
    "price_by_power_band": _grouped_sql("power_band"),
    "price_by_fuel_type": _grouped_sql("fuel_type"),
    "inventory_risk_summary": _grouped_sql("inventory_risk_segment"),
    "abtest_summary": _grouped_sql("abtest"),
    "daily_listing_supply": f"""SELECT CAST(date_created AS DATE) AS creation_date, {_MEASURES}
FROM clean GROUP BY CAST(date_created AS DATE)""",
    "segment_cube": f"""SELECT CAST(grouping(brand, fuel_type, gearbox) AS INTEGER) AS grouping_level,
  brand, fuel_type, gearbox, {_MEASURES}
FROM clean GROUP BY CUBE (brand, fuel_type, gearbox)""",
}

_UNDERPRICED = "underpriced_flag = 'Underpriced Opportunity'"

OPPORTUNITY_REPORT_SQL = {
    "flag_summary": _grouped_sql("underpriced_flag", "opps"),
    "opportunity_totals": f"""SELECT count(*) AS total_clean_rows,
  CAST(SUM(CASE WHEN {_UNDERPRICED} THEN 1 ELSE 0 END) AS BIGINT) AS underpriced_count,
  {_avg('price')} AS average_price, {_avg('listing_days')} AS average_listing_days FROM opps""",
    "missing_benchmark_count": """SELECT count(*) FILTER (WHERE model_price_median IS NULL)
  AS listings_without_percentile_benchmark FROM opps""",
    "underpriced_share": f"""SELECT u AS underpriced_count, u * 100 / NULLIF(n, 0) AS underpriced_share_percent
FROM (SELECT CAST(SUM(CASE WHEN {_UNDERPRICED} THEN 1 ELSE 0 END) AS BIGINT) AS u, count(*) AS n FROM opps) t""",
    "pricing_matrix": f"""SELECT brand_model_key, registration_year, count(*) AS total_listings,
  {_avg("CASE WHEN mileage_band = 'Under 50K' THEN price END")} AS avg_price_under_50k,
  {_avg("CASE WHEN mileage_band = '50K-100K' THEN price END")} AS avg_price_50k_100k,
  {_avg("CASE WHEN mileage_band = '100K-150K' THEN price END")} AS avg_price_100k_150k,
  {_avg("CASE WHEN mileage_band = '150K+' THEN price END")} AS avg_price_150k_plus
FROM opps GROUP BY brand_model_key, registration_year""",
    "brand_scorecard": f"""SELECT brand, total_listings, listing_share_percent, average_price, median_price,
  average_listing_days, underpriced_count,
  underpriced_count * 100 / total_listings AS underpriced_share_percent,
  slow * 100 / total_listings AS slow_moving_share_percent
FROM (
  SELECT brand, count(*) AS total_listings,
    count(*) * 100 / sum(count(*)) OVER () AS listing_share_percent,
    {_avg('price')} AS average_price,
    quantile_cont(CAST(price * 100 AS BIGINT), 0.5) / 100.0 AS median_price,
    {_avg('listing_days')} AS average_listing_days,
    CAST(SUM(CASE WHEN {_UNDERPRICED} THEN 1 ELSE 0 END) AS BIGINT) AS underpriced_count,
    SUM(CASE WHEN inventory_speed_segment = 'Slow Moving' THEN 1 ELSE 0 END) AS slow
  FROM opps GROUP BY brand) b
WHERE brand IS NOT NULL""",
}

# Running brand totals kept by the streaming job; equal to this batch grouping.
STREAMING_BRAND_COUNTS_SQL = f"""SELECT brand, count(*) AS total_listings, {_avg('price')} AS average_price
FROM clean GROUP BY brand"""

# The flagged listings as alerted by the streaming job (no id).
UNDERPRICED_ALERTS_SQL = f"""SELECT c.date_crawled, c.name, c.brand, c.model, c.registration_year, c.kilometer,
  c.damage_status, c.price, p.model_price_p25, p.model_price_median,
  (CAST(p.model_price_median AS DOUBLE) - CAST(c.price AS DOUBLE))
    / NULLIF(CAST(p.model_price_median AS DOUBLE), 0) * 100.0 AS discount_to_median_percent
FROM clean c JOIN peers p
  ON c.brand = p.brand AND c.model = p.model AND c.registration_year = p.registration_year
WHERE c.registration_year >= 2003 AND c.damage_status = 'No Damage' AND c.kilometer < 150000
  AND c.price < p.model_price_p25"""
