"""Runnable jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the Parquet inputs
(``car_listings.parquet``, ``listing_sightings.parquet``, ``listing_ads.parquet``, ``postal_areas.parquet``)
and returns a DataFrame.  Jobs that must store results write them under a
fresh folder inside the session's checkpoint folder and return what they read
back.  Reports that never show ``listing_id`` build on the lazy clean rows,
so Catalyst prunes and pushes everything down to the raw scan and no
numbering sort runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autotrove.operators import (
    ad_links,
    benchmarks,
    cleaning,
    competition,
    geo,
    imputation,
    learning,
    outliers,
    price_drivers as drivers,
    price_timing,
    profiling,
    quality,
    reports,
    reposts,
    sightings,
    titles,
)
from autotrove.plans.refresh import (
    CLEAN_TABLE,
    OPPORTUNITIES_TABLE,
    PEERS_TABLE,
    refresh_listing_tables,
)
from autotrove.rules import DEFAULT_RULES
from autotrove.plans.star_schema import MODEL_DIMENSION, write_star_schema
from autotrove.session import scratch_path
from autotrove.sources import tables
from autotrove.streaming import listings as stream_listings
from autotrove.streaming import sightings as stream_sightings
from autotrove.streaming import silent_ads
from autotrove.sources.listings import (
    LISTINGS_TABLE,
    SIGHTINGS_TABLE,
    listing_ads_in,
    postal_areas_in,
    raw_listings_in,
    sightings_in,
    table_path,
)


# --- building blocks ------------------------------------------------------------

def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listing rows without ids (lazy)."""
    return cleaning.clean_listing_rows(raw_listings_in(spark, data_dir))


def numbered_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean listings table with gap-free ids."""
    return cleaning.clean_listings(spark, raw_listings_in(spark, data_dir))


def opportunity_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opportunity-list rows without ids (lazy)."""
    return benchmarks.procurement_opportunity_list(clean_rows(spark, data_dir))


def numbered_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return benchmarks.procurement_opportunity_list(numbered_clean(spark, data_dir))


# --- sources, sinks and the three tables ------------------------------------------------

def raw_listings_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_listings_in(spark, data_dir)


def clean_listings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the clean listings under ``target`` and return them; a repeated id fails the run and keeps the earlier version."""
    return tables.keyed_table(spark, numbered_clean(spark, data_dir), target or scratch_path(spark, CLEAN_TABLE),
                              CLEAN_TABLE, ["listing_id"])


def peer_price_percentiles(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the peer benchmarks under ``target`` and return them; a repeated peer key fails the run."""
    return tables.keyed_table(spark, benchmarks.peer_price_percentiles(clean_rows(spark, data_dir)),
                              target or scratch_path(spark, PEERS_TABLE), PEERS_TABLE, DEFAULT_RULES.peer_keys)


def procurement_opportunity_list(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the opportunity list under ``target``, laid out by flag and peer key, and return it; a repeated id fails the run."""
    rows = numbered_opportunities(spark, data_dir)
    laid_out = tables.clustered_layout(rows, ["underpriced_flag"], [*DEFAULT_RULES.peer_keys, "listing_id"])
    return tables.keyed_table(spark, laid_out, target or scratch_path(spark, OPPORTUNITIES_TABLE), OPPORTUNITIES_TABLE,
                              ["listing_id"], partition_by=["underpriced_flag"])


def rejected_listings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Store the raw listings that the cleaning drops under ``target``, with the reasons, and return them."""
    return tables.materialize_table(spark, cleaning.rejected_listings(raw_listings_in(spark, data_dir)),
                                    target or scratch_path(spark, "rejected-listings"), "rejected_listings")


def reposted_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return reposts.reposted_cars(numbered_clean(spark, data_dir))


def price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return drivers.price_drivers(clean_rows(spark, data_dir))


def peer_median_at_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's price against the peers that were created before it."""
    return price_timing.peer_median_at_creation(numbered_clean(spark, data_dir))


def rolling_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_timing.rolling_median_price(clean_rows(spark, data_dir))


def monotone_depreciation(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_timing.monotone_depreciation(clean_rows(spark, data_dir))


def model_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listings that lack brand or model, filled from their titles where these leave one car."""
    return titles.model_from_title(numbered_clean(spark, data_dir))


def equipment_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_rows(spark, data_dir)
    return titles.equipment_bundles(
        benchmarks.join_benchmarks(clean, benchmarks.peer_price_percentiles(clean), DEFAULT_RULES.peer_keys))


def competing_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return competition.competing_listings(numbered_clean(spark, data_dir))


def nearest_cheaper_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return competition.nearest_cheaper_cars(numbered_clean(spark, data_dir))


def listing_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    out = scratch_path(spark, "listing-refresh")
    return refresh_listing_tables(spark, table_path(data_dir, LISTINGS_TABLE), out)


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    target = scratch_path(spark, CLEAN_TABLE)
    return tables.materialize_table(spark, numbered_clean(spark, data_dir), target, CLEAN_TABLE)


def clustered_write(spark: SparkSession, data_dir: str) -> DataFrame:
    target = scratch_path(spark, OPPORTUNITIES_TABLE)
    return tables.clustered_write(
        spark,
        numbered_opportunities(spark, data_dir),
        target,
        split_by=["underpriced_flag"],
        order_by=[*DEFAULT_RULES.peer_keys, "listing_id"],
        table=OPPORTUNITIES_TABLE,
    )


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = numbered_clean(spark, data_dir)
    peers = benchmarks.peer_price_percentiles(clean)
    opps = benchmarks.procurement_opportunity_list(clean, peers)
    return quality.require_unique(
        quality.unique_key_check(clean, ["listing_id"], CLEAN_TABLE)
        .unionByName(quality.unique_key_check(peers, list(DEFAULT_RULES.peer_keys), PEERS_TABLE))
        .unionByName(quality.unique_key_check(opps, ["listing_id"], OPPORTUNITIES_TABLE))
    )


def model_level_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return benchmarks.model_level_opportunities(numbered_clean(spark, data_dir))


# --- raw profiling ------------------------------------------------------------------------

def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_numeric(raw_listings_in(spark, data_dir))


def profile_invalid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_invalid_price(raw_listings_in(spark, data_dir))


def profile_invalid_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_invalid_year(raw_listings_in(spark, data_dir))


def profile_invalid_power(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_invalid_power(raw_listings_in(spark, data_dir))


def profile_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_missing_categories(raw_listings_in(spark, data_dir))


def profile_date_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_date_issues(raw_listings_in(spark, data_dir))


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.raw_quality_profile(raw_listings_in(spark, data_dir))


def raw_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.raw_cast_failures(raw_listings_in(spark, data_dir))


def unmapped_label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.unmapped_label_codes(raw_listings_in(spark, data_dir))


def repeated_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.repeated_raw_rows(raw_listings_in(spark, data_dir))


# --- market reports over the clean table ---------------------------------------------------

def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.market_overview(clean_rows(spark, data_dir))


def median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.median_price(clean_rows(spark, data_dir))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_brands(clean_rows(spark, data_dir))


def top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_models(clean_rows(spark, data_dir))


def price_by_vehicle_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_by_vehicle_age(clean_rows(spark, data_dir))


def price_by_mileage_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_by_mileage_band(clean_rows(spark, data_dir))


def damage_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.damage_penalty(clean_rows(spark, data_dir))


def gearbox_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.gearbox_premium(clean_rows(spark, data_dir))


def inventory_speed_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.inventory_speed_share(clean_rows(spark, data_dir))


def slowest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.slowest_models(clean_rows(spark, data_dir))


def fastest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fastest_models(clean_rows(spark, data_dir))


def clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.clean_summary(clean_rows(spark, data_dir))


def brand_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.brand_market_share(clean_rows(spark, data_dir))


def price_by_power_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_by_power_band(clean_rows(spark, data_dir))


def price_by_fuel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_by_fuel_type(clean_rows(spark, data_dir))


def inventory_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.inventory_risk_summary(clean_rows(spark, data_dir))


def abtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.abtest_summary(clean_rows(spark, data_dir))


def daily_listing_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_listing_supply(clean_rows(spark, data_dir))


def segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_cube(clean_rows(spark, data_dir))


# --- reports over the opportunity list -----------------------------------------------------

def flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flag_summary(benchmarks.flagged_price_counts(clean_rows(spark, data_dir)))


def opportunity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.opportunity_totals(benchmarks.flagged_price_counts(clean_rows(spark, data_dir)))


def missing_benchmark_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.missing_benchmark_count(opportunity_rows(spark, data_dir))


def underpriced_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.underpriced_share(benchmarks.flagged_price_counts(clean_rows(spark, data_dir)))


def pricing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.pricing_matrix(opportunity_rows(spark, data_dir))


def brand_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.brand_scorecard(benchmarks.flagged_price_counts(clean_rows(spark, data_dir)))


# --- peer benchmark variants ------------------------------------------------------------------

def peer_percentiles_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return benchmarks.peer_percentiles_rollup(clean_rows(spark, data_dir))


def peer_group_backoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return benchmarks.peer_group_backoff(numbered_clean(spark, data_dir))


def peer_price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return benchmarks.peer_price_rank(numbered_clean(spark, data_dir))


def approx_peer_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return benchmarks.approx_peer_quartiles(clean_rows(spark, data_dir))


def price_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.price_outlier_trimming(clean_rows(spark, data_dir))


def approx_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_median_price(clean_rows(spark, data_dir))


def approx_distinct_listing_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_listing_names(raw_listings_in(spark, data_dir))


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    return imputation.category_imputation(numbered_clean(spark, data_dir))


# --- dashboard model ----------------------------------------------------------------------

def star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = write_star_schema(spark, numbered_opportunities(spark, data_dir), scratch_path(spark, "star-schema"))
    return stored[MODEL_DIMENSION]


# --- locations ----------------------------------------------------------------------------

def geo_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geo_activity(clean_rows(spark, data_dir))


def postal_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.postal_code_coverage(clean_rows(spark, data_dir), postal_areas_in(spark, data_dir))


def state_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_rows(spark, data_dir)
    peers = benchmarks.peer_price_percentiles(clean)
    joined = benchmarks.join_benchmarks(clean, peers, DEFAULT_RULES.peer_keys)
    flagged = joined.withColumn(
        "underpriced_flag", benchmarks.underpriced_flag(joined.price, joined.model_price_p25))
    return geo.state_supply(flagged, postal_areas_in(spark, data_dir))


def coordinate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.coordinate_backfill(numbered_clean(spark, data_dir), postal_areas_in(spark, data_dir))


def geo_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo.geo_clusters(clean_rows(spark, data_dir))


# --- sighting feed ------------------------------------------------------------------------

def _sighting_stream(spark: SparkSession, data_dir: str, label: str, **tables_wanted) -> str:
    """Run the sighting stream over the stored feed to completion; returns its state folder."""
    work = scratch_path(spark, label)
    query = stream_sightings.start_sighting_stream(
        spark, table_path(data_dir, SIGHTINGS_TABLE), f"{work}/state", f"{work}/checkpoint", **tables_wanted)
    stream_listings.run_to_completion(query)
    return f"{work}/state"


def sighting_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed read as a stream, keeping the first delivery of each sighting."""
    return stream_sightings.read_deduplicated(spark, _sighting_stream(spark, data_dir, "sighting-dedup"))


def sightings_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly sightings and distinct ads kept by a stream; late rows update their own hour."""
    root = _sighting_stream(spark, data_dir, "sightings-per-hour", with_hours=True)
    return stream_sightings.read_hourly(spark, root)


def ad_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ad table upserted from the feed read as a stream."""
    return stream_sightings.read_ad_table(spark, _sighting_stream(spark, data_dir, "ad-state", with_ads=True))


def ad_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sightings.ad_price_changes(sightings_in(spark, data_dir))


def ad_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return sightings.ad_durations(sightings_in(spark, data_dir))


def ad_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing periods per ad kept by a stream; late deliveries can merge periods."""
    root = _sighting_stream(spark, data_dir, "ad-sessions", with_sessions=True)
    return stream_sightings.read_sessions(spark, root)


def ad_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated price and status periods per ad kept by a stream; late sightings correct earlier periods."""
    root = _sighting_stream(spark, data_dir, "ad-history", with_history=True)
    return stream_sightings.read_history(spark, root)


def price_drop_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return sightings.price_drop_ads(sightings_in(spark, data_dir))


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_links.listing_price_history(
        numbered_clean(spark, data_dir), listing_ads_in(spark, data_dir), sightings_in(spark, data_dir))


def opportunity_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = numbered_clean(spark, data_dir)
    return ad_links.opportunity_outcomes(clean, benchmarks.procurement_opportunity_list(clean),
                                         listing_ads_in(spark, data_dir), sightings_in(spark, data_dir))


def live_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars still online against their peer benchmark, at the price that their ad shows now."""
    return ad_links.live_opportunities(
        numbered_clean(spark, data_dir), benchmarks.peer_price_percentiles(clean_rows(spark, data_dir)),
        listing_ads_in(spark, data_dir), sightings_in(spark, data_dir))


def time_to_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_links.time_to_removal(
        numbered_clean(spark, data_dir), listing_ads_in(spark, data_dir), sightings_in(spark, data_dir))


def silent_ad_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for ads that fell silent, from the feed read as a stream."""
    work = scratch_path(spark, "silent-ads")
    query = silent_ads.start_silent_ad_alerts(
        spark, table_path(data_dir, SIGHTINGS_TABLE), f"{work}/alerts", f"{work}/checkpoint")
    stream_listings.run_to_completion(query)
    return spark.read.schema("ad_ref string, last_seen timestamp_ntz, alert_at timestamp_ntz").parquet(f"{work}/alerts")


def approx_distinct_ads_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sightings.approx_distinct_ads_per_day(sightings_in(spark, data_dir))


# --- streaming jobs, run to completion over the stored feed ----------------------------------

def streaming_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    work = scratch_path(spark, "stream-clean")
    query = stream_listings.start_clean_listing_stream(
        spark, table_path(data_dir, LISTINGS_TABLE), f"{work}/sink", f"{work}/checkpoint")
    stream_listings.run_to_completion(query)
    return spark.read.parquet(f"{work}/sink")


def streaming_brand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = scratch_path(spark, "stream-brands")
    query = stream_listings.start_brand_count_stream(
        spark, table_path(data_dir, LISTINGS_TABLE), f"{work}/table", f"{work}/checkpoint")
    stream_listings.run_to_completion(query)
    return stream_listings.read_brand_counts(spark, f"{work}/table")


def streaming_underpriced_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = scratch_path(spark, "stream-alerts")
    peers = tables.materialize_table(
        spark, benchmarks.peer_price_percentiles(clean_rows(spark, data_dir)), f"{work}/peers", PEERS_TABLE)
    query = stream_listings.start_underpriced_alert_stream(
        spark, table_path(data_dir, LISTINGS_TABLE), peers, f"{work}/alerts", f"{work}/checkpoint",
        peer_rows=peers.count())
    stream_listings.run_to_completion(query)
    return spark.read.parquet(f"{work}/alerts")


# --- learned models ------------------------------------------------------------------------

def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.price_model(numbered_clean(spark, data_dir))


def slow_mover_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return learning.slow_mover_classifier(numbered_clean(spark, data_dir))


def model_underpriced_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = numbered_clean(spark, data_dir)
    return learning.model_underpriced_flag(clean, learning.price_model(clean))


# --- single steps of the cleaning and scoring ------------------------------------------------

def _typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.type_raw_listings(raw_listings_in(spark, data_dir))


def safe_cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.safe_cast_columns(raw_listings_in(spark, data_dir))


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.trimmed_text_columns(raw_listings_in(spark, data_dir))


def filter_valid_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_valid_ranges(_typed(spark, data_dir))


def filter_valid_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_valid_dates(_typed(spark, data_dir))


def standardize_gearbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.standardized_labels(_typed(spark, data_dir), "gearbox_raw", DEFAULT_RULES.gearbox_labels)


def standardize_fuel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.standardized_labels(_typed(spark, data_dir), "fuel_type_raw", DEFAULT_RULES.fuel_labels)


def standardize_damage_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.standardized_labels(_typed(spark, data_dir), "damage_status_raw", DEFAULT_RULES.damage_labels)


def assign_listing_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return numbered_clean(spark, data_dir).select(
        "listing_id", "date_crawled", "name", "price", "registration_year", "postal_code")


def listing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = _typed(spark, data_dir).where("date_created IS NOT NULL AND last_seen IS NOT NULL")
    return typed.select("date_created", "last_seen",
                        cleaning.listing_days(typed.date_created, typed.last_seen).alias("listing_days"))


def vehicle_age(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = _typed(spark, data_dir).where("registration_year IS NOT NULL")
    return typed.select("registration_year",
                        (F.lit(DEFAULT_RULES.reference_year) - typed.registration_year).alias("vehicle_age"))


def mileage_band(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = _typed(spark, data_dir)
    return typed.select("kilometer", cleaning.mileage_band(typed.kilometer).alias("mileage_band"),
                        cleaning.mileage_band_sort(typed.kilometer).alias("mileage_band_sort"))


def power_band(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = _typed(spark, data_dir).where("power_ps IS NOT NULL")
    return typed.select("power_ps", cleaning.power_band(typed.power_ps).alias("power_band"))


def inventory_speed_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(spark, data_dir).select("listing_days", "inventory_speed_segment")


def inventory_risk_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(spark, data_dir).select("listing_days", "kilometer", "inventory_risk_segment")


def attach_peer_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    return numbered_opportunities(spark, data_dir).select(
        "listing_id", "brand", "model", "registration_year", "price", *benchmarks.BENCHMARK_COLUMNS)


def underpriced_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return numbered_opportunities(spark, data_dir).select("listing_id", "underpriced_flag")


def discount_to_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return numbered_opportunities(spark, data_dir).select(
        "listing_id", "price", "model_price_median", "discount_to_median_percent")


def brand_model_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return numbered_opportunities(spark, data_dir).select("listing_id", "brand", "model", "brand_model_key")
