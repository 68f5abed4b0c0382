"""Each job against its standalone reference SQL, on the sf0.01 tables and the odd-rows copy."""

import pytest

from autotrove.operators import ad_links, benchmarks, cleaning, geo, imputation, profiling, reports, sightings
from autotrove.plans import jobs, star_schema
from sqlcheck import assert_same

clean_sql = cleaning.with_clean
opps_sql = benchmarks.with_opportunities

CASES = {
    "clean_listings": (jobs.clean_listings, cleaning.CLEAN_LISTINGS_SQL),
    "peer_price_percentiles": (jobs.peer_price_percentiles, clean_sql(benchmarks.PEER_PRICE_PERCENTILES_SQL)),
    "procurement_opportunity_list": (jobs.procurement_opportunity_list, benchmarks.OPPORTUNITY_LIST_SQL),
    "model_level_opportunities": (jobs.model_level_opportunities, benchmarks.MODEL_LEVEL_OPPORTUNITIES_SQL),
    "peer_percentiles_rollup": (jobs.peer_percentiles_rollup, clean_sql(benchmarks.PEER_PERCENTILES_ROLLUP_SQL)),
    "peer_price_rank": (jobs.peer_price_rank, clean_sql(benchmarks.PEER_PRICE_RANK_SQL, numbered=True)),
    "raw_quality_profile": (jobs.raw_quality_profile, profiling.PROFILING_SQL["raw_quality_profile"]),
    "profile_numeric": (jobs.profile_numeric, profiling.PROFILING_SQL["profile_numeric"]),
    "repeated_raw_rows": (jobs.repeated_raw_rows, profiling.PROFILING_SQL["repeated_raw_rows"]),
    "segment_cube": (jobs.segment_cube, clean_sql(reports.CLEAN_REPORT_SQL["segment_cube"])),
    "top_models": (jobs.top_models, clean_sql(reports.CLEAN_REPORT_SQL["top_models"])),
    "median_price": (jobs.median_price, clean_sql(reports.CLEAN_REPORT_SQL["median_price"])),
    "brand_scorecard": (jobs.brand_scorecard, opps_sql(reports.OPPORTUNITY_REPORT_SQL["brand_scorecard"])),
    "pricing_matrix": (jobs.pricing_matrix, opps_sql(reports.OPPORTUNITY_REPORT_SQL["pricing_matrix"])),
    "state_supply": (jobs.state_supply, opps_sql(geo.STATE_SUPPLY_SQL)),
    "coordinate_backfill": (jobs.coordinate_backfill, clean_sql(geo.COORDINATE_BACKFILL_SQL, numbered=True)),
    "category_imputation": (jobs.category_imputation,
                            clean_sql(imputation.CATEGORY_IMPUTATION_SQL, numbered=True)),
    "star_schema": (jobs.star_schema, opps_sql(star_schema.MODEL_DIMENSION_SQL)),
    "sighting_dedup": (jobs.sighting_dedup, sightings.SIGHTING_DEDUP_SQL),
    "ad_state_upsert": (jobs.ad_state_upsert, sightings.AD_STATE_SQL),
    "ad_price_changes": (jobs.ad_price_changes, sightings.AD_PRICE_CHANGES_SQL),
    "ad_sessions": (jobs.ad_sessions, sightings.AD_SESSIONS_SQL),
    "price_drop_ads": (jobs.price_drop_ads, sightings.PRICE_DROP_ADS_SQL),
    "listing_price_history": (jobs.listing_price_history, clean_sql(ad_links.LISTING_PRICE_HISTORY_SQL, numbered=True)),
    "opportunity_outcomes": (jobs.opportunity_outcomes, opps_sql(ad_links.OPPORTUNITY_OUTCOMES_SQL, numbered=True)),
    "time_to_removal": (jobs.time_to_removal, clean_sql(ad_links.TIME_TO_REMOVAL_SQL, numbered=True)),
    "sightings_per_hour": (jobs.sightings_per_hour, sightings.SIGHTINGS_PER_HOUR_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("name", ["clean_listings", "procurement_opportunity_list", "raw_quality_profile",
                                  "ad_price_changes", "listing_price_history", "opportunity_outcomes",
                                  "time_to_removal"])
def test_job_matches_reference_sql_at_sf001(spark, sf001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf001), sf001, sql)
