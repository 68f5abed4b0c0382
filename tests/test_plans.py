"""Physical-plan properties: pruning to the scan, no Python in the hot path, two-step percentiles."""

import re

from autotrove.operators import benchmarks, reports
from autotrove.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df, mode="formatted"):
    jvm = df.sparkSession.sparkContext._jvm
    explain_mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString(mode)
    return df._jdf.queryExecution().explainString(explain_mode)


def test_report_reads_only_the_columns_it_needs(spark, sf001):
    plan = _plan(jobs.market_overview(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    read = {field.split(":")[0] for field in schema.split(",")}
    assert read == {"price", "yearOfRegistration", "powerPS", "kilometer", "dateCreated", "lastSeen"}


def test_sql_expressible_jobs_stay_in_the_jvm(spark, sf001):
    for job in (jobs.clean_listings, jobs.procurement_opportunity_list, jobs.raw_quality_profile,
                jobs.brand_scorecard, jobs.ad_state_upsert, jobs.segment_cube):
        plan = _plan(job(spark, sf001))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_quartiles_aggregate_price_counts_before_the_group(spark, sf001):
    plan = _plan(benchmarks.peer_price_percentiles(jobs.clean_rows(spark, sf001)), "simple")
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    by_price = [e for e in exchanges if "price_cents" in e or "_groupingexpression" in e]
    by_group = [e for e in exchanges if e not in by_price and "registration_year" in e]
    assert by_price and by_group


def test_opportunity_list_has_one_benchmark_join(spark, sf001):
    opps = benchmarks.procurement_opportunity_list(jobs.clean_rows(spark, sf001))
    logical = opps._jdf.queryExecution().optimizedPlan().toString()
    assert logical.count("Join LeftOuter") == 1


def test_median_has_no_row_level_global_buffer(spark, sf001):
    plan = _plan(reports.median_price(jobs.clean_rows(spark, sf001)), "simple")
    # The single-group percentile only sees one row per distinct price.
    assert "Exchange hashpartitioning" in plan


def test_flag_reports_scan_the_raw_listings_once(spark, sf001):
    for job in (jobs.flag_summary, jobs.opportunity_totals, jobs.underpriced_share, jobs.brand_scorecard):
        assert _plan(job(spark, sf001), "simple").count("Scan parquet") == 1, job.__name__
