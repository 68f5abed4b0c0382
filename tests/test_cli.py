"""The command-line entry point and the catalog-table input."""

import os

import pytest

from autotrove.__main__ import main
from autotrove.sources.listings import read_raw_listings
from autotrove.sources.tables import read_current


def test_job_command_stores_the_result(spark, sf001, out_dir):
    target = os.path.join(out_dir, "top_brands")
    assert main(["job", "top_brands", "--data", sf001, "--out", target]) == 0
    stored = read_current(spark, target, "top_brands")
    assert stored.count() == 10
    assert stored.columns == ["brand", "total_listings", "average_price", "average_listing_days"]


def test_unknown_job_is_rejected(spark):
    with pytest.raises(SystemExit):
        main(["job", "no_such_job", "--data", "x", "--out", "y"])


def test_raw_listings_from_a_catalog_table(spark, odd_dir):
    parquet = read_raw_listings(spark, os.path.join(odd_dir, "car_listings.parquet"))
    parquet.createOrReplaceTempView("raw_listing_view")
    table = read_raw_listings(spark, "raw_listing_view", fmt="table")
    assert table.schema == parquet.schema
    assert table.count() == parquet.count()
