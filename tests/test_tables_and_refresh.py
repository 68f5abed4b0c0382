"""Stored tables: atomic versions, idempotent reruns, key checks, clustered layout, CSV input."""

import os

import pytest
from pyspark.sql import functions as F

from autotrove.operators.quality import DuplicateKeyError, require_unique, unique_key_check
from autotrove.plans import incremental
from autotrove.plans.incremental import merge_delivery
from autotrove.plans.refresh import (
    CLEAN_TABLE,
    OPPORTUNITIES_TABLE,
    PEERS_TABLE,
    refresh_listing_tables,
    stored_table,
)
from autotrove.schemas import RAW_LISTING_COLUMNS
from autotrove.sources import tables
from autotrove.sources.listings import read_raw_listings


def test_refresh_is_idempotent_and_tables_agree(spark, sf001, out_dir):
    raw = os.path.join(sf001, "car_listings.parquet")
    first = {r.table_name: r.row_count for r in refresh_listing_tables(spark, raw, out_dir).collect()}
    snapshot = {t: sorted(map(tuple, stored_table(spark, out_dir, t).collect())) for t in
                (CLEAN_TABLE, PEERS_TABLE)}
    second = {r.table_name: r.row_count for r in refresh_listing_tables(spark, raw, out_dir).collect()}
    assert first == second
    assert first[CLEAN_TABLE] == first[OPPORTUNITIES_TABLE]
    for t, rows in snapshot.items():
        assert sorted(map(tuple, stored_table(spark, out_dir, t).collect())) == rows


def test_uncommitted_version_stays_invisible(spark, out_dir):
    df = spark.range(5).withColumnRenamed("id", "listing_id")
    tables.materialize_table(spark, df, out_dir, "t")
    # A writer that dies after writing but before committing leaves no visible change.
    spark.range(100).write.parquet(tables.version_path(out_dir, tables.new_version(), "t"))
    assert tables.read_current(spark, out_dir, "t").count() == 5
    assert tables.materialize_table(spark, df, out_dir, "t").count() == 5


def test_duplicate_keys_fail_the_check(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d"), (2, "e")], "k int, v string")
    row = unique_key_check(df, ["k"], "t").first()
    assert (row.total_rows, row.distinct_keys, row.duplicate_keys) == (5, 3, 2)
    with pytest.raises(DuplicateKeyError):
        require_unique(unique_key_check(df, ["k"], "t"))


def test_clustered_write_splits_by_flag(spark, out_dir):
    df = spark.createDataFrame([(i, "A" if i % 3 else "B", f"b{i % 4}") for i in range(60)],
                               "listing_id int, underpriced_flag string, brand string")
    stored = tables.clustered_write(spark, df, out_dir, ["underpriced_flag"], ["brand", "listing_id"])
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, df.collect()))
    version = tables.current_version(spark, out_dir)
    folders = os.listdir(tables.version_path(out_dir, version, "data"))
    assert {"underpriced_flag=A", "underpriced_flag=B"} <= set(folders)
    plan = stored.where(F.col("underpriced_flag") == "B")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(underpriced_flag" in plan


def test_csv_input_reads_declared_text_columns(spark, odd_dir, out_dir):
    parquet = read_raw_listings(spark, os.path.join(odd_dir, "car_listings.parquet"))
    csv_dir = os.path.join(out_dir, "csv")
    parquet.write.option("header", True).option("emptyValue", "").csv(csv_dir)
    csv = read_raw_listings(spark, csv_dir, fmt="csv")
    assert csv.schema == parquet.schema
    assert csv.count() == parquet.count()
    got = csv.where(F.col("price") == "2147483647").count()
    assert got == parquet.where(F.col("price") == "2147483647").count()


def test_catalog_table_is_replaced_by_repointing_its_location(spark, out_dir):
    name = "autotrove_test_listings"
    first = tables.materialize_catalog_table(spark, spark.range(3), name, out_dir)
    assert first.count() == 3
    second = tables.materialize_catalog_table(spark, spark.range(7), name, out_dir)
    assert second.count() == 7
    assert spark.read.table(name).count() == 7
    spark.sql(f"DROP TABLE {name}")


def test_csv_fields_are_read_exactly(spark, out_dir):
    """Doubled quotes, a line break, NULL apart from the empty string, and columns in another order."""
    columns = RAW_LISTING_COLUMNS[::-1]
    fields = {"name": '"Golf ""GTI""\ntop"', "price": '""', "model": ""}
    path = os.path.join(out_dir, "listings.csv")
    with open(path, "w") as out:
        out.write(",".join(columns) + "\n" + ",".join(fields.get(c, "x") for c in columns) + "\n")
    rows = read_raw_listings(spark, path, "csv").select("name", "price", "model", "brand").collect()
    assert [tuple(r) for r in rows] == [('Golf "GTI"\ntop', "", None, "x")]


def test_merging_a_delivery_twice_equals_merging_it_once(spark, odd_dir, sf001, out_dir):
    refresh_listing_tables(spark, os.path.join(odd_dir, "car_listings.parquet"), out_dir)
    delivery = read_raw_listings(spark, os.path.join(sf001, "car_listings.parquet")).where("brand = 'opel'")
    once = merge_delivery(spark, out_dir, delivery, "opel").collect()
    version = tables.current_version(spark, out_dir)
    assert merge_delivery(spark, out_dir, delivery, "opel").collect() == once
    assert tables.current_version(spark, out_dir) == version
    assert os.listdir(os.path.join(out_dir, "staging")) == []


def test_merge_lays_out_the_list_from_stored_quartiles(spark, odd_dir, sf001, out_dir, monkeypatch):
    refresh_listing_tables(spark, os.path.join(odd_dir, "car_listings.parquet"), out_dir)
    delivery = read_raw_listings(spark, os.path.join(sf001, "car_listings.parquet")).where("brand = 'opel'")
    plans = []

    def layout(df, *keys):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return tables.clustered_layout(df, *keys)

    monkeypatch.setattr(incremental, "clustered_layout", layout)
    merge_delivery(spark, out_dir, delivery, "opel")
    assert len(plans) == 1 and "percentile(" not in plans[0]


def test_last_commit_is_current_and_a_stale_base_is_refused(spark, out_dir):
    started_first, started_later = tables.new_version(), tables.new_version()
    tables.commit_version(spark, out_dir, started_later)
    tables.commit_version(spark, out_dir, started_first)
    assert tables.current_version(spark, out_dir) == started_first
    with pytest.raises(tables.StaleBaseError):
        tables.commit_version(spark, out_dir, tables.new_version(), base=1)
    assert tables.current_version(spark, out_dir) == started_first


def test_repeated_key_keeps_the_earlier_table(spark, out_dir):
    good, bad = spark.range(3), spark.range(3).union(spark.range(1))
    tables.keyed_table(spark, good, out_dir, "t", ["id"])
    with pytest.raises(DuplicateKeyError):
        tables.keyed_table(spark, bad, out_dir, "t", ["id"])
    assert tables.read_current(spark, out_dir, "t").count() == 3
