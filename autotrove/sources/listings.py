"""Readers of the marketplace inputs: the raw scrape, the sighting feed and postal areas.

Every reader declares its schema instead of inferring it, and selects the
columns by name, so a file with extra columns or another column order still
yields the declared shape, and Parquet scans read only the needed columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autotrove.schemas import (
    LISTING_AD_SCHEMA,
    POSTAL_AREA_SCHEMA,
    RAW_LISTING_SCHEMA,
    SIGHTING_SCHEMA,
)

LISTINGS_TABLE = "car_listings"
SIGHTINGS_TABLE = "listing_sightings"
LISTING_ADS_TABLE = "listing_ads"
POSTAL_AREAS_TABLE = "postal_areas"


# Reading options of headered CSV files: quotes are doubled inside quoted fields, which may span lines.  An empty
# field is NULL and a quoted empty one the empty string; a null marker that no text contains keeps them apart.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "nullValue": "\u0000", "emptyValue": ""}


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_listings(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Read the 21 raw listing columns as text, unchanged.

    ``fmt`` is ``"parquet"`` (a file or folder), ``"csv"`` (headered files
    with their columns in any order, but the same in each; see ``CSV_OPTIONS``) or ``"table"`` (a catalog
    table name; typed columns are written out as text).
    """
    if fmt == "table":
        df = spark.read.table(source)
    elif fmt == "csv":
        header = spark.read.options(**CSV_OPTIONS).csv(source).schema
        # Spark takes columns by their place; a file whose header differs from the first one's fails instead.
        df = spark.read.options(**CSV_OPTIONS, enforceSchema=False).schema(header).csv(source)
    elif fmt == "parquet":
        df = spark.read.schema(RAW_LISTING_SCHEMA).parquet(source)
    else:
        raise ValueError(f"unknown raw listing format: {fmt}")
    return _conform(df, RAW_LISTING_SCHEMA)


def read_sightings(spark: SparkSession, source: str) -> DataFrame:
    """Read the crawler's sighting feed with its declared schema."""
    return _conform(spark.read.parquet(source), SIGHTING_SCHEMA)


def read_listing_ads(spark: SparkSession, source: str) -> DataFrame:
    """Read the links from ads to scraped listings with their declared schema."""
    return _conform(spark.read.parquet(source), LISTING_AD_SCHEMA)


def read_postal_areas(spark: SparkSession, source: str) -> DataFrame:
    """Read the postal-area dimension with its declared schema."""
    return _conform(spark.read.parquet(source), POSTAL_AREA_SCHEMA)


def table_path(data_dir: str, table: str) -> str:
    """Location of one input table inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def raw_listings_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_listings(spark, table_path(data_dir, LISTINGS_TABLE))


def sightings_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sightings(spark, table_path(data_dir, SIGHTINGS_TABLE))


def listing_ads_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listing_ads(spark, table_path(data_dir, LISTING_ADS_TABLE))


def postal_areas_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_postal_areas(spark, table_path(data_dir, POSTAL_AREAS_TABLE))
