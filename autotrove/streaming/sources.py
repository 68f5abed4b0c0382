"""Streaming readers with declared schemas (a stream never infers its schema)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from autotrove.schemas import RAW_LISTING_COLUMNS, RAW_LISTING_SCHEMA, SIGHTING_SCHEMA
from autotrove.sources.listings import CSV_OPTIONS


def stream_path(spark: SparkSession, path: str) -> str:
    """File streams watch folders or globs; a single file becomes a one-file glob."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_raw_listing_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                            fmt: str = "parquet") -> DataFrame:
    """Raw listing files as they arrive, as the 21 declared text columns."""
    reader = spark.readStream.schema(RAW_LISTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        df = reader.options(**CSV_OPTIONS).csv(stream_path(spark, source))
    else:
        df = reader.parquet(stream_path(spark, source))
    return df.select(*RAW_LISTING_COLUMNS)


def read_sighting_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(SIGHTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, source))
