"""Star schema for the dashboard: the opportunity list as a fact table plus two dimensions.

All three tables are written as one version and committed together, so the
dashboard never sees a fact table whose keys are missing from a dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autotrove.sources.tables import read_current, write_version

FACT_TABLE = "fact_procurement_opportunity"
MODEL_DIMENSION = "dim_model"
MILEAGE_DIMENSION = "dim_mileage_band"


def model_dimension(opportunities: DataFrame) -> DataFrame:
    """One row per brand_model_key with its brand and model (NULL parts stay NULL)."""
    best = opportunities.groupBy("brand_model_key").agg(F.min(F.struct("brand", "model")).alias("m"))
    return best.select("brand_model_key", "m.brand", "m.model")


def mileage_dimension(opportunities: DataFrame) -> DataFrame:
    """One row per mileage_band_sort with its band label."""
    return opportunities.groupBy("mileage_band_sort").agg(F.min("mileage_band").alias("mileage_band"))


def _check_keys(stored: dict[str, DataFrame]) -> None:
    fact = stored[FACT_TABLE]
    for dim, key in ((MODEL_DIMENSION, "brand_model_key"), (MILEAGE_DIMENSION, "mileage_band_sort")):
        orphans = fact.select(key).join(stored[dim].select(key), key, "left_anti").limit(1).count()
        if orphans:
            raise ValueError(f"fact keys missing from {dim}")


def write_star_schema(spark: SparkSession, opportunities: DataFrame, target: str) -> dict[str, DataFrame]:
    """Write fact and dimension tables under ``target`` and return them as stored."""
    tables = {
        FACT_TABLE: opportunities,
        MODEL_DIMENSION: model_dimension(opportunities),
        MILEAGE_DIMENSION: mileage_dimension(opportunities),
    }
    write_version(spark, target, tables, checks=_check_keys)
    return {name: read_current(spark, target, name) for name in tables}


MODEL_DIMENSION_SQL = "SELECT DISTINCT brand_model_key, brand, model FROM opps"
