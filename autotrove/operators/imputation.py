"""Filling missing vehicle attributes from the most common value of the same brand and model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autotrove.rules import DEFAULT_RULES, Rules

# Largest mode table (one row per brand/model pair) that is broadcast.
BROADCAST_MODE_LIMIT = 1_000_000


def _missing(column: str, rules: Rules) -> Column:
    c = F.col(column)
    return c.isNull() if column == "vehicle_type" else (c.isNull() | (c == rules.unknown_label))


IMPUTED_COLUMNS = ("vehicle_type", "gearbox", "fuel_type")


def category_modes(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Most frequent known value of each imputed column per (brand, model).

    The three columns are unpivoted into one (column, value) stream, counted
    per group and value with map-side combining, and reduced to the top value
    (ties to the smallest value in binary order); no per-listing window runs.
    """
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 F.when(~_missing(c, rules), F.col(c)).alias("value"))
        for c in IMPUTED_COLUMNS
    ])
    values = (
        clean.where(F.col("brand").isNotNull() & F.col("model").isNotNull())
        .select("brand", "model", F.inline(pairs))
        .where(F.col("value").isNotNull())
    )
    counts = values.groupBy("brand", "model", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("brand", "model", "column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value"))).alias("top"))
    return best.groupBy("brand", "model").pivot("column_name", list(IMPUTED_COLUMNS)).agg(
        F.first(F.col("top.value")))


def category_imputation(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    modes = category_modes(clean, rules).select(
        "brand", "model", *[F.col(c).alias(f"{c}_mode") for c in IMPUTED_COLUMNS])
    if modes.count() <= BROADCAST_MODE_LIMIT:
        modes = F.broadcast(modes)
    joined = clean.select("listing_id", "brand", "model", *IMPUTED_COLUMNS).join(
        modes, ["brand", "model"], "left")
    filled = {
        c: F.when(_missing(c, rules) & F.col(f"{c}_mode").isNotNull(), F.col(f"{c}_mode")).otherwise(F.col(c))
        for c in IMPUTED_COLUMNS
    }
    imputed = sum(
        (F.when(_missing(c, rules) & F.col(f"{c}_mode").isNotNull(), 1).otherwise(0) for c in IMPUTED_COLUMNS),
        F.lit(0),
    )
    return joined.select("listing_id", *[filled[c].alias(c) for c in IMPUTED_COLUMNS],
                         imputed.cast("int").alias("imputed_columns"))


def _mode_sql(column: str, missing_sql: str) -> str:
    return f"""(SELECT brand, model, {column} AS mode FROM (
    SELECT brand, model, {column}, count(*) AS n FROM clean
    WHERE brand IS NOT NULL AND model IS NOT NULL AND NOT ({missing_sql})
    GROUP BY brand, model, {column}) t
  QUALIFY row_number() OVER (PARTITION BY brand, model ORDER BY n DESC, {column}) = 1)"""


_VT_MISSING = "vehicle_type IS NULL"
_GB_MISSING = "gearbox IS NULL OR gearbox = 'Unknown'"
_FT_MISSING = "fuel_type IS NULL OR fuel_type = 'Unknown'"

CATEGORY_IMPUTATION_SQL = f"""SELECT c.listing_id,
  CASE WHEN ({_VT_MISSING.replace('vehicle_type', 'c.vehicle_type')}) AND v.mode IS NOT NULL THEN v.mode
       ELSE c.vehicle_type END AS vehicle_type,
  CASE WHEN ({_GB_MISSING.replace('gearbox', 'c.gearbox')}) AND g.mode IS NOT NULL THEN g.mode
       ELSE c.gearbox END AS gearbox,
  CASE WHEN ({_FT_MISSING.replace('fuel_type', 'c.fuel_type')}) AND f.mode IS NOT NULL THEN f.mode
       ELSE c.fuel_type END AS fuel_type,
  CAST((CASE WHEN ({_VT_MISSING.replace('vehicle_type', 'c.vehicle_type')}) AND v.mode IS NOT NULL THEN 1 ELSE 0 END)
     + (CASE WHEN ({_GB_MISSING.replace('gearbox', 'c.gearbox')}) AND g.mode IS NOT NULL THEN 1 ELSE 0 END)
     + (CASE WHEN ({_FT_MISSING.replace('fuel_type', 'c.fuel_type')}) AND f.mode IS NOT NULL THEN 1 ELSE 0 END)
    AS INTEGER) AS imputed_columns
FROM clean c
LEFT JOIN {_mode_sql('vehicle_type', _VT_MISSING)} v ON c.brand = v.brand AND c.model = v.model
LEFT JOIN {_mode_sql('gearbox', _GB_MISSING)} g ON c.brand = g.brand AND c.model = g.model
LEFT JOIN {_mode_sql('fuel_type', _FT_MISSING)} f ON c.brand = f.brand AND c.model = f.model"""
