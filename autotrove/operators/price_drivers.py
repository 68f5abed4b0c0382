"""What each vehicle attribute adds to the asking price, among cars of the same model."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = ("vehicle_age", "kilometer", "power_ps", "automatic", "diesel", "damaged")

# Smallest eigenvalue of the attributes' correlation matrix that still counts as a unique fit.
LEAST_EIGENVALUE = 1e-10


def price_drivers(clean: DataFrame) -> DataFrame:
    """Least-squares effects of six attributes on ln(price), with a constant for each brand and model.

    A constant for each group is the same as fitting deviations from the
    group's means.  Their sums of products come from one aggregation (a
    covariance for each pair of columns and group), so only 28 sums reach the
    driver, however many rows or models there are.
    """
    known = (F.col("brand").isNotNull() & F.col("model").isNotNull() & F.col("kilometer").isNotNull()
             & F.col("gearbox").isin("Manual", "Automatic") & F.col("fuel_type").isin("Petrol", "Diesel")
             & F.col("damage_status").isin("Damaged", "No Damage"))
    rows = clean.where(known).select(
        "brand", "model",
        F.col("vehicle_age").cast("double").alias("vehicle_age"),
        (F.col("kilometer") / 10000).alias("kilometer"),
        (F.col("power_ps") / 10).alias("power_ps"),
        (F.col("gearbox") == "Automatic").cast("double").alias("automatic"),
        (F.col("fuel_type") == "Diesel").cast("double").alias("diesel"),
        (F.col("damage_status") == "Damaged").cast("double").alias("damaged"),
        F.log(F.col("price").cast("double")).alias("log_price"),
    )
    names = [*ATTRIBUTES, "log_price"]
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    groups = rows.groupBy("brand", "model").agg(
        F.count(F.lit(1)).alias("n"), *[F.covar_pop(names[i], names[j]).alias(f"c{i}_{j}") for i, j in pairs])
    sums = groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                      *[F.coalesce(F.sum(F.col("n") * F.col(f"c{i}_{j}")), F.lit(0.0)).alias(f"c{i}_{j}")
                        for i, j in pairs]).first()
    products = np.zeros((len(names), len(names)))
    for i, j in pairs:
        products[i, j] = products[j, i] = sums[f"c{i}_{j}"]
    effects = _solve(products[:-1, :-1], products[:-1, -1])
    return clean.sparkSession.createDataFrame(
        [(name, effect, None if effect is None else math.expm1(effect) * 100, sums["n"])
         for name, effect in zip(ATTRIBUTES, effects)],
        "attribute string, coefficient double, price_effect_percent double, listings_used bigint")


def _solve(products: np.ndarray, with_price: np.ndarray) -> list[float | None]:
    """The coefficients, or None for each when the rows don't determine them."""
    scale = np.sqrt(np.diag(products))
    if scale.min() == 0:
        return [None] * len(scale)
    correlations = products / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlations)[0] < LEAST_EIGENVALUE:
        return [None] * len(scale)
    return [float(x) for x in np.linalg.solve(correlations, with_price / scale) / scale]
