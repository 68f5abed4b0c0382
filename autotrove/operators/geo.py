"""Location reports: grid activity, postal-area coverage, state supply, coordinate back-fill.

Listings are joined to the postal-area dimension on the postal code read as an
integer (scraped codes lose their leading zero).  The dimension is reduced to
one row per integer code; adaptive execution broadcasts it when its measured
size allows, and otherwise splits the partitions of crowded codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autotrove.functions.casts import to_integer
from autotrove.operators.reports import grouped_measures, standard_measures


def areas_by_code(areas: DataFrame) -> DataFrame:
    """One row per integer postal code (the lowest text code wins a collision)."""
    keyed = areas.select(to_integer(F.col("postal_code")).alias("area_code"), "postal_code",
                         "state_code", "latitude", "longitude")
    best = keyed.where(F.col("area_code").isNotNull()).groupBy("area_code").agg(
        F.min(F.struct("postal_code", "state_code", "latitude", "longitude")).alias("a"))
    return best.select("area_code", "a.state_code", F.col("a.latitude").alias("area_latitude"),
                       F.col("a.longitude").alias("area_longitude"))


def join_areas(listings: DataFrame, areas: DataFrame) -> DataFrame:
    """Left join listings to their postal area on the integer code."""
    dim = areas_by_code(areas)
    return listings.join(dim, listings.postal_code == dim.area_code, "left")


def geo_activity(clean: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Standard measures per grid cell of ``cell_degrees``; rows without coordinates skipped."""
    located = clean.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    cells = located.select(
        F.floor(F.col("latitude") / F.lit(cell_degrees)).cast("bigint").alias("lat_cell"),
        F.floor(F.col("longitude") / F.lit(cell_degrees)).cast("bigint").alias("lon_cell"),
        "price", "listing_days",
    )
    return grouped_measures(cells, "lat_cell", "lon_cell")


def postal_code_coverage(clean: DataFrame, areas: DataFrame) -> DataFrame:
    """One row: listings, listings with a postal code, matched listings and distinct unmatched codes."""
    joined = join_areas(clean.select("postal_code"), areas)
    unmatched = F.when(F.col("postal_code").isNotNull() & F.col("area_code").isNull(), F.col("postal_code"))
    return joined.agg(
        F.count(F.lit(1)).alias("total_listings"),
        F.count("postal_code").alias("with_postal_code"),
        F.count("area_code").alias("matched_listings"),
        F.count_distinct(unmatched).alias("distinct_unmatched_codes"),
    )


def state_supply(opportunities: DataFrame, areas: DataFrame,
                 underpriced_label: str = "Underpriced Opportunity") -> DataFrame:
    """Standard measures and underpriced count per state; unmatched listings form the NULL state.

    ``opportunities`` are flagged listing rows that still carry ``postal_code``.
    """
    joined = join_areas(opportunities, areas)
    flagged = F.when(F.col("underpriced_flag") == underpriced_label, 1).otherwise(0)
    return joined.groupBy("state_code").agg(
        *standard_measures(), F.sum(flagged).cast("bigint").alias("underpriced_count"))


def coordinate_backfill(clean: DataFrame, areas: DataFrame) -> DataFrame:
    """Each listing's own coordinates, else its postal area's centroid, with the source used."""
    joined = join_areas(clean.select("listing_id", "postal_code", "latitude", "longitude"), areas)
    own = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    area = F.col("area_latitude").isNotNull() & F.col("area_longitude").isNotNull()
    return joined.select(
        "listing_id",
        F.when(own, F.col("latitude")).when(area, F.col("area_latitude")).alias("latitude"),
        F.when(own, F.col("longitude")).when(area, F.col("area_longitude")).alias("longitude"),
        F.when(own, "listing").when(area, "postal_area").otherwise("none").alias("coordinate_source"),
    )


def geo_clusters(clean: DataFrame, regions: int = 12, seed: int = 7) -> DataFrame:
    """Cluster located listings into market regions with k-means; supply and prices per region.

    K-means runs distributed in Spark ML over the two coordinates; each region
    reports its centre, listing count, mean price, mean listing days and the
    mean distance (in degrees) of its listings to the centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    located = clean.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    points = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(located)
    model = KMeans(k=regions, seed=seed, featuresCol="features", predictionCol="region").fit(points)
    centres = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    centre_df = points.sparkSession.createDataFrame(
        centres, "region int, centre_latitude double, centre_longitude double")
    assigned = model.transform(points).join(F.broadcast(centre_df), "region")
    distance = F.sqrt((F.col("latitude") - F.col("centre_latitude")) ** 2
                      + (F.col("longitude") - F.col("centre_longitude")) ** 2)
    return assigned.groupBy("region", "centre_latitude", "centre_longitude").agg(
        *standard_measures(), F.avg(distance).alias("mean_distance_degrees"))


GEO_ACTIVITY_SQL = """SELECT CAST(floor(latitude / 1.0) AS BIGINT) AS lat_cell,
  CAST(floor(longitude / 1.0) AS BIGINT) AS lon_cell, count(*) AS total_listings,
  CAST(sum(price) AS DOUBLE) / count(price) AS average_price,
  CAST(sum(listing_days) AS DOUBLE) / count(listing_days) AS average_listing_days
FROM clean WHERE latitude IS NOT NULL AND longitude IS NOT NULL
GROUP BY lat_cell, lon_cell"""

_AREAS_SQL = """(SELECT TRY_CAST(trim(postal_code, ' ') AS INTEGER) AS area_code,
    arg_min(state_code, postal_code) AS state_code,
    arg_min(latitude, postal_code) AS area_latitude, arg_min(longitude, postal_code) AS area_longitude
  FROM postal_areas WHERE regexp_matches(trim(postal_code, ' '), '^[+-]?[0-9]+$')
  GROUP BY TRY_CAST(trim(postal_code, ' ') AS INTEGER))"""

POSTAL_CODE_COVERAGE_SQL = f"""SELECT count(*) AS total_listings, count(c.postal_code) AS with_postal_code,
  count(a.area_code) AS matched_listings,
  count(DISTINCT CASE WHEN c.postal_code IS NOT NULL AND a.area_code IS NULL THEN c.postal_code END)
    AS distinct_unmatched_codes
FROM clean c LEFT JOIN {_AREAS_SQL} a ON c.postal_code = a.area_code"""

# Runs after ``benchmarks.with_opportunities`` (which defines ``clean`` and ``peers``).
STATE_SUPPLY_SQL = f"""SELECT a.state_code, count(*) AS total_listings,
  CAST(sum(c.price) AS DOUBLE) / count(c.price) AS average_price,
  CAST(sum(c.listing_days) AS DOUBLE) / count(c.listing_days) AS average_listing_days,
  CAST(sum(CASE WHEN c.registration_year >= 2003 AND c.damage_status = 'No Damage'
    AND c.kilometer < 150000 AND p.model_price_p25 IS NOT NULL AND c.price < p.model_price_p25
    THEN 1 ELSE 0 END) AS BIGINT) AS underpriced_count
FROM clean c
LEFT JOIN peers p ON c.brand = p.brand AND c.model = p.model AND c.registration_year = p.registration_year
LEFT JOIN {_AREAS_SQL} a ON c.postal_code = a.area_code
GROUP BY a.state_code"""

COORDINATE_BACKFILL_SQL = f"""SELECT c.listing_id,
  CASE WHEN c.latitude IS NOT NULL AND c.longitude IS NOT NULL THEN c.latitude
       WHEN a.area_latitude IS NOT NULL AND a.area_longitude IS NOT NULL THEN a.area_latitude END AS latitude,
  CASE WHEN c.latitude IS NOT NULL AND c.longitude IS NOT NULL THEN c.longitude
       WHEN a.area_latitude IS NOT NULL AND a.area_longitude IS NOT NULL THEN a.area_longitude END AS longitude,
  CASE WHEN c.latitude IS NOT NULL AND c.longitude IS NOT NULL THEN 'listing'
       WHEN a.area_latitude IS NOT NULL AND a.area_longitude IS NOT NULL THEN 'postal_area'
       ELSE 'none' END AS coordinate_source
FROM clean c LEFT JOIN {_AREAS_SQL} a ON c.postal_code = a.area_code"""
