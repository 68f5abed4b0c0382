"""Declared schemas of the raw inputs and the stored outputs."""

from __future__ import annotations

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(18,2)": T.DecimalType(18, 2),
}


def _struct(spec: str) -> T.StructType:
    """Build a nullable StructType from ``"name type, name type"`` text."""
    fields = []
    for item in spec.split(", "):
        name, type_name = item.split(" ")
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


RAW_LISTING_COLUMNS = (
    "dateCrawled", "name", "seller", "offerType", "price", "abtest", "vehicleType",
    "yearOfRegistration", "gearbox", "powerPS", "model", "kilometer",
    "monthOfRegistration", "fuelType", "brand", "notRepairedDamage", "dateCreated",
    "postalCode", "lastSeen", "Lattitude", "Longitude",
)

# The scrape is delivered as text; every column is read as a string, never inferred.
RAW_LISTING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_LISTING_COLUMNS])

CLEAN_LISTING_SCHEMA = _struct(
    "listing_id bigint, date_crawled timestamp_ntz, date_created timestamp_ntz, "
    "last_seen timestamp_ntz, name string, seller string, offer_type string, "
    "price decimal(18,2), abtest string, vehicle_type string, registration_year int, "
    "registration_month int, gearbox string, power_ps int, model string, brand string, "
    "kilometer int, fuel_type string, damage_status string, postal_code int, "
    "latitude double, longitude double, vehicle_age int, listing_days int, "
    "mileage_band string, mileage_band_sort int, power_band string, "
    "inventory_speed_segment string, inventory_risk_segment string"
)
CLEAN_LISTING_COLUMNS = tuple(CLEAN_LISTING_SCHEMA.fieldNames())

PEER_PERCENTILE_SCHEMA = _struct(
    "brand string, model string, registration_year int, model_price_p25 decimal(18,2), "
    "model_price_median decimal(18,2), model_price_p75 decimal(18,2), peer_group_size bigint"
)

OPPORTUNITY_SCHEMA = _struct(
    "listing_id bigint, brand string, model string, registration_year int, vehicle_age int, "
    "kilometer int, mileage_band string, mileage_band_sort int, gearbox string, "
    "fuel_type string, damage_status string, power_ps int, power_band string, "
    "price decimal(18,2), model_price_p25 decimal(18,2), model_price_median decimal(18,2), "
    "model_price_p75 decimal(18,2), peer_group_size bigint, listing_days int, "
    "inventory_speed_segment string, inventory_risk_segment string, underpriced_flag string, "
    "discount_to_median_percent double, brand_model_key string"
)
OPPORTUNITY_COLUMNS = tuple(OPPORTUNITY_SCHEMA.fieldNames())

SIGHTING_SCHEMA = _struct(
    "sighting_id bigint, ad_ref string, seen_at timestamp_ntz, received_at timestamp_ntz, "
    "price_text string, status string, http_status int"
)

LISTING_AD_SCHEMA = _struct("ad_ref string, dateCrawled string, name string, postalCode string")

POSTAL_AREA_SCHEMA = _struct(
    "postal_code string, place_name string, state_code string, latitude double, "
    "longitude double, population int"
)
