"""Cleaning: type, trim, validate, relabel, band and number the raw scrape.

The typed columns, filters and derived segments are one narrow projection and
filter over the scan, so they run inside a single whole-stage-codegen stage
with no shuffle.  Only the gap-free numbering needs a global order; it is done
with a distributed range sort and a small per-partition offset table rather
than a single-partition window (see :func:`number_listings`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autotrove.functions.casts import (
    to_decimal,
    to_finite_double,
    to_integer,
    to_timestamp_seconds,
)
from autotrove.functions.labels import band, blank_to_null, relabel
from autotrove.operators.sequence import with_sequence_numbers
from autotrove.rules import DEFAULT_RULES, Rules
from autotrove.schemas import CLEAN_LISTING_COLUMNS
from autotrove.session import scratch_path

# Typed columns produced from the raw text, in clean-table order.
TYPED_COLUMNS = (
    "date_crawled", "date_created", "last_seen", "name", "seller", "offer_type", "price",
    "abtest", "vehicle_type", "registration_year", "registration_month", "gearbox_raw",
    "power_ps", "model", "brand", "kilometer", "fuel_type_raw", "damage_status_raw",
    "postal_code", "latitude", "longitude",
)

# Sort order that defines listing_id: the five documented keys, then every other
# typed column so only identical rows tie (NULLs first throughout).
ID_ORDER = (
    "date_crawled", "name", "price", "registration_year", "postal_code",
    "date_created", "last_seen", "seller", "offer_type", "abtest", "vehicle_type",
    "registration_month", "gearbox", "power_ps", "model", "brand", "kilometer",
    "fuel_type", "damage_status", "latitude", "longitude",
)

UNNUMBERED_COLUMNS = tuple(c for c in CLEAN_LISTING_COLUMNS if c != "listing_id")

def typed_listing_columns(raw: DataFrame) -> list[Column]:
    """Safe casts of the eleven typed columns and trimmed text of the ten others."""
    r = raw
    return [
        to_timestamp_seconds(r.dateCrawled).alias("date_crawled"),
        to_timestamp_seconds(r.dateCreated).alias("date_created"),
        to_timestamp_seconds(r.lastSeen).alias("last_seen"),
        blank_to_null(r.name).alias("name"),
        blank_to_null(r.seller).alias("seller"),
        blank_to_null(r.offerType).alias("offer_type"),
        to_decimal(r.price).alias("price"),
        blank_to_null(r.abtest).alias("abtest"),
        blank_to_null(r.vehicleType).alias("vehicle_type"),
        to_integer(r.yearOfRegistration).alias("registration_year"),
        to_integer(r.monthOfRegistration).alias("registration_month"),
        blank_to_null(r.gearbox).alias("gearbox_raw"),
        to_integer(r.powerPS).alias("power_ps"),
        blank_to_null(r.model).alias("model"),
        blank_to_null(r.brand).alias("brand"),
        to_integer(r.kilometer).alias("kilometer"),
        blank_to_null(r.fuelType).alias("fuel_type_raw"),
        blank_to_null(r.notRepairedDamage).alias("damage_status_raw"),
        to_integer(r.postalCode).alias("postal_code"),
        to_finite_double(r.Lattitude).alias("latitude"),
        to_finite_double(r.Longitude).alias("longitude"),
    ]


def type_raw_listings(raw: DataFrame) -> DataFrame:
    """Raw text to typed columns; a failed cast or blank text gives NULL."""
    return raw.select(*typed_listing_columns(raw))


def listing_days(date_created: Column, last_seen: Column) -> Column:
    """Calendar days from creation to last sighting (midnights crossed)."""
    return F.datediff(last_seen, date_created)


def validity_condition(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> Column:
    """The range and date checks a clean listing passes; NULL fails every check."""
    t = typed
    return (
        t.price.between(*rules.price_range)
        & t.registration_year.between(*rules.year_range)
        & t.power_ps.between(*rules.power_range)
        & t.date_created.isNotNull()
        & t.last_seen.isNotNull()
        & (listing_days(t.date_created, t.last_seen) >= 0)
    )


def rejected_listings(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every raw row that the cleaning drops, unchanged, with the names of the rules that it breaks."""
    checked = raw.select("*", F.struct(*typed_listing_columns(raw)).alias("_typed"))

    def typed(column: str) -> Column:
        return F.col(f"_typed.{column}")

    def outside(column: str, bounds) -> Column:
        return ~F.coalesce(typed(column).between(*bounds), F.lit(False))

    broken = {
        "price": outside("price", rules.price_range),
        "registration_year": outside("registration_year", rules.year_range),
        "power_ps": outside("power_ps", rules.power_range),
        "date_created": typed("date_created").isNull(),
        "last_seen": typed("last_seen").isNull(),
        "listing_days": listing_days(typed("date_created"), typed("last_seen")) < 0,
    }
    reasons = F.concat_ws(",", *[F.when(condition, F.lit(name)) for name, condition in broken.items()])
    return checked.select(*raw.columns, reasons.alias("reasons")).where("reasons <> ''")


def mileage_band(km: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return band(km, [(edge, label) for edge, label, _ in rules.mileage_bands], rules.top_mileage_band[0])


def mileage_band_sort(km: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return band(km, [(edge, key) for edge, _, key in rules.mileage_bands], rules.top_mileage_band[1])


def power_band(power: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return band(power, rules.power_bands, rules.top_power_band)


def inventory_speed_segment(days: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return (
        F.when(days < rules.fast_days, "Fast Moving")
        .when(days <= rules.normal_max_days, "Normal")
        .otherwise("Slow Moving")
    )


def inventory_risk_segment(days: Column, km: Column, rules: Rules = DEFAULT_RULES) -> Column:
    slow = days > rules.slow_days
    worn = km >= rules.high_mileage_km
    return (
        F.when(slow & worn, "High Risk")
        .when(slow, "Slow Moving Risk")
        .when(worn, "High Mileage Risk")
        .otherwise("Normal")
    )


def derive_listing_features(valid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Relabel the three coded columns and add age, duration, bands and segments."""
    v = valid
    return with_segments(valid.select(
        "date_crawled", "date_created", "last_seen", "name", "seller", "offer_type", "price",
        "abtest", "vehicle_type", "registration_year", "registration_month",
        relabel(v.gearbox_raw, rules.gearbox_labels, rules.unknown_label).alias("gearbox"),
        "power_ps", "model", "brand", "kilometer",
        relabel(v.fuel_type_raw, rules.fuel_labels, rules.unknown_label).alias("fuel_type"),
        relabel(v.damage_status_raw, rules.damage_labels, rules.unknown_label).alias("damage_status"),
        "postal_code", "latitude", "longitude",
    ), rules)


def with_segments(listings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add age, duration, bands and segments, which follow from a listing's year, dates, mileage and power."""
    v = listings
    days = listing_days(v.date_created, v.last_seen)
    return listings.select(
        "*",
        (F.lit(rules.reference_year) - v.registration_year).alias("vehicle_age"),
        days.alias("listing_days"),
        mileage_band(v.kilometer, rules).alias("mileage_band"),
        mileage_band_sort(v.kilometer, rules).alias("mileage_band_sort"),
        power_band(v.power_ps, rules).alias("power_band"),
        inventory_speed_segment(days, rules).alias("inventory_speed_segment"),
        inventory_risk_segment(days, v.kilometer, rules).alias("inventory_risk_segment"),
    )


def clean_listing_rows(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All clean-table columns except ``listing_id``; lazy, one codegen stage.

    Reports that do not need the id read this, so Catalyst prunes unused
    columns down to the Parquet scan.  The checks run on the typed columns
    computed once by the projection: the task-id column keeps Catalyst from
    rewriting the filter in terms of the raw text (which would parse every
    value again for each bound).  Casts of text cannot be pushed into the
    Parquet reader anyway.
    """
    typed = raw.select(*typed_listing_columns(raw), F.spark_partition_id().alias("_task"))
    valid = typed.where(validity_condition(typed, rules) & (F.col("_task") >= 0)).drop("_task")
    return derive_listing_features(valid, rules)


def number_listings(
    spark: SparkSession,
    clean: DataFrame,
    staging_path: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add a gap-free ``listing_id`` 1..N in :data:`ID_ORDER` without a one-task window.

    Only the columns of the order are sorted and staged; ages, bands and
    segments follow from them by ``rules`` and are added to the numbered rows.

    See :func:`autotrove.operators.sequence.with_sequence_numbers`; verbatim
    copies tie on every column, so a per-row tiebreaker lets even a huge group
    of identical rows spread over several sort partitions.
    """
    tiebreak = F.monotonically_increasing_id().alias("_copy")
    order = [F.col(c).asc_nulls_first() for c in ID_ORDER] + [F.col("_copy")]
    staged = with_sequence_numbers(
        spark, clean.select(*ID_ORDER, tiebreak), order, staging_path or scratch_path(spark, "listing-order")
    )
    numbered = staged.select((F.col("_seq") + F.lit(1)).alias("listing_id"), *ID_ORDER)
    return with_segments(numbered, rules).select(*CLEAN_LISTING_COLUMNS)


def clean_listings(spark: SparkSession, raw: DataFrame, rules: Rules = DEFAULT_RULES,
                   staging_path: str | None = None) -> DataFrame:
    """The clean listings table: 29 columns with gap-free ids."""
    return number_listings(spark, clean_listing_rows(raw, rules), staging_path, rules)


# --- reference SQL ---------------------------------------------------------------
# The same cleaning written as standalone SQL over a table named ``car_listings``
# (DuckDB dialect), used by the tests as an independent statement of the rules.

def _sql_text(col: str) -> str:
    return f"trim({col}, ' ')"


def _sql_int(col: str, type_name: str = "INTEGER") -> str:
    t = _sql_text(col)
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS {type_name}) END"


def _sql_decimal(col: str) -> str:
    t = _sql_text(col)
    return (f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$') "
            f"THEN TRY_CAST({t} AS DECIMAL(18,2)) END")


def _sql_double(col: str) -> str:
    t = _sql_text(col)
    x = f"TRY_CAST({t} AS DOUBLE)"
    return (f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
            f"AND isfinite({x}) THEN {x} END")


def _sql_timestamp(col: str) -> str:
    t = _sql_text(col)
    return (
        f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
        f"( [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}([.][0-9]+)?)?$') THEN "
        f"TRY_CAST(substr({t}, 1, 19) AS TIMESTAMP) + CASE WHEN "
        f"substr({t}, 21, 1) >= '5' "
        f"THEN INTERVAL 1 SECOND ELSE INTERVAL 0 SECOND END END"
    )


def _sql_blank(col: str) -> str:
    return f"NULLIF({_sql_text(col)}, '')"


def _sql_relabel(col: str, codes, unknown: str) -> str:
    whens = " ".join(f"WHEN lower({col}) = '{code}' THEN '{label}'" for code, label in codes)
    return f"CASE {whens} WHEN {col} IS NULL THEN '{unknown}' ELSE {col} END"


def _sql_band(col: str, edges, top) -> str:
    def lit(v):
        return f"'{v}'" if isinstance(v, str) else str(v)
    whens = " ".join(f"WHEN {col} < {edge} THEN {lit(v)}" for edge, v in edges)
    return f"CASE {whens} ELSE {lit(top)} END"


def _typed_sql() -> str:
    return f"""
    SELECT
      {_sql_timestamp('dateCrawled')} AS date_crawled,
      {_sql_timestamp('dateCreated')} AS date_created,
      {_sql_timestamp('lastSeen')} AS last_seen,
      {_sql_blank('name')} AS name,
      {_sql_blank('seller')} AS seller,
      {_sql_blank('offerType')} AS offer_type,
      {_sql_decimal('price')} AS price,
      {_sql_blank('abtest')} AS abtest,
      {_sql_blank('vehicleType')} AS vehicle_type,
      {_sql_int('yearOfRegistration')} AS registration_year,
      {_sql_int('monthOfRegistration')} AS registration_month,
      {_sql_blank('gearbox')} AS gearbox_raw,
      {_sql_int('powerPS')} AS power_ps,
      {_sql_blank('model')} AS model,
      {_sql_blank('brand')} AS brand,
      {_sql_int('kilometer')} AS kilometer,
      {_sql_blank('fuelType')} AS fuel_type_raw,
      {_sql_blank('notRepairedDamage')} AS damage_status_raw,
      {_sql_int('postalCode')} AS postal_code,
      {_sql_double('Lattitude')} AS latitude,
      {_sql_double('Longitude')} AS longitude
    FROM car_listings"""


def _clean_rows_sql(rules: Rules = DEFAULT_RULES) -> str:
    typed = _typed_sql()
    days = "date_diff('day', CAST(date_created AS DATE), CAST(last_seen AS DATE))"
    r = rules
    mileage_edges = [(e, label) for e, label, _ in r.mileage_bands]
    mileage_keys = [(e, key) for e, _, key in r.mileage_bands]
    return f"""
    SELECT date_crawled, date_created, last_seen, name, seller, offer_type, price, abtest,
      vehicle_type, registration_year, registration_month,
      {_sql_relabel('gearbox_raw', r.gearbox_labels, r.unknown_label)} AS gearbox,
      power_ps, model, brand, kilometer,
      {_sql_relabel('fuel_type_raw', r.fuel_labels, r.unknown_label)} AS fuel_type,
      {_sql_relabel('damage_status_raw', r.damage_labels, r.unknown_label)} AS damage_status,
      postal_code, latitude, longitude,
      {r.reference_year} - registration_year AS vehicle_age,
      CAST({days} AS INTEGER) AS listing_days,
      {_sql_band('kilometer', mileage_edges, r.top_mileage_band[0])} AS mileage_band,
      {_sql_band('kilometer', mileage_keys, r.top_mileage_band[1])} AS mileage_band_sort,
      {_sql_band('power_ps', r.power_bands, r.top_power_band)} AS power_band,
      CASE WHEN {days} < {r.fast_days} THEN 'Fast Moving'
           WHEN {days} <= {r.normal_max_days} THEN 'Normal' ELSE 'Slow Moving' END
        AS inventory_speed_segment,
      CASE WHEN {days} > {r.slow_days} AND kilometer >= {r.high_mileage_km} THEN 'High Risk'
           WHEN {days} > {r.slow_days} THEN 'Slow Moving Risk'
           WHEN kilometer >= {r.high_mileage_km} THEN 'High Mileage Risk' ELSE 'Normal' END
        AS inventory_risk_segment
    FROM ({typed}) typed
    WHERE price BETWEEN {r.price_range[0]} AND {r.price_range[1]}
      AND registration_year BETWEEN {r.year_range[0]} AND {r.year_range[1]}
      AND power_ps BETWEEN {r.power_range[0]} AND {r.power_range[1]}
      AND date_created IS NOT NULL AND last_seen IS NOT NULL AND {days} >= 0"""


# Every raw row with its typed and trimmed columns (before any filter).
TYPED_SQL = _typed_sql()

# Clean listing rows without ids.
CLEAN_ROWS_SQL = _clean_rows_sql()

# The clean listings table, numbered 1..N in the id order.
CLEAN_LISTINGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {', '.join(f'{c} ASC NULLS FIRST' for c in ID_ORDER)}) AS BIGINT)
         AS listing_id, *
FROM ({CLEAN_ROWS_SQL}) rows"""


# Links from ads to listings, cleaned like the listing columns that they name.
LISTING_LINKS_SQL = f"""SELECT DISTINCT ad_ref, {_sql_timestamp('dateCrawled')} AS date_crawled,
  {_sql_blank('name')} AS name, {_sql_int('postalCode')} AS postal_code FROM listing_ads"""


def with_clean(select_sql: str, numbered: bool = False) -> str:
    """Prefix a query with a ``clean`` relation built by the reference SQL."""
    return f"WITH clean AS ({CLEAN_LISTINGS_SQL if numbered else CLEAN_ROWS_SQL})\n{select_sql}"


# --- single cleaning steps, each usable on its own ------------------------------------

TYPED_CAST_COLUMNS = (
    "date_crawled", "date_created", "last_seen", "price", "registration_year", "registration_month",
    "power_ps", "kilometer", "postal_code", "latitude", "longitude",
)
TRIMMED_TEXT_COLUMNS = (
    ("name", "name"), ("seller", "seller"), ("offer_type", "offer_type"), ("abtest", "abtest"),
    ("vehicle_type", "vehicle_type"), ("gearbox_raw", "gearbox"), ("model", "model"), ("brand", "brand"),
    ("fuel_type_raw", "fuel_type"), ("damage_status_raw", "damage_status"),
)


def safe_cast_columns(raw: DataFrame) -> DataFrame:
    """The eleven typed columns of every raw row; a failed cast is NULL."""
    return type_raw_listings(raw).select(*TYPED_CAST_COLUMNS)


def trimmed_text_columns(raw: DataFrame) -> DataFrame:
    """The ten text columns of every raw row, trimmed, with blanks as NULL."""
    return type_raw_listings(raw).select(*[F.col(src).alias(dst) for src, dst in TRIMMED_TEXT_COLUMNS])


def filter_valid_ranges(typed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Typed rows whose price, registration year and power lie in their ranges."""
    return typed.where(
        typed.price.between(*rules.price_range)
        & typed.registration_year.between(*rules.year_range)
        & typed.power_ps.between(*rules.power_range)
    )


def filter_valid_dates(typed: DataFrame) -> DataFrame:
    """Typed rows with both listing dates and a last sighting not before creation day."""
    return typed.where(
        typed.date_created.isNotNull() & typed.last_seen.isNotNull()
        & (listing_days(typed.date_created, typed.last_seen) >= 0)
    )


def standardized_labels(typed: DataFrame, raw_column: str, codes, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Each row's trimmed code next to its standard label."""
    return typed.select(F.col(raw_column), relabel(F.col(raw_column), codes, rules.unknown_label).alias(
        raw_column.removesuffix("_raw")))


def _sql_step(select: str, where: str = "") -> str:
    return f"SELECT {select} FROM ({TYPED_SQL}) typed" + (f" WHERE {where}" if where else "")


_DAYS_SQL = "CAST(date_diff('day', CAST(date_created AS DATE), CAST(last_seen AS DATE)) AS INTEGER)"
_RULES = DEFAULT_RULES
_TYPED_NAMES = ", ".join(TYPED_COLUMNS)

CLEANING_STEP_SQL = {
    "safe_cast_columns": _sql_step(", ".join(TYPED_CAST_COLUMNS)),
    "blank_to_null": _sql_step(", ".join(f"{src} AS {dst}" for src, dst in TRIMMED_TEXT_COLUMNS)),
    "filter_valid_ranges": _sql_step(
        _TYPED_NAMES,
        f"price BETWEEN {_RULES.price_range[0]} AND {_RULES.price_range[1]} "
        f"AND registration_year BETWEEN {_RULES.year_range[0]} AND {_RULES.year_range[1]} "
        f"AND power_ps BETWEEN {_RULES.power_range[0]} AND {_RULES.power_range[1]}"),
    "filter_valid_dates": _sql_step(
        _TYPED_NAMES, f"date_created IS NOT NULL AND last_seen IS NOT NULL AND {_DAYS_SQL} >= 0"),
    "standardize_gearbox": _sql_step(
        f"gearbox_raw, {_sql_relabel('gearbox_raw', _RULES.gearbox_labels, _RULES.unknown_label)} AS gearbox"),
    "standardize_fuel_type": _sql_step(
        f"fuel_type_raw, {_sql_relabel('fuel_type_raw', _RULES.fuel_labels, _RULES.unknown_label)} AS fuel_type"),
    "standardize_damage_status": _sql_step(
        f"damage_status_raw, "
        f"{_sql_relabel('damage_status_raw', _RULES.damage_labels, _RULES.unknown_label)} AS damage_status"),
    "listing_days": _sql_step(
        f"date_created, last_seen, {_DAYS_SQL} AS listing_days",
        "date_created IS NOT NULL AND last_seen IS NOT NULL"),
    "vehicle_age": _sql_step(
        f"registration_year, {_RULES.reference_year} - registration_year AS vehicle_age",
        "registration_year IS NOT NULL"),
    "mileage_band": _sql_step(
        f"kilometer, "
        f"{_sql_band('kilometer', [(e, lab) for e, lab, _ in _RULES.mileage_bands], _RULES.top_mileage_band[0])}"
        f" AS mileage_band, "
        f"{_sql_band('kilometer', [(e, k) for e, _, k in _RULES.mileage_bands], _RULES.top_mileage_band[1])}"
        f" AS mileage_band_sort"),
    "power_band": _sql_step(
        f"power_ps, {_sql_band('power_ps', _RULES.power_bands, _RULES.top_power_band)} AS power_band",
        "power_ps IS NOT NULL"),
}


def _segments_sql() -> dict[str, str]:
    r = _RULES
    return {
        "inventory_speed_segment": f"""SELECT listing_days, CASE WHEN listing_days < {r.fast_days} THEN 'Fast Moving'
  WHEN listing_days <= {r.normal_max_days} THEN 'Normal' ELSE 'Slow Moving' END AS inventory_speed_segment
FROM clean""",
        "inventory_risk_segment": f"""SELECT listing_days, kilometer,
  CASE WHEN listing_days > {r.slow_days} AND kilometer >= {r.high_mileage_km} THEN 'High Risk'
       WHEN listing_days > {r.slow_days} THEN 'Slow Moving Risk'
       WHEN kilometer >= {r.high_mileage_km} THEN 'High Mileage Risk' ELSE 'Normal' END AS inventory_risk_segment
FROM clean""",
        "assign_listing_id": "SELECT listing_id, date_crawled, name, price, registration_year, postal_code FROM clean",
    }


# Steps over the clean relation (prefix with ``with_clean``; the id step needs the numbered one).
CLEAN_STEP_SQL = _segments_sql()
