"""Data-quality profiling of the raw scrape, before any cleaning.

Each profile is a single global aggregate: partial aggregation per task and
one tiny final merge, so a full profile costs one scan of the raw files.
Counts of conditions are ``SUM(CASE ...)`` style, which is NULL on no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autotrove.functions.casts import (
    strip_spaces,
    to_decimal,
    to_finite_double,
    to_integer,
    to_timestamp_seconds,
)
from autotrove.functions.labels import blank_to_null, is_missing
from autotrove.functions.stats import count_where, mean
from autotrove.rules import DEFAULT_RULES, Rules
from autotrove.schemas import RAW_LISTING_COLUMNS

CATEGORY_COLUMNS = (
    ("brand", "missing_brand"),
    ("model", "missing_model"),
    ("vehicleType", "missing_vehicle_type"),
    ("gearbox", "missing_gearbox"),
    ("fuelType", "missing_fuel_type"),
    ("notRepairedDamage", "missing_damage_status"),
)


def _total() -> Column:
    return F.count(F.lit(1)).alias("total_rows")


def _outside(value: Column, bounds: tuple[int, int]) -> Column:
    """True when the value is NULL or outside the inclusive range."""
    return F.coalesce(~value.between(*bounds), F.lit(True))


def numeric_profile_measures() -> list[Column]:
    price_i = to_integer(F.col("price"), "bigint")
    km_i = to_integer(F.col("kilometer"), "bigint")
    power_i = to_integer(F.col("powerPS"), "bigint")
    year = to_integer(F.col("yearOfRegistration"))
    return [
        F.count_distinct(F.col("name")).alias("distinct_listing_names"),
        F.min(price_i).alias("min_price"),
        F.max(price_i).alias("max_price"),
        mean(to_decimal(F.col("price"))).alias("avg_price"),
        F.min(year).alias("min_registration_year"),
        F.max(year).alias("max_registration_year"),
        F.min(km_i).alias("min_kilometer"),
        F.max(km_i).alias("max_kilometer"),
        mean(to_decimal(F.col("kilometer"))).alias("avg_kilometer"),
        F.min(power_i).alias("min_power_ps"),
        F.max(power_i).alias("max_power_ps"),
        mean(to_decimal(F.col("powerPS"))).alias("avg_power_ps"),
    ]


def invalid_price(rules: Rules = DEFAULT_RULES) -> Column:
    return count_where(_outside(to_decimal(F.col("price")), rules.price_range)).alias("invalid_price_count")


def invalid_year(rules: Rules = DEFAULT_RULES) -> Column:
    return count_where(_outside(to_integer(F.col("yearOfRegistration")), rules.year_range)).alias(
        "invalid_registration_year_count")


def invalid_power(rules: Rules = DEFAULT_RULES) -> Column:
    return count_where(_outside(to_integer(F.col("powerPS")), rules.power_range)).alias("invalid_power_count")


def missing_categories() -> list[Column]:
    return [count_where(is_missing(F.col(raw))).alias(name) for raw, name in CATEGORY_COLUMNS]


def date_issues() -> list[Column]:
    created = to_timestamp_seconds(F.col("dateCreated"))
    seen = to_timestamp_seconds(F.col("lastSeen"))
    negative = created.isNotNull() & seen.isNotNull() & (F.datediff(seen, created) < 0)
    return [
        count_where(created.isNull()).alias("invalid_date_created"),
        count_where(seen.isNull()).alias("invalid_last_seen"),
        count_where(negative).alias("negative_duration"),
    ]


def profile_numeric(raw: DataFrame) -> DataFrame:
    """One row: counts, distinct raw titles, and ranges and means of price, year, mileage and power."""
    return raw.agg(_total(), *numeric_profile_measures())


def approx_distinct_listing_names(raw: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct raw titles (relative standard deviation ``rsd``)."""
    return raw.agg(F.approx_count_distinct(F.col("name"), rsd).alias("approx_distinct_listing_names"))


def profile_invalid_price(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows whose price is missing, unreadable or outside the valid range."""
    return raw.agg(_total(), invalid_price(rules))


def profile_invalid_year(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows whose registration year is missing, unreadable or outside the valid range."""
    return raw.agg(_total(), invalid_year(rules))


def profile_invalid_power(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows whose power is missing, unreadable or outside the valid range."""
    return raw.agg(_total(), invalid_power(rules))


def profile_missing_categories(raw: DataFrame) -> DataFrame:
    """Rows missing each of six categorical attributes (NULL, empty or only spaces)."""
    return raw.agg(_total(), *missing_categories())


def profile_date_issues(raw: DataFrame) -> DataFrame:
    """Rows with an unusable creation or last-seen time, and rows last seen before the creation day."""
    return raw.agg(_total(), *date_issues())


def raw_quality_profile(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """All profiling counts in one row from a single scan of the raw input."""
    return raw.agg(
        _total(),
        F.count_distinct(F.col("name")).alias("distinct_listing_names"),
        invalid_price(rules),
        invalid_year(rules),
        invalid_power(rules),
        *missing_categories(),
        *date_issues(),
    )


# Raw columns that the cleaning casts, with the cast it applies.
CAST_COLUMNS = (
    ("price", lambda c: to_decimal(c)),
    ("yearOfRegistration", lambda c: to_integer(c)),
    ("monthOfRegistration", lambda c: to_integer(c)),
    ("powerPS", lambda c: to_integer(c)),
    ("kilometer", lambda c: to_integer(c)),
    ("postalCode", lambda c: to_integer(c)),
    ("Lattitude", lambda c: to_finite_double(c)),
    ("Longitude", lambda c: to_finite_double(c)),
    ("dateCrawled", lambda c: to_timestamp_seconds(c)),
    ("dateCreated", lambda c: to_timestamp_seconds(c)),
    ("lastSeen", lambda c: to_timestamp_seconds(c)),
)


def raw_cast_failures(raw: DataFrame) -> DataFrame:
    """Per cast column: blank values and present values whose cast fails.

    One aggregate computes all 22 counts in one scan; ``inline`` then turns
    the single row into one row per column.
    """
    measures = [_total()]
    for name, cast in CAST_COLUMNS:
        c = F.col(name)
        blank = blank_to_null(c).isNull()
        measures.append(F.count(F.when(blank, 1)).alias(f"{name}__blank"))
        measures.append(F.count(F.when(~blank & cast(c).isNull(), 1)).alias(f"{name}__failed"))
    wide = raw.agg(*measures)
    rows = F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("total_rows").alias("total_rows"),
            F.col(f"{name}__blank").alias("blank_count"),
            F.col(f"{name}__failed").alias("failed_count"),
        )
        for name, _ in CAST_COLUMNS
    ])
    return wide.select(F.inline(rows))


def unmapped_label_codes(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Trimmed gearbox, fuel and damage codes the relabelling does not know, with counts."""
    known = (
        ("gearbox", [code for code, _ in rules.gearbox_labels]),
        ("fuelType", [code for code, _ in rules.fuel_labels]),
        ("notRepairedDamage", [code for code, _ in rules.damage_labels]),
    )
    pairs = F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            blank_to_null(F.col(name)).alias("raw_value"),
            F.lower(strip_spaces(F.col(name))).isin(codes).alias("known"),
        )
        for name, codes in known
    ])
    exploded = raw.select(F.inline(pairs))
    unknown = exploded.where(F.col("raw_value").isNotNull() & ~F.col("known"))
    return unknown.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("row_count"))


def repeated_raw_rows(raw: DataFrame) -> DataFrame:
    """Verbatim repeated rows: all columns equal as stored text, NULLs equal."""
    per_row = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    totals = per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("repeated_groups"),
    )
    return totals.withColumn("surplus_rows", F.col("total_rows") - F.col("distinct_rows"))


# --- reference SQL ---------------------------------------------------------------
# Standalone SQL over ``car_listings`` (DuckDB dialect) stating the same counts.

def _sql_outside(value_sql: str, bounds: tuple[int, int]) -> str:
    return f"SUM(CASE WHEN {value_sql} BETWEEN {bounds[0]} AND {bounds[1]} THEN 0 ELSE 1 END)"


def _reference_sql(rules: Rules = DEFAULT_RULES) -> dict[str, str]:
    from autotrove.operators.cleaning import _sql_decimal, _sql_int, _sql_timestamp

    total = "count(*) AS total_rows"
    price_i, km_i, power_i = (_sql_int(c, "BIGINT") for c in ("price", "kilometer", "powerPS"))
    year = _sql_int("yearOfRegistration")

    def avg(sql: str) -> str:
        return f"CAST(sum({sql}) AS DOUBLE) / NULLIF(count({sql}), 0)"

    invalid_price = f"CAST({_sql_outside(_sql_decimal('price'), rules.price_range)} AS BIGINT) AS invalid_price_count"
    invalid_year = (f"CAST({_sql_outside(year, rules.year_range)} AS BIGINT) "
                    "AS invalid_registration_year_count")
    invalid_power = (f"CAST({_sql_outside(_sql_int('powerPS'), rules.power_range)} AS BIGINT) "
                     "AS invalid_power_count")
    missing = ", ".join(
        f"CAST(SUM(CASE WHEN NULLIF(trim({raw}, ' '), '') IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS {name}"
        for raw, name in CATEGORY_COLUMNS
    )
    created, seen = _sql_timestamp("dateCreated"), _sql_timestamp("lastSeen")
    dates = (
        f"CAST(SUM(CASE WHEN {created} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS invalid_date_created, "
        f"CAST(SUM(CASE WHEN {seen} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS invalid_last_seen, "
        f"CAST(SUM(CASE WHEN {created} IS NOT NULL AND {seen} IS NOT NULL AND "
        f"CAST({seen} AS DATE) < CAST({created} AS DATE) THEN 1 ELSE 0 END) AS BIGINT) AS negative_duration"
    )
    return {
        "profile_numeric": f"""
SELECT {total}, count(DISTINCT name) AS distinct_listing_names,
  min({price_i}) AS min_price, max({price_i}) AS max_price, {avg(_sql_decimal('price'))} AS avg_price,
  min({year}) AS min_registration_year, max({year}) AS max_registration_year,
  min({km_i}) AS min_kilometer, max({km_i}) AS max_kilometer,
  {avg(_sql_decimal('kilometer'))} AS avg_kilometer,
  min({power_i}) AS min_power_ps, max({power_i}) AS max_power_ps,
  {avg(_sql_decimal('powerPS'))} AS avg_power_ps
FROM car_listings""",
        "profile_invalid_price": f"SELECT {total}, {invalid_price} FROM car_listings",
        "profile_invalid_year": f"SELECT {total}, {invalid_year} FROM car_listings",
        "profile_invalid_power": f"SELECT {total}, {invalid_power} FROM car_listings",
        "profile_missing_categories": f"SELECT {total}, {missing} FROM car_listings",
        "profile_date_issues": f"SELECT {total}, {dates} FROM car_listings",
        "raw_quality_profile": f"""
SELECT {total}, count(DISTINCT name) AS distinct_listing_names, {invalid_price}, {invalid_year},
  {invalid_power}, {missing}, {dates}
FROM car_listings""",
        "repeated_raw_rows": f"""
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows, count(*) AS distinct_rows,
  count(*) FILTER (WHERE n > 1) AS repeated_groups,
  CAST(coalesce(sum(n), 0) AS BIGINT) - count(*) AS surplus_rows
FROM (SELECT count(*) AS n FROM car_listings GROUP BY {", ".join(RAW_LISTING_COLUMNS)}) g""",
    }


PROFILING_SQL = _reference_sql()


def _cast_failures_sql() -> str:
    from autotrove.operators.cleaning import _sql_decimal, _sql_double, _sql_int, _sql_timestamp

    casts = {
        "price": _sql_decimal, "yearOfRegistration": _sql_int, "monthOfRegistration": _sql_int,
        "powerPS": _sql_int, "kilometer": _sql_int, "postalCode": _sql_int, "Lattitude": _sql_double,
        "Longitude": _sql_double, "dateCrawled": _sql_timestamp, "dateCreated": _sql_timestamp,
        "lastSeen": _sql_timestamp,
    }
    parts = []
    for name, _ in CAST_COLUMNS:
        blank = f"NULLIF(trim({name}, ' '), '') IS NULL"
        parts.append(
            f"SELECT '{name}' AS column_name, count(*) AS total_rows, "
            f"count(*) FILTER (WHERE {blank}) AS blank_count, "
            f"count(*) FILTER (WHERE NOT ({blank}) AND ({casts[name](name)}) IS NULL) AS failed_count "
            f"FROM car_listings")
    return "\nUNION ALL\n".join(parts)


def _unmapped_codes_sql(rules: Rules = DEFAULT_RULES) -> str:
    known = (
        ("gearbox", [c for c, _ in rules.gearbox_labels]),
        ("fuelType", [c for c, _ in rules.fuel_labels]),
        ("notRepairedDamage", [c for c, _ in rules.damage_labels]),
    )
    parts = [
        f"SELECT '{name}' AS column_name, NULLIF(trim({name}, ' '), '') AS raw_value, "
        f"lower(trim({name}, ' ')) IN ({', '.join(repr(c) for c in codes)}) AS known FROM car_listings"
        for name, codes in known
    ]
    return (f"SELECT column_name, raw_value, count(*) AS row_count FROM ({' UNION ALL '.join(parts)}) v "
            "WHERE raw_value IS NOT NULL AND NOT known GROUP BY column_name, raw_value")


PROFILING_SQL["raw_cast_failures"] = _cast_failures_sql()
PROFILING_SQL["unmapped_label_codes"] = _unmapped_codes_sql()
