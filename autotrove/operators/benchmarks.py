"""Peer-group price benchmarks and the underpriced-listing flag.

Exact quartiles are computed in two aggregation steps: rows are first reduced
to one ``(peer group, price in cents, count)`` row (map-side combined, shuffled
on group *and* price, so a hot peer group spreads over many tasks), and the
weighted percentile then runs over those pairs.  The per-group buffer is
bounded by the number of distinct prices, never by the number of listings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autotrove.functions.labels import joined_key
from autotrove.functions.stats import cents, cents_to_price, weighted_percentiles
from autotrove.rules import DEFAULT_RULES, Rules
from autotrove.schemas import OPPORTUNITY_COLUMNS

QUARTILES = (0.25, 0.5, 0.75)
BENCHMARK_COLUMNS = ("model_price_p25", "model_price_median", "model_price_p75", "peer_group_size")


def keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def price_counts(clean: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (keys..., price in cents) with its number of listings."""
    return clean.groupBy(*keys, cents(F.col("price")).alias("price_cents")).agg(
        F.count(F.lit(1)).alias("weight")
    )


def quartiles_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact quartiles, rounded to cents half up, and group sizes from price counts."""
    q = weighted_percentiles(F.col("price_cents"), F.col("weight"), QUARTILES)
    agg = counts.groupBy(*keys).agg(q.alias("_q"), F.sum("weight").cast("bigint").alias("peer_group_size"))
    return agg.select(
        *keys,
        cents_to_price(F.col("_q")[0]).alias("model_price_p25"),
        cents_to_price(F.col("_q")[1]).alias("model_price_median"),
        cents_to_price(F.col("_q")[2]).alias("model_price_p75"),
        "peer_group_size",
    )


def peer_price_percentiles(clean: DataFrame, rules: Rules = DEFAULT_RULES,
                           keys: Sequence[str] | None = None) -> DataFrame:
    """One row per peer group (default brand, model, registration year).

    Rows with a NULL key are skipped.  Quartiles interpolate linearly at
    ``p * (n - 1)`` over the group's prices, copies included.
    """
    keys = list(keys or rules.peer_keys)
    present = clean.where(keys_present(keys))
    return quartiles_from_counts(price_counts(present, keys), keys)


def may_be_flagged(rules: Rules = DEFAULT_RULES) -> Column:
    """Whether a listing is young, sound and little used enough for the underpriced flag; NULL when unknown."""
    return (
        (F.col("registration_year") >= rules.flag_min_year)
        & (F.col("damage_status") == rules.flag_damage_status)
        & (F.col("kilometer") < rules.flag_max_km_exclusive)
    )


def underpriced_condition(price: Column, p25: Column, rules: Rules = DEFAULT_RULES) -> Column:
    return may_be_flagged(rules) & p25.isNotNull() & (price < p25)


def underpriced_flag(price: Column, p25: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """'Underpriced Opportunity' or 'Normal', never NULL (a NULL test means Normal)."""
    return F.when(underpriced_condition(price, p25, rules), F.lit(rules.underpriced_label)).otherwise(
        F.lit(rules.normal_label)
    )


def flagged_price_counts(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clean listings counted by peer key, price and underpriced flag, from one pass over them.

    The lower quartile comes from a window over the counts, which holds the
    distinct prices of a peer group (at most twice each), not its listings.  So
    reports that only sum up need neither a second scan nor a join.
    """
    keys = list(rules.peer_keys)
    counts = clean.groupBy(*keys, cents(F.col("price")).alias("price_cents"),
                           F.coalesce(may_be_flagged(rules), F.lit(False)).alias("eligible")).agg(
        F.count(F.lit(1)).alias("listings"), F.sum("listing_days").alias("days"),
        F.count_if(F.col("inventory_speed_segment") == "Slow Moving").alias("slow_listings"))
    quartile = weighted_percentiles(F.col("price_cents"), F.col("listings"), QUARTILES[:1]).over(Window.partitionBy(*keys))[0]
    under = keys_present(keys) & F.col("eligible") & (F.col("price_cents") < F.floor(F.col("quartile") + F.lit(0.5)))
    return counts.withColumn("quartile", quartile).select(
        *keys, "price_cents", "listings", "days", "slow_listings",
        F.when(under, rules.underpriced_label).otherwise(rules.normal_label).alias("underpriced_flag"))


def discount_to_median(price: Column, median: Column) -> Column:
    """``(median - price) / median * 100`` in double; NULL for a NULL or zero median."""
    m = median.cast("double")
    return F.try_divide(m - price.cast("double"), m) * F.lit(100.0)


def brand_model_key(brand: Column, model: Column) -> Column:
    return joined_key(brand, model)


def join_benchmarks(listings: DataFrame, peers: DataFrame, keys: Sequence[str],
                    peer_rows: int | None = None, broadcast_limit: int = 500_000) -> DataFrame:
    """Many-to-one left join of listings to their peer benchmarks.

    When the caller knows the benchmark table's row count (for instance after
    storing it) and it is under ``broadcast_limit``, the table is broadcast;
    otherwise the planner decides from runtime statistics, and adaptive
    execution splits partitions of hot peer groups.
    """
    small = F.broadcast(peers) if peer_rows is not None and peer_rows <= broadcast_limit else peers
    return listings.join(small, list(keys), "left")


def opportunity_columns(joined: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    price, p25, median = F.col("price"), F.col("model_price_p25"), F.col("model_price_median")
    # The id is optional so reports that never show it skip the numbering.
    return joined.select(
        *[c for c in OPPORTUNITY_COLUMNS[:14] if c in joined.columns],
        "model_price_p25", "model_price_median", "model_price_p75", "peer_group_size",
        "listing_days", "inventory_speed_segment", "inventory_risk_segment",
        underpriced_flag(price, p25, rules).alias("underpriced_flag"),
        discount_to_median(price, median).alias("discount_to_median_percent"),
        brand_model_key(F.col("brand"), F.col("model")).alias("brand_model_key"),
    )


def procurement_opportunity_list(clean: DataFrame, peers: DataFrame | None = None,
                                 rules: Rules = DEFAULT_RULES, keys: Sequence[str] | None = None,
                                 peer_rows: int | None = None) -> DataFrame:
    """Every clean listing with its peer benchmarks, flag, discount and model key."""
    keys = list(keys or rules.peer_keys)
    if peers is None:
        peers = peer_price_percentiles(clean, rules, keys)
    return opportunity_columns(join_benchmarks(clean, peers, keys, peer_rows), rules)


def model_level_opportunities(clean: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The opportunity list with peer groups of brand and model only (any year)."""
    return procurement_opportunity_list(clean, rules=rules, keys=("brand", "model"))


# Peer levels from finest to coarsest, as (label, keys).
PEER_LEVELS = (
    ("brand_model_year", ("brand", "model", "registration_year")),
    ("brand_model", ("brand", "model")),
    ("brand", ("brand",)),
)


def peer_percentiles_rollup(clean: DataFrame) -> DataFrame:
    """Quartiles at the brand/model/year, brand/model and brand levels.

    One rollup over the (brand, model, year, price) counts yields all levels in
    a single aggregation.  A NULL model counts only at the brand level.
    """
    counts = price_counts(clean.where(F.col("brand").isNotNull()), ["brand", "model", "registration_year"])
    q = weighted_percentiles(F.col("price_cents"), F.col("weight"), QUARTILES)
    rolled = counts.rollup("brand", "model", "registration_year").agg(
        q.alias("_q"),
        F.sum("weight").cast("bigint").alias("peer_group_size"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "brand_model_year")
        .when(F.col("_gid") == 1, "brand_model")
        .when(F.col("_gid") == 3, "brand")
    )
    kept = rolled.where(
        level.isNotNull()
        & F.col("brand").isNotNull()
        & ((F.col("_gid") == 3) | F.col("model").isNotNull())
    )
    return kept.select(
        level.alias("peer_level"),
        "brand", "model", "registration_year",
        cents_to_price(F.col("_q")[0]).alias("model_price_p25"),
        cents_to_price(F.col("_q")[1]).alias("model_price_median"),
        cents_to_price(F.col("_q")[2]).alias("model_price_p75"),
        "peer_group_size",
    )


def peer_group_backoff(clean: DataFrame, min_size: int = 5, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Benchmark each listing at the finest peer level with at least ``min_size`` rows."""
    stats = peer_percentiles_rollup(clean).select(
        "peer_level", "brand", "model", "registration_year",
        "model_price_p25", "model_price_median", "peer_group_size",
    )
    joined = clean.select("listing_id", "brand", "model", "registration_year", "price",
                          "damage_status", "kilometer")
    for label, keys in PEER_LEVELS:
        level = stats.where((F.col("peer_level") == label) & (F.col("peer_group_size") >= min_size))
        level = level.select(
            *keys,
            F.col("peer_group_size").alias(f"{label}_size"),
            F.col("model_price_p25").alias(f"{label}_p25"),
            F.col("model_price_median").alias(f"{label}_median"),
        )
        joined = joined.join(level, list(keys), "left")
    chosen = F.coalesce(*[
        F.when(F.col(f"{label}_size").isNotNull(), F.lit(label)) for label, _ in PEER_LEVELS
    ])

    def pick(suffix: str) -> Column:
        return F.coalesce(*[F.col(f"{label}_{suffix}") for label, _ in PEER_LEVELS])

    return joined.select(
        "listing_id",
        chosen.alias("peer_level"),
        pick("size").alias("peer_group_size"),
        pick("p25").alias("model_price_p25"),
        pick("median").alias("model_price_median"),
        underpriced_flag(F.col("price"), pick("p25"), rules).alias("underpriced_flag"),
    )


def peer_price_rank(opportunities: DataFrame,
                    keys: Sequence[str] = ("brand", "model", "registration_year")) -> DataFrame:
    """Relative price position in the peer group: rows strictly cheaper / (size - 1).

    The running counts are computed over distinct (group, price) pairs, so the
    window never holds more than one group's distinct prices; listings then
    pick up their rank with an equi-join on (group, price).
    """
    keys = list(keys)
    rows = opportunities.where(keys_present(keys)).select("listing_id", *keys, "price")
    counts = rows.groupBy(*keys, "price").agg(F.count(F.lit(1)).alias("_n"))
    by_price = Window.partitionBy(*keys).orderBy("price").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    ranks = counts.select(
        *keys, "price",
        F.coalesce(F.sum("_n").over(by_price), F.lit(0)).alias("_lower"),
        F.sum("_n").over(whole).alias("_size"),
    )
    joined = rows.join(ranks, [*keys, "price"], "inner")
    rank = F.when(F.col("_size") <= 1, F.lit(0.0)).otherwise(
        F.col("_lower").cast("double") / (F.col("_size") - 1).cast("double")
    )
    return joined.select("listing_id", rank.alias("peer_price_rank"))


def approx_peer_quartiles(clean: DataFrame, accuracy: int = 10000,
                          keys: Sequence[str] = ("brand", "model", "registration_year")) -> DataFrame:
    """Approximate quartiles per peer group with rank error at most n / accuracy.

    ``percentile_approx`` keeps a bounded sketch per group, so memory does not
    grow with the group's size; each returned value is a price of the group.
    """
    keys = list(keys)
    present = clean.where(keys_present(keys))
    q = F.percentile_approx("price", list(QUARTILES), accuracy)
    agg = present.groupBy(*keys).agg(q.alias("_q"), F.count(F.lit(1)).alias("peer_group_size"))
    return agg.select(
        *keys,
        F.col("_q")[0].cast("decimal(18,2)").alias("approx_p25"),
        F.col("_q")[1].cast("decimal(18,2)").alias("approx_median"),
        F.col("_q")[2].cast("decimal(18,2)").alias("approx_p75"),
        "peer_group_size",
    )


# --- reference SQL ---------------------------------------------------------------
# Standalone SQL (DuckDB dialect) over a ``clean`` relation; see
# ``cleaning.with_clean`` for the prefix that defines it.

def _sql_round_cents(q: str) -> str:
    return f"CAST(floor({q} + 0.5) / 100 AS DECIMAL(18,2))"


def peer_quartiles_sql(keys: Sequence[str], source: str = "clean") -> str:
    cols = ", ".join(keys)
    present = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    cents_sql = "CAST(price * 100 AS BIGINT)"
    return f"""
SELECT {cols},
  {_sql_round_cents(f'quantile_cont({cents_sql}, 0.25)')} AS model_price_p25,
  {_sql_round_cents(f'quantile_cont({cents_sql}, 0.5)')} AS model_price_median,
  {_sql_round_cents(f'quantile_cont({cents_sql}, 0.75)')} AS model_price_p75,
  count(*) AS peer_group_size
FROM {source} WHERE {present} GROUP BY {cols}"""


def _opportunity_select_sql(keys: Sequence[str], with_id: bool, rules: Rules = DEFAULT_RULES) -> str:
    join = " AND ".join(f"c.{k} = p.{k}" for k in keys)
    r = rules
    flag = (f"CASE WHEN c.registration_year >= {r.flag_min_year} AND c.damage_status = '{r.flag_damage_status}' "
            f"AND c.kilometer < {r.flag_max_km_exclusive} AND p.model_price_p25 IS NOT NULL "
            f"AND c.price < p.model_price_p25 THEN '{r.underpriced_label}' ELSE '{r.normal_label}' END")
    median = "CAST(p.model_price_median AS DOUBLE)"
    discount = f"({median} - CAST(c.price AS DOUBLE)) / NULLIF({median}, 0) * 100.0"
    listing_cols = [c for c in OPPORTUNITY_COLUMNS[:14] if with_id or c != "listing_id"]
    return f"""
SELECT {', '.join(f'c.{c}' for c in listing_cols)},
  p.model_price_p25, p.model_price_median, p.model_price_p75, p.peer_group_size,
  c.listing_days, c.inventory_speed_segment, c.inventory_risk_segment,
  {flag} AS underpriced_flag,
  {discount} AS discount_to_median_percent,
  coalesce(c.brand, '') || ' | ' || coalesce(c.model, '') AS brand_model_key
FROM clean c LEFT JOIN peers p ON {join}"""


def with_opportunities(select_sql: str, numbered: bool = False,
                       keys: Sequence[str] = ("brand", "model", "registration_year")) -> str:
    """Prefix a query with ``clean``, ``peers`` and ``opps`` relations built by reference SQL."""
    from autotrove.operators.cleaning import with_clean

    return with_clean(
        f", peers AS ({peer_quartiles_sql(keys)}),\n"
        f"opps AS ({_opportunity_select_sql(keys, numbered)})\n{select_sql}",
        numbered,
    )


PEER_PRICE_PERCENTILES_SQL = peer_quartiles_sql(("brand", "model", "registration_year"))
OPPORTUNITY_LIST_SQL = with_opportunities("SELECT * FROM opps", numbered=True)
MODEL_LEVEL_OPPORTUNITIES_SQL = with_opportunities("SELECT * FROM opps", True, ("brand", "model"))

PEER_PRICE_RANK_SQL = """
SELECT listing_id,
  CASE WHEN count(*) OVER g <= 1 THEN 0.0
       ELSE CAST(rank() OVER (g ORDER BY price) - 1 AS DOUBLE) / (count(*) OVER g - 1) END
    AS peer_price_rank
FROM clean
WHERE brand IS NOT NULL AND model IS NOT NULL
WINDOW g AS (PARTITION BY brand, model, registration_year)"""

PEER_PERCENTILES_ROLLUP_SQL = (
    "SELECT 'brand_model_year' AS peer_level, brand, model, registration_year, model_price_p25, "
    "model_price_median, model_price_p75, peer_group_size FROM ("
    + peer_quartiles_sql(("brand", "model", "registration_year")) + ") a\nUNION ALL\n"
    "SELECT 'brand_model', brand, model, CAST(NULL AS INTEGER), model_price_p25, model_price_median, "
    "model_price_p75, peer_group_size FROM (" + peer_quartiles_sql(("brand", "model")) + ") b\nUNION ALL\n"
    "SELECT 'brand', brand, CAST(NULL AS VARCHAR), CAST(NULL AS INTEGER), model_price_p25, "
    "model_price_median, model_price_p75, peer_group_size FROM (" + peer_quartiles_sql(("brand",)) + ") c"
)

# Single scoring steps over the ``opps`` relation of ``with_opportunities``.
SCORING_STEP_SQL = {
    "attach_peer_benchmarks": """SELECT listing_id, brand, model, registration_year, price, model_price_p25,
  model_price_median, model_price_p75, peer_group_size FROM opps""",
    "underpriced_flag": "SELECT listing_id, underpriced_flag FROM opps",
    "discount_to_median": "SELECT listing_id, price, model_price_median, discount_to_median_percent FROM opps",
    "brand_model_key": "SELECT listing_id, brand, model, brand_model_key FROM opps",
}
