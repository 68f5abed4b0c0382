"""A peer group holding a third of all listings gives the same answers as a brute-force computation."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from autotrove.operators import benchmarks, reports


def _listings(spark):
    # Made-up listings: one hot peer group (a third of the rows) plus many small ones.
    rng = np.random.default_rng(5)
    n = 30000
    hot = pd.DataFrame({"brand": "volkswagen", "model": "golf", "registration_year": 2005,
                        "price": rng.integers(100, 20000, n // 3).astype(float)})
    rest = pd.DataFrame({
        "brand": rng.choice(["opel", "bmw", "audi", "fiat"], n - n // 3),
        "model": rng.choice(["a", "b", "c", None], n - n // 3),
        "registration_year": rng.integers(1995, 2016, n - n // 3),
        "price": rng.integers(100, 50000, n - n // 3).astype(float),
    })
    pdf = pd.concat([hot, rest], ignore_index=True)
    pdf["listing_id"] = np.arange(1, len(pdf) + 1)
    df = spark.createDataFrame(pdf).withColumn("price", F.col("price").cast("decimal(18,2)"))
    return df.withColumn("registration_year", F.col("registration_year").cast("int")).repartition(16), pdf


def test_quartiles_and_ranks_with_a_hot_group(spark):
    df, pdf = _listings(spark)
    got = benchmarks.peer_price_percentiles(df).toPandas().set_index(["brand", "model", "registration_year"])
    present = pdf.dropna(subset=["brand", "model"])
    for key, group in present.groupby(["brand", "model", "registration_year"]):
        prices = group["price"].to_numpy() * 100
        row = got.loc[key]
        assert row.peer_group_size == len(prices)
        for q, col in ((25, "model_price_p25"), (50, "model_price_median"), (75, "model_price_p75")):
            assert float(row[col]) == np.floor(np.percentile(prices, q) + 0.5) / 100, (key, col)

    ranks = {r.listing_id: r.peer_price_rank for r in benchmarks.peer_price_rank(df).collect()}
    for _, group in present.groupby(["brand", "model", "registration_year"]):
        prices = group["price"].to_numpy()
        for lid, p in zip(group["listing_id"], prices):
            want = 0.0 if len(prices) == 1 else (prices < p).sum() / (len(prices) - 1)
            assert abs(ranks[lid] - want) < 1e-12


def test_median_with_a_hot_price(spark):
    # Made-up prices: half of all listings share one price.
    prices = [5000.0] * 5001 + [float(p) for p in range(100, 5100)]
    df = spark.createDataFrame([(p,) for p in prices], "price double").select(
        F.col("price").cast("decimal(18,2)").alias("price")).repartition(8)
    assert reports.median_price(df).first().median_price == float(np.median(prices))
