"""Listings that offer the same car again.

Two listings offer the same car when they agree in make, age, power, mileage
and postal code and their titles share at least half of their distinct words.
Sameness carries over, so the cars are the connected components of such pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autotrove.operators.components import connected_components
from autotrove.session import scratch_path

CAR_KEYS = ("brand", "model", "registration_year", "power_ps", "kilometer", "postal_code")


def title_words(name: Column) -> Column:
    """The distinct lower-case runs of letters and digits, sorted."""
    words = F.split(F.lower(name), r"[^\p{L}\p{Nd}]+")
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w != "")))


def _alike(titles: DataFrame) -> DataFrame:
    """Pairs (a, b) of title ids of one car group that share at least half of their distinct words.

    Two such titles share a word among the rarest ``floor(n / 2) + 1`` of each
    (n: its number of words), so only titles that meet in one of these are compared.
    """
    words = titles.select("car", "title", F.size("words").alias("n"), F.explode("words").alias("word")).repartition("car")
    # Both windows lie within a car, so the words move once.
    uses = F.count(F.lit(1)).over(Window.partitionBy("car", "word"))
    rarest_first = Window.partitionBy("car", "title").orderBy("uses", "word")
    keys = (words.withColumn("uses", uses).withColumn("rank", F.row_number().over(rarest_first))
            .where((F.col("rank") <= F.floor(F.col("n") / 2) + 1) & (F.col("uses") > 1)).drop("uses", "rank"))
    a, b = keys.alias("a"), keys.alias("b")
    near = (F.col("a.title") < F.col("b.title")) & (F.least("a.n", "b.n") * 2 >= F.greatest("a.n", "b.n"))
    met = a.join(b, ["car", "word"]).where(near).select(
        F.col("a.title").alias("a"), F.col("b.title").alias("b")).distinct()
    texts = titles.select("title", "words")
    both = (met.join(texts.withColumnsRenamed({"title": "a", "words": "words_a"}), "a")
            .join(texts.withColumnsRenamed({"title": "b", "words": "words_b"}), "b"))
    shared = F.size(F.array_intersect("words_a", "words_b"))
    return both.where(shared * 2 >= F.size(F.array_union("words_a", "words_b"))).select("a", "b")


def reposted_cars(clean: DataFrame) -> DataFrame:
    """Each listing with its car (the smallest listing id among the car's listings) and how often that was posted.

    Listings with equal words are one title from the start, named by their
    smallest id, so any number of copies costs one comparison.  A listing that
    lacks a key or has no words in its title is a car of its own.
    """
    listings = clean.select("listing_id", F.struct(*CAR_KEYS).alias("car"), title_words(F.col("name")).alias("words"))
    complete = F.coalesce(F.size("words") > 0, F.lit(False))
    for key in CAR_KEYS:
        complete = complete & F.col(f"car.{key}").isNotNull()
    spark = clean.sparkSession
    path = scratch_path(spark, "car-titles")
    car, title = Window.partitionBy("car"), Window.partitionBy("car", "words")
    named = (listings.where(complete).repartition("car")
             .withColumn("title", F.min("listing_id").over(title))
             .select("listing_id", "title", F.min("title").over(car).alias("car"), F.max("title").over(car).alias("last"), "words"))
    named.write.parquet(path)
    named = spark.read.schema(named.schema).parquet(path)
    # Most cars have one title, which has nothing to be compared with.
    titles = named.where("listing_id = title AND car < last").select("car", "title", "words")
    cars = connected_components(_alike(titles)).withColumnsRenamed({"node": "title", "component": "car_id"})
    placed = (named.select("listing_id", "title").join(cars, "title", "left")
              .select("listing_id", F.coalesce("car_id", "title").alias("car_id"))
              .union(listings.where(~complete).select("listing_id", F.col("listing_id").alias("car_id"))))
    sizes = placed.groupBy("car_id").agg(F.count(F.lit(1)).alias("posting_count"))
    return placed.join(sizes, "car_id").select("listing_id", "car_id", "posting_count")
