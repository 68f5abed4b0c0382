"""What listing titles tell: the car they name, and words that stand together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autotrove.operators.benchmarks import discount_to_median
from autotrove.session import scratch_path

# Words of this length or more may differ by one character from the name that they stand for.
FUZZY_LENGTH = 5


def _words(text: Column) -> Column:
    """The lower-case runs of letters and digits, in order; none for NULL."""
    return F.coalesce(F.filter(F.split(F.lower(text), r"[^\p{L}\p{Nd}]+"), lambda w: w != ""), F.array().cast("array<string>"))


def _means(word: Column, named: Column) -> Column:
    """Whether a title's word stands for a word of a name."""
    return (word == named) | ((F.length(named) >= FUZZY_LENGTH) & (F.levenshtein(word, named) <= 1))


def _index_keys(word: Column) -> Column:
    """The word and the word without each one of its characters.

    Words that differ by one inserted, dropped or replaced character share a key.
    """
    shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(
        F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.when(F.length(word) < FUZZY_LENGTH - 1, F.array(word)).otherwise(F.array_distinct(F.array_append(shorter, word)))


def mentioned_names(titles: DataFrame, names: DataFrame) -> DataFrame:
    """(title, named) for each of the distinct ``names`` whose words stand side by side in a ``title``, an array of words.

    Different title words meet the first words of names by index keys; a title
    is compared only with names whose first word it holds, misspelt or not.
    """
    named = names.select("named", _words(F.col("named")).alias("parts")).where(F.size("parts") > 0).withColumn(
        "first", F.col("parts")[0])
    placed = titles.select("title", F.posexplode("title").alias("at", "word"))
    keys = placed.select("word").distinct().select("word", F.explode(_index_keys(F.col("word"))).alias("key"))
    firsts = named.select("first").distinct().select("first", F.explode(_index_keys(F.col("first"))).alias("key"))
    alike = keys.join(firsts, "key").where(_means(F.col("word"), F.col("first"))).select("word", "first").distinct()
    here = F.slice("title", F.col("at") + 1, F.size("parts"))
    fits = F.forall(F.zip_with(here, "parts", lambda word, part: F.coalesce(_means(word, part), F.lit(False))), lambda x: x)
    return placed.join(alike, "word").join(named, "first").where(fits).select("title", "named").distinct()


def model_from_title(clean: DataFrame) -> DataFrame:
    """Numbered clean listings that lack brand or model, with the gaps filled where title and known cars leave one car.

    A known car (brand and model of any complete listing) fits if it agrees
    with what the listing has and its model is the listing's or stands in the
    title.  Brands in the title then decide between fitting cars.  Listings
    that say the same are looked up once.
    """
    cars = clean.where("brand IS NOT NULL AND model IS NOT NULL").select(
        F.lower("brand").alias("car_brand"), F.lower("model").alias("car_model")).distinct()
    listings = clean.where("brand IS NULL OR model IS NULL").select(
        "listing_id", "brand", "model",
        F.struct(F.lower("brand").alias("brand"), F.lower("model").alias("model"), _words(F.col("name")).alias("title")).alias("said"))
    asked = listings.select("said").distinct().select("said", "said.*")
    titles = asked.select("title").distinct()
    names = cars.select(F.col("car_brand").alias("named")).union(cars.select("car_model")).distinct()
    mentions = mentioned_names(titles, names)
    same_brand = F.col("brand").isNull() | (F.col("brand") == F.col("car_brand"))
    by_model = asked.where("model IS NOT NULL").join(cars, F.col("model") == F.col("car_model"))
    by_title = (asked.where("model IS NULL").join(mentions.withColumnRenamed("named", "car_model"), "title")
                .join(cars, "car_model").where(same_brand))
    wanted = ["said", "title", "car_brand", "car_model"]
    fitting = by_model.select(wanted).union(by_title.select(wanted)).join(
        mentions.select("title", F.col("named").alias("car_brand"), F.lit(True).alias("brand_named")), ["title", "car_brand"], "left")
    car = F.struct("car_brand", "car_model")
    chosen = fitting.groupBy("said").agg(
        F.count("brand_named").alias("named_cars"), F.count(F.lit(1)).alias("cars"),
        F.min(F.when(F.col("brand_named"), car)).alias("named_car"), F.min(car).alias("car"))
    only = F.when(F.col("named_cars") == 1, F.col("named_car")).when(
        (F.col("named_cars") == 0) & (F.col("cars") == 1), F.col("car"))
    # A missing brand or model makes ``said`` hold NULLs, which equal joins of whole structs do match.
    found = chosen.select("said", only.alias("car"))
    return listings.join(found, "said", "left").select(
        "listing_id", F.coalesce("brand", "car.car_brand").alias("brand"), F.coalesce("model", "car.car_model").alias("model"))


def _bundle_counts(titles: DataFrame, bundle: Column) -> DataFrame:
    """Listings, benchmarked listings and their summed discounts for each bundle of the titles."""
    return titles.select(F.explode(bundle).alias("bundle"), "n", "judged", "total").groupBy("bundle").agg(
        *[F.sum(c).alias(c) for c in ("n", "judged", "total")])


def _pairs(words: Column) -> Column:
    """All pairs of different words of a sorted array, each sorted."""
    return F.flatten(F.transform(words, lambda a, i: F.transform(
        F.slice(words, i + 2, F.size(words)), lambda b: F.array(a, b))))


def equipment_bundles(opportunities: DataFrame, min_percent: int = 1) -> DataFrame:
    """Sets of two or three title words in at least ``min_percent`` of all listings, and how they go with the price.

    ``opportunities`` are listings with ``name``, ``price`` and ``model_price_median``.
    The search goes level by level: titles are reduced to their frequent words
    and counted, then frequent pairs are found, and only triples of three
    frequent pairs are counted.  With w words and p pairs in a mean title, at most
    100 * w / ``min_percent`` words and 100 * p / ``min_percent`` pairs are frequent.
    So the words may go to the tasks as a literal and the pairs as a broadcast,
    however many listings there are.
    """
    words = F.array_sort(F.array_distinct(F.filter(F.split(F.lower("name"), "[_ ]+"), lambda w: w != "")))
    above = -discount_to_median(F.col("price"), F.col("model_price_median"))
    counted = opportunities.select(F.coalesce(words, F.array().cast("array<string>")).alias("words"), above.alias("above")).groupBy(
        "words").agg(F.count(F.lit(1)).alias("n"), F.count("above").alias("judged"), F.coalesce(F.sum("above"), F.lit(0.0)).alias("total"))
    spark = opportunities.sparkSession

    def store(counts: DataFrame, label: str) -> DataFrame:
        """Each level is read several times, so it is computed once."""
        path = scratch_path(spark, label)
        counts.write.parquet(path)
        return spark.read.schema(counts.schema).parquet(path)

    titles = store(counted, "counted-titles")
    everything = titles.agg(F.sum("n"), F.sum("judged"), F.sum("total")).first()
    listings, judged, total = everything[0] or 0, everything[1] or 0, everything[2] or 0.0
    often = F.col("n") * 100 >= listings * min_percent
    single = {r.word: r.n for r in titles.select(F.explode("words").alias("word"), "n").groupBy("word").agg(
        F.sum("n").alias("n")).where(often).collect()}
    frequent = F.array(*[F.lit(w) for w in sorted(single)]).cast("array<string>")
    reduced = store(titles.select(F.array_sort(F.array_intersect("words", frequent)).alias("words"), "n", "judged", "total").groupBy(
        "words").agg(*[F.sum(c).alias(c) for c in ("n", "judged", "total")]).where(F.size("words") > 1), "frequent-words")

    pairs = store(_bundle_counts(reduced, _pairs(F.col("words"))).where(often), "frequent-pairs")
    ends = pairs.select(F.col("bundle")[0].alias("a"), F.col("bundle")[1].alias("b"))
    thirds = (ends.join(ends.select("a", F.col("b").alias("c")), "a").where("b < c")
              .join(ends.select(F.col("a").alias("b"), F.col("b").alias("c")), ["b", "c"], "left_semi")
              .groupBy("a", "b").agg(F.collect_list("c").alias("thirds")))
    # Without the hint, Spark may take the many pairs of all titles for the smaller side.
    held = reduced.withColumn("pair", F.explode(_pairs(F.col("words")))).join(
        F.broadcast(thirds), (F.col("pair")[0] == F.col("a")) & (F.col("pair")[1] == F.col("b")))
    triples = _bundle_counts(held, F.transform(F.array_intersect("words", "thirds"), lambda c: F.array("a", "b", c))).where(often)

    shares = F.create_map(*[F.lit(x) for word, n in single.items() for x in (word, n / listings)]) if single else F.create_map(
        F.lit(""), F.lit(1.0))
    expected = F.aggregate("bundle", F.lit(1.0), lambda product, word: product * shares[word])
    others = F.lit(judged) - F.col("judged")
    effect = F.try_divide("total", "judged") - F.try_divide(F.lit(total) - F.col("total"), others)
    return pairs.union(triples).select(
        F.array_join("bundle", " ").alias("words"), F.col("n").alias("total_listings"),
        (F.col("n") / F.lit(listings) / expected).alias("lift"), effect.alias("price_effect_percent"))
