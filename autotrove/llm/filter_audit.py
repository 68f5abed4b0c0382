"""What each of several filters removes, for every order in which they can run.

A document's outcome at every step of every order depends only on which filters
it fails.  Each such set of failed filters is therefore mapped once to one wide
integer whose 64-bit fields hold all step outcomes (0 or 1).  The integers of a
part of the corpus are added, each times the number of documents it stands for,
and the sum is cut into its fields again.  A field would overflow only beyond
2**64 documents.

The filters, each named by a letter:

A  under 200 words
B  fewer than half of the words are different
C  more than 3 % of the characters are capital letters A-Z
D  holds one of ``#$%&*|``
E  another document with a smaller id has the same text
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autotrove.llm.tables import store

FILTERS = "ABCDE"
LEAST_WORDS = 200
LEAST_DIFFERENT = 50  # percent of the words
MOST_CAPITALS = 3  # percent of the characters
MARKS = "[#$%&*|]"
WHITE_SPACE = r"[\x20\x09-\x0D]+"

ORDERS = tuple("".join(p) for p in permutations(FILTERS))
OUTCOMES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

_REPEATED = 1 << FILTERS.index("E")


@lru_cache(maxsize=None)
def packed_outcomes(failed: int, good: bool, toxic: bool) -> int:
    """One integer with a 64-bit field for each order, step and outcome; bit i of ``failed`` is the filter FILTERS[i]."""
    fields = np.zeros((len(ORDERS), len(FILTERS), len(OUTCOMES)), "<u8")
    for o, order in enumerate(ORDERS):
        present = True
        for s, letter in enumerate(order):
            bit = 1 << FILTERS.index(letter)
            fails = bool(failed & bit)
            removed = present and fails
            redundant = fails and not present
            present = present and not fails
            fields[o, s] = present, removed, redundant, failed == bit, removed and good, removed and toxic
    return int.from_bytes(fields.tobytes(), "little")


def unpacked(total: int) -> np.ndarray:
    """The sums of all fields, as an array of orders, steps and outcomes."""
    shape = len(ORDERS), len(FILTERS), len(OUTCOMES)
    return np.frombuffer(total.to_bytes(8 * int(np.prod(shape)), "little"), "<u8").reshape(shape).astype(np.int64)


def failed_by_text(text: Column) -> Column:
    """The filters A to D that a text fails, as bits; a null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")

    def conditions(words: Column) -> Column:
        return (F.when(F.size(words) < LEAST_WORDS, 1).otherwise(0)
                + F.when(100 * F.size(F.array_distinct(words)) < LEAST_DIFFERENT * F.size(words), 2).otherwise(0))

    # The words are split once and handed to both counts.
    by_words = F.transform(F.array(words), conditions)[0]
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return (by_words + F.when(100 * capitals > MOST_CAPITALS * F.length(text), 4).otherwise(0)
            + F.when(text.rlike(MARKS), 8).otherwise(0)).cast("int")


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            sums = unpacked(sum(packed_outcomes(c["failed"], c["good"], c["toxic"]) * c["n"] for c in row["counts"]))
            by_filter = dict.fromkeys(FILTERS, 0)
            for order, steps in zip(ORDERS, sums):
                for letter, outcome in zip(order, steps):
                    by_filter[letter] += int(outcome[OUTCOMES.index("removed")])
            columns = {
                "part": [row["part"]] * (len(ORDERS) * len(FILTERS)),
                "filter_order": np.repeat(ORDERS, len(FILTERS)),
                "step": np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS)),
                **{name: sums[:, :, i].ravel() for i, name in enumerate(OUTCOMES)},
                "shapley": [by_filter[letter] for order in ORDERS for letter in order],
            }
            yield pa.record_batch({name: pa.array(values) for name, values in columns.items()})


def filter_audit(docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row for each part of the corpus, order of the filters and step in it, with the counts of :data:`OUTCOMES`.

    ``kept`` documents are left after the step and ``removed`` ones go in it;
    ``redundant`` ones fail its filter but went before; ``unique_fails`` fail no
    other filter.  ``good_lost`` and ``toxic_lost`` are the removed documents
    with the label ``quality`` or ``toxic`` of 1.  ``shapley`` is what the step's
    filter removes, summed over all orders.

    A null part is the empty string.  A null text equals an empty one.  A
    document without an id repeats no other, and none repeats it.  Labels that
    repeat an id count once, as 1 if any of them is.  No documents give no rows.

    Documents are reduced to a few numbers before any shuffle.  Each text's
    smallest id is joined back by that id, so a text with very many copies
    is spread like any other.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # A SHA-256 stands for the text.
    short = store(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        failed_by_text(F.col(text_col)).alias("failed"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("print")), "filter-outcomes")
    firsts = (short.where("id IS NOT NULL").groupBy("print").agg(F.min("id").alias("id"))
              .withColumn("first", F.lit(True)))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    repeats = F.col("id").isNotNull() & F.col("first").isNull()
    judged = short.join(marks, "id", "left").join(firsts, ["id", "print"], "left").select(
        "part", (F.col("failed") + F.when(repeats, _REPEATED).otherwise(0)).alias("failed"),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
    # At most 128 different outcomes for each part.
    counted = judged.groupBy("part", "failed", "good", "toxic").agg(F.count(F.lit(1)).alias("n"))
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("failed", "good", "toxic", "n")).alias("counts"))
    outcomes = ", ".join(f"{name} long" for name in (*OUTCOMES, "shapley"))
    return parts.mapInArrow(_audit, f"part string, filter_order string, step int, {outcomes}")


def document_filter_audit(spark, data_dir: str) -> DataFrame:
    """The audit of the five filters over all documents, by language."""
    return filter_audit(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
