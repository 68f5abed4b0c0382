"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled rows that a classifier is fitted on at most; scoring has no such bound.
MAX_TRAINING_ROWS = 10_000


def text_print(text: str) -> int:
    """A number that stands for the text, to order and divide a sample by."""
    return xxhash.xxh3_64_intdigest(text) >> 1


def training_texts(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column | None = None,
                   max_rows: int = MAX_TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text, label) of at most ``max_rows`` labelled documents, chosen by a hash of the id.

    Null labels and texts are left out, and equal texts count once, so that a
    text with very many copies does not make the sample.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull())
    if learn_from is not None:
        known = known.where(learn_from)
    chosen = known.select(F.col(id_col).alias("_id"), F.col(label).cast("int").alias("label")).orderBy(
        F.xxhash64("_id"), "_id").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    # The sample is bounded by max_rows, so it may be broadcast; documents are not shuffled.
    return texts.join(F.broadcast(chosen), "_id").groupBy(F.xxhash64("text")).agg(
        F.min(F.struct("_id", "text", "label")).alias("row")).select("row.text", "row.label")
