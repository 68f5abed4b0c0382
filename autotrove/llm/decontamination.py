"""Finding training documents that contain benchmark texts, tolerant of replaced words.

A spaced seed is a mask over consecutive words that hashes some positions and
ignores the others, so a replaced word on an ignored position does not hide a
copied passage; with several masks almost any pattern of single replacements
leaves one of them intact.  Hashes of both tables meet in a join.  Each hit
carries the words around it, and the passages on both sides are then compared
position by position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autotrove.llm.key_filter import build_filter, may_contain
from autotrove.llm.tables import store
from autotrove.llm.words import mix, slices, word_hashes

# Hashed positions of each seed, within a span of nine words.
MASKS = ((0, 1, 2, 4, 6, 8), (0, 1, 3, 4, 7, 8), (0, 2, 3, 5, 6, 8), (0, 1, 2, 3, 4, 5))
# Items of up to twelve words have too few starts for these to survive every pair of replaced words; two more do.
SHORT_ITEM_MASKS = ((0, 1, 2, 5, 6, 7), (0, 1, 3, 5, 6, 8))
SHORT_ITEM_WORDS = 12

# A document is contaminated if this many consecutive words, or a whole shorter item, agree ...
PASSAGE_WORDS = 13
# ... in at least this share of their positions.
THRESHOLD = 0.8
# Items of fewer words have to agree in all of them: another word makes another question.
TOLERANT_WORDS = 9

# Words carried on either side of a hit's first word.
_REACH = 24
_WIDTH = 2 * _REACH + 1
_HITS = "id long, seed long, at int, around binary, before int, after int"


def seed_hashes(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """One hash for each start of the mask within the words; none if they are too few."""
    n = max(0, len(words) - max(mask))
    out = np.full(n, len(mask) * 31 + sum(p * p for p in mask), np.uint64)
    for p in mask:
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[p:p + n]
    return mix(out)


def _hits(table: np.ndarray | None):
    """Seeds of each text that pass the filter (all without one), with the words around them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, at = word_hashes(part.column("text"))
                short = np.concatenate([np.zeros(_REACH, np.uint32), words.astype(np.uint32), np.zeros(_REACH + 1, np.uint32)])
                windows = np.lib.stride_tricks.sliding_window_view(short, _WIDTH)
                row = np.repeat(np.arange(part.num_rows), np.diff(at))
                ids = part.column("id")
                for mask in MASKS + SHORT_ITEM_MASKS:
                    seeds = seed_hashes(words, mask)
                    start = np.arange(len(seeds))
                    inside = start + max(mask) < at[1:][row[:len(seeds)]]
                    if table is not None:
                        inside &= may_contain(table, seeds)
                    elif mask in SHORT_ITEM_MASKS:
                        inside &= np.diff(at)[row[:len(seeds)]] <= SHORT_ITEM_WORDS
                    start = start[inside]
                    of = row[start]
                    before = np.minimum(start - at[of], _REACH)
                    after = np.minimum(at[of + 1] - start - 1, _REACH)
                    yield pa.record_batch({
                        "id": ids.take(pa.array(of)), "seed": pa.array(seeds[start].view(np.int64)),
                        "at": pa.array((start - at[of]).astype(np.int32)),
                        "around": pa.array([w.tobytes() for w in windows[start]], pa.binary()),
                        "before": pa.array(before.astype(np.int32)), "after": pa.array(after.astype(np.int32))})
    return run


def _agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best share of agreeing positions in a passage around each hit."""
    offsets = np.arange(-_REACH, _REACH + 1)
    for batch in batches:
        side = {c: batch.column(c) for c in batch.schema.names}
        n = batch.num_rows
        if not n:
            continue

        def matrix(name: str) -> np.ndarray:
            return np.frombuffer(b"".join(side[name].to_pylist()), np.uint32).reshape(n, _WIDTH)

        def within(before: str, after: str) -> np.ndarray:
            low, high = (side[c].to_numpy()[:, None] for c in (before, after))
            return (offsets >= -low) & (offsets <= high)

        item = within("item_before", "item_after")
        same = (matrix("around") == matrix("item_around")) & item & within("before", "after")
        total = np.cumsum(np.pad(same, ((0, 0), (1, 0))), axis=1)
        room = np.cumsum(np.pad(item, ((0, 0), (1, 0))), axis=1)
        size = np.minimum(item.sum(1), PASSAGE_WORDS)
        best = np.zeros(n)
        for start in range(_WIDTH):
            end = np.minimum(start + size, _WIDTH)
            rows = np.arange(n)
            full = room[rows, end] - room[:, start] == size
            best = np.maximum(best, np.where(full, (total[rows, end] - total[:, start]) / size, 0))
        keep = pa.array(best >= np.where(size < TOLERANT_WORDS, 1, THRESHOLD) - 1e-9)
        yield pa.record_batch({"id": side["id"], "item": side["item"], "at": side["at"], "agreement": pa.array(best)}).filter(keep)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item, agreement, at_word) for each document that contains a passage of a benchmark item.

    ``item`` is the item that agrees best (the least id of equals), ``at_word``
    the word of the document at which the first seed of that agreement starts.
    Items of six to eight words are reported where they stand word for word;
    shorter ones are too short to tell from chance and are never reported.
    Null texts contain nothing; rows without an id on either side are left out;
    rows that repeat an id count as one document.
    """
    items = benchmark.select(F.col(item_id_col).cast("long").alias("id"), F.col(item_text_col).alias("text")).where("id IS NOT NULL")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    # Items that share a passage meet a document once.
    seeds = store(items.mapInArrow(_hits(None), _HITS).groupBy(
        "seed", F.col("around").alias("item_around"), F.col("before").alias("item_before"),
        F.col("after").alias("item_after")).agg(F.min("id").alias("item")), "benchmark-seeds")
    table = build_filter(seeds.select("seed"))
    hits = texts.mapInArrow(_hits(table), _HITS).join(seeds, "seed")
    best = F.min(F.struct((-F.col("agreement")).alias("less"), "item", "at"))
    return (hits.mapInArrow(_agreement, "id long, item long, at int, agreement double")
            .groupBy("id").agg(best.alias("best"))
            .select("id", "best.item", (-F.col("best.less")).alias("agreement"), F.col("best.at").alias("at_word")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those that contain a benchmark passage; rows without an id stay."""
    found = store(contaminated_documents(docs, benchmark, id_col, text_col).select(F.col("id").alias("_found_id")), "contaminated")
    return docs.join(found, F.col(id_col).cast("long") == F.col("_found_id"), "left_anti")


def benchmark_leaks(spark, data_dir: str) -> DataFrame:
    """Documents that contain a passage of a benchmark item, with the item."""
    found = contaminated_documents(spark.read.parquet(f"{data_dir}/documents.parquet"),
                                   spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.withColumnsRenamed({"id": "doc_id", "item": "item_id"})
