"""Ranked lexical search by Block-Max MaxScore.

The documents' terms that occur in any query are stored once as postings.  Each
task gathers documents into shards and turns every shard into inverted lists,
cut into compressed blocks that keep their greatest score.  For a query, the
lists are ordered by their greatest score.  As long as the lists from the
bottom up cannot reach the tenth best score together, they are non-essential:
only documents of the other lists are candidates.  A candidate's possible score
is then lowered list by list, first by the maximum of the block that would hold
it, and only blocks that can still matter are unpacked.  The best documents of
a shard raise the bar for the task's next shard.

Scores are whole numbers, so ties are exact: with N documents that have terms,
L terms in all of them and n in one document, a term in df documents weighs
``w = floor(1000 * ln((2N + 2) / (2df + 1)))`` and adds
``w * (10**9 * tf // (1000 * tf + 8 * m))``, where ``m = 10 + 90 * n * N // L``.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autotrove.llm.tables import store
from autotrove.llm.words import slices

BEST = 10
BLOCK = 128
SHARD_POSTINGS = 4_000_000
QUERIES_AT_ONCE = 2_000

# Every byte as a term sees it: A-Z in lower case, other signs of ASCII as a space; beyond ASCII all belong to terms.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The terms of all texts in order, and where each text begins among them; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))]).astype(np.int64)
    joined = b"".join(t.as_buffer() for t in texts).translate(_TERM_BYTES)
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends), pa.py_buffer(joined))
    split = pc.ascii_split_whitespace(plain)
    flat = split.flatten()
    real = pc.not_equal(flat, "")
    at = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]).astype(np.int64)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))]).astype(np.int64)
    return flat.filter(real).dictionary_encode(), before[at]


def postings(docs: DataFrame, terms: list[str], id_col: str, text_col: str) -> DataFrame:
    """(id, n, terms, tfs): a document's number of terms, and which of ``terms`` it has (by number), and how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = pa.array(terms, pa.large_string())
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                found, at = terms_of(part.column("text"))
                number = pc.fill_null(pc.index_in(found.dictionary, wanted), -1).to_numpy(zero_copy_only=False).astype(np.int64)
                number = number[found.indices.to_numpy(zero_copy_only=False)] if len(found) else np.zeros(0, np.int64)
                text = np.repeat(np.arange(part.num_rows), np.diff(at))
                key, tf = np.unique((text * (len(terms) + 1) + number)[number >= 0], return_counts=True)
                starts = np.searchsorted(key, np.arange(part.num_rows + 1) * (len(terms) + 1)).astype(np.int32)
                yield pa.record_batch([
                    part.column("id"), pa.array(np.diff(at)),
                    pa.ListArray.from_arrays(starts, (key % (len(terms) + 1)).astype(np.int32)),
                    pa.ListArray.from_arrays(starts, tf.astype(np.int64))], ["id", "n", "terms", "tfs"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(
        "id IS NOT NULL").mapInArrow(run, "id long, n long, terms array<int>, tfs array<long>")


@dataclass
class InvertedList:
    """The documents of one term in a shard: compressed blocks with their last document and greatest score."""

    blocks: list[bytes]
    last: np.ndarray
    highest: np.ndarray
    most: int

    @classmethod
    def of(cls, docs: np.ndarray, scores: np.ndarray) -> InvertedList:
        starts = np.arange(0, len(docs), BLOCK)
        blocks = [zlib.compress(np.diff(docs[s:s + BLOCK], prepend=0).astype("<i4").tobytes()
                                + scores[s:s + BLOCK].astype("<i8").tobytes(), 1) for s in starts]
        highest = np.maximum.reduceat(scores, starts)
        return cls(blocks, docs[np.append(starts[1:] - 1, len(docs) - 1)], highest, int(highest.max()))

    def unpack(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        data = zlib.decompress(self.blocks[block])
        n = len(data) // 12
        return np.cumsum(np.frombuffer(data, "<i4", n)).astype(np.int64), np.frombuffer(data, "<i8", n, 4 * n)


class Shard:
    """Inverted lists over some documents, numbered in the order of their ids."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, of: np.ndarray, terms: np.ndarray, tfs: np.ndarray,
                 weights: np.ndarray, n_docs: int, n_terms: int):
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids = ids[order]
        length = np.array([10 + 90 * int(n) * n_docs // n_terms for n in sizes], np.int64)
        scores = weights[terms] * (1_000_000_000 * tfs // (1000 * tfs + 8 * length[of]))
        at = np.lexsort((place[of], terms))
        terms, docs, scores = terms[at], place[of][at], scores[at]
        cuts = np.flatnonzero(np.diff(terms, prepend=-1))
        self.lists = {int(terms[a]): InvertedList.of(docs[a:b], scores[a:b])
                      for a, b in zip(cuts, np.append(cuts[1:], len(terms)))}
        self.unpacked: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def block(self, term: int, block: int) -> tuple[np.ndarray, np.ndarray]:
        """A block's documents and scores; those in use stay unpacked until there are too many."""
        key = term, block
        if key not in self.unpacked:
            if len(self.unpacked) > 20_000:
                self.unpacked.clear()
            self.unpacked[key] = self.lists[term].unpack(block)
        return self.unpacked[key]

    def best(self, query: np.ndarray, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of documents that score at least ``bar``, among them the shard's :data:`BEST` that do."""
        lists = sorted((self.lists[t].most, t) for t in query.tolist() if t in self.lists)
        bounds = np.cumsum([0] + [most for most, _ in lists])  # what the first i lists can add at most
        docs, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        done = len(lists)
        # Lists from the highest bound down are read whole while documents outside them can still get in.
        while done and bounds[done] >= bar:
            done -= 1
            term = lists[done][1]
            read = [self.block(term, b) for b in range(len(self.lists[term].blocks))]
            docs, inverse = np.unique(np.concatenate([docs, *(d for d, _ in read)]), return_inverse=True)
            scores = np.bincount(inverse, np.concatenate([scores, *(s for _, s in read)]), len(docs)).astype(np.int64)
            bar = self._raised(scores, bar)
        # The other lists only add to candidates that can still reach the bar.
        for i in range(done - 1, -1, -1):
            near = scores + bounds[i + 1] >= bar
            docs, scores = docs[near], scores[near]
            if not len(docs):
                break
            term = lists[i][1]
            own = self.lists[term]
            block = np.searchsorted(own.last, docs)
            inside = block < len(own.blocks)
            possible = np.where(inside, own.highest[np.minimum(block, len(own.blocks) - 1)], 0)
            hopeful = inside & (scores + possible + bounds[i] >= bar)
            stay = hopeful | (scores + bounds[i] >= bar)
            for b in np.unique(block[hopeful]):
                here = np.flatnonzero(hopeful & (block == b))
                found, added = self.block(term, int(b))
                at = np.searchsorted(found, docs[here])
                match = found[at] == docs[here]
                scores[here[match]] += added[at[match]]
            docs, scores = docs[stay], scores[stay]
            bar = self._raised(scores, bar)
        good = scores >= bar
        return self.ids[docs[good]], scores[good]

    @staticmethod
    def _raised(scores: np.ndarray, bar: int) -> int:
        return max(bar, int(np.partition(scores, -BEST)[-BEST])) if len(scores) >= BEST else bar


def _top(ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:BEST]
    return ids[order], scores[order]


def _search(index: DataFrame, queries: list[tuple[int, np.ndarray]], weights: np.ndarray, n_docs: int, n_terms: int) -> DataFrame:
    """(query, id, score) of each task's best documents for each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = {q: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for q, _ in queries}

        def finish(parts: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(parts).combine_chunks()
            of = np.repeat(np.arange(len(table)), pc.list_value_length(table["terms"]).to_numpy())
            shard = Shard(table["id"].to_numpy(), table["n"].to_numpy(), of, pc.list_flatten(table["terms"]).to_numpy().astype(np.int64),
                          pc.list_flatten(table["tfs"]).to_numpy(), weights, n_docs, n_terms)
            for query, terms in queries:
                ids, scores = heaps[query]
                found = shard.best(terms, int(scores[-1]) if len(ids) == BEST else 1)
                heaps[query] = _top(np.concatenate([ids, found[0]]), np.concatenate([scores, found[1]]))

        held, size = [], 0
        for batch in batches:
            batch = batch.filter(pc.greater(pc.list_value_length(batch.column("terms")), 0))
            if batch.num_rows:
                held.append(batch)
                size += len(pc.list_flatten(batch.column("terms")))
            if size >= SHARD_POSTINGS:
                finish(held)
                held, size = [], 0
        if held:
            finish(held)
        for query, (ids, scores) in heaps.items():
            yield pa.record_batch({"query": pa.array(np.full(len(ids), query, np.int64)), "id": pa.array(ids), "score": pa.array(scores)})

    return index.mapInArrow(run, "query long, id long, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  query_id_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """(query_id_col, rank, id_col, score): the ten best documents of every query, equal scores by the smaller id.

    Only scores above 0 count, so a query may have fewer rows or none.  Terms
    are runs of ASCII letters and digits and of all characters beyond ASCII;
    only A-Z lose their case.  Null texts have no terms, documents and queries
    without an id are left out, and rows that repeat a document's id or a
    query's id are ranked as rows of their own.

    Queries are taken in blocks of :data:`QUERIES_AT_ONCE`, each of which reads
    the documents once for its postings; only queries and their terms' counts
    reach the driver.
    """
    spark = docs.sparkSession
    named = queries.select(F.col(query_id_col).alias("item"), F.col(query_text_col).alias("text")).where("item IS NOT NULL")
    numbered = store(named.withColumn("at", F.monotonically_increasing_id()), "queries")
    results, block = [], []

    def answer() -> None:
        texts = pa.array([r.text for r in block], pa.large_string())
        found, at = terms_of(texts)
        asked = [(r.at, np.unique(found.indices[a:b].to_numpy(zero_copy_only=False))) for r, a, b in zip(block, at[:-1], at[1:]) if b > a]
        terms = found.dictionary.to_pylist()
        block.clear()
        if not asked:
            return
        index = store(postings(docs, terms, id_col, text_col), "postings")
        size = index.agg(F.count(F.when(F.col("n") > 0, 1)).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
        counts = index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        weights = np.zeros(len(terms), np.int64)
        for row in counts:
            weights[row.term] = math.floor(1000 * math.log((2 * size.docs + 2) / (2 * row["count"] + 1)))
        if size.docs:
            results.append(_search(index, asked, weights, size.docs, size.terms))

    for row in numbered.toLocalIterator():
        block.append(row)
        if len(block) == QUERIES_AT_ONCE:
            answer()
    if block:
        answer()
    if not results:
        results.append(spark.createDataFrame([], "query long, id long, score long"))
    best = results[0]
    for more in results[1:]:
        best = best.unionByName(more)
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return (best.withColumn("rank", place).where(F.col("rank") <= BEST)
            .join(numbered.select("item", F.col("at").alias("query")), "query")
            .select(F.col("item").alias(query_id_col), "rank", F.col("id").alias(id_col), "score"))


def benchmark_matches(spark, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return ranked_search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
