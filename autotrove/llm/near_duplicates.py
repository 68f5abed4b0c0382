"""Near-duplicate texts by order-aware MinHash.

Every text becomes a set of five-word shingles, each labelled with its
occurrence number.  A sketch takes, for one hash function, the two least
labelled shingles and keeps them in the order in which the text has them, so
texts that share shingles in another order rarely agree.  Several sketches
together form a band; texts that agree on a band are candidates.  A banded
alignment of the two texts then decides: the words that match in the same order,
over all words of both, have to reach the threshold.  A replaced word thus counts
as one word, though it changes five shingles.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from autotrove.operators.components import connected_components
from autotrove.llm.key_filter import build_filter, may_contain
from autotrove.llm.tables import free_name, store
from autotrove.llm.words import label_occurrences, mix, shingles, slices, word_hashes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS = 30
SKETCHES_PER_BAND = 2
ORIGINALS = (1, 8)  # of each bucket, compared with all its members in the first and second round
WORD_COUNTERS = 1 << 18
PROFILE_CLASSES = 128

_TOP = np.uint64(0xFFFFFFFFFFFFFFFF)
_SEEDS = mix(np.arange(1, BANDS * SKETCHES_PER_BAND + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def ordered_sketches(parts: list[np.ndarray]) -> np.ndarray:
    """One row of ``BANDS`` keys for each labelled shingle array (none may be empty)."""
    x = np.concatenate(parts)
    sizes = np.array([len(p) for p in parts])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    keys = np.zeros((len(parts), BANDS), np.uint64)
    for j, seed in enumerate(_SEEDS):
        v = (x ^ seed) * seed
        v ^= v >> np.uint64(29)
        first = np.minimum.reduceat(v, starts)
        at_first = np.flatnonzero(v == np.repeat(first, sizes))
        v[at_first] = _TOP
        second = np.minimum.reduceat(v, starts)
        at_second = np.flatnonzero(v == np.repeat(second, sizes))
        # Unique hashes give one position each; a text with a single shingle has itself as its second.
        if len(at_first) != len(parts) or len(at_second) != len(parts):
            at_first = np.array([a + int(np.argmin((x[a:a + n] ^ seed) * seed)) for a, n in zip(starts, sizes)])
            at_second = starts
        swap = at_second < at_first
        low, high = np.where(swap, second, first), np.where(swap, first, second)
        band = j // SKETCHES_PER_BAND
        keys[:, band] = mix(keys[:, band] + low + (high << np.uint64(1)) + np.uint64(j + 1))
    return keys


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: a 128-bit fingerprint of its words, and its band keys (null below five words)."""
    for batch in batches:
        for part in slices(batch, "text"):
            words, at = word_hashes(part.column("text"))
            prints = [xxhash.xxh3_128_digest(words[a:b].tobytes()) if b > a else None for a, b in zip(at[:-1], at[1:])]
            bands: list = [None] * part.num_rows
            group: list[np.ndarray] = []
            rows: list[int] = []

            def flush() -> None:
                for i, keys in zip(rows, ordered_sketches(group) if rows else []):
                    bands[i] = keys.view(np.int64)
                group.clear()
                rows.clear()

            held = 0
            for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
                if b - a >= SHINGLE_WORDS:
                    group.append(label_occurrences(shingles(words[a:b], SHINGLE_WORDS)))
                    rows.append(i)
                    held += b - a
                    if held > 1 << 15:  # so many shingles stay in the processor's cache
                        flush()
                        held = 0
            flush()
            yield pa.record_batch([part.column("id"), pa.array(prints, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                                  ["id", "print", "bands"])


def _increasing(values: np.ndarray) -> np.ndarray:
    """The places of a longest increasing subsequence."""
    if len(values) < 2 or (np.diff(values) > 0).all():
        return np.arange(len(values))
    tails: list[int] = []
    ends: list[int] = []
    before = np.full(len(values), -1)
    for i, x in enumerate(values.tolist()):
        k = bisect_left(tails, x)
        tails[k:k + 1], ends[k:k + 1] = [x], [i]
        before[i] = ends[k - 1] if k else -1
    chain = [ends[-1]]
    while before[chain[-1]] >= 0:
        chain.append(int(before[chain[-1]]))
    return np.array(chain[::-1])


def labelled_shingles(words: np.ndarray) -> np.ndarray:
    return label_occurrences(shingles(words, SHINGLE_WORDS))


def aligned_similarity(a: np.ndarray, b: np.ndarray, of_a: np.ndarray, of_b: np.ndarray, threshold: float = THRESHOLD) -> float:
    """Words of two texts that match in common order, over all words of both; 0 where it is below ``threshold``.

    Shingles that both texts have in the same order fix the alignment.  The
    words between two of them are matched along the line that the one before or
    the one after gives, whichever matches more.  ``of_a`` and ``of_b`` are the
    texts' labelled shingles.  Only shingles near the
    diagonal count, within the number of words that may go unmatched.
    """
    total = len(a) + len(b)
    need = threshold / (1 + threshold) * total
    if min(len(a), len(b)) < max(need - 1e-9, SHINGLE_WORDS):
        return 0.0
    _, i, j = np.intersect1d(of_a, of_b, assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= total - 2 * need + 1e-9
    order = np.argsort(i[near])
    i, j = i[near][order], j[near][order]
    if not len(i):
        return 0.0
    chain = _increasing(j)
    # Both ends stand for shared shingles just outside the texts.
    i = np.concatenate([[-1], i[chain], [len(a)]])
    j = np.concatenate([[-1], j[chain], [len(b)]])
    word = np.arange(len(a))
    last = np.repeat(np.arange(len(i) - 1), np.diff(i))[1:]
    matches = []
    for shingle in (last, last + 1):
        other = word + (j - i)[shingle]
        inside = (other >= np.maximum(j[last], 0)) & (other < j[last + 1])
        equal = inside & (a == b[np.clip(other, 0, len(b) - 1)])
        matches.append(np.bincount(last, equal, len(i)))
    m = int(np.maximum(*matches).sum())
    return m / (total - m) if m >= need - 1e-9 else 0.0


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text_a", 16 << 20):
            # A text that takes part in many pairs is read once.
            ids = np.concatenate([part.column(c).to_numpy() for c in ("a", "b")])
            _, first, nth = np.unique(ids, return_index=True, return_inverse=True)
            texts = pa.concat_arrays([part.column("text_a"), part.column("text_b")]).take(pa.array(first))
            words, at = word_hashes(texts)
            own = [words[x:y] for x, y in zip(at[:-1], at[1:])]
            n = part.num_rows
            runs = [labelled_shingles(x) for x in own]
            kept = [aligned_similarity(own[x], own[y], runs[x], runs[y]) > 0 for x, y in zip(nth[:n], nth[n:])]
            yield part.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _verified(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts align.  Only texts that a pair may need are shuffled."""
    pairs = store(pairs.distinct(), "candidates")
    needed = build_filter(pairs.select(F.explode(F.array("a", "b")).alias("id")))

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(may_contain(needed, batch.column("id").to_numpy(zero_copy_only=False))))

    some = texts.mapInArrow(wanted, texts.schema)
    left = some.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = some.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(_align, "a long, b long")


def _word_counts(texts: DataFrame) -> np.ndarray:
    """How often words occur, in a table of fixed size in which words may share a counter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(WORD_COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                total += np.bincount((word_hashes(part.column("text"))[0] % np.uint64(WORD_COUNTERS)).astype(np.int64),
                                     minlength=WORD_COUNTERS)
        used = np.flatnonzero(total)
        yield pa.record_batch({"counter": pa.array(used), "n": pa.array(total[used])})

    summed = texts.mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(WORD_COUNTERS, np.int64)
    table[summed["counter"].to_numpy()] = summed["n"].to_numpy()
    return table


def _pairs_by_rare_words(texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of different components that share one of their rarest words; ``texts`` has id, component and text.

    A passing pair shares at least ``THRESHOLD`` of each text's words, counted
    with repeats.  So in any common order of words, it shares one of the first
    ``n - ceil(THRESHOLD * n) + 1`` of each; rare words first meets fewest others.
    The sizes of both texts then tell how many words exactly have to be shared,
    and so how early the first of these stands in each.

    Beside its rare words, each text has a profile: how many of its words fall
    in each of ``PROFILE_CLASSES`` classes.  Profiles differ by no more than the
    words do, and in a passing pair few words are left over.  So the join drops
    pairs by their profiles, among them most of those between a large group of
    copies and texts that only resemble it, and never one that can pass.
    """
    counts = _word_counts(texts)

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, at = word_hashes(part.column("text"))
                usual = counts[(words % np.uint64(WORD_COUNTERS)).astype(np.int64)]
                rows, profiles = [], []
                for i, (x, y) in enumerate(zip(at[:-1], at[1:])):
                    classes = (words[x:y] % np.uint64(PROFILE_CLASSES)).astype(np.int64)
                    profiles.append(np.minimum(np.bincount(classes, minlength=PROFILE_CLASSES), 127).astype(np.int8))
                    own = label_occurrences(words[x:y])
                    first = np.lexsort((own, usual[x:y]))[:y - x - int(np.ceil(THRESHOLD * (y - x) - 1e-9)) + 1]
                    rows.append((np.full(len(first), i), own[first].view(np.int64)))
                place = np.concatenate([np.arange(len(ids)) for ids, _ in rows])
                text, word = (np.concatenate(c) for c in zip(*rows))
                yield pa.record_batch([pa.array(word), *(part.column(c).take(pa.array(text)) for c in ("id", "component")),
                                       pa.array(np.diff(at)[text]), pa.array(place), pa.array(profiles, pa.list_(pa.int8())).take(pa.array(text))],
                                      ["word", "id", "component", "size", "place", "profile"])

    rare = store(texts.mapInArrow(rarest, "word long, id long, component long, size long, place long, profile array<tinyint>"),
                 "rare-words")
    x, y = rare.alias("x"), rare.alias("y")
    total = F.col("x.size") + F.col("y.size")
    shared = total * (THRESHOLD / (1 + THRESHOLD)) - 1e-6  # a passing pair shares at least so many words
    alike = (F.col("x.id") < F.col("y.id")) & (F.col("x.component") != F.col("y.component"))
    for text in ("x", "y"):
        alike = alike & (F.col(f"{text}.size") - F.col(f"{text}.place") >= shared)
    apart = F.aggregate(F.zip_with("x.profile", "y.profile", lambda m, n: F.abs(m.cast("int") - n)), F.lit(0), lambda so_far, n: so_far + n)
    alike = alike & (apart <= total - 2 * shared)
    return x.join(y, "word").where(alike).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, group_id, text_group_id) for every row of ``docs``.

    ``group_id`` is the least id among all texts linked to this one, directly or
    through others; ``text_group_id`` the least id with exactly the same words.

    In a bucket of texts that agree on a band, comparing all pairs would cost
    the square of its size.  Instead, the members that share most buckets (the
    likely originals) are compared with all the others, first one, then eight,
    but only across texts not linked yet.  A bucket that is one group then is
    done.  In the others, texts are compared if they share a rare word, as all
    that can pass do.  So no link between candidates is lost, and a bucket of
    thousands of copies costs a few comparisons each.

    Null ids get null groups.  Null, empty and wordless texts are groups of
    their own.  Texts under five words only match texts with the same words.
    Rows that repeat an id count as one document, with the words of one of them.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    sketched = store(texts.mapInArrow(_sketch, "id long, print binary, bands array<long>"), "sketches")
    same_words = sketched.where("print IS NOT NULL").groupBy("print").agg(
        F.min(F.struct("id", "bands")).alias("first"), F.count("*").alias("n"))
    firsts = same_words.select("first.id", F.posexplode("first.bands").alias("band", "key"))
    # Sizes are counted before the members are joined, so that the many buckets of one text go no further.
    sizes = firsts.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    members = firsts.join(sizes, ["band", "key"])
    ties = members.groupBy("id").agg(F.sum("size").alias("ties"))
    members = store(members.join(ties, "id").select(
        F.xxhash64("band", "key").alias("bucket"), "id", "ties", "size"), "buckets")

    nodes = members.select(F.col("id").alias("node")).distinct()
    groups, links = nodes.withColumn("component", F.col("node")), None
    order = Window.partitionBy("bucket").orderBy(F.desc("ties"), "id")

    def unsettled() -> DataFrame:
        """The members of buckets that hold several groups, with their groups."""
        grouped = members.join(groups.withColumnRenamed("node", "id"), "id")
        mixed = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        return store(grouped.join(mixed.where("low < high").select("bucket"), "bucket"), "unsettled")

    for originals in (*ORIGINALS, None):
        left = unsettled()
        if originals:
            top = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= originals)
            hubs = top.select("bucket", F.col("id").alias("hub"), F.col("component").alias("hub_component"))
            pairs = left.join(hubs, "bucket").where("component <> hub_component").select(
                F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
        else:
            pairs = _pairs_by_rare_words(store(texts.join(left.select("id", "component").distinct(), "id"), "unsettled-texts"))
        found = store(_verified(texts, pairs), "links")
        links = found if links is None else links.union(found)
        groups = store(nodes.join(connected_components(links), "node", "left")
                       .select("node", F.coalesce("component", "node").alias("component")), "groups")

    of_print = same_words.where("n > 1").select("print", F.col("first.id").alias("text_group"))
    with_first = sketched.select("id", "print").join(of_print, "print", "left").select(
        "id", F.coalesce("text_group", "id").alias("text_group"))
    linked = groups.where("node <> component").withColumnRenamed("node", "text_group")
    result = with_first.join(linked, "text_group", "left").select(
        "id", F.coalesce("component", "text_group").alias("group_id"), F.col("text_group").alias("text_group_id"))
    return docs.select(F.col(id_col).cast("long").alias("id")).where("id IS NULL").select(
        "id", F.lit(None).cast("long").alias("group_id"), F.lit(None).cast("long").alias("text_group_id")).union(result)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the least id; columns stay as they are.

    Rows without an id all stay.  Of rows that repeat an id, one stays.
    """
    groups = near_duplicate_groups(docs, id_col, text_col).where("id = group_id").select(F.col("id").alias("_kept_id")).distinct()
    nth = free_name(docs, "_nth")
    unnamed = docs.where(F.col(id_col).isNull())
    kept = docs.join(groups, F.col(id_col).cast("long") == F.col("_kept_id"), "left_semi")
    once = kept.withColumn(nth, F.row_number().over(Window.partitionBy(id_col).orderBy(F.xxhash64(text_col)))).where(
        F.col(nth) == 1).drop(nth)
    return once.unionByName(unnamed)


def near_duplicate_documents(spark, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.withColumnRenamed("id", "doc_id")
