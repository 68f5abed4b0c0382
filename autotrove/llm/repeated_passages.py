"""Removes passages that an earlier document already has, byte by byte.

A byte goes if it lies in a string of 50 bytes that also stands in a document
with a smaller id.  Such strings are found in three steps:

1. Every string of 50 bytes has an anchor: of its 35 runs of 16 bytes, the one
   with the least hash.  Equal strings have equal anchors, and neighbouring
   strings mostly share theirs, so a text falls into pieces of about 18 strings
   with one anchor.  A piece equal to one of a smaller id is a repeat.  Others
   matter only if their anchor has several different pieces.
2. Those pieces, each sent once, are dealt to shards by their anchor.  A shard's
   suffix array with its common prefixes shows which strings are equal, and each
   but those of the smallest id is a repeat.  Pieces of one anchor that fill
   several shards are merged by binary search: a shard looks its strings up
   among the sorted strings of the shards before it.
3. The repeats of a document are merged and cut out of its text.

Pieces around an anchor that very many documents share are dealt by each string
of 50 bytes instead, so no shard gets them all; a task sends equal strings once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autotrove.llm.suffix_arrays import common_prefixes, suffix_array
from autotrove.llm.words import mix, slices

LENGTH = 50
ANCHOR = 16
HOT_DOCUMENTS = 20_000  # that share an anchor, before its strings are dealt one by one
SHARD_BYTES = 1 << 18
CACHED_BYTES = 1 << 17  # of text at a time, so that the arrays over it stay in the processor's cache
ANCHOR_BITS = np.uint64(12)  # of the anchor that a piece's code shows
PIECES_KNOWN = 500_000  # around hot anchors, that a task remembers and sends once

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MOST = np.iinfo(np.int64).max


def _runs_of_16(data: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from every position on; the last 15 positions are no runs."""
    value, factor = data.astype(np.uint64) + np.uint64(1), _MIX
    for step in (1, 2, 4, 8):
        value = value[:-step] * factor + value[step:]
        with np.errstate(over="ignore"):
            factor = factor * factor
    return mix(value)


def anchored_pieces(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor, code, text, first, last) of the pieces around each anchor, within the texts that end at ``ends``.

    ``first`` and ``last`` are the places where a piece's first and last string
    of LENGTH bytes begin.  ``code`` is a hash of the whole piece whose upper
    ANCHOR_BITS are the lower ones of the anchor.
    """
    if len(data) < LENGTH:
        return *np.zeros((2, 0), np.uint64), *np.zeros((3, 0), np.int64)
    runs = least = _runs_of_16(data)
    span, wanted = 1, LENGTH - ANCHOR + 1
    while span < wanted:
        step = min(span, wanted - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    new = np.append(True, least[1:] != least[:-1])
    begins = np.append(0, ends[:-1])
    new[begins[begins < len(new)]] = True
    first = np.flatnonzero(new)
    text = np.searchsorted(ends, first, "right")
    last = np.minimum(np.append(first[1:], len(new)) - 1, ends[text] - LENGTH)
    real = first <= last  # other strings reach into the next text
    first, last, text = first[real], last[real], text[real]
    if (last - first >= LENGTH).any():  # only where the text repeats itself all the time
        cuts = (last - first) // LENGTH + 1
        nth = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        text, end = np.repeat(text, cuts), np.repeat(last, cuts)
        first = np.repeat(first, cuts) + nth * LENGTH
        last = np.minimum(first + LENGTH - 1, end)
    # The first and the last string cover the piece, and four runs of 16 bytes cover a string.
    code = (last - first).astype(np.uint64)
    for string in (first, last):
        for offset in (0, 16, 32, LENGTH - 16):
            code = mix(code * _MIX + runs[string + offset])
    anchor = least[first]
    return anchor, (code >> ANCHOR_BITS) | (anchor << (np.uint64(64) - ANCHOR_BITS)), text, first, last


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in one array, and where each text ends."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    return np.frombuffer(b"".join(t.as_buffer() for t in texts), np.uint8), ends


def _pieces_by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, others, code, anchor): each piece once for about 4 MB of text, with its least id and the packed other ones.

    Most of what is shuffled are these rows.  So the anchor is cut to the 32 bits
    above those in the code, and pieces of one document follow each other, which
    compresses better.
    """
    for batch in batches:
        for part in slices(batch, "text", 4 << 20):
            found = []
            for small in slices(part, "text", CACHED_BYTES):
                anchor, code, text, _, _ = anchored_pieces(*_bytes(small.column("text")))
                found.append((anchor, code, small.column("id").to_numpy()[text]))
            anchor, code, ids = (np.concatenate(x) for x in zip(*found))
            order = np.lexsort((ids, code))  # equal pieces have equal anchors
            anchor, code, ids = anchor[order], code[order], ids[order]
            new = np.append(True, code[1:] != code[:-1])[:len(code)]
            other = ~new & np.append(True, ids[1:] != ids[:-1])[:len(ids)]
            first = np.flatnonzero(new)
            ends = np.cumsum(other)[np.append(first[1:], len(ids)) - 1] if len(first) else first
            offsets = 8 * np.append(0, ends)
            others = pa.Array.from_buffers(pa.binary(), len(first), [
                pa.array(np.diff(offsets) > 0).buffers()[1], pa.py_buffer(offsets.astype(np.int32)),
                pa.py_buffer(ids[other].astype("<i8").tobytes())])
            anchor = (anchor[first] >> ANCHOR_BITS).astype(np.uint32).view(np.int32)
            yield pa.record_batch([pa.array(ids[first]), others, pa.array(code[first].view(np.int64)), pa.array(anchor)],
                                  ["id", "others", "code", "anchor"]).take(pa.array(np.argsort(ids[first], kind="stable")))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, size, packed): the texts compressed one by one, since all of them are shuffled."""
    codec = pa.Codec("zstd", compression_level=1)
    for batch in batches:
        packed = [codec.compress(t.as_buffer(), asbytes=True) for t in batch.column("text")]
        yield pa.record_batch([batch.column("id"), pc.binary_length(batch.column("text")), pa.array(packed, pa.binary())],
                              ["id", "size", "packed"])


def _unpacked(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``max_bytes`` of text, with the texts in a last column ``text``."""
    codec = pa.Codec("zstd")
    for part in slices(batch, "size", max_bytes):
        texts = [codec.decompress(t.as_buffer(), n, asbytes=True) if n else b""
                 for t, n in zip(part.column("packed"), part.column("size").to_pylist())]
        yield part.append_column("text", pa.array(texts, pa.binary()))


def _by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, code, repeat, hot) for every document of a piece; those that neither repeat it nor have to be compared are left out."""
    for batch in batches:
        code, first, several, hot = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("code", "first", "several", "hot"))
        others = batch.column("others")
        times = pc.fill_null(pc.binary_length(others), 0).to_numpy() // 8
        row = np.append(np.arange(len(code)), np.repeat(np.arange(len(code)), times))
        ids = np.append(batch.column("id").to_numpy(), np.frombuffer(b"".join(i.as_buffer() for i in others.drop_null()), "<i8"))
        repeat = ids > first[row]
        kept = repeat | several[row]
        row = row[kept]
        yield pa.record_batch([pa.array(x) for x in (ids[kept], code[row], repeat[kept], hot[row])], ["id", "code", "repeat", "hot"])


PIECE = "key long, id long, print long, start long, size long, piece binary"


def _has(lists: pa.Array, text: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Whether the list of each ``text`` holds the ``code`` beside it."""
    owner = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
    listed = np.sort(pc.list_flatten(lists).to_numpy().view(np.uint64) ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    if not len(listed):
        return np.zeros(len(text), bool)
    wanted = code ^ mix(text.astype(np.uint64) + np.uint64(1))
    return listed[np.minimum(np.searchsorted(listed, wanted), len(listed) - 1)] == wanted


def _print(text: pa.Buffer | bytes) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces to compare, and without text the passages that repeat whole pieces of a smaller id."""
    known: dict[bytes, int] = {}
    for batch in batches:
        for small in _unpacked(batch.sort_by("id"), CACHED_BYTES):
            if len(known) > PIECES_KNOWN:
                known.clear()
            data, ends = _bytes(small.column("text"))
            anchor, code, text, first, last = anchored_pieces(data, ends)
            repeat, several, hot = (_has(small.column(c), text, code) for c in ("repeats", "several", "hot"))
            raw, begins, ids = data.tobytes(), np.append(0, ends), small.column("id").to_numpy()
            prints = {i: _print(small.column("text")[i].as_buffer()) for i in np.unique(text[repeat | several | hot]).tolist()}
            rows = []
            # Pieces that follow each other are one passage.
            at = np.flatnonzero(repeat)
            new = np.append(True, (np.diff(at) > 1) | (text[at[1:]] != text[at[:-1]]))[:len(at)]
            for i, a, b in zip(text[at[new]].tolist(), first[at[new]].tolist(), (last[at[np.append(new[1:], True)[:len(at)]]] + LENGTH).tolist()):
                rows.append((prints[i] ^ a, int(ids[i]), prints[i], a - int(begins[i]), b - a, None))
            # Strings around a hot anchor are pieces of their own.
            at = np.flatnonzero(several | hot)
            times = np.where(hot[at], last[at] - first[at] + 1, 1)
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            at = np.repeat(at, times)
            single = hot[at]
            start = first[at] + nth
            end = np.where(single, start, last[at]) + LENGTH
            for key, i, a, b, alone in zip(anchor[at].view(np.int64).tolist(), text[at].tolist(), start.tolist(), end.tolist(), single.tolist()):
                piece, doc = raw[a:b], int(ids[i])
                if alone:
                    key = _print(piece)
                    if known.setdefault(xxhash.xxh3_128_digest(piece), doc) < doc:
                        key, piece = prints[i] ^ a, None
                rows.append((key, doc, prints[i], a - int(begins[i]), b - a, piece))
            if rows:
                types = (pa.int64(),) * 5 + (pa.binary(),)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      ["key", "id", "print", "start", "size", "piece"])


class _Shards:
    """Compares the pieces of a task, which come sorted by key and id, one shard after another."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []  # key, id, print, start, piece: different pieces only
        self.size = 0
        self.found: list[tuple[int, int, int, int]] = []
        self.key, self.seen = None, {}
        self.earlier = (np.zeros(0, f"S{LENGTH}"), np.zeros(0, np.int64))  # of the key that fills several shards
        self.earlier_key = None

    def add(self, key: int, doc: int, print_: int, start: int, piece: bytes) -> None:
        if key != self.key:
            if len(self.seen) == 1 and self.earlier_key != self.key:
                self.size -= len(self.rows.pop()[4])  # nothing to compare it with
            if self.size >= SHARD_BYTES:
                self.settle()
            self.key, self.seen = key, {}
        first = self.seen.setdefault(piece, doc)
        if first < doc:
            self.found.append((doc, print_, start, start + len(piece)))
        else:
            self.rows.append((key, doc, print_, start, piece))
            self.size += len(piece)
            if self.size >= 3 * SHARD_BYTES // 2:
                self.settle(more=True)

    def settle(self, more: bool = False) -> None:
        """Find the repeats among the pieces held; with ``more``, pieces of the last key are still to come."""
        if self.rows:
            keys, ids, prints, starts, pieces = zip(*self.rows)
            data = np.frombuffer(b"".join(pieces), np.uint8)
            ends = np.cumsum([len(p) for p in pieces])
            of = np.repeat(np.arange(len(pieces)), np.diff(ends, prepend=0))
            order = suffix_array(data)
            group = np.cumsum(common_prefixes(data, order) < LENGTH) - 1
            whole = order + LENGTH <= ends[of[order]]
            doc = np.asarray(ids, np.int64)[of[order]]
            least = np.full(group[-1] + 1, _MOST)
            np.minimum.at(least, group[whole], doc[whole])
            least = least[group]
            last = np.asarray(keys)[of[order]] == keys[-1]
            if self.earlier_key == keys[0]:
                mine = np.flatnonzero(whole & (np.asarray(keys)[of[order]] == keys[0]))
                strings = self._strings(data, order[mine])
                at = np.minimum(np.searchsorted(self.earlier[0], strings), len(self.earlier[0]) - 1)
                match = self.earlier[0][at] == strings
                least[mine[match]] = np.minimum(least[mine[match]], self.earlier[1][at[match]])
            if more:
                mine = np.flatnonzero(whole & last)
                strings, own = self._strings(data, order[mine]), least[mine]
                if self.earlier_key == keys[-1]:
                    strings, own = np.concatenate([self.earlier[0], strings]), np.concatenate([self.earlier[1], own])
                strings, first = np.unique(strings, return_index=True)  # the least id of equal strings is the earlier one
                self.earlier, self.earlier_key = (strings, own[first]), keys[-1]
            repeat = np.zeros(len(data) + 1, np.int8)
            repeat[order[whole & (least < doc)]] = 1
            edges = np.flatnonzero(np.diff(repeat, prepend=0))
            begins = ends - [len(p) for p in pieces]
            for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
                i = of[a]
                offset = starts[i] - int(begins[i])
                self.found.append((ids[i], prints[i], a + offset, b - 1 + LENGTH + offset))
        if not more:
            self.earlier_key = None
        self.rows, self.size = [], 0

    @staticmethod
    def _strings(data: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at]).view(f"S{LENGTH}").ravel()

    def take(self) -> pa.RecordBatch:
        found, self.found = self.found, []
        return pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 4)],
                               ["id", "print", "start", "end"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shards = _Shards()
    for batch in batches:
        settled = batch.filter(pc.is_null(batch.column("piece")))
        yield pa.record_batch([*(settled.column(c) for c in ("id", "print", "start")),
                               pc.add(settled.column("start"), settled.column("size"))], ["id", "print", "start", "end"])
        batch = batch.filter(pc.is_valid(batch.column("piece")))
        numbers = (batch.column(c).to_numpy().tolist() for c in ("key", "id", "print", "start"))
        for row in zip(*numbers, batch.column("piece").to_pylist()):
            shards.add(*row)
        yield shards.take()
    shards.settle()
    yield shards.take()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _unpacked(batch, 8 << 20):
            spans, kept = [], []
            for text, repeats in zip(part.column("text"), part.column("repeats")):
                text = text.as_buffer()
                merged: list[list[int]] = []
                if repeats.is_valid:
                    print_ = _print(text)
                    own = repeats.values.field("print").to_numpy() == print_
                    start, end = (repeats.values.field(c).to_numpy()[own] for c in ("start", "end"))
                    order = np.argsort(start, kind="stable")
                    start, reach = start[order], np.maximum.accumulate(end[order]) if len(end) else end
                    if len(start):
                        gap = np.flatnonzero(start[1:] > reach[:-1])
                        merged = np.stack([start[np.append(0, gap + 1)], reach[np.append(gap, len(reach) - 1)]], 1).tolist()
                raw, at, rest = bytes(text), 0, []
                for a, b in merged:
                    rest.append(raw[at:a])
                    at = b
                kept.append(b"".join([*rest, raw[at:]]))
                spans.append([{"start": a, "end": b} for a, b in merged])
            yield pa.record_batch([
                part.column("id"), pc.cast(pc.binary_length(part.column("text")), pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array(kept, pa.binary())], ["id", "n_bytes", "removed", "kept"])


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, removed, kept) for every row of ``docs``: the removed byte ranges and the bytes left.

    Texts are compared as UTF-8 bytes and as they were before any removal, so
    ``kept`` may cut a character in two.  A null text counts as an empty one.
    Rows without an id stay whole and repeat nothing.  Rows that share an id
    do not count as earlier than each other.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    named = texts.where("id IS NOT NULL")
    packed, unnamed = (t.mapInArrow(_packed, "id long, size int, packed binary") for t in (named, texts.where("id IS NULL")))
    packed = packed.where("id IS NOT NULL")  # as the inner join would ask; so both joins share one shuffle of the texts
    pieces = named.mapInArrow(_pieces_by_task, "id long, others binary, code long, anchor int")
    # One row for each piece and task's slice of text, however many documents share it.  Dealt by anchor, they serve all windows.
    shared = pieces.repartition("anchor").selectExpr("*", f"shiftrightunsigned(code, {64 - int(ANCHOR_BITS)}) AS rest").selectExpr(
        "*", "min(id) OVER (PARTITION BY anchor, rest, code) AS first").selectExpr(
        "code", "id", "others", "first", "sum(1 + coalesce(octet_length(others), 0) DIV 8) OVER (PARTITION BY anchor, rest) AS n",
        "min(code) OVER (PARTITION BY anchor, rest) < max(code) OVER (PARTITION BY anchor, rest) AS several").where("n > 1").select(
        "code", "id", "others", "first", "several", (F.col("several") & (F.col("n") > HOT_DOCUMENTS)).alias("hot"))
    code, repeat, hot = F.col("code"), F.col("repeat"), F.col("hot")
    wanted = shared.mapInArrow(_by_document, "id long, code long, repeat boolean, hot boolean").groupBy("id").agg(
        F.collect_list(F.when(repeat, code)).alias("repeats"), F.collect_list(F.when(~repeat & ~hot, code)).alias("several"),
        F.collect_list(F.when(~repeat & hot, code)).alias("hot"))
    pieces = packed.join(wanted, "id").mapInArrow(_pieces, PIECE)
    repeats = pieces.repartition("key").sortWithinPartitions("key", "id").mapInArrow(
        _repeats, "id long, print long, start long, end long")
    by_id = repeats.groupBy("id").agg(F.collect_list(F.struct("print", "start", "end")).alias("repeats"))
    return packed.join(by_id, "id", "left").unionByName(unnamed, allowMissingColumns=True).mapInArrow(
        _cut, "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def repeated_passages(spark, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a digest of what is left."""
    cut = without_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
