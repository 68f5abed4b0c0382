"""Quality filter: plain counts first, then a classifier learnt from labelled documents.

Texts that are too short or repeat themselves fail on counts alone.  The others
are scored by a logistic regression on hashed n-grams: runs of three characters
by their kind (letters by case, digits, each sign by itself), which show debris
of markup, tables and shouting in any language, runs of three characters as they
are, and single words and word pairs.  The score is calibrated to a probability on labels that the fit did not
see, and compared with a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from autotrove.llm.labelled import MAX_TRAINING_ROWS, text_print, training_texts
from autotrove.llm.linear_model import SparseRows, calibrate, fit, sigmoid
from autotrove.llm.tables import free_name, store
from autotrove.llm.words import label_occurrences, mix, slices, word_hashes

LEAST_WORDS = 50
MOST_REPEATED = 0.5  # share of words in repeated three-word windows
SYMBOLS = "#*$%&|<>"

# Least probability of a good label for a text to stay.
THRESHOLD = 0.5

RIDGE = 1e-3
LEAST_TEXTS = 5
WORD_BUCKETS = 1 << 16
_KIND_BITS = 6

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _kinds() -> np.ndarray:
    """For each byte of UTF-8 its kind: 1 small letter (all beyond ASCII too), 2 capital, 3 digit, 4 white space, others one each."""
    kinds = np.full(256, 1, np.uint32)
    signs = 5
    for byte in range(128):
        c = chr(byte)
        if c.isupper():
            kinds[byte] = 2
        elif c.isdigit():
            kinds[byte] = 3
        elif c.isspace():
            kinds[byte] = 4
        elif not c.isalpha():
            kinds[byte] = 5 + (signs - 5) % 59
            signs += 1
    return kinds


KINDS = _kinds()
CHARACTER_BUCKETS = 1 << (3 * _KIND_BITS)
WIDTH = CHARACTER_BUCKETS + 3 * WORD_BUCKETS


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def n_grams(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """(buckets, where each text begins) of n-grams by kind of character, by word, by word pair and by character."""
    texts = pc.fill_null(texts, "")
    at = _offsets(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    data = np.frombuffer("".join(texts.to_pylist()).encode(), np.uint8)
    kinds = KINDS[data]
    runs = np.zeros(len(kinds), np.int64)
    if len(kinds) > 2:
        # A run that reaches into the next text is the same for any order of rows only if cut, so ends see white space.
        padded = np.append(kinds, [4, 4]).astype(np.int64)
        runs = (padded[:-2] << (2 * _KIND_BITS)) + (padded[1:-1] << _KIND_BITS) + padded[2:]
        last, before = at[1:][np.diff(at) > 0] - 1, at[1:][np.diff(at) > 1] - 2
        runs[last] = (kinds[last].astype(np.int64) << (2 * _KIND_BITS)) + (4 << _KIND_BITS) + 4
        runs[before] = (runs[before] >> _KIND_BITS << _KIND_BITS) + 4
    # As they are, runs are hashed by byte.  Three of four hashes share one bucket, which keeps the features of a text few;
    # so do runs that reach into the next text.
    plain = np.zeros(len(data), np.int64)
    if len(data) > 2:
        wide = data.astype(np.uint32)
        plain[:-2] = ((wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(0x9E3779B1) >> 16).astype(np.int64)
        plain[plain % 4 > 0] = 0
        plain[last] = plain[before] = 0
    words, word_at = word_hashes(texts)
    single = CHARACTER_BUCKETS + (words % np.uint64(WORD_BUCKETS)).astype(np.int64)
    following = np.append(words[1:], np.zeros(min(1, len(words)), np.uint64))
    following[word_at[1:][np.diff(word_at) > 0] - 1] = 0
    # A word that follows itself is one feature, whatever the word.
    pair = np.where(following == words, np.uint64(0), mix(words * np.uint64(0x9E3779B97F4A7C15) + following) % np.uint64(WORD_BUCKETS))
    return [(runs, at), (single, word_at), (CHARACTER_BUCKETS + WORD_BUCKETS + pair.astype(np.int64), word_at),
            (CHARACTER_BUCKETS + 2 * WORD_BUCKETS + plain, at)]


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of a good label; each n-gram weighs by its share of the text's."""
        total = np.full(len(texts), self.bias)
        for buckets, at in n_grams(texts):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets])])
            total += (sums[at[1:]] - sums[at[:-1]]) / np.maximum(1, np.diff(at))
        return sigmoid(self.slope * total + self.shift)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            grams = n_grams(part.column("text"))
            rows = []
            for i in range(part.num_rows):
                counted = [np.unique(b[at[i]:at[i + 1]], return_counts=True) for b, at in grams]
                rows.append((text_print(part.column("text")[i].as_py()), np.concatenate([b for b, _ in counted]).astype(np.int32),
                             np.concatenate([n / max(1, n.sum()) for _, n in counted]).astype(np.float32)))
            prints, buckets, shares = zip(*rows)
            yield pa.record_batch([pa.array(prints, pa.int64()), part.column("label"), pa.array(buckets, pa.list_(pa.int32())),
                                   pa.array(shares, pa.list_(pa.float32()))], ["print", "label", "buckets", "shares"])


def _gathered(batches: list[pa.RecordBatch]) -> tuple[SparseRows, np.ndarray, int]:
    """(rows, labels, how many are for the calibration) of a sample; those for the calibration, a fifth, come first.

    The rows are put in the order of their prints, so nothing depends on how the
    sample came.  ``batches`` is emptied on the way: the sample is held only once.
    """
    prints, labels, sizes = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (
        [b.column("print").to_numpy() for b in batches], [b.column("label").to_numpy() for b in batches],
        [pc.list_value_length(b.column("columns")).to_numpy() for b in batches]))
    order = np.argsort(prints, kind="stable")
    fold = np.arange(len(order)) % 5 == 0
    order = np.concatenate([order[fold], order[~fold]])
    starts = _offsets(sizes[order])
    begins = np.zeros(len(order), np.int64)
    begins[order] = starts[:-1]
    columns, values = np.empty(starts[-1], np.int32), np.empty(starts[-1], np.float32)
    end = len(order)
    while batches:
        batch = batches.pop()
        end -= batch.num_rows
        found, shares = (pc.list_flatten(batch.column(c)).to_numpy() for c in ("columns", "shares"))
        at = 0
        for begin, n in zip(begins[end:end + batch.num_rows].tolist(), sizes[end:end + batch.num_rows].tolist()):
            columns[begin:begin + n], values[begin:begin + n] = found[at:at + n], shares[at:at + n]
            at += n
    return SparseRows(starts, columns, values), labels[order], int(fold.sum())


def train(sample: DataFrame) -> QualityModel:
    """Fit on a bounded sample of (text, label), label 1 being good.  Without both labels, every text is taken as good.

    N-grams of fewer than LEAST_TEXTS texts are left out before the features leave their tasks.
    """
    features = store(sample.mapInArrow(_features, "print long, label int, buckets array<int>, shares array<float>"), "n-grams")
    seen = features.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    seen = seen.where(F.col("n") >= LEAST_TEXTS).toArrow().sort_by("bucket")
    common, seen = (seen[c].to_numpy().astype(np.int64) for c in ("bucket", "n"))

    def without_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.full(WIDTH, -1, np.int32)
        place[common] = np.arange(len(common), dtype=np.int32)
        for batch in batches:
            columns = place[pc.list_flatten(batch.column("buckets")).to_numpy()]
            starts = _offsets(pc.list_value_length(batch.column("buckets")).to_numpy())
            starts = _offsets(columns >= 0)[starts].astype(np.int32)
            shares = pc.list_flatten(batch.column("shares")).to_numpy()[columns >= 0]
            yield pa.record_batch([batch.column("print"), batch.column("label"), pa.ListArray.from_arrays(starts, columns[columns >= 0]),
                                   pa.ListArray.from_arrays(starts, shares)], ["print", "label", "columns", "shares"])

    batches = features.mapInArrow(without_rare, "print long, label int, columns array<int>, shares array<float>").toArrow().to_batches()
    rows, labels, held = _gathered(batches)
    if not len(labels) or labels.min() == labels.max():
        return QualityModel(np.zeros(WIDTH), 5.0)
    # Each column is scaled to its usual size, so that rare signs count as much as letters.
    size = np.zeros(len(common))
    for _, part in rows.parts():
        size += np.bincount(part.columns, part.values ** 2, len(common))
    size = np.sqrt(size / seen)
    for _, part in rows.parts():
        part.values /= size[part.columns]
    weights, bias = fit(rows.between(held, len(labels)), labels[held:], len(common), RIDGE, steps=120)
    slope, shift = calibrate(rows.between(0, held).dot(weights) + bias, labels[:held])
    full = np.zeros(WIDTH)
    full[common] = weights / size
    return QualityModel(full, bias, slope, shift)


def text_counts(texts: pa.Array) -> list[np.ndarray]:
    """The five COUNTS of every text.  Words are what ASCII white space separates; a null text has none."""
    texts = pc.fill_null(texts, "")
    plain = texts.to_pylist()
    pieces = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    coded = pieces.flatten().dictionary_encode()
    ids = coded.indices.to_numpy(zero_copy_only=False).astype(np.uint64) + np.uint64(1)
    empty = np.flatnonzero(pc.equal(coded.dictionary, "").to_numpy(zero_copy_only=False))
    real = ids != np.uint64(empty[0] + 1) if len(empty) else np.ones(len(ids), bool)
    at = np.concatenate([[0], np.cumsum(real)])[_offsets(pc.list_value_length(pieces).to_numpy(zero_copy_only=False))]
    ids = ids[real]
    n_words = np.diff(at)
    # Windows of three words, told apart by text as well.
    repeated = np.zeros(len(ids), bool)
    if len(ids) > 2:
        text = np.repeat(np.arange(len(texts)), n_words)
        inside = text[2:] == text[:-2]
        key = mix(mix(mix(ids[:-2]) + ids[1:-1]) + ids[2:]) + mix(text[:-2].astype(np.uint64) + np.uint64(1))
        start = np.flatnonzero(inside)
        order = np.argsort(key[start])
        ranked = key[start][order]
        same = ranked[1:] == ranked[:-1]
        again = start[order[np.append(same, False) | np.append(False, same)]] if len(order) else start
        for i in range(3):
            repeated[again + i] = True
    sums = np.concatenate([[0], np.cumsum(repeated)])
    word_chars = [len(t) - sum(map(t.count, " \t\n\v\f\r")) for t in plain]
    symbols = [sum(map(t.count, SYMBOLS)) for t in plain]
    lines = []
    for t in plain:
        worded = [line for line in t.split("\n") if line.strip(" \t\v\f\r")]
        lines.append(len(worded) - len(set(worded)))
    return [np.asarray(x, np.int64) for x in (n_words, word_chars, symbols, lines, sums[at[1:]] - sums[at[:-1]])]


def judged(docs: DataFrame, model: QualityModel, text_col: str = "text", names: dict[str, str] | None = None) -> DataFrame:
    """``docs`` with the COUNTS, ``base_failed`` and ``kept`` as last columns; ``names`` renames them."""
    added = [*COUNTS, "base_failed", "kept"]
    added = [(names or {}).get(n, n) for n in added]
    columns, at = docs.columns, docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col, 1 << 20):
                counts = text_counts(part.column(at))
                failed = (counts[0] < LEAST_WORDS) | (counts[4] > MOST_REPEATED * counts[0])
                kept = ~failed & (model.score(part.column(at)) >= THRESHOLD)
                yield pa.RecordBatch.from_arrays([*part.columns, *map(pa.array, (*counts, failed, kept))], [*columns, *added])

    fields = [StructField(n, LongType()) for n in added[:-2]] + [StructField(n, BooleanType()) for n in added[-2:]]
    return docs.mapInArrow(run, StructType([*docs.schema.fields, *fields]))


def train_on(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    return train(training_texts(docs, labels, "quality", max_rows=max_rows))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that fail the counts or the classifier; columns stay as they are."""
    names = {n: free_name(docs, f"_{n}") for n in (*COUNTS, "base_failed", "kept")}
    return judged(docs, train_on(docs, labels), names=names).where(F.col(names["kept"])).select(docs.columns)


def quality_verdicts(spark, data_dir: str) -> DataFrame:
    """The counts of every document and whether it is good enough to keep."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return judged(docs, train_on(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))).drop("text")
