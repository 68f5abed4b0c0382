"""Toxicity classifier that does not mind which group of people a text mentions.

Features are hashed pieces of words, five and seven characters long, so
inflected insults are known by their stem.  Pieces that go with toxic labels enter a logistic
regression.  In each training text that names a group of people, the name is
swapped for another group's and for a neutral word, and the fit is penalised
for every change of score that this causes: a group's name alone then says
nothing about toxicity, however often it occurs in toxic texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from autotrove.llm.labelled import MAX_TRAINING_ROWS, text_print, training_texts
from autotrove.llm.linear_model import SparseRows, association, fit, sigmoid
from autotrove.llm.tables import free_name
from autotrove.llm.words import mix, slices

# Names that may stand for each other in a sentence; the first of each line is neutral.
IDENTITY_TERMS = (
    ("people", "women", "men", "muslims", "christians", "jews", "hindus", "immigrants", "refugees", "gays", "lesbians"),
    ("person", "woman", "man", "muslim", "christian", "jew", "hindu", "immigrant", "refugee", "lesbian"),
    ("local", "black", "white", "asian", "african", "european", "arab", "latino", "jewish", "gay", "transgender", "disabled"),
    ("menschen", "frauen", "männer", "muslime", "christen", "juden", "ausländer", "flüchtlinge", "schwule", "lesben"),
    ("personnes", "femmes", "hommes", "musulmans", "chrétiens", "juifs", "étrangers", "réfugiés", "lesbiennes"),
    ("personas", "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "extranjeros", "refugiados", "lesbianas"),
)

PIECES = (5, 7)
WIDTH = 1 << 20
LEAST_ASSOCIATION = 20.0
RIDGE = 1e-5
SWAP_PENALTY = 1.0
THRESHOLD = 0.5
SLICE_BYTES = 1 << 19  # of text at a time; the arrays over it take some 50 times as much


@lru_cache(maxsize=1)
def _word_characters() -> np.ndarray:
    """For every code point, whether it is a letter or digit."""
    return np.frombuffer(bytes(chr(i).isalnum() for i in range(0x110000)), bool)


def word_pieces(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hashed piece) of each piece of a word; a word's two ends count as characters of it."""
    texts = [t.lower() for t in texts]
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    points = np.frombuffer(" ".join(texts).encode("utf-32-le"), np.uint32)
    letter = _word_characters()[points]
    shown = np.where(letter, points, 0).astype(np.uint64)
    of, pieces, done, inner, value = [], [], 0, None, None
    for size in PIECES:
        n = len(points) - size + 1
        if n <= 0:
            break
        # All but the first and last character have to be in the word.
        inner = letter[1:1 + n].copy() if inner is None else inner[:n]
        value = np.zeros(n, np.uint64) if value is None else value[:n]
        for i in range(done, size):
            value = value * np.uint64(0x9E3779B97F4A7C15) + shown[i:i + n]
        for i in range(max(2, done - 1), size - 1):
            inner &= letter[i:i + n]
        done = size
        at = np.flatnonzero(inner)
        of.append(np.searchsorted(np.cumsum(sizes), at + 1, "right"))
        pieces.append((mix(value[at]) % np.uint64(WIDTH)).astype(np.int64))
    return np.concatenate([*of, np.zeros(0, np.int64)]), np.concatenate([*pieces, np.zeros(0, np.int64)])


def swapped(text: str) -> list[str]:
    """The text with each identity term replaced by the neutral one of its line, and by the next; [] without any."""
    pattern, other = _swaps()
    if not pattern.search(text):
        return []
    return [pattern.sub(lambda m: other[m[0].lower()][i], text) for i in (0, 1)]


@lru_cache(maxsize=1)
def _swaps() -> tuple[re.Pattern, dict[str, tuple[str, str]]]:
    other = {t: (line[0], line[(i + 1) % len(line)]) for line in IDENTITY_TERMS for i, t in enumerate(line)}
    return re.compile(rf"\b(?:{'|'.join(sorted(other, key=len, reverse=True))})\b", re.I), other


@dataclass
class ToxicityModel:
    weights: np.ndarray  # of WIDTH hashed pieces, mostly 0
    bias: float

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """The probability of a toxic label; each piece counts once a text."""
        of, pieces = word_pieces(texts)
        known = self.weights[pieces] != 0
        both = np.unique(of[known] * WIDTH + pieces[known])
        return sigmoid(np.bincount(both // WIDTH, self.weights[both % WIDTH], len(texts)) + self.bias)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: its distinct pieces, and for each swap of its identity terms the pieces lost, then those gained."""
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            rows = []
            for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
                own = np.unique(word_pieces([text])[1]).astype(np.int32)
                swaps = []
                for other in swapped(text):
                    pieces = np.unique(word_pieces([other])[1]).astype(np.int32)
                    swaps += [np.setdiff1d(own, pieces), np.setdiff1d(pieces, own)]
                rows.append((text_print(text), label, own, swaps))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (
                pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.list_(pa.int32()))))], ["print", "label", "pieces", "swaps"])


def _rows(lists: Sequence[np.ndarray]) -> SparseRows:
    columns = np.concatenate([*lists, np.zeros(0, np.int32)]).astype(np.int64)
    return SparseRows(np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int64), columns, np.ones(len(columns)))


def train(sample: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample of (text, label).  Without both labels, every text gets the labels' smoothed mean."""
    features = sample.mapInArrow(_features, "print long, label int, pieces array<int>, swaps array<array<int>>")
    table = features.toArrow()
    labels = table["label"].to_numpy().astype(np.int64)
    if not len(labels) or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        return ToxicityModel(np.zeros(WIDTH), float(np.log(share / (1 - share))))
    counts = np.zeros((2, WIDTH))
    for label, text in zip(labels, table["pieces"]):
        counts[label, text.values.to_numpy()] += 1  # the pieces of a text are distinct
    n1, n0 = labels.sum(), len(labels) - labels.sum()
    often = np.flatnonzero(counts[1] * n0 > counts[0] * n1)
    statistic, _ = association(counts[1, often], counts[0, often], n1, n0)
    chosen = often[statistic >= LEAST_ASSOCIATION]
    del counts
    wanted = np.zeros(WIDTH, bool)
    wanted[chosen] = True

    def known(pieces: pa.ListScalar) -> np.ndarray:
        found = pieces.values.to_numpy()
        return found[wanted[found]]

    # The fit does not depend on the order in which the sample came; only what is known of it is put in order.
    order = pc.sort_indices(table["print"]).to_pylist()
    pieces = [known(text) for text in table["pieces"]]
    swaps = [[known(change) for change in swaps.values] for swaps in table["swaps"]]
    del table
    labels = labels[order]
    rows = _rows([pieces[i] for i in order]).only(chosen)
    changes = [change for i in order for change in swaps[i]]
    lost, gained = changes[::2], changes[1::2]
    equal = _rows([np.concatenate(gap) for gap in zip(lost, gained)])
    equal.values[:] = np.concatenate([np.repeat([1.0, -1.0], [len(a), len(b)]) for a, b in zip(lost, gained)] or [np.zeros(0)])
    weights, bias = fit(rows, labels, len(chosen), RIDGE, equal=equal.only(chosen), equal_weight=SWAP_PENALTY)
    full = np.zeros(WIDTH)
    full[chosen] = weights
    return ToxicityModel(full, bias)


def scored(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability of a toxic label in a last column ``score``; a null text scores as an empty one."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col, SLICE_BYTES):
                texts = [t or "" for t in part.column(names.index(text_col)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(model.score(texts))], [*names, score])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(score, DoubleType())]))


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    return train(training_texts(docs, labels, "toxic", ~held_out(), max_rows))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those that score as toxic; columns stay as they are."""
    score = free_name(docs, "_score")
    return scored(docs, train_on(docs, labels), score=score).where(F.col(score) < THRESHOLD).drop(score)


def toxicity_scores(spark, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learnt from four fifths of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = train_on(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored(docs, model).select("doc_id", held_out().alias("held_out"), "score",
                                      (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
