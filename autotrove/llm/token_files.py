"""Token ids of a corpus in compact binary files, in the order of the document ids.

Each file holds one range of document ids::

    magic | Simple-8b words | first word of each block | document ids | tokens of each document | sizes of the sections

so a reader finds any document, or any block of tokens, from the end of the file.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from autotrove.llm.files import new_file, reading, writing
from autotrove.llm.simple8b import BLOCK, decode, encode
from autotrove.llm.tables import store
from autotrove.llm.words import slices
from autotrove.session import scratch_path

MAGIC = b"TOKENS8B"
WRITTEN = "path string, first_id long, n_tokens long"

# Pieces whose ids a worker remembers; rarer ones are encoded again.
REMEMBERED = 400_000

# Signs that may follow a word; an apostrophe is none, since it can begin an ending.
TAIL_SIGNS = "!\"#$%&()*+,-./:;<=>?@[]^_`{|}~"

# A null document id is stored as the least long.
NO_ID = -(1 << 63)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> tuple[Tokenizer, dict[str, bytes]]:
    return Tokenizer.from_file(path), {}


def _word_and_tail(piece: str) -> tuple[str, str]:
    """A word apart from the signs after it, which these tokenizers encode apart, so that each word is encoded once."""
    word = piece.rstrip(TAIL_SIGNS)
    if not word.isalpha():
        return piece, ""
    return word.lower() if word.isascii() else word, piece[len(word):]


def token_ids(texts: pa.Array, tokenizer: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all texts, each followed by ``end_id``; number of ids of each text)

    For tokenizers that ignore case, drop white space and never join what it
    separates, nor a word and the signs after it: each distinct word is encoded once.
    """
    model, known = _tokenizer(tokenizer)
    split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    coded = split.flatten().dictionary_encode()
    pieces = coded.dictionary.to_pylist()
    parts = list(map(_word_and_tail, pieces))
    new = list(dict.fromkeys(x for pair in parts for x in pair if x not in known))
    fresh: dict[str, bytes] = {}
    for i in range(0, len(new), 20_000):
        some = new[i:i + 20_000]
        fresh.update(zip(some, (np.array(e.ids, np.uint32).tobytes() for e in model.encode_batch(some, add_special_tokens=False))))

    def get(part: str) -> bytes:
        return known[part] if part in known else fresh[part]

    ids = [get(word) + get(tail) if tail else get(word) for word, tail in parts]
    for piece in new[:max(0, REMEMBERED - len(known))]:
        known[piece] = fresh[piece]
    flat = np.frombuffer(b"".join(ids), np.uint32)
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    starts = np.cumsum(sizes) - sizes
    word = coded.indices.to_numpy(zero_copy_only=False)
    if not len(word):
        return np.full(len(texts), end_id, np.uint32), np.ones(len(texts), np.int64)
    lengths = sizes[word]
    ends = np.cumsum(lengths)
    out = flat[np.repeat(starts[word] - ends + lengths, lengths) + np.arange(ends[-1])]
    per_text = np.concatenate([[0], ends])[np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]
    return np.insert(out, per_text, end_id), np.diff(per_text, prepend=0) + 1


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of every text; (path, first_id, n_tokens) of each file.

    A null or empty text has only the end id.  A null document id sorts first.
    Rows that repeat an id are stored as often as they occur.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        path, blocks, names, sizes = new_file(folder, ".tokens"), [], [], []
        words, rest = 0, np.zeros(0, np.uint32)
        with writing(path) as out:
            out.write(MAGIC)

            def put(values: np.ndarray) -> int:
                coded, begins = encode(values)
                out.write(coded.astype("<u8").tobytes())
                blocks.append(begins + words)
                return len(coded)

            for batch in batches:
                for part in slices(batch, "text", 4 << 20):
                    ids, lengths = token_ids(part.column("text"), tokenizer, end_id)
                    names.append(pc.fill_null(part.column("id"), NO_ID).to_numpy(zero_copy_only=False))
                    sizes.append(lengths)
                    rest = np.concatenate([rest, ids])
                    whole = len(rest) // BLOCK * BLOCK
                    words += put(rest[:whole])
                    rest = rest[whole:]
            words += put(rest)
            sections = [np.concatenate(x) if x else np.zeros(0) for x in (blocks, names, sizes)]
            for section in sections:
                out.write(section.astype("<i8").tobytes())
            out.write(struct.pack("<3q", words, len(sections[0]), len(sections[1])))
        if len(sections[1]):
            yield pa.record_batch([pa.array([path]), pa.array([int(sections[1][0])]), pa.array([int(sections[2].sum())])],
                                  ["path", "first_id", "n_tokens"])

    ordered = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartitionByRange("id")
    return store(ordered.sortWithinPartitions("id").mapInArrow(write, WRITTEN), "token-index")


def read_token_files(index: DataFrame, per_document, returns: str) -> DataFrame:
    """(id, start, n_tokens, value) of every document, from the files that ``index`` names.

    ``start`` counts the ids of all documents before it in all files, and
    ``value`` is what ``per_document`` makes of its array of ids (unsigned
    32-bit), of SQL type ``returns``.
    """
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    files = index.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))  # one row a file

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield from _documents(row["path"], row["before"], per_document)

    # With a number of its own, the shuffle is not merged into one task, however short the paths are.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(tasks, "path").mapInArrow(read, f"id long, start long, n_tokens long, value {returns}")


def _documents(path: str, start: int, per_document) -> Iterator[pa.RecordBatch]:
    with reading(path) as file:
        size = file.size()
        file.seek(size - 24)
        n_words, n_blocks, n_docs = struct.unpack("<3q", file.read(24))
        file.seek(8 + 8 * n_words)
        blocks, names, lengths = (np.frombuffer(file.read(8 * n), "<i8") for n in (n_blocks, n_docs, n_docs))
        blocks = np.append(blocks, n_words)
        ends = np.cumsum(lengths)
        doc, held, first = 0, np.zeros(0, np.uint32), 0
        step = 1 << 13  # blocks decoded at once
        for b in range(0, n_blocks, step):
            low, high = blocks[b], blocks[min(b + step, n_blocks)]
            file.seek(8 + 8 * int(low))
            held = np.concatenate([held, decode(np.frombuffer(file.read(8 * int(high - low)), "<u8")).astype(np.uint32)])
            last = int(np.searchsorted(ends, first + len(held), "right"))
            rows = []
            for i in range(doc, last):
                a, z = int(ends[i] - lengths[i]), int(ends[i])
                rows.append((None if names[i] == NO_ID else int(names[i]), start + a, z - a, per_document(held[a - first:z - first])))
            if rows:
                yield pa.record_batch([pa.array(x) if k else pa.array(x, pa.int64()) for k, x in enumerate(zip(*rows))],
                                      ["id", "start", "n_tokens", "value"])
                held = held[int(ends[last - 1]) - first:]
                first, doc = int(ends[last - 1]), last


def checksum(ids: np.ndarray) -> int:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


def tokenized_documents(spark, data_dir: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Store all documents as token files and list each document's place and checksum as the files hold them.

    ``tokenizer`` is a file of the tokenizers library, by default the word-level
    one in the folder that the environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    index = write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), scratch_path(spark, "tokens"), tokenizer, end_id)
    return read_token_files(index, checksum, "long").withColumnsRenamed({"id": "doc_id", "value": "ids_crc32"})
