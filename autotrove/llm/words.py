"""Words of whole texts as arrays of hashes, computed batch-wise inside tasks."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

PUNCTUATION = string.punctuation + "«»“”„‘’…–—¡¿·"

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that equal inputs stay equal and others look random."""
    x = (x ^ (x >> _SHIFT)) * _MIX2
    x = (x ^ (x >> _SHIFT)) * _MIX
    return x ^ (x >> _SHIFT)


def _hash(word: str) -> int:
    word = word.strip(PUNCTUATION).lower()
    return xxhash.xxh3_64_intdigest(word) or 1 if word else 0


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of every text, and where each text begins in that array (one entry more than texts).

    Words are split at ASCII white space, lower-cased and freed of punctuation
    at both ends; what is then empty is no word.  A null text has no words.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    coded = split.flatten().dictionary_encode()
    table = np.fromiter(map(_hash, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    hashes = table[coded.indices.to_numpy(zero_copy_only=False)] if len(table) else np.zeros(0, np.uint64)
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))]).astype(np.int64)
    real = hashes != 0
    return hashes[real], np.concatenate([[0], np.cumsum(real)])[offsets].astype(np.int64)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words; a shorter text is one run; no words give none."""
    if len(words) == 0:
        return words
    n = max(1, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(min(size, len(words))):
        out = out * _MIX + words[i:i + n]
    return mix(out)


def label_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Make repeated hashes differ by their occurrence number, so that every entry is unique."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if new.all():
        return hashes
    at = np.arange(len(ranked))
    nth = at - np.maximum.accumulate(np.where(new, at, 0))
    out = hashes.copy()
    out[order] = np.where(nth > 0, mix(ranked + nth.astype(np.uint64) * _MIX), ranked)
    return out


def slices(batch: pa.RecordBatch, text: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``max_bytes`` of text, or one longer text; bounds working memory.

    ``text`` may also name a column with the texts' sizes.
    """
    if not batch.num_rows:
        return
    sizes = batch.column(text)
    sizes = sizes if pa.types.is_integer(sizes.type) else pc.binary_length(sizes)
    sizes = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, "right")))
        yield batch.slice(start, end - start)
        start = end
