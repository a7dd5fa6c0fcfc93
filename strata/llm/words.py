"""Words of texts as NumPy arrays of 64-bit hashes, and joins by document.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Bytes of text that a task handles at once.  Split into words, they take about ten times the memory.
TEXT_BYTES = 2 << 20
ODD = 0x9E3779B97F4A7C15


class WordHashes(dict):
    """Hashes by word, each worked out when it is first asked for."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxh3_64_intdigest(word)
        return value


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a bounded number of text bytes (or one row)."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
            yield batch.slice(start, end - start)
            start = end


def text_bytes(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """UTF-8 texts of a batch; a NULL counts as empty."""
    return [x or b"" for x in batch[column].cast(pa.binary()).to_pylist()]


def hash_words(texts: list[bytes], lower: bool, known: WordHashes | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, text after text, and where each text's words start
    (with the end of the last as an extra entry)."""
    words = [(x.translate(LOWER) if lower else x).split() for x in texts]
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(x) for x in words], out=starts[1:])
    known = WordHashes() if known is None else known
    return np.fromiter(map(known.__getitem__, chain.from_iterable(words)), np.uint64, int(starts[-1])), starts


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(values: np.ndarray, size: int, factor: int = ODD) -> np.ndarray:
    """One hash for each ``size`` consecutive values, by their first position."""
    if len(values) < size:
        return np.zeros(0, np.uint64)
    out, have, part, width = None, 0, values, 1
    times = lambda n: np.uint64(pow(factor, n, 1 << 64))
    while True:
        if size & width:
            if out is None:
                out = part
            else:
                n = len(values) - have - width + 1
                out = out[:n] + times(have) * part[have:have + n]
            have += width
        if have == size:
            return mix(out)
        part = part[:-width] + times(width) * part[width:]
        width *= 2


def whole_windows(starts: np.ndarray, size: int, count: int) -> np.ndarray:
    """True for each of the first ``count`` positions at which ``size`` words of one text start."""
    inside = np.ones(count, bool)
    for end in starts[1:-1]:
        inside[max(0, end - size + 1):end] = False
    return inside


def covered(flags: np.ndarray, size: int, total: int) -> np.ndarray:
    """True for each of ``total`` positions that a flagged window of ``size`` covers."""
    edges = np.zeros(total + 1, np.int32)
    at = np.flatnonzero(flags)
    edges[at] += 1
    edges[at + size] -= 1
    return np.cumsum(edges[:-1]) > 0


def left_join_by_id(documents: DataFrame, facts: DataFrame, key: str = "doc_id") -> DataFrame:
    """Left join on ``key`` in which a NULL id equals a NULL id."""
    facts = facts.withColumnRenamed(key, "_same_id")
    return documents.join(facts, documents[key].eqNullSafe(facts["_same_id"]), "left").drop("_same_id")


def row_id() -> Column:
    """The doc_id of a row and a hash of its text, which tells rows apart that share an id or have none."""
    return F.struct("doc_id", F.xxhash64("text").alias("mark"))


def lines_of(text) -> F.Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)
