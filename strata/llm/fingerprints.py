"""Fingerprints of texts that add up from their paragraphs.

Every paragraph (a line of the text) is hashed to a wide vector of integers,
and a text's fingerprint is the sum of them, each place modulo a power of two.
So the order of paragraphs doesn't matter, and a paragraph is inserted or deleted
by adding or subtracting its own fingerprint, without the rest of the text.

A vector has two parts:

* ``IDENTITY`` places modulo 2**64, drawn from a 128-bit hash of the paragraph:
  they differ between texts that don't hold the same paragraphs;
* ``LIKENESS`` places modulo 2**16: each run of ``RUN_BYTES`` bytes adds 1 or -1 to
  one of them.  From two of these parts follows about which share of runs both texts have.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType
from xxhash import xxh3_128_digest

from .words import mix, text_bytes, text_slices, windows

IDENTITY, LIKENESS, RUN_BYTES = 4, 128, 8
#: Bytes of text that are hashed side by side.
SLICE_BYTES = 1 << 20
IDENTITY_TYPE, LIKENESS_TYPE = np.dtype("<u8"), np.dtype("<u2")
SPLIT = IDENTITY * IDENTITY_TYPE.itemsize
SIZE = SPLIT + LIKENESS * LIKENESS_TYPE.itemsize


def identity_sums(paragraphs: list[bytes], first: np.ndarray) -> np.ndarray:
    """Per text the sum of its paragraphs' hashes; ``first`` has each text's first paragraph."""
    a, b = np.frombuffer(b"".join(map(xxh3_128_digest, paragraphs)), np.uint64).reshape(-1, 2).T
    places = np.stack([mix(a + b * np.uint64(2 * i + 1)) for i in range(IDENTITY)], axis=1)
    return np.add.reduceat(places, first)


def likeness_sums(paragraphs: list[bytes], owner: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text the signed counts of the byte runs in its paragraphs.

    A paragraph that is shorter than a run is one run, filled up with zeros."""
    padded = b"".join(x.ljust(RUN_BYTES, b"\0") if x else x for x in paragraphs)
    lengths = np.array([max(len(x), RUN_BYTES) if x else 0 for x in paragraphs])
    runs = windows(np.frombuffer(padded, np.uint8).astype(np.uint64) + np.uint64(1), RUN_BYTES)
    inside = np.ones(len(padded), bool)
    ends = np.cumsum(lengths)[lengths > 0]
    inside[(ends[:, None] - np.arange(1, RUN_BYTES)).ravel()] = False
    inside = inside[:len(runs)]
    runs, text = runs[inside], np.repeat(owner, lengths)[:len(inside)][inside]
    place = text * LIKENESS + (runs % np.uint64(LIKENESS)).astype(np.int64)
    sign = 1.0 - 2.0 * (runs >> np.uint64(63)).astype(np.float64)
    return np.bincount(place, sign, n_texts * LIKENESS).astype(np.int64).reshape(n_texts, LIKENESS)


def fingerprints(texts: list[bytes]) -> list[bytes]:
    """The fingerprint of each UTF-8 text."""
    out, start = [], 0
    sizes = np.cumsum([len(x) for x in texts])
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + SLICE_BYTES, side="right")))
        parts = [x.split(b"\n") for x in texts[start:end]]
        counts, paragraphs = np.array([len(x) for x in parts]), [p for x in parts for p in x]
        identity = identity_sums(paragraphs, np.cumsum(counts) - counts)
        likeness = likeness_sums(paragraphs, np.repeat(np.arange(len(parts)), counts), len(parts))
        out += [a.tobytes() + b.tobytes() for a, b in zip(identity.astype(IDENTITY_TYPE), likeness.astype(LIKENESS_TYPE), strict=True)]
        start = end
    return out


def add_fingerprints(documents: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``documents`` with the fingerprint of each text column in ``columns`` under
    the name given there, in place of the text.

    A NULL text counts as empty, which is one empty paragraph.  Texts are equal in
    fingerprint when they hold the same paragraphs equally often, in any order.
    Rows are handled one by one, so ids may repeat or miss; other columns stay.
    """
    others = [x for x in documents.columns if x not in columns and x not in columns.values()]
    schema = StructType([*documents.select(others).schema.fields, *(StructField(x, BinaryType()) for x in columns.values())])
    texts = documents.select(*others, *(F.col(x).cast("string").alias(x) for x in columns))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, next(iter(columns))):
            made = [pa.array(fingerprints(text_bytes(batch, x)), pa.binary()) for x in columns]
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in others), *made], [*others, *columns.values()])

    return texts.mapInArrow(describe, schema)


def parts(column: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Both parts of fingerprints, a row each."""
    data = np.frombuffer(b"".join(column), np.uint8).reshape(len(column), SIZE)
    return np.ascontiguousarray(data[:, :SPLIT]).view(IDENTITY_TYPE), np.ascontiguousarray(data[:, SPLIT:]).view(LIKENESS_TYPE)


def joined(identity: np.ndarray, likeness: np.ndarray) -> pd.Series:
    return pd.Series([a.tobytes() + b.tobytes() for a, b in zip(identity, likeness, strict=True)], dtype=object)


def with_paragraphs(left: Column, right: Column) -> Column:
    """The fingerprint of a text after the paragraphs behind ``right`` were inserted into ``left``."""

    @F.pandas_udf("binary")
    def add(a: pd.Series, b: pd.Series) -> pd.Series:
        (i, x), (j, y) = parts(a), parts(b)
        return joined(i + j, x + y)

    return add(left, right)


def without_paragraphs(left: Column, right: Column) -> Column:
    """The fingerprint of a text after the paragraphs behind ``right`` were deleted from ``left``."""

    @F.pandas_udf("binary")
    def take(a: pd.Series, b: pd.Series) -> pd.Series:
        (i, x), (j, y) = parts(a), parts(b)
        return joined(i - j, x - y)

    return take(left, right)


def likeness(left: Column, right: Column) -> Column:
    """About which share of their byte runs two texts have in common, from 0 to 1.

    It is 1 for equal fingerprints.  With 128 places, texts without a run in common
    come out below 0.2 nearly always.  A run counts by the square of its
    number, so texts that repeat one phrase are alike if both hold it.
    """

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        (i, x), (j, y) = parts(a), parts(b)
        x, y = x.view(np.int16).astype(np.float64), y.view(np.int16).astype(np.float64)
        size = (x * x).sum(axis=1) + (y * y).sum(axis=1)
        near = np.clip(2 * (x * y).sum(axis=1) / np.maximum(size, 1), 0, 1)
        return pd.Series(np.where((i == j).all(axis=1) & (x == y).all(axis=1), 1.0, near))

    return compare(left, right)
