"""Find passages that repeat one phrase over and over, and collapse them.

A run is a stretch of words with a smallest period q: words q apart are the
same.  It is as long as it can be, and holds its phrase several times.  A run
with period q that holds its phrase four times agrees with itself, q words on, for
so long that one of the grid places 0, 2q, 4q, ... has q such words after it.  So for
each q only these places are tried, n / 2q of them.  Where the first words agree,
:class:`CommonPrefixes` tells how far the run goes on either side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .common_prefixes import CommonPrefixes
from .words import hash_words, text_bytes, text_slices, windows

REPEATS, RUN_WORDS = 4, 6
#: Bytes of text whose grids are tried, and words that are indexed, side by side (or one text).
GRID_BYTES, INDEX_WORDS = 4 << 20, 300_000
#: Places that are looked up in an index at once.
LOOKUPS = 1 << 19

RUNS = "n_runs long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def grid_places(words: np.ndarray, starts: np.ndarray, repeats: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Grid places and periods at which a run could be; ``repeats`` is 3 at least.

    Where a run has its first grid place, this many words at least agree with those
    a period on: the ones that agree in all, less the grid's step, plus one.  Up to 8
    of them are compared, as one."""
    at, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    longest = int(np.diff(starts).max(initial=0))
    keys = {width: windows(words, width) for width in (1, 2, 4, 8)}
    for period in range(1, longest // repeats + 1):
        step = (repeats - 2) * period
        agree = max(least, repeats * period) - period - step + 1
        own = keys[1 << min(agree.bit_length() - 1, 3)]
        left, right = own[::step], own[period::step]
        found = np.flatnonzero(left[:len(right)] == right)
        if len(found):
            at.append(found * step)
            periods.append(np.full(len(found), period))
    at, periods = np.concatenate(at), np.concatenate(periods)
    text = np.searchsorted(starts, at, side="right") - 1
    inside = (at + 2 * periods <= starts[text + 1]) & (repeats * periods <= np.diff(starts)[text])
    return at[inside], periods[inside]


def whole_runs(words: np.ndarray, starts: np.ndarray, at: np.ndarray, periods: np.ndarray, repeats: int, least: int) -> np.ndarray:
    """Start, length and smallest period of the runs around grid places, by start and period."""
    longest, n = int(np.diff(starts).max()), len(words)
    ahead, back = CommonPrefixes(words, longest), CommonPrefixes(words[::-1], longest)
    runs = np.zeros((3, 0), np.int64)
    for k in range(0, len(at), LOOKUPS):
        i, period = at[k:k + LOOKUPS], periods[k:k + LOOKUPS]
        text = np.searchsorted(starts, i, side="right") - 1
        before = np.minimum(back(n - i, n - i - period), i - starts[text])
        after = np.minimum(ahead(i, i + period), starts[text + 1] - i - period)
        found = np.stack([i - before, before + after + period, period])
        found = np.concatenate([runs, found[:, found[1] >= np.maximum(least, repeats * period)]], axis=1)
        found = found[:, np.lexsort((found[2], found[1], found[0]))]
        runs = found[:, np.concatenate([[True], (np.diff(found[:2], axis=1) != 0).any(axis=0)])[:found.shape[1]]]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def find_runs(texts: list[bytes], repeats: int = REPEATS, least: int = RUN_WORDS) -> list[np.ndarray]:
    """Per text its runs: word number, length and period, by start and then period."""
    words, starts = hash_words(texts, lower=False)
    at, periods = grid_places(words, starts, repeats, least)
    owner = np.searchsorted(starts, at, side="right") - 1
    out, none = [np.zeros((3, 0), np.int64)] * len(texts), 0
    chosen = np.unique(owner)
    sizes = np.cumsum(np.diff(starts)[chosen])
    while none < len(chosen):
        end = max(none + 1, int(np.searchsorted(sizes, (sizes[none - 1] if none else 0) + INDEX_WORDS, side="right")))
        group, none = chosen[none:end], end
        new = np.concatenate([[0], np.cumsum(np.diff(starts)[group])])
        own = np.flatnonzero((owner >= group[0]) & (owner <= group[-1]))
        moved = at[own] - starts[owner[own]] + new[np.searchsorted(group, owner[own])]
        runs = whole_runs(np.concatenate([words[starts[x]:starts[x + 1]] for x in group]), new, moved, periods[own], repeats, least)
        cuts = np.searchsorted(runs[0], new)
        for k, text in enumerate(group.tolist()):
            out[text] = runs[:, cuts[k]:cuts[k + 1]] - np.array([[new[k]], [0], [0]])
    return out


def collapse(text: bytes, runs: np.ndarray) -> bytes:
    """The words outside runs and each run's first phrase, joined by one space."""
    words = text.split()
    if runs.shape[1]:
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[0] + runs[2], 1)
        np.add.at(edges, runs[0] + runs[1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
    return b" ".join(words)


def periodic_runs(documents: DataFrame, repeats: int = REPEATS, least: int = RUN_WORDS) -> DataFrame:
    """``documents`` with three new last columns: n_runs, runs and collapsed.

    ``runs`` lists the start (word number from 0), length and smallest period of
    every run of at least ``least`` words that holds its phrase ``repeats`` times (3 at
    least) or more, by start and then period.  ``collapsed`` is the text without the words
    that follow the first phrase of a run, its words joined by one space.

    A NULL or empty text has no run and collapses to an empty text.  Rows are
    handled one by one, so ids may repeat or miss; a column named like a new one
    gives way.
    """
    texts = documents.drop("n_runs", "runs", "collapsed").withColumn("text", F.col("text").cast("string"))
    names = texts.columns

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=GRID_BYTES):
            data = text_bytes(batch)
            found = find_runs(data, repeats, least)
            counts = np.array([x.shape[1] for x in found])
            runs = pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), runs)
            texts = pa.array(list(map(collapse, data, found)), pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[x] for x in names), pa.array(counts, pa.int64()), lists, texts], [*names, "n_runs", "runs", "collapsed"])

    return texts.mapInArrow(describe, StructType([*texts.schema.fields, *StructType.fromDDL(RUNS).fields]))
