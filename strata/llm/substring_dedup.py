"""Remove passages that occur more than once in the corpus.

Every run of ``window`` words (a window) is looked up in an index over all
places where it could occur again:

1. A window is known by its seed, the short word run in it with the least hash.
   Neighbouring windows around one seed form a segment, so equal windows lie in
   different segments of equal seeds.  Only seeds that occur twice can hold repeated windows.
2. Equal segments are counted and one of them is kept.
3. Segments are dealt to shards by seed.  Each shard indexes its segments and
   searches them in the index, which tells the windows that occur again.
4. What was found goes back to each document that holds the segment.

A common phrase could be the seed of more different segments than one shard
should hold.  So common seeds are looked for in a sample first, and are taken only
where a window has no other.  What is still too common is left to a second way:
windows around such a seed are counted one by one, by their hash.

Data and work grow in proportion to the text; copies are never paired.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..sources.tables import discard, input_table, release_shuffles, stored, work_dir
from .fm_index import WordIndex
from .words import ODD, covered, hash_words, left_join_by_id, mix, row_id, text_bytes, text_slices, whole_windows, windows

WINDOW_WORDS = 35
SEED_WORDS = 5
#: Windows in a segment at most; their results fit the bits of a long.
SEGMENT_WINDOWS = 63
#: Segments that one shard indexes, about.
SHARD_SEGMENTS = 20_000
#: Share of these, as a divisor, that different segments of one seed may be.
SEED_SHARE = 4
#: Share of the documents in which common seeds are counted, and how many are remembered at most.  Both change the work, not the result.
COUNTED_SHARE, COMMON_SEEDS = 1 / 16, 200_000
WORD = re.compile(rb"[^\x20\x09-\x0D]+")

NONE = np.zeros(0, np.uint64)

ROW_ID = "row_id struct<doc_id: long, mark: long>"
SEGMENTS = f"{ROW_ID}, start int, windows int, seed long, digest long"


def least_at(values: np.ndarray, size: int) -> np.ndarray:
    """Where the first least of each ``size`` consecutive values is."""
    at, width = np.arange(len(values)), 1

    def smaller(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.where(values[right] < values[left], right, left)

    while 2 * width <= size:
        at, width = smaller(at[:-width], at[width:]), 2 * width
    return at if width == size else smaller(at[:width - size], at[size - width:])


def cut_segments(words: np.ndarray, starts: np.ndarray, window: int, common: np.ndarray = NONE) -> tuple[np.ndarray, ...]:
    """First word, number of windows, seed and content hash of each segment.

    ``common`` seeds (sorted) come after all others."""
    seed_words = min(SEED_WORDS, window)
    if len(words) < window:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    seeds = windows(words, seed_words)
    order = seeds
    if len(common):
        found = common[np.minimum(np.searchsorted(common, seeds), len(common) - 1)] == seeds
        order = np.where(found, seeds | np.uint64(1 << 63), seeds >> np.uint64(1))
    seed_at = least_at(order, window - seed_words + 1)
    at = np.flatnonzero(whole_windows(starts, window, len(seed_at)))
    if not len(at):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    new = np.concatenate([[True], seed_at[at][1:] != seed_at[at][:-1]])
    run = np.flatnonzero(new)
    new |= (np.arange(len(at)) - run[np.cumsum(new) - 1]) % SEGMENT_WINDOWS == 0
    first = np.flatnonzero(new)
    count, begin = np.diff(np.append(first, len(at))), at[first]
    end, base = begin + count + window - 1, 0xD1342543DE82EF95
    powers = np.full(len(words) + 1, base, np.uint64)
    powers[0] = 1
    inverse = np.full(len(words) + 1, pow(base, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    powers, inverse = np.cumprod(powers), np.cumprod(inverse)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words) * powers[:-1])])
    return begin, count, seeds[seed_at[begin]], mix((sums[end] - sums[begin]) * inverse[begin] + count.astype(np.uint64))


def common_seeds(texts: DataFrame, window: int, most: int) -> np.ndarray:
    """Seeds that about ``most`` segments or more have, the most common ones if they are many."""

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            seeds, counts = np.unique(cut_segments(*hash_words(text_bytes(batch), lower=False), window)[2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seeds.view(np.int64)), pa.array(counts)], ["seed", "n"])

    counts = texts.select("text").sample(COUNTED_SHARE, seed=1).mapInArrow(tally, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
    common = counts.where(F.col("n") >= max(2, most * COUNTED_SHARE)).orderBy(F.desc("n"), "seed").limit(COMMON_SEEDS)
    return np.sort(common.toArrow()["seed"].to_numpy().view(np.uint64))


def segments(documents: DataFrame, window: int, common: Broadcast) -> DataFrame:
    """The segments of all documents."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, starts = hash_words(text_bytes(batch), lower=False)
            begin, count, seed, digest = cut_segments(words, starts, window, common.value)
            doc = np.searchsorted(starts, begin, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch["row_id"].take(pa.array(doc)), pa.array((begin - starts[doc]).astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(seed.view(np.int64)), pa.array(digest.view(np.int64))],
                ["row_id", "start", "windows", "seed", "digest"])

    return documents.mapInArrow(cut, SEGMENTS)


def segment_words(texts: DataFrame, window: int) -> DataFrame:
    """The words of chosen segments; ``texts`` has them in ``_chosen``."""

    def take(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, starts = hash_words(text_bytes(batch), lower=False)
            lists = batch["_chosen"]
            rows, doc = lists.flatten(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            begin = starts[doc] + rows.field("start").to_numpy()
            size = 8 * (rows.field("windows").to_numpy().astype(np.int64) + window - 1)
            data = words.tobytes()
            yield pa.RecordBatch.from_arrays(
                [rows.field("seed"), rows.field("digest"), rows.field("copies"), pa.array([data[8 * b:8 * b + s] for b, s in zip(begin.tolist(), size.tolist(), strict=True)], pa.binary())],
                ["seed", "digest", "copies", "words"])

    return texts.mapInArrow(take, "seed long, digest long, copies long, words binary")


def search_shards(found: DataFrame, shards: int, window: int) -> DataFrame:
    """The repeated windows of each segment, as bits of ``hits``."""

    def search(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        parts = table["words"].to_pylist()
        starts = np.concatenate([[0], np.cumsum([len(x) // 8 for x in parts])])
        again = WordIndex(np.frombuffer(b"".join(parts), np.uint64), starts, table["copies"].to_numpy()).repeated_windows(window)
        at = np.flatnonzero(again)
        owner = np.searchsorted(starts, at, side="right") - 1
        hits = np.zeros(len(parts), np.int64)
        np.add.at(hits, owner, np.int64(1) << (at - starts[owner]))
        return pa.table({"seed": table["seed"], "digest": table["digest"], "hits": hits})

    return found.withColumn("shard", F.pmod(F.xxhash64("seed"), F.lit(shards))).groupBy("shard").applyInArrow(search, "seed long, digest long, hits long").where("hits != 0")


def crowded_seeds(every: DataFrame, places: DataFrame, most: int) -> DataFrame:
    """Seeds of more than ``most`` different segments; ``places`` counts all segments of each."""
    frequent = every.join(F.broadcast(places.where(F.col("count") > most)), "seed", "left_semi")  # broadcast, they are few; a join by seed would fill one task
    return frequent.select("seed", "digest").distinct().groupBy("seed").count().where(F.col("count") > most).select("seed")


def windows_around(documents: DataFrame, seeds: np.ndarray, window: int, common: Broadcast) -> DataFrame:
    """Place and 128-bit hash (a, b) of each window that has one of ``seeds``."""
    known = documents.sparkSession.sparkContext.broadcast(seeds)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, starts = hash_words(text_bytes(batch), lower=False)
            begin, count, seed, _ = cut_segments(words, starts, window, common.value)
            own = np.isin(seed.view(np.int64), known.value)
            begin, count = begin[own], count[own]
            at = np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())
            doc = np.searchsorted(starts, at, side="right") - 1
            a, b = (windows(words, window, factor)[at].view(np.int64) for factor in (ODD, 0xD6E8FEB86659FD93))
            yield pa.RecordBatch.from_arrays([batch["row_id"].take(pa.array(doc)), pa.array((at - starts[doc]).astype(np.int32)), pa.array(a), pa.array(b)], ["row_id", "start", "a", "b"])

    return documents.mapInArrow(find, f"{ROW_ID}, start int, a long, b long")


def repeated_windows(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """row_id and ``_repeated``: places (word, bits of the windows from it on)
    where windows start that occur more than once in ``documents``."""
    spark = documents.sparkSession
    folder = work_dir(spark, "segments")
    texts = documents.select(row_id().alias("row_id"), "text")
    most = max(1, SHARD_SEGMENTS // SEED_SHARE)
    common = spark.sparkContext.broadcast(common_seeds(texts, window, most))
    segments(texts, window, common).write.parquet(f"{folder}/all")
    every = spark.read.parquet(f"{folder}/all")
    places = stored(every.groupBy("seed").count().where("count > 1"), "segments")
    crowded = stored(crowded_seeds(every, places, most), "segments")
    every.join(places.join(crowded, "seed", "left_anti"), "seed", "left_semi").write.parquet(f"{folder}/candidates")
    candidates = spark.read.parquet(f"{folder}/candidates")
    discard(spark, f"{folder}/all")  # frees their space, and that of their shuffles, before texts are shuffled
    release_shuffles(spark)
    distinct = candidates.groupBy("seed", "digest").agg(F.min(F.struct("row_id", "start", "windows")).alias("one"), F.count(F.lit(1)).alias("copies"))
    shards = max(1, -(-candidates.count() // SHARD_SEGMENTS))
    chosen = distinct.groupBy("one.row_id").agg(F.collect_list(F.struct("one.start", "one.windows", "seed", "digest", "copies")).alias("_chosen"))
    words = segment_words(left_join_by_id(texts, chosen, "row_id").where("_chosen is not null"), window)
    hits = search_shards(words, shards, window)
    found = candidates.join(hits, ["seed", "digest"]).select("row_id", "start", "hits")
    seeds = crowded.toArrow()["seed"].to_numpy()
    if len(seeds):
        single = stored(windows_around(texts, seeds, window, common), "segments")
        again = single.groupBy("a", "b").count().where("count > 1")
        found = found.unionByName(single.join(again, ["a", "b"], "left_semi").select("row_id", "start", F.lit(1).cast("long").alias("hits")))
    return stored(found.groupBy("row_id").agg(F.collect_list(F.struct("start", "hits")).alias("_repeated")), "segments")


def without_repeats(texts: DataFrame, window: int) -> DataFrame:
    """The documents without the words of repeated windows (``_repeated``)."""
    columns = [x for x in texts.columns if x != "_repeated"]

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            kept, n_words, n_removed = [], [], []
            for text, rows in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["_repeated"].to_pylist(), strict=True):
                if rows and text:
                    spans = [x.span() for x in WORD.finditer(text)]
                    starts, hits = np.array([x["start"] for x in rows]), np.array([x["hits"] for x in rows])
                    flags = np.zeros(max(len(spans), int(starts.max())) + 64, bool)
                    for bit in range(SEGMENT_WINDOWS):
                        flags[starts[(hits >> bit) & 1 == 1] + bit] = True
                    gone = covered(flags[:max(0, len(spans) - window + 1)], window, len(spans))
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], gone.view(np.int8), [0]])))
                    parts, at = [], 0
                    for first, after in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
                        parts.append(text[at:spans[first][0]])
                        at = spans[after][0] if after < len(spans) else len(text)
                    text = b"".join([*parts, text[at:]])
                    n_words.append(len(spans))
                    n_removed.append(int(gone.sum()))
                else:
                    n_words.append(len((text or b"").split()))
                    n_removed.append(0)
                kept.append(text)
            new = pa.array(kept, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(new if x == "text" else batch[x] for x in columns), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())], [*columns, "n_words", "n_removed"])

    return texts.mapInArrow(clean, StructType([*texts.select(columns).schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())]))


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` after each word was taken out of ``text`` that lies in a
    window of ``window`` words that occurs anywhere else in the table (once more
    in the same document is enough); two new last columns, ``n_words`` (before)
    and ``n_removed``.  A column named like a new one gives way.

    All copies go, the first too.  Words compare as they are.  White space around
    what stays is left alone.  Texts of fewer words, empty and NULL texts come
    back as they are, without a word removed.  Rows may share a doc_id or have none.
    """
    texts = documents.drop("n_words", "n_removed").withColumns({"doc_id": F.col("doc_id").cast("long"), "text": F.col("text").cast("string")})
    repeated = repeated_windows(texts, window).withColumnRenamed("row_id", "_row_id")
    release_shuffles(documents.sparkSession)
    return without_repeats(left_join_by_id(texts.withColumn("_row_id", row_id()), repeated, "_row_id").drop("_row_id"), window)


def unrepeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document were removed, and a digest of the rest
    (SHA-256 of the words that stay, joined by one space)."""
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return remove_repeats(input_table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
