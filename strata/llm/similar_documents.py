"""Join documents whose sets of word n-grams overlap, by adaptive prefixes.

Two sets of a Jaccard similarity of at least t share a token among the first
(1 - t) n + 1 of each, in any one order of all tokens (here by hash).  Prefixes that
are longer by k tokens share k + 1.  So a document may leave out the k tokens of its
prefix that cost the most, which are those that most documents hold: of the k + 1
shared ones at least one, the rarest, stays a key of both.

1. Documents of equal sets are one node.
2. The tokens of all prefixes are counted.  A token of one node alone is no key, so
   few nodes but near copies have a key left.
3. Nodes of about one size that meet at a key are compared by a small sketch that can't miss a
   link, and joined to candidate groups; of n nodes at most n - 1 links leave a key.
4. Inside a candidate group the whole sets are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import input_table, stored, work_dir
from .components import connected_components
from .words import hash_words, mix, text_bytes, text_slices, windows

SHINGLE_WORDS, PERCENT = 5, 80
#: Tokens by which a prefix grows, so many of which are left out as keys.
EXTRA = 32
#: Bits of the smallest sketch, and the tokens it is for.
SKETCH_BITS, SKETCH_TOKENS = 1024, 600
#: Nodes of one key or candidate group that a task compares at once.  Larger groups are compared block against block.
BLOCK = 1000
#: Stands for a missing doc_id.
NO_ID = -(1 << 63)

SETS = "id long, n_shingles long, set_a long, set_b long, prefix array<long>, sketch binary"


def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text, lower-cased in A-Z."""
    words, starts = hash_words(texts, lower=True)
    every = windows(words, size)
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        n = end - start
        yield np.unique(every[start:end - size + 1]) if n >= size else windows(words[start:end] + np.uint64(n), n) if n else np.zeros(0, np.uint64)


def sketch(tokens: np.ndarray) -> bytes:
    """Of each bit, whether an odd number of tokens fall on it.  Two sketches
    differ in at most as many bits as the sets do in tokens.  Larger sets have
    larger sketches, whose halves can be folded together to compare them."""
    bits = SKETCH_BITS << sketch_level(len(tokens))
    return np.packbits((np.bincount((mix(tokens) % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).astype(np.uint8)).tobytes()


def sketch_level(n: int) -> int:
    return (-(-n // SKETCH_TOKENS) - 1).bit_length() if n else 0


class Nearness:
    """Tells from sketches which of some sets could be similar enough."""

    def __init__(self, sizes: np.ndarray, sketches: list[bytes], percent: int):
        self.sizes, self.percent, self.folded = sizes, percent, []
        own = np.array([(len(x) * 8 // SKETCH_BITS).bit_length() - 1 for x in sketches])
        self.own, self.level = own, np.maximum(own - 1, 0)  # similar sets are at most one level apart
        for level in range(int(self.level.max()) + 1):
            rows, words = np.flatnonzero(own >= level), SKETCH_BITS // 64 << level
            place, bits = np.zeros(len(own), np.int64), np.zeros((len(rows), words), np.uint64)
            place[rows] = np.arange(len(rows))
            for i, row in enumerate(rows.tolist()):
                bits[i] = np.bitwise_xor.reduce(np.frombuffer(sketches[row], np.uint64).reshape(-1, words), axis=0)
            self.folded.append((place, bits))

    def __call__(self, i, others: np.ndarray) -> np.ndarray:
        """The sets differ in few enough tokens: at most (1 - t) / (1 + t) of both sizes."""
        i = np.broadcast_to(i, others.shape)
        most = (100 - self.percent) * (self.sizes[i] + self.sizes[others]) // (100 + self.percent)
        near = (np.abs(self.sizes[i] - self.sizes[others]) <= most) & (self.own[others] >= self.level[i])
        for level, (place, bits) in enumerate(self.folded):
            at = np.flatnonzero(near & (self.level[i] == level))
            if len(at):
                near[at] = np.bitwise_count(bits[place[i[at]]] ^ bits[place[others[at]]]).sum(axis=1, dtype=np.int64) <= most[at]
        return near


def prefix_length(n: int, percent: int) -> int:
    return n + (-percent * n) // 100 + 1


def describe_sets(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Size, identity, longest prefix and sketch of each document's set."""

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for doc_id, tokens in zip(batch["id"].to_pylist(), shingle_sets(text_bytes(batch), size), strict=True):
                n = len(tokens)
                a, b = int(mix(tokens).sum()), int(mix(tokens ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum())
                rows.append((doc_id, n, a - (a >> 63 << 64), b - (b >> 63 << 64), tokens[:prefix_length(n, percent) + EXTRA].view(np.int64) if n else tokens, sketch(tokens)))
            types = [pa.int64()] * 4 + [pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], [x.split()[0] for x in SETS.split(", ")])

    return documents.mapInArrow(describe, SETS)


def prefix_keys(nodes: DataFrame, percent: int) -> DataFrame:
    """The tokens at which each node looks for partners: those of its prefix that
    other prefixes hold, without the ones that most of them hold.

    All nodes rank tokens alike, since similar sets could miss each other otherwise."""
    left_out = F.least(F.lit(EXTRA), F.expr(f"({percent} * n_shingles + 99) div 100 - 1")).cast("byte")
    tokens = nodes.select("id", "n_shingles", left_out.alias("left_out"), F.explode("prefix").alias("token"))
    shared = tokens.join(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("nodes")).where("nodes > 1"), "token")
    by_cost = Window.partitionBy("id").orderBy(F.desc("nodes"), "token")
    return shared.withColumn("place", F.row_number().over(by_cost)).where("place > left_out").select("token", "id", "n_shingles")


def sized_keys(keys: DataFrame, percent: int) -> DataFrame:
    """Keys (token, id) at which only nodes of about one size meet; ``keys`` has n_shingles too.

    Linked sets lie in one size class or in neighbouring ones.  So each node goes
    to the group of its own class and, as a guest, to the next one."""
    own = F.floor(F.log("n_shingles") / max(1e-9, math.log(100 / percent) * (1 + 1e-9))).cast("long")
    group = F.posexplode(F.array(own, own + 1)).alias("guest", "class")
    return keys.select("token", "id", group).select(F.xxhash64("token", "class").alias("token"), "id", "guest")


def in_blocks(rows: DataFrame, group: str, size: str) -> DataFrame:
    """Deal each group of more than BLOCK rows out to pairs of blocks, so that
    any two rows meet; adds block_a, block_b and ``side``."""
    blocks = F.ceil(F.col(size) / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id", group), blocks).cast("int")
    return (
        rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("block_a", F.least("own", "other")).withColumn("block_b", F.greatest("own", "other"))
        .withColumn("side", (F.col("own") == F.col("block_b")).cast("int")).drop("own", "other")
    )


def join_linked(n: int, linked) -> np.ndarray:
    """The first member of each member's component; ``linked(i)`` flags the links of i."""
    root, seen = np.arange(n), np.zeros(n, bool)
    for first in range(n):
        queue = [] if seen[first] else [first]
        seen[first] = True
        while queue:
            new = np.flatnonzero(linked(queue.pop()) & ~seen)
            seen[new], root[new] = True, first
            queue.extend(new.tolist())
    return root


def candidate_links(keys: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all nodes which meet at a key and could be similar."""

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Whole groups, many at a time; the rows come sorted by group."""
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
            same = np.ones(table.num_rows, bool)
            for name in ("token", "block_a", "block_b"):
                values = table[name].to_numpy()
                same &= values == values[-1]
            cut = table.num_rows - int(np.argmin(same[::-1])) if not same.all() else 0
            if cut:
                yield table.slice(0, cut)
            rest = table.slice(cut)
        if rest is not None:
            yield rest

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(x for x in batches if x.num_rows):
            ids, sizes = table["id"].to_numpy(), table["n_shingles"].to_numpy()
            near = Nearness(sizes, table["sketch"].to_pylist(), percent)
            token, a, b = (table[x].to_numpy() for x in ("token", "block_a", "block_b"))
            edges = np.flatnonzero(np.concatenate([[True], (np.diff(token) != 0) | (np.diff(a) != 0) | (np.diff(b) != 0), [True]]))

            length = np.diff(edges)
            two = edges[:-1][length == 2]
            two = two[near(two, two + 1)]
            left, right = [ids[two]], [ids[two + 1]]
            for start, n in zip(edges[:-1][length > 2].tolist(), length[length > 2].tolist(), strict=True):
                root = join_linked(n, lambda i, s=start, n=n, near=near: near(s + i, np.arange(s, s + n)))
                left.append(ids[start:start + n][root != np.arange(n)])
                right.append(ids[start + root[root != np.arange(n)]])
            links = np.unique(np.stack([np.concatenate(left), np.concatenate(right)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])

    order = ["token", "block_a", "block_b"]
    return in_blocks(keys, "token", "meet").repartition(*order).sortWithinPartitions(*order).select("id", "n_shingles", "sketch", *order).mapInArrow(compare, "a long, b long")


def verified_links(groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare the whole sets of all nodes in each candidate group.

    Per node: the first node of those it is joined with here, and how many
    documents (``copies`` of the nodes) it is linked to.
    """

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        texts = text_bytes(table)
        sets = list(shingle_sets(texts, size))
        lengths, side, copies = np.array([len(x) for x in sets]), table["side"].to_numpy(), table["copies"].to_numpy()
        vocabulary, tokens = np.unique(np.concatenate(sets), return_inverse=True)
        starts, marks, links = np.concatenate([[0], np.cumsum(lengths)]), np.zeros(len(vocabulary), np.int64), np.zeros(len(sets), np.int64)
        across = table["block_a"][0].as_py() != table["block_b"][0].as_py()

        def linked(i: int) -> np.ndarray:
            own = tokens[starts[i]:starts[i + 1]]
            marks[own] = 1
            both = np.add.reduceat(marks[tokens], starts[:-1])
            marks[own] = 0
            found = 100 * both >= percent * (lengths + lengths[i] - both)
            found[i] = False
            found &= (side != side[i]) if across else True
            links[i] = copies[found].sum()
            return found

        ids = table["id"].to_numpy()
        return pa.table({"a": ids, "b": ids[join_linked(len(ids), linked)], "links": links})

    return groups.groupBy("component", "block_a", "block_b").applyInArrow(compare, "a long, b long, links long")


def similar_documents(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and n_links.

    Documents are linked when the Jaccard similarity of their sets of distinct
    ``shingle_words``-word runs is at least ``percent`` / 100.  component_id is
    the smallest doc_id that links lead to, itself included; n_links counts the
    documents linked directly.  A text of fewer words is one run; without a word
    it is linked with nothing.  A missing doc_id is the smallest.  Rows that
    share a doc_id count as copies of one document.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "similar")
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.col("text").cast("string").alias("text"))
    describe_sets(texts, shingle_words, percent).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    own = ["set_a", "set_b", "n_shingles"]
    same = sets.where("n_shingles > 0").groupBy(*own).agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"))
    sets.join(same.select(F.col("node").alias("id"), *own), ["id", *own], "left_semi").select("id", "n_shingles", "prefix").write.parquet(f"{folder}/nodes")
    prefix_keys(spark.read.parquet(f"{folder}/nodes"), percent).write.parquet(f"{folder}/keys")
    keys = sized_keys(spark.read.parquet(f"{folder}/keys"), percent)
    meets = keys.groupBy("token").agg(F.count(F.lit(1)).alias("meet"), F.min("guest").alias("guests")).where("meet > 1 and guests = 0").drop("guests")
    met = keys.drop("guest").join(meets, "token").join(sets.select("id", "n_shingles", "sketch"), "id")
    candidates = connected_components(candidate_links(met, percent))
    members = candidates.union(candidates.select("component", "component").distinct())
    sized = members.join(members.groupBy("component").agg(F.count(F.lit(1)).alias("members")), "component").join(same.select(F.col("node").alias("id"), "copies"), "id")
    # Stored, its size is known before the join, so that texts stay in place where it is small.
    verified_links(in_blocks(texts.join(stored(sized, "similar"), "id"), "component", "members"), shingle_words, percent).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    found = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    graph = same.join(found.withColumnRenamed("id", "node"), "node", "left").join(counts, "node", "left")
    rows = sets.select("id", *own).join(graph, own, "left")
    real = lambda column: F.when(column != NO_ID, column)
    return rows.select(
        real(F.col("id")).alias("doc_id"), "n_shingles", real(F.coalesce("component", "node", "id")).alias("component_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"))


def keep_one_of_similar(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``documents`` with one of each group that links join, the one with the smallest doc_id.

    Rows that share a doc_id, or have none, are told apart by their texts.  Rows
    of equal doc_id and text are one document and stay or go together.
    """
    mark = F.xxhash64("doc_id", "text").alias("_mark")
    found = similar_documents(documents.select(mark.alias("doc_id"), "text"), shingle_words, percent)
    linked = stored(found.where("n_links > 0").select(F.col("doc_id").alias("_mark"), "component_id").distinct(), "similar")
    members = documents.select("doc_id", mark).join(linked, "_mark")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "_mark"))["_mark"].alias("stays"))
    gone = stored(members.join(first, "component_id").where("_mark != stays").select("_mark").distinct(), "similar")
    return documents.withColumn("_mark", mark).join(gone, "_mark", "left_anti").select(documents.columns)


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word runs are the same for nine tenths."""
    return similar_documents(input_table(spark, data_dir, "documents"), shingle_words=3, percent=90)
