"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import input_table, work_dir
from .words import LOWER, text_bytes, text_slices

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces that one task packs at once; more pieces make more tasks.
PIECES_AT_ONCE = 50_000
#: Parts of texts whose ids a task remembers, and a Python worker from one task to the next.
REMEMBERED, FREQUENT = 300_000, 250_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = f"{PIECES}, sequence_id long, offset long"


class TextIds:
    """Token ids of texts as little-endian 32-bit bytes.

    The tokenizer ends a token at any white space, so what lies between
    spaces and line ends is encoded once and remembered.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.known, self.again = Tokenizer.from_file(path), {}, set()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.marks = {mark: self.encode([mark])[0] for mark in (b"", b",", b".")}

    def encode(self, parts: list[bytes]) -> list[bytes]:
        return [np.array(x.ids, "<u4").tobytes() for x in self.tokenizer.encode_batch_fast([x.decode() for x in parts], add_special_tokens=False)]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words of letters in one go: each ends at the one token that ends a word."""
        ids = self.encode([b" ".join(words)])[0]
        cuts = [0, *(4 * np.flatnonzero(self.ends_word[np.frombuffer(ids, "<u4")]) + 4).tolist()]
        if len(cuts) != len(words) + 1:
            return self.encode(words)
        return [ids[a:b] for a, b in pairwise(cuts)]

    def learn(self, parts: set[bytes]) -> None:
        words, others = [], []
        for part in parts:
            mark = part[-1:] if part[-1:] in self.marks else b""
            word = part[:len(part) - len(mark)].translate(LOWER)
            (words if word.decode().isalpha() else others).append((part, word, mark))
        new = list({word for _, word, _ in words} - self.known.keys())
        for some in (new[i:i + 1000] for i in range(0, len(new), 1000)):
            self.known.update(zip(some, self.encode_words(some), strict=True))
        self.known.update((part, self.known[word] + self.marks[mark]) for part, word, mark in words)
        self.known.update(zip([x[0] for x in others], self.encode([x[0] for x in others]), strict=True))

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        parts = [x.replace(b"\n", b" ").split(b" ") for x in texts]
        if len(self.known) > REMEMBERED:
            self.forget()
        every = set().union(*parts)
        new = every - self.known.keys()
        self.again |= every - new
        self.learn(new)
        ids = [b"".join(map(self.known.__getitem__, x)) for x in parts]
        for part in new:
            if len(part) > 100:
                del self.known[part]
        return ids

    def forget(self) -> None:
        """Keep only what more than one batch held, if that isn't much."""
        self.known = {x: self.known[x] for x in self.again & self.known.keys()} if len(self.again) <= FREQUENT else {}
        self.again = set()


TOKENIZERS: dict[str, TextIds] = {}


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of at most ``length`` tokens that documents are cut into."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TOKENIZERS.get(tokenizer_file) or TOKENIZERS.setdefault(tokenizer_file, TextIds(tokenizer_file))
        for batch in text_slices(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(text_bytes(batch)), strict=True):
                ids += END_ID.to_bytes(4, "little")
                for piece, start in enumerate(range(0, len(ids) // 4, length)):
                    part = ids[4 * start:4 * (start + length)]
                    rows.append((doc_id, piece, start, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])
        encode.forget()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and place of each item, longest first into the tightest open bin.

    A segment tree over remaining capacities tells which of them have an open
    bin; the tightest one that fits is found in logarithmic time.
    """
    leaves = 1 << int(capacity).bit_length()
    some, stacks, count = bytearray(2 * leaves), [[] for _ in range(capacity + 1)], 0
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        node = leaves + size
        while node and not some[node]:  # to the next subtree on the right that has a bin
            while node & 1:
                node >>= 1
            node = node and node + 1
        if node:
            while node < leaves:
                node = 2 * node if some[2 * node] else 2 * node + 1
            room = node - leaves
            at = stacks[room].pop()
            if not stacks[room]:
                some[node] = 0
                while node > 1 and not some[node ^ 1]:
                    node >>= 1
                    some[node] = 0
        else:
            room, at, count = capacity, count, count + 1
        bins[item], offsets[item] = at, capacity - room
        if room > size:
            stacks[room - size].append(at)
            node = leaves + room - size
            while node and not some[node]:
                some[node] = 1
                node >>= 1
    return bins, offsets


def pack_pieces(pieces: DataFrame, n_pieces: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (a column ``length`` of at most ``capacity``) with the
    sequence and the offset at which each lies.

    Pieces are dealt to groups of about :data:`PIECES_AT_ONCE`; each group is
    packed by itself, which costs at most one sequence that is not full a group.
    """
    groups = max(1, -(-n_pieces // PIECES_AT_ONCE))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=False, ignore_index=True)
        bins, offsets = best_fit(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="_group").assign(sequence_id=bins * groups + key[0], offset=offsets)

    return pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))).groupBy("_group").applyInPandas(pack, PACKED)


def pack_documents(documents: DataFrame, tokenizer_file: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack ``documents`` into sequences of at most ``length`` tokens.

    Each text is tokenised and closed by one end token; only texts of more than
    ``length`` tokens are cut.  Returns a row per piece: doc_id, piece, start
    (tokens of the document before it), length, ids_crc32, sequence_id and
    offset.  A NULL or empty text is one piece that holds the end token.  Rows
    that repeat a doc_id, or have none, are packed each.
    """
    folder = work_dir(documents.sparkSession, "pieces")
    tokenized_pieces(documents, tokenizer_file, length).write.parquet(folder)
    pieces = documents.sparkSession.read.parquet(folder)
    return pack_pieces(pieces, pieces.count(), length)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed with the tokenizer ``word_bpe_49k.json`` of
    ``tokenizer_dir`` (by default the folder that TOKENIZER_DIR names)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(input_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
