"""Sampled SentencePiece segmentations that decode to the same text.

All ways to cut a text into pieces of a vocabulary form a lattice.  A forward
pass sums the weight of all paths to each place; a backward pass then draws
one path from the end, so each segmentation comes up in proportion to its
weight.  Draws depend on the row's key and the place alone: a row gets the same
segmentation in every run, however rows are spread over tasks.

Pieces hold spaces at their front only, so the lattice falls apart into one
per word; each distinct word is built once and all its places are drawn at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import input_table
from .words import ODD, mix, text_slices

SPACE = "▁"
PART = re.compile(r" *[^ \n]+| +|\n")
#: How strongly likely pieces are preferred; higher gives fewer, longer pieces.
SHARPNESS = 1.0
#: Log weight of one byte where no piece holds a character.
BYTE = -15.0
#: Bytes of text whose lattices a task holds at once.
TEXT_BYTES = 5 << 20


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)


class PieceSampler:
    """Encodes and decodes with the pieces of a SentencePiece model file.

    Pieces are weighted by Zipf's law over their rank in the model, since
    models of merged pairs store ranks instead of probabilities.
    """

    def __init__(self, path: str, sharpness: float = SHARPNESS):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.byte = {int(model.id_to_piece(i)[3:5], 16): i for i in every if model.is_byte(i)}
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        plain.sort(key=lambda i: (-model.get_score(i), i))
        pieces = [model.id_to_piece(i) for i in plain]
        if len(self.byte) != 256 or any("\n" in x or SPACE in x.lstrip(SPACE) for x in pieces):
            raise ValueError(f"{path} lacks byte pieces, or has pieces that go on after a space")
        self.bytes_of = [b""] * len(every)
        for value, i in self.byte.items():
            self.bytes_of[i] = bytes([value])
        for i, piece in zip(plain, pieces, strict=True):
            self.bytes_of[i] = piece.replace(SPACE, " ").encode()
        self.tables = []  # by length: hashes of how pieces begin, sorted; their characters; id and weight where that is a piece
        weights = {piece: (i, -sharpness * float(np.log(rank + 2))) for rank, (i, piece) in enumerate(zip(plain, pieces, strict=True))}
        for length in range(1, max(map(len, pieces)) + 1):
            heads = sorted({x[:length] for x in pieces if len(x) >= length})
            codes = code_points("".join(heads)).reshape(-1, length)
            keys = sum((mix(codes[:, k].astype(np.uint64)) * np.uint64(pow(ODD, k, 1 << 64)) for k in range(length)), np.zeros(len(heads), np.uint64))
            order, found = np.argsort(keys), [weights.get(x, (-1, 0.0)) for x in heads]
            self.tables.append((keys[order], codes[order, 0], codes[order, -1], np.array([x[0] for x in found])[order], np.array([x[1] for x in found])[order]))

    def edges(self, codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, length, weight and piece of all pieces in the words that
        ``codes`` holds one after another; ``left`` counts the characters to the
        end of the word.  Characters without a piece have -1 for their bytes."""
        out, scrambled, keys = [], mix(codes.astype(np.uint64)), np.zeros(len(codes), np.uint64)
        at = np.arange(len(codes))
        for length, (known, first, last, ids, weights) in enumerate(self.tables, 1):
            at = at[left[at] >= length]
            keys[at] += scrambled[at + length - 1] * np.uint64(pow(ODD, length - 1, 1 << 64))
            found = np.minimum(np.searchsorted(known, keys[at]), len(known) - 1)
            begins = (known[found] == keys[at]) & (first[found] == codes[at]) & (last[found] == codes[at + length - 1])
            whole = begins & (ids[found] >= 0)
            out.append((at[whole], np.full(int(whole.sum()), length), weights[found[whole]], ids[found[whole]]))
            if length == 1:
                raw = at[~whole]
                size = 1 + sum((codes[raw] >= x).astype(np.int64) for x in (0x80, 0x800, 0x10000))
                out.append((raw, np.ones(len(raw), np.int64), BYTE * size, np.full(len(raw), -1)))
            at = at[begins]
        return tuple(np.concatenate(x) for x in zip(*out, strict=True))

    def encode(self, texts: list[str], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sampled piece ids of all texts, one after another, and where each text's begin (and the last's end).

        As usual, a space is put before a text; an empty text has no pieces.
        """
        parts = [PART.findall(" " + x) if x else [] for x in texts]
        words = {x: i for i, x in enumerate(set().union(*parts))}
        counts = np.array([len(x) for x in parts], np.int64)
        if not words:
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        every = "".join(words)
        codes = code_points(every)
        codes = np.where(codes == ord(SPACE), -1, np.where(codes == 32, ord(SPACE), codes))  # the sign for a space has no piece of its own
        ends = np.cumsum([len(x) for x in words])
        lengths = np.diff(ends, prepend=0)
        word_at = np.repeat(np.arange(len(words)), lengths)
        start, span, weight, piece = self.edges(codes, ends[word_at] - np.arange(len(codes)))

        # Forward: the log weight of all paths to each place, one character further in all words at a time.
        state = start + span + word_at[start]  # places between characters; each word has one more than characters
        order = np.argsort(state, kind="stable")
        start, span, weight, piece, state = (x[order] for x in (start, span, weight, piece, state))
        depth = start + span - (ends - lengths)[word_at[start]]
        total, chance = np.zeros(len(codes) + len(words)), np.empty(len(state))
        by_depth = np.argsort(depth.astype(np.min_scalar_type(int(depth.max()))), kind="stable")
        for some in np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1):
            here = state[some]
            first = np.flatnonzero(np.diff(here, prepend=-1))
            group = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(here))))
            paths = total[here - span[some]] + weight[some]
            top = np.maximum.reduceat(paths, first)
            shares = np.exp(paths - top[group])
            sums = np.add.reduceat(shares, first)
            total[here[first]] = top + np.log(sums)
            rising = np.cumsum(shares / sums[group])
            chance[some] = np.minimum(rising - np.concatenate([[0.0], rising])[first][group], 1.0) + here
            last = np.append(first[1:], len(here)) - 1
            chance[some[last]] = here[last] + 1.0

        # Backward: draw an edge for each word of the texts, then for where it leads, until all are at their start.
        word = np.fromiter(map(words.__getitem__, chain.from_iterable(parts)), np.int64, int(counts.sum()))
        place = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
        seeds = mix(np.repeat(mix(keys.astype(np.uint64)), counts) + place.astype(np.uint64) * np.uint64(ODD))
        live = np.argsort(word, kind="stable")
        begin, at, taken, steps = (ends - lengths)[word[live]] + word[live], ends[word[live]] + word[live], np.zeros(len(word), np.int64), []
        while len(live):
            draw = (mix(seeds[live] + np.uint64(len(steps))) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53
            edge = np.searchsorted(chance, at + draw, side="right")
            steps.append((live, edge))
            taken[live] += 1
            at = at - span[edge]
            more = at > begin
            live, begin, at = live[more], begin[more], at[more]
        after = np.cumsum(taken)
        path = np.empty(int(after[-1]), np.int64)
        for step, (who, edge) in enumerate(steps):
            path[after[who] - 1 - step] = edge
        ids, bounds = piece[path], np.concatenate([[0], after])[np.concatenate([[0], np.cumsum(counts)])]
        raw = np.flatnonzero(ids < 0)
        if len(raw):
            spelled = [[self.byte[x] for x in every[i].encode()] for i in start[path[raw]].tolist()]
            width = np.ones(len(ids), np.int64)
            width[raw] = [len(x) for x in spelled]
            offsets = np.concatenate([[0], np.cumsum(width)])
            ids, bounds = np.repeat(ids, width), offsets[bounds]
            ids[ids < 0] = list(chain.from_iterable(spelled))
        return ids.astype(np.int32), bounds

    def decode(self, ids: list[int]) -> bytes:
        """The UTF-8 text of piece ids, without the space put before it."""
        return b"".join(map(self.bytes_of.__getitem__, ids))[1:]


SAMPLERS: dict[tuple, PieceSampler] = {}


def sampler(*settings) -> PieceSampler:
    return SAMPLERS.get(settings) or SAMPLERS.setdefault(settings, PieceSampler(*settings))


def encode_pieces(documents: DataFrame, model_file: str, seed: int = 0, sharpness: float = SHARPNESS) -> DataFrame:
    """doc_id and ``pieces``, a sampled segmentation of each text.

    It depends on doc_id, text and ``seed`` alone, so rows that repeat both get
    the same one; a missing doc_id counts as 0.  NULL stays NULL, and an empty
    text has no pieces.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sampler(model_file, sharpness)
        for batch in text_slices(batches, limit=TEXT_BYTES):
            keys = batch["doc_id"].fill_null(0).to_numpy().astype(np.uint64) + np.uint64(seed) * np.uint64(ODD)
            ids, starts = own.encode([x or "" for x in batch["text"].to_pylist()], keys)
            lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids), mask=batch["text"].is_null())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], lists], ["doc_id", "pieces"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, pieces array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """doc_id and the text that ``pieces`` stand for."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sampler(model_file, SHARPNESS)
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                some = batch.slice(i, 500)
                texts = [None if x is None else own.decode(x) for x in some["pieces"].to_pylist()]
                yield pa.RecordBatch.from_arrays([some["doc_id"], pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "pieces").mapInArrow(decode, "doc_id long, text string")


def sampled_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """A sampled segmentation of every document with the pieces of
    ``piece_bpe_32k.model`` in ``tokenizer_dir`` (by default TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_pieces(input_table(spark, data_dir, "documents"), os.path.join(folder, "piece_bpe_32k.model"))
