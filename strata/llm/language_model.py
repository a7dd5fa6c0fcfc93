"""Score texts with a log-bilinear language model of word classes.

Frequent words are classes of their own, others share a class by their ending.
The vectors of the four classes before a word, each weighted by its distance, add
up to a guess, whose product with a class's own vector tells how likely it is.  A
class is chosen in two steps, first its group and then the class, so that
probabilities are normalised at little cost; the products are made once for all
pairs of classes, and a text adds up those that it needs.  Within a class, words have the
probability that corpus counts give them.

Noise-contrastive estimation learns the vectors from all pairs of neighbouring
classes in the corpus, and the weights of distances from the groups in all its texts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ..sources.tables import input_table, work_dir
from .words import WordHashes, hash_words, text_bytes, text_slices

ENDINGS, WORD_CLASSES = 512, 511
CLASSES = 1 + WORD_CLASSES + ENDINGS
#: The token that ends each text; it is also what stands before the first word.
END = 0
#: Words whose counts every task gets; the counts of others are joined.
KNOWN_WORDS = 300_000
SMOOTH = 0.1
#: Words before a word that the model looks at.
BEFORE = 4
#: Made-up classes for each real one, in learning.
NOISE = 25.0
#: Bytes of text in which a task counts words at once; equal words are then one row.
COUNTED_BYTES = 8 << 20
#: Tokens that a task learns from or scores at once.
TOKENS = 2048


class EndingHashes(WordHashes):
    """Word hashes whose lowest bits tell the class of the word's ending."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxh3_64_intdigest(word) // ENDINGS * ENDINGS + zlib.crc32(word.rstrip(b".,;:!?")[-3:]) % ENDINGS
        return value


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of all texts, each closed by END, and where each text starts."""
    words, starts = hash_words(texts, lower=True, known=EndingHashes())
    tokens = np.insert(words.view(np.int64), starts[1:], END)
    return tokens, starts[:-1] + np.arange(len(texts))


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` and its count ``n`` over all ``documents``."""

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=COUNTED_BYTES):
            words, counts = np.unique(tokens_of(text_bytes(batch))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], ["word", "n"])

    return documents.select("text").mapInArrow(tally, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def classes_of(words: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Class of each distinct word; ``frequent`` is sorted."""
    at = np.searchsorted(frequent, words)
    at[at == len(frequent)] = 0
    own = frequent[at] == words if len(frequent) else np.zeros(len(words), bool)
    return np.where(words == END, 0, np.where(own, 1 + at, 1 + WORD_CLASSES + words % ENDINGS))


def with_context(texts: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The classes of all texts in a row, and those 1 to ``size`` places before them (END before a text)."""
    kind, lengths = texts.flatten().to_numpy(), pc.list_value_length(texts).to_numpy()
    at = np.arange(len(kind)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    before = np.zeros((size, len(kind)), np.int16)
    for i in range(size):
        before[i, i + 1:] = np.where(at[i + 1:] > i, kind[:-i - 1], END)
    return kind, before


def count_pairs(texts: DataFrame) -> np.ndarray:
    """How often each class follows each class in ``classes``: a matrix of a fixed size."""

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            kind, (last,) = with_context(batch["classes"], 1)
            total += np.bincount(last.astype(np.int64) * CLASSES + kind, minlength=len(total))
        some = np.flatnonzero(total)
        for i in range(0, len(some), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(some[i:i + 100_000]), pa.array(total[some[i:i + 100_000]])], ["pair", "n"])

    found = texts.select("classes").mapInArrow(tally, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(CLASSES * CLASSES, np.float32)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(CLASSES, CLASSES)


def alike_together(pairs: np.ndarray, side: int) -> np.ndarray:
    """A place for each class, such that classes that follow the same ones share a group of ``side`` places."""
    follows = np.sqrt(pairs.T / np.maximum(1, pairs.sum(axis=0))[:, None])
    blocks = [np.arange(len(pairs))]
    while len(blocks) * side < len(pairs):
        halves = []
        for block in blocks:
            own = follows[block] - follows[block].mean(axis=0)
            main = np.linalg.eigh(own @ own.T)[1][:, -1]
            halves += np.array_split(block[np.argsort(main, kind="stable")], 2)
        blocks = halves
    return np.argsort(np.concatenate(blocks))


def chance(score: np.ndarray, fakes: np.ndarray) -> np.ndarray:
    """That a class of a score comes from the corpus and not from the ``fakes`` expected."""
    return 1 / (1 + np.exp(np.clip(np.log(fakes) - score, -60, 60)))


@dataclass
class Model:
    """``target`` and ``bias`` have a row for each place of a class, then one for each group."""

    place: np.ndarray
    context: np.ndarray
    target: np.ndarray
    bias: np.ndarray
    fakes: np.ndarray
    weights: np.ndarray

    def slope(self, kind: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How the weights should change to tell the groups of ``kind`` from noise."""
        n, side = len(self.place), math.isqrt(len(self.place))
        target, fakes = self.target[n:], self.fakes[n:]
        vectors = [self.context.take(x, axis=0) for x in before]
        guess = sum(x * weight for x, weight in zip(vectors, self.weights, strict=True))
        real = chance(guess @ target.T + self.bias[n:], fakes)
        change = -fakes * real
        at = np.arange(len(kind)), self.place[kind] // side
        change[at] += 1 - real[at]
        wanted = change @ target
        return np.stack([np.einsum("ij,ij->j", x, wanted) for x in vectors]) / len(kind)


class Scorer:
    """A model's scores of all classes after each class at each distance, multiplied once for all texts."""

    def __init__(self, model: Model):
        n, side = len(model.place), math.isqrt(len(model.place))
        self.place, self.side = model.place, side
        scores = [(model.context * weight) @ model.target.T for weight in model.weights]
        self.groups = [np.ascontiguousarray(x[:, n:]) for x in scores]
        self.members = [x[:, :n].reshape(n * side, side) for x in scores]
        self.group_bias, self.member_bias = model.bias[n:], model.bias[:n].reshape(side, side)

    def log_chances(self, kind: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Log10 probability of each class after those before it: that of its group, then within the group."""
        group, member = np.divmod(self.place[kind], self.side)
        by_group = self.group_bias + sum(x.take(last, axis=0) for x, last in zip(self.groups, before, strict=True))
        by_member = self.member_bias[group] + sum(
            x.take(last.astype(np.int64) * self.side + group, axis=0) for x, last in zip(self.members, before, strict=True))
        return (log_share(by_group, group) + log_share(by_member, member)) / np.log(10)


def log_share(scores: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """Log probability of the option taken in each row of ``scores``."""
    scores = scores - scores.max(axis=1, keepdims=True)
    return scores[np.arange(len(taken)), taken] - np.log(np.exp(scores).sum(axis=1, dtype=np.float64))


def train(pairs: np.ndarray, size: int = 48, steps: int = 160, rate: float = 0.05, seed: int = 1) -> Model:
    """A model that looks one class back, from how often each class (column) follows each (row).

    Noise-contrastive estimation learns to tell the pairs of the corpus from
    pairs whose second class is drawn from the overall distribution, NOISE
    for each real one.  Both kinds enter with their expected counts, so a step
    is a few matrix products and needs no drawing.  The number of classes is a
    square of a power of two.
    """
    n, side, random = len(pairs), math.isqrt(len(pairs)), np.random.default_rng(seed)
    place = alike_together(pairs, side)
    pairs = pairs[:, np.argsort(place)]
    groups = pairs.reshape(n, side, side).sum(axis=2)
    overall = (pairs.sum(axis=0) + SMOOTH).reshape(side, side)
    shares = np.concatenate([(overall / overall.sum(axis=1, keepdims=True)).ravel(), overall.sum(axis=1) / overall.sum()])
    context, target = (random.normal(0, 0.1, (x, size)).astype(np.float32) for x in (n, n + side))
    bias, fakes = np.log(shares).astype(np.float32), (NOISE * shares).astype(np.float32)
    seen = pairs.sum(axis=1, keepdims=True)
    pull = np.concatenate([pairs, groups], axis=1) / np.maximum(seen, 1)
    push = fakes * np.concatenate([np.repeat(groups / np.maximum(seen, 1), side, axis=1), np.repeat(seen > 0, side, axis=1)], axis=1)
    # Rare contexts count less, but not in proportion, so that they are learnt in as few steps.
    share = np.sqrt(seen / max(1.0, float(seen.max()))).astype(np.float32)
    values = [context, target, bias]
    means, squares = [np.zeros_like(x) for x in values], [np.zeros_like(x) for x in values]
    for step in range(1, steps + 1):
        real = chance(context @ target.T + bias, fakes)
        slope = (share * (pull * (1 - real) - push * real)).astype(np.float32)
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for value, mean, square, grade in zip(values, means, squares, (slope @ target, slope.T @ context, slope.sum(axis=0)), strict=True):
            mean += 0.1 * (grade - mean)
            square += 0.01 * (grade * grade - square)
            value += now * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros((BEFORE, size), np.float32)
    weights[0] = 1
    return Model(place, context, target, bias, fakes, weights)


def learn_weights(model: Model, texts: Iterable[pa.ListArray], rate: float = 0.02) -> tuple[np.ndarray, int]:
    """The weights after one pass over ``texts``, and the number of tokens in them."""
    own, total = Model(**{**vars(model), "weights": model.weights.copy()}), 0
    squares = np.full_like(own.weights, 1e-6)
    for column in texts:
        kind, before = with_context(column, BEFORE)
        total += len(kind)
        for i in range(0, len(kind), TOKENS):
            slope = own.slope(kind[i:i + TOKENS], before[:, i:i + TOKENS])
            squares += slope * slope
            own.weights += rate * slope / np.sqrt(squares)
    return own.weights, total


def weigh_distances(model: Model, texts: DataFrame) -> Model:
    """``model`` with weights for all distances: each task learns from its texts, and the mean counts."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, tokens = learn_weights(shared.value, (x["classes"] for x in batches))
        if tokens:
            flat = weights.ravel().astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(flat)), pa.int32()), pa.array(flat), pa.array([tokens] * len(flat))], ["at", "weight", "tokens"])

    found = texts.select("classes").mapInArrow(learn, "at int, weight double, tokens long").groupBy("at").agg(F.sum(F.col("weight") * F.col("tokens")) / F.sum("tokens")).collect()
    weights = model.weights.copy()
    for at, weight in found:
        weights.flat[at] = weight
    return Model(**{**vars(model), "weights": weights})


TEXT_PARTS = "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, inside double, rare array<long>, classes array<smallint>"


def text_parts(documents: DataFrame, words: np.ndarray, counts: np.ndarray, frequent: np.ndarray, mass: np.ndarray) -> DataFrame:
    """The classes of each text's tokens, and what its words add to its scores.

    ``logs`` sums log10(count + SMOOTH) of the words, and ``inside`` their log10
    probability within their classes; ``rare`` has those whose counts are missing.
    """
    tables = documents.sparkSession.sparkContext.broadcast((words, counts, frequent, mass))

    def parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, frequent, mass = tables.value
        for batch in text_slices(batches, limit=COUNTED_BYTES):
            tokens, starts = tokens_of(text_bytes(batch))
            distinct, where = np.unique(tokens, return_inverse=True)
            at = np.searchsorted(words, distinct)
            at[at == len(words)] = 0
            known = words[at] == distinct if len(words) else np.zeros(len(distinct), bool)
            logs = np.where(known, np.log10((counts[at] if len(words) else 0) + SMOOTH), 0)
            classes = classes_of(distinct, frequent)
            inside = np.where(classes > WORD_CLASSES, logs - mass[classes], 0)
            rare = np.flatnonzero(~known[where])
            ends = np.append(starts, len(tokens))
            lists = lambda values, edges: pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(values))
            sums = lambda x: np.add.reduceat(x[where], starts)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], batch["held_out"], pa.array(np.diff(ends)), pa.array(sums(known.astype(np.int64))), pa.array(sums(logs)), pa.array(sums(inside)),
                lists(tokens[rare], np.searchsorted(rare, ends)), lists(classes.astype(np.int16)[where], ends),
            ], [x.split()[0] for x in TEXT_PARTS.split(", ")])

    return documents.select("doc_id", "held_out", "text").mapInArrow(parts, TEXT_PARTS)


def model_scores(parts: DataFrame, model: Model) -> DataFrame:
    """``parts`` with the log10 probability of each text's classes as ``score``."""
    shared = parts.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in batches:
            kind, before = with_context(batch["classes"], BEFORE)
            each = [scorer.log_chances(kind[i:i + TOKENS], before[:, i:i + TOKENS]) for i in range(0, len(kind), TOKENS)]
            if each:  # a text has one token at least
                sizes = batch["n_tokens"].to_numpy()
                scores = np.add.reduceat(np.concatenate(each), np.cumsum(sizes) - sizes)
                yield batch.drop_columns(["classes"]).append_column("score", pa.array(scores))

    kept = [x for x in parts.columns if x not in ("classes", "rare")]
    types = dict(parts.dtypes)
    return parts.select(*kept, "classes").mapInArrow(score, ", ".join(f"{x} {types[x]}" for x in kept) + ", score double")


def well_known_words(counts: DataFrame, limit: int = KNOWN_WORDS) -> pa.Table:
    """``word`` and ``n`` of the most frequent words, ``limit`` at most, sorted by word.

    Words of about equal counts are taken or left together, so that only they are
    sent to the driver.
    """
    level = F.floor(F.log2("n") * 16).cast("int")
    lowest, total = None, 0
    for r in counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("level")).collect():
        total += r["words"]
        if total > limit:
            break
        lowest = r["level"]
    return counts.where(level >= lowest if lowest is not None else F.lit(False)).toArrow().sort_by("word")


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of each text, under corpus counts and under the model.

    Learns from the rows for which ``held_out`` is not true and scores all.
    Words are lower-cased in A-Z; each text ends with one end token, which counts.

    Columns: doc_id, held_out, n_tokens, n_known (tokens that the learning
    texts have), train_tokens, base_score (smoothed counts of single words) and
    score (the model).  NULL and empty texts are an end token alone.  Rows that
    share a doc_id, or have none, are scored each.  Without any text to learn
    from, all scores come from smoothing.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "language-model")
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string").alias("text"))
    count_words(texts.where("not held_out")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = well_known_words(counts)
    words, n = top["word"].to_numpy(), top["n"].to_numpy()
    by_count = words[np.argsort(-n, kind="stable")]
    frequent = np.sort(by_count[by_count != END][:WORD_CLASSES])

    ending = 1 + WORD_CLASSES + F.pmod("word", F.lit(ENDINGS))
    mass = np.full(CLASSES, SMOOTH)
    for kind, seen, different in counts.where(~F.col("word").isin([END, *frequent.tolist()])).groupBy(ending).agg(F.sum("n"), F.count(F.lit(1))).collect():
        mass[kind] = seen + SMOOTH * (different + 1)
    text_parts(texts, words, n, frequent, np.log10(mass)).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/parts")

    parts = spark.read.parquet(f"{folder}/parts")
    learn = parts.where("not held_out")
    model = weigh_distances(train(count_pairs(learn)), learn)
    rare = parts.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("more"), F.count("n").alias("known"))
    more = F.coalesce("more", F.lit(0.0))
    return model_scores(parts, model).join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * float(np.log10(total + SMOOTH * (distinct + 1)))).alias("base_score"), (F.col("score") + F.col("inside") + more).alias("score"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; one id in ten is held out from learning."""
    tenth = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 10
    return score_texts(input_table(spark, data_dir, "documents"), tenth == 0)
