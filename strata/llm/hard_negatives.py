"""Mine hard negatives: vectors of another label that are nearly as close as a positive.

Scores are inner products of integer vectors and exact.  They are computed in a
residue number system: all components are taken modulo a few primes so small that
single-precision matrix products don't round, and each score is put together from
its remainders by the Chinese remainder theorem.

The vectors are dealt to groups of bounded size.  Every anchor visits every group,
first to find its positives and then, knowing their scores, to find what lies in the
window below each.  A group answers with its few best, from which the overall best are taken.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITIVES, NEGATIVES, LOW_PERCENT, HIGH_PERCENT = 5, 3, 50, 95
#: What a component is multiplied by before it is rounded down.
SCALE = 256
#: Vectors in a group, about: so many at most, and so few that there are MANY groups for a small table.
GROUP_VECTORS, SMALL_GROUP, MANY = 200_000, 2000, 50
#: Components whose products are summed in single precision, and scores that are computed at once.
WIDTH, SCORES = 1024, 1 << 21


class Residues:
    """Exact inner products of integer vectors that are ``bound`` at most in size."""

    def __init__(self, bound: int, width: int):
        top = int(2 * (2**24 / max(1, min(width, WIDTH))) ** 0.5)
        primes = (p for p in range(top | 1, 2, -2) if p <= top and all(p % d for d in range(3, int(p**0.5) + 1, 2)))
        self.primes, reach = [], 1
        while reach <= 2 * (bound + top):
            self.primes.append(next(primes))
            reach *= self.primes[-1]

    def split(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The vectors modulo each prime, by least absolute remainders."""
        return [((vectors + p // 2) % p - p // 2).astype(np.float32) for p in self.primes]

    def products(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """The inner product of each left and each right vector."""
        score, reach = None, 1
        for p, a, b in zip(self.primes, left, right, strict=True):
            rest = np.zeros((len(a), len(b)), np.float32)
            for k in range(0, a.shape[1], WIDTH):
                part = a[:, k:k + WIDTH] @ b[:, k:k + WIDTH].T
                rest += part - np.rint(part / np.float32(p)) * np.float32(p)
            rest = rest.astype(np.int64)
            if score is None:
                score = (rest + p // 2) % p - p // 2
            else:
                digit = (rest - score) % p * pow(reach, -1, p)
                score += ((digit + p // 2) % p - p // 2) * reach
            reach *= p
        return score


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """id, label, vector (integers) of all rows that can be scored."""
    whole = F.transform("embedding", lambda x: F.floor(F.when(F.abs(x.cast("double") * scale) < 2**31, x.cast("double") * scale)).cast("long"))
    return (
        vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))
        .where("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
        .withColumn("square", F.aggregate("vector", F.lit(0.0), lambda sum, x: sum + x.cast("double") * x))
        .where(F.col("square") < 2.0**62)
    )


def visits(rows: DataFrame, anchors: DataFrame, groups: int, answer: Callable, schema: str) -> DataFrame:
    """What ``answer(group, anchors)`` yields for all anchors and each group of rows.

    Both are tables of columns; anchors come in batches, a group's rows before them."""
    names = [x for x in anchors.columns if x not in rows.columns]
    kinds = dict(anchors.dtypes)
    both = (
        rows.select("*", *(F.lit(None).cast(kinds[x]).alias(x) for x in names), F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"), F.lit(False).alias("visitor"))
        .unionByName(anchors.select("*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(True).alias("visitor")))
    )

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, group = [], None
        for batch in batches:
            start = batch["visitor"].false_count
            if start:
                own.append(batch.slice(0, start))
            if start < batch.num_rows:
                group = group or (distinct(pa.Table.from_batches(own)) if own else None)
                if group:
                    yield from answer(group, distinct(pa.Table.from_batches([batch.slice(start)])))

    return both.repartitionById(groups, F.col("group")).sortWithinPartitions("visitor", "id", "label", "vector").drop("group").mapInArrow(meet, schema)


def distinct(rows: pa.Table) -> dict[str, np.ndarray | pa.ChunkedArray]:
    """The columns of rows sorted by id, of which the first of each id stays."""
    ids = rows["id"].to_numpy()
    rows = rows.take(np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))).combine_chunks()
    vectors = rows["vector"].combine_chunks()
    return {"id": rows["id"].to_numpy(), "label": rows["label"].to_numpy(), "vector": vectors.flatten().to_numpy().reshape(len(vectors), -1), "rows": rows}


def best_rows(found: DataFrame, keys: list[str], score: str, row: str, n: int) -> DataFrame:
    """The ``n`` rows of each key with the greatest scores (ties: smaller ids), numbered in ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(
    vectors: DataFrame, anchor: Callable[[Column], Column], positives: int = POSITIVES, negatives: int = NEGATIVES,
    low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT, scale: int = SCALE,
) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, embedding and label; ``anchor`` tells from a vec_id whether the
    row is an anchor.  Components are multiplied by ``scale`` and rounded down.  An
    anchor's positives are the ``positives`` best other rows of its label; for each,
    the ``negatives`` best rows of other labels are returned whose score is from
    ``low_percent`` to ``high_percent`` of the positive's.  Ties go to the smaller vec_id.

    Rows without an id, label or vector, with a component that is missing, not finite
    or 2**31 or more in size after scaling, or longer than 2**31 as a vector take no
    part.  Of rows that share an id the first by label and vector counts.  Shorter
    vectors are filled up with zeros.
    """
    rows = integer_vectors(vectors, scale)
    total, width, square = rows.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max("square")).first()
    width, exact = width or 1, Residues(int(square or 0) + 1, width or 1)
    groups = max(1, min(-(-total // SMALL_GROUP), MANY), -(-total // GROUP_VECTORS))
    rows = rows.select("id", "label", F.concat("vector", F.array_repeat(F.lit(0).cast("long"), width - F.size("vector"))).cast("array<int>").alias("vector"))
    anchors = rows.where(anchor(F.col("id")))

    def blocks(group: dict, visitors: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Numbers of some visitors and their scores with all rows of the group."""
        parts = group.setdefault("parts", exact.split(group["vector"].astype(np.int64)))
        step = max(1, SCORES // len(group["id"]))
        for k in range(0, len(visitors["id"]), step):
            yield np.arange(k, min(k + step, len(visitors["id"]))), exact.products(exact.split(visitors["vector"][k:k + step].astype(np.int64)), parts)

    def nearest(group: dict, visitors: dict) -> Iterator[pa.RecordBatch]:
        """The best rows of each visitor's own label."""
        for label in np.unique(visitors["label"]).tolist():
            own, some = (np.flatnonzero(x["label"] == label) for x in (group, visitors))
            if len(own):
                part = {"id": group["id"][own], "vector": group["vector"][own]}
                for at, scores in blocks(part, {"id": visitors["id"][some], "vector": visitors["vector"][some]}):
                    ids = visitors["id"][some[at]]
                    order = np.argsort(-scores, axis=1, kind="stable")[:, :positives + 1]
                    best = np.take_along_axis(scores, order, axis=1)
                    other = part["id"][order] != ids[:, None]
                    yield pa.RecordBatch.from_arrays([pa.array(np.repeat(ids, other.sum(axis=1))), pa.array(part["id"][order][other]), pa.array(best[other])], ["anchor_id", "positive_id", "positive_score"])

    def below(group: dict, visitors: dict) -> Iterator[pa.RecordBatch]:
        """The best rows in the window of each positive."""
        goals = visitors["rows"]["goals"].to_pylist()
        first = np.array([min(-(-low_percent * g["score"] // 100) for g in x) for x in goals])
        last = np.array([max(high_percent * g["score"] // 100 for g in x) for x in goals])
        out = []
        for at, scores in blocks(group, visitors):
            near = (scores >= first[at, None]) & (scores <= last[at, None]) & (visitors["label"][at, None] != group["label"])
            for k, own in zip(at.tolist(), near, strict=True):
                ids, score = group["id"][own], scores[k - at[0]][own]
                order = np.argsort(-score, kind="stable")
                ids, score = ids[order], score[order]
                for goal in goals[k]:
                    start = int(np.searchsorted(-score, -(high_percent * goal["score"] // 100)))
                    end = int(np.searchsorted(-score, low_percent * -goal["score"] // 100, side="right"))
                    out += [(int(visitors["id"][k]), goal["id"], goal["score"], *x) for x in zip(ids[start:min(end, start + negatives)].tolist(), score[start:min(end, start + negatives)].tolist(), strict=True)]
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out, strict=True)] if out else [pa.array([], pa.int64())] * 5, names)

    found = visits(rows, anchors, groups, nearest, "anchor_id long, positive_id long, positive_score long")
    goals = best_rows(found, ["anchor_id"], "positive_score", "positive_id", positives)
    goals = goals.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("goals"))
    found = visits(rows, anchors.join(goals, "id"), groups, below, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return best_rows(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
